"""Silver: each listing's latest full load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAD_KEYS = ["listing_id", "extracted_on"]


def latest_loads(loads: DataFrame, day_col: str = "extracted_on") -> DataFrame:
    """All rows of each listing's load with the greatest extraction day.

    A per-listing maximum (partially aggregated before the shuffle) and a
    semi-join back; no window has to gather a whole listing in one task, so a
    listing holding a third of all rows does not become one huge partition.
    The maxima are one row per listing and are broadcast, so the rows of older
    loads are dropped where they are read and never shuffled.
    """
    latest = loads.groupBy("listing_id").agg(F.max(day_col).alias(day_col))
    return loads.join(F.broadcast(latest), ["listing_id", day_col], "left_semi").select(*loads.columns)


def loads_as_of(loads: DataFrame, day, day_col: str = "extracted_on") -> DataFrame:
    """Silver as of ``day``: each listing's latest load on or before it."""
    return latest_loads(loads.where(F.col(day_col) <= F.lit(day)), day_col)


def partition_value(c: str = "country") -> F.Column:
    """A value as it reads back from a partition folder: '' becomes null."""
    return F.when(F.col(c) != "", F.col(c)).alias(c)
