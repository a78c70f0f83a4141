"""Grouped counts published as gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GOLD_KEYS = ["brewery_type", "country"]


def grouped_count(df: DataFrame, keys: list[str] | None = None, col: str = "id") -> DataFrame:
    """Count non-null ``col`` per group as ``count_<col>``.

    Exact key values group (null is a group of its own); repeated rows and ids
    count each time and a group of only null ids counts 0.  Spark aggregates
    partially on the map side, so only one row per group and task is shuffled.
    """
    keys = keys or GOLD_KEYS
    return df.groupBy(*keys).agg(F.count(col).alias(f"count_{col}"))


def preview(df: DataFrame, keys: list[str] | None = None, n: int = 20) -> DataFrame:
    """The first ``n`` rows in key order, nulls first (a top-n, not a full sort)."""
    keys = keys or GOLD_KEYS
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)
