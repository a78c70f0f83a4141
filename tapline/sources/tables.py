"""Reading the input tables of a lake folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SNAPSHOTS = "brewery_snapshots"
MOVED_SNAPSHOTS = "moved_snapshots"
LISTING_META = "listing_meta"
PAGE_FETCHES = "page_fetches"
RAW_EXTRACTS = "raw_extracts"

BATCH_ROWS = "spark.sql.parquet.columnarReaderBatchSize"
LARGE_VALUE_ROWS = 16


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SNAPSHOTS)


def moved_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads whose breweries move between listings or stand in several."""
    return read_table(spark, tables_dir, MOVED_SNAPSHOTS)


def listing_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LISTING_META)


def page_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAGE_FETCHES)


def raw_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_EXTRACTS)


@contextmanager
def large_values(spark: SparkSession) -> Iterator[None]:
    """Actions run within it read Parquet files ``LARGE_VALUE_ROWS`` rows at a time.

    Spark puts the values of thousands of rows into one buffer of at most 2 GB,
    which whole raw objects of some MB each do not fit in.
    """
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, LARGE_VALUE_ROWS)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)
