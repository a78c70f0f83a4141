"""Distinct ids over any set of days, from one stored theta sketch per day.

A theta sketch keeps a fixed-size sample of hashed ids.  Sketches can be
united and subtracted, so questions about any days are answered from a few
hundred kilobytes a day, without the loads behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.sources import files

# 2^14 ids a sketch: counts are within 1% of the union for two of three cases, within 3% practically always.
LG_ENTRIES = 14


class DaySummaries:
    """Summaries at ``path``: per day, the ids of silver as it stood that day.

    ``loads`` holds a sketch per listing and load day, ``days`` one per day.
    Adding a day reads its own loads and the sketches of earlier ones, and
    leaves earlier days as they are.  An attempt that stopped between the two
    tables is made good by the next: a load's second sketch replaces its first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def add(self, loads: DataFrame) -> None:
        """Summarise the days of ``loads`` (listing_id, extracted_on, id) that have no summary yet.

        Days must come in order; of several at once, each gets its own summary.
        Rows of days before the last summarised one are not taken up.
        """
        known = self.days()
        last = known.agg(F.max("day")).first()[0]
        if last is not None:
            loads = loads.where(F.col("extracted_on") > F.lit(last))
        # A load whose ids are all null still replaces the load before it.
        # The sketch skips empty text, so every id gets a mark ahead of it.  A load without ids has an empty sketch.
        ids = F.theta_sketch_agg(F.concat(F.lit("="), "id"), LG_ENTRIES)
        loads.groupBy("extracted_on", "listing_id").agg(ids.alias("ids")).write.mode("append").parquet(f"{self.path}/loads")
        stored = self.spark.read.parquet(f"{self.path}/loads")
        # One value: the last day of all.
        newest = stored.agg(F.max("extracted_on")).first()[0]
        if newest is None or newest == last:
            return
        days = stored.select(F.col("extracted_on").alias("day")).distinct()
        start = F.col("extracted_on")
        if last is not None:
            days = days.where(F.col("day") > F.lit(last))
            start = F.greatest(start, F.date_add(F.lit(last), 1))
        # A load counts on every new day from its own up to the listing's next.
        following = F.lead("extracted_on").over(Window.partitionBy("listing_id").orderBy("extracted_on"))
        spans = stored.withColumn("_end", F.coalesce(F.date_sub(following, 1), F.lit(newest))).where(start <= F.col("_end"))
        current = spans.select("ids", F.explode(F.sequence(start, F.col("_end"))).alias("day")).join(days, "day", "left_semi")
        current.groupBy("day").agg(F.theta_union_agg("ids", LG_ENTRIES).alias("ids")).write.mode("append").parquet(
            f"{self.path}/days")

    def days(self) -> DataFrame:
        if files.exists(self.spark, f"{self.path}/days"):
            return self.spark.read.schema("day date, ids binary").parquet(f"{self.path}/days")
        return self.spark.createDataFrame([], "day date, ids binary")

    def between(self) -> DataFrame:
        """Per pair of days: ids listed on any day from one to the other, gained and lost between the two."""
        days = self.days()
        start = days.select(F.col("day").alias("from_day"), F.col("ids").alias("_from"))
        pairs = start.join(days, F.col("day") >= F.col("from_day"))
        # The union grows day by day, so each pair adds one sketch to the pair before it.
        so_far = Window.partitionBy("from_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        listed = pairs.withColumn("_listed", F.theta_union_agg("ids", LG_ENTRIES).over(so_far))

        def less(a: str, b: str) -> F.Column:
            return F.theta_sketch_estimate(F.theta_difference(a, b)).cast("long")

        return listed.where(F.col("day") > F.col("from_day")).select(
            "from_day", F.col("day").alias("to_day"), F.theta_sketch_estimate("_listed").cast("long").alias("listed"),
            less("ids", "_from").alias("gained"), less("_from", "ids").alias("lost"),
        )
