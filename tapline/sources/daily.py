"""Raw objects that hold a whole day: one JSON array each, loaded by many tasks.

An ordinary JSON file with one array can't be split, so one task would read
it.  These objects are written with every element on a line of its own, which
is the same JSON, so Spark's line reader splits them anywhere and memory
follows the size of a record, not that of an object.

Elements are cut out by Spark's JSON file reader: unlike ``from_json``, it
takes the bytes as they stand, so numbers keep their spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.functions import json as J
from tapline.sources import raw


def exact_elements(objects: DataFrame, stage: str) -> DataFrame:
    """Each element's own text: object_key, extracted_on, pos, element; staged in the new folder ``stage``.

    Line breaks in JSON stand only between its parts, never in its strings, so they can become spaces.
    """
    head = F.to_json(F.struct(F.col("object_key").alias("k"), F.date_format("extracted_on", "yyyy-MM-dd").alias("d")))
    lines = F.concat(F.regexp_replace(head, r"\}$", ""), F.lit(',"e":'), F.translate("content", "\r\n", "  "), F.lit("}"))
    objects.select(lines.alias("line")).write.text(stage)
    staged = objects.sparkSession.read.schema("k string, d string, e array<string>").option("mode", "FAILFAST").json(stage)
    return staged.select(F.col("k").alias("object_key"), F.to_date("d").alias("extracted_on"), F.posexplode("e").alias("pos", "element"))


def land_days(objects: DataFrame, root: str, stage: str) -> None:
    """Write the elements of ``objects`` (object_key, extracted_on, content) as one object per day, by key, then position."""
    day = F.concat(F.lit("raw/extracted_at="), F.date_format("extracted_on", "yyyy-MM-dd"), F.lit("/day.json"))
    # The line break leaves the array's bracket on a line ahead of the first element.
    elements = exact_elements(objects, stage).select(
        day.alias("object_key"), F.col("object_key").alias("part"), "pos", F.concat(F.lit("\n"), "element").alias("element"))
    raw.land_records(elements, root, ["part", "pos"])


def load_days(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Load all day objects under ``root`` into a new Parquet table; returns extracted_on, pos and the fields as text.

    Each task numbers the lines of its own piece of a file.  The number of
    lines ahead of each piece comes from the stored rows, one sum per piece, so
    no record is shuffled or counted by a task of its own.
    """
    if raw.has_files(spark, root):
        fields = ", ".join(f"{f} string" for f in [*J.RECORD_FIELDS, "_bad", "extracted_at", "object"])
        lines = spark.read.schema(fields).option("columnNameOfCorruptRecord", "_bad").json(root)
        # The reader stops at an element's end, so the comma after it does no harm; only the bracket is no record.
        damaged = F.raise_error(F.concat(F.lit("not a record: "), F.left("_bad", F.lit(200)))).cast("boolean")
        is_record = F.when(F.col("_bad").isNull(), True).when(F.trim("_bad") == "[", False).otherwise(damaged)
        lines.select("*", F.col("_metadata.file_block_start").alias("piece")).where(is_record).select(
            F.to_date("extracted_at").alias("extracted_on"), "piece", F.monotonically_increasing_id().alias("row"), *J.RECORD_FIELDS,
        ).write.parquet(table)
        rows = spark.read.parquet(table)
    else:
        rows = spark.createDataFrame([], "extracted_on date, piece long, row long").select(
            "*", *[F.lit(None).cast("string").alias(f) for f in J.RECORD_FIELDS])
    pieces = rows.groupBy("extracted_on", "piece").agg(F.min("row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    ahead = F.sum("_n").over(
        Window.partitionBy("extracted_on").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    offsets = pieces.select("extracted_on", "piece", (F.coalesce(ahead, F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(offsets, ["extracted_on", "piece"]).select(
        "extracted_on", (F.col("row") + F.col("_shift")).alias("pos"), *J.RECORD_FIELDS)
