"""Compaction of a versioned table into files near a target size.

How well rows compress is known only once they are written.  So the rows are first
written as a draft, sorted within their partition; each draft file tells the bytes
of its rows.  Running sums of these bytes over a partition give the points where it
is split into files of equal size, each written by a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.operators.versions import VersionedTable
from tapline.session import new_workspace
from tapline.sources import files

# Target size of a compacted file.
TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(table: VersionedTable, partition_col: str, target_bytes: int = TARGET_FILE_BYTES, sort_by: list[str] | None = None) -> int:
    """Rewrite the latest version in files of 0.75 to 1.5 times ``target_bytes``, or one where a partition has less.

    Rows stand by ``sort_by`` within a partition, by default by a hash of the row.
    The rewrite is committed as a new version that replaces the old files for
    readers in one step; the previous version stays readable.
    """
    spark, current = table.spark, table.read()
    order = [F.col(c) for c in sort_by] if sort_by else [F.xxhash64(*current.columns)]
    draft = new_workspace(spark, "compaction")
    # A file of one row shows what a file takes besides its rows.
    current.limit(1).coalesce(1).write.parquet(f"{draft}/one")
    fixed = files.total_bytes(spark, f"{draft}/one")
    share = max(target_bytes - fixed, target_bytes // 4)
    held = table.data_files().agg(F.sum("n_rows").alias("rows"), F.sum("n_bytes").alias("bytes"), F.count("*").alias("files")).first()
    per_file = max(1, share * (held.rows or 0) // max((held.bytes or 0) - fixed * held.files, 1))
    part = F.col(partition_col)
    # An empty text is stored as null, so both are one partition.
    sorted_rows = current.withColumn("_part", F.nullif(part, F.lit("")) if dict(current.dtypes)[partition_col] == "string" else part)
    sorted_rows.repartitionByRange("_part", *order).sortWithinPartitions("_part", *order).write.option("maxRecordsPerFile", per_file).parquet(f"{draft}/rows")

    rows = spark.read.schema(sorted_rows.schema).parquet(f"{draft}/rows").select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size"), F.col("_metadata.row_index").alias("_row")
    )
    split = _split_points(rows, fixed, share).cache()
    n_files = split.agg(F.max("_last")).first()[0] or 1
    placed = rows.join(split, F.col("_file").eqNullSafe(F.col("_of")) & F.col("_part").eqNullSafe(F.col("_in")))
    at = F.col("_before") + F.col("_bytes") * (F.col("_row") - F.col("_from") + 0.5) / F.col("_rows")
    number = F.least(F.floor(at * F.col("_files") / F.col("_all")), F.col("_files") - 1)
    out = placed.withColumn("_number", (F.col("_last") - F.col("_files") + number).cast("int")).repartitionById(n_files, "_number")
    version = table.write(out.sortWithinPartitions(*order).select(*current.columns), mode="overwrite", partition_by=partition_col, rows_per_file=0)
    split.unpersist()
    files.delete(spark, draft)
    return version


def _split_points(rows: DataFrame, fixed: int, share: int) -> DataFrame:
    """For each draft file and partition: the bytes before it, its own, the partition's, and the partition's files.

    ``_last`` is the number of files up to and including the partition's.  A draft
    file may hold several partitions, whose shares of it go by their rows.
    """
    file = F.col("_n") / F.sum("_n").over(Window.partitionBy("_file"))
    runs = rows.groupBy("_file", "_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_from"), F.first("_size").alias("_size"))
    runs = runs.withColumn("_bytes", F.greatest(F.col("_size") - fixed, F.lit(1)) * file)
    part = Window.partitionBy("_part")
    sums = runs.withColumn("_all", F.sum("_bytes").over(part)).withColumn("_until", F.sum("_bytes").over(part.orderBy("_file", "_from")))
    sums = sums.withColumn("_files", F.greatest(F.round(F.col("_all") / share), F.lit(1)).cast("long"))
    # One row per partition value.
    each = sums.groupBy("_part").agg(F.first("_files").alias("_files"))
    last = each.select(F.col("_part").alias("_in"), F.sum("_files").over(Window.orderBy("_part")).alias("_last"))
    return sums.join(last, F.col("_part").eqNullSafe(F.col("_in"))).select(
        F.col("_file").alias("_of"), "_in", "_from", F.col("_n").alias("_rows"), "_bytes", (F.col("_until") - F.col("_bytes")).alias("_before"), "_all", "_files", "_last"
    )
