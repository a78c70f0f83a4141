"""Table I/O jobs: Parquet sinks and scans, versioned tables, named tables, save modes, layout.

Each job takes the session and the folder holding the input tables, writes
into a fresh workspace under the session's shared folder, reads back what it
wrote and returns that as a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.operators import catalog
from tapline.operators.compaction import TARGET_FILE_BYTES, compact
from tapline.operators.versions import VersionedTable
from tapline.plans.common_sql import SILVER
from tapline.session import new_workspace
from tapline.sources import layers, tables

def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, **equals) -> DataFrame:
    """Read a partitioned Parquet table with its saved schema, optionally one partition.

    Partition values stay text (no type inference, so '007' stays '007') and
    the columns come back in the schema's order.  Filters on partition
    columns prune folders before any file is opened.
    """
    df = spark.read.schema(schema).parquet(path)
    for c, v in equals.items():
        df = df.where(F.col(c) == F.lit(v))
    return df.select(*schema.names)


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A typed Parquet table as stored."""
    return tables.snapshots(spark, tables_dir)


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the loads as unpartitioned Parquet (failing if the target exists) and read them back."""
    snaps = tables.snapshots(spark, tables_dir)
    path = layers.write_layer(snaps, "parquet", new_workspace(spark, "parquet_sink"), "silver", "breweries")
    return spark.read.schema(snaps.schema).parquet(path)


def parquet_partitioned(spark: SparkSession, tables_dir: str, country: str = "Ireland") -> DataFrame:
    """Write the loads split by country and read back one country's partition only."""
    snaps = tables.snapshots(spark, tables_dir)
    path = layers.write_layer(
        snaps, "parquet", new_workspace(spark, "parquet_partitioned"), "silver", "breweries",
        partition_by="country",
    )
    return read_partitioned(spark, path, snaps.schema, country=country)


def _days(snaps: DataFrame, n: int | None = None) -> list:
    """The distinct extraction days in order (one value per day, gathered on the driver).

    With ``n``, the first ``n``; a missing day is None, which no row has.
    """
    days = sorted(r.extracted_on for r in snaps.select("extracted_on").distinct().collect())
    return days if n is None else [*days, *[None] * n][:n]


def versioned_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the first day, append the second, overwrite with the third; rows visible per version."""
    snaps = tables.snapshots(spark, tables_dir)
    table = VersionedTable(spark, new_workspace(spark, "versioned_sink") + "/bronze/breweries")
    for day, mode in zip(_days(snaps)[:3] or [None], [None, "append", "overwrite"]):
        table.write(snaps.where(F.col("extracted_on") == F.lit(day)), mode=mode)
    return table.row_counts()


def versioned_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One appended version per day, split by country; country counts as of version 0."""
    snaps = tables.snapshots(spark, tables_dir)
    root = new_workspace(spark, "versioned_partitioned")
    table = VersionedTable(spark, layers.versioned_location(root, "silver", "breweries", ["country"]))
    table.write_many(snaps, ["extracted_on"], mode="append", partition_by="country")
    return table.read(0).groupBy("country").agg(F.count(F.lit(1)).alias("n_rows"))


def catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the loads as a named table at its location; count types by name from a new session."""
    snaps = tables.snapshots(spark, tables_dir)
    name = f"breweries_{uuid.uuid4().hex[:8]}"
    layers.write_layer(
        snaps, "table", new_workspace(spark, "catalog_table"), "silver", "breweries", table_name=name
    )
    other = spark.newSession()
    return other.table(name).groupBy("brewery_type").agg(F.count(F.lit(1)).alias("n_rows"))


def catalog_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save day one as a named table by country; append day two as a process that never saw it."""
    snaps = tables.snapshots(spark, tables_dir)
    d1, d2 = _days(snaps, 2)
    name = f"breweries_{uuid.uuid4().hex[:8]}"
    root = new_workspace(spark, "catalog_partitioned")
    layers.write_layer(
        snaps.where(F.col("extracted_on") == F.lit(d1)), "table", root, "silver", "breweries",
        mode=None, partition_by="country", table_name=name,
    )
    # A new process starts with an empty catalog: the table is known by its files only.
    catalog.forget_table(spark, name)
    if d2 is not None:
        layers.write_layer(
            snaps.where(F.col("extracted_on") == F.lit(d2)), "table", root, "silver", "breweries",
            mode="append", partition_by="country", table_name=name,
        )
    else:
        catalog.register_location(spark, name, f"{root}/silver/breweries-table-country")
    return spark.table(name).groupBy("country").agg(F.count(F.lit(1)).alias("n_rows"))


def save_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each save mode, write day one, then day two with that mode; rows read back."""
    snaps = tables.snapshots(spark, tables_dir)
    d1, d2 = _days(snaps, 2)
    a = snaps.where(F.col("extracted_on") == F.lit(d1))
    b = snaps.where(F.col("extracted_on") == F.lit(d2))
    root = new_workspace(spark, "save_modes")
    out = []
    for mode in ["append", "overwrite", "ignore", "error"]:
        path = f"{root}/{mode}"
        a.write.parquet(path)
        try:
            b.write.mode(mode).parquet(path)
        except AnalysisException:
            pass
        out.append(spark.read.schema(snaps.schema).parquet(path).select(
            F.lit(mode).alias("save_mode")))
    result = out[0]
    for f in out[1:]:
        result = result.unionByName(f)
    return result.groupBy("save_mode").agg(F.count(F.lit(1)).alias("n_rows"))


def layer_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the loads three ways into silver by layer address; rows read back per location."""
    snaps = tables.snapshots(spark, tables_dir)
    root = new_workspace(spark, "layer_write")
    name = f"t_{uuid.uuid4().hex[:8]}"
    frames = []
    for fmt, parts in [("parquet", None), ("versioned", "country"), ("table", "country")]:
        path = layers.write_layer(snaps, fmt, root, "silver", "t", partition_by=parts, table_name=name)
        location = path[len(root) + 1:]
        if fmt == "parquet":
            back = spark.read.schema(snaps.schema).parquet(path)
        elif fmt == "versioned":
            back = VersionedTable(spark, path).read()
        else:
            back = spark.table(name)
        frames.append(back.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(location).alias("location"), "n_rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def layer_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the loads by postal zone in two formats, and count each zone as read back by layer address.

    The zone is text, the first two digits of the postal code, so '07' and '7' are two zones.
    """
    snaps = tables.snapshots(spark, tables_dir)
    zone = F.when(F.col("postal_code").rlike(r"^[0-9]+\z"), F.substring("postal_code", 1, 2))
    zoned = snaps.withColumn("zone", zone)
    root = new_workspace(spark, "layer_read")
    counts = []
    for fmt in ("parquet", "versioned"):
        layers.write_layer(zoned, fmt, root, "silver", "breweries", partition_by="zone")
        back = layers.read_layer(spark, fmt, root, "silver", "breweries")
        counts.append(back.groupBy(F.lit(fmt).alias("format"), "zone").agg(
            F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_ids")))
    return counts[0].union(counts[1])


def with_landing_time(snaps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``snaps`` with the time its whole load had landed as ``_landed``, and that time per load."""
    per_load = snaps.groupBy("listing_id", "extracted_on").agg(F.max("landed_at").alias("_landed"))
    # One row per load, combined map-side and broadcast, so all rows are dealt out only once, for the write.
    return snaps.join(F.broadcast(per_load), ["listing_id", "extracted_on"]).select(*snaps.columns, "_landed"), per_load


def bronze_by_load(spark: SparkSession, tables_dir: str, name: str) -> VersionedTable:
    """Bronze with one appended version per load, in (landed_at, listing_id, extracted_on) order."""
    keyed, per_load = with_landing_time(tables.snapshots(spark, tables_dir))
    # One row per load, gathered on the driver to number the versions.
    keys = [(r._landed, r.listing_id, r.extracted_on) for r in per_load.collect()]
    table = VersionedTable(spark, new_workspace(spark, name) + "/bronze/breweries")
    table.write_many(keyed, ["_landed", "listing_id", "extracted_on"], mode="append", drop_keys=["_landed"],
                     keys=keys)
    return table


def read_as_of(spark: SparkSession, tables_dir: str, version: int = 9) -> DataFrame:
    """Bronze as it stood at ``version`` (or the last one) after all loads were appended."""
    table = bronze_by_load(spark, tables_dir, "read_as_of")
    v = min(version, table.latest_version())
    return table.read(v)


def version_diff(spark: SparkSession, tables_dir: str, a: int = 4, b: int = 9) -> DataFrame:
    """Rows visible at ``b`` but not ``a`` (added) and at ``a`` but not ``b`` (removed), as multisets."""
    table = bronze_by_load(spark, tables_dir, "version_diff")
    b = min(b, table.latest_version())
    a = min(a, b)
    at_a, at_b = table.read(a), table.read(b)
    added = at_b.exceptAll(at_a).withColumn("side", F.lit("added"))
    removed = at_a.exceptAll(at_b).withColumn("side", F.lit("removed"))
    return added.unionByName(removed)


def version_retention(spark: SparkSession, tables_dir: str, keep_last: int = 3) -> DataFrame:
    """Expire all but the last ``keep_last`` bronze versions; readable flag and rows per version."""
    table = bronze_by_load(spark, tables_dir, "version_retention")
    all_versions = [v.version for v in table.versions()]
    table.expire(keep_last)
    counts = table.row_counts()
    versions = spark.createDataFrame([(v,) for v in all_versions], "version long")
    out = versions.join(counts, "version", "left")
    return out.select(
        "version", F.col("n_rows").isNotNull().alias("readable"), "n_rows"
    )


def dynamic_partition_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each day into a country-partitioned table, replacing only the partitions it touches."""
    snaps = tables.snapshots(spark, tables_dir)
    path = new_workspace(spark, "dynamic_partition_overwrite") + "/silver/breweries-country"
    for day in _days(snaps) or [None]:
        (
            snaps.where(F.col("extracted_on") == F.lit(day))
            .repartition("country")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("country")
            .parquet(path)
        )
    back = read_partitioned(spark, path, snaps.schema)
    return back.groupBy("country").agg(
        F.max("extracted_on").alias("extracted_on"), F.count(F.lit(1)).alias("n_rows")
    )


def silver_compaction(spark: SparkSession, tables_dir: str,
                      target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Silver written in many small files per country, compacted; rows per partition after it."""
    from tapline.operators.silver import latest_loads

    path = new_workspace(spark, "silver_compaction") + "/silver/breweries-country"
    table = VersionedTable(spark, path)
    silver = latest_loads(tables.snapshots(spark, tables_dir))
    table.write(silver.repartition(spark.sparkContext.defaultParallelism), partition_by="country")
    compact(table, "country", target_bytes)
    return table.read().groupBy("country").agg(F.count(F.lit(1)).alias("n_rows"))


def compaction_target_size(spark: SparkSession, tables_dir: str, target_bytes: int = 64 * 1024) -> DataFrame:
    """Silver grown by daily appends, compacted into files near a small target; rows and file sizes per country."""
    table = VersionedTable(spark, new_workspace(spark, "compaction_target_size") + "/silver/breweries-country")
    table.write_many(tables.snapshots(spark, tables_dir), ["extracted_on"], mode="append", partition_by="country")
    compact(table, "country", target_bytes, sort_by=["id", "extracted_on"])
    return table.data_files().groupBy("country").agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_files"), F.min("n_bytes").alias("min_bytes"), F.max("n_bytes").alias("max_bytes")
    )


# ---- the results in SQL ----------------------------------------------------------------
# Each constant states a job's result in plain SQL over the input tables.
SQL_STATED_JOBS = [
    "parquet_scan", "parquet_sink", "parquet_partitioned", "versioned_sink", "versioned_partitioned",
    "catalog_table", "catalog_partitioned", "save_modes", "layer_write", "layer_read", "read_as_of", "version_diff",
    "version_retention", "dynamic_partition_overwrite", "silver_compaction",
]

PARQUET_SCAN_SQL = "SELECT * FROM brewery_snapshots"
PARQUET_SINK_SQL = PARQUET_SCAN_SQL
PARQUET_PARTITIONED_SQL = "SELECT * FROM brewery_snapshots WHERE country = 'Ireland'"

_DAYS = "days AS (SELECT extracted_on, row_number() OVER (ORDER BY extracted_on) AS n FROM (SELECT DISTINCT extracted_on FROM brewery_snapshots))"

VERSIONED_SINK_SQL = f"""
WITH {_DAYS},
c AS (SELECT d.n, count(*) AS rows FROM brewery_snapshots s JOIN days d USING (extracted_on) WHERE d.n <= 3 GROUP BY 1)
SELECT CAST(0 AS BIGINT) AS version, (SELECT rows FROM c WHERE n = 1) AS n_rows
UNION ALL SELECT 1, (SELECT sum(rows) FROM c WHERE n <= 2)
UNION ALL SELECT 2, (SELECT rows FROM c WHERE n = 3)
"""

VERSIONED_PARTITIONED_SQL = """
SELECT nullif(country, '') AS country, count(*) AS n_rows FROM brewery_snapshots
WHERE extracted_on = (SELECT min(extracted_on) FROM brewery_snapshots) GROUP BY 1
"""

LAYER_READ_SQL = """
SELECT format, CASE WHEN regexp_full_match(postal_code, '[0-9]+') THEN substr(postal_code, 1, 2) END AS zone,
       count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM brewery_snapshots, (VALUES ('parquet'), ('versioned')) f(format) GROUP BY 1, 2
"""

CATALOG_TABLE_SQL = "SELECT brewery_type, count(*) AS n_rows FROM brewery_snapshots GROUP BY 1"

CATALOG_PARTITIONED_SQL = f"""
WITH {_DAYS}
SELECT nullif(country, '') AS country, count(*) AS n_rows FROM brewery_snapshots JOIN days USING (extracted_on)
WHERE n <= 2 GROUP BY 1
"""

SAVE_MODES_SQL = f"""
WITH {_DAYS},
c AS (SELECT sum(CASE WHEN n = 1 THEN 1 ELSE 0 END) AS a, sum(CASE WHEN n = 2 THEN 1 ELSE 0 END) AS b
      FROM brewery_snapshots JOIN days USING (extracted_on))
SELECT 'append' AS save_mode, CAST(a + b AS BIGINT) AS n_rows FROM c
UNION ALL SELECT 'overwrite', CAST(b AS BIGINT) FROM c
UNION ALL SELECT 'ignore', CAST(a AS BIGINT) FROM c
UNION ALL SELECT 'error', CAST(a AS BIGINT) FROM c
"""

LAYER_WRITE_SQL = """
SELECT location, (SELECT count(*) FROM brewery_snapshots) AS n_rows
FROM (VALUES ('silver/t'), ('silver/t-country'), ('silver/t-table-country')) v(location)
"""

_LOAD_VERSIONS = """
lv AS (SELECT listing_id, extracted_on,
              row_number() OVER (ORDER BY max(landed_at), listing_id, extracted_on) - 1 AS v
       FROM brewery_snapshots GROUP BY 1, 2)"""

READ_AS_OF_SQL = f"""
WITH {_LOAD_VERSIONS}
SELECT s.* FROM brewery_snapshots s JOIN lv USING (listing_id, extracted_on)
WHERE lv.v <= least(9, (SELECT max(v) FROM lv))
"""

VERSION_DIFF_SQL = f"""
WITH {_LOAD_VERSIONS},
b AS (SELECT least(9, (SELECT max(v) FROM lv)) AS b),
a AS (SELECT least(4, b) AS a FROM b)
SELECT s.*, 'added' AS side FROM brewery_snapshots s JOIN lv USING (listing_id, extracted_on)
WHERE lv.v > (SELECT a FROM a) AND lv.v <= (SELECT b FROM b)
"""

VERSION_RETENTION_SQL = f"""
WITH {_LOAD_VERSIONS},
per AS (SELECT v, count(*) AS n FROM brewery_snapshots JOIN lv USING (listing_id, extracted_on) GROUP BY 1),
cum AS (SELECT v, sum(n) OVER (ORDER BY v) AS total FROM per)
SELECT CAST(v AS BIGINT) AS version, v > (SELECT max(v) FROM cum) - 3 AS readable,
       CASE WHEN v > (SELECT max(v) FROM cum) - 3 THEN total END AS n_rows
FROM cum
"""

DYNAMIC_PARTITION_OVERWRITE_SQL = """
WITH p AS (SELECT nullif(country, '') AS country, extracted_on FROM brewery_snapshots),
last AS (SELECT country, max(extracted_on) AS extracted_on FROM p GROUP BY 1)
SELECT last.country, last.extracted_on, count(*) AS n_rows FROM p JOIN last
  ON p.extracted_on = last.extracted_on AND p.country IS NOT DISTINCT FROM last.country GROUP BY 1, 2
"""

SILVER_COMPACTION_SQL = f"""
WITH {SILVER}
SELECT nullif(country, '') AS country, count(*) AS n_rows FROM silver GROUP BY 1
"""
