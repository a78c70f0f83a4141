"""Named tables stored at an explicit location, registered in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline.sources import files


def _known(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _has_data(spark: SparkSession, path: str) -> bool:
    return any(n == files.SCHEMA_FILE or not n.startswith(("_", ".")) for n in files.list_names(spark, path))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_location(spark: SparkSession, name: str, path: str) -> None:
    """Make a table written by another process known to this session's catalog.

    A catalog that has forgotten the table would otherwise replace the data at
    its location on append; registering it first keeps the rows there.  The types
    are those saved with the table, so partition values such as 007 stay text.
    """
    saved = files.saved_schema(spark, path)
    if saved is None:
        spark.catalog.createTable(name, path=path, source="parquet")
        return
    schema, partition_by = saved
    columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in schema)
    parts = f"PARTITIONED BY ({', '.join(map(_quoted, partition_by))})" if partition_by else ""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {parts} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)


def save_table(
    df: DataFrame,
    name: str,
    path: str,
    mode: str | None = None,
    partition_by: list[str] | str | None = None,
    fmt: str = "parquet",
) -> str:
    """Save ``df`` as table ``name`` stored at ``path``; returns ``path``.

    An append to a location that holds a table this session does not know
    registers that table first, so the earlier rows are kept.
    """
    spark = df.sparkSession
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    mode = (mode or "errorifexists").lower()
    if mode == "append" and not _known(spark, name) and _has_data(spark, path):
        register_location(spark, name, path)
    if mode == "append" and _known(spark, name):
        columns = spark.table(name).columns
        files.as_saved(df, path).select(*columns).write.insertInto(name)
        return path
    writer = df.write.format(fmt).option("path", path).mode(mode)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.saveAsTable(name)
    files.save_schema(spark, path, df.schema, parts)
    return path


def forget_table(spark: SparkSession, name: str) -> None:
    """Drop a table from this session's catalog; the files at its location stay."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
