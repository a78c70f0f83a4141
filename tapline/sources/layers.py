"""Layer addressing: (root, layer, name or date) -> location, read and write by format.

Formats: ``json`` (raw objects), ``parquet``, ``versioned`` (see
:mod:`tapline.operators.versions`) and ``table`` (a named table at a
location).  The writer applies the location rules and returns the location it
actually wrote:

* ``parquet``                        -> ``<root>/<layer>/<name>`` (partitioned or not)
* ``versioned``                      -> ``<root>/<layer>/<name>``, or ``...-<partition>``
* ``table``                          -> ``<root>/<layer>/<name>-table``, or ``...-table-<partition>``

Several partition columns are joined with ``-`` in the suffix.  Every table keeps
its schema beside its data, and is read with it: columns come back in their order
and partition values as they were written, '07' and '7' apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline.operators import catalog
from tapline.operators.versions import VersionedTable, check_version
from tapline.sources import files, raw

FORMATS = ("json", "parquet", "versioned", "table")


def layer_path(root: str, layer: str, name: str | None = None, date: str | None = None) -> str:
    """Location of a table, or of one extraction date of the raw layer."""
    root = root.rstrip("/")
    if layer == "raw" and name is None:
        if date is None:
            raise ValueError("A raw read needs a date or a name")
        return f"{root}/raw/extracted_at={date}"
    if name is None:
        raise ValueError(f"layer {layer!r} is read by table name, and none was given")
    return f"{root}/{layer}/{name}"


def versioned_location(root: str, layer: str, name: str, partition_by: list[str] | None = None) -> str:
    """Where a versioned table lives: ``<name>``, or ``<name>-<cols>`` when partitioned."""
    path = layer_path(root, layer, name)
    return f"{path}-{'-'.join(partition_by)}" if partition_by else path


def _parts(partition_by) -> list[str]:
    if partition_by is None:
        return []
    return [partition_by] if isinstance(partition_by, str) else list(partition_by)


def read_layer(
    spark: SparkSession,
    fmt: str,
    root: str,
    layer: str,
    name: str | None = None,
    date: str | None = None,
    version: int | None = None,
    table_name: str | None = None,
    partition_by: list[str] | str | None = None,
) -> DataFrame:
    """Read a table by layer address; ``version`` applies to versioned tables only.

    The location rules put the partition columns in the folder name of versioned
    and named tables.  The reader finds that folder; ``partition_by`` is needed
    only where a table was written by different columns into several folders.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; known are {', '.join(FORMATS)}")
    if version is not None:
        check_version(version)
        if fmt != "versioned":
            raise ValueError("Only versioned tables take a version")
    if fmt == "json":
        if layer == "raw" and name is None:
            layer_path(root, layer, name, date)
            return raw.read_raw(spark, f"{root.rstrip('/')}/raw", date=date).drop("object_key", "pos")
        return spark.read.option("multiLine", True).option("mode", "FAILFAST").json(
            layer_path(root, layer, name, date)
        )
    path = layer_path(root, layer, name, date)
    if fmt == "parquet":
        return _read_saved(spark, path)
    if fmt == "versioned":
        return VersionedTable(spark, _found(spark, fmt, path, _parts(partition_by))).read(version)
    if table_name:
        return spark.table(table_name)
    return _read_saved(spark, _found(spark, fmt, f"{path}-table", _parts(partition_by)))


def _partition_columns(spark: SparkSession, fmt: str, path: str) -> list[str] | None:
    """The columns that the table at ``path`` is partitioned by; None if there is no such table."""
    if fmt == "versioned":
        versions = VersionedTable(spark, path).versions()
        return list(versions[-1].partition_by) if versions else None
    saved = files.saved_schema(spark, path)
    return saved[1] if saved else None


def _found(spark: SparkSession, fmt: str, path: str, parts: list[str]) -> str:
    """The table's folder: ``path``, or the one that has the partition columns in its name as well."""
    if parts:
        return f"{path}-{'-'.join(parts)}"
    if _partition_columns(spark, fmt, path) is not None:
        return path
    layer, name = path.rsplit("/", 1)
    others = {f"{layer}/{n}": n[len(name) + 1 :] for n in files.list_names(spark, layer) if n.startswith(f"{name}-")}
    found = [p for p, suffix in others.items() if "-".join(_partition_columns(spark, fmt, p) or []) == suffix]
    if len(found) > 1:
        raise ValueError(f"{path} was written by different columns ({', '.join(found)}); say which by partition_by")
    return found[0] if found else path


def _read_saved(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table with the schema saved beside it; one written elsewhere is read as Spark infers it."""
    saved = files.saved_schema(spark, path)
    if saved is None:
        return spark.read.parquet(path)
    return spark.read.schema(saved[0]).parquet(path).select(*saved[0].names)


def write_layer(
    df: DataFrame,
    fmt: str,
    root: str,
    layer: str,
    name: str,
    mode: str | None = None,
    partition_by: list[str] | str | None = None,
    table_name: str | None = None,
) -> str:
    """Write ``df`` by layer address and format; returns the location written."""
    if fmt not in ("parquet", "versioned", "table"):
        raise ValueError(
            f"cannot write format {fmt!r}: choose parquet, versioned or table"
        )
    parts = _parts(partition_by)
    path = layer_path(root, layer, name)
    suffix = "-".join(parts)
    if fmt == "parquet":
        saved = files.saved_schema(df.sparkSession, path)
        mode = (mode or "errorifexists").lower()
        if saved and mode == "append":
            df, parts = files.as_saved(df, path), saved[1]
        # Rows of one partition come together, a large one in several tasks: few files for each.
        writer = (df.hint("rebalance", *parts) if parts else df).write.mode(mode)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(path)
        files.save_schema(df.sparkSession, path, df.schema, parts)
        return path
    if fmt == "versioned":
        target = f"{path}-{suffix}" if parts else path
        VersionedTable(df.sparkSession, target).write(df, mode=mode, partition_by=parts or None)
        return target
    target = f"{path}-table-{suffix}" if parts else f"{path}-table"
    catalog.save_table(df, table_name or name.replace("-", "_"), target, mode, parts or None)
    return target
