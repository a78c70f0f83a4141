"""Small metadata files through Hadoop's FileSystem, read and written on the driver.

Table logs, ledgers and markers are a few bytes each; handling them on the
driver through the filesystem API of the path's scheme (HDFS, S3A, ABFS,
local) avoids starting a Spark job per log read.  Row data never goes
through here.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMA_FILE = "_schema.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty when it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        scanner = jvm.java.util.Scanner(stream, "UTF-8").useDelimiter("\\A")
        return scanner.next() if scanner.hasNext() else ""
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path`` through a temporary name and a rename.

    Readers list only final names, so they never see a half-written file;
    writing an existing final name fails instead of replacing it.
    """
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    if fs.exists(p):
        raise FileExistsError(path)
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + p.getName() + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise FileExistsError(path)


def delete(spark: SparkSession, path: str) -> None:
    """Remove ``path`` recursively; callers pass only folders they wrote themselves."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def save_schema(spark: SparkSession, table: str, schema: T.StructType, partition_by: list[str]) -> None:
    """Keep the schema of a Parquet table beside its data, once; readers of the data skip the file.

    Partition values are text in folder names, so their types are known from here alone.
    """
    path = f"{table}/{SCHEMA_FILE}"
    if not exists(spark, path):
        write_text(spark, path, json.dumps({"schema": schema.jsonValue(), "partition_by": partition_by}))


def saved_schema(spark: SparkSession, table: str) -> tuple[T.StructType, list[str]] | None:
    """The schema and partition columns saved with a table, if there are any."""
    path = f"{table}/{SCHEMA_FILE}"
    if not exists(spark, path):
        return None
    saved = json.loads(read_text(spark, path))
    return T.StructType.fromJson(saved["schema"]), saved["partition_by"]


def as_saved(df: DataFrame, table: str) -> DataFrame:
    """``df`` in the column order of the table it is appended to; an error if its columns or their types differ."""
    saved = saved_schema(df.sparkSession, table)
    if saved is None:
        return df
    kinds = {f.name: f.dataType for f in saved[0]}
    if kinds != {f.name: f.dataType for f in df.schema}:
        raise ValueError(f"columns or types differ from those of the table at {table}: {df.schema.simpleString()}")
    return df.select(*kinds)
