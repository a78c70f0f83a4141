"""The raw layer: dated JSON array objects, one per listing-day.

Objects live under ``<raw>/extracted_at=<date>/object=<name>/``, each object a
folder holding one text file with the JSON array.  Writing one folder per
object lets many executors land objects in parallel, and dynamic partition
overwrite replaces exactly the objects a run rewrites.  The logical object key
is ``raw/extracted_at=<date>/<name>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.functions import json as J

KEY_PATTERN = r"^raw/extracted_at=([^/]+)/(.+)$"

# JSON text cannot hold this character, so an object between two of them is one
# whole file, read once.  With the option multiLine Spark would go back to the file
# for the spelling of every number that is read as text.
RECORD_SEPARATOR = "\x1e"


def current_objects(writes: DataFrame) -> DataFrame:
    """Each object key's current write: the latest by written_at, then object_version.

    The latest marker per key is a small aggregate over the write times only,
    one row per object, and is broadcast to the writes.  What is current is then
    dealt out by key, since a single task often reads a whole file of large contents.
    """
    marker = F.struct("written_at", "object_version")
    latest = writes.groupBy("object_key").agg(F.max(marker).alias("_m"))
    return (
        writes.join(F.broadcast(latest), "object_key")
        .where(marker == F.col("_m"))
        .select(*writes.columns)
        .repartition("object_key")
    )


def object_problem(content: Column) -> Column:
    """Why a raw object cannot load: invalid_json, empty or not_array; null when it can."""
    return F.when(J.object_count(content) == 0, F.lit("empty")).otherwise(J.body_problem(content))


def split_objects(objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split current objects into loadable ones and rejected ones with a reason."""
    checked = objects.withColumn("reason", object_problem(F.col("content")))
    return checked.where(F.col("reason").isNull()).drop("reason"), checked.where(
        F.col("reason").isNotNull()
    )


def key_parts(key: Column) -> tuple[Column, Column]:
    return F.regexp_extract(key, KEY_PATTERN, 1), F.regexp_extract(key, KEY_PATTERN, 2)


def land_objects(objects: DataFrame, raw_root: str) -> None:
    """Write objects (``object_key``, ``content``) as files under their date prefix.

    Each object becomes one file; rewriting an object replaces only its own
    folder, so a rerun of one listing-day leaves the others untouched.
    """
    day, name = key_parts(F.col("object_key"))
    (
        objects.select(day.alias("extracted_at"), name.alias("object"), F.col("content"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("extracted_at", "object")
        .text(raw_root)
    )


def land_records(records: DataFrame, raw_root: str, order: list[str]) -> None:
    """Land records as JSON arrays, one object per ``object_key``, in ``order``.

    ``records`` has ``object_key`` plus one ``element`` column of JSON object
    text.  Each element is written as one line of the array, so an object is
    streamed to its file by one task without being gathered into one value.
    A null ``element`` only names its object; an object with no other rows
    becomes an empty array.
    """
    day, name = key_parts(F.col("object_key"))
    place, filled = ["extracted_at", "object"], F.col("element").isNotNull()
    # The window deals each object to one task, elements first, and adaptive
    # execution may not split what a window needs together.
    in_object = Window.partitionBy(*place).orderBy(F.desc("_filled"), *order)
    lines = (
        records.withColumn("extracted_at", day).withColumn("object", name).withColumn("_filled", filled)
        .select(
            *place, "_filled", *order, "element",
            F.row_number().over(in_object).alias("_nth"),
            F.coalesce(F.lead("_filled").over(in_object), F.lit(False)).alias("_more"),
        )
        .where(filled | (F.col("_nth") == 1))
        .sortWithinPartitions(*place, "_nth")
        .select(
            *place,
            F.when(~filled, F.lit("[]")).otherwise(F.concat(
                F.when(F.col("_nth") == 1, F.lit("[")).otherwise(F.lit(" ")),
                F.col("element"),
                F.when(F.col("_more"), F.lit(",")).otherwise(F.lit("]")),
            )).alias("line"),
        )
    )
    (
        lines.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("extracted_at", "object")
        .text(raw_root)
    )


def read_raw(
    spark: SparkSession,
    raw_root: str,
    date: str | None = None,
    as_text: bool = False,
    schema: T.StructType | None = None,
    dates: list[str] | None = None,
) -> DataFrame:
    """Read raw objects as JSON arrays of any number of lines, one row per element.

    With ``date`` only that day's prefix is listed and read.  The schema is
    inferred over every object read unless given; with ``as_text`` every
    scalar is read as text and numbers keep their JSON spelling.  A truncated
    object fails the read instead of becoming a corrupt-record row.  Adds
    ``object_key`` and ``pos`` (0-based position in the array).
    """
    reader = (
        spark.read.option("lineSep", RECORD_SEPARATOR)
        .option("mode", "FAILFAST")
        .option("basePath", raw_root)
    )
    if as_text:
        reader = reader.option("primitivesAsString", True)
    if schema is not None:
        reader = reader.schema(
            T.StructType(
                list(schema.fields)
                + [T.StructField("extracted_at", T.StringType()), T.StructField("object", T.StringType())]
            )
        )
    if dates is not None:
        path = [f"{raw_root}/extracted_at={d}" for d in dates]
    else:
        path = [raw_root if date is None else f"{raw_root}/extracted_at={date}"]
    df = reader.json(path)
    fields = [c for c in df.columns if c not in ("extracted_at", "object", "_corrupt_record")]
    if not fields:
        raise ValueError(f"no JSON records found under {path}")
    key = F.concat(
        F.lit("raw/extracted_at="), F.col("extracted_at").cast("string"), F.lit("/"), F.col("object")
    )
    # An object is read whole, in order, by one task, so its rows
    # carry rising ids: a row's position is its id minus the file's first.
    by_file = Window.partitionBy("_file")
    rows = df.withColumn("_file", F.col("_metadata.file_path")).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    return rows.withColumn("_first", F.min("_row").over(by_file)).select(
        key.alias("object_key"),
        (F.col("_row") - F.col("_first")).cast("int").alias("pos"),
        *fields,
    )


def read_raw_days(
    spark: SparkSession, raw_root: str, days: list[str], schema: T.StructType | None = None
) -> DataFrame:
    """Read the raw objects under the ``raw/extracted_at=<day>/`` prefixes of ``days`` only."""
    if not days and schema is None:
        raise ValueError("no days to read")
    if not days:
        return spark.createDataFrame([], "object_key string, pos int").select(
            "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        )
    return read_raw(spark, raw_root, dates=list(days), as_text=True, schema=schema)


def day_exists(spark: SparkSession, raw_root: str, day: str) -> bool:
    """Whether the raw layer has a prefix for ``day``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{raw_root}/extracted_at={day}")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def has_files(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` exists and holds at least one data file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def numbers_as_double(df: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """Cast columns inferred as integral or decimal JSON numbers to double (except ``skip``)."""
    cols = []
    for f in df.schema.fields:
        if f.name not in skip and isinstance(f.dataType, (T.LongType, T.IntegerType, T.DecimalType)):
            cols.append(F.col(f.name).cast("double").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
