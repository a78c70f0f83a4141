"""Structured Streaming jobs over arriving request logs, loads and raw object writes.

Each job reads Parquet files as they arrive in a source folder, keeps its
progress and state in a checkpoint folder, and writes each micro-batch with
``foreachBatch`` into a folder named after the batch id, so a batch that is
retried after a failure overwrites its own output instead of adding to it.
Results are read back as *merge on read*: the latest batch's row per key.

``run_available`` processes everything present and stops; calling it again
with the same checkpoint resumes after the last committed batch, so a restart
neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.functions import json as J
from tapline.sources import fetchlog, files, raw

def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


FETCH_SCHEMA = _schema(
    ("fetch_id", T.LongType()), ("listing_id", T.LongType()), ("extracted_on", T.DateType()),
    ("page", T.LongType()), ("per_page", T.LongType()), ("status", T.IntegerType()),
    ("fetched_at", T.TimestampNTZType()), ("from_cache", T.BooleanType()), ("elapsed_ms", T.IntegerType()),
    ("body", T.StringType()),
)
RAW_WRITE_SCHEMA = _schema(
    ("object_version", T.LongType()), ("object_key", T.StringType()), ("listing_id", T.LongType()),
    ("extracted_on", T.DateType()), ("written_at", T.TimestampNTZType()), ("content", T.StringType()),
)
MARKER_SCHEMA = _schema(
    ("object_key", T.StringType()), ("written_at", T.TimestampNTZType()), ("object_version", T.LongType()),
)
HOURLY_SCHEMA = _schema(
    ("window_start", T.TimestampNTZType()), ("window_end", T.TimestampNTZType()),
    ("status", T.IntegerType()), ("n_fetches", T.LongType()),
)

# Rows may arrive this far behind the latest event time already seen.
LATENESS = "48 hours"


def read_arrivals(spark: SparkSession, source_dir: str, schema: T.StructType,
                  files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files arriving in ``source_dir``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def run_available(stream: DataFrame, batch_fn, checkpoint: str, mode: str = "append") -> None:
    """Process every file present now in micro-batches, then stop."""
    q = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _batch_write(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batch folders of ``path`` with the ``batch`` column, or an empty frame."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as e:  # an empty stream never created the folder
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], full)
        raise


# ---- pages -> bronze -------------------------------------------------------------
BRONZE_PAGE_KEYS = ["fetch_id", "listing_id", "extracted_on", "page"]


EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def as_instant(wall_clock: str) -> F.Column:
    """A wall-clock timestamp as an event-time instant, read as UTC.

    Watermarks need instants; reading the wall clock as UTC keeps hours and
    days aligned to the wall clock whatever the session's time zone.
    """
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, {wall_clock})"))


def as_wall_clock(instant: str) -> F.Column:
    """The inverse of :func:`as_instant`, for the instant column named ``instant``."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({instant}), {EPOCH})")


def new_fetches(stream: DataFrame) -> DataFrame:
    """Fetches whose fetch_id was not seen before (state kept within the lateness bound).

    Adds ``event_time``, the fetch time as an instant, which carries the watermark.
    """
    timed = stream.withColumn("event_time", as_instant("fetched_at"))
    return timed.withWatermark("event_time", LATENESS).dropDuplicatesWithinWatermark(["fetch_id"])


def pages_to_bronze(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Append every new usable page's elements to bronze; quarantine unusable fetches.

    Returns bronze as it stands after the files present have streamed.
    """
    from tapline.plans.fetch import quarantine_reason

    bronze, quarantine = f"{root}/bronze/pages", f"{root}/quarantine/pages"

    def batch(df: DataFrame, batch_id: int) -> None:
        checked = df.withColumn(
            "_reason", quarantine_reason(F.col("status"), F.col("body"))
        )
        good = checked.where(F.col("_reason").isNull())
        rows = fetchlog.explode_records(good, BRONZE_PAGE_KEYS)
        _batch_write(rows, bronze, batch_id)
        _batch_write(
            checked.where(F.col("_reason").isNotNull()).select(*BRONZE_PAGE_KEYS, F.col("_reason").alias("reason")),
            quarantine, batch_id,
        )

    # No watermark here: a fetch counts however late it arrives, so every id stays known.
    stream = read_arrivals(spark, source_dir, FETCH_SCHEMA).dropDuplicates(["fetch_id"])
    run_available(stream, batch, f"{root}/_checkpoints/pages_to_bronze")
    sample = fetchlog.explode_records(
        spark.createDataFrame([], FETCH_SCHEMA), BRONZE_PAGE_KEYS
    )
    return _read_batches(spark, bronze, sample.schema).drop("batch")


# ---- hourly fetch counts ------------------------------------------------------------
def hourly_fetch_counts(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Fetches per one-hour event-time window and status, late rows allowed within the bound."""
    out = f"{root}/gold/hourly_fetch_counts"
    stream = new_fetches(read_arrivals(spark, source_dir, FETCH_SCHEMA))
    counts = stream.groupBy(F.window("event_time", "1 hour"), "status").agg(
        F.count(F.lit(1)).alias("n_fetches")
    ).select(
        F.col("window.start").alias("_start"), F.col("window.end").alias("_end"), "status", "n_fetches",
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        _batch_write(df.select(
            as_wall_clock("_start").alias("window_start"),
            as_wall_clock("_end").alias("window_end"), "status", "n_fetches",
        ), out, batch_id)

    run_available(counts, batch, f"{root}/_checkpoints/hourly_fetch_counts", mode="update")
    rows = latest_per_key(_read_batches(spark, out, HOURLY_SCHEMA), ["window_start", "status"])
    return rows.select(*HOURLY_SCHEMA.names)


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from the latest batch that emitted it."""
    cols = [c for c in rows.columns if c not in keys and c != "batch"]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("r"))
    return best.select(*keys, *[F.col("r").getField(c).alias(c) for c in cols])


# ---- daily gold ------------------------------------------------------------------------
def daily_gold(spark: SparkSession, source_dir: str, root: str, schema: T.StructType) -> DataFrame:
    """Per extraction day and (brewery_type, country), rows with a non-null id, kept current.

    A load landing late updates its own day's counts; the kept result is the
    latest count emitted for each key.
    """
    out = f"{root}/gold/daily"
    stream = read_arrivals(spark, source_dir, schema)
    counts = stream.groupBy("extracted_on", "brewery_type", "country").agg(
        F.count("id").alias("count_id")
    )
    run_available(counts, lambda df, i: _batch_write(df, out, i),
                  f"{root}/_checkpoints/daily_gold", mode="update")
    return latest_per_key(
        _read_batches(spark, out, counts.schema), ["extracted_on", "brewery_type", "country"]
    )


# ---- raw writes -> bronze upsert ------------------------------------------------------
BRONZE_RAW_COLUMNS = ["object_key", "listing_id", "extracted_on", "pos", *J.RECORD_FIELDS]


def raw_upsert(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Keep bronze equal to each key's newest loadable raw write.

    Each batch checks its contents once, spread by key over many tasks; the
    later steps read the verdicts, which hold no contents.  It keeps, per key,
    its newest write; a loadable one newer than the key's loaded write is
    landed as a raw object, read back as text and stored with its write
    marker.  After the rows, the batch writes the full table of current
    markers (one row per key), so each batch reads only the previous batch's
    markers, not the whole history.  Readers take, per key, only the rows of
    its current marker, so a key's rows are replaced in one step.
    """
    rows_path, markers_path = f"{root}/bronze/raw_rows", f"{root}/bronze/raw_markers"
    quarantine, verdicts = f"{root}/quarantine/raw_writes", f"{root}/_manifest/raw_writes"
    marker_schema = MARKER_SCHEMA

    def batch(df: DataFrame, batch_id: int) -> None:
        _batch_write(df.repartition("object_key").select(
            *marker_schema.names, "listing_id", "extracted_on", raw.object_problem(F.col("content")).alias("reason"),
        ), verdicts, batch_id)
        checked = spark.read.parquet(f"{verdicts}/batch={batch_id}")
        _batch_write(checked.where(F.col("reason").isNotNull()).select(
            "object_key", "object_version", "written_at", "reason"), quarantine, batch_id)
        newest = raw.current_objects(checked.where(F.col("reason").isNull()).drop("reason"))
        previous = latest_markers(spark, markers_path, before=batch_id)
        loaded = previous.select("object_key", F.struct("written_at", "object_version").alias("m"))
        fresh = newest.join(loaded, "object_key", "left").where(
            F.col("m").isNull() | (F.struct("written_at", "object_version") > F.col("m"))
        ).drop("m")
        contents = df.join(F.broadcast(fresh.select(*marker_schema.names)), marker_schema.names, "left_semi")
        stage = f"{root}/_stage/batch={batch_id}"
        raw.land_objects(contents.select("object_key", "content").repartition("object_key"), stage)
        current = previous.unionByName(fresh.select(*marker_schema.names)).groupBy("object_key").agg(
            F.max(F.struct("written_at", "object_version")).alias("m")
        ).select("object_key", "m.written_at", "m.object_version")
        if not raw.has_files(spark, stage):
            _batch_write(current, markers_path, batch_id)
            return
        recs = raw.read_raw(spark, stage, schema=J.TEXT_RECORD)
        # One row per object, broadcast so that the records stay where they are.
        marked = recs.join(F.broadcast(fresh), "object_key")
        _batch_write(marked.select(*BRONZE_RAW_COLUMNS, "written_at", "object_version"), rows_path, batch_id)
        _batch_write(current, markers_path, batch_id)

    stream = read_arrivals(spark, source_dir, RAW_WRITE_SCHEMA)
    run_available(stream, batch, f"{root}/_checkpoints/raw_upsert")
    return current_raw_rows(spark, rows_path, markers_path, marker_schema)


def latest_markers(spark: SparkSession, markers_path: str, before: int | None = None) -> DataFrame:
    """The current-marker table written by the latest finished batch (before ``before``)."""
    done = []
    for name in files.list_names(spark, markers_path):
        if name.startswith("batch=") and files.exists(spark, f"{markers_path}/{name}/_SUCCESS"):
            b = int(name[len("batch="):])
            if before is None or b < before:
                done.append(b)
    if not done:
        return spark.createDataFrame([], MARKER_SCHEMA)
    return spark.read.schema(MARKER_SCHEMA).parquet(f"{markers_path}/batch={max(done)}")


def current_raw_rows(spark: SparkSession, rows_path: str, markers_path: str,
                     marker_schema: T.StructType) -> DataFrame:
    """Bronze rows of each key's newest loaded write."""
    markers = latest_markers(spark, markers_path)
    newest = markers.select("object_key", F.struct("written_at", "object_version").alias("m"))
    row_schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in ["object_key"]]
        + [T.StructField("listing_id", T.LongType()), T.StructField("extracted_on", T.DateType()),
           T.StructField("pos", T.IntegerType())]
        + [T.StructField(c, T.StringType()) for c in J.RECORD_FIELDS]
        + [T.StructField("written_at", T.TimestampNTZType()), T.StructField("object_version", T.LongType())]
    )
    rows = _read_batches(spark, rows_path, row_schema)
    keep = rows.join(newest, "object_key").where(
        F.struct("written_at", "object_version") == F.col("m")
    )
    return keep.select(*BRONZE_RAW_COLUMNS)
