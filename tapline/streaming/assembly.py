"""Extraction runs put together while their requests stream in.

Metadata requests and page fetches arrive as two streams.  A run lands as soon
as its last planned page has arrived; one whose pages stay away for longer
than ``PATIENCE`` after its request expires, and its missing pages are reported.

Usable pages are staged first, bodies included.  The keyed state of a
listing-day holds only numbers: its requests, and which page came when.  It is
dropped once the watermark of both streams has passed its last run.  A run's
row is written again whenever it changes, so a request that arrives after its
pages, or after those of the run before it, still ends up with its own pages:
readers take each run's latest row, and its records only while it counts as landed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.functions import json as J
from tapline.sources import fetchlog, raw
from tapline.streaming import jobs

PATIENCE_MINUTES = 20
_PATIENCE = PATIENCE_MINUTES * 60 * 1_000_000

META_SCHEMA = T.StructType([
    T.StructField("meta_id", T.LongType()), T.StructField("listing_id", T.LongType()),
    T.StructField("listing_name", T.StringType()), T.StructField("extracted_on", T.DateType()),
    T.StructField("requested_at", T.TimestampNTZType()), T.StructField("status", T.IntegerType()),
    T.StructField("total", T.StringType()), T.StructField("per_page", T.StringType()),
])
STAGED = "fetch_id long, listing_id long, page long, fetched_at timestamp_ntz, n_records long, body string, extracted_on date"
RUN_ROW = (
    "listing_id long, extracted_on date, meta_id long, planned long, arrived long, outcome string, "
    "landed_micros long, n_records long, fetch_ids array<long>, missing array<struct<first: long, last: long>>"
)


def _micros(wall_clock: str) -> F.Column:
    return F.expr(f"timestampdiff(MICROSECOND, {jobs.EPOCH}, {wall_clock})")


# ---- one listing-day ---------------------------------------------------------------
def missing_ranges(planned: int, arrived: list[int]) -> list[dict]:
    """The pages of 1..planned not in the ascending ``arrived``, as ranges, so a huge plan stays small."""
    gaps, start = [], 1
    for page in [*arrived, planned + 1]:
        if page > start:
            gaps.append({"first": start, "last": page - 1})
        start = page + 1
    return gaps


def run_states(requests: dict, fetches: dict, watermark: int) -> list[dict]:
    """What is known of each run of a listing-day.

    ``requests`` maps meta_id to (request time, planned pages), ``fetches``
    fetch_id to (page, fetch time, records); times are microseconds.  Nothing
    earlier than ``watermark`` can still arrive.
    """
    order = sorted((at, int(meta_id), planned) for meta_id, (at, planned) in requests.items())
    out = []
    for i, (at, meta_id, planned) in enumerate(order):
        until = order[i + 1][0] if i + 1 < len(order) else float("inf")
        first: dict[int, tuple] = {}
        for fetch_id, (page, fetched, n) in fetches.items():
            if 1 <= page <= planned and at <= fetched < until and fetched <= at + _PATIENCE:
                first[page] = min(first.get(page, (fetched, int(fetch_id), n)), (fetched, int(fetch_id), n))
        pages = sorted(first)
        landed = 0 < planned == len(pages)
        out.append({
            "meta_id": meta_id, "planned": planned, "arrived": len(pages),
            "outcome": "invalid" if planned == 0 else "landed" if landed
                       else "expired" if watermark >= at + _PATIENCE else "open",
            "landed_micros": max(f[0] for f in first.values()) if landed else 0,
            "n_records": sum(f[2] for f in first.values()) if landed else 0,
            "fetch_ids": [first[p][1] for p in pages] if landed else [],
            "missing": [] if landed else missing_ranges(planned, pages),
        })
    return out


def _advance(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Take up a listing-day's new requests and pages; emit the runs that changed."""
    requests, fetches, sent = json.loads(state.get[0]) if state.exists else ({}, {}, {})
    if not state.hasTimedOut:
        for frame in frames:
            for r in frame.itertuples(index=False):
                if r.is_request:
                    requests[str(r.number)] = (int(r.at), int(r.pages))
                else:
                    fetches[str(r.number)] = (int(r.pages), int(r.at), int(r.n_records))
    watermark = state.getCurrentWatermarkMs()
    runs = run_states(requests, fetches, watermark * 1000)
    changed = []
    for run in runs:
        mark = [run["outcome"], run["arrived"], run["fetch_ids"]]
        if sent.get(str(run["meta_id"])) != mark:
            sent[str(run["meta_id"])] = mark
            changed.append({"listing_id": key[0], "extracted_on": key[1], **run})
    # The next moment at which a run expires, or the state is of no more use.
    ends = [(at + _PATIENCE) // 1000 + 1 for at, _ in requests.values()] + [f[1] // 1000 + 1 for f in fetches.values()]
    ahead = [e for e in ends if e > watermark]
    if ahead:
        state.update((json.dumps([requests, fetches, sent]),))
        state.setTimeoutTimestamp(min(ahead))
    elif state.exists:
        state.remove()
    if changed:
        yield pd.DataFrame(changed)


# ---- the streams ----------------------------------------------------------------------
def _stage_pages(spark: SparkSession, fetches_dir: str, root: str) -> None:
    """Append every usable fetch that has arrived to the staged pages, exactly once."""
    n = J.object_count(F.col("body")).cast("long")
    usable = jobs.read_arrivals(spark, fetches_dir, jobs.FETCH_SCHEMA).where(F.col("status") == 200).select(
        "fetch_id", "listing_id", "page", "fetched_at", n.alias("n_records"), "body", "extracted_on",
    ).where(F.col("n_records").isNotNull())
    query = (
        usable.writeStream.format("parquet").partitionBy("extracted_on")
        .option("path", f"{root}/staged/pages")
        .option("checkpointLocation", f"{root}/_checkpoints/staged_pages")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def _events(spark: SparkSession, requests_dir: str, root: str) -> DataFrame:
    """Requests and staged pages as one stream.  Its watermark is that of the stream further behind."""
    requests = jobs.read_arrivals(spark, requests_dir, META_SCHEMA).select(
        *fetchlog.DAY_KEYS, F.lit(True).alias("is_request"), F.col("meta_id").alias("number"),
        _micros("requested_at").alias("at"), fetchlog.planned_pages().alias("pages"),
        F.lit(0).cast("long").alias("n_records"), jobs.as_instant("requested_at").alias("event_time"),
    ).withWatermark("event_time", jobs.LATENESS)
    staged = spark.readStream.schema(STAGED).parquet(f"{root}/staged/pages")
    pages = staged.select(
        *fetchlog.DAY_KEYS, F.lit(False).alias("is_request"), F.col("fetch_id").alias("number"),
        _micros("fetched_at").alias("at"), F.col("page").alias("pages"), "n_records",
        jobs.as_instant("fetched_at").alias("event_time"),
    ).withWatermark("event_time", jobs.LATENESS)
    return requests.unionByName(pages)


def _object_key() -> F.Column:
    return F.concat(F.lit("raw/extracted_at="), F.date_format("extracted_on", "yyyy-MM-dd"),
                    F.lit("/run_"), F.col("meta_id").cast("string"), F.lit(".json"))


def _land(spark: SparkSession, landed: DataFrame, root: str) -> None:
    """Write each landed run's records as one raw object, by page, then position."""
    wanted = landed.select("extracted_on", "meta_id", F.posexplode("fetch_ids").alias("nth", "fetch_id"))
    staged = spark.read.schema(STAGED).parquet(f"{root}/staged/pages").select("extracted_on", "fetch_id", "body")
    # Copies of a logged fetch share its id; one of them is enough.
    pages = wanted.join(staged, ["extracted_on", "fetch_id"]).groupBy("extracted_on", "meta_id", "nth").agg(
        F.first("body").alias("body"))
    elements = pages.select(_object_key().alias("object_key"), "nth",
                            F.posexplode_outer(J.element_texts(F.col("body"))).alias("pos", "element"))
    raw.land_records(elements, f"{root}/raw", ["nth", "pos"])


def assemble_runs(spark: SparkSession, requests_dir: str, fetches_dir: str, root: str) -> DataFrame:
    """Take up what has arrived in both folders; returns each run's row as it stands (see :func:`runs_so_far`)."""
    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        landed = df.where(F.col("outcome") == "landed")
        if not landed.isEmpty():
            _land(spark, landed, root)
        jobs._batch_write(df, f"{root}/runs", batch_id)
        df.unpersist()

    _stage_pages(spark, fetches_dir, root)
    changes = _events(spark, requests_dir, root).groupBy(*fetchlog.DAY_KEYS).applyInPandasWithState(
        _advance, RUN_ROW, "known string", "update", "EventTimeTimeout",
    )
    jobs.run_available(changes, batch, f"{root}/_checkpoints/runs", mode="update")
    return runs_so_far(spark, root)


def runs_so_far(spark: SparkSession, root: str) -> DataFrame:
    """One row per metadata request; ``outcome`` is landed, expired, invalid or still open."""
    schema = spark.createDataFrame([], RUN_ROW).schema
    rows = jobs.latest_per_key(jobs._read_batches(spark, f"{root}/runs", schema), ["meta_id"])
    landed_at = F.expr(f"timestampadd(MICROSECOND, landed_micros, {jobs.EPOCH})")
    landed = F.col("outcome") == "landed"
    return rows.select(
        "meta_id", *fetchlog.DAY_KEYS, "planned", "arrived", "outcome", F.when(landed, landed_at).alias("landed_at"),
        F.when(landed, F.col("n_records")).alias("n_records"), "missing",
    )


def close_runs(runs: DataFrame) -> DataFrame:
    """The runs once both streams have ended: what is still open can't be completed any more."""
    return runs.withColumn("outcome", F.when(F.col("outcome") == "open", "expired").otherwise(F.col("outcome")))


def missing_pages(runs: DataFrame) -> DataFrame:
    """The ranges of pages that expired runs lack: meta_id, first, last."""
    return runs.where(F.col("outcome") == "expired").select("meta_id", F.inline("missing"))


def landed_records(spark: SparkSession, root: str) -> DataFrame:
    """The records of all landed runs as text: meta_id, pos and the record fields."""
    landed = runs_so_far(spark, root).where(F.col("outcome") == "landed").select(
        "meta_id", _object_key().alias("object_key"))
    if not raw.has_files(spark, f"{root}/raw"):
        records = spark.createDataFrame([], "object_key string, pos int").select(
            "*", *[F.lit(None).cast("string").alias(f) for f in J.RECORD_FIELDS])
    else:
        records = raw.read_raw(spark, f"{root}/raw", schema=J.TEXT_RECORD)
    return records.join(landed, "object_key").select("meta_id", "pos", *J.RECORD_FIELDS)
