"""Raw-layer jobs: landing runs as raw objects, loading raw objects into bronze, backfills.

Raw objects are JSON arrays under ``raw/extracted_at=<date>/``.  Jobs that
start from the table of raw object writes first land each key's current
object as a file under its date prefix, then read prefixes with Spark's
JSON reader, so numbers keep their JSON spelling.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.functions import json as J
from tapline.operators import aggregates
from tapline.operators.archive import PageArchive
from tapline.operators.versions import VersionedTable
from tapline.plans import pipeline
from tapline.plans.common_sql import RUNS, typed_fields
from tapline.plans.quality import CURRENT_RAW
from tapline.session import new_workspace
from tapline.sources import fetchlog, raw, tables
from tapline.sources.fetchlog import DAY_KEYS

BRONZE_COLUMNS = ["extracted_on", "listing_id", "object_key", "pos", *J.RECORD_FIELDS]


# ---- raw objects from the table of writes -------------------------------------
def land_current(raw_extracts: DataFrame, lake: pipeline.Lake) -> DataFrame:
    """Land every key's current, loadable object; quarantine the rest.

    Each current object's content is checked once: the verdicts go to a small
    manifest (key, listing, day, reason) that the landing, the quarantine and
    every later step read instead of parsing the contents again.  Returns the
    landed objects' key, listing and day (one row per object).
    """
    spark = raw_extracts.sparkSession
    current = raw.current_objects(raw_extracts)
    manifest_path = f"{lake.root}/_manifest/raw_objects"
    with tables.large_values(spark):
        current.select(
            "object_key", "listing_id", "extracted_on", raw.object_problem(F.col("content")).alias("reason")
        ).write.mode("overwrite").parquet(manifest_path)
    manifest = spark.read.parquet(manifest_path)
    manifest.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(lake.quarantine("raw_objects"))
    ok = manifest.where(F.col("reason").isNull()).select("object_key", "listing_id", "extracted_on")
    with tables.large_values(spark):
        raw.land_objects(current.join(F.broadcast(ok.select("object_key")), "object_key", "left_semi")
                         .select("object_key", "content"), lake.raw)
    return ok


def _days(objects: DataFrame) -> list[str]:
    """The distinct extraction days of ``objects``, in order (one value per day)."""
    rows = objects.select(F.date_format("extracted_on", "yyyy-MM-dd").alias("d")).distinct().collect()
    return sorted(r.d for r in rows)


def _day_keys(days: list[str]) -> list[tuple]:
    return [(dt.date.fromisoformat(d),) for d in days]


def read_bronze_days(spark: SparkSession, lake: pipeline.Lake, days: list[str],
                     objects: DataFrame) -> DataFrame:
    """Elements of the raw objects under the ``days`` prefixes, as bronze rows (all text)."""
    recs = raw.read_raw_days(spark, lake.raw, days, schema=J.TEXT_RECORD)
    # One row per object, broadcast so that the records stay where they are.
    info = F.broadcast(objects.select("object_key", "listing_id", "extracted_on"))
    return recs.join(info, "object_key").select(*BRONZE_COLUMNS)


def raw_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each day's current raw objects into bronze, one appended version per day, in date order."""
    lake = pipeline.Lake(new_workspace(spark, "raw_to_bronze"))
    objects = land_current(tables.raw_extracts(spark, tables_dir), lake)
    days = _days(objects)
    bronze = VersionedTable(spark, lake.bronze)
    bronze.write_many(read_bronze_days(spark, lake, days, objects), ["extracted_on"], mode="append",
                      keys=_day_keys(days))
    return bronze.read()


def json_array_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current loadable raw objects read as JSON arrays with one inferred schema.

    A key whose values are all numbers reads as double; one with any string
    value reads as text and its numbers keep their JSON spelling.  Record
    fields come first in record order, other keys after them by name.
    """
    lake = pipeline.Lake(new_workspace(spark, "json_array_scan"))
    landed = land_current(tables.raw_extracts(spark, tables_dir), lake)
    scanned = raw.read_raw(spark, lake.raw, schema=J.TEXT_RECORD if landed.isEmpty() else None)
    df = raw.numbers_as_double(scanned, skip=("pos",))
    known = [c for c in J.RECORD_FIELDS if c in df.columns]
    others = sorted(c for c in df.columns if c not in known and c not in ("object_key", "pos"))
    return df.select("object_key", "pos", *known, *others)


def raw_by_date(spark: SparkSession, tables_dir: str, day: str = "2026-10-31") -> DataFrame:
    """The elements of every current loadable raw object of one day, record fields as text."""
    lake = pipeline.Lake(new_workspace(spark, "raw_by_date"))
    land_current(tables.raw_extracts(spark, tables_dir), lake)
    if not raw.day_exists(spark, lake.raw, day):
        return spark.createDataFrame([], J.TEXT_RECORD)
    df = raw.read_raw(spark, lake.raw, date=day, schema=J.TEXT_RECORD)
    return df.select(*J.RECORD_FIELDS)


# ---- restartable loading -------------------------------------------------------
class LoadStopped(RuntimeError):
    """Raised by a stop hook to interrupt a loader."""


class RawBronzeLoader:
    """Loads raw days into bronze one version per day; safe to stop and restart.

    The bronze version log is the record of finished loads: a day counts as
    loaded once its version is committed, and a restart skips those days.  A
    load interrupted before its commit left only files no version points to,
    so readers never see it and the restarted load replaces it.
    """

    def __init__(self, spark: SparkSession, lake: pipeline.Lake, objects: DataFrame):
        self.spark, self.lake, self.objects = spark, lake, objects
        self.bronze = VersionedTable(spark, lake.bronze)

    def finished(self) -> set[str]:
        return {v.tag for v in self.bronze.versions() if v.tag}

    def run(self, stop: Callable[[str, str], None] | None = None) -> list[str]:
        """Load every unfinished day in date order; ``stop(day, step)`` may raise to interrupt."""
        loaded = []
        done = self.finished()
        for day in _days(self.objects):
            if day in done:
                continue
            if stop:
                stop(day, "before")
            rows = read_bronze_days(self.spark, self.lake, [day], self.objects)
            self.bronze.write(rows, mode="append", tag=day, stop=(lambda: stop(day, "commit")) if stop else None)
            loaded.append(day)
        return loaded


def restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze after a loader stopped at several points and restarted until done, per object.

    The first attempt stops before its third day, the next one after writing
    the data of a day but before committing it; a final restart finishes.
    """
    lake = pipeline.Lake(new_workspace(spark, "restart_after_stop"))
    objects = land_current(tables.raw_extracts(spark, tables_dir), lake)
    days = _days(objects)
    stops = []
    if len(days) > 2:
        stops.append((days[2], "before"))
    if len(days) > 3:
        stops.append((days[3], "commit"))
    for point in stops + [None]:
        loader = RawBronzeLoader(spark, lake, objects)

        def stop(day, step, point=point):
            if point == (day, step):
                raise LoadStopped(f"stopped at {step} of {day}")

        try:
            loader.run(stop)
        except LoadStopped:
            continue
    table = VersionedTable(spark, lake.bronze)
    bronze = table.read() if table.versions() else read_bronze_days(spark, lake, [], objects)
    return bronze.groupBy("object_key").agg(F.count(F.lit(1)).alias("n_rows")).join(
        objects, "object_key"
    ).select("extracted_on", "listing_id", "n_rows")


# ---- backfill --------------------------------------------------------------------
def current_objects_by_day(objects: DataFrame) -> DataFrame:
    """For every day d with objects, each listing's object with the greatest day not after d.

    An object stays current from its day until the listing's next object; its
    span is expanded into calendar days and kept where some object's day is.
    One row per (d, listing), proportional to days times listings, built with
    a window over one listing's objects and an equi-join on the day.
    """
    w = Window.partitionBy("listing_id").orderBy("extracted_on")
    # One value: the last day any object has.
    last_day = objects.agg(F.max("extracted_on")).first()[0]
    spans = objects.select(
        "listing_id", "extracted_on", "object_key", F.lead("extracted_on").over(w).alias("_next"),
        F.lit(last_day).alias("_last"),
    )
    expanded = spans.select(
        "listing_id", "object_key",
        F.explode(F.sequence(
            F.col("extracted_on"), F.coalesce(F.date_sub(F.col("_next"), 1), F.col("_last"))
        )).alias("d"),
    )
    days = objects.select(F.col("extracted_on").alias("d")).distinct()
    return expanded.join(days, "d", "left_semi").select("d", "listing_id", "object_key")


def backfill_gold_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every raw day in date order: bronze, silver and gold get one version per day.

    Silver version d holds each listing's current object as of d; gold
    version d counts it.  All days are written in one job per layer, which
    gives the same versions as loading the days one after another.
    """
    lake = pipeline.Lake(new_workspace(spark, "backfill_gold_history"))
    objects = land_current(tables.raw_extracts(spark, tables_dir), lake)
    days = _days(objects)
    bronze = VersionedTable(spark, lake.bronze)
    bronze.write_many(read_bronze_days(spark, lake, days, objects), ["extracted_on"], mode="append",
                      keys=_day_keys(days))
    current = current_objects_by_day(objects)
    silver_rows = bronze.read().join(current.select("d", "object_key"), "object_key")
    silver = VersionedTable(spark, lake.silver)
    silver.write_many(silver_rows.drop("object_key", "pos"), ["d"], mode="append",
                      partition_by="country", drop_keys=["d"], each_overwrites=True, keys=_day_keys(days))
    per_day = silver.read_each(tagged_as="d").withColumn("d", F.to_date("d"))
    counts = aggregates.grouped_count(per_day, ["d", "brewery_type", "country"])
    gold = VersionedTable(spark, lake.gold)
    gold.write_many(counts, ["d"], mode="append", drop_keys=["d"], each_overwrites=True, keys=_day_keys(days))
    out = gold.read_each(tagged_as="extracted_on")
    return out.select(F.to_date("extracted_on").alias("extracted_on"), "brewery_type", "country", "count_id")


# ---- source -> raw ---------------------------------------------------------------
def source_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every listing-day's last successful run as a raw object; return its elements by page.

    The run's page bodies are archived with their page numbers first, and
    the raw object is written from the archive.  A report of reported and
    landed record counts per listing-day is written beside the raw layer.
    """
    lake = pipeline.Lake(new_workspace(spark, "source_to_raw"))
    meta, fetches = tables.listing_meta(spark, tables_dir), tables.page_fetches(spark, tables_dir)
    pages = pipeline.land_source(meta, fetches, lake)
    recs = fetchlog.explode_records(pages, [*DAY_KEYS, "page"])
    report = pages.groupBy(*DAY_KEYS).agg(
        F.sum(J.object_count(F.col("body"))).alias("landed"), F.first("total").alias("reported")
    )
    report.write.parquet(f"{lake.root}/reports/landed_counts")
    return recs


def raw_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land each listing-day's run as one JSON array object, then count each object's elements."""
    lake = pipeline.Lake(new_workspace(spark, "raw_landing"))
    meta, fetches = tables.listing_meta(spark, tables_dir), tables.page_fetches(spark, tables_dir)
    pages = pipeline.land_source(meta, fetches, lake)
    objects = pipeline.landed_objects(pages)
    back = raw.read_raw(spark, lake.raw, schema=J.TEXT_RECORD)
    counts = back.groupBy("object_key").agg(F.count(F.lit(1)).alias("n_records"))
    return objects.join(counts, "object_key", "left").select(
        "object_key", *DAY_KEYS, F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records")
    )


def extraction_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume landed runs after a stop: archived pages are reused, only the rest is taken anew.

    Stand-in stop: the good results of the first half of each landed run's
    planned pages were archived before it.  The resumed run plans its pages,
    reuses the archived ones of the same listing-day, takes the others from
    their results, and lands the day once every page is present.
    """
    lake = pipeline.Lake(new_workspace(spark, "extraction_resume"))
    meta, fetches = tables.listing_meta(spark, tables_dir), tables.page_fetches(spark, tables_dir)
    # Resolved once and kept: the stop, the resume and the report all read it.
    planned_path = f"{lake.root}/_planned/pages"
    fetchlog.landed_pages(meta, fetches).write.parquet(planned_path)
    planned = spark.read.parquet(planned_path)
    archive = PageArchive(spark, lake.archive)
    first_half = planned.where(F.col("page") <= F.floor(F.col("n_pages") / 2))
    archive.write(first_half.select(*DAY_KEYS, "page", "body"))
    archived = archive.read()
    wanted = planned.select("meta_id", "listing_name", "total", *DAY_KEYS, "page", "n_pages")
    reused = wanted.join(archived, [*DAY_KEYS, "page"]).withColumn("reused", F.lit(True))
    fetched = (
        planned.join(archived.select(*DAY_KEYS, "page"), [*DAY_KEYS, "page"], "left_anti")
        .select(*wanted.columns, "body")
        .withColumn("reused", F.lit(False))
    )
    pages = reused.select(*wanted.columns, "body", "reused").unionByName(fetched)
    complete = pages.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("_have"), F.first("n_pages").alias("_need")
    ).where(F.col("_have") == F.col("_need")).select(*DAY_KEYS)
    ready = pages.join(complete, DAY_KEYS, "left_semi")
    elements = ready.select(
        pipeline.object_key(F.col("listing_name"), F.col("extracted_on")).alias("object_key"),
        "page",
        F.posexplode_outer(J.element_texts(F.col("body"))).alias("pos", "element"),
    )
    raw.land_records(elements, lake.raw, order=["page", "pos"])
    return pages.select(
        *DAY_KEYS, "page", "reused", J.object_count(F.col("body")).cast("int").alias("n_records")
    )


# ---- the results in SQL ----------------------------------------------------------------
# Each constant states a job's result in plain SQL over the input tables.
SQL_STATED_JOBS = [
    "raw_to_bronze", "json_array_scan", "raw_by_date", "restart_after_stop", "backfill_gold_history",
    "source_to_raw", "raw_landing", "extraction_resume",
]

_VALID_ELEMENTS = f"""
{CURRENT_RAW},
el AS (SELECT object_key, listing_id, extracted_on, unnest(json_extract(content, '$[*]')) AS e,
              CAST(unnest(range(CAST(json_array_length(content) AS BIGINT))) AS INTEGER) AS pos
       FROM checked_raw WHERE reason IS NULL)"""

_TEXT_FIELDS = ", ".join(f"json_extract_string(e, '$.{f}') AS {f}" for f in J.RECORD_FIELDS)

RAW_TO_BRONZE_SQL = f"""
WITH {_VALID_ELEMENTS}
SELECT extracted_on, listing_id, object_key, pos, {_TEXT_FIELDS} FROM el
"""

JSON_ARRAY_SCAN_SQL = f"""
WITH {_VALID_ELEMENTS}
SELECT object_key, pos, {_TEXT_FIELDS} FROM el
"""

RAW_BY_DATE_SQL = f"""
WITH {_VALID_ELEMENTS}
SELECT {_TEXT_FIELDS} FROM el WHERE starts_with(object_key, 'raw/extracted_at=2026-10-31/')
"""

RESTART_AFTER_STOP_SQL = f"""
WITH {_VALID_ELEMENTS}
SELECT extracted_on, listing_id, count(*) AS n_rows FROM el GROUP BY object_key, extracted_on, listing_id
"""

BACKFILL_GOLD_HISTORY_SQL = f"""
WITH {_VALID_ELEMENTS},
objs AS (SELECT DISTINCT object_key, listing_id, extracted_on FROM el),
days AS (SELECT DISTINCT extracted_on AS d FROM objs),
cur AS (SELECT d.d, o.listing_id, arg_max(o.object_key, o.extracted_on) AS object_key
        FROM days d JOIN objs o ON o.extracted_on <= d.d GROUP BY 1, 2)
SELECT cur.d AS extracted_on, json_extract_string(e, '$.brewery_type') AS brewery_type,
       nullif(json_extract_string(e, '$.country'), '') AS country, count(json_extract_string(e, '$.id')) AS count_id
FROM cur JOIN el USING (object_key) GROUP BY 1, 2, 3
"""

SOURCE_TO_RAW_SQL = f"""
WITH {RUNS}
SELECT listing_id, extracted_on, page, CAST(pos AS INTEGER) AS pos, {typed_fields('e')} FROM landed_elements
"""

RAW_LANDING_SQL = f"""
WITH {RUNS}
SELECT 'raw/extracted_at=' || strftime(l.extracted_on, '%Y-%m-%d') || '/' || l.listing_name || '_'
         || strftime(l.extracted_on, '%Y-%m-%d') || '.json' AS object_key,
       l.listing_id, l.extracted_on, count(e.pos) AS n_records
FROM landed l LEFT JOIN landed_elements e USING (listing_id, extracted_on)
GROUP BY 1, 2, 3
"""

EXTRACTION_RESUME_SQL = f"""
WITH {RUNS}
SELECT listing_id, extracted_on, page, page <= floor(n_pages / 2) AS reused,
       CAST(json_array_length(body) AS INTEGER) AS n_records
FROM landed_pages
"""
