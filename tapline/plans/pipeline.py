"""The lake's stages: source -> raw -> bronze -> silver -> gold.

* **extract**: request each listing's metadata and pages from the server, or from
  the archive where it has them, and keep the request logs.
* **land_source**: resolve each listing-day's landed run from the request
  logs, archive its page bodies with their page numbers, and land one JSON
  array object per listing-day under ``raw/extracted_at=<date>/``.  A failed
  run lands nothing; a rerun replaces only its own listing-day.
* **load_landed**: read the raw objects of each landing and append them to
  bronze, one version per extraction day.
* **refresh_silver**: replace silver, partitioned by country, with each
  listing's latest load; earlier silver versions stay readable.
* **publish_gold**: count non-null ids per brewery_type and country over the
  latest silver, write gold as a new version and log a 20-row preview.

**run_chain** runs them on a lake again and again.  Each table's version log says
how far it has come: ``landings`` lists the runs whose raw objects are complete,
a bronze version names the landing it loaded, silver names its bronze version and
gold its silver version.  A commit is a single step, so a run stopped anywhere is
taken up where it ended, and only runs the lake lacks are landed.

Each stage is a Spark job (or a few) over the whole tables; stages share only
the tables they write.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions import json as J
from tapline.operators import aggregates
from tapline.operators.archive import PageArchive
from tapline.operators.silver import latest_loads
from tapline.operators.versions import VersionedTable
from tapline.sources import fetchlog, paged, raw

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """Locations of one lake's layers under ``root``."""

    root: str
    name: str = "breweries"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive/pages"

    @property
    def landings(self) -> str:
        return f"{self.root}/landings"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/{self.name}"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/{self.name}-country"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/aggregate-{self.name}"

    def quarantine(self, what: str) -> str:
        return f"{self.root}/quarantine/{what}"


def object_key(listing_name, extracted_on) -> F.Column:
    """``raw/extracted_at=<date>/<listing_name>_<date>.json``."""
    day = F.date_format(extracted_on, "yyyy-MM-dd")
    return F.concat(F.lit("raw/extracted_at="), day, F.lit("/"), listing_name, F.lit("_"), day, F.lit(".json"))


# ---- server -> request logs ----------------------------------------------------
def extract(listings: DataFrame, lake: Lake, ask_metadata, transport=None, known: DataFrame | None = None, clock=None,
            **pacing: float) -> tuple[DataFrame, DataFrame]:
    """Request the metadata of ``listings``, then their pages; returns both request logs, ready for ``run_chain``.

    Pages in the lake's archive of the same listing-day are not requested again,
    unless ``known`` gives other answers at hand.  Each log is written once under
    ``requests/``, so no later step sends a request again.  See
    :mod:`tapline.sources.paged` for the arguments.
    """
    spark = listings.sparkSession
    logs = f"{lake.root}/requests/{uuid.uuid4().hex}"
    paged.request_metadata(listings, ask_metadata, clock).write.parquet(f"{logs}/listing_meta")
    meta = spark.read.parquet(f"{logs}/listing_meta")
    plan = fetchlog.page_plan(meta, "requested_at")
    if known is None:
        known = paged.archived_answers(plan, read_archive(spark, lake))
    paged.fetch_pages(plan, transport, known, clock, **pacing).write.parquet(f"{logs}/page_fetches")
    return meta, spark.read.parquet(f"{logs}/page_fetches")


# ---- source -> raw -----------------------------------------------------------
def archive_pages(meta: DataFrame, fetches: DataFrame, lake: Lake) -> DataFrame:
    """Write the landed runs' page bodies keyed by listing, day and page; read them back.

    Partitioned by extraction day and overwritten per day, so a rerun replaces
    only the days it archives again.
    """
    pages = fetchlog.landed_pages(meta, fetches).select(
        "listing_id", "extracted_on", "page", "body", "listing_name", "meta_id", "total",
    )
    _archive(meta.sparkSession, lake).write(pages)
    return read_archive(meta.sparkSession, lake)


def _archive(spark: SparkSession, lake: Lake) -> PageArchive:
    return PageArchive(spark, lake.archive, "listing_name string, meta_id long, total long")


def read_archive(spark: SparkSession, lake: Lake) -> DataFrame:
    return _archive(spark, lake).read()


def land_source(meta: DataFrame, fetches: DataFrame, lake: Lake) -> DataFrame:
    """Archive and land every listing-day's landed run; returns the archived pages."""
    pages = archive_pages(meta, fetches, lake)
    land_pages(pages, lake)
    return pages


def land_pages(pages: DataFrame, lake: Lake) -> None:
    """Write one raw object per listing-day of ``pages``, its elements in page order."""
    elements = pages.select(
        object_key(F.col("listing_name"), F.col("extracted_on")).alias("object_key"),
        "page",
        F.posexplode_outer(J.element_texts(F.col("body"))).alias("pos", "element"),
    )
    raw.land_records(elements, lake.raw, order=["page", "pos"])


RUN_KEYS = [*fetchlog.DAY_KEYS, "meta_id"]


def land_new_runs(meta: DataFrame, fetches: DataFrame, lake: Lake) -> None:
    """Archive and land the landed runs that the lake lacks, and commit them as one landing.

    A listing-day whose newest request has landed is settled: its requests and
    fetches are left out before any page body is read.
    """
    spark = meta.sparkSession
    landings = VersionedTable(spark, lake.landings)
    known = landings.read().select(*RUN_KEYS) if landings.versions() else None
    if known is not None:
        newest = meta.groupBy(*fetchlog.DAY_KEYS).agg(
            F.max_by("meta_id", F.struct("requested_at", "meta_id")).alias("meta_id")
        )
        settled = newest.join(known, RUN_KEYS, "left_semi").select(*fetchlog.DAY_KEYS)
        meta = meta.join(settled, fetchlog.DAY_KEYS, "left_anti")
        fetches = fetches.join(settled, fetchlog.DAY_KEYS, "left_anti")
        if meta.isEmpty():
            return
    archived = archive_pages(meta, fetches, lake)
    runs = archived.select(*RUN_KEYS, "listing_name").distinct()
    if known is not None:
        runs = runs.join(known, RUN_KEYS, "left_anti")
    days = load_days(runs)
    if not days:
        return
    # The day filter prunes the archive's folders, so older bodies are not read again.
    pages = archived.where(F.col("extracted_on").isin(days))
    land_pages(pages if known is None else pages.join(known, RUN_KEYS, "left_anti"), lake)
    landings.write(
        runs.select(*RUN_KEYS, object_key(F.col("listing_name"), F.col("extracted_on")).alias("object_key")),
        mode="append",
    )


def landed_objects(pages: DataFrame) -> DataFrame:
    """One row per landed object: key, listing and day."""
    return pages.select(
        object_key(F.col("listing_name"), F.col("extracted_on")).alias("object_key"),
        "listing_id",
        "extracted_on",
    ).distinct()


# ---- raw -> bronze -----------------------------------------------------------
BRONZE_TEXT_COLUMNS = ["extracted_on", "listing_id", "object_key", "pos", *J.RECORD_FIELDS]


def load_days(loads: DataFrame) -> list[_dt.date]:
    """The distinct extraction days of ``loads``, in order (one value per day)."""
    return sorted(r.extracted_on for r in loads.select("extracted_on").distinct().collect())


def load_landed(spark: SparkSession, lake: Lake) -> None:
    """Append each landing that bronze lacks, one bronze version per day in date order.

    Only the ``raw/extracted_at=<day>/`` prefixes of the landing's days are
    listed, and the record schema is given, so no inference pass reads them first.
    """
    landings, bronze = VersionedTable(spark, lake.landings), VersionedTable(spark, lake.bronze)
    loaded = {v.tag for v in bronze.versions()}
    for landing in landings.versions():
        if str(landing.version) in loaded:
            continue
        objects = landings.read(landing.version, only=True).select("object_key", *fetchlog.DAY_KEYS)
        days = load_days(objects)
        recs = raw.read_raw_days(spark, lake.raw, [d.isoformat() for d in days], schema=J.TEXT_RECORD)
        # One row per object, broadcast so that the records stay where they are.
        rows = recs.join(F.broadcast(objects), "object_key").select(
            *BRONZE_TEXT_COLUMNS, F.lit(landing.version).cast("long").alias("landing")
        )
        bronze.write_many(rows, ["extracted_on"], mode="append", keys=[(d,) for d in days], tag=str(landing.version))


# ---- bronze -> silver -> gold --------------------------------------------------
def refresh_silver(bronze: DataFrame, lake: Lake, mode: str = "overwrite") -> int | None:
    """Write each listing's latest load as the next silver version, by country."""
    silver = latest_loads(bronze)
    return VersionedTable(bronze.sparkSession, lake.silver).write(silver, mode=mode, partition_by="country")


def refresh_landed_silver(spark: SparkSession, lake: Lake) -> None:
    """Replace silver with each listing's latest landed listing-day, unless it has them already.

    The latest load comes from the landings, not from bronze rows, so a
    listing whose latest load is empty has no rows in silver.
    """
    bronze, silver = VersionedTable(spark, lake.bronze), VersionedTable(spark, lake.silver)
    source = str(bronze.latest_version())
    if any(v.tag == source for v in silver.versions()):
        return
    landed = VersionedTable(spark, lake.landings).read(with_version=True)
    latest = landed.groupBy("listing_id").agg(
        F.max(F.struct("extracted_on", F.col("_version").alias("landing"))).alias("l")
    ).select("listing_id", "l.extracted_on", "l.landing")
    rows = bronze.read().join(F.broadcast(latest), ["listing_id", "extracted_on", "landing"], "left_semi")
    silver.write(rows.select(*BRONZE_TEXT_COLUMNS), mode="overwrite", partition_by="country", tag=source)


def publish_gold(spark: SparkSession, lake: Lake, silver_version: int | None = None,
                 mode: str = "overwrite", tag: str | None = None) -> DataFrame:
    """Count silver into gold as a new version and log its 20-row preview; returns gold."""
    silver = VersionedTable(spark, lake.silver).read(silver_version)
    gold_table = VersionedTable(spark, lake.gold)
    gold_table.write(aggregates.grouped_count(silver), mode=mode, tag=tag)
    gold = gold_table.read()
    rows = aggregates.preview(gold).collect()
    log.info("gold preview:\n%s", "\n".join(str(tuple(r)) for r in rows))
    return gold


# ---- the whole chain -----------------------------------------------------------
def run_chain(meta: DataFrame, fetches: DataFrame, lake: Lake) -> DataFrame:
    """Bring the lake up to date with the request logs; returns gold.

    What an earlier, stopped run has landed is loaded before anything new lands.
    With no landed run at all gold is empty and nothing is written.
    """
    spark = meta.sparkSession
    load_landed(spark, lake)
    land_new_runs(meta, fetches, lake)
    load_landed(spark, lake)
    if VersionedTable(spark, lake.bronze).latest_version() is None:
        return spark.createDataFrame([], "brewery_type string, country string, count_id long")
    refresh_landed_silver(spark, lake)
    gold = VersionedTable(spark, lake.gold)
    source = str(VersionedTable(spark, lake.silver).latest_version())
    if any(v.tag == source for v in gold.versions()):
        return gold.read()
    return publish_gold(spark, lake, tag=source)
