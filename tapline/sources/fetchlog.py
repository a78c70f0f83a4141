"""Runs, page results and landed runs, resolved from the request logs.

A *run* is one metadata request of a listing on an extraction day.  It owns
the page fetches of its listing-day made at or after its request time and
before the next request of that listing-day.  It plans pages
``1..ceil(total/per_page)`` when the metadata answered 200 with positive
integer ``total`` and ``per_page``.  A page's *result* is its last owned
fetch; it is *good* when it answered 200 with a JSON array of objects.  A run
succeeds when every planned page is good, and a listing-day *lands* its last
successful run.

Everything is keyed by listing-day or run, so the work spreads over the
cluster by those keys; no step gathers a listing's pages in one place except
the final landing of a listing-day's object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions import json as J

DAY_KEYS = ["listing_id", "extracted_on"]


def distinct_fetches(fetches: DataFrame) -> DataFrame:
    """The fetch log with identical logged copies counted once (copies share fetch_id)."""
    return fetches.dropDuplicates(["fetch_id"])


def positive_count(text: Column) -> Column:
    """A listing count given as text: a decimal integer above 0 after trimming, else null."""
    digits = F.regexp_extract(text, r"^\s*([0-9]+)\s*$", 1)
    value = F.when(digits != "", digits).try_cast("bigint")
    return F.when(value > 0, value)


def planned_pages() -> Column:
    """Pages a metadata response implies, from its columns status, total and per_page; 0 if it plans none."""
    pages = F.ceil(positive_count(F.col("total")) / positive_count(F.col("per_page"))).cast("bigint")
    return F.coalesce(F.when(F.col("status") == 200, pages), F.lit(0).cast("bigint"))


def runs(meta: DataFrame) -> DataFrame:
    """One row per metadata request with its plan and the end of its ownership window."""
    w = Window.partitionBy(*DAY_KEYS).orderBy("requested_at", "meta_id")
    total = positive_count(F.col("total"))
    per_page = positive_count(F.col("per_page"))
    plannable = (F.col("status") == 200) & total.isNotNull() & per_page.isNotNull()
    return meta.select(
        "meta_id",
        "listing_id",
        "listing_name",
        "extracted_on",
        "requested_at",
        "status",
        F.when(plannable, total).alias("total"),
        F.when(plannable, per_page).alias("per_page"),
        F.when(plannable, F.ceil(total / per_page).cast("bigint"))
        .otherwise(F.lit(0).cast("bigint"))
        .alias("n_pages"),
        F.lead("requested_at").over(w).alias("owned_until"),
    )


def plan_problems(meta: DataFrame) -> DataFrame:
    """Metadata requests that plan no pages, with the reason."""
    total = positive_count(F.col("total"))
    per_page = positive_count(F.col("per_page"))
    reason = (
        F.when(F.col("status") != 200, F.lit("http_status"))
        .when(F.col("total").isNull() | F.col("per_page").isNull(), F.lit("missing"))
        .when(total.isNull() | per_page.isNull(), F.lit("not_positive"))
    )
    return meta.select("meta_id", "listing_id", "extracted_on", "total", "per_page",
                       reason.alias("reason")).where(F.col("reason").isNotNull())


def page_plan(meta: DataFrame, *more: str) -> DataFrame:
    """The page requests each plannable metadata response implies, with ``more`` columns of its run."""
    r = runs(meta).where(F.col("n_pages") > 0)
    return r.select(
        *more,
        "meta_id",
        "listing_id",
        "extracted_on",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n_pages"))).alias("page"),
        "per_page",
    )


def owned_fetches(meta: DataFrame, fetches: DataFrame) -> DataFrame:
    """Distinct fetches joined to the run that owns them.

    An equi-join on the listing-day with a range condition on the request
    time; adaptive execution broadcasts the run side when it measures small.
    """
    r = runs(meta).select("meta_id", *DAY_KEYS, "requested_at", "owned_until", "n_pages")
    f = distinct_fetches(fetches)
    joined = f.join(r, DAY_KEYS)
    return joined.where(
        (F.col("fetched_at") >= F.col("requested_at"))
        & (F.col("owned_until").isNull() | (F.col("fetched_at") < F.col("owned_until")))
    )


def page_results(meta: DataFrame, fetches: DataFrame, with_body: bool = True) -> DataFrame:
    """One row per run and owned page: attempts and the last fetch's outcome."""
    owned = owned_fetches(meta, fetches)
    last_fields = ["fetch_id", "fetched_at", "status", "from_cache", "elapsed_ms"]
    if with_body:
        last_fields.append("body")
    agg = owned.groupBy("meta_id", *DAY_KEYS, "page", "n_pages").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max_by(F.struct(*last_fields), F.struct("fetched_at", "fetch_id")).alias("last"),
    )
    out = agg.select(
        "meta_id",
        *DAY_KEYS,
        "page",
        "n_pages",
        "attempts",
        F.col("last.fetch_id").alias("final_fetch_id"),
        F.col("last.status").alias("final_status"),
        F.col("last.from_cache").alias("from_cache"),
        *([F.col("last.body").alias("body")] if with_body else []),
    )
    if with_body:
        n = J.object_count(F.col("body"))
        good = (F.col("final_status") == 200) & n.isNotNull()
        out = out.withColumn("good", good).withColumn(
            "n_records", F.when(good, n).cast("int")
        )
    return out


def run_outcomes(meta: DataFrame, fetches: DataFrame, results: DataFrame | None = None) -> DataFrame:
    """Per metadata request: planned, good, failed and missing pages, and success.

    ``results`` are the page results when the caller has them already.
    """
    results = page_results(meta, fetches) if results is None else results
    in_plan = F.col("page").between(1, F.col("n_pages"))
    per_run = results.where(in_plan).groupBy("meta_id").agg(
        F.count(F.lit(1)).alias("owned"),
        F.count(F.when(F.col("good"), 1)).alias("good"),
    )
    r = runs(meta)
    out = r.join(per_run, "meta_id", "left").select(
        "meta_id",
        *DAY_KEYS,
        "listing_name",
        "requested_at",
        "total",
        F.col("n_pages").cast("int").alias("planned"),
        F.coalesce("good", F.lit(0)).cast("int").alias("good"),
        (F.coalesce("owned", F.lit(0)) - F.coalesce("good", F.lit(0))).cast("int").alias("failed"),
        (F.col("n_pages") - F.coalesce("owned", F.lit(0))).cast("int").alias("missing"),
    )
    return out.withColumn(
        "succeeded", (F.col("planned") > 0) & (F.col("good") == F.col("planned"))
    )


def landed_runs(meta: DataFrame, fetches: DataFrame, results: DataFrame | None = None) -> DataFrame:
    """Per listing-day, its last successful run."""
    ok = run_outcomes(meta, fetches, results).where("succeeded")
    return ok.groupBy(*DAY_KEYS).agg(
        F.max_by(
            F.struct("meta_id", "listing_name", "total", "planned"),
            F.struct("requested_at", "meta_id"),
        ).alias("r")
    ).select(*DAY_KEYS, "r.meta_id", "r.listing_name", "r.total", "r.planned")


def landed_pages(meta: DataFrame, fetches: DataFrame) -> DataFrame:
    """The planned page results of each landed run, with bodies."""
    results = page_results(meta, fetches)
    landed = landed_runs(meta, fetches, results).select("meta_id", "listing_name", "total")
    planned = results.where(F.col("page").between(1, F.col("n_pages")))
    return planned.join(landed, "meta_id")


def explode_records(pages: DataFrame, keep: list[str], typed: bool = True) -> DataFrame:
    """One row per element of each page body, with its 0-based position."""
    fields = J.typed_fields if typed else J.text_fields
    exploded = pages.select(*keep, F.posexplode(J.record_array(F.col("body"))).alias("pos", "rec"))
    return exploded.select(*keep, F.col("pos").cast("int").alias("pos"), *fields(F.col("rec")))


def explode_pages(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Like :func:`explode_records`, as text, but a page without elements keeps one row without a position."""
    exploded = pages.select(*keep, F.posexplode_outer(J.record_array(F.col("body"))).alias("pos", "rec"))
    return exploded.select(*keep, "pos", *J.text_fields(F.col("rec")))


def landed_records(meta: DataFrame, fetches: DataFrame, typed: bool = True) -> DataFrame:
    """Every element of every landed run, in page order: listing-day, page, pos, fields."""
    pages = landed_pages(meta, fetches)
    return explode_records(pages, [*DAY_KEYS, "page"], typed=typed)


def usable_fetches(fetches: DataFrame) -> DataFrame:
    """Distinct fetches that answered 200 with a JSON array of objects."""
    f = distinct_fetches(fetches)
    return f.where((F.col("status") == 200) & J.is_object_array(F.col("body")))
