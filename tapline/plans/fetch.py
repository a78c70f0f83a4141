"""Jobs over the request logs: plans, page results, retries, pacing, timing and page bodies.

Runs, page results and landed runs are resolved by :mod:`tapline.sources.fetchlog`;
the jobs here report on them.  Each job takes the session and the folder
holding the input tables and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.functions import json as J
from tapline.functions import text
from tapline.plans import pipeline
from tapline.plans.common_sql import OBJECT_ARRAY, RUNS, typed_fields
from tapline.session import ensure_checkpoint_dir, new_workspace
from tapline.sources import fetchlog, paged, tables
from tapline.sources.fetchlog import DAY_KEYS

# The pause the extractor keeps between requests not answered from its cache.
MIN_PAUSE_MS = 400.0


def _meta(spark, tables_dir):
    return tables.listing_meta(spark, tables_dir)


def _fetches(spark, tables_dir):
    return tables.page_fetches(spark, tables_dir)


def micros_between(start: F.Column, end: F.Column) -> F.Column:
    """Microseconds from ``start`` to ``end`` (wall-clock timestamps)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def page_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page requests each metadata response implies; unplannable requests go to their own table."""
    meta = _meta(spark, tables_dir)
    path = new_workspace(spark, "page_plan") + "/quarantine/metadata"
    fetchlog.plan_problems(meta).write.parquet(path)
    return fetchlog.page_plan(meta)


def paged_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page each run owns, resolved to its last response, with attempts."""
    results = fetchlog.page_results(_meta(spark, tables_dir), _fetches(spark, tables_dir))
    return results.select("meta_id", "page", "attempts", "final_status", "from_cache", "n_records")


def fetch_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract every run anew from its recorded responses, land what it fetched, and compare it with the log.

    The recorded metadata answers each run's first request, and the recorded
    responses of a page answer in turn: those from the cache stand for the
    archive, the others for the server.  Time is simulated.  One row per run and
    page asked for or logged, with what the log and the replay have of it.
    """
    meta = _meta(spark, tables_dir)
    lake = pipeline.Lake(new_workspace(spark, "fetch_replay"))
    owned = fetchlog.owned_fetches(meta, _fetches(spark, tables_dir)).withColumn("n_records", _usable_records())
    owned.write.parquet(f"{lake.root}/recorded")  # read twice: the bodies by the replay, the counts by the report
    recorded = spark.read.parquet(f"{lake.root}/recorded")
    asked, log = pipeline.extract(meta, lake, paged.recorded_metadata, known=recorded, clock=paged.SimulatedClock())
    pipeline.land_source(asked, log, lake)

    keys = ["meta_id", "page"]
    last = F.max_by("n_records", F.struct("fetched_at", "fetch_id")).cast("int")
    logged = recorded.groupBy(*keys).agg(F.count("*").cast("int").alias("logged"), last.alias("logged_records"))
    answered = log.select(paged.run_of("fetch_id").alias("meta_id"), "page", "fetch_id", "fetched_at", "status", "from_cache", _usable_records().alias("n_records"))
    replayed = answered.groupBy(*keys).agg(
        F.count("*").cast("int").alias("answers"), F.count(F.when(~F.col("from_cache"), 1)).cast("int").alias("requests"),
        last.alias("n_records"), F.max(F.col("status") == 200).alias("had"),
    )
    pages = fetchlog.runs(meta).select("meta_id", F.col("n_pages").alias("planned"))
    done = pages.join(replayed, "meta_id", "left").groupBy("meta_id", "planned").agg(
        F.count(F.when(F.col("had"), 1)).alias("had"), F.count("n_records").alias("usable")
    )
    # Pages are asked for in order, up to the first that could not be had.
    wanted = done.where("planned > 0").select("meta_id", F.explode(F.sequence(F.lit(1).cast("long"), F.least("planned", F.col("had") + 1))).alias("page"))
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (
        wanted.join(logged, keys, "full_outer").join(replayed.drop("had"), keys, "left")
        .join(done.select("meta_id", ((F.col("planned") > 0) & (F.col("usable") == F.col("planned"))).alias("landed")), "meta_id")
        .select(*keys, none("logged"), none("answers"), none("requests"), "n_records", "logged_records", "landed")
    )


def _usable_records() -> F.Column:
    """Records in a response; null unless it is a JSON array of objects with status 200."""
    return F.when(F.col("status") == 200, J.object_count(F.col("body")))


def page_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of every usable page body, with its position."""
    usable = fetchlog.usable_fetches(_fetches(spark, tables_dir))
    return fetchlog.explode_records(usable, ["fetch_id", *DAY_KEYS, "page"])


def retry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, failures, final status and whether any attempt succeeded, per requested page."""
    f = fetchlog.distinct_fetches(_fetches(spark, tables_dir))
    return f.groupBy(*DAY_KEYS, "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") != 200, 1)).alias("failures"),
        F.max_by("status", F.struct("fetched_at", "fetch_id")).alias("final_status"),
        F.bool_or(F.col("status") == 200).alias("ever_ok"),
    )


def cache_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each listing-day's page requests answered from the cache."""
    f = fetchlog.distinct_fetches(_fetches(spark, tables_dir))
    counts = f.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("n_fetches"), F.count(F.when(F.col("from_cache"), 1)).alias("n_cached")
    )
    return counts.withColumn("hit_rate", F.col("n_cached") / F.col("n_fetches"))


def rate_limit_check(spark: SparkSession, tables_dir: str, min_pause_ms: float = MIN_PAUSE_MS) -> DataFrame:
    """Per run: uncached requests, pauses shorter than ``min_pause_ms`` and the smallest pause."""
    meta = _meta(spark, tables_dir)
    owned = fetchlog.owned_fetches(meta, _fetches(spark, tables_dir)).where(~F.col("from_cache"))
    w = Window.partitionBy("meta_id").orderBy("fetched_at", "fetch_id")
    gaps = owned.select(
        "meta_id", (micros_between(F.lag("fetched_at").over(w), F.col("fetched_at")) / 1000.0).alias("gap_ms")
    )
    per_run = gaps.groupBy("meta_id").agg(
        F.count(F.lit(1)).alias("n_uncached"),
        F.count(F.when(F.col("gap_ms") < min_pause_ms, 1)).alias("violations"),
        F.min("gap_ms").alias("min_gap_ms"),
    )
    return meta.select("meta_id").join(per_run, "meta_id", "left").select(
        "meta_id",
        F.coalesce("n_uncached", F.lit(0)).cast("long").alias("n_uncached"),
        F.coalesce("violations", F.lit(0)).cast("long").alias("violations"),
        F.col("min_gap_ms").cast("double").alias("min_gap_ms"),
    )


def latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 response times per listing for fetched, uncached 200 pages.

    ``percentile_approx`` keeps a bounded sketch per group and task, so a
    listing with a third of all requests is still summarised map-side.
    """
    f = fetchlog.distinct_fetches(_fetches(spark, tables_dir)).where(
        (F.col("status") == 200) & ~F.col("from_cache")
    )
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], 10000)
    per = f.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select(
        "listing_id", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def status_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches and delivered records per hour and status."""
    f = fetchlog.distinct_fetches(_fetches(spark, tables_dir))
    day = F.to_date("fetched_at")
    hour = F.make_timestamp_ntz(F.year(day), F.month(day), F.day(day), F.hour("fetched_at"), F.lit(0), F.lit(0))
    return f.groupBy(hour.alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.sum(F.coalesce(J.object_count(F.col("body")), F.lit(0))).cast("long").alias("n_records"),
    )


def run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's first and last fetch, duration and whether it crossed midnight."""
    owned = fetchlog.owned_fetches(_meta(spark, tables_dir), _fetches(spark, tables_dir))
    per = owned.groupBy("meta_id", *DAY_KEYS).agg(
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.count(F.lit(1)).alias("n_fetches"),
    )
    return per.select(
        "meta_id", *DAY_KEYS, "first_fetch", "last_fetch",
        (micros_between(F.col("first_fetch"), F.col("last_fetch")) / 1e6).alias("duration_s"),
        "n_fetches",
        (F.to_date("last_fetch") > F.col("extracted_on")).alias("crosses_midnight"),
    )


def body_kind(body: F.Column) -> F.Column:
    """null, json (a JSON object), html (starts with '<' after trimming) or other."""
    parsed = F.try_parse_json(body)
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    return (
        F.when(body.isNull(), F.lit("null"))
        .when(is_object, F.lit("json"))
        .when(text.strip_space(body).startswith("<"), F.lit("html"))
        .otherwise(F.lit("other"))
    )


def error_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed page requests counted per status and kind of body."""
    f = fetchlog.distinct_fetches(_fetches(spark, tables_dir)).where(F.col("status") != 200)
    return f.groupBy("status", body_kind(F.col("body")).alias("body_kind")).agg(
        F.count(F.lit(1)).alias("n_fetches")
    )


def page_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned, good, failed and missing pages of every run, and whether it could land."""
    out = fetchlog.run_outcomes(_meta(spark, tables_dir), _fetches(spark, tables_dir))
    return out.select("meta_id", *DAY_KEYS, "planned", "good", "failed", "missing", "succeeded")


def quarantine_reason(status: F.Column, body: F.Column) -> F.Column:
    """http_status, invalid_json or not_array; null for a usable page."""
    return F.when(status != 200, F.lit("http_status")).otherwise(J.body_problem(body))


def page_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct fetch that cannot be used, with the reason, written to its own table."""
    f = fetchlog.distinct_fetches(_fetches(spark, tables_dir))
    bad = f.select(
        "fetch_id", *DAY_KEYS, "page", quarantine_reason(F.col("status"), F.col("body")).alias("reason")
    ).where(F.col("reason").isNotNull())
    path = new_workspace(spark, "page_quarantine") + "/quarantine/pages"
    bad.write.parquet(path)
    return spark.read.parquet(path)


def meta_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported total against the records each landed listing-day actually delivered."""
    meta, fetches = _meta(spark, tables_dir), _fetches(spark, tables_dir)
    landed = fetchlog.landed_runs(meta, fetches)
    recs = fetchlog.landed_records(meta, fetches, typed=False)
    per = recs.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("landed"), F.count_distinct("id").alias("distinct_ids")
    )
    out = landed.join(per, DAY_KEYS, "left")
    return out.select(
        *DAY_KEYS,
        F.col("total").cast("long").alias("reported"),
        F.coalesce("landed", F.lit(0)).cast("long").alias("landed"),
        F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
    ).withColumn("matches", F.col("reported") == F.col("landed"))


def cross_page_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered by more than one element of a landed run, with the pages holding them."""
    recs = fetchlog.landed_records(_meta(spark, tables_dir), _fetches(spark, tables_dir), typed=False)
    per = recs.where(F.col("id").isNotNull()).groupBy(*DAY_KEYS, "id").agg(
        F.array_sort(F.collect_set("page")).alias("pages"),
        F.count(F.lit(1)).cast("int").alias("copies"),
    )
    return per.where(F.col("copies") > 1)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, field and JSON kind: how many elements of usable page bodies carry it."""
    usable = fetchlog.usable_fetches(_fetches(spark, tables_dir))
    elements = usable.select(
        "extracted_on", F.explode(F.from_json("body", "array<map<string,variant>>")).alias("e")
    )
    entries = elements.select("extracted_on", F.explode("e").alias("field", "value"))
    kind = F.when(F.col("value").isNull(), F.lit("null")).otherwise(J.json_kind(F.col("value")))
    return entries.groupBy("extracted_on", "field", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("n_records")
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive each page's last usable body with its number; parse the archive back."""
    from tapline.operators.archive import PageArchive

    f = fetchlog.usable_fetches(_fetches(spark, tables_dir))
    last = f.groupBy(*DAY_KEYS, "page").agg(
        F.max_by("body", F.struct("fetched_at", "fetch_id")).alias("body")
    )
    archive = PageArchive(spark, new_workspace(spark, "page_archive") + "/archive/pages")
    archive.write(last)
    pages = archive.read()
    return pages.select(
        *DAY_KEYS, "page",
        F.get_json_object("body", "$[0].id").alias("first_id"),
        F.json_array_length("body").alias("n_records"),
    )


# Fields the listing API is known to add to its records over time.
LATER_FIELDS = ("updated_at",)


def schema_evolving_append(spark: SparkSession, tables_dir: str,
                           later_fields: tuple[str, ...] = LATER_FIELDS) -> DataFrame:
    """Append each day's usable page elements to one table whose schema grows with new keys.

    Keys beyond the record fields become nullable text columns from the day
    they first appear; rows appended before read null there.  Days with the
    same set of columns are written together, one version per day.  A
    coordinate that is not a number is stored as null and its value is
    written to a rejects table.
    """
    from tapline.operators.versions import VersionedTable

    usable = fetchlog.usable_fetches(_fetches(spark, tables_dir))
    elements = usable.select(
        "fetch_id", "extracted_on",
        F.posexplode(F.from_json("body", "array<map<string,string>>")).alias("pos", "m"),
    ).withColumn("pos", F.col("pos").cast("int"))
    # Parsed once: the schema plan, the rejects and every day's write reuse it.
    ensure_checkpoint_dir(spark)
    elements = elements.checkpoint()
    # One row per day and key: small, gathered on the driver to plan the schema.
    seen = elements.select("extracted_on", F.explode(F.map_keys("m")).alias("key")).distinct().collect()
    days = sorted({r.extracted_on for r in seen})
    first_day = {}
    for r in sorted(seen, key=lambda r: r.extracted_on):
        first_day.setdefault(r.key, r.extracted_on)
    extra = sorted(k for k in first_day if k not in J.RECORD_FIELDS)

    def row(cols):
        out = [F.col("fetch_id"), F.col("pos")]
        for f in J.RECORD_FIELDS:
            v = F.col("m").getItem(f)
            out.append(v.try_cast("double").alias(f) if f in J.COORDINATE_FIELDS else v.alias(f))
        return out + [F.col("m").getItem(k).alias(k) for k in cols]

    root = new_workspace(spark, "schema_evolving_append")
    coords = [F.struct(F.lit(f).alias("field"), F.col("m").getItem(f).alias("value")) for f in J.COORDINATE_FIELDS]
    rejects = elements.select("fetch_id", "pos", F.explode(F.array(*coords)).alias("v")).where(
        F.col("v.value").isNotNull() & F.col("v.value").try_cast("double").isNull()
    )
    rejects.select("fetch_id", "pos", "v.field", "v.value").write.parquet(f"{root}/quarantine/values")
    table = VersionedTable(spark, f"{root}/bronze/pages-evolving")
    groups: list[tuple[list[str], list]] = []
    for d in days:
        cols = [k for k in extra if first_day[k] <= d]
        if groups and groups[-1][0] == cols:
            groups[-1][1].append(d)
        else:
            groups.append((cols, [d]))
    for cols, group_days in groups or [([], [])]:
        part = elements.where(F.col("extracted_on").isin(group_days))
        table.write_many(part.select("extracted_on", *row(cols)), ["extracted_on"], mode="append",
                         merge_schema=True, drop_keys=["extracted_on"])
    out = table.read()
    # The result always carries the known later fields, null until they appear.
    wanted = extra + [k for k in later_fields if k not in extra]
    missing = [k for k in wanted if k not in out.columns]
    return out.select("*", *[F.lit(None).cast("string").alias(k) for k in missing])


# ---- the results in SQL ----------------------------------------------------------------
# Each constant states a job's result in plain SQL over the input tables.
SQL_STATED_JOBS = [
    "page_plan", "paged_fetch", "fetch_replay", "page_flatten", "retry_summary", "cache_hit_rate", "rate_limit_check",
    "status_by_hour", "run_durations", "error_bodies", "page_coverage", "page_quarantine",
    "meta_reconciliation", "cross_page_duplicates", "schema_drift_report", "page_archive",
    "schema_evolving_append",
]

PAGE_PLAN_SQL = f"""
WITH {RUNS}
SELECT meta_id, listing_id, extracted_on, CAST(unnest(range(1, n_pages + 1)) AS BIGINT) AS page, per_page_n AS per_page
FROM plans WHERE n_pages > 0
"""

FETCH_REPLAY_SQL = f"""
WITH {RUNS},
n AS (SELECT *, row_number() OVER (PARTITION BY meta_id, page ORDER BY fetched_at, fetch_id) AS turn,
             CASE WHEN status = 200 AND {OBJECT_ARRAY.format(b="body")} THEN CAST(json_array_length(body) AS INTEGER) END AS records
      FROM owned),
first_good AS (SELECT meta_id, page, min(turn) FILTER (status = 200) AS good FROM n GROUP BY 1, 2),
pages AS (
  SELECT n.meta_id, n.page, CAST(count(*) AS INTEGER) AS logged, any_value(g.good) AS good,
         count(*) FILTER (turn <= coalesce(g.good, turn)) AS used,
         count(*) FILTER (turn <= coalesce(g.good, turn) AND NOT from_cache) AS sent,
         max(records) FILTER (turn = g.good) AS had, arg_max(struct_pack(r := records), turn).r AS last_records
  FROM n JOIN first_good g USING (meta_id, page) GROUP BY 1, 2),
planned AS (SELECT meta_id, n_pages, unnest(range(1, n_pages + 1)) AS page FROM plans),
state AS (
  SELECT p.meta_id, p.page, p.n_pages, g.had,
         coalesce(bool_and(g.good IS NOT NULL) OVER (PARTITION BY p.meta_id ORDER BY p.page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS asked
  FROM planned p LEFT JOIN pages g USING (meta_id, page)),
ok AS (SELECT meta_id, bool_and(asked AND had IS NOT NULL) AS landed FROM state GROUP BY 1)
SELECT meta_id, page, coalesce(g.logged, 0) AS logged, CAST(CASE WHEN asked THEN coalesce(g.used, 0) ELSE 0 END AS INTEGER) AS answers,
       CAST(CASE WHEN asked THEN coalesce(g.sent, 0) ELSE 0 END AS INTEGER) AS requests,
       CASE WHEN asked THEN g.had END AS n_records, g.last_records AS logged_records, coalesce(ok.landed, false) AS landed
FROM (SELECT meta_id, page, asked FROM state WHERE asked) s FULL JOIN pages g USING (meta_id, page) LEFT JOIN ok USING (meta_id)
"""

PAGED_FETCH_SQL = f"""
WITH {RUNS}
SELECT meta_id, page, CAST(attempts AS INTEGER) AS attempts, status AS final_status, from_cache,
       CASE WHEN good THEN CAST(json_array_length(body) AS INTEGER) END AS n_records
FROM results
"""

PAGE_FLATTEN_SQL = f"""
WITH u AS (SELECT * FROM (SELECT DISTINCT * FROM page_fetches) WHERE status = 200 AND {OBJECT_ARRAY.format(b='body')}),
e AS (SELECT fetch_id, listing_id, extracted_on, page, unnest(json_extract(body, '$[*]')) AS e,
             CAST(unnest(range(CAST(json_array_length(body) AS BIGINT))) AS INTEGER) AS pos FROM u)
SELECT fetch_id, listing_id, extracted_on, page, pos, {typed_fields('e')} FROM e
"""

RETRY_SUMMARY_SQL = """
SELECT listing_id, extracted_on, page, count(*) AS attempts, count(*) FILTER (WHERE status <> 200) AS failures,
       arg_max(status, (fetched_at, fetch_id)) AS final_status, bool_or(status = 200) AS ever_ok
FROM (SELECT DISTINCT * FROM page_fetches) GROUP BY 1, 2, 3
"""

CACHE_HIT_RATE_SQL = """
SELECT listing_id, extracted_on, count(*) AS n_fetches, count(*) FILTER (WHERE from_cache) AS n_cached,
       count(*) FILTER (WHERE from_cache) / count(*) AS hit_rate
FROM (SELECT DISTINCT * FROM page_fetches) GROUP BY 1, 2
"""

RATE_LIMIT_CHECK_SQL = f"""
WITH {RUNS},
g AS (SELECT meta_id, (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (PARTITION BY meta_id ORDER BY fetched_at, fetch_id))) / 1000.0 AS gap
      FROM owned WHERE NOT from_cache)
SELECT m.meta_id, count(g.meta_id) AS n_uncached, count(*) FILTER (WHERE g.gap < 400) AS violations,
       CAST(min(g.gap) AS DOUBLE) AS min_gap_ms
FROM listing_meta m LEFT JOIN g ON g.meta_id = m.meta_id GROUP BY 1
"""

STATUS_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', fetched_at) AS hour, status, count(*) AS n_fetches,
       sum(CASE WHEN {OBJECT_ARRAY.format(b='body')} THEN json_array_length(body) ELSE 0 END) AS n_records
FROM (SELECT DISTINCT * FROM page_fetches) GROUP BY 1, 2
"""

RUN_DURATIONS_SQL = f"""
WITH {RUNS}
SELECT meta_id, listing_id, extracted_on, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6 AS duration_s, count(*) AS n_fetches,
       CAST(max(fetched_at) AS DATE) > extracted_on AS crosses_midnight
FROM owned GROUP BY 1, 2, 3
"""

ERROR_BODIES_SQL = r"""
SELECT status, CASE WHEN body IS NULL THEN 'null'
                    WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' THEN 'json'
                    WHEN starts_with(regexp_replace(body, '^\s+', ''), '<') THEN 'html'
                    ELSE 'other' END AS body_kind,
       count(*) AS n_fetches
FROM (SELECT DISTINCT * FROM page_fetches) WHERE status <> 200 GROUP BY 1, 2
"""

PAGE_COVERAGE_SQL = f"""
WITH {RUNS}
SELECT meta_id, listing_id, extracted_on, CAST(n_pages AS INTEGER) AS planned, CAST(good_pages AS INTEGER) AS good,
       CAST(owned_pages - good_pages AS INTEGER) AS failed, CAST(n_pages - owned_pages AS INTEGER) AS missing,
       succeeded
FROM outcomes
"""

PAGE_QUARANTINE_SQL = f"""
SELECT fetch_id, listing_id, extracted_on, page,
       CASE WHEN status <> 200 THEN 'http_status'
            WHEN NOT coalesce(json_valid(body), false) THEN 'invalid_json'
            WHEN NOT {OBJECT_ARRAY.format(b='body')} THEN 'not_array' END AS reason
FROM (SELECT DISTINCT * FROM page_fetches)
WHERE status <> 200 OR NOT {OBJECT_ARRAY.format(b='body')}
"""

META_RECONCILIATION_SQL = f"""
WITH {RUNS},
n AS (SELECT listing_id, extracted_on, count(*) AS landed, count(DISTINCT id) AS distinct_ids
      FROM landed_elements GROUP BY 1, 2)
SELECT l.listing_id, l.extracted_on, l.total_n AS reported, coalesce(n.landed, 0) AS landed,
       coalesce(n.distinct_ids, 0) AS distinct_ids, l.total_n = coalesce(n.landed, 0) AS matches
FROM landed l LEFT JOIN n USING (listing_id, extracted_on)
"""

CROSS_PAGE_DUPLICATES_SQL = f"""
WITH {RUNS}
SELECT listing_id, extracted_on, id, list_sort(list_distinct(list(page))) AS pages,
       CAST(count(*) AS INTEGER) AS copies
FROM landed_elements WHERE id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH u AS (SELECT * FROM (SELECT DISTINCT * FROM page_fetches) WHERE status = 200 AND {OBJECT_ARRAY.format(b='body')}),
e AS (SELECT extracted_on, unnest(json_extract(body, '$[*]')) AS e FROM u),
kv AS (SELECT extracted_on, unnest(json_keys(e)) AS field, e FROM e),
t AS (SELECT extracted_on, field, json_type(e, '$."' || field || '"') AS jt FROM kv)
SELECT extracted_on, field,
       CASE WHEN jt = 'VARCHAR' THEN 'string' WHEN jt IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number'
            WHEN jt = 'BOOLEAN' THEN 'boolean' WHEN jt = 'NULL' THEN 'null' WHEN jt = 'OBJECT' THEN 'object'
            WHEN jt = 'ARRAY' THEN 'array' ELSE jt END AS kind,
       count(*) AS n_records
FROM t GROUP BY 1, 2, 3
"""

PAGE_ARCHIVE_SQL = f"""
WITH u AS (SELECT * FROM (SELECT DISTINCT * FROM page_fetches) WHERE status = 200 AND {OBJECT_ARRAY.format(b='body')}),
l AS (SELECT listing_id, extracted_on, page, arg_max(body, (fetched_at, fetch_id)) AS body FROM u GROUP BY 1, 2, 3)
SELECT listing_id, extracted_on, page, json_extract_string(body, '$[0].id') AS first_id,
       CAST(json_array_length(body) AS INTEGER) AS n_records
FROM l
"""

SCHEMA_EVOLVING_APPEND_SQL = f"""
WITH u AS (SELECT * FROM (SELECT DISTINCT * FROM page_fetches) WHERE status = 200 AND {OBJECT_ARRAY.format(b='body')}),
e AS (SELECT fetch_id, unnest(json_extract(body, '$[*]')) AS e,
             CAST(unnest(range(CAST(json_array_length(body) AS BIGINT))) AS INTEGER) AS pos FROM u)
SELECT fetch_id, pos, {typed_fields('e')}, json_extract_string(e, '$.updated_at') AS updated_at FROM e
"""
