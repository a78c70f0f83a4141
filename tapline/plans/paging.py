"""Jobs over neighbouring days of a listing's pages: what repeats, and what paging lost.

Each job takes the session and the folder holding the input tables and
returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.operators.archive import SharedPageArchive
from tapline.plans.common_sql import OBJECT_ARRAY, RUNS
from tapline.session import new_workspace
from tapline.sources import fetchlog, tables
from tapline.sources.fetchlog import DAY_KEYS


# ---- equal pages stored once -----------------------------------------------------------
def shared_page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive each page's last usable body, equal bodies once; read every page back in full."""
    usable = fetchlog.usable_fetches(tables.page_fetches(spark, tables_dir))
    last = usable.groupBy(*DAY_KEYS, "page").agg(F.max_by("body", F.struct("fetched_at", "fetch_id")).alias("body"))
    archive = SharedPageArchive(spark, new_workspace(spark, "shared_pages") + "/archive")
    archive.write(last)
    return archive.read().select(
        *DAY_KEYS, "page", "stored_listing_id", "stored_on", "stored_page",
        F.octet_length("body").cast("long").alias("n_bytes"),
    )


# ---- records lost between two pages ------------------------------------------------------
def _nearest_kept(before: DataFrame) -> DataFrame:
    """``before`` with ``after_page``: that of the nearest element ahead of each row whose ``kept_page`` is set.

    Elements are ordered by page and position within (listing_id, next_on).
    The running value is taken within each page first and then carried over
    from page to page, so no task sorts a whole listing-day of records.
    """
    day = ["listing_id", "next_on"]
    within = Window.partitionBy(*day, "page").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    over_pages = Window.partitionBy(*day).orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    page_ends = before.groupBy(*day, "page").agg(F.max_by("kept_page", F.when(F.col("kept_page").isNotNull(), F.col("pos"))).alias("_end"))
    carried = page_ends.select(*day, "page", F.last("_end", ignorenulls=True).over(over_pages).alias("_carried"))
    ahead = before.withColumn("_ahead", F.last("kept_page", ignorenulls=True).over(within))
    return ahead.join(carried, [*day, "page"]).withColumn("after_page", F.coalesce("_ahead", "_carried"))


def lost_records(days: DataFrame, elements: DataFrame) -> DataFrame:
    """Ids that a landed day lacks although the listing's landed days before and after it have them.

    ``days`` holds the landed listing-days, ``elements`` their records (page,
    pos, id, name).  A record that came without its id, under a name that the
    id had the day before, isn't lost.  ``after_page`` is the page after which
    the record is missing: the last page with its nearest predecessor of the
    day before that is still there, null if there is none.
    """
    w = Window.partitionBy("listing_id").orderBy("extracted_on")
    around = days.select(
        *DAY_KEYS, F.lag("extracted_on").over(w).alias("previous_on"), F.lead("extracted_on").over(w).alias("next_on"))
    held = elements.where(F.col("id").isNotNull()).groupBy(*DAY_KEYS, "id").agg(F.max("page").alias("kept_page"))
    # The day before, each element beside the page on which the next landed day has its id.
    before = elements.join(around.where(F.col("next_on").isNotNull()).select(*DAY_KEYS, "next_on"), DAY_KEYS).join(
        held.withColumnRenamed("extracted_on", "next_on"), ["listing_id", "next_on", "id"], "left")
    absent = before.where(F.col("id").isNotNull() & F.col("kept_page").isNull())
    back = held.join(around.select(*DAY_KEYS, "previous_on"), DAY_KEYS).select(
        "listing_id", F.col("previous_on").alias("next_on"), "id")
    unnamed = elements.where(F.col("id").isNull()).select("listing_id", F.col("extracted_on").alias("next_on"), "name")
    delivered = absent.join(unnamed, ["listing_id", "next_on", "name"], "left_semi").select("listing_id", "next_on", "id")
    key = ["listing_id", "next_on", "id"]
    lost = absent.select(*key).distinct().join(back, key, "left_semi").join(delivered, key, "left_anti")
    # An id can stand on the day before more than once; its first element counts.
    placed = _nearest_kept(before).join(lost, key, "left_semi")
    first = placed.groupBy(*key).agg(F.min_by("after_page", F.struct("page", "pos")).alias("after_page"))
    return first.select("listing_id", F.col("next_on").alias("extracted_on"), "id", "after_page")


def paging_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that a landed day lacks because its listing shifted between two page requests."""
    meta, fetches = tables.listing_meta(spark, tables_dir), tables.page_fetches(spark, tables_dir)
    # Resolved once into a narrow table: every later step compares ids, never bodies.
    path = new_workspace(spark, "paging_losses") + "/elements"
    pages = fetchlog.landed_pages(meta, fetches)
    fetchlog.explode_pages(pages, [*DAY_KEYS, "page"]).select(*DAY_KEYS, "page", "pos", "id", "name").write.parquet(path)
    rows = spark.read.parquet(path)
    # A landed day whose pages hold no record still has its row, with no position.
    return lost_records(rows.select(*DAY_KEYS).distinct(), rows.where(F.col("pos").isNotNull()))


# ---- SQL of the results ------------------------------------------------------------------
SQL_STATED_JOBS = ["shared_page_archive", "paging_losses"]

SHARED_PAGE_ARCHIVE_SQL = f"""
WITH u AS (SELECT * FROM (SELECT DISTINCT * FROM page_fetches) WHERE status = 200 AND {OBJECT_ARRAY.format(b='body')}),
l AS (SELECT listing_id, extracted_on, page, arg_max(body, (fetched_at, fetch_id)) AS body FROM u GROUP BY 1, 2, 3)
SELECT listing_id, extracted_on, page, first_value(listing_id) OVER w AS stored_listing_id,
       first_value(extracted_on) OVER w AS stored_on, first_value(page) OVER w AS stored_page, strlen(body) AS n_bytes
FROM l WINDOW w AS (PARTITION BY body ORDER BY extracted_on, listing_id, page)
"""

PAGING_LOSSES_SQL = f"""
WITH {RUNS},
el AS (SELECT *, json_extract_string(e, '$.name') AS name FROM landed_elements),
days AS (SELECT listing_id, extracted_on AS d, lag(extracted_on) OVER w AS p, lead(extracted_on) OVER w AS n
         FROM landed WINDOW w AS (PARTITION BY listing_id ORDER BY extracted_on)),
lost AS (
  SELECT DISTINCT days.listing_id, d, p, a.id FROM days
  JOIN el a ON a.listing_id = days.listing_id AND a.extracted_on = p
  JOIN el b ON b.listing_id = days.listing_id AND b.extracted_on = n AND b.id = a.id
  WHERE NOT EXISTS (SELECT 1 FROM el x WHERE x.listing_id = days.listing_id AND x.extracted_on = d AND x.id = a.id)),
kept AS (
  SELECT * FROM lost WHERE NOT EXISTS (
    SELECT 1 FROM el x JOIN el y ON y.listing_id = x.listing_id AND y.name = x.name
    WHERE x.listing_id = lost.listing_id AND x.extracted_on = d AND x.id IS NULL AND y.extracted_on = p AND y.id = lost.id)),
placed AS (SELECT k.*, min((e.page, e.pos)) AS at FROM kept k
           JOIN el e ON e.listing_id = k.listing_id AND e.extracted_on = p AND e.id = k.id GROUP BY ALL),
neighbours AS (
  SELECT q.listing_id, q.d, q.id, arg_max(x.page, ((e.page, e.pos), x.page)) AS after_page
  FROM placed q JOIN el e ON e.listing_id = q.listing_id AND e.extracted_on = p AND (e.page, e.pos) < q.at
  JOIN el x ON x.listing_id = q.listing_id AND x.extracted_on = q.d AND x.id = e.id GROUP BY 1, 2, 3)
SELECT q.listing_id, q.d AS extracted_on, q.id, after_page
FROM placed q LEFT JOIN neighbours m ON m.listing_id = q.listing_id AND m.d = q.d AND m.id = q.id
"""
