"""History jobs over the typed loads: distinct rows, latest states, changes, intervals, merges.

Each job takes the session and the folder holding the input tables and
returns its result as a DataFrame.  States, changes and intervals are built
for all loads at once with grouped aggregates and per-id windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions import text
from tapline.functions.json import RECORD_FIELDS
from tapline.operators import history
from tapline.operators.daysets import DaySummaries
from tapline.operators.history import LOAD_KEYS
from tapline.operators.merge import UpsertTable
from tapline.plans.common_sql import ROW_ORDER, STATES, same_state
from tapline.session import new_workspace
from tapline.sources import tables


def snapshot_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed rows with exact repeats removed (null equals null here)."""
    return tables.snapshots(spark, tables_dir).distinct()


def _desc_key(c: str, kind: str) -> F.Column:
    """A value that sorts ascending in the descending order of ``c``."""
    if kind == "date":
        return -F.unix_date(F.col(c))
    if kind == "timestamp_ntz":
        return -F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {c})")
    return -F.col(c)


def latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-null id, its row from the latest load (day, landed_at, listing), ties broken by row order."""
    snaps = tables.snapshots(spark, tables_dir)
    keyed = snaps.where(F.col("id").isNotNull())
    order = F.struct(
        _desc_key("extracted_on", "date").alias("_d"),
        _desc_key("landed_at", "timestamp_ntz").alias("_l"),
        _desc_key("listing_id", "long").alias("_k"),
        *[F.col(c) for c in snaps.columns],
    )
    best = keyed.groupBy("id").agg(F.min(order).alias("r"))
    return best.select(*[F.col("r").getField(c).alias(c) for c in snaps.columns])


def silver_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after merging every load by id, one version per merge."""
    path = new_workspace(spark, "silver_upsert") + "/silver/breweries-upsert"
    table = UpsertTable(spark, path)
    table.merge_all(tables.snapshots(spark, tables_dir))
    return table.read()


def silver_upsert_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after merging loads whose breweries move between listings or stand in several.

    The newest day is merged by a call of its own, into the silver already there.
    """
    table = UpsertTable(spark, new_workspace(spark, "silver_upsert_moves") + "/silver/breweries-upsert")
    loads = tables.moved_snapshots(spark, tables_dir)
    newest = loads.agg(F.max("extracted_on")).first()[0]
    table.merge_all(loads.where(F.col("extracted_on") < F.lit(newest)))
    table.merge_all(loads)
    return table.read()


def record_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each id's successive states across its listing's loads."""
    return history.validity_intervals(tables.snapshots(spark, tables_dir))


def daily_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids added, removed or changed against the listing's previous load."""
    pairs = history.against_previous(tables.snapshots(spark, tables_dir))
    change = history.change_kind(F.col("cur"), F.col("prev"))
    return pairs.select(*LOAD_KEYS, "id", change.alias("change")).where(
        F.col("change") != "unchanged"
    )


def churn_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added, removed, changed and unchanged ids per load against the listing's previous load."""
    snaps = tables.snapshots(spark, tables_dir)
    pairs = history.against_previous(snaps)
    change = history.change_kind(F.col("cur"), F.col("prev"))
    counts = pairs.groupBy(*LOAD_KEYS).agg(
        *[F.count(F.when(change == k, 1)).alias(k) for k in ("added", "removed", "changed", "unchanged")]
    )
    seq = history.loads(snaps).where(F.col("previous_on").isNotNull())
    out = seq.join(counts, LOAD_KEYS, "left")
    return out.select(
        *LOAD_KEYS, "previous_on",
        *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k)
          for k in ("added", "removed", "changed", "unchanged")],
    )


def first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-null id: first and last day seen, loads and listings holding it, its latest name."""
    snaps = tables.snapshots(spark, tables_dir).where(F.col("id").isNotNull())
    latest_name = F.min(F.struct((-F.unix_date("extracted_on")).alias("_d"), F.col("name")))
    return snaps.groupBy("id").agg(
        F.min("extracted_on").alias("first_seen"),
        F.max("extracted_on").alias("last_seen"),
        F.count_distinct("listing_id", "extracted_on").alias("n_loads"),
        F.count_distinct("listing_id").alias("n_listings"),
        latest_name.getField("name").alias("name"),
    )


def closed_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose type became 'closed' in a load after another type in the listing's previous load."""
    pairs = history.against_previous(tables.snapshots(spark, tables_dir))
    cur_type = text.trim_lower(F.col("cur.brewery_type"))
    prev_type = text.trim_lower(F.col("prev.brewery_type"))
    turned = (
        F.col("cur").isNotNull()
        & F.col("prev").isNotNull()
        & (cur_type == "closed")
        & ~F.coalesce(prev_type == "closed", F.lit(False))
    )
    return pairs.where(turned).select(
        "listing_id", "id", F.col("extracted_on").alias("closed_on"),
        F.col("prev.brewery_type").alias("previous_type"),
    )


def duplicate_records_in_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids found in several rows of one load, and whether those rows are identical."""
    snaps = tables.snapshots(spark, tables_dir)
    keyed = snaps.where(F.col("id").isNotNull())
    grouped = keyed.groupBy(*LOAD_KEYS, "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*snaps.columns)).alias("_variants"),
    )
    return grouped.where(F.col("copies") > 1).select(
        *LOAD_KEYS, "id", "copies", (F.col("_variants") == 1).alias("identical")
    )


def breweries_between_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of days, about how many breweries were listed, gained and lost, from one stored summary per day."""
    summaries = DaySummaries(spark, new_workspace(spark, "day_summaries"))
    summaries.add(tables.snapshots(spark, tables_dir).select(*LOAD_KEYS, "id"))
    return summaries.between()


# ---- the results in SQL ----------------------------------------------------------------
# Each constant states a job's result in plain SQL over the input tables.
SQL_STATED_JOBS = [
    "snapshot_distinct", "latest_state", "silver_upsert", "silver_upsert_moves", "record_history_scd2", "daily_changes",
    "churn_counts", "first_last_seen", "closed_transitions", "duplicate_records_in_load",
]

SNAPSHOT_DISTINCT_SQL = "SELECT DISTINCT * FROM brewery_snapshots"

LATEST_STATE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id
    ORDER BY extracted_on DESC, landed_at DESC, listing_id DESC, {ROW_ORDER}) AS rn
  FROM brewery_snapshots WHERE id IS NOT NULL) WHERE rn = 1
"""

DAILY_CHANGES_SQL = f"""
WITH {STATES},
cur AS (SELECT s.*, l.prev_on FROM states s JOIN loads l USING (listing_id, extracted_on) WHERE l.prev_on IS NOT NULL),
prv AS (SELECT s.*, l.extracted_on AS next_on FROM states s
        JOIN loads l ON l.listing_id = s.listing_id AND l.prev_on = s.extracted_on),
pairs AS (
  SELECT coalesce(c.listing_id, p.listing_id) AS listing_id, coalesce(c.extracted_on, p.next_on) AS extracted_on,
         coalesce(c.id, p.id) AS id,
         CASE WHEN p.id IS NULL THEN 'added' WHEN c.id IS NULL THEN 'removed'
              WHEN NOT ({same_state('c', 'p')}) THEN 'changed' ELSE 'unchanged' END AS change
  FROM cur c FULL JOIN prv p ON c.listing_id = p.listing_id AND c.extracted_on = p.next_on AND c.id = p.id)
SELECT listing_id, extracted_on, id, change FROM pairs WHERE change <> 'unchanged'
"""

CHURN_COUNTS_SQL = DAILY_CHANGES_SQL.replace(
    "SELECT listing_id, extracted_on, id, change FROM pairs WHERE change <> 'unchanged'",
    """SELECT l.listing_id, l.extracted_on, l.prev_on AS previous_on,
       count(*) FILTER (WHERE change = 'added') AS added,
       count(*) FILTER (WHERE change = 'removed') AS removed,
       count(*) FILTER (WHERE change = 'changed') AS changed,
       count(*) FILTER (WHERE change = 'unchanged') AS unchanged
FROM loads l LEFT JOIN pairs p ON p.listing_id = l.listing_id AND p.extracted_on = l.extracted_on
WHERE l.prev_on IS NOT NULL GROUP BY 1, 2, 3""",
)

CLOSED_TRANSITIONS_SQL = rf"""
WITH {STATES},
cur AS (SELECT s.*, l.prev_on FROM states s JOIN loads l USING (listing_id, extracted_on) WHERE l.prev_on IS NOT NULL)
SELECT c.listing_id, c.id, c.extracted_on AS closed_on, p.brewery_type AS previous_type
FROM cur c JOIN states p ON p.listing_id = c.listing_id AND p.extracted_on = c.prev_on AND p.id = c.id
WHERE lower(regexp_replace(c.brewery_type, '^\s+|\s+$', '', 'g')) = 'closed'
  AND coalesce(lower(regexp_replace(p.brewery_type, '^\s+|\s+$', '', 'g')) <> 'closed', true)
"""

FIRST_LAST_SEEN_SQL = """
WITH k AS (SELECT * FROM brewery_snapshots WHERE id IS NOT NULL),
a AS (SELECT id, min(extracted_on) AS first_seen, max(extracted_on) AS last_seen,
             count(DISTINCT (listing_id, extracted_on)) AS n_loads, count(DISTINCT listing_id) AS n_listings
      FROM k GROUP BY id)
SELECT a.*, (SELECT min(name) FROM k WHERE k.id = a.id AND k.extracted_on = a.last_seen) AS name FROM a
"""

DUPLICATE_RECORDS_IN_LOAD_SQL = """
SELECT listing_id, extracted_on, id, count(*) AS copies,
       count(DISTINCT (extracted_on, listing_id, id, name, brewery_type, address_1, address_2, address_3, city,
                       state_province, postal_code, country, longitude, latitude, phone, website_url, state,
                       street, landed_at)) = 1 AS identical
FROM brewery_snapshots WHERE id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

RECORD_HISTORY_SCD2_SQL = f"""
WITH {STATES},
numbered AS (SELECT listing_id, extracted_on, row_number() OVER (PARTITION BY listing_id ORDER BY extracted_on) AS n
             FROM loads),
s AS (SELECT st.*, nb.n FROM states st JOIN numbered nb USING (listing_id, extracted_on)),
marked AS (
  SELECT s.*, CASE WHEN p.id IS NULL OR NOT ({same_state('s', 'p')}) THEN 1 ELSE 0 END AS starts
  FROM s LEFT JOIN s p ON p.listing_id = s.listing_id AND p.id = s.id AND p.n = s.n - 1),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY listing_id, id ORDER BY n) AS run FROM marked),
spans AS (SELECT listing_id, id, run, min(n) AS first_n, max(n) AS last_n FROM runs GROUP BY 1, 2, 3)
SELECT r.listing_id, {', '.join('r.' + f for f in RECORD_FIELDS)},
       r.extracted_on AS valid_from, nx.extracted_on AS valid_to, nx.extracted_on IS NULL AS is_current
FROM spans sp
JOIN runs r ON r.listing_id = sp.listing_id AND r.id = sp.id AND r.n = sp.first_n
LEFT JOIN numbered nx ON nx.listing_id = sp.listing_id AND nx.n = sp.last_n + 1
"""

SILVER_UPSERT_SQL = RECORD_HISTORY_SCD2_SQL.replace(
    "SELECT r.listing_id,", "SELECT * EXCLUDE (valid_from, valid_to, is_current), valid_from AS updated_on FROM (SELECT r.listing_id,"
) + ") WHERE is_current"

# Every merge that could change an id's row, with the newest load still valid then that has the id.
SILVER_UPSERT_MOVES_SQL = f"""
WITH {STATES.replace("brewery_snapshots", "moved_snapshots")},
n AS (SELECT *, row_number() OVER (ORDER BY extracted_on, listing_id) AS p FROM loads),
spans AS (SELECT *, coalesce(lead(p) OVER (PARTITION BY listing_id ORDER BY p), 1000000000) AS until FROM n),
s AS (SELECT st.*, sp.p, sp.until FROM states st JOIN spans sp USING (listing_id, extracted_on)),
t AS (SELECT id, p AS k FROM s UNION SELECT id, until FROM s WHERE until < 1000000000),
w AS (SELECT t.id, t.k, max(s.p) AS p FROM t LEFT JOIN s ON s.id = t.id AND s.p <= t.k AND s.until > t.k
      GROUP BY 1, 2),
r AS (SELECT w.id AS at_id, w.k, w.p AS from_p, s.* EXCLUDE (p, until) FROM w LEFT JOIN s ON s.id = w.id AND s.p = w.p),
q AS (SELECT *, lag(from_p) OVER (PARTITION BY at_id ORDER BY k) AS prev_p FROM r),
c AS (SELECT q.at_id, max(q.k) AS k FROM q LEFT JOIN s b ON b.id = q.at_id AND b.p = q.prev_p
      WHERE q.from_p IS NOT NULL
        AND (b.p IS NULL OR b.listing_id <> q.listing_id OR NOT ({same_state('q', 'b')})) GROUP BY 1),
last AS (SELECT at_id, arg_max(coalesce(from_p, 0), k) AS p FROM r GROUP BY 1)
SELECT s.listing_id, {', '.join('s.' + f for f in RECORD_FIELDS)}, n.extracted_on AS updated_on
FROM last JOIN s ON s.id = last.at_id AND s.p = last.p JOIN c ON c.at_id = last.at_id JOIN n ON n.p = c.k
"""

# The exact counts that breweries_between_days estimates.
BREWERIES_BETWEEN_DAYS_SQL = """
WITH days AS (SELECT DISTINCT extracted_on AS d FROM brewery_snapshots),
current AS (
  SELECT d, listing_id, max(extracted_on) AS extracted_on FROM days JOIN brewery_snapshots ON extracted_on <= d GROUP BY 1, 2),
ids AS (
  SELECT DISTINCT d, id FROM current c JOIN brewery_snapshots s
    ON s.listing_id = c.listing_id AND s.extracted_on = c.extracted_on WHERE id IS NOT NULL),
pairs AS (SELECT a.d AS f, b.d AS t FROM days a JOIN days b ON a.d < b.d),
held AS (SELECT f, t, id, bool_or(d = f) AS at_start, bool_or(d = t) AS at_end FROM pairs JOIN ids ON d BETWEEN f AND t GROUP BY 1, 2, 3)
SELECT f AS from_day, t AS to_day, count(id) AS listed, count(*) FILTER (id IS NOT NULL AND at_end AND NOT at_start) AS gained,
       count(*) FILTER (id IS NOT NULL AND at_start AND NOT at_end) AS lost
FROM pairs LEFT JOIN held USING (f, t) GROUP BY 1, 2
"""
