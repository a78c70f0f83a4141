"""SQL fragments shared by the SQL statements of the jobs' results.

Each job that SQL can state has a constant ``<JOB>_SQL`` beside its code:
plain SQL over the input tables (registered as views under their names)
that returns the job's result.  The tests run it with DuckDB and compare.
"""

from tapline.functions.json import RECORD_FIELDS

SNAPSHOT_COLUMNS = [
    "extracted_on", "listing_id", *RECORD_FIELDS, "landed_at",
]

# All snapshot columns in table order, nulls first: "the row that sorts first".
ROW_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in SNAPSHOT_COLUMNS)

# Each listing's load with the greatest extraction day.
SILVER = """
silver AS (
  SELECT s.* FROM brewery_snapshots s
  JOIN (SELECT listing_id, max(extracted_on) AS m FROM brewery_snapshots GROUP BY listing_id) l
    ON s.listing_id = l.listing_id AND s.extracted_on = l.m
)"""

# Per load and non-null id, the row that sorts first; prev_on is the listing's previous load.
STATES = f"""
states AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id, extracted_on, id ORDER BY {ROW_ORDER}) AS rn
    FROM brewery_snapshots WHERE id IS NOT NULL) WHERE rn = 1
),
loads AS (
  SELECT listing_id, extracted_on,
         lag(extracted_on) OVER (PARTITION BY listing_id ORDER BY extracted_on) AS prev_on
  FROM (SELECT DISTINCT listing_id, extracted_on FROM brewery_snapshots)
)"""


def same_state(a: str, b: str) -> str:
    """SQL: the record fields of aliases ``a`` and ``b`` are equal, null equal to null."""
    return " AND ".join(f"{a}.{f} IS NOT DISTINCT FROM {b}.{f}" for f in RECORD_FIELDS)


# Runs, their plans and page results, from the request logs.
RUNS = r"""
f AS (SELECT DISTINCT * FROM page_fetches),
runs AS (
  SELECT meta_id, listing_id, listing_name, extracted_on, requested_at, status,
    lead(requested_at) OVER (PARTITION BY listing_id, extracted_on ORDER BY requested_at, meta_id) AS until,
    CASE WHEN status = 200
          AND regexp_matches(total, '^\s*[0-9]+\s*$') AND regexp_matches(per_page, '^\s*[0-9]+\s*$')
          AND TRY_CAST(trim(total) AS BIGINT) > 0 AND TRY_CAST(trim(per_page) AS BIGINT) > 0
         THEN TRY_CAST(trim(total) AS BIGINT) END AS total_n,
    CASE WHEN status = 200
          AND regexp_matches(total, '^\s*[0-9]+\s*$') AND regexp_matches(per_page, '^\s*[0-9]+\s*$')
          AND TRY_CAST(trim(total) AS BIGINT) > 0 AND TRY_CAST(trim(per_page) AS BIGINT) > 0
         THEN TRY_CAST(trim(per_page) AS BIGINT) END AS per_page_n
  FROM listing_meta
),
plans AS (
  SELECT *, coalesce(CAST(ceil(total_n / per_page_n) AS BIGINT), 0) AS n_pages FROM runs
),
owned AS (
  SELECT p.meta_id, p.n_pages, f.*
  FROM f JOIN plans p ON f.listing_id = p.listing_id AND f.extracted_on = p.extracted_on
   AND f.fetched_at >= p.requested_at AND (p.until IS NULL OR f.fetched_at < p.until)
),
results AS (
  SELECT * EXCLUDE (rn),
    (status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
    ) AS good
  FROM (SELECT *, count(*) OVER (PARTITION BY meta_id, page) AS attempts,
               row_number() OVER (PARTITION BY meta_id, page ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM owned) WHERE rn = 1
),
outcomes AS (
  SELECT p.*, coalesce(r.good_pages, 0) AS good_pages, coalesce(r.owned_pages, 0) AS owned_pages,
         p.n_pages > 0 AND coalesce(r.good_pages, 0) = p.n_pages AS succeeded
  FROM plans p LEFT JOIN (
    SELECT meta_id, count(*) FILTER (WHERE good) AS good_pages, count(*) AS owned_pages
    FROM results WHERE page BETWEEN 1 AND n_pages GROUP BY meta_id) r ON p.meta_id = r.meta_id
),
landed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id, extracted_on ORDER BY requested_at DESC, meta_id DESC) AS rn
    FROM outcomes WHERE succeeded) WHERE rn = 1
),
landed_pages AS (
  SELECT r.*, l.total_n, l.listing_name FROM results r JOIN landed l ON r.meta_id = l.meta_id
  WHERE r.page BETWEEN 1 AND r.n_pages
),
landed_elements AS (
  SELECT listing_id, extracted_on, page, pos, e,
         json_extract_string(e, '$.id') AS id
  FROM (SELECT listing_id, extracted_on, page,
               unnest(json_extract(body, '$[*]')) AS e,
               unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
        FROM landed_pages)
)"""

# Whether a text is a JSON array whose elements are all objects ([] included).
OBJECT_ARRAY = (
    "(coalesce(json_valid({b}), false) AND json_type({b}) = 'ARRAY' AND "
    "coalesce(list_bool_and(list_transform(json_extract({b}, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true))"
)


def typed_fields(e: str) -> str:
    """SQL: the record fields of JSON element ``e``, text except double coordinates."""
    out = []
    for f in RECORD_FIELDS:
        v = f"json_extract_string({e}, '$.{f}')"
        out.append(f"TRY_CAST({v} AS DOUBLE) AS {f}" if f in ("longitude", "latitude") else f"{v} AS {f}")
    return ", ".join(out)
