"""Gold jobs: grouped counts over bronze and silver, and the chain that publishes them.

Every function takes the session and the folder holding the input tables and
returns the job's result as a DataFrame.  Jobs that write tables do so in a
fresh workspace under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.functions import geo, text
from tapline.operators import aggregates
from tapline.operators.silver import latest_loads, partition_value
from tapline.operators.versions import VersionedTable
from tapline.plans import pipeline
from tapline.plans.common_sql import RUNS, SILVER
from tapline.session import new_workspace
from tapline.sources import tables


def grouped_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null ids per exact (brewery_type, country) over every landed row."""
    return aggregates.grouped_count(tables.snapshots(spark, tables_dir))


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace silver with each listing's latest load, partitioned by country; read it back."""
    lake = pipeline.Lake(new_workspace(spark, "bronze_to_silver"))
    bronze = tables.snapshots(spark, tables_dir)
    pipeline.refresh_silver(bronze, lake)
    return VersionedTable(spark, lake.silver).read()


def silver_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish gold from the latest silver version as a new gold version."""
    lake = pipeline.Lake(new_workspace(spark, "silver_to_gold"))
    pipeline.refresh_silver(tables.snapshots(spark, tables_dir), lake)
    return pipeline.publish_gold(spark, lake)


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 gold rows ordered by brewery_type, then country, nulls first."""
    silver = latest_loads(tables.snapshots(spark, tables_dir))
    silver = silver.withColumn("country", partition_value("country"))
    return aggregates.preview(aggregates.grouped_count(silver))


def source_to_gold(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run metadata and pages through raw, bronze and silver to gold.

    On a ``root`` that holds a lake, a stopped run is taken up where it ended,
    and only runs that the lake lacks are landed.
    """
    lake = pipeline.Lake(root or new_workspace(spark, "source_to_gold"))
    meta, fetches = tables.listing_meta(spark, tables_dir), tables.page_fetches(spark, tables_dir)
    return pipeline.run_chain(meta, fetches, lake)


def legacy_gold_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original configuration: every stage reads version 0 and appends, one run per day.

    Run k appends day k to bronze, appends bronze version 0 to silver and
    appends the count of silver version 0 to gold.  The runs' versions are
    written in bulk (one job per layer), which gives the same versions as
    running them one by one.
    """
    lake = pipeline.Lake(new_workspace(spark, "legacy_gold_replay"))
    snaps = tables.snapshots(spark, tables_dir)
    bronze = VersionedTable(spark, lake.bronze)
    bronze.write_many(snaps, ["extracted_on"], mode="append")
    n_runs = len(bronze.versions())
    runs = F.explode(F.sequence(F.lit(1), F.lit(n_runs))).alias("_run")
    silver = VersionedTable(spark, lake.silver)
    run_keys = [(k,) for k in range(1, n_runs + 1)]
    silver.write_many(
        bronze.read(0).select("*", runs), ["_run"], mode="append", partition_by="country",
        drop_keys=["_run"], keys=run_keys,
    )
    gold = VersionedTable(spark, lake.gold)
    counts = aggregates.grouped_count(silver.read(0))
    gold.write_many(counts.select("*", runs), ["_run"], mode="append", drop_keys=["_run"], keys=run_keys)
    return gold.read()


def gold_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null ids per extraction day and exact (brewery_type, country)."""
    snaps = tables.snapshots(spark, tables_dir)
    return aggregates.grouped_count(snaps, ["extracted_on", "brewery_type", "country"])


def _silver_by_day(snaps: DataFrame) -> DataFrame:
    """For every extraction day d, the loads current in silver as of d.

    Each load stays current from its day until its listing's next load; its
    span is expanded into calendar days and kept where a load day exists.  The
    work is one row per load and day, never per record.
    """
    loads = snaps.select("listing_id", "extracted_on").distinct()
    w = Window.partitionBy("listing_id").orderBy("extracted_on")
    # One value: the last load day.
    last_day = loads.agg(F.max("extracted_on")).first()[0]
    spans = loads.withColumn("until", F.lead("extracted_on").over(w)).withColumn(
        "last_day", F.lit(last_day)
    )
    days = loads.select(F.col("extracted_on").alias("d")).distinct()
    expanded = spans.select(
        "listing_id",
        "extracted_on",
        F.explode(
            F.sequence(
                F.col("extracted_on"),
                F.coalesce(F.date_sub(F.col("until"), 1), F.col("last_day")),
            )
        ).alias("d"),
    )
    return expanded.join(days, "d", "left_semi")


def gold_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day after the first, the gold groups whose count changed from the previous day.

    Gold of day d sums each current load's per-group count.  The previous
    day's gold is shifted onto d and both sides are grouped together, so a
    group absent on one side counts 0 there without a join on nullable keys.
    """
    snaps = tables.snapshots(spark, tables_dir)
    per_load = aggregates.grouped_count(
        snaps, ["listing_id", "extracted_on", "brewery_type", "country"]
    )
    current = _silver_by_day(snaps)
    gold_d = (
        per_load.join(current, ["listing_id", "extracted_on"])
        .groupBy("d", "brewery_type", "country")
        .agg(F.sum("count_id").alias("n"))
    )
    days = snaps.select(F.col("extracted_on").alias("d")).distinct()
    # One row per day: the day list is tiny next to the loads.
    next_day = days.withColumn("next", F.lead("d").over(Window.orderBy("d")))
    first_day = days.agg(F.min("d")).first()[0]
    after = gold_d.select(
        "d", "brewery_type", "country", F.lit(0).cast("long").alias("before"), F.col("n").alias("after")
    )
    before = gold_d.join(next_day.where(F.col("next").isNotNull()), "d").select(
        F.col("next").alias("d"), "brewery_type", "country",
        F.col("n").alias("before"), F.lit(0).cast("long").alias("after"),
    )
    both = after.unionByName(before).where(F.col("d") > F.lit(first_day))
    out = both.groupBy("d", "brewery_type", "country").agg(
        F.sum("before").cast("long").alias("count_before"),
        F.sum("after").cast("long").alias("count_after"),
    )
    return out.select(
        F.col("d").alias("extracted_on"), "brewery_type", "country", "count_before", "count_after",
        (F.col("count_after") - F.col("count_before")).alias("delta"),
    ).where(F.col("delta") != 0)


def normalized_grouped_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids per cleaned (type, country) of silver: NFC, trimmed, lower-cased.

    Types and countries take few distinct values, so each distinct pair is
    cleaned once (the Unicode step runs in Python) and joined back, instead
    of running Python over every row.
    """
    silver = latest_loads(tables.snapshots(spark, tables_dir))
    pairs = silver.select("brewery_type", "country").distinct()
    cleaned = pairs.select(
        "brewery_type", "country",
        text.clean_key(F.col("brewery_type")).alias("_type"),
        text.clean_key(F.col("country")).alias("_country"),
    )
    keyed = silver.join(
        cleaned,
        silver["brewery_type"].eqNullSafe(cleaned["brewery_type"])
        & silver["country"].eqNullSafe(cleaned["country"]),
    ).select(F.col("_type").alias("type"), F.col("_country").alias("country"), silver["id"])
    return keyed.groupBy("type", "country").agg(F.count_distinct("id").alias("n_breweries"))


def type_country_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows per (country, state, type) with state, country and grand subtotals."""
    silver = latest_loads(tables.snapshots(spark, tables_dir))
    keys = ["country", "state_province", "brewery_type"]
    r = silver.rollup(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("id").alias("n_ids"),
        F.grouping_id(*keys).alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 2).otherwise(3)
    )
    return r.select(level.cast("int").alias("level"), *keys, "n_rows", "n_ids")


def type_country_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver ids for every grouping set of (brewery_type, country)."""
    silver = latest_loads(tables.snapshots(spark, tables_dir))
    c = silver.cube("brewery_type", "country").agg(
        F.count("id").alias("count_id"), F.grouping_id("brewery_type", "country").alias("_g")
    )
    gs = (
        F.when(F.col("_g") == 0, "both").when(F.col("_g") == 1, "type")
        .when(F.col("_g") == 2, "country").otherwise("none")
    )
    return c.select(gs.alias("grouping_set"), "brewery_type", "country", "count_id")


def distinct_breweries_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null ids and rows per exact country over all loads."""
    snaps = tables.snapshots(spark, tables_dir)
    return snaps.groupBy("country").agg(
        F.count_distinct("id").alias("n_breweries"), F.count(F.lit(1)).alias("n_rows")
    )


def approx_distinct_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched estimate of distinct ids per country: exact for small groups, about 1% off for large ones."""
    snaps = tables.snapshots(spark, tables_dir)
    return snaps.groupBy("country").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("id", 14)), F.lit(0)).cast("long").alias("approx_breweries")
    )


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three cities with most breweries per country of silver, ties kept."""
    silver = latest_loads(tables.snapshots(spark, tables_dir))
    cleaned = silver.select(
        text.trim_lower(F.col("country")).alias("country"),
        text.trim_lower(F.col("city")).alias("city"),
        "id",
    ).where(F.col("country").isNotNull() & F.col("city").isNotNull())
    counts = cleaned.groupBy("country", "city").agg(F.count_distinct("id").alias("n_breweries"))
    w = Window.partitionBy("country").orderBy(F.desc("n_breweries"))
    return counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= 3)


def country_partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, share and rank of each silver country partition ('' counts with null)."""
    silver = latest_loads(tables.snapshots(spark, tables_dir))
    counts = silver.select(partition_value("country")).groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    total = Window.partitionBy()
    return counts.select(
        "country",
        "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(total)).alias("share"),
        F.rank().over(Window.orderBy(F.desc("n_rows"))).cast("int").alias("rank"),
    )


def website_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct silver breweries per website host."""
    silver = latest_loads(tables.snapshots(spark, tables_dir))
    hosts = silver.select(text.url_host(F.col("website_url")).alias("host"), "id").where(
        F.col("host").isNotNull()
    )
    return hosts.groupBy("host").agg(F.count_distinct("id").alias("n_breweries"))


def geo_grid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct silver breweries per one-degree cell of valid coordinates."""
    silver = latest_loads(tables.snapshots(spark, tables_dir))
    ok = silver.where(geo.valid_coordinates(F.col("latitude"), F.col("longitude")))
    return ok.groupBy(
        F.floor("latitude").cast("int").alias("cell_lat"),
        F.floor("longitude").cast("int").alias("cell_lon"),
    ).agg(F.count_distinct("id").alias("n_breweries"))


def missing_coordinates_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact country of silver, rows without valid coordinates and their share."""
    silver = latest_loads(tables.snapshots(spark, tables_dir))
    invalid = ~geo.valid_coordinates(F.col("latitude"), F.col("longitude"))
    counts = silver.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(invalid, 1)).alias("n_invalid")
    )
    return counts.withColumn("invalid_share", F.col("n_invalid") / F.col("n_rows"))


def incremental_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold kept current by recounting only the groups each load touches.

    Loads replace their listing's rows in silver in (extracted_on, listing_id)
    order.  A load touches the groups of the rows it adds and of the rows of
    the load it replaces; its effect on a group is a change of rows and of
    non-null ids, and a group's count after load k is the running sum of
    those changes up to k.  The changes of all loads are computed at once,
    and the running sums are a window over each group's touching loads, so
    no load is replayed and no pairs of loads are formed.  Refresh k rewrites
    only the groups load k touched, as one readable gold version per load.
    """
    lake = pipeline.Lake(new_workspace(spark, "incremental_gold"))
    snaps = tables.snapshots(spark, tables_dir)
    per_load = snaps.groupBy("listing_id", "extracted_on", "brewery_type", "country").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("id").alias("n_ids")
    )
    # One row per load: its global position and the load of its listing it replaces.
    seq = (
        snaps.select("listing_id", "extracted_on").distinct()
        .withColumn("k", F.row_number().over(Window.orderBy("extracted_on", "listing_id")))
        .withColumn("replaces", F.lag("extracted_on").over(Window.partitionBy("listing_id").orderBy("extracted_on")))
    )
    added = per_load.join(seq, ["listing_id", "extracted_on"]).select(
        "k", "brewery_type", "country", "n_rows", "n_ids"
    )
    removed = per_load.join(
        seq.select("listing_id", F.col("replaces").alias("extracted_on"), "k"), ["listing_id", "extracted_on"]
    ).select("k", "brewery_type", "country", (-F.col("n_rows")).alias("n_rows"), (-F.col("n_ids")).alias("n_ids"))
    change = added.unionByName(removed).groupBy("k", "brewery_type", "country").agg(
        F.sum("n_rows").alias("d_rows"), F.sum("n_ids").alias("d_ids")
    )
    upto = Window.partitionBy("brewery_type", "country").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    recount = change.select(
        "k", "brewery_type", "country",
        F.sum("d_ids").over(upto).cast("long").alias("count_id"),
        F.sum("d_rows").over(upto).cast("long").alias("n_rows"),
    )
    table = VersionedTable(spark, lake.gold)
    table.write_many(recount.withColumnRenamed("k", "_k"), ["_k"], mode="append", drop_keys=["_k"])
    return current_gold(table)


def current_gold(table: VersionedTable, version: int | None = None) -> DataFrame:
    """Gold as of ``version`` of an incrementally refreshed table: each group's latest count."""
    rows = table.read(version, with_version=True)
    latest = rows.groupBy("brewery_type", "country").agg(
        F.max_by(F.struct("count_id", "n_rows"), F.col("_version")).alias("v")
    )
    return latest.where(F.col("v.n_rows") > 0).select(
        "brewery_type", "country", F.col("v.count_id").alias("count_id")
    )


# ---- the results in SQL ----------------------------------------------------------------
# Each constant states a job's result in plain SQL over the input tables.

GROUPED_COUNT_SQL = """
SELECT brewery_type, country, count(id) AS count_id FROM brewery_snapshots GROUP BY 1, 2
"""

SILVER_GOLD_SQL = f"""
WITH {SILVER}
SELECT brewery_type, nullif(country, '') AS country, count(id) AS count_id FROM silver GROUP BY 1, 2
"""

BRONZE_TO_SILVER_SQL = f"""
WITH {SILVER}
SELECT * REPLACE (nullif(country, '') AS country) FROM silver
"""

PREVIEW_SQL = SILVER_GOLD_SQL + " ORDER BY brewery_type ASC NULLS FIRST, country ASC NULLS FIRST LIMIT 20"

GOLD_BY_DAY_SQL = """
SELECT extracted_on, brewery_type, country, count(id) AS count_id FROM brewery_snapshots GROUP BY 1, 2, 3
"""

LEGACY_GOLD_REPLAY_SQL = """
WITH first_day AS (
  SELECT * FROM brewery_snapshots WHERE extracted_on = (SELECT min(extracted_on) FROM brewery_snapshots)),
g AS (SELECT brewery_type, nullif(country, '') AS country, count(id) AS count_id FROM first_day GROUP BY 1, 2)
SELECT g.* FROM g, (SELECT DISTINCT extracted_on FROM brewery_snapshots)
"""

GOLD_CHANGE_SQL = """
WITH loads AS (SELECT DISTINCT listing_id, extracted_on FROM brewery_snapshots),
days AS (SELECT DISTINCT extracted_on AS d FROM brewery_snapshots),
cur AS (SELECT d.d, l.listing_id, max(l.extracted_on) AS e FROM days d JOIN loads l ON l.extracted_on <= d.d GROUP BY 1, 2),
g AS (SELECT c.d, s.brewery_type, s.country, count(s.id) AS n FROM cur c
      JOIN brewery_snapshots s ON s.listing_id = c.listing_id AND s.extracted_on = c.e GROUP BY 1, 2, 3),
pairs AS (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM days),
k AS (SELECT d, brewery_type, country FROM g
      UNION SELECT pairs.d, g.brewery_type, g.country FROM g JOIN pairs ON g.d = pairs.p)
SELECT pairs.d AS extracted_on, k.brewery_type, k.country,
       coalesce(b.n, 0) AS count_before, coalesce(a.n, 0) AS count_after,
       coalesce(a.n, 0) - coalesce(b.n, 0) AS delta
FROM pairs JOIN k ON k.d = pairs.d
LEFT JOIN g a ON a.d = pairs.d AND a.brewery_type IS NOT DISTINCT FROM k.brewery_type
                AND a.country IS NOT DISTINCT FROM k.country
LEFT JOIN g b ON b.d = pairs.p AND b.brewery_type IS NOT DISTINCT FROM k.brewery_type
                AND b.country IS NOT DISTINCT FROM k.country
WHERE pairs.p IS NOT NULL AND coalesce(a.n, 0) <> coalesce(b.n, 0)
"""

NORMALIZED_GROUPED_COUNT_SQL = rf"""
WITH {SILVER},
c AS (SELECT id,
        nullif(lower(regexp_replace(nfc_normalize(brewery_type), '^\s+|\s+$', '', 'g')), '') AS type,
        nullif(lower(regexp_replace(nfc_normalize(country), '^\s+|\s+$', '', 'g')), '') AS country
      FROM silver)
SELECT type, country, count(DISTINCT id) AS n_breweries FROM c GROUP BY 1, 2
"""

TYPE_COUNTRY_ROLLUP_SQL = f"""
WITH {SILVER}
SELECT CAST(CASE grouping(country, state_province, brewery_type) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       country, state_province, brewery_type, count(*) AS n_rows, count(id) AS n_ids
FROM silver GROUP BY ROLLUP (country, state_province, brewery_type)
"""

TYPE_COUNTRY_CUBE_SQL = f"""
WITH {SILVER}
SELECT CASE grouping(brewery_type, country) WHEN 0 THEN 'both' WHEN 1 THEN 'type' WHEN 2 THEN 'country' ELSE 'none' END
         AS grouping_set,
       brewery_type, country, count(id) AS count_id
FROM silver GROUP BY CUBE (brewery_type, country)
"""

DISTINCT_BREWERIES_PER_COUNTRY_SQL = """
SELECT country, count(DISTINCT id) AS n_breweries, count(*) AS n_rows FROM brewery_snapshots GROUP BY 1
"""

TOP_CITIES_SQL = rf"""
WITH {SILVER},
c AS (SELECT nullif(lower(regexp_replace(country, '^\s+|\s+$', '', 'g')), '') AS country,
             nullif(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city, id FROM silver),
n AS (SELECT country, city, count(DISTINCT id) AS n_breweries FROM c
      WHERE country IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY country ORDER BY n_breweries DESC) AS INTEGER) AS rank FROM n)
SELECT * FROM r WHERE rank <= 3
"""

COUNTRY_PARTITION_SKEW_SQL = f"""
WITH {SILVER},
n AS (SELECT nullif(country, '') AS country, count(*) AS n_rows FROM silver GROUP BY 1)
SELECT country, n_rows, n_rows / sum(n_rows) OVER () AS share,
       CAST(rank() OVER (ORDER BY n_rows DESC) AS INTEGER) AS rank FROM n
"""

WEBSITE_HOSTS_SQL = f"""
WITH {SILVER},
h AS (SELECT id, CASE WHEN contains(website_url, '://')
        THEN regexp_replace(lower(regexp_extract(website_url, '://([^/?#]*)', 1)), '^www\\.', '') END AS host
      FROM silver)
SELECT host, count(DISTINCT id) AS n_breweries FROM h WHERE host IS NOT NULL GROUP BY 1
"""

GEO_GRID_COUNTS_SQL = f"""
WITH {SILVER}
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(DISTINCT id) AS n_breweries
FROM silver
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
GROUP BY 1, 2
"""

MISSING_COORDINATES_BY_COUNTRY_SQL = f"""
WITH {SILVER},
v AS (SELECT country, coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                               AND NOT (latitude = 0 AND longitude = 0), false) AS ok FROM silver)
SELECT country, count(*) AS n_rows, count(*) FILTER (WHERE NOT ok) AS n_invalid,
       count(*) FILTER (WHERE NOT ok) / count(*) AS invalid_share
FROM v GROUP BY 1
"""

INCREMENTAL_GOLD_SQL = f"""
WITH {SILVER}
SELECT brewery_type, country, count(id) AS count_id FROM silver GROUP BY 1, 2
"""

SOURCE_TO_GOLD_SQL = f"""
WITH {RUNS},
latest AS (SELECT listing_id, max(extracted_on) AS extracted_on FROM landed GROUP BY 1)
SELECT json_extract_string(e, '$.brewery_type') AS brewery_type,
       nullif(json_extract_string(e, '$.country'), '') AS country,
       count(json_extract_string(e, '$.id')) AS count_id
FROM landed_elements JOIN latest USING (listing_id, extracted_on) GROUP BY 1, 2
"""
