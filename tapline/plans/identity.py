"""Following a brewery's id over loads: ids that got lost, and breweries that change listings.

Each job takes the session and the folder holding the input tables and
returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.functions.json import RECORD_FIELDS
from tapline.session import new_workspace
from tapline.sources import tables

OTHER_FIELDS = [f for f in RECORD_FIELDS if f != "id"]


# ---- records without an id ---------------------------------------------------------------
def recover_ids(rows: DataFrame) -> DataFrame:
    """``rows`` with n_candidates and recovered_id.

    A row without an id has as candidates the ids of all rows that equal it in
    every other record field; a single one is the recovered id.  Both are null
    for rows that have an id.
    """
    record = F.struct(*OTHER_FIELDS)
    marked = rows.withColumn("_mark", F.xxhash64(*OTHER_FIELDS))
    lacking, known = marked.where(F.col("id").isNull()), marked.where(F.col("id").isNotNull())
    # Few rows lack an id: their marks, one number each, are broadcast and pick
    # the rows worth comparing where they are read, so no other record is shuffled.
    alike = known.join(F.broadcast(lacking.select("_mark").distinct()), "_mark", "left_semi")
    candidates = alike.select(record.alias("_record"), F.col("id").alias("_id")).distinct().groupBy("_record").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_id"))
    matched = lacking.withColumn("_record", record).join(candidates, "_record", "left").select(
        *rows.columns, F.coalesce("_n", F.lit(0)).cast("long").alias("n_candidates"),
        F.when(F.col("_n") == 1, F.col("_id")).alias("recovered_id"))
    return known.select(*rows.columns, F.lit(None).cast("long").alias("n_candidates"),
                        F.lit(None).cast("string").alias("recovered_id")).unionByName(matched)


def missing_id_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all loads back with recovered ids filled in; report each record that came without one."""
    path = new_workspace(spark, "recovered") + "/loads"
    rows = tables.snapshots(spark, tables_dir).unionByName(tables.moved_snapshots(spark, tables_dir))
    recovered = recover_ids(rows)
    recovered.withColumn("id", F.coalesce("id", "recovered_id")).write.parquet(path)
    return spark.read.parquet(path).where(F.col("n_candidates").isNotNull()).select(
        "extracted_on", "listing_id", "name", "n_candidates", "recovered_id")


# ---- breweries that change listings ---------------------------------------------------------
def departures(loads: DataFrame) -> DataFrame:
    """Each time an id of the listing's previous load is missing: where it went, and when it came back."""
    days = loads.select("listing_id", "extracted_on").distinct().withColumn(
        "left_on", F.lead("extracted_on").over(Window.partitionBy("listing_id").orderBy("extracted_on")))
    held = loads.where(F.col("id").isNotNull()).select("listing_id", "extracted_on", "id").distinct()
    again = F.lead("extracted_on").over(Window.partitionBy("listing_id", "id").orderBy("extracted_on"))
    gone = held.withColumn("returned_on", again).join(days, ["listing_id", "extracted_on"]).where(
        F.col("left_on").isNotNull() & ~F.col("left_on").eqNullSafe(F.col("returned_on")))
    elsewhere = held.select("id", F.col("listing_id").alias("_to"), F.col("extracted_on").alias("_on"))
    met = gone.join(elsewhere, "id").where((F.col("_to") != F.col("listing_id")) & (F.col("_on") >= F.col("extracted_on")))
    key = ["listing_id", "left_on", "id"]
    first = met.groupBy(*key).agg(F.min(F.struct("_on", "_to")).alias("_first"))
    return gone.join(first, key, "left").select(*key, F.col("_first._to").alias("to_listing_id"), "returned_on")


def brewery_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries that leave a listing: moved to another, back later, or gone (neither)."""
    return departures(tables.moved_snapshots(spark, tables_dir))


# ---- SQL of the results ------------------------------------------------------------------
SQL_STATED_JOBS = ["missing_id_recovery", "brewery_moves"]

MISSING_ID_RECOVERY_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS n, * FROM (
  SELECT * FROM brewery_snapshots UNION ALL BY NAME SELECT * FROM moved_snapshots))
SELECT a.extracted_on, a.listing_id, a.name, count(DISTINCT b.id) AS n_candidates,
       CASE WHEN count(DISTINCT b.id) = 1 THEN min(b.id) END AS recovered_id
FROM r a LEFT JOIN r b ON b.id IS NOT NULL AND {" AND ".join(f"a.{f} IS NOT DISTINCT FROM b.{f}" for f in OTHER_FIELDS)}
WHERE a.id IS NULL GROUP BY a.n, 1, 2, 3
"""

BREWERY_MOVES_SQL = """
WITH h AS (SELECT DISTINCT listing_id, extracted_on, id FROM moved_snapshots WHERE id IS NOT NULL),
d AS (SELECT listing_id, extracted_on AS p, lead(extracted_on) OVER (PARTITION BY listing_id ORDER BY extracted_on) AS left_on
      FROM (SELECT DISTINCT listing_id, extracted_on FROM moved_snapshots)),
gone AS (SELECT d.*, h.id FROM d JOIN h ON h.listing_id = d.listing_id AND h.extracted_on = p
         WHERE left_on IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM h x WHERE x.listing_id = d.listing_id AND x.extracted_on = left_on AND x.id = h.id))
SELECT g.listing_id, left_on, g.id,
       arg_min(x.listing_id, (x.extracted_on, x.listing_id)) FILTER (x.listing_id <> g.listing_id) AS to_listing_id,
       min(x.extracted_on) FILTER (x.listing_id = g.listing_id AND x.extracted_on > left_on) AS returned_on
FROM gone g LEFT JOIN h x ON x.id = g.id AND x.extracted_on >= p GROUP BY 1, 2, 3
"""
