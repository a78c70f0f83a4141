"""Where silver breweries stand to each other.  Silver is each listing's latest load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions import geo, text
from tapline.operators.nearest import nearest
from tapline.operators.silver import latest_loads
from tapline.plans.common_sql import SILVER
from tapline.session import new_workspace
from tapline.sources import tables


def nearest_open_brewery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every closed brewery with coordinates, the nearest one that is open."""
    silver = latest_loads(tables.snapshots(spark, tables_dir)).where(F.col("id").isNotNull())
    kind = F.coalesce(text.trim_lower(F.col("brewery_type")), F.lit(""))
    kinds = silver.groupBy("id").agg(
        F.max(kind == "closed").alias("closed"), F.max(kind.isin("closed", "planning")).alias("not_open"))
    valid = geo.valid_coordinates(F.col("latitude"), F.col("longitude"))
    # Adding 0.0 makes -0.0 and 0.0 the same place.
    spots = silver.where(valid).select(
        "id", *[(F.col(c) + F.lit(0.0)).alias(c) for c in ("latitude", "longitude")]).distinct()
    path = new_workspace(spark, "nearest_open") + "/spots"
    spots.join(kinds.where(F.col("closed") | ~F.col("not_open")), "id").select(
        "id", "latitude", "longitude", "closed").write.parquet(path)
    stored = spark.read.parquet(path)
    closed = stored.where("closed").drop("closed")
    found = nearest(closed.select("latitude", "longitude").distinct(), stored.where("not closed").drop("closed"))
    # An id can have several places; its closest pair counts.
    best = F.min(F.when(F.col("nearest_id").isNotNull(), F.struct("distance_km", "nearest_id")))
    return closed.join(found, ["latitude", "longitude"], "left").groupBy("id").agg(best.alias("n")).select(
        "id", "n.nearest_id", "n.distance_km")


# ---- SQL of the results ------------------------------------------------------------------
SQL_STATED_JOBS = ["nearest_open_brewery"]

NEAREST_OPEN_BREWERY_SQL = f"""
WITH {SILVER},
kinds AS (
  SELECT id, bool_or(coalesce(lower(trim(brewery_type)), '') = 'closed') AS closed,
         bool_or(coalesce(lower(trim(brewery_type)), '') IN ('closed', 'planning')) AS not_open
  FROM silver WHERE id IS NOT NULL GROUP BY id),
spots AS (
  SELECT DISTINCT s.id, latitude, longitude, closed, not_open FROM silver s JOIN kinds k ON s.id = k.id
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)),
pairs AS (
  SELECT a.id, b.id AS other,
         2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS km
  FROM spots a LEFT JOIN spots b ON NOT b.not_open WHERE a.closed)
SELECT id, arg_min(other, (km, other)) AS nearest_id, min(km) AS distance_km FROM pairs GROUP BY id
"""
