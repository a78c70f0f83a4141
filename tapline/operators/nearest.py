"""Exact nearest neighbours on the globe, at any range.

Targets lie in cubes around the unit sphere, each cut into 4 x 4 x 4 smaller
ones per level.  A point starts with the few largest cubes that hold targets
and goes down level by level.  One target of every cube gives a distance that
can be reached; a cube whose near side is farther than the best of these can't
hold the nearest target and is left out.  So a lonely point a thousand
kilometres from a crowded city looks only at the city's near edge, and neither
the poles nor the 180th meridian are special.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions import geo

# The smallest cubes are some 50 metres wide.
LEVELS = 9
# Chords closer than this (6 mm) are told apart by the exact distance alone.
_SLACK = 1e-9
_AXES = ("x", "y", "z")


def _on_sphere(points: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return points.select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def _index(axis: Column, level: int) -> Column:
    n = 4**level
    return F.least(F.floor((axis + 1) / 2 * n), F.lit(n - 1)).cast("long")


def _cube(level: int, up: int = 0) -> Column:
    """The number of the cube of ``level`` that holds x, y, z, or of the one ``up`` levels above it."""
    x, y, z = (F.shiftright(_index(F.col(a), level), 2 * up) for a in _AXES)
    return F.shiftleft(x, 42) + F.shiftleft(y, 21) + z


def _cubes(targets: DataFrame, level: int) -> DataFrame:
    """Each filled cube of ``level``: its number, its parent's, its corner and one of its targets."""
    filled = targets.groupBy(_cube(level, up=1).alias("cube"), _cube(level).alias("child"),
                             *[_index(F.col(a), level).alias(f"i{a}") for a in _AXES])
    return filled.agg(F.min(F.struct(*_AXES)).alias("sample"))


def _chord(gaps: list[Column]) -> Column:
    return F.sqrt(sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]))


def nearest(points: DataFrame, targets: DataFrame) -> DataFrame:
    """For each of ``points`` the nearest of ``targets``: latitude, longitude, nearest_id, distance_km.

    ``points`` are distinct (latitude, longitude), ``targets`` (id, latitude,
    longitude); both are read several times and should be stored.  On a tie
    the first id by code point wins.  Without targets the result has no rows.
    """
    # Of several targets on one spot only the first id can win.
    spots = _on_sphere(targets.groupBy("latitude", "longitude").agg(F.min("id").alias("id")))
    at = ["latitude", "longitude"]
    # All largest cubes have one parent; there are at most 64 of them, whatever the data.
    found = _on_sphere(points).withColumn("cube", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        cubes = _cubes(spots, level)
        side = 2 / 4**level
        near = found.join(F.broadcast(cubes) if level == 1 else cubes, "cube")
        outside = [
            F.greatest(F.lit(0.0), F.col(f"i{a}") * side - 1 - F.col(a), F.col(a) - ((F.col(f"i{a}") + 1) * side - 1))
            for a in _AXES
        ]
        reached = _chord([F.col(a) - F.col("sample").getField(a) for a in _AXES])
        bounded = near.select(*at, *_AXES, F.col("child").alias("cube"), _chord(outside).alias("_low"), reached.alias("_high"))
        best = F.min("_high").over(Window.partitionBy(*at))
        found = bounded.withColumn("_best", best).where(F.col("_low") <= F.col("_best") + _SLACK).select(*at, *_AXES, "cube")
    leaves = spots.select(_cube(LEVELS).alias("cube"), "id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    km = geo.haversine_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    return found.join(leaves, "cube").groupBy(*at).agg(F.min(F.struct(km.alias("km"), "id")).alias("n")).select(
        *at, F.col("n.id").alias("nearest_id"), F.col("n.km").alias("distance_km"))
