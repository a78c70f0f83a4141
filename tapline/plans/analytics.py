"""Analytics over silver: duplicate clusters, nearby pairs, canonical names, a type classifier.

Silver is each listing's latest load.  Each job takes the session and the
folder holding the input tables and returns its result as a DataFrame.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions import geo, text
from tapline.operators.graph import connected_components
from tapline.operators.history import first_rows
from tapline.operators.silver import latest_loads
from tapline.sources import tables


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_loads(tables.snapshots(spark, tables_dir))


# ---- duplicate clusters --------------------------------------------------------
def duplicate_brewery_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids linked through a shared phone number or website host, grouped into components."""
    silver = _silver(spark, tables_dir).where(F.col("id").isNotNull())
    phone = silver.select("id", F.concat(F.lit("phone:"), text.phone_digits(F.col("phone"))).alias("key"))
    host = silver.select("id", F.concat(F.lit("host:"), text.url_host(F.col("website_url"))).alias("key"))
    edges = phone.unionByName(host).where(F.col("key").isNotNull())
    comp = connected_components(edges, node="id", key="key")
    # Sizes are a grouped count joined back, so a huge component is never gathered in one task.
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    sized = comp.join(sizes.where(F.col("cluster_size") >= 2), "component")
    return sized.select(
        "id", F.col("component").alias("cluster_id"), F.col("cluster_size").cast("long")
    )


# ---- pairs within a distance ---------------------------------------------------
def _unit_vector(lat: F.Column, lon: F.Column) -> list[F.Column]:
    p, l = F.radians(lat), F.radians(lon)
    return [F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)]


def pairs_within(points: DataFrame, max_km: float) -> DataFrame:
    """Pairs of different ids with some points at most ``max_km`` apart, smallest distance.

    Points are placed on the unit sphere and bucketed into cubes whose side
    is the chord of ``max_km``; two points that close lie in the same or
    adjacent cubes, so each point meets only the 27 cubes around it.  This
    is an equi-join on the cube, with no band of longitude to widen near the
    poles or break at the date line.
    """
    side = 2 * math.sin(max_km / (2 * geo.EARTH_RADIUS_KM)) * 1.000001
    xyz = _unit_vector(F.col("latitude"), F.col("longitude"))
    cells = points.select(
        "id", "latitude", "longitude",
        *[F.floor(c / side).cast("long").alias(n) for c, n in zip(xyz, ["cx", "cy", "cz"])],
    )
    shifts = F.array(*[
        F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy"), F.lit(k).alias("dz"))
        for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)
    ])
    near = cells.select(
        F.col("id").alias("id_b"), F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"),
        "cx", "cy", "cz", F.explode(shifts).alias("d"),
    ).select(
        "id_b", "lat_b", "lon_b",
        (F.col("cx") + F.col("d.dx")).alias("cx"),
        (F.col("cy") + F.col("d.dy")).alias("cy"),
        (F.col("cz") + F.col("d.dz")).alias("cz"),
    )
    joined = cells.join(near, ["cx", "cy", "cz"]).where(F.col("id") < F.col("id_b"))
    dist = geo.haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat_b"), F.col("lon_b"))
    close = joined.select(F.col("id").alias("id_a"), "id_b", dist.alias("distance_km")).where(
        F.col("distance_km") <= max_km
    )
    return close.groupBy("id_a", "id_b").agg(F.min("distance_km").alias("distance_km"))


def brewery_pairs_within_1km(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct silver breweries located within one kilometre of each other."""
    silver = _silver(spark, tables_dir)
    points = silver.where(
        F.col("id").isNotNull() & geo.valid_coordinates(F.col("latitude"), F.col("longitude"))
    ).select("id", "latitude", "longitude").distinct()
    return pairs_within(points, 1.0)


# ---- canonical names ------------------------------------------------------------
def canonical_name(name: F.Column) -> F.Column:
    """NFC, white space trimmed at both ends and inner runs made one space; case kept."""
    return text.collapse_space(text.nfc(name))


def name_canonicalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One canonical name per silver id, and whether any stored name differs from it."""
    silver = _silver(spark, tables_dir).where(F.col("id").isNotNull())
    named = silver.select("id", "name", canonical_name(F.col("name")).alias("canonical"))
    per = named.groupBy("id").agg(
        F.min("canonical").alias("canonical_name"),
        F.min("name").alias("_lo"),
        F.max("name").alias("_hi"),
    )
    same = (F.col("_lo") == F.col("canonical_name")) & (F.col("_hi") == F.col("canonical_name"))
    return per.select("id", "canonical_name", (~F.coalesce(same, F.lit(False))).alias("changed"))


# ---- type classifier --------------------------------------------------------------
# Ids ending in these characters are held out of training to measure accuracy.
HELD_OUT_ENDINGS = ("0", "1", "2")


def _tokens() -> F.Column:
    """Words of the name, their bigrams, and its last word and last two words.

    The kind of a brewery shows in how its name ends ('... Beer Co.',
    '... (Planned)', '... Tasting Room'), so the endings are features of
    their own.  Place fields were tried and left out: they lowered held-out
    accuracy.
    """
    words = F.filter(
        F.split(F.lower(F.coalesce(F.col("name"), F.lit(""))), r"[^\p{L}\p{N}&.()]+"),
        lambda t: F.length(t) > 0,
    )
    n = F.size(words)
    bigrams = F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.concat(F.try_element_at(words, i), F.lit("_"), F.coalesce(F.try_element_at(words, i + 1), F.lit(""))),
    )
    endings = F.array(
        F.concat(F.lit("last:"), F.try_element_at(words, F.lit(-1))),
        F.concat(F.lit("last2:"), F.coalesce(F.try_element_at(words, F.lit(-2)), F.lit("")), F.lit("_"),
                 F.try_element_at(words, F.lit(-1))),
    )
    return F.filter(F.concat(words, bigrams, endings), lambda t: t.isNotNull())


def type_examples(silver: DataFrame) -> DataFrame:
    """One example per distinct non-null id: tokens, label (or null), and its role."""
    first = first_rows(silver.where(F.col("id").isNotNull()), ["id"])
    label = text.trim_lower(F.col("brewery_type"))
    return first.select(
        "id", _tokens().alias("tokens"), label.alias("label"),
        F.col("id").substr(-1, 1).isin(*HELD_OUT_ENDINGS).alias("held_out"),
    )


def fit_type_model(train: DataFrame):
    """Hashed bag of tokens into multinomial naive Bayes: one pass of sums over the examples."""
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="skip")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16)
    nb = NaiveBayes(featuresCol="features", labelCol="y", smoothing=1.0, modelType="multinomial")
    return Pipeline(stages=[indexer, tf, nb]).fit(train)


def brewery_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn brewery_type from the name; predict a type for every silver id."""
    examples = type_examples(_silver(spark, tables_dir))
    train = examples.where(F.col("label").isNotNull() & ~F.col("held_out"))
    if train.isEmpty():
        return examples.select("id", F.lit(None).cast("string").alias("predicted_type"), F.col("label").isNotNull().alias("labelled"))
    indexer, hashing, regression = fit_type_model(train).stages
    scored = regression.transform(hashing.transform(examples))
    named = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
    ).transform(scored)
    return named.select("id", "predicted_type", F.col("label").isNotNull().alias("labelled"))
