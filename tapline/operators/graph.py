"""Connected components by alternating large-star and small-star steps.

Each step replaces links by links to a smaller neighbour, so every component
shrinks to a star around its smallest node in a number of rounds that grows
with the logarithm of the graph, not with the longest chain of links.  Both
steps are a grouped minimum, combined map-side, and a join back to the links;
no list of a node's neighbours is ever gathered.  The lineage is cut by a
reliable checkpoint after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.session import ensure_checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours over to its smallest one."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = both.where(F.col("b") > F.col("a")).join(smallest, "a")
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every node links its smaller neighbours, and itself, to the smallest of them (links have a > b)."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").where(F.col("b") != F.col("low"))
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", F.col("low").alias("b"))).distinct()


def star_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that some link joins to a smaller one.

    ``links`` holds undirected pairs of comparable values; loops and nulls are
    ignored.  The smallest node of a component, and nodes without links, are
    their own component and get no row.
    """
    ensure_checkpoint_dir(links.sparkSession)
    now = (
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).alias("_a"), F.col(b).alias("_b"))
        .where("_a != _b")
        .select("a", "b")
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
        now = _small_star(_large_star(now)).checkpoint()


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``node, component``: nodes that share a key, directly or through others, and their smallest node.

    Nodes of a key link to its smallest node rather than to each other, so a
    key shared by a third of all nodes adds one link per node.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    members = edges.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct().checkpoint()
    first = members.groupBy("key").agg(F.min("node").alias("first"))
    found = star_components(members.join(first, "key"), "node", "first")
    return (
        members.select("node")
        .distinct()
        .join(found, "node", "left")
        .select(F.col("node").alias(node), F.coalesce("component", "node").alias("component"))
    )
