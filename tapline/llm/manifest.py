"""A Merkle manifest of a dataset, with a version of it for every changed record.

Records are the leaves of one hash tree per group, and the groups' roots are the
leaves of a last tree, whose root stands for the whole dataset.  The trees are
persistent: a changed record makes a new version that holds only copies of the
record's ancestors and shares all other nodes with the manifest.

A tree is built in aligned blocks of 4,096 nodes.  Each block is one small group of
rows, and the block roots are the nodes of the next, much smaller tier.  A version
copies the ancestors within its block and goes on through the tiers above, which
are handed down to the blocks; so versions stay spread over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.session import new_workspace

BRANCHES = 8
BLOCK_LEVELS = 4

_NODE = "tree string, index long, size long, digest string"
_ABOVE = "proof array<struct<left:string,right:string>>, subroot string, root string"
_RUNS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
_KINDS = {"tree": pa.string(), "index": pa.int64(), "size": pa.int64(), "digest": pa.string(), "member": pa.string(), "id": pa.int64(), "changed": pa.string()}


def record_digest(*fields: Column | str) -> Column:
    """SHA-256 of a record: each field's length in bytes, a colon and its text; a dash for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def combined(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's digest leads to by way of its proof; it proves the leaf if it equals the known root."""
    return F.aggregate(proof, leaf if isinstance(leaf, Column) else F.col(leaf), lambda d, run: F.sha2(F.concat(run["left"], d, run["right"]), 256))


def _levels(digests: list[str], size: int, most: int) -> list[list[str]]:
    """The nodes of a block, level by level up to its root, on a tier of ``size`` nodes; ``most`` levels above the first."""
    levels = [digests]
    while size > 1 and len(levels) <= most:
        below = levels[-1]
        levels.append([combined(*below[i : i + BRANCHES]) for i in range(0, len(below), BRANCHES)])
        size = -(-size // BRANCHES)
    return levels


def _block_root(block_levels: int) -> Callable[[pa.Table], pa.Table]:
    """The node that a block's nodes have on the next tier."""

    def run(nodes: pa.Table) -> pa.Table:
        nodes, block = nodes.sort_by("index"), BRANCHES**block_levels
        first, size = nodes["index"][0].as_py(), nodes["size"][0].as_py()
        root = _levels(nodes["digest"].to_pylist(), size, block_levels)[-1][0]
        return pa.table([nodes["tree"][:1], pa.array([first // block]), pa.array([-(-size // block)]), pa.array([root])], ["tree", "index", "size", "digest"])

    return run


def _hand_down(columns: list[str], versions: bool, block_levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Give each node of a block its proof: its neighbours within the block, then the block's own proof."""

    def run(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("index").select(columns)
        top = above.to_pylist()[0] if above.num_rows else {"proof": [], "subroot": None, "root": None}
        levels = _levels(nodes["digest"].to_pylist(), nodes["size"][0].as_py(), block_levels) if nodes.num_rows else [[]]
        proofs = [top["proof"]]
        for level in reversed(levels[:-1]):
            runs = [level[i : i + BRANCHES] for i in range(0, len(level), BRANCHES)]
            proofs = [
                [{"left": "".join(run[:k]), "right": "".join(run[k + 1 :])}, *proof]
                for run, proof in zip(runs, proofs, strict=True)
                for k in range(len(run))
            ]
        proofs = proofs[: nodes.num_rows]
        subroots = [top["subroot"]] * len(proofs)
        columns_above = [pa.array(proofs, _RUNS), pa.array(subroots, pa.string()), pa.array([top["root"]] * len(proofs), pa.string())]
        out = nodes.cast(pa.schema([(c, _KINDS[c]) for c in columns]))
        for name, values in zip(["proof", "subroot", "root"], columns_above, strict=True):
            out = out.append_column(name, values)
        if versions:
            copies = []
            for digest, proof in zip(nodes["changed"].to_pylist(), proofs, strict=True):
                copies.append(digest and [digest])
                for run in proof if digest else ():
                    copies[-1].append(combined(run["left"], copies[-1][-1], run["right"]))
            out = out.append_column("version", pa.array(copies, pa.list_(pa.string())))
        return out

    return run


def _placed(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Number the rows of each ``tree`` by ``order`` (``index``, from 0) and count them (``size``), no tree in one task.

    Rows are sorted over all tasks and written; a row's number is its place in
    its task's run of the tree plus the lengths of the runs before.
    """
    at = F.monotonically_increasing_id()
    keys = ["tree", *order]
    rows.withColumn("_tie", at).repartitionByRange(*keys, "_tie").sortWithinPartitions(*keys, "_tie").withColumn("_at", at).drop("_tie").write.parquet(folder)
    placed = rows.sparkSession.read.parquet(folder).withColumn("_task", F.shiftright("_at", 33))
    runs = placed.groupBy("tree", "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(F.col("tree").alias("_tree"), F.col("_task").alias("_of"), (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    joined = placed.join(runs, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_task") == F.col("_of")))
    return joined.select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("index"), "size")


def _tiers(nodes: DataFrame, folder: str, block_levels: int) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of those nodes' blocks and so on, up to one node a tree."""
    tiers = [nodes]
    left = nodes.agg(F.max("size")).first()[0] or 0
    while left > 1 or len(tiers) == 1:
        blocks = tiers[-1].select("tree", "index", "size", "digest", _block_of(block_levels).alias("_block"))
        blocks.groupBy("tree", "_block").applyInArrow(_block_root(block_levels), _NODE).write.parquet(f"{folder}/{len(tiers)}")
        tiers.append(nodes.sparkSession.read.parquet(f"{folder}/{len(tiers)}"))
        left = -(-left // BRANCHES**block_levels)
    return tiers


def _block_of(block_levels: int) -> Column:
    return F.floor(F.col("index") / BRANCHES**block_levels)


def _with_proofs(nodes: DataFrame, above: DataFrame, block_levels: int, versions: bool = False) -> DataFrame:
    """``nodes`` with what ``above`` (``tree, index, proof, subroot, root``) says of their blocks."""
    kinds = ", ".join(f"`{c}` {t}" for c, t in nodes.dtypes)
    blocks = nodes.withColumn("_block", _block_of(block_levels)).groupBy("tree", "_block")
    schema = f"{kinds}, {_ABOVE}" + (", version array<string>" if versions else "")
    return blocks.cogroup(above.groupBy("tree", "index")).applyInArrow(_hand_down(nodes.columns, versions, block_levels), schema)


def manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of ``leaves`` (``tree, id, digest, changed``), one row each.

    The records of a ``tree`` stand in order of ``id`` (nulls first, equal ids by
    digest), and the trees in order of their name, null first.  Every run of eight
    nodes (the last may be shorter) has the digest of their digests as its parent.

    Returned are ``tree, id, digest, changed, index, size`` (the leaf's place in its tree, and the tree's leaves) with the tree's root
    ``subroot``, the dataset's ``root``, the leaf's ``proof`` (for each level the
    digests to the left and right of its ancestor in its run) and its ``version``:
    where ``changed`` is a digest, it and the copied ancestors up to the version's
    own root, which comes last; elsewhere null.  A table without rows gives none.
    Other columns are not read.  Blocks have eight to the power of ``block_levels`` nodes.
    """
    spark = leaves.sparkSession
    folder = new_workspace(spark, "manifest")
    rows = leaves.select(F.col("tree").cast("string"), F.col("id").cast("long"), "digest", F.col("changed").cast("string"))
    tiers = _tiers(_placed(rows, ["id", "digest", "changed"], f"{folder}/leaves"), f"{folder}/trees", block_levels)
    roots = tiers[-1].select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("member"), "digest")
    top = _tiers(_placed(roots, ["member"], f"{folder}/roots"), f"{folder}/top", block_levels)
    above = top[-1].select("tree", "index", F.expr("CAST(array() AS array<struct<left:string,right:string>>)").alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for tier in reversed(top[:-1]):
        above = _with_proofs(tier, above, block_levels)
    above = above.select(F.col("member").alias("tree"), F.lit(0).cast("long").alias("index"), "proof", F.col("digest").alias("subroot"), "root")
    for tier in reversed(tiers[1:-1]):
        above = _with_proofs(tier, above, block_levels).select("tree", "index", "proof", "subroot", "root")
    return _with_proofs(tiers[0], above, block_levels, versions=True)
