"""Mining hard negatives: for anchor vectors, high-scoring rows of another label, found in cover trees.

Scores are inner products.  Candidates are dealt into blocks, and each block becomes
a cover tree: every node has a centre, its children's radii are half of its own,
and every point below a node lies within the node's covering radius.  One more
coordinate gives all candidates the same norm, so that they lie on a sphere: there
the angles between a query, a node's centre and its radius bound the scores of all
points below the node.

A search goes down the tree level by level and leaves out nodes whose bounds lie
outside the query's window of scores.  Each query then visits its most promising
leaves first and verifies their points exactly; what it finds there rules out most
leaves that are left, and the others are verified too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.session import ensure_checkpoint_dir

BLOCK_ROWS = 8192
LEAF_ROWS = 1024
MAX_CHILDREN = 48
BEST_LEAVES = 3
QUERY_ROWS = 1024
_EXACT = 2.0**53


class CoverTree:
    """A cover tree over the rows of ``points``, whole numbers in double precision."""

    def __init__(self, points: np.ndarray):
        square = np.einsum("ij,ij->i", points, points)
        self.norm = float(np.sqrt(square.max(initial=0)))
        self.points = np.column_stack([points, np.sqrt(np.maximum(self.norm**2 - square, 0))])
        self.order = np.arange(len(points))
        centre, radius, first, end, parent = [], [], [], [], []
        level, self.levels = [(0, len(points), -1)], []
        while level:
            self.levels.append(slice(len(centre), len(centre) + len(level)))
            below = []
            for start, stop, of in level:
                members = self.points[self.order[start:stop]]
                distance = np.linalg.norm(members - members[0], axis=1)
                node = len(centre)
                centre.append(members[0])
                radius.append(distance.max())
                first.append(start)
                end.append(stop)
                parent.append(of)
                if stop - start > LEAF_ROWS and radius[-1] > 0:
                    below += [(a, b, node) for a, b in self._split(start, members, distance, radius[-1] / 2)]
            level = below
        self.centre = np.array(centre)
        self.reach = 2 * np.arcsin(np.minimum(np.array(radius) / (2 * max(self.norm, 1e-300)), 1))
        self.first, self.end, self.parent = (np.array(x) for x in (first, end, parent))
        self.leaf = np.ones(len(centre), dtype=bool)
        self.leaf[self.parent[1:]] = False

    def _split(self, start: int, members: np.ndarray, distance: np.ndarray, within: float) -> list[tuple[int, int]]:
        """Cover a node's points by children of radius ``within``, each around the point farthest from those before.

        What ``MAX_CHILDREN`` children don't cover is dealt to the nearest of them, at a greater radius.
        """
        child = np.zeros(len(members), dtype=np.int64)
        nearest = distance.copy()
        for k in range(1, MAX_CHILDREN):
            far = int(nearest.argmax())
            if nearest[far] <= within:
                break
            apart = np.linalg.norm(members - members[far], axis=1)
            closer = apart < nearest
            child[closer], nearest[closer] = k, apart[closer]
        by_child = np.lexsort((nearest, child))  # a child's centre comes first
        cuts = start + np.concatenate([[0], np.flatnonzero(np.diff(child[by_child])) + 1, [len(members)]])
        self.order[start : start + len(members)] = self.order[start : start + len(members)][by_child]
        return list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))

    def bounds(self, queries: np.ndarray, size: np.ndarray, of: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds for the scores of query ``of[i]`` with any point below ``nodes[i]``."""
        most = size[of] * self.norm
        middle = np.einsum("ij,ij->i", queries[of], self.centre[nodes, :-1]) / np.maximum(most, 1e-300)
        angle, reach = np.arccos(np.clip(middle, -1, 1)), self.reach[nodes]
        slack = 0.5 + 1e-7 * most
        return most * np.cos(np.minimum(angle + reach, np.pi)) - slack, most * np.cos(np.maximum(angle - reach, 0)) + slack

    def search(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, fits, tie: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the scores and rows of its best ``k`` points with a score from ``low`` to ``high``.

        ``fits(query, rows)`` says which rows may be found; of equal scores the smaller ``tie`` comes first.
        """
        size = np.linalg.norm(queries, axis=1)
        of, nodes = np.arange(len(queries)), np.zeros(len(queries), dtype=np.int64)
        leaves = [(of[:0], nodes[:0], size[:0])]
        children = np.argsort(self.parent, kind="stable")
        start = np.searchsorted(self.parent[children], np.arange(len(self.parent) + 1))
        while len(of):
            least, most = self.bounds(queries, size, of, nodes)
            inside = (most >= low[of]) & (least <= high[of])
            of, nodes, most = of[inside], nodes[inside], most[inside]
            leaf = self.leaf[nodes]
            leaves.append((of[leaf], nodes[leaf], most[leaf]))
            of, nodes = of[~leaf], nodes[~leaf]
            n = start[nodes + 1] - start[nodes]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            of, nodes = np.repeat(of, n), children[np.repeat(start[nodes], n) + step]
        of, nodes, most = (np.concatenate(x) for x in zip(*leaves, strict=True))
        best_first = np.lexsort((-most, of))
        of, nodes, most = of[best_first], nodes[best_first], most[best_first]
        at, end = np.searchsorted(of, np.arange(len(queries))), np.searchsorted(of, np.arange(len(queries)), side="right")
        found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in queries]
        enough = low.copy()

        def visit(who: np.ndarray, where: np.ndarray) -> None:
            """Verify the points of leaf ``where[i]`` for query ``who[i]``, all queries of a leaf at once."""
            by_leaf = np.argsort(where, kind="stable")
            for part in np.split(by_leaf, np.flatnonzero(np.diff(where[by_leaf])) + 1):
                group = who[part]
                group = group[best[group, where[part[0]]] >= enough[group]]
                rows = self.order[self.first[where[part[0]]] : self.end[where[part[0]]]]
                scores = inner_products(queries[group], self.points[rows, :-1])
                good = (scores >= enough[group, None]) & (scores <= high[group, None])
                good &= fits(group, rows)
                for i in np.flatnonzero(good.any(axis=1)):
                    q = group[i]
                    s, r = np.append(found[q][0], scores[i, good[i]]), np.append(found[q][1], rows[good[i]])
                    top = np.lexsort((tie[r], -s))[:k]
                    found[q] = s[top], r[top]
                    if len(top) == k:
                        enough[q] = s[top[-1]]

        best = np.full((len(queries), len(self.leaf)), -np.inf)
        best[of, nodes] = most
        for _ in range(BEST_LEAVES):
            turn = np.flatnonzero(at < end)
            if len(turn):
                visit(turn, nodes[at[turn]])
            at = np.minimum(at + 1, end)
        rest = np.arange(len(of)) >= at[of]
        if rest.any():
            visit(of[rest], nodes[rest])
        return found


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1) < _EXACT:
        return a @ b.T
    return np.array([[sum(int(x) * int(y) for x, y in zip(p, q, strict=True)) for q in b] for p in a], dtype=object).reshape(len(a), len(b))


def _matrix(vectors: pa.Array, scale: float, width: int | None = None) -> np.ndarray:
    """Rows of ``floor(scale * x)``, each cut or filled up with zeros to ``width``, by default the longest row's."""
    size = np.asarray(vectors.value_lengths()).astype(np.int64)
    width = int(size.max(initial=0)) if width is None else width
    out = np.zeros((len(size), max(width, int(size.max(initial=0)))))
    out[np.arange(out.shape[1]) < size[:, None]] = np.floor(scale * np.asarray(vectors.flatten(), dtype=np.float64))
    return out[:, :width]


def _search_blocks(rows: DataFrame, queries: DataFrame, blocks: int, same_label: bool, k: int, scale: float) -> DataFrame:
    """The best ``k`` rows of every block for every query: ``anchor, positive, found, score``.

    Queries are anchors (``id, label, vector``) with the ``positive`` they ask for and
    the window of scores, ``low`` to ``high``.  A task holds the tree of one block at a
    time, and all queries stream past it.
    """

    def answers(tree: CoverTree, ids: np.ndarray, labels: np.ndarray, asked: pa.RecordBatch) -> pa.RecordBatch:
        anchor, label = np.asarray(asked["id"]), np.array(asked["label"].to_pylist(), dtype=str)

        def fits(query: np.ndarray, row: np.ndarray) -> np.ndarray:
            same = label[query][:, None] == labels[row]
            return (same & (anchor[query][:, None] != ids[row])) if same_label else ~same

        vectors = _matrix(asked["vector"], scale, tree.points.shape[1] - 1)
        found = tree.search(vectors, np.asarray(asked["low"]), np.asarray(asked["high"]), fits, ids, k)
        of = pa.array(np.repeat(np.arange(len(found)), [len(s) for s, _ in found]))
        scores = pa.array([int(s) for some, _ in found for s in some], pa.int64())
        columns = [asked["id"].take(of), asked["positive"].take(of), pa.array(ids[np.concatenate([r for _, r in found])]), scores]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "positive", "found", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, tree = None, [], None
        for batch in batches:
            kind = 2 * np.asarray(batch["block"]) + np.asarray(batch["is_query"])
            cuts = np.unique(np.concatenate([np.arange(0, len(kind), QUERY_ROWS), np.flatnonzero(np.diff(kind)) + 1, [len(kind)]]))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                if kind[a] // 2 != block:
                    block, held, tree = kind[a] // 2, [], None
                if not kind[a] % 2:
                    held.append(batch.slice(a, b - a))
                    continue
                if held:
                    members = pa.Table.from_batches(held).combine_chunks()
                    ids, labels = np.asarray(members["id"]), np.array(members["label"].to_pylist(), dtype=str)
                    tree, held = CoverTree(_matrix(members["vector"].combine_chunks(), scale)), []
                if tree is not None:
                    yield answers(tree, ids, labels, batch.slice(a, b - a))

    no_query = [F.lit(None).cast(t).alias(c) for c, t in (("positive", "long"), ("low", "double"), ("high", "double"))]
    own = F.pmod(F.xxhash64("id", "label"), F.lit(blocks)).alias("block")
    dealt = rows.select("id", "label", "vector", *no_query, own, F.lit(False).alias("is_query"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    asked = queries.select("id", "label", "vector", "positive", "low", "high", every, F.lit(True).alias("is_query"))
    met = dealt.union(asked).repartition(blocks, "block").sortWithinPartitions("block", "is_query")
    return met.mapInArrow(run, "anchor long, positive long, found long, score long")


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of each key over all blocks, numbered by ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: float = 256.0) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for ``rows`` of ``vec_id, label, vector``.

    Components count as ``floor(scale * x)``, and a score is the inner product with
    the anchor.  The positives of an anchor are the other rows of its label with the
    highest scores; equal scores go by vec_id.  For each positive the best
    rows of other labels are returned that score at most as much as it does and at
    least ``least_percent`` of that.  An anchor or positive without any is left out.

    Rows take no part if their vec_id, label or vector is null or a component is
    null, not finite or 2**24 or more when scaled.  Rows that repeat each other count
    once.  Vectors of unequal length compare as if filled up with zeros.
    Other columns are not read.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) * scale < 2.0**24, F.lit(False)))
    candidates = (
        rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string").alias("label"), "vector", is_anchor.alias("is_anchor"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound)
        .distinct()
        .checkpoint()
    )
    blocks = max(1, -(-candidates.count() // BLOCK_ROWS))
    anchors = candidates.where("is_anchor").select("id", "label", "vector")
    everything = [F.lit(None).cast("long").alias("positive"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")]
    found = _search_blocks(candidates, anchors.select("*", *everything), blocks, True, positives, scale)
    liked = _best(found, ["anchor"], positives).select(F.col("anchor").alias("id"), F.col("found").alias("positive"), F.col("score").alias("high")).checkpoint()
    windows = anchors.join(liked, "id").select("id", "label", "vector", "positive", F.ceil(F.col("high") * float(least_percent) / 100).cast("double").alias("low"), F.col("high").cast("double").alias("high"))
    hard = _best(_search_blocks(candidates, windows.where("low <= high"), blocks, False, negatives, scale), ["anchor", "positive"], negatives)
    return hard.join(liked.select(F.col("id").alias("anchor"), "positive", F.col("high").alias("positive_score")), ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
