"""Near-duplicate vectors by lattice hashing.

Each table projects unit vectors to eight dimensions at random and decodes them
to the nearest point of the E8 lattice.  A vector is filed under its own lattice
point and also looks into the neighbouring points nearest to it, so close
vectors on either side of a cell wall still meet.  Vectors that meet are
verified by their cosine in double precision.

With the defaults a pair of cosine 0.9 meets in some table with a probability of
about 0.95, one of cosine 0.95 almost surely; unrelated vectors meet in about one
of a hundred pairs.  For many millions of vectors raise ``scale`` (smaller cells)
together with ``tables``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.buckets import compare_in_buckets, pairs
from tapline.llm.words import mix
from tapline.operators.graph import star_components
from tapline.session import ensure_checkpoint_dir
from tapline.sources.tables import read_table

MIN_COSINE = 0.9
TABLES = 3
PROBES = 6
SCALE = 0.7


def _neighbours() -> np.ndarray:
    """The 240 lattice points next to the origin: two entries of +-1, or all +-1/2 with an even number of minuses."""
    ones = [(i, j, s, t) for i, j in combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    whole = np.zeros((len(ones), 8))
    for row, (i, j, s, t) in zip(whole, ones, strict=True):
        row[[i, j]] = s, t
    half = np.array([v for v in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0])
    return np.concatenate([whole, half])


NEIGHBOURS = _neighbours()


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points whose coordinates have an even sum."""
    near = np.rint(x)
    miss = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(miss[odd]).argmax(axis=1)
    near[odd, worst] += np.where(miss[odd, worst] >= 0, 1, -1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row: even points, or even points shifted by a half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision; shorter ones are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    size = np.asarray(vectors.value_lengths()).astype(np.int64)
    out = np.zeros((len(size), size.max(initial=1)))
    out[np.arange(out.shape[1]) < size[:, None]] = np.asarray(vectors.flatten(), dtype=np.float64)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def lattice_cells(unit: np.ndarray, table: int, scale: float, probes: int) -> np.ndarray:
    """Hashed lattice cells per vector for one table: its own first, then its nearest neighbours."""
    random = np.random.default_rng([8, table])
    shift = random.random(8)
    x = unit @ random.normal(size=(unit.shape[1], 8)) * scale + shift
    own = nearest_e8(x)
    order = np.argsort(-((x - own) @ NEIGHBOURS.T), axis=1)[:, :probes]
    points = np.concatenate([own[:, None], own[:, None] + NEIGHBOURS[order]], axis=1)
    cells = np.full(points.shape[:2], table, dtype=np.uint64)
    for k in range(8):
        cells = mix(cells * np.uint64(0x9E3779B97F4A7C15) + (2 * points[:, :, k]).astype(np.int64).view(np.uint64))
    return cells.view(np.int64)


def similar_pairs(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE
) -> DataFrame:
    """``a, b`` (a < b), once each: ids of the distinct ``id, vector`` rows with a cosine of at least ``min_cosine``."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                rows = batch.slice(at, 2000)
                unit = _matrix(rows["vector"])
                for t in range(tables):
                    cells = lattice_cells(unit, t, scale, probes)
                    who = pa.array(np.repeat(np.arange(len(cells)), cells.shape[1]))
                    own = np.zeros(cells.shape, dtype=bool)
                    own[:, 0] = True
                    columns = [rows["id"].take(who), rows["vector"].take(who), pa.array(cells.ravel()), pa.array(own.ravel())]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "bucket", "own"])

    def compare(table: pa.Table, group: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
        unit, ids, own = _matrix(table["vector"]), np.asarray(table["id"]), np.asarray(table["own"])
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for a, b in pairs(group, part):
            meet = (own[a] | own[b]) & (ids[a] != ids[b])
            a, b = a[meet], b[meet]
            near = np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine
            found.append((a[near], b[near]))
        a, b = (ids[np.concatenate(side)] for side in zip(*found, strict=True))
        once = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(once[0]), pa.array(once[1])], ["a", "b"])

    kind = vectors.schema["vector"].dataType.simpleString()
    dealt = vectors.select("id", "vector").repartition("id").mapInArrow(deal, f"id long, vector {kind}, bucket long, own boolean")
    return compare_in_buckets(dealt, "id", compare, "a long, b long").distinct()


def near_duplicate_vectors(
    rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", min_cosine: float = MIN_COSINE, **search: float
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``rows``.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest vec_id reachable by links, and ``kept`` marks that row of each
    component.  Equal vectors link with each other and are searched once.
    Vectors that are null, empty or zero, or hold null or non-finite numbers,
    link with nothing; so do rows without a vec_id, whose component is null and
    which are not kept.  Vectors of unequal length compare as if filled up with
    zeros.  Other columns are not read.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    all_rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    sound = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    marked = all_rows.withColumn("sound", sound)
    distinct = marked.where("sound").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    links = similar_pairs(distinct, min_cosine, **search).checkpoint()
    both = links.union(links.select("b", "a"))
    others = both.join(distinct.select(F.col("id").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("others"))
    found = (
        distinct.join(others, F.col("id") == F.col("a"), "left")
        .join(star_components(links), F.col("id") == F.col("node"), "left")
        .select(
            "vector",
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = marked.where("sound").join(found, "vector").select("vec_id", "n_links", "component_id")
    alone = marked.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.9."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
