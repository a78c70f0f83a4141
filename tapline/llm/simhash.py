"""Near-duplicate texts by SimHash fingerprints and tables of distances to pivots.

A text's fingerprint has a bit set where more than half of its shingles' hashes
have it.  Texts whose fingerprints differ in few bits link, and linked texts
form a component.

Candidates come from bit blocks: of ``max_bits + 2`` blocks of a fingerprint, at
least two are equal in any linked pair, so equal pairs of blocks are buckets and
no link is lost.  Within a bucket the distances of every fingerprint to a set of
fixed pivots are tabled once; by the triangle inequality a pair whose distances
to any pivot differ by more than ``max_bits`` cannot link and is discarded, and
the pairs left are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.buckets import Forest, compare_in_buckets, pairs
from tapline.llm.words import SPACE, slices, text_bytes, word_spans
from tapline.operators.graph import star_components
from tapline.session import ensure_checkpoint_dir
from tapline.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)


def fingerprint_texts(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The 64-bit fingerprint of each text; 0 for texts without words.

    A shingle is ``shingle_words`` lower-cased words joined by single spaces, or
    all words of a shorter text; its hash is XXH64 with seed 42.
    """
    data, at = text_bytes(texts)
    starts, ends, first = word_spans(data, at)
    out = np.zeros(len(texts), dtype=np.uint64)
    if not len(starts):
        return out
    keep = ~SPACE[data]
    keep[ends[ends < len(data)]] |= SPACE[data[ends[ends < len(data)]]]
    moved = np.cumsum(keep) - keep
    joined = data[keep]
    joined[SPACE[joined]] = 32
    starts, ends = moved[starts], moved[ends - 1] + 1
    n = np.diff(first)
    shingles = np.where(n > 0, np.maximum(n - shingle_words + 1, 1), 0)
    base = np.cumsum(shingles) - shingles
    word = np.arange(shingles.sum()) + np.repeat(first[:-1] - base, shingles)
    last = np.minimum(word + shingle_words, np.repeat(first[1:], shingles)) - 1
    raw, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(raw[a:b], 42) for a, b in zip(starts[word].tolist(), ends[last].tolist(), strict=True)), np.uint64, len(word)
    )
    some = np.flatnonzero(shingles)
    for bit in range(64):
        on = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), base[some])
        out[some] |= (2 * on > shingles[some]).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` (a long holding the 64 bits) for every row of ``docs``; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            fp = fingerprint_texts(part["text"], shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(fp)], ["doc_id", "fp"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def _blocks(max_bits: int) -> list[int]:
    """A mask, as a signed long, for every two of ``max_bits + 2`` blocks of bits."""
    cuts = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    block = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [((x | y) ^ (1 << 63)) - (1 << 63) for x, y in combinations(block, 2)]


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: links that join all distinct ``fp`` which differ in at most ``max_bits`` bits.

    Linked fingerprints are connected by the returned pairs, directly or through
    others; pairs that add nothing to a component are left out.
    """

    def compare(table: pa.Table, group: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
        fp = np.asarray(table["fp"]).view(np.uint64)
        far = np.stack([np.bitwise_count(fp ^ p).astype(np.int8) for p in PIVOTS])
        sets = Forest(len(fp))
        for a, b in pairs(group, part):
            for row in far:
                near = np.abs(row[a] - row[b]) <= max_bits
                a, b = a[near], b[near]
            near = np.bitwise_count(fp[a] ^ fp[b]) <= max_bits
            sets.join(a[near], b[near])
        moved = np.flatnonzero(sets.low != np.arange(len(fp)))
        ends = [pa.array(fp[moved].view(np.int64)), pa.array(fp[sets.low[moved]].view(np.int64))]
        return pa.RecordBatch.from_arrays(ends, ["a", "b"])

    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).alias("m")) for i, m in enumerate(_blocks(max_bits))])
    dealt = fps.select("fp", F.explode(masks).alias("t")).select(
        "fp", F.xxhash64("t.i", F.col("fp").bitwiseAND(F.col("t.m"))).alias("bucket")
    )
    return compare_in_buckets(dealt, "fp", compare, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest doc_id
    reachable through links of at most ``max_bits`` differing bits, the row's
    own included.  Texts without words (null, empty, blank) have fingerprint
    zero and link like any other.  A repeated row is returned as often as it
    occurs; a row without doc_id takes part, and its component is null only if
    no row of it has one.  Other columns of ``docs`` are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = fingerprints(docs, doc_id, text, shingle_words).checkpoint()
    distinct = found.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    root = star_components(fingerprint_links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = distinct.join(root, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    of_fp = rooted.join(smallest, "component").select("fp", "component_id")
    return found.join(of_fp, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: four-word shingles, at most four differing bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
