"""Mixing sources to target weights by drawing fixed-length blocks of words.

The words of each source are laid end to end and cut into blocks of
``block_words``.  The output is a set of shards with a fixed number of slots
each.  Every shard draws how many of its slots go to each source from a
multinomial distribution; a source's slots, counted over all shards, are mapped
through a pseudorandom permutation of its block numbers, a new one for every
pass over the source; and slots and blocks are joined by block number.

Only one row per source (its size and weight) reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tapline.llm.words import mix, slices, text_bytes, word_spans
from tapline.session import ensure_checkpoint_dir
from tapline.sources.tables import read_table

SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 256
SHARD_SLOTS = 4096
_RUN_ROWS = 5000


def word_count(text: str) -> F.Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def alternating_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 3, 1, 2 and again from 3, by code point of the source's name, null last."""
    order = sorted(s for s in sources if s is not None) + [s for s in sources if s is None]
    return {s: (3.0, 1.0, 2.0)[i % 3] for i, s in enumerate(order)}


def source_targets(
    sizes: dict[str | None, int], weights: dict[str | None, float], share: float = SHARE, most_passes: int = MOST_PASSES
) -> dict[str | None, float]:
    """Words to take per source: ``share`` of all words by weight, but ``most_passes`` times a source's size at most.

    What a source cannot give is shared among the others by weight, again and
    again until no target is above its bound.
    """
    total = share * sum(sizes.values())
    full: set[str | None] = set()
    while True:
        rest = total - sum(most_passes * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        target = {s: most_passes * sizes[s] if s in full else rest * weights[s] / weight for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > most_passes * sizes[s]}
        if not over:
            return {s: float(t) for s, t in target.items()}
        full |= over


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1 for each ``key``, by a four-round Feistel network.

    Numbers that fall beyond ``size`` go through again until they fall below it.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        x, h, m, k = out[todo], half[todo], low[todo], key[todo].astype(np.uint64)
        left, right = x >> h, x & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + k * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn + 1)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _laid_out(sizes: DataFrame) -> DataFrame:
    """Add ``start``: the document's first word in its source, documents in pseudorandom order.

    A source is laid out in many runs at once, so a large one is no single task's work.
    """
    runs = ceil(sizes.count() / _RUN_ROWS) or 1
    order = F.xxhash64("doc_id", F.lit(9))
    rows = sizes.where("size > 0").withColumn("_order", order).withColumn("_run", F.pmod(F.col("_order"), F.lit(runs)))
    of_run = rows.groupBy("source", "_run").agg(F.sum("size").alias("_words"))
    before = F.sum("_words").over(Window.partitionBy("source").orderBy("_run")) - F.col("_words")
    of_run = of_run.select(F.col("source").alias("_source"), F.col("_run").alias("_r"), before.alias("_before"))
    within = Window.partitionBy("source", "_run").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_start", F.sum("size").over(within) - F.col("size"))
    joined = rows.join(of_run, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_run") == F.col("_r")))
    return joined.withColumn("start", F.col("_start") + F.col("_before")).select(*sizes.columns, "start")


def _slots(spark: SparkSession, blocks: np.ndarray, draws: np.ndarray, most_passes: int, shard_slots: int, seed: int) -> DataFrame:
    """``shard, slot, source_no, block``: the block of every slot; ``draws`` is the expected number by source."""
    total = round(draws.sum())
    share = draws / max(draws.sum(), 1e-9)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                size = min(shard_slots, total - shard * shard_slots)
                sure = np.floor(size * share).astype(np.int64)
                odd = np.maximum(size * share - sure, 0)
                drawn = sure + np.random.default_rng([seed, shard]).multinomial(size - sure.sum(), odd / max(odd.sum(), 1e-9)) if size > sure.sum() else sure
                at = np.cumsum(drawn) - drawn
                columns = [np.full(len(drawn), shard), np.arange(len(drawn)), drawn, at]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shard", "source_no", "n", "at"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, turn = np.asarray(batch["source_no"]), np.asarray(batch["turn"])
            size = blocks[source]
            block = permute(turn % size, size, source * 1000 + turn // size + seed * 1_000_003)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(block)], ["shard", "slot", "source_no", "block"])

    drawn = spark.range(ceil(total / shard_slots)).mapInArrow(draw, "shard long, source_no long, n long, at long")
    before = F.sum("n").over(Window.partitionBy("source_no").orderBy("shard")) - F.col("n")
    limit = F.array(*[F.lit(int(most_passes * b)) for b in blocks]) if len(blocks) else F.array(F.lit(0))
    turns = (
        drawn.where("n > 0")
        .withColumn("before", before)
        .withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))
        .select("shard", (F.col("at") + F.col("i")).alias("slot"), "source_no", (F.col("before") + F.col("i")).alias("turn"))
        .where(F.col("turn") < F.get(limit, F.col("source_no").cast("int")))
    )
    return turns.mapInArrow(place, "shard long, slot long, source_no long, block long")


def mix_plan(
    docs: DataFrame,
    weights: Callable[[list[str | None]], dict[str | None, float]] = alternating_weights,
    share: float = SHARE,
    most_passes: int = MOST_PASSES,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """The documents with their source's target, and the pieces of them that the mix takes.

    The first table has ``doc_id, source, size, source_size, target`` for every
    row of ``docs``.  The second has ``doc_id, first_word, n_words, shard, slot, at``
    for each piece of a document in a drawn block, ``at`` being the words before it in the block.  ``weights`` gives each
    source's weight from the list of sources; null is a source of its own.  Null
    and blank texts have size 0 and are never taken.  No word is taken more than
    ``most_passes`` times.  Equal input and parameters give equal pieces.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sizes = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count("text").alias("size")).checkpoint()
    of_source = {r["source"]: r["words"] for r in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    names = sorted(of_source, key=lambda s: (s is None, s or ""))
    target = source_targets(of_source, weights(names), share, most_passes) if sum(of_source.values()) else dict.fromkeys(names, 0.0)
    blocks = np.array([ceil(of_source[s] / block_words) for s in names], dtype=np.int64)
    draws = np.array([target[s] * b / max(of_source[s], 1) for s, b in zip(names, blocks, strict=True)])
    facts = spark.createDataFrame(
        [(s, i, of_source[s], target[s]) for i, s in enumerate(names)], "name string, source_no long, source_size long, target double"
    )
    known = sizes.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    first, last = F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}")
    pieces = (
        _laid_out(known)
        .withColumn("block", F.explode(F.sequence(first, last)))
        .withColumn("first_word", F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)))
        .withColumn("n_words", F.least((F.col("block") + 1) * block_words - F.col("start"), "size") - F.col("first_word"))
        .withColumn("at", F.col("start") + F.col("first_word") - F.col("block") * block_words)
    )
    slots = _slots(spark, blocks, draws, most_passes, shard_slots, seed)
    taken = pieces.join(slots, ["source_no", "block"]).select("doc_id", "first_word", "n_words", "shard", "slot", "at")
    return known.drop("source_no"), taken


def mixed_documents(docs: DataFrame, shard_slots: int = SHARD_SLOTS, **how: object) -> DataFrame:
    """The mix as rows with the columns of ``docs``: one per drawn block, holding the block's whole text.

    ``shard_slots`` and ``how`` are as for ``mix_plan``.  ``doc_id`` is the block's
    place in the mix, shard * ``shard_slots`` + slot.  The pieces of documents in a
    block stand in order with a blank line between them.  ``n_chars``, where
    ``docs`` has it, is the block's length; other columns hold what all documents
    of the block share, or else null.  Rows with equal doc_id must be equal.
    """
    _, taken = mix_plan(docs, shard_slots=shard_slots, **how)
    place = F.col("shard") * shard_slots + F.col("slot")
    of_doc = taken.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "n_words", place.alias("place"), "at")).alias("_pieces"))
    of_doc = of_doc.withColumnRenamed("doc_id", "_doc")
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            data, at = text_bytes(rows["text"])
            starts, _, first = word_spans(data, at)
            raw = pa.array(rows["text"]).cast(pa.large_binary())
            who, places, texts = [], [], []
            for i, pieces in enumerate(rows["_pieces"].to_pylist()):
                text = raw[i].as_py()
                begin = [0, *(starts[first[i] + 1 : first[i + 1]] - at[i]).tolist(), len(text)]
                for p in pieces:
                    to = min(p["first_word"] + p["n_words"], len(begin) - 1)
                    texts.append(text[begin[min(p["first_word"], to)] : begin[to]].decode("utf-8", "replace"))
                    places.append((p["place"], p["at"]))
                    who.append(i)
            own = rows.select(others).take(pa.array(who, pa.int64()))
            place, within = (pa.array([x[k] for x in places], pa.int64()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([place, within, pa.array(texts, pa.string()), *own.columns], ["_place", "_at", "_text", *others])

    joined = docs.join(of_doc, F.col("doc_id").cast("long") == F.col("_doc")).select("text", *others, "_pieces")
    kinds = StructType([StructField("_place", LongType()), StructField("_at", LongType()), StructField("_text", StringType()), *[docs.schema[c] for c in others]])
    pieces = joined.mapInArrow(cut, kinds)
    shared = [F.when((F.min(c) == F.max(c)) & (F.count(c) == F.count("*")), F.min(c)).alias(c) for c in others]
    blocks = pieces.groupBy("_place").agg(F.sort_array(F.collect_set(F.struct("_at", "_text"))).alias("_pieces"), *shared)
    blocks = blocks.withColumn("text", F.array_join(F.col("_pieces")["_text"], "\n\n")).withColumn("doc_id", F.col("_place").cast(docs.schema["doc_id"].dataType))
    return blocks.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes that holds half as many words again as all documents."""
    known, taken = mix_plan(read_table(spark, tables_dir, "documents"))
    words = taken.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return known.join(words, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
