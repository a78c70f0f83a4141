"""Operators on documents against brute force, over made-up texts with odd rows among them."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tapline.llm import divergence, maxent, mixing, pieces, ranking, simhash

SCHEMA = "doc_id long, text string, lang string, source string, extra int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts() -> list[tuple]:
    """Random words with near copies, repeats and odd texts; all invented for the tests."""
    draw = random.Random(4)
    stock = ["the", "of", "and", "Ärger", "x1", "no", "to", "in", "a,b", "zebra", "lamp", "Stone"]
    texts = [" ".join(draw.choices(stock, k=draw.randint(3, 160))) for _ in range(60)]
    texts += [texts[0], texts[1] + " tail", texts[2].upper(), None, "", " \n\t", "one", "a\x0bb\r\nc d", "w " * 3000, "x" * 9000, "two\ntwo\n\ntwo"]
    rows = [(i, t, ["en", "fr", None][i % 3], ["s1", "s2", None][i % 3], i) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, "no id here", "en", "s1", 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_components_equal_brute_force(docs, empty):
    def fingerprint(text):
        w = words(lower(text))
        shingles = [" ".join(w[i : i + 4]) for i in range(max(len(w) - 3, 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(r[0], fingerprint(r[1])) for r in made_up_texts()]
    group = {fp: {fp} for _, fp in rows}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[a]:
                    group[x] = group[a]
    first = {fp: min(i for i, x in rows if x in group[fp] and i is not None) if any(x in group[fp] and i is not None for i, x in rows) else None for fp in group}
    expected = Counter((i, f"{fp:016x}", first[fp]) for i, fp in rows)
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    assert simhash.near_duplicates(empty).count() == 0


def test_large_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr("tapline.llm.buckets.PART_ROWS", 20)
    near = [(1 << i) | (1 << j) for i in range(64) for j in range(i)][:900]
    fps = spark.createDataFrame([(fp - (1 << 64) if fp >> 63 else fp,) for fp in near], "fp long")
    from tapline.operators.graph import star_components

    assert star_components(simhash.fingerprint_links(fps)).select("component").distinct().count() == 1


def test_quality_counts_equal_brute_force(docs, empty):
    def counts(text):
        w = words(text)
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
        return (len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(repeated), failed)

    found = divergence.quality_verdicts(docs).collect()
    assert Counter(tuple(r)[:7] for r in found) == Counter((r[0], *counts(r[1])) for r in made_up_texts())
    assert all(not r.kept for r in found if r.base_failed)
    assert divergence.quality_verdicts(empty).count() == 0


def test_copies_and_failed_texts_do_not_shift_references(spark):
    """Clean made-up texts, with and without many copies of junk and repetitive texts of the same language."""
    draw = random.Random(6)
    stock = ["le", "la", "de", "les", *["".join(draw.choices("aeimnorstu", k=6)) for _ in range(40)]]
    clean = [" ".join(draw.choices(stock, k=150)) for _ in range(20)]
    junk = " ".join(f"{i}#{i * 7}|" for i in range(150))
    rows = [*clean, *[junk] * 200, *["## 11 " * 100 + str(i) for i in range(200)]]
    found = divergence.quality_verdicts(spark.createDataFrame([(i, t, "fr") for i, t in enumerate(rows)], "doc_id long, text string, lang string"))
    assert {r.doc_id for r in found.where("kept").collect()} == set(range(len(clean)))


def test_ranking_learns_and_scores_odd_texts(spark, docs, empty, small_dir):
    real, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    learned = ranking.learn_ranking(real, labels.where(~ranking.held_out("doc_id", 5, 0)))
    unseen = ranking.quality_scores(real, learned).join(labels.where(ranking.held_out("doc_id", 5, 0)), "doc_id")
    assert unseen.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    assert all(0 <= r.score <= 1 for r in ranking.quality_scores(docs, learned).collect())
    none = ranking.learn_ranking(empty, labels)
    assert {r.predicted for r in ranking.quality_scores(docs, none).collect()} == {1}


def test_mix_meets_targets_and_its_pieces_are_the_texts(docs, empty):
    known, taken = mixing.mix_plan(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), block_words=16)
    size = {r.doc_id: r for r in known.collect()}
    got = Counter()
    for r in taken.collect():
        got[r.doc_id] += r.n_words
    assert all(got[i] <= 2 * r["size"] for i, r in size.items())
    for source in {r.source for r in size.values()}:
        rows = [r for r in size.values() if r.source == source]
        assert sum(got[r.doc_id] for r in rows) == pytest.approx(rows[0].target, rel=0.1)
    again = mixing.mix_plan(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).repartition(5), block_words=16)[1]
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, taken.collect()))
    texts = {r[0]: r[1] for r in made_up_texts()}
    blocks = {}
    for r in sorted(taken.collect(), key=lambda r: r.at):
        piece = words(texts[r.doc_id])[r.first_word : r.first_word + r.n_words]
        blocks.setdefault(r.shard * mixing.SHARD_SLOTS + r.slot, []).extend(piece)
    mixed = mixing.mixed_documents(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), block_words=16)
    assert mixed.columns == docs.columns
    found = mixed.collect()
    assert len(found) == len(blocks) and {r.doc_id: words(r.text) for r in found} == blocks
    repeated = mixing.mixed_documents(docs.where("doc_id IS NOT NULL"), block_words=16).collect()
    assert len({r.doc_id for r in repeated}) == len(repeated) and all(len(words(r.text)) <= 16 for r in repeated)
    assert mixing.mixed_documents(empty).count() == 0


def test_pieces_decode_exactly_and_sections_join_up(docs, empty):
    path = pieces.model_file()
    assert {r.exact for r in pieces.encode_documents(docs, path).collect()} == {True}
    marked = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).withColumn("text", F.concat("text", F.lit("▁ \U0001d11e")))
    split = pieces.decode_documents(pieces.encode_documents(marked, path, giant_chars=700), path)
    joined = Counter()
    parts = sorted(map(tuple, split.collect()))
    joined = {i: "".join(t for j, _, t in parts if j == i) for i, _, _ in parts}
    assert joined == {r.doc_id: r.text or "" for r in marked.collect()}
    assert pieces.encode_documents(empty, path).count() == 0


def test_pieces_are_those_of_the_models_own_encoder(spark, small_dir):
    own = sentencepiece.SentencePieceProcessor(model_file=pieces.model_file())
    real = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").limit(300).collect()]
    texts = [*real, *[r[1] or "" for r in made_up_texts()], "  two  blanks ", "a\n b\t\tc  \n", "".join(random.Random(1).choices("the quick brown fox é", k=5000))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for giant_chars in (pieces.GIANT_CHARS, 100):
        found = {}
        for r in sorted(pieces.encode_documents(rows, pieces.model_file(), giant_chars).collect(), key=lambda r: r.section):
            found.setdefault(r.doc_id, []).extend(r.ids)
        assert found == dict(enumerate(own.encode(texts)))


def test_language_model_counts_exactly_and_beats_word_frequencies(spark, docs, empty, small_dir):
    train = ~ranking.held_out("doc_id", 7, 2)
    found = maxent.score_texts(docs, train).collect()
    texts = [(i, lower(t).encode().split() + [None]) for i, t, *_ in made_up_texts()]
    seen = Counter(w for i, t in texts if i is None or zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    total = math.log10(sum(seen.values()) + len(seen) + 1)
    expected = Counter((i, len(t), sum(w in seen for w in t), round(sum(math.log10(seen[w] + 1) - total for w in t), 5)) for i, t in texts)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 5)) for r in found) == expected
    real = maxent.score_texts(spark.read.parquet(f"{small_dir}/documents.parquet"), train).where("NOT train")
    model, base = real.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > base
    assert maxent.score_texts(empty, train).count() == 0


def test_held_out_texts_do_not_shape_the_model(spark):
    rows = [(1, "a b b c c c", True), (2, "a a a a a z z z z", False)]
    made = [maxent._untrained(maxent.word_counts(spark.createDataFrame(r, "doc_id long, text string, train boolean"))) for r in (rows[:1], rows)]
    alone, both = ({k: v.tolist() for k, v in vars(m).items()} for m in made)
    assert alone == both


def test_model_probabilities_sum_to_one(spark):
    rows = spark.createDataFrame([(i, "a b c a b d") for i in range(30)], "doc_id long, text string").withColumn("train", F.lit(True))
    model = maxent._train_round(rows, maxent._untrained(maxent.word_counts(rows)))
    some = model.look_up(pa.array(["a b"]))[-1]
    assert maxent._softmax(model.class_sums(some)).sum(axis=1) == pytest.approx(1)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_pipeline_passes_odd_rows(spark, docs, empty, small_dir):
    import corpus_pipeline

    for start in (docs, empty.withColumn("n_chars", F.lit(0))):
        now = start
        for _, stage in corpus_pipeline.STAGES:
            columns, now = now.columns, stage(spark, now, small_dir).checkpoint()
        assert columns == start.columns
