"""The manifest, the merge replay and the cover trees against plain versions of them, over made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tapline.llm import edits, manifest, merges, negatives


def combined(*digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def plain_root(leaves):
    while len(leaves) > 1:
        leaves = [combined(*leaves[i : i + 8]) for i in range(0, len(leaves), 8)]
    return leaves[0]


@pytest.mark.parametrize("block_levels", [1, 4])
def test_every_version_equals_a_tree_built_anew(spark, block_levels):
    """With blocks of 8 nodes the trees have several tiers; trees of 1, 8, 9 and 70 leaves, one without a name."""
    sizes = {"": 1, None: 9, "b": 70, "é": 8}
    rows = [(t, i, combined(str(t), str(i)), combined("new", str(i)) if i % 3 == 0 else None, 0) for t, n in sizes.items() for i in range(n)]
    shuffled = random.Random(1).sample(rows, len(rows))
    found = manifest.manifest(spark.createDataFrame(shuffled, "tree string, id long, digest string, changed string, size int"), block_levels).collect()
    trees = {t: [r[2] for r in rows if r[0] == t] for t in (None, "", "b", "é")}
    root = plain_root([plain_root(leaves) for leaves in trees.values()])
    assert {r.root for r in found} == {root} and len(found) == len(rows)
    for r in found:
        assert (r["index"], r["size"], r.subroot) == (r.id, sizes[r.tree], plain_root(trees[r.tree]))
        folded = r.digest
        for run in r.proof:
            folded = combined(run.left, folded, run.right)
        assert folded == root
        if r.changed is None:
            assert r.version is None
            continue
        anew = {t: [r.changed if (t, i) == (r.tree, r.id) else d for i, d in enumerate(leaves)] for t, leaves in trees.items()}
        assert r.version[0] == r.changed and r.version[-1] == plain_root([plain_root(leaves) for leaves in anew.values()])


def test_manifest_of_odd_tables(spark):
    kind = "tree string, id long, digest string, changed string"
    assert manifest.manifest(spark.createDataFrame([], kind)).count() == 0
    only = manifest.manifest(spark.createDataFrame([("a", None, "d", "e")], kind)).first()
    assert (only.root, only.proof, only.version) == ("d", [], ["e"])
    twice = manifest.manifest(spark.createDataFrame([("a", 1, "d", None)] * 3, kind)).collect()
    assert sorted(r["index"] for r in twice) == [0, 1, 2] and {r.root for r in twice} == {combined("d", "d", "d")}


def test_record_digests_and_folding(spark):
    row = spark.createDataFrame([(12, None, "é:")], "id long, lang string, text string")
    digest, folded = row.select(manifest.record_digest("id", "lang", "text"), manifest.folded_root("text", F.expr("array(named_struct('left', 'a', 'right', ''))"))).first()
    assert digest == combined("2:12", "-", "3:é:") and folded == combined("a", "é:")


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], merges.RANK_FILE)


def test_replayed_merges_equal_the_library(spark, rank_file):
    with open(rank_file, "rb") as f:
        library = edits.encoding(f.read())
    draw = random.Random(2)
    parts = ["a", " ", "\n", "the", "th", "e", "é", "\x1c", "\x85", "中", "aa", "ing", "'s", "1", "!", "　", "  ", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(500)]
    texts += ["", None, "a" * 9001, " the end of it\n\n  all " * 60000, "x" + " " * 5000]
    rows = spark.createDataFrame([*enumerate(texts), (None, "one two")], "doc_id long, text string").withColumn("ids", F.lit(0)).repartition(8)
    encoded = merges.encode_documents(rows, rank_file).cache()
    assert {r.doc_id: r.ids for r in encoded.collect()} == {**{i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}, None: library.encode_ordinary("one two")}
    decoded = merges.decode_documents(encoded, rank_file).where("doc_id is not null").collect()
    assert {r.doc_id: bytes(r.data) for r in decoded} == {i: (t or "").encode() for i, t in enumerate(texts)}
    assert merges.encode_documents(rows.limit(0), rank_file).count() == 0


def test_merges_that_make_an_earlier_one_possible():
    """Made-up ranks where a late merge opens an earlier one: the order within a word is still by rank, then from the left."""
    import base64

    tokens = [bytes([b]) for b in range(256)] + [b"abc", b"ca", b"cab", b"ab", b"bb", b"bbb"]
    table = merges.Merges(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    draw = random.Random(3)
    words = [bytes(draw.choices(b"abc", k=draw.randint(1, 12))) for _ in range(300)]
    assert table.replay(words) == [table.merge_alone(w) for w in words]


def plain_negatives(rows, anchors):
    """The same by comparing every anchor with every row."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.array([np.floor(256 * np.array(r[2])) for r in rows])
    out = set()
    for a in np.flatnonzero(np.isin(ids, anchors)):
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            window = [j for j in order if labels[j] != labels[a] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]]
            out |= {(ids[a], ids[p], k + 1, ids[j], score[p], score[j]) for k, j in enumerate(window[:5])}
    return out


def test_mined_negatives_equal_brute_force(spark, monkeypatch):
    """Clusters, equal vectors, long and zero ones, over several blocks and leaves."""
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 16))
    vectors = [*(centres[i % 12] * (1 + i % 3) + draw.normal(size=16) * 0.3 for i in range(700)), *[centres[0]] * 40, np.zeros(16)]
    rows = [(i, i % 4, list(map(float, v))) for i, v in enumerate(vectors)]
    odd = [(1000, None, rows[0][2]), (1100, 1, None), (1200, 1, [float("nan")] * 16), (1300, 2, [None, 1.0]), (None, 1, rows[1][2]), rows[50]]
    table = spark.createDataFrame([(*r, 7) for r in [*rows, *odd]], "vec_id long, label int, vector array<double>, score int")
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 250)
    found = negatives.hard_negatives(table, F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in found.collect()} == plain_negatives(rows, range(0, 1000, 50))
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_cover_tree_finds_the_best_points_within_windows(monkeypatch):
    draw = np.random.default_rng(5)
    points = np.rint(np.concatenate([draw.normal(size=(300, 3)) * 50 + centre for centre in (0, 400, -900)]))
    monkeypatch.setattr(negatives, "LEAF_ROWS", 20)
    tree, tie = negatives.CoverTree(points), np.arange(len(points))
    assert len(tree.levels) > 2 and sorted(tree.order) == list(tie)
    queries = np.concatenate([points[::90], np.zeros((1, 3))])
    scores = queries @ points.T
    low, high = np.quantile(scores, 0.3, axis=1), np.quantile(scores, 0.8, axis=1)
    found = tree.search(queries, low, high, lambda q, r: np.ones((len(q), len(r)), dtype=bool), tie, 4)
    for i, (s, rows) in enumerate(found):
        inside = np.flatnonzero((scores[i] >= low[i]) & (scores[i] <= high[i]))
        best = inside[np.lexsort((inside, -scores[i][inside]))][:4]
        assert list(rows) == list(best) and list(s) == list(scores[i][best])


def test_large_scores_are_exact():
    a = np.array([[2.0**40, 1.0, 3.0]])
    assert negatives.inner_products(a, np.array([[2.0**20, 5.0, 0.0]]))[0, 0] == 2**60 + 5
