"""A text-quality score learned from preferences between pairs of documents.

Each pair sets a document labelled good against one labelled bad.  In the
Bradley-Terry model the chance that one is preferred depends on the difference of
their scores, so the weights of a linear score are fitted by logistic loss on
differences of features.  The cut between good and bad is the quantile of the
scores that matches the share of bad labels; scores are returned as numbers from
0 to 1 with the cut at ``CUT``.

The features describe the text alone: shares of character kinds, word lengths
and how much words, word pairs, triples and lines repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.words import hash_spans, mix, slices, text_bytes, word_spans
from tapline.sources.tables import read_table

CUT = 0.3
SAMPLE_ROWS = 20_000
PAIRS = 50_000
RIDGE = 1e-3


def _kinds() -> np.ndarray:
    """The kind of each byte: small letter, capital, digit, blank, beyond ASCII, control, or a mark of its own."""
    kind = np.full(256, 5)
    kind[97:123], kind[65:91], kind[48:58], kind[128:] = 0, 1, 2, 4
    kind[[9, 10, 11, 12, 13, 32]] = 3
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    kind[marks] = 6 + np.arange(len(marks))
    return kind


KIND = _kinds()
N_KINDS = int(KIND.max()) + 1
N_FEATURES = N_KINDS + 10


def _distinct(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many different values each owner has."""
    order = np.lexsort((values, owner))
    v, o = values[order], owner[order]
    new = np.ones(len(v), dtype=bool)
    new[1:] = (v[1:] != v[:-1]) | (o[1:] != o[:-1])
    return np.bincount(o[new], minlength=n)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; a text without words has zeros but for its blanks."""
    n = len(texts)
    raw, at = text_bytes(texts, lower=False)
    owner = np.repeat(np.arange(n), np.diff(at))
    kinds = np.bincount(owner * N_KINDS + KIND[raw], minlength=n * N_KINDS).reshape(n, N_KINDS)
    shares = np.log1p(1000 * kinds / np.maximum(np.diff(at), 1)[:, None])
    data, at = text_bytes(texts)
    starts, ends, first = word_spans(data, at)
    words, count = hash_spans(data, starts, ends), np.diff(first)
    owner = np.repeat(np.arange(n), count)
    some = np.maximum(count, 1)
    columns = [np.log1p(count), np.bincount(owner, ends - starts, n) / some]
    for size in (1, 2, 3):
        run = words[: max(len(words) - size + 1, 0)].copy()
        for k in range(1, size):
            run = mix(run) + words[k : len(words) - size + 1 + k]
        inside = owner[: len(run)] == owner[size - 1 :] if len(run) else np.zeros(0, bool)
        runs = np.maximum(count - size + 1, 0)
        repeated = 1 - _distinct(run[inside], owner[: len(run)][inside], n) / np.maximum(runs, 1)
        columns += [np.where(runs > 0, repeated, 0), np.where(runs > 0, repeated, 0) / np.log(some + 2)]
    breaks = np.flatnonzero(data == 10)
    of_line = np.searchsorted(at, breaks, side="right") - 1
    begin = np.maximum(np.concatenate([[0], breaks[:-1] + 1])[: len(breaks)], at[of_line])
    lines = np.bincount(of_line, minlength=n)
    columns += [1 - _distinct(hash_spans(data, begin, breaks), of_line, n) / np.maximum(lines, 1), lines / some]
    columns[-2] = np.where(lines > 0, columns[-2], 0)
    return np.column_stack([shares, *columns]).astype(np.float32)


def fit_preferences(features: np.ndarray, good: np.ndarray, pairs: int = PAIRS, ridge: float = RIDGE) -> tuple[np.ndarray, float]:
    """Weights per feature and the cut between good and bad, from ``pairs`` random preferences.

    Newton's method on the logistic loss of the differences.  Without both kinds
    of rows there is no preference to learn: all weights are zero.
    """
    yes, no = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(yes) or not len(no):
        return np.zeros(features.shape[1]), 0.0
    scale = features.std(axis=0) + 1e-6
    x = features / scale
    draw = np.random.default_rng(3)
    gap = x[draw.choice(yes, pairs)] - x[draw.choice(no, pairs)]
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(np.clip(gap @ w, -30, 30)))
        slope = gap.T @ p / pairs - ridge * w
        bend = (gap * (p * (1 - p))[:, None]).T @ gap / pairs + ridge * np.eye(len(w))
        w += np.linalg.solve(bend, slope)
    scores = np.sort(x @ w)
    return w / scale, float(scores[len(no) - 1 : len(no) + 1].mean())


def learn_ranking(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, float]:
    """Weights and cut learned from ``labels`` (``doc_id, quality``: 1 good, 0 bad) of texts in ``docs``.

    A pseudorandom sample of at most ``sample_rows`` labels is used; rows with
    nulls and labels of unknown documents are left out.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select(F.col("doc_id").alias("_id"), "quality")
    sample = F.broadcast(known.orderBy(F.xxhash64("_id"), "_id", "quality").limit(sample_rows))
    texts = docs.join(sample, F.col("doc_id") == F.col("_id")).select(F.col("text").cast("string"), F.col("quality").cast("int"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            found = [x.tobytes() for x in text_features(rows["text"])]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), rows["quality"]], ["features", "quality"])

    rows = texts.mapInArrow(measure, "features binary, quality int").toArrow().sort_by([("features", "ascending"), ("quality", "ascending")])
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), dtype=np.float32)
    return fit_preferences(features.reshape(-1, N_FEATURES).astype(np.float64), np.asarray(rows["quality"]) == 1)


def quality_scores(docs: DataFrame, ranking: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``, by its whole text.

    ``predicted`` is 1 where the score is at least ``CUT``.  Empty and null texts
    are scored like any other; if nothing could be learned every score is ``CUT``.
    """
    weights, cut = ranking

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            above = text_features(rows["text"]) @ weights - cut
            found = 1 / (1 + np.exp(np.clip(-above, -50, 50)) * (1 - CUT) / CUT)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(found)], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored = rows.mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold kept from training, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels of four fifths of them."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 5, 0))
    docs = read_table(spark, tables_dir, "documents")
    scores = quality_scores(docs, learn_ranking(docs, labels))
    return scores.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", "predicted")
