"""A language model of hashed features with a class-factored softmax, trained on the whole corpus.

The probability of a word is that of its class, given the words before it, times
that of the word within its class.  The most frequent words form classes of
``WIDTH`` members, whose shares depend on the context as well; every other word
belongs to a class by its last letter, within which words count by how often they
occur, with one count for all unknown words together.

Both softmaxes add up weights of the context's features: the previous word, the
word before that (a skip), and a hash of the two.  Training starts from the
words' plain frequencies.  In each round every task works through its share of
the texts with gradient steps, and the weights of all tasks are averaged by how
often each was used.  Word counts stay distributed: only the ``HEAD`` most
frequent words are sent to the tasks, and the rest are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.ranking import held_out
from tapline.llm.words import hash_spans, mix, slices, text_bytes, word_spans
from tapline.session import ensure_checkpoint_dir
from tapline.sources.tables import read_table

HEAD = 131_072
WIDTH = 16
WORD_CLASSES = 8
LETTER_CLASSES = 24
CONTEXT_WORDS = 2048
CONTEXT_PAIRS = 8192
ROUNDS = 2
BATCH = 16_384
END = np.uint64(0)

_CLASSES = WORD_CLASSES + LETTER_CLASSES
_CONTEXTS = CONTEXT_WORDS + LETTER_CLASSES + 1
_CLASS_ROWS = 2 * _CONTEXTS + CONTEXT_PAIRS
_WORD_ROWS = 2 * _CONTEXTS * WORD_CLASSES


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and letter class of every word, with an end after each text, and the first token of each text."""
    data, at = text_bytes(texts)
    starts, ends, first = word_spans(data, at)
    n = len(texts)
    place = np.arange(len(starts)) + np.repeat(np.arange(n), np.diff(first))
    words = np.full(len(starts) + n, END)
    letter = np.zeros(len(starts) + n, dtype=np.int64)
    words[place] = hash_spans(data, starts, ends) | np.uint64(1)
    letter[place] = data[ends - 1] % LETTER_CLASSES
    return words, letter, first + np.arange(n + 1)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, letter, n``: how often each hashed word of all texts occurs in training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", 16 << 20):
            words, letter, first = tokens(rows["text"])
            train = np.repeat(np.asarray(rows["train"]), np.diff(first))
            distinct, at, which = np.unique(words, return_index=True, return_inverse=True)
            n = np.bincount(which[train], minlength=len(distinct))
            columns = [distinct.view(np.int64), letter[at], n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "letter", "n"])

    found = docs.select("text", "train").mapInArrow(run, "word long, letter long, n long")
    return found.groupBy("word", "letter").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """Frequent words in order of their hash with rank and count, class sizes, and the weights of both softmaxes."""

    words: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    letter_sizes: np.ndarray
    class_bias: np.ndarray
    word_bias: np.ndarray
    class_weights: np.ndarray
    word_weights: np.ndarray

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Hashes, places among the frequent words (-1: none), classes, ranks, first tokens and context rows."""
        words, letter, first = tokens(texts)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        at = np.where(self.words[at] == words, at, -1)
        rank = np.where(at >= 0, self.ranks[at], HEAD)
        kind = np.where(rank < WORD_CLASSES * WIDTH, rank // WIDTH, WORD_CLASSES + letter)
        context = np.where(rank < CONTEXT_WORDS, rank, CONTEXT_WORDS + letter)
        one, two = np.roll(context, 1), np.roll(context, 2)
        one[first[:-1]] = two[first[:-1]] = _CONTEXTS - 1
        second = first[:-1] + 1
        two[second[second < first[1:]]] = _CONTEXTS - 1
        both = mix((one * _CONTEXTS + two).astype(np.uint64)) % np.uint64(CONTEXT_PAIRS)
        rows = np.stack([one, _CONTEXTS + two, 2 * _CONTEXTS + both.astype(np.int64)])
        return words, at, kind, rank, first, rows

    def of_frequent(self, most: int) -> dict[str, np.ndarray]:
        """The fields that look words up, for the ``most`` frequent words only."""
        few = self.ranks < most
        return {"words": self.words[few], "ranks": self.ranks[few], "counts": self.counts[few]}

    def class_sums(self, rows: np.ndarray) -> np.ndarray:
        return self.class_weights[rows[0]] + self.class_weights[rows[1]] + self.class_weights[rows[2]] + self.class_bias

    def word_sums(self, rows: np.ndarray, kind: np.ndarray) -> np.ndarray:
        one, two = rows[:2] * WORD_CLASSES + kind
        return self.word_weights[one] + self.word_weights[two] + self.word_bias[kind]


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    x /= x.sum(axis=1, keepdims=True)
    return x


def _step(weights: np.ndarray, used: np.ndarray, rows: np.ndarray, gap: np.ndarray) -> None:
    """Move each used row against its mean gradient, by less the more often it has been used."""
    used += np.bincount(rows, minlength=len(used)).astype(np.float32)
    cells = rows[:, None] * weights.shape[1] + np.arange(weights.shape[1])
    np.subtract.at(weights.reshape(-1), cells.ravel(), (gap * (2 / (used[rows] + 20))[:, None]).ravel())


def _train_round(docs: DataFrame, model: Model) -> Model:
    """One pass over ``docs`` from the given weights; every task's own steps, then the average by use."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        weights = {"class_weights": start.class_weights.copy(), "word_weights": start.word_weights.copy()}
        own = Model(**{**vars(start), **start.of_frequent(CONTEXT_WORDS), **weights})
        class_used, word_used = np.zeros(_CLASS_ROWS, np.float32), np.zeros(_WORD_ROWS, np.float32)
        for part in slices(batches, "text", 1 << 20):
            _, _, kind, rank, _, rows = own.look_up(part["text"])
            for at in range(0, len(kind), BATCH):
                k, r, x = kind[at : at + BATCH], rank[at : at + BATCH], rows[:, at : at + BATCH]
                gap = _softmax(own.class_sums(x))
                gap[np.arange(len(k)), k] -= 1
                for row in x:
                    _step(own.class_weights, class_used, row, gap)
                some = np.flatnonzero(k < WORD_CLASSES)
                if len(some):
                    gap = _softmax(own.word_sums(x[:, some], k[some]))
                    gap[np.arange(len(some)), r[some] % WIDTH] -= 1
                    for row in x[:2, some]:
                        _step(own.word_weights, word_used, row * WORD_CLASSES + k[some], gap)
        parts = [own.class_weights * class_used[:, None], own.word_weights * word_used[:, None], class_used, word_used]
        packed = np.concatenate([p.ravel() for p in parts]).astype(np.float32).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], ["weights"])

    trained = docs.select("text").mapInArrow(run, "weights binary").rdd.map(lambda r: np.frombuffer(r["weights"], dtype=np.float32))
    total = trained.treeReduce(np.add)
    a, b, c = np.cumsum([_CLASS_ROWS * _CLASSES, _WORD_ROWS * WIDTH, _CLASS_ROWS])
    class_used, word_used = total[b:c, None], total[c:, None]
    class_mean = total[:a].reshape(-1, _CLASSES) / np.maximum(class_used, 1)
    word_mean = total[a:b].reshape(-1, WIDTH) / np.maximum(word_used, 1)
    fresh = {
        "class_weights": np.where(class_used > 0, class_mean, model.class_weights).astype(np.float32),
        "word_weights": np.where(word_used > 0, word_mean, model.word_weights).astype(np.float32),
    }
    return Model(**{**vars(model), **fresh})


def _untrained(counts: DataFrame) -> Model:
    """The model that knows the frequencies of words and classes alone."""
    learned = (F.col("n") > 0) | (F.col("word") == int(END))
    top = counts.where(learned).orderBy(F.desc("n"), "word").limit(HEAD).select("word", "letter", "n").toArrow()
    word, n = np.asarray(top["word"]).view(np.uint64), np.asarray(top["n"])
    members = WORD_CLASSES * WIDTH
    sizes = {r["letter"]: (r["n"], r["v"]) for r in counts.groupBy("letter").agg(F.sum("n").alias("n"), F.sum((F.col("n") > 0).cast("long")).alias("v")).collect()}
    tokens_of, words_of = (np.array([sizes.get(k, (0, 0))[i] for k in range(LETTER_CLASSES)], dtype=np.float64) for i in (0, 1))
    np.subtract.at(tokens_of, np.asarray(top["letter"])[:members], n[:members])
    np.subtract.at(words_of, np.asarray(top["letter"])[:members], n[:members] > 0)
    of_word = np.full(members, 1e-9)
    of_word[: len(n)] = n[:members] + 1
    of_word = of_word.reshape(WORD_CLASSES, WIDTH)
    of_class = np.concatenate([of_word.sum(axis=1), tokens_of + 1])
    order = np.argsort(word)
    return Model(
        words=word[order],
        ranks=order,
        counts=n[order],
        letter_sizes=tokens_of + words_of + 1,
        class_bias=np.log(of_class / of_class.sum()).astype(np.float32),
        word_bias=np.log(of_word / of_word.sum(axis=1, keepdims=True)).astype(np.float32),
        class_weights=np.zeros((_CLASS_ROWS, _CLASSES), np.float32),
        word_weights=np.zeros((_WORD_ROWS, WIDTH), np.float32),
    )


def _score(docs: DataFrame, model: Model) -> DataFrame:
    """Sums over each text's tokens, and the hashes of its words that are not among the frequent ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, train boolean, n_tokens long, known long, counted double, member_counted double, model double, rare array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for part in slices(batches, "text", 1 << 20):
            words, at, kind, rank, first, rows = m.look_up(part["text"])
            odds = np.zeros(len(kind))
            for i in range(0, len(kind), BATCH):
                k = kind[i : i + BATCH]
                odds[i : i + BATCH] = _log_softmax(m.class_sums(rows[:, i : i + BATCH]))[np.arange(len(k)), k]
            member = np.flatnonzero(kind < WORD_CLASSES)
            for i in range(0, len(member), BATCH):
                some = member[i : i + BATCH]
                odds[some] += _log_softmax(m.word_sums(rows[:, some], kind[some]))[np.arange(len(some)), rank[some] % WIDTH]
            odds /= np.log(10)
            other = kind >= WORD_CLASSES
            odds[other] -= np.log10(m.letter_sizes[kind[other] - WORD_CLASSES])
            counted = np.where(at >= 0, np.log10(m.counts[at] + 1), 0.0)
            known = (at >= 0) & (m.counts[at] > 0)
            sums = [np.add.reduceat(x, first[:-1]) for x in (known.astype(np.int64), counted, np.where(other, 0, counted), odds)]
            rare = np.concatenate([[0], np.cumsum(at < 0)])[first].astype(np.int32)
            lists = pa.ListArray.from_arrays(rare, pa.array(words[at < 0].view(np.int64)))
            columns = [part["doc_id"], part["train"], pa.array(np.diff(first)), *map(pa.array, sums), lists]
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema.split(", ")])

    return docs.mapInArrow(run, schema)


def score_texts(docs: DataFrame, train: Column, rounds: int = ROUNDS) -> DataFrame:
    """Learn from the rows of ``docs`` where ``train`` holds, then score every row.

    Returns ``doc_id, train, n_tokens, n_known, train_tokens, base_score, score``.
    A text's tokens are its words, with A-Z as a-z, and one end; null and empty
    texts have the end alone.  ``base_score`` is the log10 probability by word
    frequency with one added to every count, ``score`` that of the model.  Every
    row counts, repeated ones too; other columns are not read.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(train, F.lit(False)).alias("train"))
    counts = word_counts(rows).checkpoint()
    totals = counts.agg(F.sum("n"), F.sum((F.col("n") > 0).cast("long"))).first()
    n, v = totals[0] or 0, totals[1] or 0
    if totals[0] is None:
        return spark.createDataFrame([], "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    model = _untrained(counts)
    turn = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(rounds))
    for i in range(rounds):
        model = _train_round(rows.where(F.col("train") & (turn == i)), model)
    scored = _score(rows, model).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    of_rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_counted"), F.sum((F.col("n") > 0).cast("long")).alias("rare_known"))
    counted = F.coalesce("rare_counted", F.lit(0.0)) + F.col("counted")
    return scored.join(of_rare, "row", "left").select(
        "doc_id",
        "train",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * F.log10(F.lit(float(n + v + 1)))).alias("base_score"),
        (F.col("model") + counted - F.col("member_counted")).alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of all documents, learned from six sevenths of them."""
    scored = score_texts(read_table(spark, tables_dir, "documents"), ~held_out("doc_id", 7, 2))
    return scored.withColumn("held_out", ~F.col("train")).drop("train")
