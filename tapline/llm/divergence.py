"""Quality rules: how far a text's characters and common words are from its language.

Each text gets a histogram of character classes and one of its language's most
common words.  A language's reference is the mean histogram of the corpus's
distinct texts in that language that are neither short nor repetitive, so copies
of one text cannot pull it towards them.  A text whose Jensen-Shannon distance to every reference
is too large, in either histogram, is not kept; texts below a minimum length have
histograms too coarse to judge and pass this test.  Short and highly repetitive
texts fail beforehand.

Everything is column expressions; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.session import ensure_checkpoint_dir
from tapline.sources.tables import read_table

BLANKS = " \t\n\x0b\f\r"

#: The most common short words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for"],
    "fr": ["de", "la", "le", "les", "des", "et", "en", "un", "une", "du"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del"],
}
_ALL_COMMON = sorted({w for words in COMMON_WORDS.values() for w in words})

#: Character classes counted by pattern.  The others are blanks, bytes beyond one a character, and small letters.
CLASSES = {"capitals_and_digits": "[A-Z0-9]", "stops": r"[.,;:!?'\"()\-]"}
SYMBOLS = "[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_JUDGED_WORDS = 100
MAX_DISTANCE = 0.42


def _window_hash(i: Column, first: Column) -> Column:
    return F.xxhash64(first, F.get("_words", i + 1), F.get("_words", i + 2))


def _repeated_words() -> list[tuple[str, Column]]:
    """Steps that count the words inside three-word windows which occur twice or more in the text.

    Each window is one long: 35 bits of its hash, then its position.  Sorted, equal
    windows are neighbours.  The few that have a neighbour are compared again by
    their full hash; their positions, sorted, give the words covered without
    counting overlaps twice.
    """
    place = (1 << 28) - 1
    packed = F.transform(
        "_words", lambda w, i: _window_hash(i, w).bitwiseAND(F.lit((1 << 63) - 1 - place)).bitwiseOR(i.cast("long"))
    )
    whole = F.slice(packed, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))

    def has_neighbour(x: Column, k: Column) -> Column:
        gap = F.least(x - F.get("_packed", k - 1), F.get("_packed", k + 1) - x)
        return gap <= place

    def position(x: Column) -> Column:
        return x.bitwiseAND(F.lit(place)).cast("int")

    def full(x: Column) -> Column:
        return F.struct(_window_hash(position(x), F.get("_words", position(x))).alias("h"), position(x).alias("i"))

    def twin(x: Column, k: Column) -> Column:
        return F.coalesce(x["h"] == F.get("_near", k - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get("_near", k + 1)["h"], F.lit(False))

    def to_next(i: Column, k: Column) -> Column:
        return F.least(F.lit(3), F.coalesce(F.get("_twins", k + 1) - i, F.lit(3)))

    return [
        ("_packed", F.sort_array(whole)),
        ("_near", F.sort_array(F.transform(F.filter("_packed", has_neighbour), full))),
        ("_twins", F.sort_array(F.transform(F.filter("_near", twin), lambda x: x["i"]))),
        ("n_repeat_words", F.aggregate(F.transform("_twins", to_next), F.lit(0).cast("long"), lambda s, x: s + x)),
    ]


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts and histograms of every text; null counts as empty.

    ``n_words`` to ``n_repeat_words`` are counts; ``chars`` and ``common`` hold the
    character-class counts and the count of each common word, as in ``_ALL_COMMON``.
    ``text_hash`` is equal for equal texts.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = F.btrim("_text", F.lit(BLANKS))
    has_word = lambda line: F.btrim(line, F.lit(BLANKS)) != ""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), text.alias("_text"))
    rows = rows.select(
        "*",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("_words"),
        F.filter(F.split("_text", "\n"), has_word).alias("_lines"),
    )
    count = lambda pattern: F.regexp_count("_text", F.lit(pattern)).cast("long")
    rows = rows.select(
        "*",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.filter("_words", lambda w: w.isin(_ALL_COMMON)).alias("_common"),
        *[count(p).alias(name) for name, p in CLASSES.items()],
    )
    for name, step in _repeated_words():
        rows = rows.select("*", step.alias(name))
    blanks = F.length("_text").cast("long") - F.col("word_chars")
    beyond = F.octet_length("_text") - F.length("_text")
    letters = F.greatest(F.col("word_chars") - F.col("n_symbols") - sum((F.col(c) for c in CLASSES), F.lit(0)) - beyond, F.lit(0))
    of_word = [F.size("_common") - F.size(F.array_remove("_common", w)) for w in _ALL_COMMON]
    return rows.select(
        "doc_id",
        "lang",
        F.xxhash64("_text").alias("text_hash"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.array(blanks, letters, beyond, "n_symbols", *CLASSES).cast("array<double>").alias("chars"),
        F.array(*of_word).cast("array<double>").alias("common"),
    )


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda c: c / F.greatest(total, F.lit(1)))


def _distance(p: Column, q: list[float]) -> Column:
    """Jensen-Shannon distance (base 2, so 0 to 1) between two arrays of shares."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, F.lit(q), lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def language_references(measures: DataFrame, min_words: int = MIN_JUDGED_WORDS) -> dict[str, tuple[list[float], list[float]]]:
    """Mean histograms (character classes, common words and the rest) of each language of ``COMMON_WORDS``.

    Texts that failed the base rules are left out, and equal texts count once.
    """
    judged = measures.where(~F.col("base_failed") & (F.col("n_words") >= min_words) & F.col("lang").isin(list(COMMON_WORDS)))
    sizes = {"char_shares": len(CLASSES) + 4, "word_shares": len(_ALL_COMMON) + 1}
    cells = {f"{c}_{i}": F.get(c, F.lit(i)) for c, n in sizes.items() for i in range(n)}
    distinct = judged.groupBy("lang", "text_hash").agg(*[F.max(cell).alias(name) for name, cell in cells.items()])
    means = [F.array(*[F.avg(f"{c}_{i}") for i in range(n)]).alias(c) for c, n in sizes.items()]
    return {r["lang"]: (r["char_shares"], r["word_shares"]) for r in distinct.groupBy("lang").agg(*means).collect()}


def quality_verdicts(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_judged_words: int = MIN_JUDGED_WORDS,
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text, lang``) with its counts, distances and verdict.

    ``base_failed``: fewer than ``min_words`` words, or more than half of them
    inside repeated three-word windows.  ``kept``: not so, and either too short
    to judge or within ``max_distance`` of some language.  Null and empty texts
    have no words and fail.  If the corpus has no text to build a reference from,
    only the base rules hold.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measures = text_measures(docs)
    rest = F.col("n_words") - F.aggregate("common", F.lit(0.0), lambda s, x: s + x)
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measures = measures.select(
        "*",
        base_failed.alias("base_failed"),
        _shares(F.col("chars"), F.col("word_chars") + F.get("chars", F.lit(0))).alias("char_shares"),
        _shares(F.concat("common", F.array(rest)), F.col("n_words")).alias("word_shares"),
    ).drop("chars", "common").checkpoint()
    references = language_references(measures, min_judged_words)
    near = [
        F.struct(_distance(F.col("char_shares"), chars).alias("chars"), _distance(F.col("word_shares"), words).alias("words"))
        for _, (chars, words) in sorted(references.items())
    ]
    by_sum = F.transform(F.array(*near), lambda d: F.struct((d["chars"] + d["words"]).alias("sum"), d.alias("d")))
    nearest = F.array_min(by_sum)["d"] if near else F.lit(None).cast("struct<chars:double,words:double>")
    judged = measures.withColumn("_near", nearest)
    close = F.col("_near.chars") + F.col("_near.words") <= max_distance
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ((F.col("n_words") < min_judged_words) | F.coalesce(close, F.lit(True)))).alias("kept"),
        F.col("_near.chars").alias("char_distance"),
        F.col("_near.words").alias("word_distance"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdicts of the quality rules for all documents."""
    return quality_verdicts(read_table(spark, tables_dir, "documents"))
