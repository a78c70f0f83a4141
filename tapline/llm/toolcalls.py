"""Linking tool calls to their results, in an order in which they can be replayed.

Calls and results are joined by conversation and identifier.  A call may use an
earlier result by naming its call, as a text value ``"$<call_id>"`` among its
arguments; such calls come after the ones they use.  Arguments are checked against
the tool's parameters, and every call is written as canonical JSON: object keys in
order, no blanks.

Everything is joins, grouped aggregates and column expressions.  Calls of one
conversation are never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.session import ensure_checkpoint_dir

_KEY = ["conv_id", "call_id"]

#: The variant types, as ``schema_of_variant`` names them, that each parameter type allows.
TYPES = {
    "string": ["STRING"],
    "integer": ["BIGINT"],
    "number": ["BIGINT", "DOUBLE", "FLOAT", "DECIMAL"],
    "boolean": ["BOOLEAN"],
    "array": ["ARRAY"],
    "object": ["OBJECT"],
}


def _problems(arguments: str, parameters: str) -> Column:
    """What is wrong with parsed arguments, as an array of texts in the parameters' order."""
    given = F.try_variant_get(arguments, "$", "map<string,variant>")
    kind = lambda v: F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)
    allowed = F.create_map(*[x for name, kinds in TYPES.items() for x in (F.lit(name), F.array(*map(F.lit, kinds)))])

    def check(p: Column) -> Column:
        value = F.try_element_at(given, p["name"])
        fits = F.array_contains(F.coalesce(F.try_element_at(allowed, p["type"]), F.array(F.lit(""))), kind(value))
        missing = F.when(F.coalesce(p["required"], F.lit(False)), F.concat(F.lit("missing "), p["name"]))
        return F.when(value.isNull(), missing).when(~fits, F.concat(F.lit("wrong type "), p["name"]))

    unknown = F.array_except(F.map_keys(given), F.transform(parameters, lambda p: p["name"]))
    found = F.concat(F.transform(parameters, check), F.transform(unknown, lambda n: F.concat(F.lit("unknown "), n)))
    return F.when(given.isNull(), F.array(F.lit("arguments are no JSON object"))).otherwise(F.filter(found, lambda x: x.isNotNull()))


def _chain_starts(uses: DataFrame) -> DataFrame:
    """``conv_id, call_id, used, far`` for calls that use one other: the first call down the chain that does not, and the steps to it.

    Every round doubles the steps taken, so long chains need few rounds.  In a
    circle, or after one, ``used`` stays a call that uses one other.
    """
    chains = uses.withColumn("far", F.lit(1).cast("long")).checkpoint()
    largest = chains.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    for _ in range(largest.bit_length()):
        onward = chains.select("conv_id", F.col("call_id").alias("used"), F.col("used").alias("next"), F.col("far").alias("more"))
        if not chains.join(onward, ["conv_id", "used"], "left_semi").limit(1).count():
            break
        further = F.col("far") + F.coalesce("more", F.lit(0))
        chains = chains.join(onward, ["conv_id", "used"], "left").select(*_KEY, F.coalesce("next", "used").alias("used"), further.alias("far")).checkpoint()
    return chains


def _levels(calls: DataFrame, uses: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: 0 for calls that use no other, else one more than the highest they use.

    Calls in a circle, or after one, get no level.  Chains of calls that use one
    other each are stepped over at once; calls that use several take one round
    for each that stands on another.
    """
    uses = uses.checkpoint()
    single = uses.groupBy(*_KEY).agg(F.count("*").alias("n"), F.first("used").alias("used")).where("n = 1").drop("n")
    chains = _chain_starts(single)
    start = chains.select("conv_id", F.col("call_id").alias("used"), F.col("used").alias("start"), "far")
    far = F.coalesce("far", F.lit(0)) + 1
    waiting = uses.join(chains, _KEY, "left_anti").join(start, ["conv_id", "used"], "left")
    waiting = waiting.select(*_KEY, F.coalesce("start", "used").alias("used"), far.alias("far")).checkpoint()
    done = calls.select(*_KEY).distinct().join(uses, _KEY, "left_anti").withColumn("level", F.lit(0).cast("long")).checkpoint()
    above = lambda rows: rows.join(done.withColumnRenamed("call_id", "used"), ["conv_id", "used"], "left").withColumn("level", F.col("level") + F.col("far"))
    while waiting.limit(1).count():
        ready = above(waiting).groupBy(*_KEY).agg(F.max("level").alias("level"), F.bool_and(F.col("level").isNotNull()).alias("all")).where("all").drop("all").checkpoint()
        if not ready.limit(1).count():
            break
        done, waiting = done.union(ready), waiting.join(ready, _KEY, "left_anti").checkpoint()
    return done.union(above(chains).where("level IS NOT NULL").select(*_KEY, "level")).withColumn("level", F.col("level").cast("int"))


def _references(arguments: str) -> Column:
    """The identifiers that JSON text refers to: those of its string values that are a dollar sign and more."""
    strings = F.regexp_extract_all(arguments, F.lit(r'"(?:[^"\\]++|\\.)*+"(?:\s*:)?'), F.lit(0))  # whole strings; a colon follows a key
    values = F.filter(strings, lambda s: s.rlike(r'^"(\$|\\u0024)') & ~s.endswith(":"))
    return F.transform(values, lambda s: F.substring(F.from_json(F.concat(F.lit("["), s, F.lit("]")), "array<string>")[0], 2, 1 << 30))


def linked_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, and one per result without a call, with its link, problems, order and JSON.

    ``calls``: ``conv_id, turn, call_id, name, arguments`` (JSON text); ``results``:
    ``conv_id, turn, call_id, content``; ``tools``: ``name, parameters``, an array of
    ``name, type, required``, one row per tool.  Within a conversation, sorting by
    ``level, turn, call_id`` puts every call after those it uses; ``level`` is null
    for calls that use each other in a circle.  Of several results of a call the
    first by turn, then content, counts; repeated calls each get it.  Calls without
    an identifier or conversation link to nothing and have level 0.  ``problems`` is empty for a
    sound call that has a result.
    """
    ensure_checkpoint_dir(calls.sparkSession)
    linkable = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    first = results.where(linkable).groupBy(*_KEY).agg(F.min(F.struct("turn", "content")).alias("result"))
    text = F.coalesce(F.col("arguments").cast("string"), F.lit("{}"))
    calls = calls.select("conv_id", "turn", "call_id", "name", text.alias("arguments")).withColumn("parsed", F.try_parse_json("arguments"))
    uses = calls.where(linkable & F.col("parsed").isNotNull()).select(*_KEY, F.explode(_references("arguments")).alias("used")).distinct()
    known = calls.select("conv_id", F.col("call_id").alias("used")).distinct()
    levels = _levels(calls.where(linkable), uses.join(known, ["conv_id", "used"], "left_semi").select(*_KEY, "used"))
    linked = (
        calls.withColumn("called", F.lit(True))
        .join(first, _KEY, "full_outer")
        .join(levels, _KEY, "left")
        .join(tools.select("name", "parameters"), "name", "left")
    )
    problems = F.concat(
        F.when(F.col("called").isNull(), F.array(F.lit("result without call")))
        .when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
        .otherwise(_problems("parsed", "parameters")),
        F.when(F.col("result").isNull(), F.array(F.lit("no result"))).otherwise(F.array().cast("array<string>")),
        F.when(F.col("called") & linkable & F.col("level").isNull(), F.array(F.lit("circular use"))).otherwise(
            F.array().cast("array<string>")
        ),
    )
    message = F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("result.content").alias("result"))
    return linked.select(
        "conv_id",
        F.coalesce("turn", "result.turn").alias("turn"),
        "call_id",
        F.when(~linkable, 0).otherwise(F.col("level")).alias("level"),
        F.col("result.turn").alias("result_turn"),
        problems.alias("problems"),
        F.to_json(message, {"ignoreNullFields": "false"}).alias("message"),
    )
