"""Per-id states across loads: first rows, load order, comparisons with the previous load.

A *load* is all rows of one (listing_id, extracted_on).  An id's *state* in a
load is its record fields; when the id repeats in the load, the row that sorts
first over all columns (table order, nulls first) decides it.

Everything here is a grouped aggregate or a window over one id's few loads, so
work is spread by (listing, id) and partially aggregated before each shuffle;
a listing holding a third of all rows is still split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions.json import RECORD_FIELDS

LOAD_KEYS = ["listing_id", "extracted_on"]


def first_rows(df: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """Per ``keys``, the row that sorts first over ``columns`` (default: all, table order).

    One ``min`` over a struct: Spark orders structs field by field with nulls
    first, and the minimum is combined map-side before the shuffle.
    """
    columns = columns or df.columns
    order = [c for c in columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*order)).alias("_first"))
        .select(*keys, *[F.col("_first").getField(c).alias(c) for c in order])
        .select(*[c for c in df.columns if c in set(keys) | set(order)])
    )


def state_of() -> Column:
    """The record fields as one struct, compared null-safely field by field."""
    return F.struct(*[F.col(f) for f in RECORD_FIELDS])


def id_states(snaps: DataFrame) -> DataFrame:
    """One row per load and non-null id: listing_id, extracted_on, id, the record fields."""
    keyed = snaps.where(F.col("id").isNotNull())
    first = first_rows(keyed, [*LOAD_KEYS, "id"])
    return first.select(*LOAD_KEYS, *RECORD_FIELDS)


def loads(snaps: DataFrame) -> DataFrame:
    """Distinct loads with their listing's previous load and a per-listing load number."""
    base = snaps.select(*LOAD_KEYS).distinct()
    w = Window.partitionBy("listing_id").orderBy("extracted_on")
    return base.select(
        *LOAD_KEYS,
        F.lag("extracted_on").over(w).alias("previous_on"),
        F.lead("extracted_on").over(w).alias("next_on"),
        F.row_number().over(w).alias("load_no"),
    )


def against_previous(snaps: DataFrame) -> DataFrame:
    """Each id of each load beside its state in the listing's previous load.

    One row per (listing_id, extracted_on, id) where the id is in the load or
    in the previous load, for loads that have a previous one: ``cur`` and
    ``prev`` are the state structs (null when absent), plus ``previous_on``.
    The previous load's states are shifted onto the next load's day and the
    two sides are grouped together, so no join of the state tables is needed.
    """
    states = id_states(snaps).select(*LOAD_KEYS, "id", state_of().alias("_state"))
    seq = loads(snaps)
    # One row per load: adaptive execution broadcasts it once it measures small.
    shift = seq.where(F.col("next_on").isNotNull()).select(
        "listing_id", "extracted_on", F.col("next_on").alias("_to")
    )
    prev_side = states.join(shift, LOAD_KEYS).select(
        "listing_id", F.col("_to").alias("extracted_on"), "id",
        F.lit(None).alias("cur"), F.col("_state").alias("prev"),
    )
    cur_side = states.select(*LOAD_KEYS, "id", F.col("_state").alias("cur"),
                             F.lit(None).cast(states.schema["_state"].dataType).alias("prev"))
    prev_side = prev_side.select(
        *LOAD_KEYS, "id", F.col("cur").cast(states.schema["_state"].dataType), "prev"
    )
    both = cur_side.unionByName(prev_side)
    paired = both.groupBy(*LOAD_KEYS, "id").agg(
        F.max("cur").alias("cur"), F.max("prev").alias("prev")
    )
    with_prev = seq.where(F.col("previous_on").isNotNull()).select(*LOAD_KEYS, "previous_on")
    return paired.join(with_prev, LOAD_KEYS)


def change_kind(cur: Column, prev: Column) -> Column:
    """added, removed, changed or unchanged, from the two states."""
    return (
        F.when(prev.isNull(), F.lit("added"))
        .when(cur.isNull(), F.lit("removed"))
        .when(~cur.eqNullSafe(prev), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )


def validity_intervals(snaps: DataFrame) -> DataFrame:
    """Runs of consecutive loads of a listing in which an id keeps one state.

    Gaps and islands: within (listing, id) a new run starts where the id was
    absent from the listing's previous load or its state changed.  valid_to
    is the day of the listing's load after the run's last load (null when the
    run reaches the listing's latest load).
    """
    seq = loads(snaps)
    states = id_states(snaps).join(seq.select(*LOAD_KEYS, "load_no"), LOAD_KEYS).withColumn("_state", state_of())
    w = Window.partitionBy("listing_id", "id").orderBy("load_no")
    starts = states.withColumn(
        "_new",
        (
            F.lag("load_no").over(w).isNull()
            | (F.lag("load_no").over(w) != F.col("load_no") - 1)
            | ~F.lag("_state").over(w).eqNullSafe(F.col("_state"))
        ).cast("int"),
    ).withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = starts.groupBy("listing_id", "id", "_run").agg(
        F.min(F.struct("load_no", *[c for c in RECORD_FIELDS if c != "id"], "extracted_on")).alias("f"),
        F.max("load_no").alias("_last"),
    )
    following = seq.select(
        "listing_id", (F.col("load_no") - 1).alias("_last"), F.col("extracted_on").alias("valid_to")
    )
    out = runs.join(following, ["listing_id", "_last"], "left")
    return out.select(
        "listing_id",
        *[F.col("id") if c == "id" else F.col("f").getField(c).alias(c) for c in RECORD_FIELDS],
        F.col("f.extracted_on").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
