"""Merging full loads into a table keyed by id, kept as a readable version per merge.

Loads merge in (extracted_on, listing_id) order.  Each load is a full copy of
its listing, and an id may stand in several listings.  After each merge the
table holds, once, every non-null id that the latest load of any listing has;
its row comes from the newest of those loads.  So an id that one listing drops
stays while another still has it, and a move between listings deletes nothing.

The effect of every merge is derived for all loads at once, never by replaying
loads one by one.  An id's row can change at two kinds of positions only: where
a load has the id, which then supplies the row, and where a load drops it, where
the newest other listing still holding the id inherits the row.

The table stores only what a merge changed, one version per merge:

* ``upsert``: the id's new row;
* ``delete``: no listing has the id any more;
* ``drop``: this listing lost the id, another one still has it;
* ``noop``: the load was merged (its day is in ``updated_on``).

Reading as of a version keeps each id's latest row up to it (merge on read).
A later call starts from what the table's listings hold, so loads merged one
call at a time give the same table as loads merged together, and a load at or
before its listing's last merged day is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.functions.json import RECORD_FIELDS, TYPED_RECORD
from tapline.operators.history import LOAD_KEYS, id_states, state_of
from tapline.operators.versions import VersionedTable


def merge_order(snaps: DataFrame) -> DataFrame:
    """Loads with their 0-based merge position and their listing's next load."""
    base = snaps.select(*LOAD_KEYS).distinct()
    # One row per load; the global order is a window over that small table.
    pos = base.withColumn(
        "pos", (F.row_number().over(Window.orderBy("extracted_on", "listing_id")) - 1).cast("long")
    )
    w = Window.partitionBy("listing_id").orderBy("pos")
    return pos.select(
        *LOAD_KEYS, "pos",
        F.lead("pos").over(w).alias("next_pos"), F.lead("extracted_on").over(w).alias("next_on"),
    )


def _held_before(held: DataFrame, order: DataFrame) -> DataFrame:
    """Rows the table's listings hold, placed before the new loads in merge order."""
    # One row per listing: its place among the loads merged last, the newest at -1.
    newest_first = Window.orderBy(F.desc("extracted_on"), F.desc("listing_id"))
    place = held.select(*LOAD_KEYS).distinct().withColumn("pos", -F.row_number().over(newest_first).cast("long"))
    first = order.groupBy("listing_id").agg(F.min(F.struct("pos", "extracted_on")).alias("n"))
    following = place.join(first, "listing_id", "left").select(
        *LOAD_KEYS, "pos", F.col("n.pos").alias("next_pos"), F.col("n.extracted_on").alias("next_on")
    )
    return held.join(following, LOAD_KEYS)


def merge_changes(snaps: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Rows each merge writes: op, pos, listing_id, the record fields, updated_on.

    ``held`` has what the table's listings hold already: listing_id,
    extracted_on (the listing's last merged day), the record fields and
    updated_on.
    """
    # One row per load, small beside the rows that it is joined to.
    order = F.broadcast(merge_order(snaps))
    # Every step below works on one id at a time, so the rows are dealt out by id once, for all of them.
    by_ids = snaps.where(F.col("id").isNotNull()).repartition("id")
    columns = ["id", "pos", "next_pos", "next_on", *LOAD_KEYS, "record", "updated_on"]
    holdings = (
        id_states(by_ids).join(order, LOAD_KEYS)
        .withColumn("record", state_of()).withColumn("updated_on", F.lit(None).cast("date")).select(*columns)
    )
    if held is not None:
        holdings = holdings.unionByName(_held_before(held, order).withColumn("record", state_of()).select(*columns))
    in_listing = Window.partitionBy("id", "listing_id").orderBy("pos")
    dropped = holdings.withColumn("_again", F.lead("pos").over(in_listing)).where(
        F.col("next_pos").isNotNull() & ~F.col("next_pos").eqNullSafe(F.col("_again"))
    ).select("id", F.col("next_pos").alias("pos"), F.col("next_on").alias("extracted_on"),
             F.col("listing_id").alias("dropped_from"))
    # A drop meets at most one holding of each other listing: the one valid at its position.
    h = holdings.select("id", F.col("pos").alias("_from"), F.col("next_pos").alias("_until"),
                        F.struct("listing_id", "record").alias("_row"))
    d = dropped.alias("d")
    heirs = d.join(
        h.alias("h"),
        (F.col("d.id") == F.col("h.id")) & (F.col("_from") < F.col("pos"))
        & (F.col("_until").isNull() | (F.col("_until") > F.col("pos"))),
        "left",
    ).groupBy("d.id", "pos", "extracted_on", "dropped_from").agg(F.max_by("_row", "_from").alias("row"))
    steps = holdings.select(
        "id", "pos", "extracted_on", F.lit(None).cast("long").alias("dropped_from"),
        F.struct("listing_id", "record").alias("row"), "updated_on",
    ).unionByName(heirs.withColumn("updated_on", F.lit(None).cast("date")))

    by_id = Window.partitionBy("id").orderBy("pos")
    changed = ~F.col("row").eqNullSafe(F.lag("row").over(by_id))
    steps = steps.withColumn("_changed", changed).withColumn(
        "updated_on",
        F.last(F.when(F.col("pos") < 0, F.col("updated_on")).when(F.col("_changed"), F.col("extracted_on")),
               ignorenulls=True).over(by_id.rowsBetween(Window.unboundedPreceding, 0)),
    )
    is_drop = F.col("dropped_from").isNotNull()
    ops = F.array_compact(F.array(
        F.when(F.col("row").isNotNull() & F.col("_changed"), F.lit("upsert")),
        F.when(is_drop, F.when(F.col("row").isNull(), F.lit("delete")).otherwise(F.lit("drop"))),
    ))
    written = steps.where(F.col("pos") >= 0).withColumn("op", F.explode(ops))
    upsert = F.col("op") == "upsert"
    changes = written.select(
        "op", "pos", F.when(upsert, F.col("row.listing_id")).otherwise(F.col("dropped_from")).alias("listing_id"),
        *[F.col("id") if c == "id" else F.when(upsert, F.col("row.record").getField(c)).alias(c)
          for c in RECORD_FIELDS],
        F.when(upsert, F.col("updated_on")).alias("updated_on"),
    )
    merged = order.select(
        F.lit("noop").alias("op"), "pos", "listing_id",
        *[F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in RECORD_FIELDS],
        F.col("extracted_on").alias("updated_on"),
    )
    return changes.unionByName(merged)


class UpsertTable:
    """A versioned table of merge effects, read as the current row per id."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = VersionedTable(spark, path)

    def merge_all(self, snaps: DataFrame) -> list[int]:
        """Merge the loads the table lacks, one version per load in merge order; returns the versions."""
        held = None
        if self.log.versions():
            log = self.log.read(with_version=True)
            last = log.where(F.col("op") == "noop").groupBy("listing_id").agg(F.max("updated_on").alias("_last"))
            snaps = snaps.join(last, "listing_id", "left").where(
                F.col("_last").isNull() | (F.col("extracted_on") > F.col("_last"))
            ).select(*snaps.columns)
            held = self._latest(log.where(F.col("op") != "noop"), ["listing_id", "id"]).join(
                last.withColumnRenamed("_last", "extracted_on"), "listing_id"
            )
        # One position per load; counting the loads is a scan of two columns.
        n_loads = snaps.select(*LOAD_KEYS).distinct().count()
        if n_loads == 0:
            return []
        keys = [(p,) for p in range(n_loads)]
        return self.log.write_many(merge_changes(snaps, held), ["pos"], mode="append", drop_keys=["pos"], keys=keys)

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (default latest): one row per id; no rows before the first merge."""
        if version is None and not self.log.versions():
            schema = T.StructType([T.StructField("listing_id", T.LongType()), *TYPED_RECORD, T.StructField("updated_on", T.DateType())])
            return self.log.spark.createDataFrame([], schema)
        rows = self.log.read(version, with_version=True).where(F.col("op").isin("upsert", "delete"))
        return self._latest(rows, ["id"])

    @staticmethod
    def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
        """The latest written row per ``keys``, left out unless it is an upsert."""
        columns = ["listing_id", *RECORD_FIELDS, "updated_on"]
        rest = [c for c in columns if c not in keys]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct("op", *rest), F.col("_version")).alias("r"))
        return latest.where(F.col("r.op") == "upsert").select(
            *[F.col(c) if c in keys else F.col("r").getField(c).alias(c) for c in columns]
        )
