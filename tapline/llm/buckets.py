"""Comparing rows that share a bucket, without pairs as rows and without large groups.

Near-duplicate searches deal rows to buckets so that similar rows meet in one.
``compare_in_buckets`` brings a bucket's rows together and hands them to a numpy
function in sorted blocks.  A bucket with many rows is dealt out further: its
rows are cut into parts, and every two parts meet in a task of their own, so no
task holds more than two parts however many rows a bucket has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_ROWS = 1024


def compare_in_buckets(
    rows: DataFrame, row_id: str, compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``compare`` to the rows that share a value of the long column ``bucket``.

    ``compare(table, group, part)`` gets whole groups, each a run of equal
    ``group`` values, and finds the rows to compare with ``pairs(group, part)``.
    Buckets of one row are skipped.
    """
    sizes = rows.groupBy("bucket").count().where("count > 1")
    parts = F.ceil(F.col("count") / PART_ROWS).cast("int")
    own = F.pmod(F.xxhash64(F.lit(7), row_id), F.col("_parts")).cast("int")
    met = (
        rows.join(sizes, "bucket")
        .withColumn("_parts", parts)
        .withColumn("_part", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .withColumn("_group", F.xxhash64("bucket", F.least("_part", "_other"), F.greatest("_part", "_other")))
        .withColumn("_inner", F.col("_part") == F.col("_other"))
        .drop("count", "bucket", "_parts", "_other")
    )
    names = [c for c in met.columns if c not in ("_group", "_part", "_inner")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "_group"):
            group = np.asarray(table["_group"])
            part = np.where(np.asarray(table["_inner"]), -1, np.asarray(table["_part"]))
            yield compare(table.select(names), group, part)

    return met.repartition(F.col("_group")).sortWithinPartitions("_group").mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that never cut a run of equal keys in two; the rows come sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch[key])
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or np.asarray(held[-1][key])[-1] != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def pairs(group: np.ndarray, part: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows to compare, all groups at once: neighbours first, then rows two apart, and so on.

    Rows of one part meet in the group of that part alone (``part`` -1 there);
    in a group of two parts only rows of different parts are compared.
    """
    left, apart = np.arange(len(group)), 1
    while len(left := left[left + apart < len(group)]):
        left = left[group[left] == group[left + apart]]
        meet = (part[left] == -1) | (part[left] != part[left + apart])
        if meet.any():
            yield left[meet], left[meet] + apart
        apart += 1


class Forest:
    """Sets of joined rows among ``n``; ``low`` holds the smallest row index of each row's set."""

    def __init__(self, n: int):
        self.low = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            root_a, root_b = self.low[a], self.low[b]
            apart = root_a != root_b
            a, b, root_a, root_b = a[apart], b[apart], root_a[apart], root_b[apart]
            np.minimum.at(self.low, np.maximum(root_a, root_b), np.minimum(root_a, root_b))
            while not np.array_equal(up := self.low[self.low], self.low):
                self.low = up
