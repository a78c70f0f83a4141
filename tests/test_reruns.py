"""Jobs run again on tables they have already written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from tapline.functions import json as J
from tapline.operators.merge import UpsertTable
from tapline.operators.versions import VersionedTable
from tapline.plans import gold, landing, pipeline, storage
from tapline.session import new_workspace
from tapline.sources import fetchlog, raw, tables


def test_loads_merged_call_by_call_equal_loads_merged_at_once(spark, tiny_dir):
    loads = tables.moved_snapshots(spark, tiny_dir)
    days = sorted(r[0] for r in loads.select("extracted_on").distinct().collect())
    root = new_workspace(spark, "merge")
    once, steps = UpsertTable(spark, f"{root}/once"), UpsertTable(spark, f"{root}/steps")
    versions = once.merge_all(loads)
    for until in (days[len(days) // 3], days[len(days) // 3 + 1], days[-1]):
        steps.merge_all(loads.where(F.col("extracted_on") <= F.lit(until)))
    assert len(steps.log.versions()) == len(versions)
    for version in (versions[len(versions) // 2], versions[-1]):
        assert rows_of(steps.read(version)) == rows_of(once.read(version))
    assert steps.merge_all(loads) == []


def test_the_chain_reads_back_the_objects_of_large_pages(spark, late_broadcasts):
    lake = pipeline.Lake(new_workspace(spark, "large"))
    # Made-up pages: 48 of each of three listings, 2,000 records a page.
    spark.range(0, 144, 1, 12).selectExpr(
        "id % 3 AS listing_id", "DATE'2026-11-08' AS extracted_on", "concat('l', id % 3) AS listing_name", "id AS page",
        """'[' || array_join(transform(sequence(1, 2000), i -> '{"id": "' || sha2(concat(id, '-', i), 512) || '"}'), ',') || ']' AS body""",
    ).write.parquet(f"{lake.root}/pages")
    pages = spark.read.parquet(f"{lake.root}/pages")
    pipeline.land_pages(pages, lake)
    recs = raw.read_raw_days(spark, lake.raw, ["2026-11-08"], schema=J.TEXT_RECORD)
    assert [tuple(r) for r in recs.groupBy("object_key").agg(F.countDistinct("id"), F.max("pos")).orderBy("object_key").collect()] == [
        (f"raw/extracted_at=2026-11-08/l{k}_2026-11-08.json", 96_000, 95_999) for k in range(3)]


def copy_until(spark, tables_dir, day, extra=None):
    """The request logs up to ``day`` in a folder of their own, with ``extra`` rows per table."""
    folder = new_workspace(spark, "logs")
    for name in ("listing_meta", "page_fetches"):
        rows = tables.read_table(spark, tables_dir, name).where(F.col("extracted_on") <= F.lit(day))
        if extra:
            rows = rows.unionByName(extra(name, rows))
        rows.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def landed_days(spark, tables_dir):
    runs = fetchlog.landed_runs(tables.listing_meta(spark, tables_dir), tables.page_fetches(spark, tables_dir))
    return sorted(r[0] for r in runs.select("extracted_on").distinct().collect())


def test_chain_stopped_around_every_commit_and_run_on_newer_logs(spark, tiny_dir, monkeypatch):
    days = landed_days(spark, tiny_dir)
    older = copy_until(spark, tiny_dir, days[len(days) // 2])
    root = new_workspace(spark, "chain")
    commit, stops = VersionedTable._commit, []

    def stopping(table, entries):
        """Stop before a table's next commit, then, in the next run, right after it."""
        if len(stops) % 2:
            commit(table, entries)
        stops.append(table.path)
        raise RuntimeError("stopped")

    monkeypatch.setattr(VersionedTable, "_commit", stopping)
    for _ in range(8):
        with pytest.raises(RuntimeError, match="stopped"):
            gold.source_to_gold(spark, older, root)
    monkeypatch.undo()
    assert len(set(stops)) == 4
    assert rows_of(gold.source_to_gold(spark, older, root)) == rows_of(gold.source_to_gold(spark, older))
    newer = rows_of(gold.source_to_gold(spark, tiny_dir, root))
    assert newer == rows_of(gold.source_to_gold(spark, tiny_dir))
    versions = len(VersionedTable(spark, f"{root}/gold/aggregate-breweries").versions())
    assert rows_of(gold.source_to_gold(spark, tiny_dir, root)) == newer
    assert len(VersionedTable(spark, f"{root}/gold/aggregate-breweries").versions()) == versions == 2


def test_an_empty_landed_day_empties_its_listing(spark, tiny_dir):
    day = landed_days(spark, tiny_dir)[0]

    def next_day(name, rows):
        """Made-up runs of the day after, whose only page holds no records."""
        later = rows.where(F.col("extracted_on") == F.lit(day)).withColumn("extracted_on", F.date_add("extracted_on", 1))
        if name == "listing_meta":
            return later.dropDuplicates(["listing_id"]).withColumn("meta_id", F.col("meta_id") + 10**9).withColumns(
                {"status": F.lit(200).cast(rows.schema["status"].dataType), "total": F.lit("1"), "per_page": F.lit("50"),
                 "requested_at": F.lit("2000-01-01").cast(rows.schema["requested_at"].dataType)})
        return later.dropDuplicates(["listing_id"]).withColumn("fetch_id", F.col("fetch_id") + 10**9).withColumns(
            {"status": F.lit(200).cast(rows.schema["status"].dataType), "page": F.lit(1).cast(rows.schema["page"].dataType),
             "body": F.lit("[]")})

    folder = copy_until(spark, tiny_dir, day, next_day)
    objects = landing.raw_landing(spark, folder).collect()
    assert sorted(r.n_records > 0 for r in objects) == [False] * (len(objects) // 2) + [True] * (len(objects) // 2)
    assert gold.source_to_gold(spark, folder).count() == 0


def test_compaction_keeps_files_near_their_target(spark, small_dir):
    table = VersionedTable(spark, new_workspace(spark, "compact") + "/silver")
    loads = tables.snapshots(spark, small_dir)
    table.write(loads.where("day(extracted_on) % 2 = 0"), partition_by="country")
    table.write(loads.where("day(extracted_on) % 2 = 1"), mode="append", partition_by="country")
    target = 128 * 1024
    storage.compact(table, "country", target)
    latest = table.versions()[-1]
    files = spark.read.parquet(f"{table.path}/data/write={latest.write_id}").select(
        "_metadata.file_path", "_metadata.file_size").distinct().collect()
    assert max(f.file_size for f in files) <= 2 * target
    assert table.read().count() == loads.count()


def test_large_partitions_are_split_into_even_files(spark, small_dir):
    """Compacted twice: every file within half and twice the target, but for one of each country."""
    table = VersionedTable(spark, new_workspace(spark, "compact") + "/silver")
    loads = tables.snapshots(spark, small_dir)
    table.write_many(loads.where("day(extracted_on) < 5"), ["extracted_on"], mode="append", partition_by="country")
    before, target = sorted(map(str, table.read().collect())), 12 * 1024
    for _ in range(2):
        storage.compact(table, "country", target, sort_by=["id"])
        sizes = {}
        for f in table.data_files().collect():
            sizes.setdefault(f.country, []).append(f.n_bytes)
        assert max(map(len, sizes.values())) > 1
        assert all(max(s) <= 2 * target and sum(n < target / 2 for n in s) <= 1 for s in sizes.values())
        assert sorted(map(str, table.read().collect())) == before
