"""Physical plans: pushed filters, pruned partitions and columns, one exchange, no Python."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tapline.operators import aggregates
from tapline.operators.merge import merge_changes
from tapline.operators.silver import latest_loads
from tapline.plans import identity, landing, pipeline, storage
from tapline.session import new_workspace
from tapline.sources import raw, tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_grouped_count_is_one_exchange_and_no_python(spark, small_dir):
    plan = plan_of(aggregates.grouped_count(tables.snapshots(spark, small_dir)))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_count" in plan
    assert "ReadSchema: struct<id:string,brewery_type:string,country:string>" in plan


def test_country_filter_prunes_partitions(spark, small_dir):
    snaps = tables.snapshots(spark, small_dir)
    path = new_workspace(spark, "plan") + "/by_country"
    snaps.write.partitionBy("country").parquet(path)
    df = storage.read_partitioned(spark, path, snaps.schema, country="Ireland")
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(country" in plan and "(country#" in plan and "= Ireland)" in plan


def test_day_filter_is_pushed_to_the_scan(spark, small_dir):
    df = tables.snapshots(spark, small_dir).where(F.col("extracted_on") == F.lit("2026-10-01").cast("date"))
    assert "PushedFilters: [IsNotNull(extracted_on), EqualTo(extracted_on" in plan_of(df)


def test_silver_drops_older_loads_without_a_shuffle_of_all_loads(spark, small_dir, late_broadcasts):
    plan = plan_of(latest_loads(tables.snapshots(spark, small_dir)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # Only the maximum per listing is dealt out.
    assert plan.count("Exchange hashpartitioning(") == 1


def test_merging_loads_deals_their_rows_out_by_id_once(spark, small_dir, late_broadcasts):
    plan = plan_of(merge_changes(tables.snapshots(spark, small_dir)))
    exchanges = [x for x in plan.splitlines() if re.search(r"Exchange hashpartitioning\(.*\bid#", x)]
    assert exchanges and all("REPARTITION_BY_COL" in x for x in exchanges)


def test_landing_times_are_added_without_a_shuffle_of_all_rows(spark, small_dir, late_broadcasts):
    plan = plan_of(storage.with_landing_time(tables.snapshots(spark, small_dir))[0])
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning(") == 1


def test_only_records_like_those_without_an_id_are_shuffled(spark, small_dir, late_broadcasts):
    plan = plan_of(identity.recover_ids(tables.snapshots(spark, small_dir)))
    assert "LeftSemi" in plan and not re.search(r"SortMergeJoin.*LeftSemi", plan)


def test_records_of_raw_objects_are_not_shuffled_by_key(spark, late_broadcasts):
    lake = pipeline.Lake(new_workspace(spark, "objects"))
    # A made-up object of one record.
    objects = spark.sql("SELECT 'raw/extracted_at=2026-11-08/l.json' AS object_key, 1L AS listing_id, DATE'2026-11-08' AS extracted_on")
    objects.write.parquet(f"{lake.root}/objects")
    objects = spark.read.parquet(f"{lake.root}/objects")
    raw.land_objects(objects.selectExpr("object_key", """'[{"id": "a"}]' AS content"""), lake.raw)
    rows = landing.read_bronze_days(spark, lake, ["2026-11-08"], objects)
    assert "SortMergeJoin" not in plan_of(rows)
    assert [(r.listing_id, r.pos, r.id) for r in rows.collect()] == [(1, 0, "a")]
