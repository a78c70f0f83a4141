"""Jobs on tables without rows, and on a lake where every request failed."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from tapline.plans import analytics, daily, fetch, gold, history, landing, pipeline, storage
from tapline.session import new_workspace
from tapline.sources import tables

JOBS = [
    gold.source_to_gold, landing.source_to_raw, landing.raw_landing, landing.extraction_resume, fetch.page_archive,
    landing.raw_to_bronze, landing.json_array_scan, landing.restart_after_stop, landing.backfill_gold_history,
    fetch.schema_evolving_append, history.silver_upsert, history.silver_upsert_moves, storage.catalog_partitioned,
    daily.daily_lake_runs, storage.save_modes, storage.dynamic_partition_overwrite, analytics.brewery_type_classifier,
]


@pytest.fixture(scope="module")
def no_rows(spark, tiny_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("none"))
    for path in glob.glob(f"{tiny_dir}/*.parquet"):
        spark.read.parquet(path).limit(0).write.parquet(f"{folder}/{os.path.basename(path)}")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_tables_without_rows_give_a_result_without_rows(spark, no_rows, job):
    assert job(spark, no_rows).count() == 0


def test_a_lake_whose_first_requests_failed_lands_later(spark, tiny_dir):
    meta, fetches = tables.listing_meta(spark, tiny_dir), tables.page_fetches(spark, tiny_dir)
    lake = pipeline.Lake(new_workspace(spark, "failed"))
    assert pipeline.run_chain(meta, fetches.withColumn("status", F.lit(500)), lake).count() == 0
    assert sorted(map(str, pipeline.run_chain(meta, fetches, lake).collect())) == sorted(map(str, gold.source_to_gold(spark, tiny_dir).collect()))
