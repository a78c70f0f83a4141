"""Streaming jobs over made-up arrival folders: restarts, duplicates, late rows and replacements.

Every row, body and name in this file is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tapline.session import new_workspace
from tapline.sources import raw
from tapline.streaming import jobs


def arrive(spark, rows, schema, folder, n):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp-{n}")
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    fs = Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(Path(f"{folder}/in"))
    for st in fs.listStatus(Path(f"{folder}/tmp-{n}")):
        if st.getPath().getName().endswith(".parquet"):
            fs.rename(st.getPath(), Path(f"{folder}/in/arrival-{n:05d}.parquet"))


def fetch(fid, hour, status=200, body=None, minute=0):
    t = dt.datetime(2026, 11, 8, hour, minute)
    return (fid, 1, dt.date(2026, 11, 8), fid, 50, status, t, False, 100, body)


def test_pages_to_bronze_survives_restart_and_duplicates(spark):
    root = new_workspace(spark, "stream")
    # Made-up fetches: two usable pages, one failure and a logged copy.
    first = [fetch(1, 10, body=json.dumps([{"id": "a"}, {"id": "b", "longitude": "1.5"}])),
             fetch(2, 10, status=500, body='{"error": "x"}')]
    arrive(spark, first, jobs.FETCH_SCHEMA, root, 0)
    out1 = jobs.pages_to_bronze(spark, f"{root}/in", root)
    assert sorted((r.fetch_id, r.pos, r.id) for r in out1.collect()) == [(1, 0, "a"), (1, 1, "b")]
    second = [fetch(1, 10, body=json.dumps([{"id": "a"}, {"id": "b", "longitude": "1.5"}])),
              fetch(3, 11, body=json.dumps([{"id": "c", "latitude": 2}]))]
    arrive(spark, second, jobs.FETCH_SCHEMA, root, 1)
    out2 = jobs.pages_to_bronze(spark, f"{root}/in", root)
    rows = sorted((r.fetch_id, r.pos, r.id, r.longitude, r.latitude) for r in out2.collect())
    assert rows == [(1, 0, "a", None, None), (1, 1, "b", 1.5, None), (3, 0, "c", None, 2.0)]
    quarantined = spark.read.parquet(f"{root}/quarantine/pages").collect()
    assert [(r.fetch_id, r.reason) for r in quarantined] == [(2, "http_status")]


def test_hourly_counts_take_late_rows(spark):
    root = new_workspace(spark, "stream")
    arrive(spark, [fetch(1, 10), fetch(2, 12), fetch(3, 12, status=429)], jobs.FETCH_SCHEMA, root, 0)
    jobs.hourly_fetch_counts(spark, f"{root}/in", root)
    # A late row for 10:00 and a repeated fetch_id arrive after 12:00 was seen.
    arrive(spark, [fetch(4, 10, minute=30), fetch(2, 12)], jobs.FETCH_SCHEMA, root, 1)
    out = jobs.hourly_fetch_counts(spark, f"{root}/in", root)
    got = sorted((r.window_start.hour, r.window_end.hour, r.status, r.n_fetches) for r in out.collect())
    assert got == [(10, 11, 200, 2), (12, 13, 200, 1), (12, 13, 429, 1)]


def test_daily_gold_late_load_updates_its_day(spark):
    schema = "extracted_on date, id string, brewery_type string, country string"
    root = new_workspace(spark, "stream")
    d1, d2 = dt.date(2026, 10, 1), dt.date(2026, 10, 2)
    arrive(spark, [(d1, "a", "micro", "US"), (d2, "b", "micro", "US")], schema, root, 0)
    jobs.daily_gold(spark, f"{root}/in", root, spark.createDataFrame([], schema).schema)
    arrive(spark, [(d1, "c", "micro", "US"), (d1, None, "micro", "US")], schema, root, 1)
    out = jobs.daily_gold(spark, f"{root}/in", root, spark.createDataFrame([], schema).schema)
    assert sorted((r.extracted_on, r.count_id) for r in out.collect()) == [(d1, 2), (d2, 1)]


def test_raw_upsert_replaces_a_key_with_its_newest_write(spark):
    root = new_workspace(spark, "stream")
    key = "raw/extracted_at=2026-10-31/l_2026-10-31.json"
    t = dt.datetime(2026, 10, 31, 10)
    # Made-up writes: a first version, a truncated newer one, a newer good one and an older one.
    w1 = (1, key, 1, dt.date(2026, 10, 31), t, '[{"id": "a", "longitude": 1.50}]')
    arrive(spark, [w1], jobs.RAW_WRITE_SCHEMA, root, 0)
    jobs.raw_upsert(spark, f"{root}/in", root)
    w2 = (2, key, 1, dt.date(2026, 10, 31), t + dt.timedelta(hours=1), '[{"id": "b"')
    w3 = (3, key, 1, dt.date(2026, 10, 31), t + dt.timedelta(hours=2), '[{"id": "c"}, {"id": "d"}]')
    w0 = (0, key, 1, dt.date(2026, 10, 31), t - dt.timedelta(hours=1), '[{"id": "old"}]')
    arrive(spark, [w2, w3, w0], jobs.RAW_WRITE_SCHEMA, root, 1)
    out = jobs.raw_upsert(spark, f"{root}/in", root)
    assert sorted((r.pos, r.id) for r in out.collect()) == [(0, "c"), (1, "d")]
    bad = spark.read.parquet(f"{root}/quarantine/raw_writes").collect()
    assert [r.object_version for r in bad] == [2]


def test_first_raw_write_keeps_number_spelling(spark):
    root = new_workspace(spark, "stream")
    key = "raw/extracted_at=2026-10-31/l_2026-10-31.json"
    w = (1, key, 1, dt.date(2026, 10, 31), dt.datetime(2026, 10, 31), '[{"id": "a", "longitude": 1.50}]')
    arrive(spark, [w], jobs.RAW_WRITE_SCHEMA, root, 0)
    out = jobs.raw_upsert(spark, f"{root}/in", root).select("longitude").collect()
    assert [r.longitude for r in out] == ["1.50"]


def test_raw_upsert_checks_each_content_once(spark, monkeypatch):
    root = new_workspace(spark, "stream")
    checks = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def no_problem(content):
        checks.add(1)

    monkeypatch.setattr(raw, "object_problem", no_problem)
    day, t = dt.date(2026, 10, 31), dt.datetime(2026, 10, 31)
    # Made-up writes of three keys.
    writes = [(n, f"raw/extracted_at=2026-10-31/l{n}_2026-10-31.json", n, day, t, f'[{{"id": "{n}"}}]') for n in range(3)]
    arrive(spark, writes, jobs.RAW_WRITE_SCHEMA, root, 0)
    out = jobs.raw_upsert(spark, f"{root}/in", root)
    assert sorted(r.id for r in out.collect()) == ["0", "1", "2"]
    assert checks.value == 3
