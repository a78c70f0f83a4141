"""Page plans, page bodies, raw objects and the JSON reader, on small made-up inputs.

Every row, body and name in this file is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapline.functions import json as J
from tapline.plans import analytics
from tapline.plans.fetch import body_kind, quarantine_reason
from tapline.plans.landing import land_current
from tapline.plans.pipeline import Lake
from tapline.session import new_workspace, shared_root
from tapline.sources import fetchlog, raw

META = ("meta_id bigint, listing_id bigint, listing_name string, extracted_on date, requested_at timestamp_ntz,"
        " status int, total string, per_page string")
DAY = dt.date(2026, 11, 8)


def meta_rows(spark, rows):
    return spark.createDataFrame(
        [(i, 1, "l", DAY, dt.datetime(2026, 11, 8, 10, i), s, t, p) for i, (s, t, p) in enumerate(rows)], META
    )


def test_page_plan_and_problems(spark):
    # Made-up metadata answers: good, spaced, zero, negative, missing and failed.
    meta = meta_rows(spark, [(200, "5", "2"), (200, " 4 ", "2"), (200, "1", "50"), (200, "0", "2"),
                             (200, "-1", "2"), (200, None, "2"), (500, None, None), (200, "5", "0")])
    plan = sorted((r.meta_id, r.page, r.per_page) for r in fetchlog.page_plan(meta).collect())
    assert plan == [(0, 1, 2), (0, 2, 2), (0, 3, 2), (1, 1, 2), (1, 2, 2), (2, 1, 50)]
    problems = {r.meta_id: r.reason for r in fetchlog.plan_problems(meta).collect()}
    assert problems == {3: "not_positive", 4: "not_positive", 5: "missing", 6: "http_status", 7: "not_positive"}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(min_value=0, max_value=40), per_page=st.integers(min_value=1, max_value=9))
def test_flatten_after_paginate_is_identity(spark, n, per_page):
    records = [{"id": f"r{k}", "name": f"n{k}", "longitude": k * 1.5, "latitude": str(k)} for k in range(n)]
    pages = [records[i:i + per_page] for i in range(0, n, per_page)] or [[]]
    df = spark.createDataFrame([(p + 1, json.dumps(b)) for p, b in enumerate(pages)], "page bigint, body string")
    flat = fetchlog.explode_records(df, ["page"]).orderBy("page", "pos").collect()
    assert [r.id for r in flat] == [r["id"] for r in records]
    assert [r.longitude for r in flat] == [r["longitude"] for r in records]
    assert [r.latitude for r in flat] == [float(r["latitude"]) for r in records]
    assert len(pages) == max(1, math.ceil(n / per_page))


def test_body_checks(spark):
    # Made-up bodies: arrays, an error object, HTML, truncated text and null.
    bodies = ['[{"id": "a"}]', "[]", '[{"id": "a"}, 1]', '{"error": "busy"}', "  <html>", '[{"id": "a"',
              None, "[null]"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = df.select(
        J.is_object_array(F.col("body")).alias("ok"),
        quarantine_reason(F.lit(200), F.col("body")).alias("why"),
        body_kind(F.col("body")).alias("kind"),
    ).collect()
    assert [r.ok for r in got] == [True, True, False, False, False, False, False, False]
    assert [r.why for r in got] == [None, None, "not_array", "not_array", "invalid_json", "invalid_json",
                                    "invalid_json", "not_array"]
    assert [r.kind for r in got][3:7] == ["json", "html", "other", "null"]


def test_landed_object_reads_back_in_order_with_nulls_and_spelling(spark):
    root = new_workspace(spark, "raw") + "/raw"
    # Made-up elements, one with a number whose spelling must survive.
    elements = ['{"id": "a", "name": null, "longitude": -122.4194000}', '{"id": "b", "name": "x"}',
                '{"id": "a", "name": null, "longitude": -122.4194000}']
    rows = [("raw/extracted_at=2026-11-08/l_2026-11-08.json", 1, i, e) for i, e in enumerate(elements)]
    df = spark.createDataFrame(rows, "object_key string, page long, pos long, element string")
    raw.land_records(df, root, order=["page", "pos"])
    back = raw.read_raw(spark, root, as_text=True).orderBy("pos").collect()
    assert [(r.object_key, r.pos, r.id, r.name) for r in back] == [
        ("raw/extracted_at=2026-11-08/l_2026-11-08.json", 0, "a", None),
        ("raw/extracted_at=2026-11-08/l_2026-11-08.json", 1, "b", "x"),
        ("raw/extracted_at=2026-11-08/l_2026-11-08.json", 2, "a", None),
    ]
    assert back[0].longitude == "-122.4194000"


def test_every_object_is_one_whole_file(spark, late_broadcasts):
    root = new_workspace(spark, "raw") + "/raw"
    # Made-up elements of three objects, spread over eight tasks; a fourth object has none.
    n = F.col("id")
    rows = spark.range(0, 300_000, 1, 8).select(
        F.concat(F.lit("raw/extracted_at=2026-11-08/l"), n % 3, F.lit(".json")).alias("object_key"),
        n.alias("page"), F.concat(F.lit('{"id": '), n, F.lit(', "name": "'), F.sha2(n.cast("string"), 512), F.lit('"}')).alias("element"))
    none = spark.sql("SELECT 'raw/extracted_at=2026-11-08/l3.json' AS object_key, id AS page, CAST(NULL AS STRING) AS element FROM range(2)")
    raw.land_records(rows.unionByName(none), root, order=["page"])
    files = glob.glob(f"{root}/*/*/*.txt")
    assert len(files) == 4
    landed = {f.split("object=")[1].split(".")[0]: [r["id"] for r in json.load(open(f))] for f in files}
    assert landed == {"l3": []} | {f"l{k}": list(range(k, 300_000, 3)) for k in range(3)}


def _bytes_read(spark):
    return sum(s.getBytesRead() for s in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())


def test_numbers_read_as_text_do_not_read_the_object_again(spark):
    root = new_workspace(spark, "raw") + "/raw"
    # A made-up object of 20,000 records with two numbers each.
    text = json.dumps([{"id": str(i), "longitude": i / 7, "latitude": i / 9} for i in range(20_000)], indent=1)
    raw.land_objects(spark.createDataFrame([("raw/extracted_at=2024-01-01/n.json", text)], "object_key string, content string"), root)
    before = _bytes_read(spark)
    back = raw.read_raw(spark, root, schema=J.TEXT_RECORD).where("pos = 19999").first()
    assert (back.id, back.longitude) == ("19999", str(19999 / 7))
    assert _bytes_read(spark) - before < 2 * len(text)


def test_current_objects_of_one_task_are_dealt_to_many(spark):
    # Made-up writes of twelve objects, each written twice, all in one task.
    writes = spark.range(0, 24, 1, 1).selectExpr(
        "id AS object_version", "concat('raw/extracted_at=2024-01-01/', id % 12) AS object_key",
        "TIMESTAMP_NTZ'2024-01-01 00:00:00' AS written_at",
        "array_join(transform(sequence(1, 20000), i -> sha2(concat(id, '-', i), 512)), '') AS content")
    got = raw.current_objects(writes).select("object_version", F.length("content"), F.spark_partition_id().alias("task")).collect()
    assert sorted(r.object_version for r in got) == list(range(12, 24)) and len({r.task for r in got}) > 2


def test_json_reader_infers_and_fails_clearly(spark):
    root = new_workspace(spark, "raw") + "/raw"
    # Made-up objects: one mixing kinds, one truncated.
    good = ('[\n  {"id": "a", "z": null, "n": 1, "m": 1, "o": {"k": 1}, "arr": [1], "ts": "2024-01-01T00:00:00",'
            ' "b": true},\n  {"id": "b", "n": 1.5, "m": "x"}\n]')
    raw.land_objects(spark.createDataFrame([("raw/extracted_at=2024-01-01/g.json", good)],
                                           "object_key string, content string"), root)
    df = raw.read_raw(spark, root, date="2024-01-01")
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types["n"] == "double" and types["m"] == "string" and types["b"] == "boolean"
    assert types["o"] == "struct<k:bigint>" and types["arr"] == "array<bigint>" and types["z"] == "string"
    assert df.count() == 2
    raw.land_objects(spark.createDataFrame([("raw/extracted_at=2024-01-02/t.json", '[{"id": "a"')],
                                           "object_key string, content string"), root)
    with pytest.raises(Exception):
        raw.read_raw(spark, root, date="2024-01-02").collect()


def _ship_this_module():
    """Send this module's classes to Python workers by value (they cannot import tests/)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PagedListing:
    """Made-up listing: pages of records, with scripted failures per (page, attempt)."""

    def __init__(self, n_records, per_page, failures=None):
        self.n, self.per_page, self.failures = n_records, per_page, failures or {}

    def __call__(self, listing_id, page, per_page):
        key = (page, self.calls.get(page, 0) + 1)
        self.calls[page] = key[1]
        if key in self.failures:
            return self.failures[key], '{"error": "busy"}'
        start = (page - 1) * per_page
        recs = [{"id": f"{listing_id}-{k}"} for k in range(start, min(start + per_page, self.n))]
        return 200, json.dumps(recs)

    def __getstate__(self):
        return {"n": self.n, "per_page": self.per_page, "failures": self.failures}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.calls = {}


def _plan(spark, pages, per_page=2):
    return spark.createDataFrame([(5, 1, DAY, None, p, per_page) for p in pages],
                                 "meta_id long, listing_id long, extracted_on date, requested_at timestamp_ntz, page long, per_page long")


class RecordedMetadata:
    """Made-up sizes of listings; listing 3 does not answer."""

    def __call__(self, request):
        return (500, None, None) if request["listing_id"] == 3 else (200, " 5 ", "2")


def test_replayed_runs_land_what_the_log_lands(spark, tiny_dir):
    from tapline.plans import fetch, landing

    def landed(job, folder):
        before = set(glob.glob(f"{shared_root(spark)}/tapline/{folder}-*"))
        job(spark, tiny_dir).count()
        (new,) = set(glob.glob(f"{shared_root(spark)}/tapline/{folder}-*")) - before
        return sorted(map(str, raw.read_raw(spark, f"{new}/raw", as_text=True).collect()))

    assert landed(fetch.fetch_replay, "fetch_replay") == landed(landing.raw_landing, "raw_landing")


FETCH = ("fetch_id bigint, listing_id bigint, extracted_on date, page bigint, per_page bigint, status int,"
         " fetched_at timestamp_ntz, from_cache boolean, elapsed_ms int, body string")


def test_runs_reruns_retries_and_copies(spark):
    # Made-up day: run 0 fails on page 2 for good, run 1 reruns and succeeds;
    # a retry, a logged copy, a page past the end and a fetch before any run.
    meta = meta_rows(spark, [(200, "3", "2"), (200, "3", "2")])  # requested 10:00 and 10:01

    def at(minute, second):
        return dt.datetime(2026, 11, 8, 10, minute, second)

    page1, page2 = json.dumps([{"id": "a"}, {"id": "b"}]), json.dumps([{"id": "c"}])
    rows = [
        (1, 1, DAY, 1, 2, 200, at(0, 1), False, 5, page1),
        (2, 1, DAY, 2, 2, 500, at(0, 2), False, 5, "<html>"),
        (3, 1, DAY, 2, 2, 500, at(0, 3), False, 5, None),
        (4, 1, DAY, 1, 2, 200, at(1, 1), True, 1, page1),
        (5, 1, DAY, 2, 2, 429, at(1, 2), False, 5, '{"error": "slow"}'),
        (6, 1, DAY, 2, 2, 200, at(1, 3), False, 5, page2),
        (6, 1, DAY, 2, 2, 200, at(1, 3), False, 5, page2),
        (7, 1, DAY, 3, 2, 200, at(1, 4), False, 5, "[]"),
        (8, 1, DAY, 1, 2, 200, dt.datetime(2026, 11, 8, 9, 59), False, 5, page1),
    ]
    fetches = spark.createDataFrame(rows, FETCH)
    outcomes = {r.meta_id: (r.planned, r.good, r.failed, r.missing, r.succeeded)
                for r in fetchlog.run_outcomes(meta, fetches).collect()}
    assert outcomes == {0: (2, 1, 1, 0, False), 1: (2, 2, 0, 0, True)}
    results = {(r.meta_id, r.page): (r.attempts, r.final_status)
               for r in fetchlog.page_results(meta, fetches, with_body=False).collect()}
    assert results == {(0, 1): (1, 200), (0, 2): (2, 500), (1, 1): (1, 200), (1, 2): (2, 200), (1, 3): (1, 200)}
    landed = fetchlog.landed_records(meta, fetches).orderBy("page", "pos").collect()
    assert [(r.page, r.pos, r.id) for r in landed] == [(1, 0, "a"), (1, 1, "b"), (2, 0, "c")]


def test_what_loads_is_decided_by_the_record_parser(spark):
    """Contents made up for the test, two of them deliberately damaged."""
    big = '[{"id": "' + "x" * 100 + '"}' + ', {"id": "y", "id": "z"}' * 3 + "]"
    contents = {
        "[]": "empty", '\n\t[{"id": "a"}]': None, big: None, '[{"id": "a"}, {"id"': "invalid_json",
        '{"id": "a"}': "not_array", "[1]": "not_array", "<html>": "invalid_json", None: "invalid_json",
    }
    rows = spark.createDataFrame([(c,) for c in contents], "content string")
    found = rows.select("content", raw.object_problem(F.col("content"))).collect()
    assert {r[0]: r[1] for r in found} == contents


def test_large_raw_objects_are_read_a_few_at_a_time(spark, monkeypatch):
    batch_rows, seen = "spark.sql.parquet.columnarReaderBatchSize", []
    before, land = int(spark.conf.get(batch_rows)), raw.land_objects

    def landing(objects, root):
        seen.append(int(spark.conf.get(batch_rows)))
        land(objects, root)

    monkeypatch.setattr(raw, "land_objects", landing)
    writes = spark.range(3).selectExpr(
        "id AS object_version", "concat('raw/extracted_at=2026-11-08/', id, '.json') AS object_key", "id AS listing_id",
        "DATE'2026-11-08' AS extracted_on", "TIMESTAMP_NTZ'2026-11-08 10:00:00' AS written_at", "'[{\"id\": \"a\"}]' AS content")
    assert land_current(writes, Lake(new_workspace(spark, "large_objects"))).count() == 3
    # Objects of 30 MB each must fit into one buffer of 2 GB.
    assert seen and max(seen) * 30 < 2048 and int(spark.conf.get(batch_rows)) == before


def test_one_word_names_have_tokens(spark):
    row = spark.createDataFrame([("Stone",), ("",), (None,)], "name string").select(analytics._tokens()).collect()
    assert row[0][0][0] == "stone" and len(row) == 3
