"""Whole-day objects, untyped records and day summaries.  All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from helpers import duck
from tapline.functions import json as J
from tapline.operators.daysets import DaySummaries
from tapline.plans import bronze, history
from tapline.session import new_workspace
from tapline.sources import daily, raw

DAY = dt.date(2026, 11, 1)


def objects(spark, *contents):
    rows = [(f"raw/extracted_at=2026-11-01/{i:02}.json", DAY, c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "object_key string, extracted_on date, content string")


def test_a_day_object_is_read_in_many_pieces_with_its_positions(spark):
    root = new_workspace(spark, "whole_day")
    parts = [[{"id": f"{p}-{i}", "name": "é" * (i % 50)} for i in range(700)] for p in range(3)]
    daily.land_days(objects(spark, *[json.dumps(p, indent=2) for p in parts]), f"{root}/raw", f"{root}/stage")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = daily.load_days(spark, f"{root}/raw", f"{root}/bronze").orderBy("pos").collect()
        pieces = spark.read.parquet(f"{root}/bronze").select("piece").distinct().count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert pieces > 10
    assert [(r.pos, r.id, r.name) for r in rows] == [(i, r["id"], r["name"]) for i, r in enumerate(sum(parts, []))]


def test_values_keep_their_spelling_and_kind(spark):
    root = new_workspace(spark, "whole_day")
    odd = ('[{"id": 7, "longitude": 1.50, "latitude": 0.00012, "a\\"b": [1, {"c": null}],\n'
           ' "name": "x\\n\\"],[", "phone": null, "state": true}, {}]')
    source = objects(spark, odd)
    elements = [r.element for r in daily.exact_elements(source, f"{root}/elements").orderBy("pos").collect()]
    assert [json.loads(e) for e in elements] == json.loads(odd) and '"longitude": 1.50,' in elements[0]
    daily.land_days(source, f"{root}/raw", f"{root}/stage")
    assert raw.read_raw(spark, f"{root}/raw", schema=J.TEXT_RECORD).count() == 2
    first, second = daily.load_days(spark, f"{root}/raw", f"{root}/bronze").orderBy("pos").collect()
    assert (first.id, first.longitude, first.latitude, first.phone, first.state) == ("7", "1.50", "0.00012", None, "true")
    assert first.name == 'x\n"],[' and second.id is None and second.pos == 1


def test_a_field_can_change_its_type(spark):
    rows = bronze.untyped_records(objects(spark, '[{"longitude": 1.5, "new": 1}]', '[{"longitude": "1.5"}, {"longitude": true}, {}]'))
    got = rows.orderBy("object_key", "pos").select(bronze._number("longitude"), bronze._kind("longitude")).collect()
    assert [tuple(r) for r in got] == [(1.5, "number"), (1.5, "string"), (None, "boolean"), (None, "missing")]


def test_day_summaries_answer_every_pair_of_days(spark, small_dir):
    exact = {r[:2]: r[2:] for r in duck(small_dir).execute(history.BREWERIES_BETWEEN_DAYS_SQL).fetchall()}
    got = {(r.from_day, r.to_day): tuple(r)[2:] for r in history.breweries_between_days(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    for pair, counts in exact.items():
        assert all(abs(a - b) <= 0.05 * counts[0] for a, b in zip(got[pair], counts)), (pair, got[pair], counts)


def test_a_new_day_leaves_earlier_summaries_alone(spark):
    def loads(*rows):
        return spark.createDataFrame([(l, dt.date(2026, 10, d), i) for l, d, i in rows],
                                     "listing_id long, extracted_on date, id string")

    def stored():
        return {r.day.day: bytes(r.ids) for r in summaries.days().collect()}

    summaries = DaySummaries(spark, new_workspace(spark, "days"))
    assert summaries.between().count() == 0
    summaries.add(loads())
    summaries.add(loads((1, 1, "a"), (1, 1, "b"), (2, 1, ""), (1, 3, "b"), (1, 3, None)))
    before = stored()
    summaries.add(loads((1, 3, "ignored"), (2, 4, "c"), (2, 4, "d")))
    assert {d: s for d, s in stored().items() if d < 4} == before
    got = {(r.from_day.day, r.to_day.day): tuple(r)[2:] for r in summaries.between().collect()}
    # Listed, gained and lost: listing 2 keeps its load of the 1st until the 4th.
    assert got == {(1, 3): (3, 0, 1), (1, 4): (5, 2, 2), (3, 4): (4, 2, 1)}


def test_sketches_hold_their_error_on_many_ids(spark):
    ids = spark.range(200_000).selectExpr("1L AS listing_id", "date'2026-10-01' AS extracted_on", "string(id) AS id")
    later = spark.range(50_000, 210_000).selectExpr("1L AS listing_id", "date'2026-10-02' AS extracted_on", "string(id) AS id")
    summaries = DaySummaries(spark, new_workspace(spark, "days"))
    summaries.add(ids.unionByName(later))
    r = summaries.between().first()
    for got, exact in ((r.listed, 210_000), (r.gained, 10_000), (r.lost, 50_000)):
        assert abs(got - exact) <= 0.05 * 210_000
