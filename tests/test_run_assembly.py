"""Runs put together from two streams.  Every request, page and record here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from tapline.session import new_workspace
from tapline.streaming import assembly, jobs
from test_streaming import arrive

DAY = dt.date(2026, 11, 8)


def request(meta_id, minute, total="4", status=200, hour=10, day=DAY):
    return (meta_id, 1, "north", day, dt.datetime(day.year, day.month, day.day, hour, minute), status, total, "2")


def page(fetch_id, minute, number, ids, status=200, hour=10, day=DAY):
    body = json.dumps([{"id": i} for i in ids])
    return (fetch_id, 1, day, number, 2, status, dt.datetime(day.year, day.month, day.day, hour, minute), False, 90, body)


def test_a_run_lands_with_its_last_page_whatever_arrives_first(spark):
    root = new_workspace(spark, "assembly")
    req, fet = f"{root}/a", f"{root}/b"

    def step():
        runs = assembly.assemble_runs(spark, f"{req}/in", f"{fet}/in", root)
        return {r.meta_id: (r.outcome, r.arrived) for r in runs.collect()}

    # The second page comes before the request of the run that owns it is known.
    arrive(spark, [request(1, 0), request(9, 30, total="-1")], assembly.META_SCHEMA, req, 0)
    arrive(spark, [page(1, 1, 1, ["a", "b"]), page(2, 6, 2, ["x"])], jobs.FETCH_SCHEMA, fet, 0)
    assert step() == {1: ("landed", 2), 9: ("invalid", 0)}
    arrive(spark, [request(2, 5)], assembly.META_SCHEMA, req, 1)
    assert step() == {1: ("open", 1), 2: ("open", 1), 9: ("invalid", 0)}
    # A copy, a failed request and a page that comes too late don't count.
    arrive(spark, [page(2, 6, 2, ["x"]), page(3, 7, 1, [], status=500), page(4, 8, 1, ["y", "z"]), page(5, 29, 2, ["late"])],
           jobs.FETCH_SCHEMA, fet, 1)
    assert step() == {1: ("open", 1), 2: ("landed", 2), 9: ("invalid", 0)}
    assert step() == {1: ("open", 1), 2: ("landed", 2), 9: ("invalid", 0)}
    records = sorted((r.meta_id, r.pos, r.id) for r in assembly.landed_records(spark, root).collect())
    assert records == [(2, 0, "y"), (2, 1, "z"), (2, 2, "x")]
    # Days later, both streams have passed the first run's time.
    later = dt.date(2026, 11, 12)
    arrive(spark, [request(3, 0, day=later)], assembly.META_SCHEMA, req, 2)
    arrive(spark, [page(6, 1, 1, [], day=later), page(7, 2, 2, [], day=later)], jobs.FETCH_SCHEMA, fet, 2)
    assert step() == {1: ("expired", 1), 2: ("landed", 2), 3: ("landed", 2), 9: ("invalid", 0)}
    missing = assembly.missing_pages(assembly.runs_so_far(spark, root)).collect()
    assert [tuple(r) for r in missing] == [(1, 2, 2)]


def test_missing_pages_are_ranges():
    assert assembly.missing_ranges(10**15, [2, 3, 7]) == [
        {"first": 1, "last": 1}, {"first": 4, "last": 6}, {"first": 8, "last": 10**15}]
    assert assembly.missing_ranges(2, [1, 2]) == []


def test_streams_without_rows(spark):
    root = new_workspace(spark, "assembly")
    arrive(spark, [], assembly.META_SCHEMA, f"{root}/a", 0)
    arrive(spark, [], jobs.FETCH_SCHEMA, f"{root}/b", 0)
    runs = assembly.assemble_runs(spark, f"{root}/a/in", f"{root}/b/in", root)
    assert runs.count() == 0 and assembly.landed_records(spark, root).count() == 0
