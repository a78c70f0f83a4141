"""The daily lake: its gold in SQL, runs stopped at every commit, repeated days and late input."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from tapline.plans import daily
from tapline.session import new_workspace
from tapline.sources import tables


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_gold_of_every_day_matches_its_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(daily.daily_lake_runs(spark, tables_dir), daily.DAILY_LAKE_RUNS_SQL, tables_dir)


@pytest.fixture(scope="module")
def sources(spark, tiny_dir):
    """The days on which each source takes over from the one before, and a raw object that is made up and no JSON."""
    found = daily.Sources(*(read(spark, tiny_dir) for read in (tables.listing_meta, tables.page_fetches, tables.raw_extracts, tables.snapshots)))
    days = [found.rows.agg(F.max("extracted_on")).first()[0], dt.date(2026, 10, 31), dt.date(2026, 11, 8)]
    found = found.where(F.col("extracted_on").isin(days))
    broken = found.objects.limit(1).withColumns({"listing_id": F.lit(-1).cast("long"), "object_version": F.lit(-1).cast("long"), "content": F.lit("[{")})
    return replace(found, objects=found.objects.union(broken))


@pytest.fixture(scope="module")
def expected(spark, sources):
    lake = daily.DailyLake(spark, new_workspace(spark, "daily"))
    lake.run(sources)
    return rows_of(lake.gold_by_day()), rows_of(lake.silver.read())


def versions(lake):
    return [len(t.versions()) for t in (lake.ledger, lake.rejects, lake.bronze, lake.counts, lake.silver, lake.gold)]


def test_a_run_stopped_at_any_commit_is_finished_by_the_next(spark, sources, expected):
    root, seen = new_workspace(spark, "daily"), set()

    def stop(step):
        if step not in seen:
            seen.add(step)
            raise InterruptedError(step)

    lake = daily.DailyLake(spark, root, stop)
    for _ in range(7):
        try:
            lake.run(sources)
            break
        except InterruptedError:
            lake = daily.DailyLake(spark, root, stop)
    assert len(seen) == 6 and [r.reason for r in lake.rejects.read().where("listing_id = -1").collect()] == ["invalid_json"]
    assert (rows_of(lake.gold_by_day()), rows_of(lake.silver.read())) == expected
    before = versions(lake)
    lake.run(sources)
    assert versions(lake) == before


def test_late_input_restates_only_the_days_it_changes(spark, sources, expected):
    """The raw objects of one day arrive after the days that follow it were run."""
    lake = daily.DailyLake(spark, new_workspace(spark, "daily"))
    late = F.col("extracted_on") == F.lit(dt.date(2026, 10, 31))
    lake.run(daily.Sources(sources.meta, sources.fetches, sources.objects.where(~late), sources.rows.where(~late)))
    first = lake._published()
    lake.run(sources)
    assert (rows_of(lake.gold_by_day()), rows_of(lake.silver.read())) == expected
    assert first[min(first)] == lake._published()[min(first)] and "2026-10-31" not in first
