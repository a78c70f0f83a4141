"""Ids over loads.  All records are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tapline.plans import identity


def test_an_id_comes_back_only_from_equal_records(spark):
    columns = ["id", *identity.OTHER_FIELDS]
    schema = ", ".join(f"{c} {'double' if c in ('longitude', 'latitude') else 'string'}" for c in columns)

    def row(i, name, city=None, lat=None):
        values = {"id": i, "name": name, "city": city, "latitude": lat}
        return tuple(values.get(c) for c in columns)

    rows = [row("a", "One", lat=1.5), row("a", "One", lat=1.5), row(None, "One", lat=1.5), row(None, "One"),
            row("b", "Two"), row("c", "Two"), row(None, "Two"), row(None, "Two", ""), row(None, "Two")]
    out = identity.recover_ids(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == len(rows)
    got = sorted((r.name, r.city or "-", r.latitude or 0, r.n_candidates, r.recovered_id) for r in out if r.id is None)
    assert got == [("One", "-", 0, 0, None), ("One", "-", 1.5, 1, "a"), ("Two", "-", 0, 0, None), ("Two", "-", 0, 2, None),
                   ("Two", "-", 0, 2, None)]


def test_moves_returns_and_losses(spark):
    loads = [(1, 1, "abc"), (1, 2, "a"), (1, 3, "ab"), (1, 4, "b"), (2, 1, "z"), (2, 3, "zc"), (3, 3, "c")]
    rows = [(listing, dt.date(2026, 11, d), i) for listing, d, ids in loads for i in ids]
    df = spark.createDataFrame(rows, "listing_id long, extracted_on date, id string")
    got = {(r.listing_id, r.left_on.day, r.id): (r.to_listing_id, r.returned_on and r.returned_on.day)
           for r in identity.departures(df).collect()}
    assert got == {(1, 2, "b"): (None, 3), (1, 2, "c"): (2, None), (1, 4, "a"): (None, None)}
