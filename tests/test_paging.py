"""Neighbouring days of a listing, and places on the globe.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from tapline.operators.nearest import nearest
from tapline.plans import paging


def day(n):
    return dt.date(2026, 11, n)


def test_records_lost_between_pages_are_found(spark):
    def pages(on, *ids_by_page):
        return [(1, on, p, i, x[0], x[1] if len(x) > 1 else f"name {x[0]}")
                for p, ids in enumerate(ids_by_page, 1) for i, x in enumerate(ids)]

    full = [[("a",), ("b",), ("c",)], [("d",), ("e",), ("f",)], [("g",), ("h",)]]
    # On the 9th 'd' slipped between pages 1 and 2, 'a' has no predecessor, 'g' came without its id, 'h' is gone for good.
    rows = (
        pages(day(8), *full)
        + pages(day(9), [("b",), ("c",)], [("e",), ("f",), (None, "name g")])
        + pages(day(10), *full[:2], [("g",)])
    )
    elements = spark.createDataFrame(rows, "listing_id long, extracted_on date, page long, pos int, id string, name string")
    days = elements.select("listing_id", "extracted_on").distinct()
    got = sorted((r.extracted_on, r.id, r.after_page) for r in paging.lost_records(days, elements).collect())
    assert got == [(day(9), "a", None), (day(9), "d", 1)]
    # A landed day without any record loses them all, and has no page to name.
    emptied = elements.where("extracted_on <> date'2026-11-09'")
    assert {(r.id, r.after_page) for r in paging.lost_records(days, emptied).collect()} == {(i, None) for i in "abcdefg"}


def _km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_matches_brute_force(spark):
    rng = random.Random(5)
    # A crowded town, lonely places, both sides of the 180th meridian, the poles, and two ids on one spot.
    targets = [(f"t{i:03}", 48 + rng.random() / 50, 11 + rng.random() / 50) for i in range(300)]
    targets += [("w", 10.0, -179.9), ("pole", 90.0, 0.0), ("same-b", -33.0, 151.0), ("same-a", -33.0, 151.0)]
    points = [(48.01, 11.01), (10.0, 179.95), (89.0, 120.0), (-33.0, 151.0), (-48.0, -169.0), (-90.0, 7.0), (0.0, 5.0)]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(80)]
    got = {(r.latitude, r.longitude): r for r in nearest(
        spark.createDataFrame(points, "latitude double, longitude double"),
        spark.createDataFrame(targets, "id string, latitude double, longitude double"),
    ).collect()}
    assert len(got) == len(points)
    for p in points:
        best = min(_km(p, t[1:]) for t in targets)
        assert abs(got[p].distance_km - best) < 1e-6
    assert got[(-33.0, 151.0)].nearest_id == "same-a" and got[(10.0, 179.95)].nearest_id == "w"


def test_nearest_without_targets(spark):
    none = spark.createDataFrame([], "id string, latitude double, longitude double")
    assert nearest(spark.createDataFrame([(1.0, 2.0)], "latitude double, longitude double"), none).count() == 0
