"""Jobs without a SQL statement, checked against brute force, laws and held-out accuracy."""

from __future__ import annotations

import glob
import math
import os
import unicodedata

from pyspark.sql import functions as F
from tapline.plans import analytics, fetch, gold
from tapline.operators.silver import latest_loads
from tapline.sources import tables


def _silver_rows(spark, tables_dir):
    return latest_loads(tables.snapshots(spark, tables_dir)).collect()


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1] - a[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, max(0.0, h))))


def _brute_pairs(points, km):
    best = {}
    for i in range(len(points)):
        for j in range(i + 1, len(points)):
            (ia, la, oa), (ib, lb, ob) = points[i], points[j]
            if ia == ib:
                continue
            d = _haversine((la, oa), (lb, ob))
            if d <= km:
                key = (min(ia, ib), max(ia, ib))
                best[key] = min(best.get(key, d), d)
    return best


def test_pairs_match_brute_force(spark, small_dir):
    def valid(r):
        lat, lon = r.latitude, r.longitude
        return (lat is not None and lon is not None and -90 <= lat <= 90 and -180 <= lon <= 180
                and not (lat == 0 and lon == 0))

    points = sorted({(r.id, r.latitude, r.longitude) for r in _silver_rows(spark, small_dir)
                     if r.id is not None and valid(r)})
    expected = _brute_pairs(points, 1.0)
    got = {(r.id_a, r.id_b): r.distance_km for r in analytics.brewery_pairs_within_1km(spark, small_dir).collect()}
    assert got.keys() == expected.keys()
    for k, d in expected.items():
        assert abs(got[k] - d) < 1e-6


def test_pairs_near_poles_and_date_line(spark):
    # Made-up points: close pairs across the date line, at a pole and on a cell boundary.
    pts = [
        ("a", 10.0, 179.9995), ("b", 10.0, -179.9995),
        ("c", 89.9999, 0.0), ("d", 89.9999, 180.0),
        ("e", -45.0, 20.0), ("f", -45.0, 20.0127),
        ("g", 0.0, 0.0), ("h", 50.0, 5.0), ("i", 50.0, 5.0), ("i", 50.00001, 5.0),
    ]
    df = spark.createDataFrame(pts, "id string, latitude double, longitude double")
    got = {(r.id_a, r.id_b): r.distance_km for r in analytics.pairs_within(df, 1.0).collect()}
    assert got.keys() == _brute_pairs(pts, 1.0).keys()
    assert ("a", "b") in got and ("c", "d") in got and ("h", "i") in got


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in edges:
        find(node)
        if key in by_key:
            a, b = find(node), find(by_key[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_key[key] = node
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_canonical_names_laws(spark):
    # Made-up names in composed and decomposed Unicode with stray white space.
    names = ["  Café   Brü  ", "Café Brü", "A\tB  C", "Plain"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    once = [r.c for r in df.select(analytics.canonical_name(F.col("name")).alias("c")).collect()]
    twice = [r.c for r in spark.createDataFrame([(c,) for c in once], "name string")
             .select(analytics.canonical_name(F.col("name")).alias("c")).collect()]
    assert once == twice
    assert once[0] == unicodedata.normalize("NFC", "Café Brü")
    assert once[1] == unicodedata.normalize("NFC", "Café Brü")
    assert once[2] == "A B C" and once[3] == "Plain"


def test_name_canonicalization_flags_changes(spark, small_dir):
    rows = _silver_rows(spark, small_dir)
    stored = {}
    for r in rows:
        if r.id is not None:
            stored.setdefault(r.id, set()).add(r.name)
    got = {r.id: (r.canonical_name, r.changed) for r in analytics.name_canonicalization(spark, small_dir).collect()}
    assert got.keys() == stored.keys()
    for i, names in stored.items():
        canon = min(" ".join(unicodedata.normalize("NFC", n).split()) for n in names)
        assert got[i] == (canon, any(n != canon for n in names))


def test_classifier_beats_majority_on_held_out(spark, small_dir):
    examples = analytics.type_examples(latest_loads(tables.snapshots(spark, small_dir)))
    pred = analytics.brewery_type_classifier(spark, small_dir)
    held = examples.where(F.col("held_out") & F.col("label").isNotNull()).join(pred, "id")
    n = held.count()
    right = held.where(F.col("label") == F.col("predicted_type")).count()
    assert n > 0 and right / n >= 0.60
    assert pred.count() == examples.count()
    seen = {r.label for r in examples.where(~F.col("held_out") & F.col("label").isNotNull()).select("label").distinct().collect()}
    assert {r.predicted_type for r in pred.select("predicted_type").distinct().collect()} <= seen


def test_approx_distinct_within_five_percent(spark, small_dir):
    exact = {r.country: r.n_breweries for r in gold.distinct_breweries_per_country(spark, small_dir).collect()}
    approx = {r.country: r.approx_breweries for r in gold.approx_distinct_per_country(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_latency_quantiles_rank_error(spark, small_dir):
    f = tables.page_fetches(spark, small_dir).dropDuplicates(["fetch_id"]).where(
        (F.col("status") == 200) & ~F.col("from_cache"))
    values = {}
    for r in f.select("listing_id", "elapsed_ms").collect():
        values.setdefault(r.listing_id, []).append(r.elapsed_ms)
    for r in fetch.latency_quantiles(spark, small_dir).collect():
        xs = sorted(values[r.listing_id])
        n = len(xs)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == est]
            # A rank is a whole number, so q * n itself may lie up to one rank away.
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_incremental_gold_versions_match_full_recounts(spark, small_dir):
    from helpers import duck

    from tapline.operators.versions import VersionedTable
    from tapline.session import shared_root

    gold.incremental_gold(spark, small_dir)
    folders = glob.glob(f"{shared_root(spark)}/tapline/incremental_gold-*/gold/aggregate-breweries")
    table = VersionedTable(spark, max(folders, key=os.path.getmtime))
    con = duck(small_dir)
    loads = con.execute(
        "SELECT DISTINCT extracted_on, listing_id FROM brewery_snapshots ORDER BY 1, 2").fetchall()
    for k in (0, len(loads) // 2, len(loads) - 1):
        applied = loads[: k + 1]
        values = ", ".join(f"(DATE '{d}', {listing})" for d, listing in applied)
        expected = con.execute(f"""
            WITH a(extracted_on, listing_id) AS (VALUES {values}),
            cur AS (SELECT listing_id, max(extracted_on) AS extracted_on FROM a GROUP BY 1)
            SELECT brewery_type, country, count(id) FROM brewery_snapshots JOIN cur USING (listing_id, extracted_on)
            GROUP BY 1, 2""").fetchall()
        got = [tuple(r) for r in gold.current_gold(table, k).collect()]
        assert sorted(got, key=_null_safe) == sorted(expected, key=_null_safe)


def _null_safe(row):
    return tuple((x is None, str(x)) for x in row)


def test_components_follow_long_chains_and_popular_keys(spark):
    from tapline.operators.graph import connected_components

    # Made-up links: a chain of 25 nodes linked pairwise, plus one key shared by many nodes.
    chain = [(f"n{i:02d}", f"k{i}") for i in range(25)] + [(f"n{i + 1:02d}", f"k{i}") for i in range(24)]
    star = [(f"s{i:02d}", "popular") for i in range(40)] + [("lonely", "own")]
    edges = spark.createDataFrame(chain + star, "node string, key string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert {got[f"n{i:02d}"] for i in range(25)} == {"n00"}
    assert {got[f"s{i:02d}"] for i in range(40)} == {"s00"}
    assert got["lonely"] == "lonely"
