"""Versioned tables, layer addressing, save modes and partition values, on small made-up frames.

Every row, body and name in this file is made up for the tests.
"""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tapline.operators import aggregates, catalog
from tapline.operators.versions import VersionedTable, VersionError
from tapline.sources import files, layers
from tapline.session import new_workspace

SCHEMA = "id string, category string, country string"


def ids(df):
    return sorted(r.id for r in df.collect())


def frame(spark, *ids_):
    return spark.createDataFrame([(i, "micro", "US") for i in ids_], SCHEMA)


def test_versions_and_save_modes(spark):
    t = VersionedTable(spark, new_workspace(spark, "t") + "/bronze/t")
    assert t.write(frame(spark, "a", "b")) == 0
    with pytest.raises(ValueError):
        t.write(frame(spark, "x"))
    assert t.write(frame(spark, "b", "c"), mode="append") == 1
    assert t.write(frame(spark, "x"), mode="ignore") is None
    assert t.write(frame(spark, "d"), mode="overwrite") == 2
    assert t.write(frame(spark, "e"), mode="append") == 3
    with pytest.raises(ValueError):
        t.write(frame(spark, "f").withColumn("extra", F.lit(1)), mode="append")
    assert ids(t.read(0)) == ["a", "b"]
    assert ids(t.read(1)) == ["a", "b", "b", "c"]
    assert ids(t.read(2)) == ["d"]
    assert ids(t.read(3)) == ["d", "e"]
    with pytest.raises(VersionError):
        t.read(4)
    for bad in (True, -1, "1"):
        with pytest.raises(ValueError):
            t.read(bad)
    assert [(r.version, r.n_rows) for r in t.row_counts().orderBy("version").collect()] == [
        (0, 2), (1, 4), (2, 1), (3, 2)]


def test_unfinished_write_is_invisible(spark):
    t = VersionedTable(spark, new_workspace(spark, "t") + "/bronze/t")
    t.write(frame(spark, "a"))

    def stop():
        raise RuntimeError("stopped before commit")

    with pytest.raises(RuntimeError):
        t.write(frame(spark, "b"), mode="append", stop=stop)
    assert [v.version for v in t.versions()] == [0]
    assert ids(t.read()) == ["a"]
    assert t.write(frame(spark, "c"), mode="append") == 1
    assert ids(t.read()) == ["a", "c"]


def test_write_many_equals_one_write_per_load(spark):
    rows = [(f"i{k}", "micro", "US", k % 3) for k in range(12)]
    df = spark.createDataFrame(rows, SCHEMA + ", load int")
    bulk = VersionedTable(spark, new_workspace(spark, "t") + "/bulk")
    bulk.write_many(df, ["load"], mode="append", drop_keys=["load"])
    one = VersionedTable(spark, new_workspace(spark, "t") + "/one")
    for k in range(3):
        one.write(df.where(F.col("load") == k).drop("load"), mode="append")
    for v in range(3):
        assert ids(bulk.read(v)) == ids(one.read(v))


def test_later_writes_never_change_an_as_of_read(spark):
    t = VersionedTable(spark, new_workspace(spark, "t") + "/t")
    t.write(frame(spark, "a", "b"))
    before = ids(t.read(0))
    for k in range(3):
        t.write(frame(spark, f"n{k}"), mode="append")
    t.write(frame(spark, "z"), mode="overwrite")
    assert ids(t.read(0)) == before


def test_retention_expires_old_versions(spark):
    t = VersionedTable(spark, new_workspace(spark, "t") + "/t")
    t.write(frame(spark, "a"))
    t.write(frame(spark, "b"), mode="overwrite")
    t.write(frame(spark, "c"), mode="append")
    t.write(frame(spark, "d"), mode="append")
    kept = ids(t.read(3))
    removed = t.expire(2)
    # Version 0 was overwritten by version 1, so only its data is unreachable now.
    assert len(removed) == 1 and not files.exists(spark, removed[0])
    for v in (0, 1):
        with pytest.raises(VersionError):
            t.read(v)
    assert ids(t.read(3)) == kept == ["b", "c", "d"]


def test_retention_keeps_data_an_append_history_still_reaches(spark):
    t = VersionedTable(spark, new_workspace(spark, "t") + "/t")
    t.write_many(spark.createDataFrame([(f"i{k}", "m", "US", k) for k in range(5)], SCHEMA + ", load int"),
                 ["load"], mode="append", drop_keys=["load"])
    kept = ids(t.read(4))
    assert t.expire(3) == []
    with pytest.raises(VersionError):
        t.read(1)
    assert ids(t.read(4)) == kept


def test_partition_values_come_back_as_text(spark):
    # Made-up rows: '' and null share a folder; '007' and '7' stay apart.
    rows = [("1", "micro", "US"), ("2", "micro", ""), ("3", "micro", None), ("4", "m", "007"), ("5", "m", "7"),
            ("6", None, "a/b=c")]
    df = spark.createDataFrame(rows, SCHEMA)
    root = new_workspace(spark, "t")
    path = layers.write_layer(df, "versioned", root, "silver", "t", partition_by="country")
    assert path.endswith("silver/t-country")
    back = {r.id: r.country for r in VersionedTable(spark, path).read().collect()}
    assert back == {"1": "US", "2": None, "3": None, "4": "007", "5": "7", "6": "a/b=c"}


def test_grouped_count_nulls_and_repeats(spark):
    # The grouping rules on made-up rows with repeated ids, stray spaces and null keys.
    rows = [("1", "micro", "US"), ("1", "micro", "US"), ("2", "micro", " US"), ("3", "micro", ""),
            ("4", "micro", None), ("5", None, "a/b=c"), (None, "nano", "US")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.category, r.country): r.count_id for r in aggregates.grouped_count(df, ["category", "country"]).collect()}
    assert got == {("micro", "US"): 2, ("micro", " US"): 1, ("micro", ""): 1, ("micro", None): 1,
                   (None, "a/b=c"): 1, ("nano", "US"): 0}


def test_layer_addresses_and_errors(spark):
    root = "/lake"
    assert layers.layer_path(root, "raw", date="2024-01-01") == "/lake/raw/extracted_at=2024-01-01"
    assert layers.layer_path(root, "silver", "t") == "/lake/silver/t"
    with pytest.raises(ValueError):
        layers.layer_path(root, "silver")
    with pytest.raises(ValueError):
        layers.layer_path(root, "raw")
    with pytest.raises(ValueError):
        layers.write_layer(frame(spark, "a"), "json", root, "silver", "t")
    with pytest.raises(ValueError):
        layers.read_layer(spark, "csv", root, "silver", "t")
    with pytest.raises(ValueError):
        layers.read_layer(spark, "parquet", root, "silver", "t", version=1)


def test_named_table_append_from_a_new_process_keeps_rows(spark):
    root = new_workspace(spark, "t")
    name = f"t_{uuid.uuid4().hex[:8]}"
    path = layers.write_layer(frame(spark, "a", "b"), "table", root, "silver", "t", partition_by="country",
                              table_name=name)
    assert path.endswith("silver/t-table-country")
    catalog.forget_table(spark, name)
    layers.write_layer(frame(spark, "c"), "table", root, "silver", "t", mode="append", partition_by="country",
                       table_name=name)
    assert ids(spark.table(name)) == ["a", "b", "c"]


def test_two_runs_default_refresh_against_version_zero_appends(spark):
    import datetime as dt

    from tapline.plans import pipeline

    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [(1, d1, "a"), (1, d1, "b"), (1, d2, "a"), (1, d2, "b"), (1, d2, "c")]
    loads = spark.createDataFrame(rows, "listing_id long, extracted_on date, id string").withColumn(
        "brewery_type", F.lit("micro")).withColumn("country", F.lit("US"))
    lake = pipeline.Lake(new_workspace(spark, "runs"))
    bronze = VersionedTable(spark, lake.bronze)
    bronze.write_many(loads, ["extracted_on"], mode="append")
    assert bronze.read().count() == 5
    # Default: silver is refreshed from each listing's latest load, gold recounts it.
    pipeline.refresh_silver(bronze.read(), lake)
    assert VersionedTable(spark, lake.silver).read().count() == 3
    assert [r.count_id for r in pipeline.publish_gold(spark, lake).collect()] == [3]
    # The original configuration: every run appends version 0 of the layer below.
    old = pipeline.Lake(new_workspace(spark, "runs"))
    silver, gold_table = VersionedTable(spark, old.silver), VersionedTable(spark, old.gold)
    for _ in range(2):
        silver.write(bronze.read(0), mode="append", partition_by="country")
        gold_table.write(aggregates.grouped_count(silver.read(0)), mode="append")
    assert silver.read().count() == 4
    assert sorted(r.count_id for r in gold_table.read().collect()) == [2, 2]


def test_layer_reads_follow_the_location_rules(spark):
    root = new_workspace(spark, "t")
    df = frame(spark, "a", "b")
    layers.write_layer(df, "versioned", root, "silver", "t", partition_by="country")
    layers.write_layer(df, "table", root, "silver", "t", table_name=f"t_{uuid.uuid4().hex[:8]}")
    assert ids(layers.read_layer(spark, "versioned", root, "silver", "t", partition_by="country")) == ["a", "b"]
    assert ids(layers.read_layer(spark, "table", root, "silver", "t")) == ["a", "b"]


@pytest.mark.parametrize("fmt", ["parquet", "versioned", "table"])
def test_partition_values_stay_as_written(spark, fmt):
    """Values that look like numbers, read back and appended to by a process that knows the files alone."""
    root, name = new_workspace(spark, "t"), f"t_{uuid.uuid4().hex[:8]}"
    kind = "zone string, id string, `odd name` long"
    layers.write_layer(spark.createDataFrame([("007", "a", 1), ("7", "b", 2)], kind), fmt, root, "silver", "t", partition_by="zone", table_name=name)
    for zone, row in [("07", "c"), (None, "d"), ("x", "e")]:
        if fmt == "table":
            catalog.forget_table(spark, name)
        more = spark.createDataFrame([(row, zone, 3)], "id string, zone string, `odd name` long")
        layers.write_layer(more, fmt, root, "silver", "t", mode="append", partition_by="zone", table_name=name)
    back = layers.read_layer(spark, fmt, root, "silver", "t")
    assert back.dtypes == [("zone", "string"), ("id", "string"), ("odd name", "bigint")]
    assert {r.id: r.zone for r in back.collect()} == {"a": "007", "b": "7", "c": "07", "d": None, "e": "x"}
    if fmt == "table":
        assert {r.id: r.zone for r in spark.table(name).collect()} == {"a": "007", "b": "7", "c": "07", "d": None, "e": "x"}
    with pytest.raises(ValueError):
        layers.write_layer(back.withColumn("zone", F.lit(7)), fmt, root, "silver", "t", mode="append", partition_by="zone", table_name=name)


def test_a_table_written_by_different_columns_needs_them_named(spark):
    root = new_workspace(spark, "t")
    for column in ("country", "id"):
        layers.write_layer(frame(spark, "a"), "versioned", root, "silver", "t", partition_by=column)
    with pytest.raises(ValueError, match="partition_by"):
        layers.read_layer(spark, "versioned", root, "silver", "t")
    assert ids(layers.read_layer(spark, "versioned", root, "silver", "t", partition_by="id")) == ["a"]
