"""DuckDB over the test tables, and a multiset comparison of a DataFrame with a query."""

from __future__ import annotations

import math

import duckdb

TABLES = ["brewery_snapshots", "moved_snapshots", "listing_meta", "page_fetches", "raw_extracts"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each table of ``tables_dir`` registered as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def assert_same_rows(df, sql: str, tables_dir: str) -> None:
    """The DataFrame and the DuckDB query hold the same rows (a multiset, columns by name)."""
    con = duck(tables_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert sorted(df.columns) == sorted(names), (df.columns, names)
    got = rows_of(df.select(*names))
    if got != expected:
        missing = [r for r in expected if r not in got][:5]
        extra = [r for r in got if r not in expected][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )
