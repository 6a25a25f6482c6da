"""Comparison of Spark results with DuckDB test queries over the same tables."""

from __future__ import annotations

import collections
import datetime
import math

import duckdb

TABLES = (
    "series_catalog",
    "landed_files",
    "raw_observations",
    "api_responses",
    "curated_prior",
    "series_calendars",
    "calendar_holidays",
    "lineitem",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return float(f"{v:.12g}")
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def assert_same_rows(df, con, sql: str) -> None:
    cols, expected = duck_rows(con, sql)
    got = spark_rows(df)
    assert df.columns == cols
    a, b = collections.Counter(got), collections.Counter(expected)
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    assert a == b, f"only in Spark: {only_spark}; only in SQL: {only_sql}"
