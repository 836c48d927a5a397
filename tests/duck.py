"""Run DuckDB SQL over the input tables and compare its result with Spark results."""

from __future__ import annotations

import math

import duckdb

TABLES = (
    "car_sales_feed",
    "car_sales_source",
    "extract_runs",
    "stored_dim_branch",
    "stored_dim_dealer",
    "stored_dim_model",
    "stored_dim_date",
    "stored_fact",
)


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(df, sql: str, data_dir: str) -> None:
    """The Spark result equals the SQL result as a multiset, with the same column names."""
    cols, expected = duck_rows(sql, data_dir)
    assert list(df.columns) == list(cols)
    got = normalized(df.collect())
    want = normalized(expected)
    assert len(got) == len(want)
    assert got == want
