"""Run a statement in DuckDB over the raw Parquet tables and compare rows with Spark."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

RAW_TABLES = ("sectors", "taxpayers", "declarations", "payments")


def norm(v):
    """Comparable form of a value: doubles to 6 places, money to cents, UTC times."""
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def run(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, source_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = run(source_dir, sql)
    assert df.columns == cols
    got = rows_of(df)
    expected = [tuple(norm(x) for x in r) for r in expected]
    if not ordered:
        got, expected = sorted(got, key=repr), sorted(expected, key=repr)
    assert len(got) == len(expected)
    assert got == expected
