"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches(df, data_dir: str, sql: str) -> int:
    """Assert the DataFrame holds the same multiset of rows as the SQL."""
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(duckdb_rows(data_dir, sql))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row {g} != expected {w}"
    return len(got)
