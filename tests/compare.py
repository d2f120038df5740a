"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ("raw_events", "raw_campaigns", "raw_accounts", "raw_ad_spend")


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{source_dir}/{t}.parquet')")
    return con


REL_TOL = 1e-9


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.000001"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    """Sort key: exact values first, floats last, NULLs before values."""
    exact = tuple((x is None, "" if x is None else str(x)) for x in row if not isinstance(x, float))
    floats = tuple(x for x in row if isinstance(x, float))
    return exact, floats


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-12)
    return a == b


def normalize(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when both multisets hold the same rows (floats within REL_TOL)."""
    a, b = normalize(spark_rows), normalize(duck_rows)
    if len(a) == len(b) and all(len(x) == len(y) and all(map(_close, x, y)) for x, y in zip(a, b)):
        return ""
    ca = Counter(_key(r)[0] for r in a)
    cb = Counter(_key(r)[0] for r in b)
    only_a = [r for r in a if (ca - cb)[_key(r)[0]]][:limit]
    only_b = [r for r in b if (cb - ca)[_key(r)[0]]][:limit]
    if not only_a and not only_b:
        pairs = [(x, y) for x, y in zip(a, b) if not all(map(_close, x, y))][:limit]
        return f"float values differ beyond {REL_TOL}: {pairs}"
    return (f"spark rows {len(a)}, reference rows {len(b)}\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}")


def assert_same(df, sql: str, source_dir: str) -> None:
    con = duck_connection(source_dir)
    ref = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert cols == df.columns, f"columns {df.columns} differ from reference {cols}"
    got = df.collect()
    msg = diff(got, ref)
    assert not msg, msg
