"""Comparing a Spark result with a DuckDB query over the same Parquet sources."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

SOURCE_TABLES = ("app_users", "app_events", "wallet_txns", "marketing_spend", "fx_rates")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _split(row):
    exact = tuple("<float>" if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(missing: Counter, extra: Counter, rel: float = 1e-9) -> bool:
    """True when the unmatched rows pair up exactly except for doubles within ``rel``."""
    def groups(c: Counter) -> dict:
        out: dict = {}
        for row, n in c.items():
            k, f = _split(row)
            out.setdefault(k, []).extend([f] * n)
        return out

    a, b = groups(missing), groups(extra)
    if a.keys() != b.keys():
        return False
    for k in a:
        xs, ys = sorted(a[k]), sorted(b[k])
        if len(xs) != len(ys):
            return False
        for x, y in zip(xs, ys):
            if not all(math.isclose(p, q, rel_tol=rel, abs_tol=1e-12) for p, q in zip(x, y)):
                return False
    return True


def rows_of_spark(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def assert_same(df: DataFrame, source_dir: str, sql: str) -> None:
    con = duck(source_dir)
    cols, expected = rows_of_sql(con, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    got = rows_of_spark(df)
    missing = expected - got
    extra = got - expected
    if missing and extra and _close(missing, extra):
        return
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
