"""Comparison helpers for tests: DataFrames as multisets of rows, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = (
    "dex_trades",
    "token_transfers",
    "cex_flows",
    "pool_mints",
    "pool_created",
    "erc20_tokens",
    "bar_pages",
)


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over the landed tables of ``root``, registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, rel=1e-9):
    """Assert two frames hold the same multiset of rows (floats compared with tolerance)."""
    columns = list(columns or expected.columns)
    a = sorted(rows_of(actual, columns), key=_key)
    e = sorted(rows_of(expected, columns), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), f"row differs:\n got {ra}\nwant {re_}"
