"""Shared test helpers: data folders, DuckDB expected-result runs and multiset comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["commercial_orders", "emergency_orders", "lookup_sheet", "feed_workbooks"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(data_root(), scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if type(v).__name__ == "Decimal":
        return float(f"{float(v):.{digits}g}")
    return v


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def same_multiset(a_rows, b_rows) -> bool:
    """Equal as multisets, floats compared with a relative tolerance of 1e-7."""
    if normalized(a_rows) == normalized(b_rows):
        return True
    a = sorted(((tuple(_norm(x, 5) for x in r), tuple(_norm(x) for x in r)) for r in a_rows),
               key=lambda p: _sort_key(p[0]))
    b = sorted(((tuple(_norm(x, 5) for x in r), tuple(_norm(x) for x in r)) for r in b_rows),
               key=lambda p: _sort_key(p[0]))
    return len(a) == len(b) and all(_close(x[1], y[1]) for x, y in zip(a, b))


def assert_same_rows(spark_df, sql: str, folder: str, limit_diff: int = 5) -> int:
    """Compare a Spark DataFrame with a DuckDB query as multisets; return the row count."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert list(s_cols) == list(d_cols), f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalized(s_rows), normalized(d_rows)
    if not same_multiset(s_rows, d_rows):
        only_s = list((a - b).items())[:limit_diff]
        only_d = list((b - a).items())[:limit_diff]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} vs duckdb {len(d_rows)}\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}")
    return len(s_rows)
