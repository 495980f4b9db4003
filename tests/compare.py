"""Helpers to compare a Spark result with rows from DuckDB or Python as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SHOP_TABLES = ["users", "experiment_groups", "user_assignments", "products", "shop_transactions",
               "site_events", "order_feed"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SHOP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(base, name)}.parquet')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}" if math.isfinite(v) else str(v)))
        else:
            out.append((1, str(v)))
    return out


def close(a, b, rel=1e-7, abs_tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def same_rows(got, want, rel=1e-7, abs_tol=1e-7) -> tuple[bool, str]:
    g = sorted((tuple(norm(v) for v in r) for r in got), key=_sort_key)
    w = sorted((tuple(norm(v) for v in r) for r in want), key=_sort_key)
    if len(g) != len(w):
        return False, f"row counts differ: {len(g)} vs {len(w)}"
    for i, (x, y) in enumerate(zip(g, w)):
        if len(x) != len(y) or not all(close(a, b, rel, abs_tol) for a, b in zip(x, y)):
            return False, f"row {i} differs:\n  got  {x}\n  want {y}"
    return True, ""
