"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = ["network", "weights", "runoff", "final_states", "hourly", "routed", "daily", "monthly",
               "basin_pairs", "basins"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    def one(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.4e}")
        return (1, str(v))
    return tuple(one(v) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b, rel=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def diff(spark_rows, sql_rows) -> str | None:
    """None when the two row sets agree (floats to a relative 1e-6), else a short description."""
    a, b = normalise(spark_rows), normalise(sql_rows)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}; first spark {a[:2]} sql {b[:2]}"
    for x, y in zip(a, b):
        if not close(x, y):
            return f"first difference: spark {x} vs sql {y}"
    return None
