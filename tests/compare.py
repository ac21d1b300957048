"""Comparing a Spark DataFrame with DuckDB reference rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = (
    "lap_rows",
    "km_split_rows",
    "mile_split_rows",
    "sensor_samples",
    "intake_log",
    "intake_targets",
    "rep_overrides",
    "intake_log_archive",
)


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def rows_of_duckdb(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=_key)


def close(a, b, rel=1e-7):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, duck_rows, limit=5):
    """Human-readable differences between two sorted row lists ('' when equal)."""
    if len(spark_rows) != len(duck_rows):
        return f"row counts differ: spark {len(spark_rows)} vs reference SQL {len(duck_rows)}"
    out = []
    for a, b in zip(spark_rows, duck_rows):
        if not all(close(x, y) for x, y in zip(a, b)):
            out.append(f"spark {a}\n  ref {b}")
            if len(out) >= limit:
                break
    return "\n".join(out)
