"""Comparing a Spark job with its reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ["trade_log", "batch_offsets", "snapshot_log", "head_changes", "file_entries", "storage_listing"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> Counter:
    rel = con.sql(sql)
    out = Counter()
    for r in rel.fetchall():
        out[tuple(_norm(x) for x in r)] += 1
    return out


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        return all(_close(a, b) for a, b in zip(x, y))
    return x == y


def same_rows(a: Counter, b: Counter) -> bool:
    """Multiset equality, with floats compared to a relative 1e-9."""
    if a == b:
        return True
    left = list((a - b).elements())
    right = list((b - a).elements())
    if len(left) != len(right):
        return False
    for row in left:
        for i, other in enumerate(right):
            if _close(row, other):
                del right[i]
                break
        else:
            return False
    return True
