"""DuckDB side of the reference-SQL comparisons."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

FEED_TABLES = ["claim_records", "contract_records", "feed_lines", "lookup_replies"]


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the four feed tables of ``folder`` as views (files or folders of Parquet)."""
    import os

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        source = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def explain_difference(a: Counter, b: Counter, limit: int = 3) -> str:
    only_a, only_b = a - b, b - a
    return f"spark-only {sum(only_a.values())}: {list(only_a)[:limit]}; sql-only {sum(only_b.values())}: {list(only_b)[:limit]}"
