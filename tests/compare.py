"""Row-for-row comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["ad_events", "campaigns", "creative_hours", "load_marks", "audit_counts", "published_params"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp(), 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "__int__") and not isinstance(v, (str, dt.date)):
        return int(v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str:
    """Empty when equal; otherwise a short description of the difference."""
    cols, expected = sql_rows(con, sql)
    got = rows_of(spark_df)
    if list(spark_df.columns) != list(cols):
        return f"columns differ: spark={spark_df.columns} sql={cols}"
    if got == expected:
        return ""
    extra = list((got - expected).elements())[:limit]
    missing = list((expected - got).elements())[:limit]
    return (
        f"spark rows {sum(got.values())} vs sql rows {sum(expected.values())}; "
        f"only in spark: {extra}; only in sql: {missing}"
    )
