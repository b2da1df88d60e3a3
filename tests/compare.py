"""Helpers to compare Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import collections
import datetime as dt
import math
from collections.abc import Iterable

import duckdb

TABLES = ("topic_records", "schema_versions", "user_event_lines", "user_profiles")


def normalize(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex().upper()
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    return v


def multiset(rows: Iterable) -> collections.Counter:
    return collections.Counter(tuple(normalize(x) for x in r) for r in rows)


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_df, tables_dir: str, sql: str) -> str:
    """'' when equal, else a short description of the difference."""
    cols, expected = duck_rows(tables_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: {spark_df.columns} vs {cols}"
    got = multiset(spark_df.collect())
    want = multiset(expected)
    if got == want:
        return ""
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return f"{sum(got.values())} vs {sum(want.values())} rows; extra {extra}; missing {missing}"
