"""Helpers that compare a Spark result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["ratings", "movies", "users", "requests", "runs", "archive_lines"]


def normalize(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v, digits)) for k, v in value.items()))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "asDict"):
        return normalize(tuple(value), digits)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def spark_rows(df):
    return df.columns, df.collect()


def same_rows(df, sql: str, data_dir: str, digits: int = 9):
    """(ok, message): equal column names and equal multisets of rows."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(sql, data_dir)
    if [n.lower() for n in s_names] != [n.lower() for n in d_names]:
        return False, f"columns differ: {s_names} vs {d_names}"
    a = Counter(normalize(tuple(r), digits) for r in s_rows)
    b = Counter(normalize(tuple(r), digits) for r in d_rows)
    if a == b:
        return True, f"{len(s_rows)} rows equal"
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return False, f"{len(s_rows)} vs {len(d_rows)} rows; spark only {only_s}; sql only {only_d}"
