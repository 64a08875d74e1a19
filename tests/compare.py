"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from spendhouse.sources.tables import INPUT_TABLES


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}") if v == v else "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bool, int, str)):
        return v
    return str(v)


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duckdb(con, sql, columns):
    rel = con.sql(sql)
    got = rel.fetchall()
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in got]


def diff(spark_rows, sql_rows, limit=5):
    """Empty string when equal as multisets, else a short description."""
    a, b = sorted(spark_rows, key=_key), sorted(sql_rows, key=_key)
    if len(a) != len(b):
        extra_a = [r for r in a if r not in set(b)][:limit]
        extra_b = [r for r in b if r not in set(a)][:limit]
        return f"row count {len(a)} != {len(b)}; only spark: {extra_a}; only sql: {extra_b}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:limit]}"
    return ""
