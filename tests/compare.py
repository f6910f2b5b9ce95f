"""Comparing Spark results with DuckDB results of a SQL statement."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("ledger", "requests", "request_parts", "notification_feed", "send_outcomes", "retry_requests")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, Row):
        return {k: norm(v) for k, v in value.asDict(recursive=False).items()}
    if isinstance(value, dict):
        return {str(k): norm(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [norm(v) for v in value]
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(timespec="microseconds")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return None
        return float(f"{f:.12g}")
    return value


def spark_rows(df: DataFrame, columns: list[str] | None = None) -> list[str]:
    cols = columns or df.columns
    return [json.dumps([norm(r[c]) for c in cols], sort_keys=True, default=str) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[str]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = []
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out.append(json.dumps([norm(rec[c]) for c in columns], sort_keys=True, default=str))
    return out


def assert_same(df: DataFrame, con, sql: str, columns: list[str] | None = None) -> int:
    cols = columns or df.columns
    got = Counter(spark_rows(df, cols))
    want = Counter(duck_rows(con, sql, cols))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra;\n"
        f"missing e.g. {list(missing)[:3]}\nextra e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
