"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "crawl_runs crawled_posts post_pages topic_messages send_attempts feed_lines labelled_posts sentiment_weights"
).split()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        if len(v) and all(isinstance(x, tuple) and len(x) == 2 for x in v) and False:
            return tuple(v)
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    rel = con.sql(sql)
    return [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same(spark_df, con, sql: str, show: int = 5) -> None:
    got = sorted(rows_of_spark(spark_df), key=repr)
    want = sorted(rows_of_duck(con, sql), key=repr)
    if got == want:
        return
    gs, ws = set(map(repr, got)), set(map(repr, want))
    extra = [r for r in got if repr(r) not in ws][:show]
    missing = [r for r in want if repr(r) not in gs][:show]
    raise AssertionError(
        f"{len(got)} rows vs {len(want)} expected\nonly in Spark: {extra}\nonly in DuckDB: {missing}"
    )
