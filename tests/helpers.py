"""Result comparison for tests: Spark DataFrames against DuckDB statements or rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["app_events", "user_profiles", "score_changes", "broker_records", "bids", "fx_orders",
          "rate_versions", "text_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v) and False:
            return tuple(v)
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    out = []
    for r in rel.fetchall():
        vals = []
        for i in idx:
            v = r[i]
            if isinstance(v, dict) and set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
                v = dict(zip(v["key"], v["value"]))
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def assert_same_rows(actual, expected, limit=5):
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    if a == e:
        return
    sa, se = set(a), set(e)
    extra = [r for r in a if r not in se][:limit]
    missing = [r for r in e if r not in sa][:limit]
    raise AssertionError(
        f"rows differ: {len(a)} actual vs {len(e)} expected\n extra: {extra}\n missing: {missing}")


def compare_with_sql(df, con, sql):
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(con, sql, cols))
