"""The ordered running aggregate against a plain Python loop, on random input with
nulls in keys and values, many buckets per key, and a key holding most rows."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.prefix import prefix_scan


def _rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["hot"] * 6 + ["a", "b", None])
        val = rnd.choice([None, rnd.randint(-5, 20)])
        rows.append((key, i * 3 + rnd.randint(0, 2), val))
    return rows


def _expected(rows, op, inclusive):
    out = {}
    state = {}
    for key, order, val in sorted(rows, key=lambda r: r[1]):
        seen = state.setdefault(key, [])
        window = seen + [(order, val)] if inclusive else list(seen)
        vals = [v for _, v in window if v is not None]
        if op == "count":
            res = len(vals)
        elif op == "sum":
            res = sum(vals) if vals else None
        elif op == "max":
            res = max(vals) if vals else None
        elif op == "min":
            res = min(vals) if vals else None
        elif op == "last":
            res = vals[-1] if vals else None
        else:
            res = vals[0] if vals else None
        out[order] = res
        seen.append((order, val))
    return out


@pytest.mark.parametrize("op", ["count", "sum", "max", "min", "last", "first"])
@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("keyed", [True, False])
def test_prefix_scan_matches_loop(spark, op, inclusive, keyed):
    rows = _rows(hash((op, inclusive, keyed)) % 1000)
    if not keyed:
        rows = [(None, o, v) for _, o, v in rows]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = prefix_scan(df, ["o"], {"r": (op, F.col("v"))}, keys=["k"] if keyed else [], inclusive=inclusive,
                      buckets=7)
    actual = {r["o"]: r["r"] for r in got.collect()}
    assert actual == _expected(rows, op, inclusive)
    assert got.count() == len(rows)


def test_prefix_scan_outliers_stay_bounded(spark):
    # order values far outside the bulk share the first and last bucket
    rows = [("k", i, 1) for i in range(200)] + [("k", -10**12, 1), ("k", 10**12, 1)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = prefix_scan(df, ["o"], {"r": ("count", F.col("v"))}, keys=["k"], buckets=5)
    counts = sorted(r["r"] for r in got.collect())
    assert counts == list(range(1, 203))


def test_hot_key_spreads_over_buckets(spark):
    # a key holding a third of all rows, plus many small keys
    from eventide.operators.prefix import bucket_bounds, with_bucket

    n = 30000
    df = spark.range(n).select(F.col("id").alias("o"),
                               F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 997).cast("string"))
                               .alias("k"))
    groups = with_bucket(df, "o", bucket_bounds(df, "o", 32), "b").groupBy("k", "b").count()
    hot = [r["count"] for r in groups.where("k = 'hot'").collect()]
    assert len(hot) >= 30 and max(hot) <= 2 * (n // 3) // 32
    counted = prefix_scan(df, ["o"], {"c": ("count", F.lit(1))}, keys=["k"], buckets=32)
    assert counted.where("k = 'hot'").agg(F.max("c")).first()[0] == n // 3


def test_wrong_clocks_do_not_stretch_buckets(spark):
    from eventide.operators.prefix import bucket_bounds, with_bucket

    n, years = 100_000, 2 * 365 * 86_400_000
    ts = F.col("id") * 1000 - F.when(F.col("id") % 2000 == 0, years).otherwise(0)
    df = spark.range(n).select(ts.alias("ts"))
    sizes = with_bucket(df, "ts", bucket_bounds(df, "ts", 8000), "b").groupBy("b").count()
    assert sizes.agg(F.max("count")).first()[0] <= 3 * n / 8000
