"""Order-sensitive operators against plain Python loops on random rows (ties in time,
a hot key, null keys), with few buckets so keys span several of them."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators import count_windows
from eventide.operators.count_windows import distinct_values, number_rows, sliding_count_windows, tumbling_count_windows, with_previous
from eventide.operators.sessions import assign_sessions


def _rows(seed, n=300):
    rnd = random.Random(seed)
    return [(i, rnd.choice(["hot"] * 5 + ["a", "b", None]), rnd.randint(0, 400) * 10) for i in range(n)]


def _sessions(rows, gap, keyed):
    out = {}
    groups = {}
    for rid, k, t in rows:
        groups.setdefault(k if keyed else 0, []).append((t, rid))
    for items in groups.values():
        start, prev = None, None
        for t, rid in sorted(items):
            if prev is None or t - prev > gap:
                start = t
            out[rid] = start
            prev = t
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("keyed", [True, False])
def test_sessions_match_loop(spark, seed, keyed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "rid long, k string, t long")
    got = assign_sessions(df, "t", "rid", 30, keys=["k"] if keyed else [], out="s")
    assert {r["rid"]: r["s"] for r in got.collect()} == _sessions(rows, 30, keyed)


def test_distinct_values_of_windows_match_loop_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(count_windows, "BLOCK", 2)
    rows = _rows(6)
    numbered = with_previous(number_rows(spark.createDataFrame(rows, "rid long, k string, t long"), "rid"), "k", 10)
    tumbling = tumbling_count_windows(numbered, 10, [], [distinct_values("k", (F.col("window_no") - 1) * 10 + 1).alias("n")])
    sliding = sliding_count_windows(numbered, 10, 3, [], [distinct_values("k", F.col("end_no") - 9).alias("n")])
    assert "distinct" not in sliding._jdf.queryExecution().executedPlan().toString()
    keys = [k for _, k, _ in rows]
    assert {r.window_no: r.n for r in tumbling.collect()} == {n: len({*keys[n * 10 - 10:n * 10]} - {None}) for n in range(1, 31)}
    assert {r.end_no: r.n for r in sliding.collect()} == {e: len({*keys[max(0, e - 10):e]} - {None}) for e in range(3, 301, 3)}


@pytest.mark.parametrize("seed", [4, 5])
def test_count_windows_match_loop(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "rid long, k string, t long")
    numbered = number_rows(df, "rid", keys=["k"])
    tum = {(r["k"], r["window_no"]): (r["lo"], r["hi"], r["s"]) for r in tumbling_count_windows(
        numbered, 10, ["k"], [F.min("rid").alias("lo"), F.max("rid").alias("hi"), F.sum("t").alias("s")]).collect()}
    sl = {(r["k"], r["end_no"]): (r["lo"], r["c"]) for r in sliding_count_windows(
        numbered, 10, 3, ["k"], [F.min("rid").alias("lo"), F.count("*").alias("c")]).collect()}
    per = {}
    for rid, k, t in rows:
        per.setdefault(k, []).append((rid, t))
    want_t, want_s = {}, {}
    for k, items in per.items():
        items.sort()
        for n in range(1, len(items) // 10 + 1):
            w = items[(n - 1) * 10:n * 10]
            want_t[(k, n)] = (w[0][0], w[-1][0], sum(t for _, t in w))
        for end in range(3, len(items) + 1, 3):
            w = items[max(0, end - 10):end]
            want_s[(k, end)] = (w[0][0], len(w))
    assert tum == want_t
    assert sl == want_s
