"""Steps to a purchase, grades of paying users and percentiles, on rows that the tests build."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from eventide.functions.udfs import largest, run_accumulator
from eventide.plans.journeys import action_time_percentiles, fifths, steps_reached
from helpers import sf_dir


def test_steps_count_in_order_wherever_a_session_is_cut(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(6), rng.randrange(40), i, rng.randrange(1, 5), f"i{i}") for i in range(160)]
    df = spark.createDataFrame(rows, "s int, ts_ms long, record_id long, step int, info string")
    want = {}
    for s in range(6):
        at, first = 0, None
        for _, ts, rid, step, info in sorted(r for r in rows if r[0] == s):
            first = first or ((ts, rid, info) if step == 1 else None)
            at += step == at + 1
        want[s] = (at, first)
    for bounds in ([], [20.0], [5.0, 6.0, 7.0, 20.0, 39.0]):
        got = {r.s: (r.reached, tuple(r.first) if r.first else None) for r in steps_reached(df, 4, ["s"], bounds).collect()}
        assert got == want


def test_equal_values_get_equal_grades(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, 9]), rng.randrange(1000)) for i in range(173)]
    df = spark.createDataFrame(rows, "id int, a long, b long")
    grades = fifths(df, ["a", "b"])
    for r in df.select("*", grades["a"].alias("ga"), grades["b"].alias("gb")).collect():
        assert r.ga == 1 + 5 * sum(x[1] < r.a for x in rows) // len(rows)
        assert r.gb == 1 + 5 * sum(x[2] < r.b for x in rows) // len(rows)
    none = df.where("id < 0")
    assert none.select(fifths(none, ["a"])["a"]).collect() == []


def test_percentiles_are_values_of_about_the_right_rank(spark):
    for data in ("odd", "sf0.01"):
        groups = defaultdict(list)
        rows = spark.read.parquet(f"{sf_dir(data)}/app_events.parquet").where(F.col("act_time_ms").isNotNull())
        for r in rows.select("record_id", "event_id", "app_version", "act_time_ms").distinct().collect():
            groups[r.event_id, r.app_version].append(r.act_time_ms)
        found = action_time_percentiles(spark, sf_dir(data)).collect()
        assert len(found) == 4 * len(groups)
        for r in found:
            times = groups[r.event_id, r.app_version]
            assert r.actions == len(times) and r.time_ms in times
            assert sum(t <= r.time_ms for t in times) * 100 >= (r.percentile - 1) * len(times)
            assert sum(t < r.time_ms for t in times) * 100 <= (r.percentile + 1) * len(times)


def test_largest_values_of_a_key_without_any(spark):
    rows = spark.createDataFrame([("a", 3), ("a", None), ("a", 3), ("a", 1), ("b", None), (None, 2)], "k string, v long")
    found = run_accumulator(rows, ["k"], largest(2, "v"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([("a", 1, 3), ("a", 2, 3), (None, 1, 2)], key=str)
