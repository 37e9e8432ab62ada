"""Worked examples of the operators on small rows built here."""

from pyspark.sql import functions as F

from eventide.functions.udfs import MEAN, java_split, run_accumulator
from eventide.operators.changelog import count_change_rows, snapshot
from eventide.operators.count_windows import number_rows, sliding_count_windows, tumbling_count_windows
from eventide.operators.joins import asof_latest, interval_join
from eventide.operators.lateness import classify_lateness, with_arrival_max
from eventide.operators.ranking import top_n
from eventide.operators.sessions import assign_sessions
from eventide.operators.windows import cumulate_sum, hop, tumble
from eventide.sources.lines import words

TIMED = [(10000, 10), (11000, 20), (12000, 40), (20000, 10), (21000, 50), (22000, 10), (28000, 60), (30000, 10)]


def test_word_count(spark):
    lines = spark.createDataFrame([("a a a a b b b c",), ("d e d d f",), ("c d",), ("c c c",), ("d d d",)], "line string")
    got = lines.select(F.explode(words(F.col("line"))).alias("w")).groupBy("w").count()
    assert {r["w"]: r["count"] for r in got.collect()} == {"a": 4, "b": 3, "c": 5, "d": 7, "e": 1, "f": 1}


def test_words_split_on_ascii_space_only(spark):
    df = spark.createDataFrame([(" a\tb  c　d \x0b e\r\n",), ("",), ("   ",)], "line string")
    got = [r["w"] for r in df.select(F.explode(words(F.col("line"))).alias("w")).collect()]
    assert got == ["a", "b", "c　d", "e"]


def test_sliding_window_stats(spark):
    df = spark.createDataFrame([(1, t, d) for t, d in TIMED], "guid long, ts long, d long")
    got = (hop(df, "ts", 30000, 10000).groupBy("window_start_ms")
           .agg(F.count("*").alias("n"), F.sum("d").alias("s"), F.max("d").alias("m")).collect())
    res = {r["window_start_ms"]: (r["n"], r["s"], r["m"]) for r in got}
    assert res == {-10000: (3, 70, 40), 0: (7, 200, 60), 10000: (8, 210, 60), 20000: (5, 140, 60),
                   30000: (1, 10, 10)}


def test_tumble_and_cumulate(spark):
    df = spark.createDataFrame([(0, 1.0), (119999, 2.0), (120000, None), (400000, 4.0)], "t long, p double")
    tumbled = {r["window_start_ms"]: r["c"] for r in
               tumble(df, "t", 120000).groupBy("window_start_ms").agg(F.count("*").alias("c")).collect()}
    assert tumbled == {0: 2, 120000: 1, 360000: 1}
    cum = cumulate_sum(df, "t", "p", 120000, 86400000, out="amt").orderBy("window_end").collect()
    assert len(cum) == 720
    assert [r["amt"] for r in cum[:5]] == [3.0, 3.0, 3.0, 7.0, 7.0]


def test_window_joins(spark):
    left = spark.createDataFrame([("1", "a", 1000), ("2", "b", 2000), ("3", "c", 2500), ("4", "d", 3000),
                                  ("5", "e", 12000)], "f0 string, f1 string, f2 long")
    right = spark.createDataFrame([("1", "bj", 1000), ("2", "sh", 2000), ("4", "xa", 2600), ("5", "yn", 12000)],
                                  "f0 string, f1 string, f2 long")
    lw = tumble(left, "f2", 10000, "ws", "we").select("f0", "ws")
    rw = tumble(right, "f2", 10000, "ws", "we").select("f0", "ws")
    inner = sorted(r["f0"] for r in lw.join(rw, ["f0", "ws"]).collect())
    anti = sorted(r["f0"] for r in lw.join(rw, ["f0", "ws"], "left_anti").collect())
    full = lw.join(rw, ["f0", "ws"], "full").count()
    assert inner == ["1", "2", "4", "5"] and anti == ["3"] and full == 5
    l2 = left.select("f0", F.col("f2").alias("lt"))
    r2 = right.select("f0", F.col("f2").alias("rt"))
    got = sorted(r["f0"] for r in interval_join(l2, r2, ["f0"], "lt", "rt", -2000, 0).select(l2["f0"]).collect())
    assert got == ["1", "2", "5"]


def test_interval_join_matches_brute_force(spark):
    import random
    rnd = random.Random(3)
    left = [(rnd.randint(0, 3), rnd.randint(0, 20000)) for _ in range(200)]
    right = [(rnd.randint(0, 3), rnd.randint(0, 20000)) for _ in range(200)]
    l = spark.createDataFrame(list(enumerate(left)), "i long, p struct<k:long, lt:long>").select("i", "p.*")
    r = spark.createDataFrame(list(enumerate(right)), "j long, p struct<k:long, rt:long>").select("j", "p.*")
    got = sorted((x["i"], x["j"]) for x in interval_join(l, r, ["k"], "lt", "rt", -2000, 500).select("i", "j").collect())
    want = sorted((i, j) for i, (k1, a) in enumerate(left) for j, (k2, b) in enumerate(right)
                  if k1 == k2 and b - 2000 <= a <= b + 500)
    assert got == want


def test_mean_accumulator(spark):
    df = spark.createDataFrame([("male", 80.0), ("male", 100.0), ("female", 90.0), (None, None)],
                               "gender string, value double").repartition(3)
    got = {r["gender"]: (r["users"], r["avg_age"]) for r in run_accumulator(df, ["gender"], MEAN).collect()}
    assert got == {"male": (2, 90.0), "female": (1, 90.0), None: (1, None)}


def test_top_two_per_group(spark):
    df = spark.createDataFrame([(1, "male", 67.0), (2, "male", 88.0), (3, "male", 98.0), (4, "female", 99.0),
                                (5, "female", 84.0), (6, "female", 89.0)], "id int, gender string, score double")
    got = sorted((r["gender"], r["rn"], r["score"]) for r in
                 top_n(df, ["gender"], [F.col("score").desc(), F.col("id")], 2).collect())
    assert got == [("female", 1, 99.0), ("female", 2, 89.0), ("male", 1, 98.0), ("male", 2, 88.0)]


def test_split_keeps_leading_drops_trailing(spark):
    df = spark.createDataFrame([("13888,137,1354455",), (",a,,b,,",), (",,,",), ("",), (None,)], "s string")
    got = [r["p"] for r in df.select(java_split(F.col("s")).alias("p")).collect()]
    assert got == [["13888", "137", "1354455"], ["", "a", "", "b"], [], [""], None]


def test_watermark_and_lateness(spark):
    df = spark.createDataFrame([(1, 10000), (2, 20000), (3, 15000), (4, 22000), (5, 16000)], "rid long, ts long")
    rows = with_arrival_max(df, "ts", "rid", out="m")
    rows = classify_lateness(tumble(rows, "ts", 10000, "ws", "we"), "we", "m", lateness_ms=2000)
    got = {r["rid"]: r["lateness"] for r in rows.collect()}
    assert got == {1: "on_time", 2: "on_time", 3: "late", 4: "on_time", 5: "too_late"}


def test_sessions_split_only_beyond_gap(spark):
    df = spark.createDataFrame([(1, 0), (2, 30000), (3, 60001), (4, 60002)], "rid long, ts long")
    got = {r["rid"]: r["s"] for r in assign_sessions(df, "ts", "rid", 30000, out="s").collect()}
    assert got == {1: 0, 2: 0, 3: 60001, 4: 60001}


def test_count_windows(spark):
    df = spark.createDataFrame([("k", i, i) for i in range(1, 24)], "k string, o long, v long")
    n = number_rows(df, "o", keys=["k"])
    tum = tumbling_count_windows(n, 10, ["k"], [F.sum("v").alias("s")]).collect()
    assert sorted(r["s"] for r in tum) == [55, 155]
    sl = {r["end_no"]: (r["c"], r["lo"]) for r in
          sliding_count_windows(n, 10, 2, ["k"], [F.count("*").alias("c"), F.min("v").alias("lo")]).collect()}
    assert sl[2] == (2, 1) and sl[10] == (10, 1) and sl[22] == (10, 13) and max(sl) == 22


def test_asof_versions_first_and_null_rate(spark):
    facts = spark.createDataFrame([(1, "EUR", 100), (2, "EUR", 200), (3, "EUR", 300), (4, "USD", 300),
                                   (5, None, 300)], "id long, cur string, t long")
    versions = spark.createDataFrame([("EUR", 1.0, 100), ("EUR", None, 200), ("EUR", 2.0, 200), ("EUR", None, 250)],
                                     "cur string, rate double, t long")
    got = {r["id"]: (r["v"]["t"] if r["v"] else None, r["v"]["rate"] if r["v"] else None)
           for r in asof_latest(facts, versions, ["cur"], "t", ["rate"], fact_id="id", tie=["rate"],
                                out="v").collect()}
    assert got == {1: (100, 1.0), 2: (200, 2.0), 3: (250, None), 4: (None, None), 5: (None, None)}


def test_changelog_snapshot_and_change_rows(spark):
    changes = spark.createDataFrame([(1, 1, "c", "m"), (2, 2, "c", "f"), (3, 1, "u", "f"), (4, 2, "d", None),
                                     (5, 2, "c", "f")], "seq long, id long, op string, g string")
    snap = {r["id"]: r["g"] for r in snapshot(changes, ["id"], "seq", F.col("op") == "d").collect()}
    assert snap == {1: "f", 2: "f"}
    deltas = spark.createDataFrame([(1, "m", 1), (2, "f", 1), (3, "m", -1), (3, "f", 1), (4, "f", -1)],
                                   "seq long, g string, delta long")
    got = sorted((r["seq"], r["g"], r["kind"], r["cnt"]) for r in count_change_rows(deltas, "g", "seq").collect())
    assert got == [(1, "m", "+I", 1), (2, "f", "+I", 1), (3, "f", "+U", 2), (3, "f", "-U", 1), (3, "m", "-D", 1),
                   (4, "f", "+U", 1), (4, "f", "-U", 2)]
