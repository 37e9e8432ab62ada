"""Version histories, top-N change logs, id sets and nightly totals on small rows made up for these tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from eventide.operators.changelog import version_history
from eventide.operators.id_sets import distinct_by_subsets
from eventide.operators.top_changes import top_n_changes
from eventide.plans.rollups import TOTALS_SCHEMA, publish_page_views
from eventide.sinks.files import read_if_written


def test_versions_end_at_a_removal_and_begin_anew_at_a_return(spark):
    changes = [(1, 7, "c", "a"), (2, 7, "u", "a"), (3, 7, "u", None), (4, 7, "d", None), (5, 7, "d", "x"), (6, 7, "c", None),
               (7, 8, "d", "never there"), (8, 7, "u", "b")]
    rows = spark.createDataFrame([(*c, c[0] * 10) for c in changes], "seq long, id long, op string, name string, ts long")
    for bounds in ([], [2.0, 3.0, 6.0]):
        found = version_history(rows, "id", "seq", "ts", ["name"], F.col("op") == "d", bounds)
        assert sorted(map(tuple, found.collect()), key=lambda r: r[2]) == [
            (7, "a", 1, 3, 10, 30), (7, None, 3, 4, 30, 40), (7, None, 6, 8, 60, 80), (7, "b", 8, None, 80, None)]


def test_rank_changes_replay_to_the_top_after_every_change(spark):
    rng = random.Random(2)
    live, moves = {}, []
    for seq in range(400):
        group, item = rng.choice(["g", "g", "g", "h", None]), rng.choice([None, *"abcdefgh"])
        if live.get((group, item)) and rng.random() < 0.5:
            moves.append((seq, group, item, live[group, item].pop(), -1))
        else:
            amount = rng.choice([None, -1.5, 0.1, 0.2, 0.3, 5.0])
            live.setdefault((group, item), []).append(amount)
            moves.append((seq, group, item, amount, 1))
    rows = spark.createDataFrame(moves, "seq long, grp string, item string, amount double, sign int")
    got = top_n_changes(rows, "grp", "item", "amount", "seq", [float(b) for b in range(20, 400, 37)], n=3).collect()
    by_seq, table, sums = {}, {}, {}
    for r in got:
        by_seq.setdefault(r.seq, []).append(r)
    for seq, group, item, amount, sign in moves:
        sums.setdefault((group, item), []).append(amount) if sign > 0 else sums[group, item].remove(amount)
        for r in by_seq.get(seq, []):
            assert table.get((r.grp, r.rn)) != (r.item, r.amount)  # no change without a difference
            if r.op == "delete":
                del table[r.grp, r.rn]
            else:
                table[r.grp, r.rn] = (r.item, r.amount)
        want = {}
        for g in ("g", "h", None):
            totals = [(i, round(sum(a for a in amounts if a is not None), 6) if any(a is not None for a in amounts) else None)
                      for (of, i), amounts in sums.items() if of == g and amounts]
            totals.sort(key=lambda t: (t[1] is None, -(t[1] or 0), t[0] is not None, t[0] or ""))
            want |= {(g, rn): t for rn, t in enumerate(totals[:3], 1)}
        assert table == want


def test_distinct_ids_are_exact_for_all_64_bits(spark):
    ids = [0, 1, 63, 64, -1, -64, -65, 2**63 - 1, -2**63, 2**62, 2**62 + 64, 1, 1, None]
    rows = [(a, b, i) for i in ids for a, b in (("x", None), ("x", "p"), ("y", "p") if i != 1 else ("x", "q"))]
    got = {tuple(r)[:4]: tuple(r)[4:] for r in distinct_by_subsets(spark.createDataFrame(rows, "a string, b string, id long"), ["a", "b"], "id", "n", "ids").collect()}
    want = {}
    for a, b, i in rows:
        for all_a in (False, True):
            for all_b in (False, True):
                want.setdefault((None if all_a else a, None if all_b else b, all_a, all_b), []).append(i)
    assert got == {k: (len(v), len({i for i in v if i is not None})) for k, v in want.items()}


def test_loading_a_night_again_changes_nothing(spark, scratch):
    day = [dt.date(2026, 3, d) for d in (1, 2, 3)]
    views = [(day[0], day[0], "a")] * 3 + [(day[1], day[0], "a"), (day[1], day[1], "b"), (day[2], day[0], "a"), (day[2], day[2], "a")]
    frame = spark.createDataFrame([(*v, i) for i, v in enumerate(views)], "load_day date, view_day date, page_id string, record_id long")

    def loaded(*nights):
        target = f"{scratch}/{len(nights)}-{nights[0]}"
        for night in nights:
            publish_page_views(frame.where(F.col("load_day") <= night), target)
        rows = read_if_written(spark, target, TOTALS_SCHEMA).select("load_day", "view_day", "page_id", "prev_views", "views")
        return sorted(map(tuple, rows.collect()))

    at_once = loaded(day[2])
    assert (day[1], day[0], "a", 3, 4) in at_once and (day[2], day[0], "a", 4, 5) in at_once and len(at_once) == 5
    assert loaded(day[0], day[0], day[1], day[1], day[2], day[2]) == at_once
