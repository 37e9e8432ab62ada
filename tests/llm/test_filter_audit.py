"""The filter audit against filters applied one after the other, in every order."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from eventide.llm import filter_audit

DOCS = "doc_id long, text string, lang string, good boolean, n int"


def one_by_one(rows, filters):
    """(part, order, step) -> the audit's numbers, for rows (part, fails, good), by applying the filters in turn."""
    out, totals = {}, {}
    for part in {r[0] for r in rows}:
        every = [r for r in rows if r[0] == part]
        for order in permutations(filters):
            alive = every
            for k, f in enumerate(order):
                gone, alive = [r for r in alive if r[1][f]], [r for r in alive if not r[1][f]]
                failing = [r for r in every if r[1][f]]
                totals[part, f] = totals.get((part, f), 0) + len(gone)
                out[part, "".join(order), k + 1] = (len(alive), len(gone), len(failing) - len(gone),
                                                    sum(sum(r[1].values()) == 1 for r in failing), sum(bool(r[2]) for r in gone))
    return {key: (*v, totals[key[0], key[1][key[2] - 1]]) for key, v in out.items()}


def test_all_orders_equal_filters_applied_in_turn(spark):
    rng = random.Random(4)
    words = ["plain", "other", "LOUD", "a#b", "é", "more"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(12))) for _ in range(60)] + ["", " \t", None, "x " * 5_000]
    rows = [(rng.choice([None, *range(150)]), rng.choice(texts), rng.choice(["en", "de", None]), rng.choice([True, False, None]), 0)
            for _ in range(400)]
    rows += [(1_000 + i, "the same text in many rows", "en", True, 0) for i in range(300)]
    judged = filter_audit.judged_texts(spark.createDataFrame(rows, DOCS), min_words=4)
    got = filter_audit.audit(filter_audit.failed_filters(judged, "lang", {"good": F.col("good")}), "ABCDE", count="n", marks=["good"])

    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    judged = []
    for i, text, lang, good, _ in rows:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        judged.append((lang, {"A": len(found) < 4, "B": 100 * len(set(found)) < 80 * len(found),
                              "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                              "E": i is not None and first[text] < i}, good))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == one_by_one(judged, "ABCDE")


def test_rows_without_counts_and_an_empty_table(spark):
    rows = spark.createDataFrame([("x", True, None), ("x", False, True), ("x", True, True)], "part string, P boolean, Q boolean")
    got = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.shapley) for r in filter_audit.audit(rows, "PQ").collect()}
    assert got == {("PQ", 1): (1, 2, 0, 1, 3), ("PQ", 2): (0, 1, 1, 1, 3), ("QP", 1): (1, 2, 0, 1, 3), ("QP", 2): (0, 1, 1, 1, 3)}
    assert filter_audit.audit(rows.where("part is null"), "PQ").count() == 0
