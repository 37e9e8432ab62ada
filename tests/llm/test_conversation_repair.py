"""Repairs of random, made-up conversations against a search that keeps every whole sequence of edits."""

import hashlib
import random

from eventide.llm.conversation_repair import Repair, repair_reports, repaired_turns

TURNS = "conv_id long, turn long, role string, text string"
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """(cost, edits, lines) for turns (role, text, fault), with whole edit sequences held for every state."""
    def with_inserts(best):
        for _ in range(3):
            for state, (cost, edits, lines) in list(best.items()):
                for initial, name in NAMES.items():
                    to = FOLLOWS.get((state, initial))
                    new = (cost + 2, edits + "I", [*lines, f"{name}:"])
                    if to and (to not in best or new[:2] < best[to][:2]):
                        best[to] = new
        return best

    best = with_inserts({"": (0, "", [])})
    for role, text, fault in turns:
        ways = []
        for state, (cost, edits, lines) in best.items():
            ways.append((state, (cost + 3, edits + "D", lines)))
            if fault in ("blank", "duplicate"):
                continue
            more = fault == "truncated"
            if to := FOLLOWS.get((state, role[:1])):
                ways.append((to, (cost + more, edits + "K", [*lines, f"{role}:{text}"])))
            ways += [(FOLLOWS[state, i], (cost + more + 2, edits + "R", [*lines, f"{n}:{text}"])) for i, n in NAMES.items()
                     if (state, i) in FOLLOWS]
        best = {}
        for state, way in ways:
            if state not in best or way[:2] < best[state][:2]:
                best[state] = way
        best = with_inserts(best)
    return min(way for state, way in best.items() if state in ("", "a"))


def report(rows):
    """What the operator says about one conversation's (turn, role, text) rows, worked out directly."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, turns = set(), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        end = text.strip(" \t\n\r\v\f")[-1:]
        turns.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"))
        seen.add((role, text))
    numbers = {r[0] for r in rows if r[0] is not None}
    faults = [f for _, _, f in turns]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, edits, lines = cheapest(turns)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed, conversations=300):
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "one. ", "cut off", "two\n", "", " \t", None, *[f"Line {i}." for i in range(20)]]
    return [(c, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts))
            for c in range(conversations) for _ in range(rng.randrange(1, 14))]


def test_reports_equal_a_search_over_whole_edit_sequences(spark):
    rows = made_up(1)
    rows += [(None, 1, "user", "No id."), (None, 2, "assistant", "None.")]
    rows += [(1000, i, ["user", "assistant"][i % 2], f"Long {i}.") for i in range(3_000)]  # one long, sound conversation
    rows += [(1001, i, "user", "Same.") for i in range(3_000)]
    rows += [(1002, i, None, f"Role unknown {i}.") for i in range(501)]
    by_id = {}
    for conv, *rest in rows:
        by_id.setdefault(conv, []).append(rest)
    frame = spark.createDataFrame([(*r, 1) for r in rows], f"{TURNS}, digest int").repartition(5)  # a column that is not used
    got = {r[0]: tuple(r)[1:] for r in repair_reports(frame).collect()}
    assert got == {conv: report(of) for conv, of in by_id.items()}


def test_repaired_turns_alternate_and_hash_to_the_report(spark):
    frame = spark.createDataFrame(made_up(2, 100), TURNS)
    lines = {}
    for r in sorted(repaired_turns(frame).collect(), key=lambda r: (r.conv_id, r.turn)):
        lines.setdefault(r.conv_id, []).append(r)
    for r in repair_reports(frame).collect():
        turns = lines.get(r.conv_id, [])
        assert [t.turn for t in turns] == list(range(len(turns)))
        assert "".join(t.edit for t in turns) == r.audit.replace("D", "")
        assert hashlib.sha256("\n".join(f"{t.role}:{t.text}" for t in turns).encode()).hexdigest() == r.repaired_sha256
        body = turns[1:] if turns and turns[0].role == "system" else turns
        assert [t.role[0] for t in body] == ["u", "a"] * (len(body) // 2)


def test_certain_edits_are_given_out_early():
    repair, given = Repair(), 0
    for i in range(1_000):
        given += len(list(repair.take(["user", "assistant"][i % 2], "Text.", False)))
        assert i + 1 - given <= 3
        repair.delete()
        given -= 1  # a deleted turn comes out with the next one


def test_empty_table(spark):
    assert repair_reports(spark.createDataFrame([], TURNS)).count() == 0
    assert repaired_turns(spark.createDataFrame([], TURNS)).count() == 0
