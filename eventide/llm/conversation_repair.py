"""Repair of conversations: the cheapest edits that make turns alternate between user and assistant.

A sound conversation is an optional system turn, then user and assistant in turn. Each given turn is kept,
gets another role or is deleted, and missing turns are inserted. A Viterbi search reads the turns in order and keeps, for
each role that the repaired text may end with so far, one survivor: the cheapest edits that lead there.

Survivors are leaves of a tree of edits whose steps count what goes on from them. As soon as all survivors share an ancestor, the
edits up to it are certain and are given out, so only the open end of a conversation is held. Equal costs are
decided by the whole sequences of edits, alphabetically. Every survivor has edited the same turns, so none of these sequences
begins with another one; the order of the survivors' open ends can thus be carried from turn to turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETITLE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
EMPTY, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with
FOLLOWS = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}


def inserted(state: int) -> Iterator[tuple[int, tuple[str, ...]]]:
    """The states that inserted turns lead to, with the roles of these turns."""
    yield state, ()
    roles: tuple[str, ...] = ()
    while len(roles) < 2:
        state = ASSISTANT if state == USER else USER
        roles = (*roles, NAMES[state])
        yield state, roles


@cache
def options(state: int, initial: str) -> list[tuple[int, str, int, tuple[str, ...]]]:
    """Ways to go on from ``state`` with a turn: (cost, edits, next state, roles of the new turns, None for a kept role)."""
    ways = [(DELETE, "D", state, ())]
    for at, roles in inserted(state):
        cost, edits = INSERT * len(roles), "I" * len(roles)
        if (at, initial) in FOLLOWS:
            ways.append((cost, edits + "K", FOLLOWS[at, initial], (*roles, None)))
        ways += [(cost + RETITLE, edits + "R", s, (*roles, NAMES[s])) for s in NAMES if FOLLOWS.get((at, NAMES[s][0])) == s]
    return ways


class Step:
    """Edits of one turn, in the tree of survivors; ``uses`` counts the steps and survivors that go on from it."""

    __slots__ = ("before", "uses", "deleted", "edits", "roles", "turn")

    def __init__(self, before: Step | None, deleted: int = 0, edits: str = "", roles: tuple = (), turn: tuple = ("", "")):
        self.before, self.uses = before, 0
        self.deleted, self.edits, self.roles, self.turn = deleted, edits, roles, turn
        if before is not None:
            before.uses += 1

    def given_out(self) -> Iterator[tuple[str, str | None, str | None]]:
        for _ in range(self.deleted):
            yield "D", None, None
        for edit, role in zip(self.edits, self.roles or (None,), strict=True):
            yield (edit, None, None) if edit == "D" else (edit, role or self.turn[0], "" if edit == "I" else self.turn[1])


class Repair:
    """Edits of one conversation, given out as (edit, role, text) once no later turn can change them."""

    def __init__(self):
        self.root = Step(None)
        self.root.uses = 1
        self.alive = {EMPTY: (0, 0, self.root)}  # state -> cost, place in the order of open ends, last step
        self.deleted = 0  # turns since the last step that had to go

    def delete(self) -> None:
        """Takes a turn that has to go. All survivors delete it, and inserted turns come later, as D is before I."""
        self.deleted += 1

    def take(self, role: str, text: str, unfinished: bool) -> Iterator[tuple[str, str | None, str | None]]:
        best: dict[int, tuple] = {}
        for state, (cost, place, last) in self.alive.items():
            for more, edits, after, roles in options(state, role[:1]):
                key = (cost + more + UNFINISHED * (unfinished and edits != "D"), place, edits)
                if after not in best or key < best[after][0]:
                    best[after] = (key, last, roles)
        self.drop_hopeless(best)
        order = sorted(best, key=lambda s: best[s][0][1:])
        old, self.alive = self.alive, {}
        for place, state in enumerate(order):
            (cost, _, edits), last, roles = best[state]
            step = Step(last, self.deleted, edits, roles, (role, text))
            step.uses = 1
            self.alive[state] = (cost, place, step)
        self.deleted = 0
        for _, _, step in old.values():
            self.release(step)
        if self.root.uses == 1:
            yield from self.certain(self.alive[order[0]][2])

    @staticmethod
    def drop_hopeless(best: dict[int, tuple]) -> None:
        """Drops states from which the end costs more than by another one, whatever turns follow."""
        cost = {s: b[0][0] for s, b in best.items()}
        far = float("inf")
        user, assistant = cost.get(USER, far), cost.get(ASSISTANT, far)
        after_answer = min(assistant, user + INSERT)
        # after an answer, all goes on as at the start, but for a system turn, which has to go
        limits = {EMPTY: after_answer + DELETE, SYSTEM: after_answer, USER: assistant + INSERT, ASSISTANT: user + INSERT}
        for state in list(best):
            if cost[state] > limits[state]:
                del best[state]

    @staticmethod
    def release(step: Step | None) -> None:
        """One survivor no longer ends in ``step``; steps that lead nowhere are freed."""
        while step is not None:
            step.uses -= 1
            if step.uses:
                return
            step = step.before

    def certain(self, last: Step) -> Iterator[tuple[str, str | None, str | None]]:
        """The edits up to the last step that all survivors share."""
        path = []
        while last is not self.root:
            path.append(last)
            last = last.before
        while path and self.root.uses == 1:
            self.root = path.pop()
            self.root.before = None
            yield from self.root.given_out()

    def finish(self) -> tuple[int, list[tuple[str, str | None, str | None]]]:
        """The cost of all edits, and those not yet given out."""
        ends = {EMPTY: (), SYSTEM: ("user", "assistant"), USER: ("assistant",), ASSISTANT: ()}
        cost, _, state = min((cost + INSERT * len(ends[s]), place, s) for s, (cost, place, _) in self.alive.items())
        step, path = self.alive[state][2], []
        while step is not self.root:
            path.append(step)
            step = step.before
        rest = [e for s in reversed(path) for e in s.given_out()]
        return cost, rest + [("D", None, None)] * self.deleted + [("I", role, "") for role in ends[state]]


class Report:
    """Counts of one conversation's faults, fed with its turns in order."""

    def __init__(self):
        self.repair = Repair()
        self.blank = self.duplicate = self.truncated = self.illegal = self.dead = self.turns = self.cost = 0
        self.low = self.high = self.before = None

    def take(self, turn: int | None, role: str, text: str, blank: bool, repeated: bool, unfinished: bool) -> Iterator[tuple]:
        if turn is not None and turn != self.high:
            self.low, self.high, self.turns = turn if self.low is None else self.low, turn, self.turns + 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role[:1]
        if blank or repeated:
            self.blank += blank
            self.duplicate += not blank
            self.dead += 1
            self.repair.delete()
            return
        self.truncated += unfinished
        yield from self.repair.take(role, text, unfinished)

    def gaps(self) -> int:
        return self.high - self.low + 1 - self.turns if self.turns else 0


def _in_order(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns of a conversation one after the other, each turn number led by the digests of texts that first occur there.

    With these digests, repeats are found without keeping or gathering all texts of a conversation.
    """
    role_, text_ = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    rows = turns.select(
        F.col(conv_id).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"), F.lit(True).alias("given"),
        F.unhex(F.md5(F.concat_ws("\0", role_, text_))).alias("digest"), role_.alias("role"), text_.alias("text"),
        (~text_.rlike(r"[^\x20\x09-\x0D]")).alias("blank"), (~text_.rlike(r"[.!?][\x20\x09-\x0D]*+\z")).alias("unfinished"))
    first = rows.groupBy("conv", "digest").agg(F.min(F.struct("turn")).alias("at")).select(
        "conv", F.col("at.turn").alias("turn"), F.lit(False).alias("given"), "digest")
    return rows.unionByName(first, allowMissingColumns=True).repartition("conv").sortWithinPartitions("conv", "turn", "given", "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Report, Iterator[tuple]]]:
    """(id, report, edits) of each conversation; the report is complete once the edits have been read."""
    rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
    row = next(rows, None)

    def edits(conv: int | None, report: Report) -> Iterator[tuple]:
        nonlocal row
        new: set[bytes] = set()
        at = None
        while row is not None and row[0] == conv:
            _, turn, given, digest, role, text, blank, unfinished = row
            if not given:
                if turn != at:
                    new, at = set(), turn
                new.add(digest)
            else:
                repeated = digest not in new
                new.discard(digest)
                yield from report.take(turn, role, text, blank, repeated, unfinished)
            row = next(rows, None)
        report.cost, rest = report.repair.finish()
        report.cost += DELETE * report.dead
        yield from rest

    while row is not None:
        report = Report()
        yield row[0], report, edits(row[0], report)


def repaired_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations: rows (conv_id, turn, role, text, edit), with turns numbered from 0.

    ``edit`` is K for a turn kept as it was, R for one with a new role and I for an inserted, empty one. See ``repair_reports``
    for order, nulls and costs.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for conv, report, edits in _conversations(batches):
            number = 0
            for edit, role, text in edits:
                if edit != "D":
                    out.append((conv, number, role, text, edit))
                    number += 1
                if len(out) >= 5_000:
                    yield made(out)
                    out = []
        yield made(out)

    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def made(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)

    return _in_order(turns, conv_id, turn, role, text).mapInArrow(
        repair, "conv_id long, turn long, role string, text string, edit string")


def repair_reports(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults and repair of each conversation in ``turns``, one row each.

    ``gaps`` counts the turn numbers missing between the smallest and the largest; ``blank``, ``duplicate`` (role and text seen earlier) and
    ``truncated`` (no ``.``, ``!`` or ``?`` at the end) count turns by their first fault, and ``illegal`` the neighbours whose roles may not
    follow each other. ``cost`` and ``audit`` are the cost and initials (Keep, Rerole, Delete, Insert) of the cheapest edits, and
    ``repaired_sha256`` is the hash of the lines ``role:text`` that remain.

    Turns are read by number, null first, then by role and text. A null role or text is an empty one; null ids form one conversation.
    An empty table gives no rows. Hash and edits of a conversation are single values, so one task reads its turns, as a stream; it holds only
    those whose edit is still open.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []

        def made() -> pa.RecordBatch:
            kinds = [pa.int64()] * 7 + [pa.string()] * 2
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(kinds)],
                                              ["conv_id", *names, "audit", "repaired_sha256"])

        for conv, report, edits in _conversations(batches):
            digest, audit, end = hashlib.sha256(), bytearray(), ""

            for edit, role, text in edits:
                audit += edit.encode()
                if edit != "D":
                    digest.update(f"{end}{role}:{text}".encode())
                    end = "\n"
            out.append((conv, report.gaps(), report.blank, report.duplicate, report.truncated, report.illegal, report.cost,
                        audit.decode(), digest.hexdigest()))
            if len(out) >= 1_000:
                yield made()
                out.clear()
        yield made()

    return _in_order(turns, conv_id, turn, role, text).mapInArrow(
        summarise, f"conv_id long, {', '.join(f'{n} long' for n in names)}, audit string, repaired_sha256 string")
