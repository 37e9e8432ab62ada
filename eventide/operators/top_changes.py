"""What a top-N table receives after every change of the amounts it ranks.

Ranks after each change depend on all changes before it, yet no task needs a whole group. The sequence is cut
into buckets with about the same number of changes. Within a bucket only two kinds of items can be in the top N: those that change in it,
and the N largest of those that do not. The latter are found for all buckets at once: an item that rests over a run
of buckets is entered in the few nodes of a binary tree that make up the run, and each node keeps its N largest.
Every bucket is then replayed alone, from the items it starts with.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.prefix import prefix_scan, with_bucket
from eventide.operators.ranking import top_n
from eventide.session import cut_lineage


def resting_nodes(first: str, stop: str, buckets: int) -> Column:
    """Nodes (level, node) of a binary tree over the buckets that make up ``first`` up to, but not with, ``stop``."""
    nodes = []
    for level in range(buckets.bit_length()):
        width = 1 << level
        low, high = F.ceil(F.col(first) / width).cast("int"), F.floor(F.col(stop) / width).cast("int")
        nodes += [F.when((low < high) & (low % 2 == 1), F.struct(F.lit(level).alias("level"), low.alias("node"))),
                  F.when((low < high) & (high % 2 == 1), F.struct(F.lit(level).alias("level"), (high - 1).alias("node")))]
    return F.array_compact(F.array(*nodes))


def replay(rows: pd.DataFrame, n: int) -> pd.DataFrame:
    """Rank changes of one group in one bucket: rows without ``seq`` are there at its start, the others come in order."""
    place: dict[str | None, tuple] = {}
    ranking: list[tuple] = []

    def put(item: str | None, live: bool, amount: float) -> None:
        if old := place.pop(item, None):
            del ranking[bisect_left(ranking, old)]
        if live:
            place[item] = (pd.isna(amount), 0.0 if pd.isna(amount) else -amount, item is not None, item or "")
            insort(ranking, place[item])

    start = rows["seq"].isna()
    for item, amount in zip(rows["item"][start], rows["amount"][start], strict=True):
        put(item, True, amount)
    before, out = ranking[:n], []
    later = rows[~start].sort_values("seq")
    changes = zip(*(later[c].tolist() for c in ("seq", "item", "live", "amount")), strict=True)
    for seq, changed in groupby(changes, itemgetter(0)):
        for _, item, live, amount in changed:
            put(item, live, amount)
        after = ranking[:n]
        for i in range(max(len(before), len(after))):
            new = after[i] if i < len(after) else None
            if new is None:
                out.append((seq, i + 1, "delete", None, None))
            elif i >= len(before) or before[i] != new:
                out.append((seq, i + 1, "upsert", new[3] if new[2] else None, None if new[0] else -new[1]))
        before = after
    return pd.DataFrame(out, columns=["seq", "rn", "op", "item", "amount"]).astype({"item": object, "amount": "Float64"})


def top_n_changes(moves: DataFrame, group: str, item: str, amount: str, seq: str, bounds: Sequence[float], n: int = 2,
                  sign: str = "sign") -> DataFrame:
    """Rows (seq, group, rn, op, item, amount): how the ``n`` items with the largest sums change in each group.

    ``moves`` says which rows of the ranked table come (``sign`` 1) and go (-1) at which ``seq``. An item is ranked while it has rows; its amount is
    the sum of their non-null ones, rounded to six decimals. Ties go to the smaller item, null first, and sums without any amount come last.
    ``op`` is "upsert" with the new item of a rank, or "delete" for a rank that is gone. ``bounds`` cut ``seq`` into buckets.
    """
    exact = F.col(amount).try_cast("decimal(28,10)")
    net = moves.groupBy(F.col(group).alias("group"), F.col(item).alias("item"), F.col(seq).alias("seq")).agg(
        F.sum(sign).alias("rows"), F.sum(F.when(exact.isNotNull(), F.col(sign))).alias("values"), F.sum(exact * F.col(sign)).alias("total"))
    running = prefix_scan(net, ["seq"], {"_rows": ("sum", F.col("rows")), "_values": ("sum", F.col("values")), "_total": ("sum", F.col("total"))},
                          keys=["group", "item"], bounds=bounds)
    states = cut_lineage(moves.sparkSession, with_bucket(running, "seq", bounds, "bucket").select(
        "group", "item", "seq", F.col("bucket").cast("int").alias("bucket"), (F.col("_rows") > 0).alias("live"),
        F.when(F.col("_values") > 0, F.round("_total", 6).cast("double")).alias("amount")))

    buckets = len(bounds) + 1
    last = states.groupBy("group", "item", "bucket").agg(F.max_by(F.struct("live", "amount"), "seq").alias("s"))
    ahead = F.lead("bucket").over(Window.partitionBy("group", "item").orderBy("bucket"))  # at most one row for each bucket
    last = last.withColumn("next", F.coalesce(ahead, F.lit(buckets))).where("s.live").select(
        "group", "item", "s.amount", (F.col("bucket") + 1).alias("first"), "next")
    largest = [F.col("amount").desc_nulls_last(), F.col("item").asc_nulls_first()]
    kept = top_n(last.select("group", "item", "amount", F.inline(resting_nodes("first", "next", buckets))), ["group", "level", "node"], largest, n)
    span = F.sequence(F.expr("shiftleft(node, level)"), F.least(F.expr("shiftleft(node + 1, level)"), F.lit(buckets)) - 1)
    resting = top_n(kept.select("group", "item", "amount", F.explode(span).alias("bucket")), ["group", "bucket"], largest, n)
    changing = last.where(F.col("next") < buckets).withColumnRenamed("next", "bucket")
    start = resting.select("group", "bucket", "item", "amount").unionByName(changing.select("group", "bucket", "item", "amount"))

    out = f"{seq} long, `{group}` {moves.schema[group].dataType.simpleString()}, rn int, op string, `{item}` string, `{amount}` double"

    def changes(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        done = replay(rows, n)
        done.insert(1, "group", pd.Series([key[0]] * len(done), dtype=object))
        done.columns = [seq, group, "rn", "op", item, amount]
        return done

    return states.unionByName(start, allowMissingColumns=True).groupBy("group", "bucket").applyInPandas(changes, out)
