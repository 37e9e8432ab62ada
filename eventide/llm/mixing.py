"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words. Each of its documents is first taken as many whole times as the
target holds the source. For the rest, documents are ranked by random odds divided by inclusion
odds, and the lowest ranks are taken until the source's words are reached. Inclusion odds
fall with the size of a document, so the rest is spread over more documents.

The cut of each source is one rank, found from sums over a fixed number of rank bins, so
documents themselves are never sorted or gathered, however large a source is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.storage import stored

BINS = 65_536


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def share_out(sizes: dict, weights: dict, cap: float = 3.0) -> dict:
    """Targets by weight that add up to all sizes; none is above ``cap`` times its source's size."""
    targets, left, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > cap * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_}
        targets |= {s: cap * sizes[s] for s in full}
        left -= sum(cap * sizes[s] for s in full)
        open_ -= full
    return targets


def by_position(sources: list) -> dict:
    """Weights 5, 2, 1, repeating, over the sources in code point order with null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: (5.0, 2.0, 1.0)[i % 3] for i, s in enumerate(ordered)}


def mix(docs: DataFrame, weights: Callable[[list], dict] = by_position, cap: int = 3, seed: int = 42,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with columns ``mix_size``, ``mix_source_size``, ``mix_target`` (words) and ``mix_copies``.

    ``weights`` maps the list of sources (null is one) to their weights. ``mix_copies`` says how often the mix
    takes a row, 0 to ``cap``. Draws depend on the seed, id and text only, so reruns agree and
    repeated rows are drawn alike. Texts without words are never taken. The sources, one row
    each, are handled on the driver.
    """
    size = word_count(F.col(text))
    # 52 random bits, never exactly 0 or 1
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 12) + 0.5) / float(1 << 52)
    spread = F.sqrt(F.greatest(size, F.lit(1)).cast("double"))
    # the rest of a source's target sets its inclusion odds; a constant factor does not change the order
    rank = draw / (1 - draw) * spread
    slim = stored(docs.select(F.col(source).alias("s"), size.alias("size"), rank.alias("rank"))
                  .where("size > 0"), "mix-ranks")
    sizes = {r.s: r.size for r in slim.groupBy("s").agg(F.sum("size").alias("size")).collect()}
    every = [r.s for r in docs.select(F.col(source).alias("s")).distinct().collect()]
    sizes = {s: sizes.get(s, 0) for s in every}
    targets = share_out(sizes, weights(every), cap) if every else {}
    spark = docs.sparkSession
    plan = []
    for s, total in sizes.items():
        whole = min(int(targets[s] / total + 1e-9), cap) if total else 0
        plan.append((s, total, float(targets[s]), whole, max(float(targets[s] - whole * total), 0.0)))
    plan = spark.createDataFrame(plan, "s string, total long, target double, whole int, rest double")
    # first the bin in which a source's rest is reached, then the rank within the bin
    bin_of = F.floor(F.col("rank") / (F.col("rank") + 50) * BINS).cast("int")
    binned = slim.select("s", "size", "rank", bin_of.alias("bin"))
    upto = Window.partitionBy("s").orderBy("bin")
    bins = (binned.groupBy("s", "bin").agg(F.sum("size").alias("words"))
            .select("s", "bin", (F.sum("words").over(upto) - F.col("words")).alias("before"), "words"))
    same = F.col("b.s").eqNullSafe(F.col("p.s"))
    cut = (bins.alias("b").join(F.broadcast(plan.alias("p")), same)
           .where("before < rest and before + words >= rest").select("b.s", "b.bin", "before", "rest"))
    cut = spark.createDataFrame(cut.collect(), "s string, bin int, before long, rest double")
    order = Window.partitionBy("s").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = (binned.alias("b").join(F.broadcast(cut.alias("c")), F.col("b.s").eqNullSafe(F.col("c.s"))
                                     & (F.col("b.bin") == F.col("c.bin")))
              .select("b.s", "b.size", "b.rank", "before", "rest")
              .withColumn("reached", F.col("before") + F.sum("size").over(order)))
    # a document that crosses the line is taken if more than half of it lies before it
    last = {r.s: r.last for r in inside.where(F.col("reached") - F.col("size") / 2 <= F.col("rest"))
            .groupBy("s").agg(F.max("rank").alias("last")).collect()}
    floor = {r.s: r.bin for r in cut.collect()}
    rows = [(r.s, r.total, r.target, r.whole, floor.get(r.s, -1), last.get(r.s, -1.0)) for r in plan.collect()]
    rules = spark.createDataFrame(rows, "_s string, mix_source_size long, mix_target double, _whole int, _bin int, _last double")
    extra = ((F.floor(F.col("_rank") / (F.col("_rank") + 50) * BINS) < F.col("_bin")) | (F.col("_rank") <= F.col("_last")))
    copies = F.when(F.col("mix_size") > 0, F.col("_whole") + extra.cast("int")).otherwise(0)
    return (docs.withColumn("mix_size", size).withColumn("_rank", rank)
            .join(F.broadcast(rules), F.col(source).eqNullSafe(F.col("_s")))
            .withColumn("mix_copies", F.least(copies, F.lit(cap))).drop("_s", "_whole", "_bin", "_last", "_rank"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix(docs).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"))
