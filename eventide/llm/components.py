"""Connected components of a graph given as links, in a logarithmic number of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a long, b long); component is its smallest node.

    Each turn first points all larger neighbours of a node to its smallest neighbour, then
    all smaller ones. Minima are aggregated before the shuffle and joined back, so a node
    with very many links is never gathered in one group. It ends when no link changes; every
    link then leads straight to the smallest node.
    """
    def star(both: DataFrame) -> DataFrame:
        low = both.groupBy("u").agg(F.min("v").alias("m"))
        return both.join(low.withColumn("m", F.least("m", "u")), "u")

    def digest(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    # u is the larger end
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "components")
    before = digest(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = star(large)
        pointed = (small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                   .unionByName(small.select("u", F.col("m").alias("v"))).distinct())
        edges = stored(pointed, "components")
        after = digest(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
