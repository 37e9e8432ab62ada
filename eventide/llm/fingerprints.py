"""SimHash document fingerprints in plain Spark expressions.

Every pair of neighbouring words is a term; its hash votes on 64 bits with a weight that grows with the
length of the words, so that short function words count little. Two votes share one sum (bit k and bit
k + 32), which keeps the aggregate at 32 sums. ``near_fingerprints`` finds all fingerprints
within a Hamming radius over permuted block tables.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR = (1 << 32) + 1


def word_pairs(text: Column) -> Column:
    """Neighbouring words as structs (a, b); the last word stands alone."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    return F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))).alias("b"))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Rows (keys, simhash), one for each distinct value of ``keys``; texts without words have 0."""
    term = texts.select(*keys, F.explode_outer(word_pairs(F.col(text))).alias("t")).select(
        *keys, F.xxhash64("t").alias("h"),
        F.when(F.col("t").isNull(), 0).otherwise(F.least(F.length(F.concat_ws("", "t.*")), F.lit(16))).cast("long").alias("w"))
    votes = term.groupBy(*keys).agg(F.sum("w").alias("all"), *[
        F.sum(F.col("w") * F.shiftrightunsigned("h", k).bitwiseAND(F.lit(PAIR))).alias(f"v{k}") for k in range(32)])
    bits = F.lit(0).cast("long")
    for k in range(32):
        low, high = F.col(f"v{k}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"v{k}", 32)
        top = 1 << (k + 32) if k < 31 else -(1 << 63)
        bits = bits.bitwiseOR(F.when(low * 2 > F.col("all"), F.lit(1 << k).cast("long")).otherwise(F.lit(0).cast("long")))
        bits = bits.bitwiseOR(F.when(high * 2 > F.col("all"), F.lit(top).cast("long")).otherwise(F.lit(0).cast("long")))
    return votes.select(*keys, bits.alias("simhash"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64.0


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """Distinct pairs (a, b) of fingerprints of both tables (simhash) that differ in at most ``radius`` bits.

    Two of ``radius + 2`` blocks agree in any such pair; each table is keyed by one choice of two blocks.
    """
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen) for chosen in combinations(range(blocks), 2)]
        signed = [m - (1 << 64) if m >> 63 else m for m in masks]
        keys = [F.struct(F.lit(n).alias("n"), F.col("simhash").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
                for n, m in enumerate(signed)]
        return df.select("simhash").distinct().select(F.col("simhash").alias(name), F.explode(F.array(*keys)).alias("key"))

    return (tables(queries, "a").join(tables(prints, "b"), "key")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius).select("a", "b").distinct())
