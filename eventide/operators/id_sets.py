"""Exact sets of ids as bitmaps that merge into any subtotal.

64 neighbouring ids share a block, and a long holds one bit for each. Sets are merged with ``bit_or`` and counted with
``bit_count``, both of which Spark combines before a shuffle. Ids that lie close together take up to 64 times fewer
rows than a distinct list, scattered ones never more.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_block(id_: Column) -> Column:
    return F.shiftright(id_.cast("long"), 6)


def id_bit(id_: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), id_.cast("long").bitwiseAND(63).cast("int"))


def distinct_by_subsets(rows: DataFrame, dimensions: Sequence[str], id_: str, count: str, distinct: str) -> DataFrame:
    """Rows and distinct non-null ids for every subset of ``dimensions``, from one pass over ``rows``.

    A dimension that a subset leaves out is null, and its column ``all_<dimension>`` is true. Null is an ordinary value of a dimension.
    An empty table gives no rows.
    """
    cells = rows.groupBy(*dimensions, id_block(F.col(id_)).alias("_block")).agg(
        F.bit_or(id_bit(F.col(id_))).alias("_bits"), F.count("*").alias("_rows"))
    subsets = [[*kept, "_block"] for size in range(len(dimensions) + 1) for kept in combinations(dimensions, size)]
    merged = cells.groupingSets(subsets, *dimensions, "_block").agg(
        *[(F.grouping(d) == 1).alias(f"all_{d}") for d in dimensions], F.bit_or("_bits").alias("_ids"), F.sum("_rows").alias("_n"))
    flags = [f"all_{d}" for d in dimensions]
    return merged.groupBy(*dimensions, *flags).agg(
        F.sum("_n").alias(count), F.coalesce(F.sum(F.bit_count("_ids")), F.lit(0)).cast("long").alias(distinct))
