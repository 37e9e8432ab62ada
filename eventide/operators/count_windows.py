"""Count windows: windows of N rows in arrival order, keyed or global.

Rows are numbered per key with a ``prefix_scan`` count (so a hot key or the global
case stays parallel). A tumbling window ``n`` holds numbers ``size*(n-1)+1 ..
size*n`` and fires only when complete. A sliding window fires at every number
``k`` divisible by ``slide`` and holds ``max(1, k-size+1) .. k``; each row is
copied to the ``ceil(size/slide)`` firings that contain it and the firings are
aggregated, which keeps every step a parallel shuffle.

A ``count_distinct`` over windows would keep every pair of window and value in memory.
``with_previous`` and ``distinct_values`` count the values that have not come earlier in
their window instead, so a window needs one small sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.prefix import prefix_scan

BLOCK = 1_000  # windows' lengths whose rows are searched together for earlier values


def number_rows(df: DataFrame, order: str, keys: Sequence[str] = (), out: str = "row_no",
                bounds_from: DataFrame | None = None) -> DataFrame:
    """Number rows 1, 2, ... per key in ``order`` (which must be unique per key)."""
    return prefix_scan(df, [order], {out: ("count", F.lit(1))}, keys=keys, bounds_from=bounds_from)


def with_previous(numbered: DataFrame, value: str, size: int, row_no: str = "row_no", out: str = "previous_no") -> DataFrame:
    """Add the number of the latest earlier row with the same ``value``; it may be null if that lies ``size`` or more rows back.

    Rows are numbered over the whole table. They are searched in blocks, each with the last rows of the block before it, so a
    frequent value is spread over many tasks.
    """
    own = F.floor((F.col(row_no) - 1) / F.lit(size * BLOCK))
    reaches = F.floor((F.col(row_no) + F.lit(size - 2)) / F.lit(size * BLOCK))
    # dealt by block alone: the windows of neighbouring rows then meet in one task, which sums them up before they are shuffled
    copies = numbered.withColumn("_block", F.explode(F.sequence(own, reaches))).repartition("_block")
    same = Window.partitionBy("_block", value).orderBy(row_no)
    return copies.withColumn(out, F.lag(row_no).over(same)).where(F.col("_block") == own).drop("_block")


def distinct_values(value: str, start: Column, previous: str = "previous_no") -> Column:
    """Aggregate: how many different values the window has that begins at row number ``start``; nulls do not count."""
    new = F.col(previous).isNull() | (F.col(previous) < start)
    return F.count(F.when(new, F.col(value)))


def tumbling_count_windows(numbered: DataFrame, size: int, keys: Sequence[str], aggs: Sequence[Column],
                           row_no: str = "row_no", out: str = "window_no") -> DataFrame:
    """Aggregate complete windows of ``size`` rows; ``aggs`` are aggregate columns."""
    grouped = (numbered.withColumn(out, F.ceil(F.col(row_no) / F.lit(size)).cast("long"))
                       .groupBy(*keys, out)
                       .agg(F.count(F.lit(1)).alias("_n"), *aggs))
    return grouped.where(F.col("_n") == size).drop("_n")


def sliding_count_windows(numbered: DataFrame, size: int, slide: int, keys: Sequence[str],
                          aggs: Sequence[Column], row_no: str = "row_no", out: str = "end_no") -> DataFrame:
    """Aggregate the last ``size`` rows at every ``slide``-th row (short first windows)."""
    j = F.col(row_no)
    first_end = F.ceil(j / F.lit(slide)) * F.lit(slide)
    last_end = F.floor((j + F.lit(size - 1)) / F.lit(slide)) * F.lit(slide)
    copies = numbered.withColumn(out, F.explode(F.sequence(first_end.cast("long"), last_end.cast("long"),
                                                           F.lit(slide).cast("long"))))
    grouped = (copies.groupBy(*keys, out)
                     .agg(F.max(F.when(j == F.col(out), F.lit(True))).alias("_fires"), *aggs))
    return grouped.where(F.col("_fires")).drop("_fires")
