"""Top-N per group.

``row_number`` with a filter on the rank is recognized by the optimizer as a
group limit, which also runs as a partial limit before the shuffle, so each task
ships at most ``n`` rows per group. Every ranking takes a total order: callers
pass a unique tie-breaker as the last sort column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, partition_by: Sequence[str | Column], order_by: Sequence[Column], n: int,
          rank_col: str = "rn") -> DataFrame:
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
