"""Event-time windows as plain columns.

Windows are half-open ``[start, end)`` and aligned to the epoch. They are computed
with integer arithmetic on epoch milliseconds so that they stay inside whole-stage
code generation and carry no struct columns into shuffles:

* ``tumble``   - one window per row
* ``hop``      - ``size / slide`` windows per row (an explode of window starts)
* ``cumulate`` - running totals since the start of a period at every step, built
  from one aggregate per step instead of copying each row into every later step
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_to, ms_ts


def tumble(df: DataFrame, ts_ms: str, size_ms: int, start: str = "window_start_ms",
           end: str = "window_end_ms") -> DataFrame:
    s = floor_to(F.col(ts_ms), size_ms)
    return df.withColumn(start, s).withColumn(end, F.col(start) + F.lit(size_ms))


def hop_starts(ts: Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window holding ``ts``."""
    first = floor_to(ts - F.lit(size_ms), slide_ms) + F.lit(slide_ms)
    last = floor_to(ts, slide_ms)
    return F.sequence(first, last, F.lit(slide_ms).cast("long"))


def hop(df: DataFrame, ts_ms: str, size_ms: int, slide_ms: int, start: str = "window_start_ms",
        end: str = "window_end_ms") -> DataFrame:
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    return (df.withColumn(start, F.explode(hop_starts(F.col(ts_ms), size_ms, slide_ms)))
              .withColumn(end, F.col(start) + F.lit(size_ms)))


def window_cols(start_ms: str = "window_start_ms", end_ms: str = "window_end_ms") -> list[Column]:
    """Window bounds as UTC instants named ``window_start`` and ``window_end``."""
    return [ms_ts(F.col(start_ms)).alias("window_start"), ms_ts(F.col(end_ms)).alias("window_end")]


def cumulate_sum(df: DataFrame, ts_ms: str, value: str, step_ms: int, period_ms: int,
                 keys: Sequence[str] = (), out: str = "amount") -> DataFrame:
    """Running ``sum(value)`` since the start of each period, at every step end.

    One row per ``(keys, period_start, step end)`` from the step of the period's
    first row to the end of the period, also for steps without new rows. Rows are
    first summed per step (map-side partial aggregation), then a grid of at most
    ``period / step`` steps per period is filled and summed in order.
    """
    if period_ms % step_ms:
        raise ValueError("period must be a multiple of the step")
    steps = period_ms // step_ms
    per_step = (df.withColumn("_p", floor_to(F.col(ts_ms), period_ms))
                  .withColumn("_k", (F.floor((F.col(ts_ms) - F.col("_p")) / F.lit(step_ms)) + 1).cast("int"))
                  .groupBy(*keys, "_p", "_k").agg(F.sum(value).alias("_s")))
    grid = (per_step.groupBy(*keys, "_p").agg(F.min("_k").alias("_k0"))
                    .withColumn("_k", F.explode(F.sequence(F.col("_k0"), F.lit(steps))))
                    .drop("_k0"))
    running = Window.partitionBy(*keys, "_p").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(per_step, on=[*keys, "_p", "_k"], how="left")
    return filled.select(
        *keys,
        ms_ts(F.col("_p")).alias("window_start"),
        ms_ts(F.col("_p") + F.col("_k") * F.lit(step_ms)).alias("window_end"),
        F.sum("_s").over(running).alias(out))


def apply_per_window(df: DataFrame, keys: Sequence[str], ts_ms: str, size_ms: int,
                     fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Call ``fn`` once per key and tumbling window with all the window's rows.

    The rows arrive with ``window_start_ms`` and ``window_end_ms`` columns. A group
    is one window of one key, so its size is bounded by the window, never the key.
    Prefer built-in aggregates; this is for functions they cannot express.
    """
    return tumble(df, ts_ms, size_ms).groupBy(*keys, "window_start_ms").applyInPandas(fn, schema=schema)
