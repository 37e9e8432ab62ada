"""Watermarks, lateness and custom firings in arrival order.

The watermark an arriving row sees is derived from ``M``, the largest event time
among all earlier arrivals of any key (a bounded-delay watermark is
``M - delay - 1 ms``). ``M`` is a global running maximum, computed with
``prefix_scan`` so that it never needs a single task. With ``M`` on every row,
lateness is a per-row classification against the row's window:

* on time       - ``M - delay < end``
* late accepted - ``end <= M - delay < end + lateness`` (re-fires the window)
* too late      - ``M - delay >= end + lateness`` (side output)

This makes the batch form deterministic: the watermark advances after every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.prefix import prefix_scan


def with_arrival_max(df: DataFrame, ts_ms: str, arrival: str, out: str = "arrival_max_ms",
                     bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``out``: max ``ts_ms`` over rows that arrived strictly before (null for the first)."""
    return prefix_scan(df, [arrival], {out: ("max", F.col(ts_ms))}, inclusive=False, bounds_from=bounds_from)


def classify_lateness(df: DataFrame, window_end_ms: str, arrival_max: str = "arrival_max_ms",
                      delay_ms: int = 0, lateness_ms: int = 0, out: str = "lateness") -> DataFrame:
    """Add ``out`` in ('on_time', 'late', 'too_late') for each row."""
    wm = F.col(arrival_max) - F.lit(delay_ms)
    end = F.col(window_end_ms)
    return df.withColumn(
        out,
        F.when(F.col(arrival_max).isNull() | (wm < end), F.lit("on_time"))
         .when(wm < end + F.lit(lateness_ms), F.lit("late"))
         .otherwise(F.lit("too_late")))


def with_least_clock(df: DataFrame, source: str, ts_ms: str, order: Sequence[str], out: str = "watermark_ms",
                     bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the watermark over several sources after each row, the least of their clocks.

    A source's clock is the largest ``ts_ms`` it has delivered so far. The watermark starts once every source has delivered
    a row, and a source no longer holds it back after its last row. ``order`` is the total order of all rows. Sources get a
    column each, so they should be few, like the partitions of a topic.
    """
    place = F.struct(*order)
    ends = df.groupBy(source).agg(F.max(place).alias("end")).collect()  # one row for each source
    if not ends:
        return df.withColumn(out, F.lit(None).cast("long"))
    clocks = {f"_clock{i}": ("max", F.when(F.col(source) == r[source], F.col(ts_ms))) for i, r in enumerate(ends)}
    run = prefix_scan(df, order, clocks, bounds_from=bounds_from)
    started = F.lit(True)
    for c in clocks:
        started = started & F.col(c).isNotNull()
    going = [F.when(place < F.struct(*[F.lit(r["end"][c]).alias(c) for c in order]), F.col(f"_clock{i}")) for i, r in enumerate(ends)]
    return run.withColumn(out, F.when(started, F.array_min(F.array_compact(F.array(*going))))).drop(*clocks)
