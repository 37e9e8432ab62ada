"""Gap-based sessions, keyed or over the whole stream.

A row opens a session when the gap to the previous row (by time, then a unique
tie-breaker) exceeds ``gap_ms``; a gap of exactly ``gap_ms`` stays in the session.
Both the previous-row lookup and the session assignment are ``prefix_scan``s, so a
key with a huge share of the rows, or no key at all, is still split over many
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.prefix import bucket_bounds, default_buckets, prefix_scan


def assign_sessions(df: DataFrame, ts_ms: str, tie: str, gap_ms: int, keys: Sequence[str] = (),
                    out: str = "session_start_ms", bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the first timestamp of the row's session."""
    buckets = default_buckets(df)
    bounds = bucket_bounds(bounds_from if bounds_from is not None else df, ts_ms, buckets)
    order = [ts_ms, tie]
    prev = prefix_scan(df, order, {"_prev_ts": ("max", F.col(ts_ms))}, keys=keys, inclusive=False,
                       buckets=buckets, bounds=bounds)
    opened = prev.withColumn(
        "_open", F.when(F.col("_prev_ts").isNull() | (F.col(ts_ms) - F.col("_prev_ts") > gap_ms), F.col(ts_ms)))
    sessions = prefix_scan(opened, order, {out: ("max", F.col("_open"))}, keys=keys,
                           buckets=buckets, bounds=bounds)
    return sessions.drop("_prev_ts", "_open")
