"""Event-time windows over streams, closed by the watermark.

``windowed_counts`` is the streaming form of a keyed tumbling or sliding window
count: rows later than the watermark (``max event time - delay``) are dropped, and
append mode emits each window once, when the watermark passes its end. A replay
must end with a row late enough to close the last windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def windowed_counts(stream: DataFrame, ts: str, keys: Sequence[str], size: str, slide: str | None = None,
                    delay: str = "0 seconds") -> DataFrame:
    """Counts per key and window; ``ts`` is a timestamp column, durations are Spark interval text."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (stream.withWatermark(ts, delay).groupBy(*keys, w.alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
            .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"))


def session_counts(stream: DataFrame, ts: str, keys: Sequence[str], gap: str, delay: str) -> DataFrame:
    """Gap-based sessions per key over a stream (Spark's session windows, append mode).

    A session ends ``gap`` after its last row and is emitted once the watermark
    passes that end; rows exactly ``gap`` apart stay in one session.
    """
    w = F.session_window(ts, gap)
    return (stream.withWatermark(ts, delay).groupBy(*keys, w.alias("s")).agg(F.count(F.lit(1)).alias("cnt"))
            .select(*keys, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "cnt"))
