"""Streams that are started again from their checkpoint after a failure."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery


def run_with_restarts(start: Callable[[int], StreamingQuery], restarts: int = 3) -> int:
    """Runs a query to its end and returns how many restarts that took.

    ``start(n)`` starts the query after ``n`` failures. It must name the same checkpoint each time, from which Spark
    restores the source position and the state. The failure that comes after the last restart is raised.
    """
    for failures in range(restarts + 1):
        try:
            start(failures).awaitTermination()
            return failures
        except StreamingQueryException:
            if failures == restarts:
                raise
    raise ValueError("restarts must not be negative")
