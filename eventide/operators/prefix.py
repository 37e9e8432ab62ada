"""Ordered running aggregates that stay parallel under skew.

Many clickstream jobs need, for every row, an aggregate over all earlier rows of
the same key in a total order: running counts and sums, the watermark seen on
arrival (a running maximum over *all* keys), the latest dimension row so far
(an as-of lookup), the previous value of a key. A plain
``Window.partitionBy(key).orderBy(order)`` sends each key to one task, and a
window without a key sends the whole table to one task. Neither survives a key
that holds a third of the rows.

``prefix_scan`` splits every key's order range into buckets of the first order
column and runs three small plans:

1. a window per ``(key, bucket)`` for the running value inside the bucket,
2. one aggregate per ``(key, bucket)`` (partial aggregation runs map-side, so
   its shuffle carries one small row per key, bucket and task),
3. a window over the per-bucket totals of each key (at most ``buckets``
   rows per key) for the exclusive prefix of earlier buckets,

and joins the prefix back on ``(key, bucket)``; the join reuses the window's
hash partitioning. Bucket bounds are approximate quantiles of the order column, so
every bucket holds about the same number of rows, and outliers (such as clocks two
years behind) do not stretch the others.

Supported operators are associative: ``count``, ``sum``, ``max``, ``min``,
``last`` (value of the latest row whose value is not null) and ``first``.
Wrap a nullable value in ``F.struct`` to get "previous row" rather than
"previous non-null" semantics.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import shuffle_partitions

OPS = ("count", "sum", "max", "min", "last", "first")

_B = "_ev_bucket"
_G = "_ev_group"


def default_buckets(df: DataFrame) -> int:
    """Buckets per key: enough that a hot key spreads over every task."""
    return max(64, 4 * shuffle_partitions(df.sparkSession))


def bucket_bounds(df: DataFrame, col: str, buckets: int) -> list[float]:
    """Values that cut ``col`` into ``buckets`` ranges with about the same number of rows."""
    steps = [i / buckets for i in range(1, buckets)]
    q = df.agg(F.percentile_approx(F.col(col), steps, max(10000, 10 * buckets)).alias("q")).first()["q"]
    return sorted({float(x) for x in q or []})


def with_bucket(df: DataFrame, col: str, bounds: Sequence[float], name: str = _B) -> DataFrame:
    """``df`` with the number of the range that holds ``col``; it never falls as ``col`` grows."""
    if not bounds:
        return df.withColumn(name, F.lit(0).cast("long"))
    cut = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol=col, outputCol=name, handleInvalid="keep")
    return cut.transform(df).withColumn(name, F.when(F.col(col).isNotNull(), F.col(name).cast("long")))


def _local(op: str, expr: Column, order_struct: Column) -> Column:
    if op == "count":
        return F.count(expr)
    if op == "sum":
        return F.sum(expr)
    if op == "max":
        return F.max(expr)
    if op == "min":
        return F.min(expr)
    if op == "last":
        return F.max_by(expr, F.when(expr.isNotNull(), order_struct))
    if op == "first":
        return F.min_by(expr, F.when(expr.isNotNull(), order_struct))
    raise ValueError(f"unsupported running operator {op!r}")


def _merge(op: str, total: Column) -> Column:
    """Combine per-bucket totals over earlier buckets (ordered by bucket)."""
    if op in ("count", "sum"):
        return F.sum(total)
    if op == "max":
        return F.max(total)
    if op == "min":
        return F.min(total)
    if op == "last":
        return F.max_by(total, F.when(total.isNotNull(), F.col(_B)))
    if op == "first":
        return F.min_by(total, F.when(total.isNotNull(), F.col(_B)))
    raise ValueError(op)


def _combine(op: str, before: Column, local: Column) -> Column:
    if op == "count":
        return F.coalesce(before, F.lit(0)) + local
    if op == "sum":
        return F.when(before.isNull(), local).when(local.isNull(), before).otherwise(before + local)
    if op == "max":
        return F.greatest(before, local)
    if op == "min":
        return F.least(before, local)
    if op == "last":
        return F.coalesce(local, before)
    if op == "first":
        return F.coalesce(before, local)
    raise ValueError(op)


def prefix_scan(df: DataFrame, order: Sequence[str], aggs: Mapping[str, tuple[str, Column]],
                keys: Sequence[str] = (), inclusive: bool = True,
                buckets: int | None = None, bounds: Sequence[float] | None = None,
                bounds_from: DataFrame | None = None) -> DataFrame:
    """Add one column per entry of ``aggs``: the running aggregate per ``keys``.

    ``order`` must be a unique total order within a key; its first column must be
    integral and is used for bucketing. ``inclusive`` includes the current row.
    ``bounds`` may pass a precomputed cuts to skip the quantile job;
    ``bounds_from`` may name a cheaper frame holding the same order column (such as
    the raw table before copies are removed) to take the quantiles from. Bounds
    only balance the buckets; they never change the result.
    """
    buckets = buckets or default_buckets(df)
    if bounds is None:
        bounds = bucket_bounds(bounds_from if bounds_from is not None else df, order[0], buckets)
    keyed = bool(keys)
    base = with_bucket(df, order[0], bounds)
    if keyed:
        base = base.withColumn(_G, F.struct(*[F.col(k) for k in keys]))
    part = [_G, _B] if keyed else [_B]
    order_struct = F.struct(*[F.col(c) for c in order])
    spec = Window.partitionBy(*part).orderBy(*order)
    upto = spec.rowsBetween(Window.unboundedPreceding, 0)
    before = spec.rowsBetween(Window.unboundedPreceding, -1)

    frame = upto if inclusive else before
    local_cols = {f"_ev_l_{n}": _local(op, e, order_struct).over(frame) for n, (op, e) in aggs.items()}
    with_local = base.withColumns(local_cols)

    # bucket totals by a grouped aggregate of the input: it combines map-side, so only
    # one small row per (key, bucket) and task is shuffled besides the window's input
    totals = base.groupBy(*part).agg(
        *[_local(op, e, order_struct).alias(f"_ev_t_{n}") for n, (op, e) in aggs.items()])
    earlier = Window.orderBy(_B) if not keyed else Window.partitionBy(_G).orderBy(_B)
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        *part, *[_merge(op, F.col(f"_ev_t_{n}")).over(earlier).alias(f"_ev_p_{n}")
                 for n, (op, _e) in aggs.items()])

    joined = with_local.join(prefix, on=part, how="left")
    out = joined.withColumns({
        n: _combine(op, F.col(f"_ev_p_{n}"), F.col(f"_ev_l_{n}")) for n, (op, _e) in aggs.items()})
    drop = [_B, *([_G] if keyed else []), *[f"_ev_l_{n}" for n in aggs], *[f"_ev_p_{n}" for n in aggs]]
    return out.drop(*drop)
