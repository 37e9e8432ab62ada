"""Stream-style joins as DataFrame plans.

* ``interval_join`` - equal keys and a bounded time difference. A time bucket of the
  interval's width is added to the equi-join keys (one side is copied into the
  neighbouring buckets), so a hot key is split by time and candidate pairs are
  limited to neighbouring buckets instead of all rows of the key.
* ``asof_latest``   - each fact takes the latest version row of its key at or before
  its own position (a temporal or broadcast-state lookup). Facts and versions are
  unioned and a ``prefix_scan`` carries the latest version forward; no pairs are
  formed at all.
* ``cogroup_apply`` - hand both sides' rows of a key to one pandas function.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.prefix import prefix_scan


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_t: str, right_t: str,
                  lower: int, upper: int, how: str = "inner") -> DataFrame:
    """Pairs with equal ``keys`` and ``right_t + lower <= left_t <= right_t + upper``.

    ``left_t``/``right_t`` are integral columns (already distinct names on each side).
    """
    width = max(1, upper - lower)
    lb = F.floor(F.col(left_t) / F.lit(width)).cast("long")
    # right rows are copied into every bucket that a matching left row can fall in
    lo_b = F.floor((F.col(right_t) + F.lit(lower)) / F.lit(width)).cast("long")
    hi_b = F.floor((F.col(right_t) + F.lit(upper)) / F.lit(width)).cast("long")
    l2 = left.withColumn("_ev_tb", lb)
    r2 = right.withColumn("_ev_tb", F.explode(F.sequence(lo_b, hi_b)))
    cond = [l2[k] == r2[k] for k in keys] + [
        l2["_ev_tb"] == r2["_ev_tb"],
        F.col(left_t) >= F.col(right_t) + F.lit(lower),
        F.col(left_t) <= F.col(right_t) + F.lit(upper)]
    joined = l2.join(r2, cond, how)
    return joined.drop(l2["_ev_tb"]).drop(r2["_ev_tb"])


def asof_latest(facts: DataFrame, versions: DataFrame, keys: Sequence[str], position: str,
                payload: Sequence[str], fact_id: str, tie: Sequence[str] = (), versions_first: bool = True,
                out: str = "version", bounds_from: DataFrame | None = None) -> DataFrame:
    """Attach to every fact the latest version of its key with position <= its own.

    ``position`` is integral; ``tie`` orders versions sharing a position (the
    greatest wins). Versions sort before facts at equal position when
    ``versions_first`` (a version at the fact's own time applies), else after. The
    result is ``facts`` plus a struct column ``out`` holding ``position``, ``tie``
    and ``payload`` of the chosen version, or null. A struct keeps a version whose
    payload is null from revealing an older one. ``fact_id`` must be unique among
    facts; exact duplicate versions are harmless. ``bounds_from`` may give a cheap
    frame with the ``position`` column to take bucket bounds from.
    """
    fact_cols = facts.columns
    vkind = 0 if versions_first else 2
    v = versions.select(
        *keys, F.col(position).alias("_ev_pos"), F.lit(vkind).alias("_ev_kind"),
        *[F.col(t).alias(f"_ev_tie{i}") for i, t in enumerate(tie)],
        F.struct(F.col(position).alias(position), *[F.col(t) for t in tie if t not in payload],
                 *[F.col(p) for p in payload]).alias("_ev_v"),
        F.lit(None).cast(facts.schema[fact_id].dataType).alias("_ev_rid"),
        *[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in fact_cols if c not in keys])
    f = facts.select(
        *keys, F.col(position).alias("_ev_pos"), F.lit(1).alias("_ev_kind"),
        *[F.lit(None).cast(versions.schema[t].dataType).alias(f"_ev_tie{i}") for i, t in enumerate(tie)],
        F.lit(None).cast(v.schema["_ev_v"].dataType).alias("_ev_v"),
        F.col(fact_id).alias("_ev_rid"),
        *[c for c in fact_cols if c not in keys])
    both = v.unionByName(f.select(*v.columns))
    order = ["_ev_pos", "_ev_kind", *[f"_ev_tie{i}" for i in range(len(tie))], "_ev_rid"]
    if bounds_from is not None:
        bounds_from = bounds_from.select(F.col(position).alias("_ev_pos"))
    scanned = prefix_scan(both, order, {out: ("last", F.col("_ev_v"))}, keys=keys, bounds_from=bounds_from)
    return scanned.where(F.col("_ev_kind") == 1).select(*fact_cols, out)


def cogroup_apply(left: DataFrame, right: DataFrame, keys: Sequence[str],
                  fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Call ``fn(left_rows, right_rows)`` once per key present on either side."""
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(fn, schema=schema)
