"""Changelogs: keyed snapshots from change events, and change rows from updates.

A change log holds ``(key, op, image, seq)`` rows. The current table is the image
of the latest change per key unless that change is a delete. ``latest_per_key``
uses a grouped ``max_by`` (partial aggregation map-side, so a key that changes
very often is folded before the shuffle). Replaying any change again leaves the
result unchanged, because a change is identified by its ``seq``.

``count_change_rows`` turns a stream of per-group count deltas into the change
rows an updating aggregate emits: ``+I`` when a group appears, ``-U``/``+U`` when
it changes, ``-D`` when it empties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.prefix import prefix_scan
from eventide.session import cut_lineage


def latest_per_key(changes: DataFrame, keys: Sequence[str], seq: str, out: str = "latest") -> DataFrame:
    """One row per key: ``keys`` and struct ``out`` holding the whole latest change."""
    cols = [c for c in changes.columns]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(seq)).alias(out))


def last_writes(writes: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """What a keyed store holds after all ``writes``: for each key, the write with the largest ``order``.

    Writing part of the input again changes nothing, and a store gets one write for each key.
    """
    return latest_per_key(writes, keys, order).select("latest.*")


def snapshot(changes: DataFrame, keys: Sequence[str], seq: str, is_delete: Column) -> DataFrame:
    """The current table: the latest change per key, minus keys whose latest change deletes."""
    latest = latest_per_key(changes.withColumn("_del", is_delete), keys, seq)
    return latest.where(~F.col("latest._del")).select("latest.*").drop("_del")


def version_history(changes: DataFrame, key: str, seq: str, at: str, values: Sequence[str], is_delete: Column,
                    bounds: Sequence[float] | None = None) -> DataFrame:
    """Every version of every row: ``key``, ``values``, and ``seq`` and ``at`` of the change that began and ended it.

    A version is an unbroken span in which the key is present with the same values (null equals null), so a change that sets the same values
    again continues it, and a return after a removal begins a new one. Columns ``from_<seq>``, ``to_<seq>``, ``from_<at>``
    and ``to_<at>``; the ends are null for current versions. Changes that begin or end nothing are dropped before versions are paired up,
    and keys that change very often are spread over many tasks (see ``prefix_scan``).
    """
    image = F.when(~is_delete, F.struct(*values))
    states = changes.select(key, seq, at, F.struct(image.alias("row")).alias("_now"))
    before = prefix_scan(states, [seq], {"_before": ("last", F.col("_now"))}, keys=[key], inclusive=False, bounds=bounds)
    edges = cut_lineage(changes.sparkSession, before.where(~F.col("_now.row").eqNullSafe(F.col("_before.row"))).select(
        key, seq, at, F.col("_now.row").alias("row")))
    began = F.struct(F.col(seq).alias("seq"), F.col(at).alias("at"), "row")
    closed = prefix_scan(edges.withColumn("_began", began), [seq], {"_version": ("last", F.col("_began"))}, keys=[key], inclusive=False,
                         bounds=bounds).select(key, F.col("_version").alias("v"), F.col(seq).alias("to_seq"), F.col(at).alias("to_at"))
    current = edges.groupBy(key).agg(F.max_by(began, F.col(seq)).alias("v"))
    return closed.unionByName(current, allowMissingColumns=True).where("v.row is not null").select(
        key, *[F.col(f"v.row.{c}").alias(c) for c in values], F.col("v.seq").alias(f"from_{seq}"), F.col("to_seq").alias(f"to_{seq}"),
        F.col("v.at").alias(f"from_{at}"), F.col("to_at").alias(f"to_{at}"))


def count_change_rows(deltas: DataFrame, group: str, seq: str | Sequence[str], delta: str = "delta",
                      out: str = "cnt", bounds_from: DataFrame | None = None) -> DataFrame:
    """Change rows of ``count(*) group by group`` given ``(seq, group, delta)`` rows.

    ``seq`` is one column or several (a total order, first column integral); at most
    one delta per ``(seq, group)``. The running count per group is a ``prefix_scan``
    over ``seq``, so a group with most of the rows stays parallel.
    """
    order = [seq] if isinstance(seq, str) else list(seq)
    run = prefix_scan(deltas, order, {"_new": ("sum", F.col(delta))}, keys=[group], bounds_from=bounds_from)
    run = run.withColumn("_old", F.col("_new") - F.col(delta))
    rows = F.when(F.col("_old") == 0, F.array(F.struct(F.lit("+I").alias("kind"), F.col("_new").alias(out)))) \
        .when(F.col("_new") == 0, F.array(F.struct(F.lit("-D").alias("kind"), F.col("_old").alias(out)))) \
        .otherwise(F.array(F.struct(F.lit("-U").alias("kind"), F.col("_old").alias(out)),
                           F.struct(F.lit("+U").alias("kind"), F.col("_new").alias(out))))
    return run.select(*order, group, F.inline(rows))


def state_deltas(changes: DataFrame, key: str, order: Sequence[str], group: str, live: Column,
                 bounds_from: DataFrame | None = None) -> DataFrame:
    """Per change, the count deltas it causes per group: ``(order..., group, delta)``.

    Each change is compared with the previous state of its key (found with a running
    ``last`` per key): a key that appears adds 1 to its group, one that disappears
    takes 1 away, and one that moves between groups does both, old group first.
    """
    prev = prefix_scan(changes.withColumn("_s", F.struct(live.alias("live"), F.col(group).alias("g"))),
                       list(order), {"_prev": ("last", F.col("_s"))}, keys=[key], inclusive=False,
                       bounds_from=bounds_from)
    was = F.coalesce(F.col("_prev.live"), F.lit(False))
    now = F.col("_s.live")
    same = was & now & F.col("_prev.g").eqNullSafe(F.col(group))
    minus = F.when(was & ~same, F.struct(F.col("_prev.g").alias(group), F.lit(-1).alias("delta")))
    plus = F.when(now & ~same, F.struct(F.col(group).alias(group), F.lit(1).alias("delta")))
    return (prev.select(*order, F.explode(F.array(minus, plus)).alias("_d"))
                .where(F.col("_d").isNotNull())
                .select(*order, F.col(f"_d.{group}").alias(group), F.col("_d.delta").cast("long").alias("delta")))


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str], kind: str = "kind") -> DataFrame:
    """Change rows that turn table ``old`` into table ``new`` (both keyed by ``keys``).

    A full outer join on the keys with a null-safe comparison of the other columns:
    ``+I`` for new keys, ``-D`` for removed ones, ``-U`` (old image) and ``+U`` (new
    image) for changed ones; unchanged keys emit nothing.
    """
    values = [c for c in new.columns if c not in keys]
    o = old.select(*keys, F.struct(*values).alias("_o"))
    n = new.select(*keys, F.struct(*values).alias("_n"))
    joined = o.join(n, [o[k].eqNullSafe(n[k]) for k in keys], "full").select(
        *[F.coalesce(o[k], n[k]).alias(k) for k in keys], "_o", "_n")
    same = F.col("_o").eqNullSafe(F.col("_n"))
    rows = (F.when(F.col("_o").isNull(), F.array(F.struct(F.lit("+I").alias(kind), F.col("_n").alias("v"))))
             .when(F.col("_n").isNull(), F.array(F.struct(F.lit("-D").alias(kind), F.col("_o").alias("v"))))
             .when(~same, F.array(F.struct(F.lit("-U").alias(kind), F.col("_o").alias("v")),
                                  F.struct(F.lit("+U").alias(kind), F.col("_n").alias("v")))))
    return joined.select(*keys, F.explode(rows).alias("_c")).select(*keys, f"_c.{kind}", "_c.v.*")


def upsert_log(table_changes: DataFrame, keys: Sequence[str], kind: str = "kind") -> DataFrame:
    """Keyed log records for change rows: JSON key, JSON value, or a null value for a delete.

    ``-U`` rows are dropped: in an upsert log the following ``+U`` replaces the key.
    """
    values = [c for c in table_changes.columns if c not in keys and c != kind]
    return (table_changes.where(F.col(kind) != "-U")
            .select(F.to_json(F.struct(*keys)).alias("key"),
                    F.when(F.col(kind) == "-D", F.lit(None).cast("string"))
                     .otherwise(F.to_json(F.struct(*values))).alias("value")))
