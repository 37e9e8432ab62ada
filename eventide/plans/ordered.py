"""Keyed state in arrival order, rebuilt as ordered DataFrame plans.

Streaming jobs keep per-key state (a counter, a list, a map, a running mean, the
previous value, a timer) and emit after every row. In batch the same results are
running aggregates over the arrival order (``record_id``). All of them go through
``prefix_scan`` or bounded windows, so a hot guid or a low-cardinality key such as
the event id never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide import tables
from eventide.functions.time import ms_ts
from eventide.operators.count_windows import distinct_values, number_rows, sliding_count_windows, tumbling_count_windows, with_previous
from eventide.operators.prefix import prefix_scan

SECOND = 1000


def page() -> "F.Column":
    """The page id property of an action."""
    return F.col("properties").getItem("pageId")


def _actions(spark, data_dir, columns, where=None, derived=None) -> DataFrame:
    return tables.app_events(spark, data_dir, columns, where, derived)


def _raw(spark, data_dir, column="record_id") -> DataFrame:
    """The raw order column, a cheap source for bucket bounds."""
    return tables.read(spark, data_dir, "app_events", [column])


def event_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per event id (a keyed value-state counter), after each action."""
    acts = _actions(spark, data_dir, ["event_id"])
    counted = prefix_scan(acts, ["record_id"], {"cnt": ("count", F.lit(1))}, keys=["event_id"],
                          bounds_from=_raw(spark, data_dir))
    return counted.select("record_id", "event_id", "cnt")


def session_history_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app session, the event ids so far joined with ',' (keyed list state).

    The list is keyed by session, which bounds it by the session's length.
    """
    acts = _actions(spark, data_dir, ["session_id", "event_id"])
    w = Window.partitionBy("session_id").orderBy("record_id").rowsBetween(Window.unboundedPreceding, 0)
    hist = acts.withColumn("_h", F.collect_list("event_id").over(w))
    return hist.select("record_id", "session_id", F.array_join("_h", ",").alias("history"),
                       F.size("_h").alias("len"))


def page_last_visit_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per guid, page id -> event time of the last visit in arrival order (keyed map state)."""
    acts = _actions(spark, data_dir, ["guid", "ts_ms"], page().isNotNull(), {"page": page()})
    last = (acts.groupBy("guid", "page")
                .agg(F.max_by("ts_ms", "record_id").alias("ts_ms")))
    return (last.groupBy("guid")
                .agg(F.map_from_entries(F.collect_list(F.struct("page", "ts_ms"))).alias("pages"))
                .select("guid", "pages", F.size("pages").alias("page_cnt")))


def running_sum_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per guid, running sum and mean of time spent (reducing and aggregating state)."""
    acts = _actions(spark, data_dir, ["guid", "act_time_ms"])
    run = prefix_scan(acts, ["record_id"], {"run_sum": ("sum", F.col("act_time_ms")),
                                            "_n": ("count", F.col("act_time_ms"))}, keys=["guid"],
                      bounds_from=_raw(spark, data_dir))
    return run.select("record_id", "guid", "run_sum",
                      F.when(F.col("_n") > 0, F.col("run_sum") / F.col("_n")).alias("run_mean"))


def ttl_recent_events(spark: SparkSession, data_dir: str, ttl_ms: int = 4 * SECOND,
                      bucket_ms: int = 3_600_000) -> DataFrame:
    """Per guid, list state whose entries expire ``ttl_ms`` after being written.

    The clock is the arrival time. Each guid is split into arrival-time buckets;
    rows within ``ttl_ms`` of a bucket's end are also copied into the next bucket as
    context, so every live entry of a row is inside the row's own bucket and a hot
    guid is spread over many tasks.
    """
    if bucket_ms < ttl_ms:
        raise ValueError("bucket must be at least as long as the time to live")
    ttl_us = ttl_ms * 1000
    bucket_us = bucket_ms * 1000
    acts = _actions(spark, data_dir, ["guid", "event_id", "received_at"])
    acts = acts.withColumn("_t", F.unix_micros("received_at")).withColumn("_b", F.floor(F.col("_t") / bucket_us))
    spill = F.col("_t") >= (F.col("_b") + 1) * bucket_us - ttl_us
    homes = acts.withColumn("_home", F.lit(True))
    context = acts.where(spill).withColumn("_b", F.col("_b") + 1).withColumn("_home", F.lit(False))
    both = homes.unionByName(context)
    live = (Window.partitionBy("guid", "_b").orderBy("_t")
                  .rangeBetween(-(ttl_us - 1), 0))
    listed = both.withColumn("_l", F.collect_list(F.struct("record_id", "event_id")).over(live))
    mine = listed.where("_home")
    recent = F.transform(
        F.array_sort(F.filter("_l", lambda e: e["record_id"] <= F.col("record_id"))),
        lambda e: e["event_id"])
    return mine.select("record_id", "guid", recent.alias("recent"))


def recoverable_prev_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per guid, ``previous event id + ':' + upper(current event id)`` in arrival order."""
    acts = _actions(spark, data_dir, ["guid", "event_id"])
    prev = prefix_scan(acts, ["record_id"], {"_prev": ("last", F.col("event_id"))}, keys=["guid"],
                       inclusive=False, bounds_from=_raw(spark, data_dir))
    return prev.select("record_id", "guid",
                       F.concat(F.coalesce("_prev", F.lit("")), F.lit(":"), F.upper("event_id")).alias("value"))


def running_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every action, the exact number of distinct guids seen so far in arrival order.

    Each guid's first action is found with a grouped ``min`` (partial aggregation
    handles hot guids); the distinct count so far is then a global running sum of
    first-seen markers, unioned in front of the actions.
    """
    acts = _actions(spark, data_dir, ["guid"])
    firsts = acts.groupBy("guid").agg(F.min("record_id").alias("record_id"))
    marks = firsts.select("record_id", "guid", F.lit(1).alias("_first"), F.lit(0).alias("_kind"))
    rows = acts.select("record_id", "guid", F.lit(0).alias("_first"), F.lit(1).alias("_kind"))
    scanned = prefix_scan(marks.unionByName(rows), ["record_id", "_kind"], {"uv": ("sum", F.col("_first"))},
                          bounds_from=_raw(spark, data_dir))
    return scanned.where(F.col("_kind") == 1).select("record_id", "guid", F.col("uv").cast("long").alias("uv"))


def _sum_act(c="act_time_ms"):
    return F.sum(c).alias("sum_act_time")


def count_window_tumble(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Per guid, one window per ``size`` actions in arrival order; incomplete windows do not fire."""
    acts = number_rows(_actions(spark, data_dir, ["guid", "act_time_ms"]), "record_id", keys=["guid"],
                       bounds_from=_raw(spark, data_dir))
    return tumbling_count_windows(
        acts, size, ["guid"],
        [F.min("record_id").alias("first_record_id"), F.max("record_id").alias("last_record_id"), _sum_act()])


def count_window_slide(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 2) -> DataFrame:
    """Per guid, every ``slide`` actions, aggregate the last ``size`` actions."""
    acts = number_rows(_actions(spark, data_dir, ["guid", "act_time_ms"]), "record_id", keys=["guid"],
                       bounds_from=_raw(spark, data_dir))
    return sliding_count_windows(
        acts, size, slide, ["guid"],
        [F.min("record_id").alias("first_record_id"), F.max("record_id").alias("last_record_id"),
         F.count(F.lit(1)).alias("cnt"), _sum_act()])


def count_window_global(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 2) -> DataFrame:
    """Count windows over all actions without a key: tumbling and sliding."""
    acts = with_previous(number_rows(_actions(spark, data_dir, ["guid", "act_time_ms"]), "record_id",
                                     bounds_from=_raw(spark, data_dir)), "guid", size)
    aggs = [F.min("record_id").alias("first_record_id"), F.max("record_id").alias("last_record_id"),
            F.count(F.lit(1)).alias("cnt"), _sum_act()]
    in_tumbling = distinct_values("guid", (F.col("window_no") - 1) * size + 1).alias("users")
    in_sliding = distinct_values("guid", F.col("end_no") - size + 1).alias("users")
    tumbling = (tumbling_count_windows(acts, size, [], [*aggs, in_tumbling])
                .select(F.lit("tumble").alias("kind"), (F.col("window_no") * size).alias("end_no"),
                        "first_record_id", "last_record_id", "cnt", "sum_act_time", "users"))
    sliding = (sliding_count_windows(acts, size, slide, [], [*aggs, in_sliding])
               .select(F.lit("slide").alias("kind"), "end_no", "first_record_id", "last_record_id", "cnt",
                       "sum_act_time", "users"))
    return tumbling.unionByName(sliding)


def unpaid_order_reminders(spark: SparkSession, data_dir: str, delay_ms: int = 30 * SECOND) -> DataFrame:
    """Reminders due ``delay_ms`` after each order unless a payment cancels the latest order first.

    Per guid in (time, record id) order, a payment finds the latest earlier order
    with a running ``last``; it cancels that order when the reminder is due after
    the payment. Orders never cancelled are returned.
    """
    rows = _actions(spark, data_dir, ["guid", "event_id", "ts_ms"],
                    F.col("event_id").isin("submitOrder", "payOrder"))
    is_order = F.col("event_id") == "submitOrder"
    latest = prefix_scan(rows, ["ts_ms", "record_id"],
                         {"_order": ("last", F.when(is_order, F.struct("ts_ms", "record_id")))}, keys=["guid"],
                         bounds_from=_raw(spark, data_dir, "ts_ms"))
    cancelled = (latest.where((F.col("event_id") == "payOrder") & F.col("_order").isNotNull()
                              & (F.col("_order.ts_ms") + delay_ms > F.col("ts_ms")))
                       .select(F.col("_order.record_id").alias("record_id")).distinct())
    orders = rows.where(is_order).join(cancelled, "record_id", "left_anti")
    return orders.select("guid", F.col("record_id").alias("order_record_id"), ms_ts(F.col("ts_ms")).alias("order_time"),
                         ms_ts(F.col("ts_ms") + delay_ms).alias("remind_at"))


_ACTIONS_SQL = "SELECT DISTINCT ON (record_id) * FROM app_events"

EVENT_RUNNING_COUNT_SQL = f"""
SELECT record_id, event_id, count(*) OVER (PARTITION BY event_id ORDER BY record_id) AS cnt FROM ({_ACTIONS_SQL})
"""

SESSION_HISTORY_CONCAT_SQL = f"""
SELECT record_id, session_id,
       string_agg(event_id, ',') OVER (PARTITION BY session_id ORDER BY record_id) AS history,
       count(*) OVER (PARTITION BY session_id ORDER BY record_id)::INTEGER AS len
FROM ({_ACTIONS_SQL})
"""

PAGE_LAST_VISIT_MAP_SQL = f"""
WITH a AS (SELECT guid, properties['pageId'] AS page, arg_max(ts_ms, record_id) AS ts
           FROM ({_ACTIONS_SQL}) WHERE properties['pageId'] IS NOT NULL GROUP BY 1, 2)
SELECT guid, map_from_entries(list((page, ts))) AS pages, count(*)::INTEGER AS page_cnt FROM a GROUP BY guid
"""

RUNNING_SUM_MEAN_SQL = f"""
SELECT record_id, guid, sum(act_time_ms) OVER w AS run_sum,
       sum(act_time_ms) OVER w / nullif(count(act_time_ms) OVER w, 0) AS run_mean
FROM ({_ACTIONS_SQL}) WINDOW w AS (PARTITION BY guid ORDER BY record_id)
"""

TTL_RECENT_EVENTS_SQL = f"""
WITH a AS ({_ACTIONS_SQL})
SELECT x.record_id, x.guid, list(y.event_id ORDER BY y.record_id) AS recent
FROM a x JOIN a y ON x.guid = y.guid AND y.record_id <= x.record_id
 AND epoch_us(x.received_at) - epoch_us(y.received_at) < 4000000
GROUP BY x.record_id, x.guid
"""

RECOVERABLE_PREV_VALUE_SQL = f"""
SELECT record_id, guid,
       coalesce(lag(event_id) OVER (PARTITION BY guid ORDER BY record_id), '') || ':' || upper(event_id) AS value
FROM ({_ACTIONS_SQL})
"""

RUNNING_UNIQUE_USERS_SQL = f"""
WITH a AS ({_ACTIONS_SQL}), f AS (SELECT guid, min(record_id) AS fr FROM a GROUP BY guid)
SELECT a.record_id, a.guid, (SELECT count(*) FROM f WHERE f.fr <= a.record_id) AS uv FROM a
"""

COUNT_WINDOW_TUMBLE_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY guid ORDER BY record_id) AS k FROM ({_ACTIONS_SQL}))
SELECT guid, ceil(k / 10)::BIGINT AS window_no, min(record_id) AS first_record_id, max(record_id) AS last_record_id,
       sum(act_time_ms) AS sum_act_time
FROM n GROUP BY guid, ceil(k / 10) HAVING count(*) = 10
"""

COUNT_WINDOW_SLIDE_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY guid ORDER BY record_id) AS k FROM ({_ACTIONS_SQL}))
SELECT e.guid, e.k AS end_no, min(x.record_id) AS first_record_id, max(x.record_id) AS last_record_id,
       count(*) AS cnt, sum(x.act_time_ms) AS sum_act_time
FROM n e JOIN n x ON x.guid = e.guid AND x.k BETWEEN e.k - 9 AND e.k
WHERE e.k % 2 = 0 GROUP BY e.guid, e.k
"""

COUNT_WINDOW_GLOBAL_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (ORDER BY record_id) AS k FROM ({_ACTIONS_SQL}))
SELECT 'tumble' AS kind, ceil(k / 10)::BIGINT * 10 AS end_no, min(record_id) AS first_record_id,
       max(record_id) AS last_record_id, count(*) AS cnt, sum(act_time_ms) AS sum_act_time,
       count(DISTINCT guid) AS users
FROM n GROUP BY ceil(k / 10) HAVING count(*) = 10
UNION ALL
SELECT 'slide', e.k, min(x.record_id), max(x.record_id), count(*), sum(x.act_time_ms), count(DISTINCT x.guid)
FROM n e JOIN n x ON x.k BETWEEN e.k - 9 AND e.k WHERE e.k % 2 = 0 GROUP BY e.k
"""

UNPAID_ORDER_REMINDERS_SQL = f"""
WITH a AS (SELECT * FROM ({_ACTIONS_SQL}) WHERE event_id IN ('submitOrder', 'payOrder')),
p AS (SELECT *, max(CASE WHEN event_id = 'submitOrder' THEN (ts_ms, record_id) END)
                OVER (PARTITION BY guid ORDER BY ts_ms, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS o
      FROM a),
c AS (SELECT DISTINCT o[2] AS rid FROM p WHERE event_id = 'payOrder' AND o IS NOT NULL AND o[1] + 30000 > ts_ms)
SELECT guid, record_id AS order_record_id, make_timestamp(ts_ms * 1000) AS order_time,
       make_timestamp((ts_ms + 30000) * 1000) AS remind_at
FROM a WHERE event_id = 'submitOrder' AND record_id NOT IN (SELECT rid FROM c)
"""
