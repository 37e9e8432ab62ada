"""Joins between add-to-cart, order and payment actions, and profile lookups.

Window joins use ``(guid, window_start)`` as the equi-join key, so a hot guid is
split by window. Interval and time-bounded joins add a time bucket to the key
(see ``operators.joins.interval_join``). Orders meet payments on the order id.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import tables
from eventide.functions.time import ms_ts
from eventide.operators.joins import cogroup_apply, interval_join
from eventide.operators.windows import tumble

SECOND = 1000
HOUR_US = 3_600_000_000


def _side(spark, data_dir, event_id, columns=("guid", "ts_ms"), derived=None) -> DataFrame:
    return tables.app_events(spark, data_dir, ["event_id", *columns], F.col("event_id") == event_id, derived)


def _windowed_sides(spark, data_dir):
    left = tumble(_side(spark, data_dir, "addcart"), "ts_ms", 10 * SECOND, "ws", "we")
    right = tumble(_side(spark, data_dir, "submitOrder"), "ts_ms", 10 * SECOND, "ws", "we")
    lsel = left.select("guid", "ws", "we", F.col("record_id").alias("left_record_id"),
                       F.col("ts_ms").alias("left_ts_ms"), F.col("event_id").alias("left_event_id"))
    rsel = right.select("guid", "ws", F.col("record_id").alias("right_record_id"),
                        F.col("ts_ms").alias("right_ts_ms"), F.col("event_id").alias("right_event_id"))
    return lsel, rsel


def window_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-to-cart and order actions of one guid in the same 10 s tumbling window."""
    left, right = _windowed_sides(spark, data_dir)
    return (left.join(right, ["guid", "ws"])
                .select("guid", ms_ts(F.col("ws")).alias("window_start"), ms_ts(F.col("we")).alias("window_end"),
                        "left_record_id", "left_ts_ms", "right_record_id", "right_ts_ms"))


def window_join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer window join of add-to-cart and order actions by guid."""
    left, right = _windowed_sides(spark, data_dir)
    return (left.join(right, ["guid", "ws"], "full")
                .select("guid", ms_ts(F.col("ws")).alias("window_start"), "left_record_id", "right_record_id"))


def window_join_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-to-cart actions with an order by the same guid in their window."""
    left, right = _windowed_sides(spark, data_dir)
    return (left.join(right.select("guid", "ws"), ["guid", "ws"], "left_semi")
                .select(F.col("left_record_id").alias("record_id"), "guid",
                        ms_ts(F.col("ws")).alias("window_start"), F.col("left_ts_ms").alias("ts_ms")))


def window_join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-to-cart actions with no order by the same guid in their window."""
    left, right = _windowed_sides(spark, data_dir)
    return (left.join(right.select("guid", "ws"), ["guid", "ws"], "left_anti")
                .select(F.col("left_record_id").alias("record_id"), "guid",
                        ms_ts(F.col("ws")).alias("window_start"), F.col("left_ts_ms").alias("ts_ms")))


def interval_join_actions(spark: SparkSession, data_dir: str, before_ms: int = 2 * SECOND) -> DataFrame:
    """Each order with the add-to-cart actions of its guid at most ``before_ms`` earlier."""
    left = _side(spark, data_dir, "addcart").select(
        "guid", F.col("record_id").alias("left_record_id"), F.col("ts_ms").alias("left_ts_ms"))
    right = _side(spark, data_dir, "submitOrder").select(
        F.col("guid").alias("r_guid"), F.col("record_id").alias("right_record_id"), F.col("ts_ms").alias("right_ts_ms"))
    joined = interval_join(left, right.withColumnRenamed("r_guid", "guid"), ["guid"], "left_ts_ms", "right_ts_ms",
                           -before_ms, 0)
    return joined.select(left["guid"], "left_record_id", "left_ts_ms", "right_record_id", "right_ts_ms")


def regular_join_ttl(spark: SparkSession, data_dir: str, ttl_us: int = HOUR_US) -> DataFrame:
    """Equi-join by guid of add-to-cart and order actions, keeping state one hour of arrival time."""
    cols = ("guid", "received_at")
    left = _side(spark, data_dir, "addcart", cols).select(
        "guid", F.col("record_id").alias("left_record_id"), F.col("received_at").alias("left_received_at"),
        F.unix_micros("received_at").alias("_lt"))
    right = _side(spark, data_dir, "submitOrder", cols).select(
        "guid", F.col("record_id").alias("right_record_id"), F.col("received_at").alias("right_received_at"),
        F.unix_micros("received_at").alias("_rt"))
    joined = interval_join(left, right, ["guid"], "_lt", "_rt", -ttl_us, ttl_us)
    return joined.select(left["guid"], "left_record_id", "right_record_id", "left_received_at", "right_received_at")


def order_payment_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with their payments by order id; unpaid orders keep null payment columns."""
    oid = {"order_id": F.col("properties").getItem("orderId")}
    orders = _side(spark, data_dir, "submitOrder", ("guid", "ts_ms"), oid).select(
        "order_id", "guid", F.col("record_id").alias("order_record_id"), F.col("ts_ms").alias("order_ts_ms"))
    pays = (_side(spark, data_dir, "payOrder", ("ts_ms",), oid).where(F.col("order_id").isNotNull())
            .select("order_id", F.col("record_id").alias("pay_record_id"), F.col("ts_ms").alias("pay_ts_ms")))
    # orders without an id match nothing; they bypass the join instead of all hashing
    # to one shuffle partition
    matched = orders.where(F.col("order_id").isNotNull()).join(pays, "order_id", "left")
    unmatched = orders.where(F.col("order_id").isNull()).select(
        "*", F.lit(None).cast("long").alias("pay_record_id"), F.lit(None).cast("long").alias("pay_ts_ms"))
    cols = ["order_id", "guid", "order_record_id", "order_ts_ms", "pay_record_id", "pay_ts_ms"]
    return matched.select(*cols).unionByName(unmatched.select(*cols))


def cogroup_window_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per guid and 10 s window, add-to-cart actions left-joined to order actions.

    Expressed as a native left outer join on ``(guid, window)``; windows holding only
    orders give nothing. ``cogroup_left_join`` is the same result through a
    user function over both sides' rows.
    """
    left, right = _windowed_sides(spark, data_dir)
    return (left.join(right, ["guid", "ws"], "left")
                .select("guid", ms_ts(F.col("ws")).alias("window_start"), "left_record_id", "left_event_id",
                        "right_record_id", "right_event_id"))


COGROUP_SCHEMA = ("guid long, window_start timestamp, left_record_id long, left_event_id string, "
                  "right_record_id long, right_event_id string")


def left_join_rows(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """User function for one (guid, window): every left row with each right row, or alone."""
    cols = ["guid", "window_start", "left_record_id", "left_event_id", "right_record_id", "right_event_id"]
    if left.empty:
        return pd.DataFrame(columns=cols)
    r = right[["right_record_id", "right_event_id"]]
    if r.empty:
        out = left.assign(right_record_id=pd.NA, right_event_id=None)
    else:
        out = left.merge(r, how="cross")
    out["window_start"] = pd.to_datetime(out["ws"], unit="ms", utc=True)
    return out[cols]


def cogroup_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """``cogroup_window_left_join`` through ``cogroup_apply`` and a pandas function."""
    left, right = _windowed_sides(spark, data_dir)
    return cogroup_apply(left.select("guid", "ws", "left_record_id", "left_event_id"),
                         right.select("guid", "ws", "right_record_id", "right_event_id"),
                         ["guid", "ws"], left_join_rows, COGROUP_SCHEMA)


def lookup_user_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions enriched with the stored profile of their guid; actions without one are dropped."""
    acts = tables.app_events(spark, data_dir, ["guid", "event_id", "ts_ms"])
    users = tables.read(spark, data_dir, "user_profiles", ["guid", "name", "gender", "city"])
    return acts.join(users, "guid").select("record_id", "guid", "event_id", "ts_ms", "name", "gender", "city")


_SIDES_SQL = """
l AS (SELECT DISTINCT record_id, guid, ts_ms, event_id, floor(ts_ms / 10000)::BIGINT * 10000 AS ws
      FROM app_events WHERE event_id = 'addcart'),
r AS (SELECT DISTINCT record_id, guid, ts_ms, event_id, floor(ts_ms / 10000)::BIGINT * 10000 AS ws
      FROM app_events WHERE event_id = 'submitOrder')
"""

WINDOW_JOIN_INNER_SQL = f"""
WITH {_SIDES_SQL}
SELECT l.guid, make_timestamp(l.ws * 1000) AS window_start, make_timestamp((l.ws + 10000) * 1000) AS window_end,
       l.record_id AS left_record_id, l.ts_ms AS left_ts_ms, r.record_id AS right_record_id, r.ts_ms AS right_ts_ms
FROM l JOIN r ON l.guid = r.guid AND l.ws = r.ws
"""

WINDOW_JOIN_FULL_SQL = f"""
WITH {_SIDES_SQL}
SELECT coalesce(l.guid, r.guid) AS guid, make_timestamp(coalesce(l.ws, r.ws) * 1000) AS window_start,
       l.record_id AS left_record_id, r.record_id AS right_record_id
FROM l FULL JOIN r ON l.guid = r.guid AND l.ws = r.ws
"""

WINDOW_JOIN_SEMI_SQL = f"""
WITH {_SIDES_SQL}
SELECT record_id, guid, make_timestamp(ws * 1000) AS window_start, ts_ms FROM l
WHERE EXISTS (SELECT 1 FROM r WHERE r.guid = l.guid AND r.ws = l.ws)
"""

WINDOW_JOIN_ANTI_SQL = f"""
WITH {_SIDES_SQL}
SELECT record_id, guid, make_timestamp(ws * 1000) AS window_start, ts_ms FROM l
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.guid = l.guid AND r.ws = l.ws)
"""

INTERVAL_JOIN_ACTIONS_SQL = f"""
WITH {_SIDES_SQL}
SELECT l.guid, l.record_id AS left_record_id, l.ts_ms AS left_ts_ms, r.record_id AS right_record_id,
       r.ts_ms AS right_ts_ms
FROM l JOIN r ON l.guid = r.guid AND l.ts_ms BETWEEN r.ts_ms - 2000 AND r.ts_ms
"""

REGULAR_JOIN_TTL_SQL = """
WITH l AS (SELECT DISTINCT record_id, guid, received_at FROM app_events WHERE event_id = 'addcart'),
r AS (SELECT DISTINCT record_id, guid, received_at FROM app_events WHERE event_id = 'submitOrder')
SELECT l.guid, l.record_id AS left_record_id, r.record_id AS right_record_id,
       l.received_at AS left_received_at, r.received_at AS right_received_at
FROM l JOIN r ON l.guid = r.guid AND abs(epoch_us(l.received_at) - epoch_us(r.received_at)) <= 3600000000
"""

ORDER_PAYMENT_LEFT_JOIN_SQL = """
WITH o AS (SELECT DISTINCT record_id, guid, ts_ms, properties['orderId'] AS oid FROM app_events WHERE event_id = 'submitOrder'),
p AS (SELECT DISTINCT record_id, ts_ms, properties['orderId'] AS oid FROM app_events WHERE event_id = 'payOrder')
SELECT o.oid AS order_id, o.guid, o.record_id AS order_record_id, o.ts_ms AS order_ts_ms,
       p.record_id AS pay_record_id, p.ts_ms AS pay_ts_ms
FROM o LEFT JOIN p ON o.oid = p.oid
"""

COGROUP_WINDOW_LEFT_JOIN_SQL = f"""
WITH {_SIDES_SQL}
SELECT l.guid, make_timestamp(l.ws * 1000) AS window_start, l.record_id AS left_record_id, l.event_id AS left_event_id,
       r.record_id AS right_record_id, r.event_id AS right_event_id
FROM l LEFT JOIN r ON l.guid = r.guid AND l.ws = r.ws
"""

LOOKUP_USER_JOIN_SQL = """
SELECT a.record_id, a.guid, a.event_id, a.ts_ms, u.name, u.gender, u.city
FROM (SELECT DISTINCT record_id, guid, event_id, ts_ms FROM app_events) a JOIN user_profiles u ON a.guid = u.guid
"""
