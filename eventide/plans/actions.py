"""Clickstream aggregates over app actions: page views, event-time windows, sessions
and audience overlap.

Actions are read with only the needed columns, filtered before redelivered copies
are removed (copies are identical, so the order does not matter), and aggregated
with built-in functions that combine partially before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import tables
from eventide.functions.time import ms_ts
from eventide.operators.prefix import prefix_scan
from eventide.operators.ranking import top_n
from eventide.operators.sessions import assign_sessions
from eventide.operators.windows import hop, tumble, window_cols

SECOND = 1000
MINUTE = 60 * SECOND


def page() -> "F.Column":
    """The page id property of an action."""
    return F.col("properties").getItem("pageId")


def _actions(spark, data_dir, columns, where=None, derived=None) -> DataFrame:
    return tables.app_events(spark, data_dir, columns, where, derived)


def page_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page loads per page id (exact ``pageload`` spelling; copies count once)."""
    loads = _actions(spark, data_dir, [], (F.col("event_id") == "pageload") & page().isNotNull(),
                     {"page_id": page()})
    return loads.groupBy("page_id").agg(F.count(F.lit(1)).alias("views"))


def addcart_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-to-cart count per page in 10-minute windows sliding every 5 minutes."""
    carts = _actions(spark, data_dir, ["ts_ms"], (F.col("event_id") == "addcart") & page().isNotNull(),
                     {"page_id": page()})
    windowed = hop(carts, "ts_ms", 10 * MINUTE, 5 * MINUTE)
    return (windowed.groupBy("page_id", "window_start_ms", "window_end_ms").agg(F.count(F.lit(1)).alias("cnt"))
                    .select("page_id", *window_cols(), "cnt"))


def timed_action_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per guid, count and mean time spent in 30 s windows sliding every 10 s."""
    acts = _actions(spark, data_dir, ["guid", "ts_ms", "act_time_ms"])
    windowed = hop(acts, "ts_ms", 30 * SECOND, 10 * SECOND)
    return (windowed.groupBy("guid", "window_start_ms", "window_end_ms")
                    .agg(F.count(F.lit(1)).alias("cnt"), F.avg("act_time_ms").alias("avg_act_time"))
                    .select("guid", *window_cols(), "cnt", "avg_act_time"))


def window_sum_max_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per guid and sliding 30 s window: sum, max and the first action holding the max."""
    acts = _actions(spark, data_dir, ["guid", "event_id", "ts_ms", "act_time_ms"],
                    F.col("act_time_ms").isNotNull())
    windowed = hop(acts, "ts_ms", 30 * SECOND, 10 * SECOND)
    best = F.max_by(F.struct("record_id", "event_id"), F.struct(F.col("act_time_ms"), -F.col("record_id")))
    return (windowed.groupBy("guid", "window_start_ms", "window_end_ms")
                    .agg(F.sum("act_time_ms").alias("sum_act_time"), F.max("act_time_ms").alias("max_act_time"),
                         best.alias("_best"))
                    .select("guid", *window_cols(), "sum_act_time", "max_act_time",
                            F.col("_best.record_id").alias("max_record_id"),
                            F.col("_best.event_id").alias("max_event_id")))


def longest_actions_per_window(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` longest actions per guid and sliding 30 s window."""
    acts = _actions(spark, data_dir, ["guid", "event_id", "ts_ms", "act_time_ms"],
                    F.col("act_time_ms").isNotNull())
    windowed = hop(acts, "ts_ms", 30 * SECOND, 10 * SECOND)
    ranked = top_n(windowed, ["guid", "window_start_ms"], [F.col("act_time_ms").desc(), F.col("record_id")], n)
    return ranked.select("guid", *window_cols(), "rn", "record_id", "event_id", "act_time_ms")


def top_event_types_by_mean(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Per page and sliding 30 s window, the ``n`` event ids with the highest mean time spent."""
    acts = _actions(spark, data_dir, ["event_id", "ts_ms", "act_time_ms"],
                    page().isNotNull() & F.col("act_time_ms").isNotNull(), {"page_id": page()})
    windowed = hop(acts, "ts_ms", 30 * SECOND, 10 * SECOND)
    per_type = (windowed.groupBy("page_id", "window_start_ms", "window_end_ms", "event_id")
                        .agg(F.avg("act_time_ms").alias("avg_act_time"), F.count(F.lit(1)).alias("cnt")))
    ranked = top_n(per_type, ["page_id", "window_start_ms"],
                   [F.col("avg_act_time").desc(), F.col("event_id")], n)
    return ranked.select("page_id", *window_cols(), "rn", "event_id", "avg_act_time", "cnt")


def window_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per guid and 10 s tumbling window, the event ids ordered by time, then record id."""
    acts = tumble(_actions(spark, data_dir, ["guid", "event_id", "ts_ms"]), "ts_ms", 10 * SECOND)
    grouped = (acts.groupBy("guid", "window_start_ms", "window_end_ms")
                   .agg(F.sort_array(F.collect_list(F.struct("ts_ms", "record_id", "event_id"))).alias("_rows")))
    return grouped.select("guid", *window_cols(),
                          F.transform("_rows", lambda r: r["event_id"]).alias("events"),
                          F.size("_rows").cast("long").alias("cnt"))


def ingest_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per guid, counts in 30 s tumbling windows of arrival time (standing in for processing time)."""
    acts = _actions(spark, data_dir, ["guid", "ts_ms", "received_at"])
    acts = acts.withColumn("arrive_ms", F.unix_millis("received_at"))
    windowed = tumble(acts, "arrive_ms", 30 * SECOND)
    return (windowed.groupBy("guid", "window_start_ms", "window_end_ms")
                    .agg(F.count(F.lit(1)).alias("cnt"),
                         F.count(F.when(F.col("ts_ms") < F.col("window_start_ms"), 1)).alias("late"))
                    .select("guid", *window_cols(), "cnt", "late"))


def guid_sessions(spark: SparkSession, data_dir: str, gap_ms: int = 30 * SECOND) -> DataFrame:
    """Per guid, sessions split where the gap between actions exceeds ``gap_ms``."""
    acts = _actions(spark, data_dir, ["guid", "ts_ms"])
    sess = assign_sessions(acts, "ts_ms", "record_id", gap_ms, keys=["guid"],
                           bounds_from=tables.read(spark, data_dir, "app_events", ["ts_ms"]))
    return (sess.groupBy("guid", "session_start_ms")
                .agg(F.max("ts_ms").alias("_last"), F.count(F.lit(1)).alias("cnt"))
                .select("guid", ms_ts(F.col("session_start_ms")).alias("session_start"),
                        ms_ts(F.col("_last") + gap_ms).alias("session_end"), "cnt"))


def global_sessions(spark: SparkSession, data_dir: str, gap_ms: int = 30 * SECOND) -> DataFrame:
    """Sessions over all actions regardless of guid, split where the gap exceeds ``gap_ms``."""
    acts = _actions(spark, data_dir, ["guid", "ts_ms"])
    sess = assign_sessions(acts, "ts_ms", "record_id", gap_ms,
                           bounds_from=tables.read(spark, data_dir, "app_events", ["ts_ms"]))
    return (sess.groupBy("session_start_ms")
                .agg(F.max("ts_ms").alias("_last"), F.count(F.lit(1)).alias("cnt"),
                     F.count_distinct("guid").alias("users"))
                .select(ms_ts(F.col("session_start_ms")).alias("session_start"),
                        ms_ts(F.col("_last") + gap_ms).alias("session_end"), "cnt", "users"))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of event ids: audience sizes, intersection and union of guids.

    Intersections come from a self-join of the distinct ``(guid, event_id)`` pairs on
    guid (a guid contributes at most one row per event id, so no key is hot). The
    list of all event-id pairs is built without a cross join: event ids are numbered
    with a global running count and each one is paired with the higher numbers.
    """
    aud = tables.read(spark, data_dir, "app_events", ["guid", "event_id"]).distinct()
    sizes = aud.groupBy("event_id").agg(F.count(F.lit(1)).alias("users"))
    a, b = aud.alias("a"), aud.alias("b")
    both = (a.join(b, (F.col("a.guid") == F.col("b.guid")) & (F.col("a.event_id") < F.col("b.event_id")))
             .groupBy(F.col("a.event_id").alias("event_a"), F.col("b.event_id").alias("event_b"))
             .agg(F.count(F.lit(1)).alias("both_users")))
    # number event ids 1..n in code-point order; the first character orders the buckets
    numbered = prefix_scan(sizes.withColumn("_c0", F.ascii("event_id")), ["_c0", "event_id"],
                           {"_no": ("count", F.lit(1))}).drop("_c0")
    n_events = sizes.count()
    partners = F.when(F.col("_no") < n_events, F.sequence(F.col("_no") + 1, F.lit(n_events).cast("long")))
    pairs = (numbered.select(F.col("event_id").alias("event_a"), F.col("users").alias("a_users"),
                             F.explode(partners).alias("_no"))
                     .join(numbered.select("_no", F.col("event_id").alias("event_b"), F.col("users").alias("b_users")),
                           "_no")
                     .drop("_no"))
    return (pairs.join(both, ["event_a", "event_b"], "left")
                 .select("event_a", "event_b", "a_users", "b_users",
                         F.coalesce("both_users", F.lit(0)).alias("both_users"),
                         (F.col("a_users") + F.col("b_users") - F.coalesce("both_users", F.lit(0))).alias("any_users")))


# DuckDB statements stating each result over the raw tables.
_ACTIONS_SQL = "SELECT DISTINCT ON (record_id) * FROM app_events"

PAGE_VIEW_COUNTS_SQL = f"""
SELECT properties['pageId'] AS page_id, count(DISTINCT record_id) AS views
FROM app_events WHERE event_id = 'pageload' AND properties['pageId'] IS NOT NULL GROUP BY 1
"""

ADDCART_WINDOW_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT record_id, properties['pageId'] AS page_id, ts_ms FROM app_events
           WHERE event_id = 'addcart' AND properties['pageId'] IS NOT NULL),
w AS (SELECT page_id, record_id, floor(ts_ms / 300000)::BIGINT * 300000 - k * 300000 AS ws FROM a, range(0, 2) r(k))
SELECT page_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 600000) * 1000) AS window_end,
       count(DISTINCT record_id) AS cnt
FROM w GROUP BY page_id, ws
"""

TIMED_ACTION_WINDOW_STATS_SQL = f"""
WITH a AS ({_ACTIONS_SQL}),
w AS (SELECT guid, act_time_ms, floor(ts_ms / 10000)::BIGINT * 10000 - k * 10000 AS ws FROM a, range(0, 3) r(k))
SELECT guid, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 30000) * 1000) AS window_end,
       count(*) AS cnt, avg(act_time_ms) AS avg_act_time
FROM w GROUP BY guid, ws
"""

WINDOW_SUM_MAX_ROWS_SQL = f"""
WITH a AS (SELECT * FROM ({_ACTIONS_SQL}) WHERE act_time_ms IS NOT NULL),
w AS (SELECT a.*, floor(ts_ms / 10000)::BIGINT * 10000 - k * 10000 AS ws FROM a, range(0, 3) r(k)),
r AS (SELECT *, row_number() OVER (PARTITION BY guid, ws ORDER BY act_time_ms DESC, record_id) AS rn,
             sum(act_time_ms) OVER (PARTITION BY guid, ws) AS s FROM w)
SELECT guid, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 30000) * 1000) AS window_end,
       s AS sum_act_time, act_time_ms AS max_act_time, record_id AS max_record_id, event_id AS max_event_id
FROM r WHERE rn = 1
"""

LONGEST_ACTIONS_PER_WINDOW_SQL = f"""
WITH a AS (SELECT * FROM ({_ACTIONS_SQL}) WHERE act_time_ms IS NOT NULL),
w AS (SELECT a.*, floor(ts_ms / 10000)::BIGINT * 10000 - k * 10000 AS ws FROM a, range(0, 3) r(k)),
r AS (SELECT *, row_number() OVER (PARTITION BY guid, ws ORDER BY act_time_ms DESC, record_id) AS rn FROM w)
SELECT guid, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 30000) * 1000) AS window_end,
       rn, record_id, event_id, act_time_ms
FROM r WHERE rn <= 2
"""

TOP_EVENT_TYPES_BY_MEAN_SQL = f"""
WITH a AS (SELECT *, properties['pageId'] AS page_id FROM ({_ACTIONS_SQL})
           WHERE act_time_ms IS NOT NULL AND properties['pageId'] IS NOT NULL),
w AS (SELECT a.*, floor(ts_ms / 10000)::BIGINT * 10000 - k * 10000 AS ws FROM a, range(0, 3) r(k)),
g AS (SELECT page_id, ws, event_id, avg(act_time_ms) AS avg_act_time, count(*) AS cnt FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY page_id, ws ORDER BY avg_act_time DESC, event_id) AS rn FROM g)
SELECT page_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 30000) * 1000) AS window_end,
       rn, event_id, avg_act_time, cnt
FROM r WHERE rn <= 2
"""

WINDOW_EVENT_SEQUENCE_SQL = f"""
WITH a AS ({_ACTIONS_SQL}), w AS (SELECT *, floor(ts_ms / 10000)::BIGINT * 10000 AS ws FROM a)
SELECT guid, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       list(event_id ORDER BY ts_ms, record_id) AS events, count(*) AS cnt
FROM w GROUP BY guid, ws
"""

INGEST_TIME_WINDOWS_SQL = f"""
WITH a AS ({_ACTIONS_SQL}), w AS (SELECT *, floor(epoch_ms(received_at) / 30000)::BIGINT * 30000 AS ws FROM a)
SELECT guid, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 30000) * 1000) AS window_end,
       count(*) AS cnt, count(*) FILTER (WHERE ts_ms < ws) AS late
FROM w GROUP BY guid, ws
"""

GUID_SESSIONS_SQL = f"""
WITH a AS ({_ACTIONS_SQL}),
g AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY guid ORDER BY ts_ms, record_id) <= 30000
                     THEN 0 ELSE 1 END AS s FROM a),
n AS (SELECT *, sum(s) OVER (PARTITION BY guid ORDER BY ts_ms, record_id) AS sid FROM g)
SELECT guid, make_timestamp(min(ts_ms) * 1000) AS session_start, make_timestamp((max(ts_ms) + 30000) * 1000) AS session_end,
       count(*) AS cnt
FROM n GROUP BY guid, sid
"""

GLOBAL_SESSIONS_SQL = f"""
WITH a AS ({_ACTIONS_SQL}),
g AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (ORDER BY ts_ms, record_id) <= 30000 THEN 0 ELSE 1 END AS s FROM a),
n AS (SELECT *, sum(s) OVER (ORDER BY ts_ms, record_id) AS sid FROM g)
SELECT make_timestamp(min(ts_ms) * 1000) AS session_start, make_timestamp((max(ts_ms) + 30000) * 1000) AS session_end,
       count(*) AS cnt, count(DISTINCT guid) AS users
FROM n GROUP BY sid
"""

AUDIENCE_OVERLAP_SQL = """
WITH d AS (SELECT DISTINCT guid, event_id FROM app_events),
s AS (SELECT event_id, count(*) AS users FROM d GROUP BY 1),
p AS (SELECT a.event_id AS event_a, b.event_id AS event_b, a.users AS a_users, b.users AS b_users
      FROM s a JOIN s b ON a.event_id < b.event_id),
i AS (SELECT x.event_id AS event_a, y.event_id AS event_b, count(*) AS both_users
      FROM d x JOIN d y ON x.guid = y.guid AND x.event_id < y.event_id GROUP BY 1, 2)
SELECT p.*, coalesce(i.both_users, 0) AS both_users, a_users + b_users - coalesce(i.both_users, 0) AS any_users
FROM p LEFT JOIN i USING (event_a, event_b)
"""
