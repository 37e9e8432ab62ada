"""Broker message jobs: decoding keyed messages, headers, replaying offset ranges,
merging topic events with collector actions, and a partitioned JSON table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide import tables
from eventide.functions.time import ms_ts, utc_day, utc_hour
from eventide.operators.lateness import with_least_clock
from eventide.session import work_dir
from eventide.sinks.files import mark_partitions_done, write_partitioned
from eventide.sources.broker import decode_json, headers_map, utf8

KEYED = "keyed-actions"
APP_LOG = "app-log"
APP_LOG_SCHEMA = "guid long, sessionId string, eventId string, eventTs long, properties map<string,string>"


def keyed_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed action messages with the JSON key and JSON value decoded into one row."""
    recs = tables.broker_records(spark, data_dir, KEYED, ["key", "value", "partition", "offset"])
    k = decode_json(utf8("key"), "k1 int, k2 int")
    v = decode_json(utf8("value"), "guid long, eventId string, eventTime long, pageId string")
    return recs.select("partition", "offset", k["k1"].alias("k1"), k["k2"].alias("k2"), v["guid"].alias("guid"),
                       v["eventId"].alias("event_id"), ms_ts(v["eventTime"]).alias("event_time"),
                       v["pageId"].alias("page_id"))


def message_headers_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset, partition, timestamp and headers (last value per key) as columns."""
    recs = tables.broker_records(spark, data_dir, KEYED, ["partition", "offset", "timestamp", "headers"])
    return recs.select("partition", "offset", F.col("timestamp").alias("msg_time"), headers_map("headers").alias("headers"),
                       F.when(F.col("headers").isNull(), 0).otherwise(F.size("headers")).alias("header_count"))


def topic_replay_range(spark: SparkSession, data_dir: str, topic: str = APP_LOG, partitions=(0, 1),
                       skip: int = 100, length: int = 1000) -> DataFrame:
    """Replay chosen partitions from ``first offset + skip`` (inclusive) for ``length`` offsets.

    The start offsets come from a grouped ``min`` over the chosen partitions (one
    row per partition, so broadcasting it is bounded by the partition list).
    """
    recs = tables.broker_records(spark, data_dir, topic).where(F.col("partition").isin(list(partitions)))
    bounds = recs.groupBy("partition").agg((F.min("offset") + skip).alias("_s"))
    picked = recs.join(F.broadcast(bounds), "partition")
    return (picked.where((F.col("offset") >= F.col("_s")) & (F.col("offset") < F.col("_s") + length))
                  .select("topic", "partition", "offset", "timestamp", "key", "value"))


def app_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """``app-log`` messages with a ``_ok`` flag (a JSON object with guid and eventTs)."""
    recs = tables.broker_records(spark, data_dir, APP_LOG, ["value", "partition", "offset"])
    e = decode_json(utf8("value"), APP_LOG_SCHEMA)
    ok = e["guid"].isNotNull() & e["eventTs"].isNotNull()
    return recs.select("partition", "offset", "value", ok.alias("_ok"),
                       e["guid"].alias("guid"), e["sessionId"].alias("session_id"), e["eventId"].alias("event_id"),
                       ms_ts(e["eventTs"]).alias("event_ts"), e["properties"].alias("properties"))


def union_event_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collector actions and app-log topic events of one shape, duplicates kept."""
    acts = tables.read(spark, data_dir, "app_events", ["guid", "session_id", "event_id", "ts_ms"])
    a = acts.select(F.lit("app_events").alias("source"), "guid", "session_id", "event_id",
                    ms_ts(F.col("ts_ms")).alias("event_ts"))
    b = app_log_events(spark, data_dir).where("_ok").select(
        F.lit(APP_LOG).alias("source"), "guid", "session_id", "event_id", "event_ts")
    return a.unionByName(b)


PARTITIONED_SCHEMA = ("guid long, session_id string, event_id string, event_ts timestamp, "
                      "properties map<string,string>, dt string, hour string")


def partitioned_event_files(spark: SparkSession, data_dir: str, target: str | None = None,
                            quarantine: str | None = None, delay_ms: int | None = None) -> DataFrame:
    """Write app-log events as JSON partitioned by day and hour, mark each partition done, read back.

    Unusable messages go to a quarantine folder. After the table write succeeds, complete hours get a
    ``_SUCCESS`` marker. If more messages will follow, ``delay_ms`` says how long after its end an hour is complete, by the least clock of
    the topic's partitions; late messages that come before are still in it. Without a delay the input has ended, and all hours are complete.
    """
    target = target or work_dir(spark, "partitioned_event_files")
    quarantine = quarantine or work_dir(spark, "partitioned_event_files_quarantine")
    events = app_log_events(spark, data_dir)
    events.where(~F.col("_ok")).select("partition", "offset", "value").write.mode("append").parquet(quarantine)
    good = events.where("_ok").select(
        "guid", "session_id", "event_id", "event_ts", "properties",
        utc_day(F.col("event_ts")).alias("dt"), utc_hour(F.col("event_ts")).alias("hour"))
    write_partitioned(good, target, ["dt", "hour"], "json")
    before = None
    if delay_ms is not None:
        clock = events.where("_ok").groupBy("partition").agg(F.max("event_ts").alias("clock")).agg(F.min("clock").alias("t"))
        limit = F.timestamp_millis(F.unix_millis("t") - delay_ms)
        before = tuple(clock.select(F.coalesce(utc_day(limit), F.lit("")), F.coalesce(utc_hour(limit), F.lit(""))).first())
    mark_partitions_done(spark, target, ["dt", "hour"], before=before)
    return spark.read.schema(PARTITIONED_SCHEMA).json(target)


def event_hour_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each hour of app-log events is complete across all partitions, and how many messages came too late for it.

    An hour is committed by the first message that brings the least clock of the partitions to the hour's end.
    """
    hour_ms = 3_600_000
    recs = tables.broker_records(spark, data_dir, APP_LOG, ["value", "partition", "offset"])
    events = recs.select("partition", "offset", decode_json(utf8("value"), "eventTs long")["eventTs"].alias("t")).where("t is not null")
    place = F.struct("offset", "partition")
    clocked = with_least_clock(events, "partition", "t", ["offset", "partition"], bounds_from=recs.select("offset"))
    reached = clocked.where("watermark_ms is not null").groupBy(F.floor(F.col("watermark_ms") / hour_ms).alias("k")).agg(F.min(place).alias("at"))
    hour = F.floor(F.col("t") / hour_ms)
    hours = events.select(hour.alias("hour")).distinct().withColumn("k", F.col("hour") + 1)
    steps = hours.unionByName(reached, allowMissingColumns=True).groupBy("k").agg(F.max("hour").alias("hour"), F.min("at").alias("at"))
    later = Window.orderBy(F.desc("k")).rangeBetween(Window.unboundedPreceding, 0)  # over one row for each hour
    commits = steps.withColumn("commit", F.min("at").over(later)).where("hour is not null").select("hour", "commit")
    in_time = F.col("commit").isNull() | (place <= F.col("commit"))
    counts = events.withColumn("hour", hour).join(commits, "hour").groupBy("hour", "commit").agg(
        F.count_if(in_time).alias("in_time"), F.count_if(~in_time).alias("late"))
    return counts.select(ms_ts(F.col("hour") * hour_ms).alias("hour_start"), F.col("commit.partition").alias("commit_partition"),
                         F.col("commit.offset").alias("commit_offset"), "in_time", "late")


KEYED_MESSAGE_DECODE_SQL = """
WITH m AS (SELECT "partition", "offset", decode(key) AS k, decode(value) AS v FROM broker_records
           WHERE topic = 'keyed-actions'),
j AS (SELECT "partition", "offset",
             CASE WHEN json_valid(k) AND json_type(CASE WHEN json_valid(k) THEN k END) = 'OBJECT' THEN k END AS kj,
             CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS vj
      FROM m)
SELECT "partition", "offset",
  CASE WHEN json_type(kj, '$.k1') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(kj, '$.k1') AS INTEGER) END AS k1,
  CASE WHEN json_type(kj, '$.k2') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(kj, '$.k2') AS INTEGER) END AS k2,
  CASE WHEN json_type(vj, '$.guid') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(vj, '$.guid') AS BIGINT) END AS guid,
  json_extract_string(vj, '$.eventId') AS event_id,
  CASE WHEN json_type(vj, '$.eventTime') IN ('UBIGINT', 'BIGINT')
       THEN make_timestamp(CAST(json_extract(vj, '$.eventTime') AS BIGINT) * 1000) END AS event_time,
  json_extract_string(vj, '$.pageId') AS page_id
FROM j
"""

MESSAGE_HEADERS_METADATA_SQL = """
SELECT "partition", "offset", "timestamp" AS msg_time,
       coalesce(map_from_entries(
         list_transform(list_distinct(list_transform(headers, lambda h: h.key)),
                        lambda k: struct_pack(key := k, value := list_filter(headers, lambda h: h.key = k)[-1].value))),
         MAP {}) AS headers,
       coalesce(len(headers), 0)::INTEGER AS header_count
FROM broker_records WHERE topic = 'keyed-actions'
"""

TOPIC_REPLAY_RANGE_SQL = """
WITH r AS (SELECT * FROM broker_records WHERE topic = 'app-log' AND "partition" IN (0, 1)),
b AS (SELECT "partition", min("offset") + 100 AS s FROM r GROUP BY 1)
SELECT topic, "partition", "offset", "timestamp", key, value FROM r JOIN b USING ("partition")
WHERE "offset" >= s AND "offset" < s + 1000
"""

UNION_EVENT_STREAMS_SQL = """
SELECT 'app_events' AS source, guid, session_id, event_id, make_timestamp(ts_ms * 1000) AS event_ts FROM app_events
UNION ALL
SELECT 'app-log', CAST(json_extract(v, '$.guid') AS BIGINT), json_extract_string(v, '$.sessionId'),
       json_extract_string(v, '$.eventId'), make_timestamp(CAST(json_extract(v, '$.eventTs') AS BIGINT) * 1000)
FROM (SELECT decode(value) AS v FROM broker_records WHERE topic = 'app-log' AND value IS NOT NULL)
WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.guid') IN ('UBIGINT', 'BIGINT')
  AND json_type(v, '$.eventTs') IN ('UBIGINT', 'BIGINT')
"""

EVENT_HOUR_COMMITS_SQL = """
WITH m AS (SELECT "partition" AS p, "offset" AS o, decode(value) AS v FROM broker_records WHERE topic = 'app-log' AND value IS NOT NULL),
e AS (SELECT p, o, o * 1000 + p AS pos, CAST(json_extract(v, '$.eventTs') AS BIGINT) AS t FROM m
      WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.eventTs') IN ('UBIGINT', 'BIGINT')),
q AS (SELECT p AS q, max(pos) AS last FROM e GROUP BY p),
c AS (SELECT pos, q, last, max(CASE WHEN p = q THEN t END) OVER (PARTITION BY q ORDER BY pos) AS clock FROM e, q),
w AS (SELECT pos, min(clock) FILTER (WHERE pos < last) AS wm FROM c GROUP BY pos HAVING count(clock) = count(*)),
h AS (SELECT DISTINCT t // 3600000 AS h FROM e),
k AS (SELECT h, min(pos) AS pos FROM h LEFT JOIN w ON wm >= (h + 1) * 3600000 GROUP BY h)
SELECT make_timestamp(h * 3600000000) AS hour_start, (k.pos % 1000)::INTEGER AS commit_partition, k.pos // 1000 AS commit_offset,
       count(*) FILTER (WHERE k.pos IS NULL OR e.pos <= k.pos) AS in_time, count(*) FILTER (WHERE e.pos > k.pos) AS late
FROM k JOIN e ON t // 3600000 = h GROUP BY h, k.pos
"""
