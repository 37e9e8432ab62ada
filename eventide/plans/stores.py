"""Jobs that write actions out: key-value stores, a keyed upsert table, a topic,
bucketed Parquet and JSON folders, and row metrics. Each returns what its target
holds afterwards, read back.

Targets default to fresh folders under the shared checkpoint folder
(``spark.checkpoint.dir``); pass explicit paths to write elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventide import tables
from eventide.functions.time import hour_bucket
from eventide.operators.changelog import last_writes
from eventide.session import work_dir, written
from eventide.streaming.files import stream_table, write_file_stream

EVENT_JSON_SCHEMA = "guid long, sessionId string, eventId string, timeStamp long, eventInfo map<string,string>"


def action_json(prefix: str = "") -> "F.Column":
    """The action as a JSON object {guid, sessionId, eventId, timeStamp, eventInfo}."""
    return F.to_json(F.struct(F.col("guid"), F.col("session_id").alias("sessionId"),
                              F.col("event_id").alias("eventId"), F.col("ts_ms").alias("timeStamp"),
                              F.col("properties").alias("eventInfo")))


def _parsed_action(value: str) -> list:
    v = F.from_json(F.col(value), EVENT_JSON_SCHEMA)
    return [v["guid"].alias("guid"), v["sessionId"].alias("session_id"), v["eventId"].alias("event_id"),
            v["timeStamp"].alias("time_stamp"), v["eventInfo"].alias("event_info")]


def store_key() -> "F.Column":
    return F.concat_ws("-", F.col("guid").cast("string"), F.col("session_id"), F.col("ts_ms").cast("string"))


def kv_session_store(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """SET key ``guid-sessionId-timeStamp`` to the action as JSON; the last write per key wins."""
    acts = tables.read(spark, data_dir, "app_events", ["record_id", "guid", "session_id", "event_id", "ts_ms", "properties"])
    writes = acts.select(store_key().alias("key"), action_json().alias("value"), "record_id")
    table = table or work_dir(spark, "kv_session_store")
    return written(last_writes(writes, ["key"], "record_id"), table).select("key", *_parsed_action("value"))


def kv_hash_store(spark: SparkSession, data_dir: str, table: str | None = None, hash_name: str = "event-logs") -> DataFrame:
    """HSET field ``guid-sessionId-timeStamp`` of hash ``hash_name`` to the event id."""
    acts = tables.read(spark, data_dir, "app_events", ["record_id", "guid", "session_id", "event_id", "ts_ms"])
    writes = acts.select(F.lit(hash_name).alias("hash"), store_key().alias("field"),
                         F.col("event_id").alias("value"), "record_id")
    table = table or work_dir(spark, "kv_hash_store")
    return written(last_writes(writes, ["hash", "field"], "record_id"), table).select("hash", "field", "value")


def jdbc_guid_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The latest action per guid, one row for each key, written for a table keyed by guid.

    A database takes the same rows through ``DataFrameWriter.jdbc``, which writes in batches and repeats failed tasks.
    """
    acts = tables.read(spark, data_dir, "app_events", ["guid", "record_id", "session_id", "event_id", "ts_ms"])
    return written(last_writes(acts, ["guid"], "record_id"), table or work_dir(spark, "jdbc_guid_upsert"))


def topic_partition(key: "F.Column", partitions: int) -> "F.Column":
    """Partition chosen from the key: the same key always goes to the same partition."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def topic_event_publish(spark: SparkSession, data_dir: str, topic_dir: str | None = None,
                        partitions: int = 6) -> DataFrame:
    """Publish every action as a JSON record keyed by guid; read the topic back.

    Without a broker the topic is a folder of records partitioned by topic
    partition, appended at least once.
    """
    acts = tables.read(spark, data_dir, "app_events", ["guid", "session_id", "event_id", "ts_ms", "properties"])
    key = F.col("guid").cast("string")
    records = acts.select(key.cast("binary").alias("key"), action_json().cast("binary").alias("value"),
                          topic_partition(key, partitions).alias("partition"))
    topic_dir = topic_dir or work_dir(spark, "topic_event_publish")
    records.hint("rebalance", "partition").write.mode("append").partitionBy("partition").parquet(topic_dir)
    back = spark.read.schema("key binary, value binary, partition int").parquet(topic_dir)
    return back.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("_v"), "partition") \
        .select("key", *_parsed_action("_v"), "partition")


def hourly_parquet_buckets(spark: SparkSession, data_dir: str, target: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Stream actions into Parquet folders ``yyyy-MM-dd--HH`` of arrival time, committed per batch."""
    target = target or work_dir(spark, "hourly_parquet_buckets")
    checkpoint = checkpoint or work_dir(spark, "hourly_parquet_buckets_checkpoint")
    rows = stream_table(spark, data_dir, "app_events").select(
        "record_id", "guid", "session_id", "event_id", "ts_ms", "properties",
        hour_bucket(F.col("received_at")).alias("bucket"))
    write_file_stream(rows, target, checkpoint, "parquet", ["bucket"]).awaitTermination()
    return spark.read.schema(
        "record_id long, guid long, session_id string, event_id string, ts_ms long, "
        "properties map<string,string>, bucket string").parquet(target)


def rolling_json_files(spark: SparkSession, data_dir: str, target: str | None = None,
                       checkpoint: str | None = None, max_records_per_file: int = 1_000_000) -> DataFrame:
    """Stream actions as JSON lines into hourly arrival-time folders, rolling part files by size."""
    target = target or work_dir(spark, "rolling_json_files")
    checkpoint = checkpoint or work_dir(spark, "rolling_json_files_checkpoint")
    rows = stream_table(spark, data_dir, "app_events").select(
        "guid", F.col("session_id").alias("sessionId"), F.col("event_id").alias("eventId"),
        F.col("ts_ms").alias("timeStamp"), F.col("properties").alias("eventInfo"),
        hour_bucket(F.col("received_at")).alias("bucket"))
    write_file_stream(rows, target, checkpoint, "json", ["bucket"], max_records_per_file).awaitTermination()
    back = spark.read.schema(f"{EVENT_JSON_SCHEMA}, bucket string").json(target)
    return back.select("bucket", "guid", F.col("sessionId").alias("session_id"), F.col("eventId").alias("event_id"),
                       F.col("timeStamp").alias("time_stamp"), F.col("eventInfo").alias("event_info"))


def ingest_row_metrics(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Forward actions unchanged while publishing a row counter and a gauge; return rows per event id.

    The counter and the gauge (latest arrival time) are observed metrics of the
    forwarding write; ``last_metrics`` holds them after the job. The per-event
    counts are a grouped count of the same rows.
    """
    acts = tables.read(spark, data_dir, "app_events")
    obs = Observation("ingest_row_metrics")
    observed = acts.observe(obs, F.count(F.lit(1)).alias("rows"), F.max("received_at").alias("last_arrival"))
    target = target or work_dir(spark, "ingest_row_metrics")
    observed.write.mode("append").parquet(target)
    ingest_row_metrics.last_metrics = obs.get
    return acts.groupBy("event_id").agg(F.count(F.lit(1)).alias("rows"))


ingest_row_metrics.last_metrics = {}


_ACT_JSON_SQL = """
SELECT *, guid::VARCHAR || '-' || session_id || '-' || ts_ms::VARCHAR AS k FROM app_events
"""

KV_SESSION_STORE_SQL = f"""
SELECT k AS key, guid, session_id, event_id, ts_ms AS time_stamp, properties AS event_info FROM ({_ACT_JSON_SQL})
QUALIFY row_number() OVER (PARTITION BY k ORDER BY record_id DESC) = 1
"""

KV_HASH_STORE_SQL = f"""
SELECT 'event-logs' AS hash, k AS field, event_id AS value FROM ({_ACT_JSON_SQL})
QUALIFY row_number() OVER (PARTITION BY k ORDER BY record_id DESC) = 1
"""

JDBC_GUID_UPSERT_SQL = """
SELECT guid, record_id, session_id, event_id, ts_ms FROM app_events
QUALIFY row_number() OVER (PARTITION BY guid ORDER BY record_id DESC) = 1
"""

HOURLY_PARQUET_BUCKETS_SQL = """
SELECT record_id, guid, session_id, event_id, ts_ms, properties, strftime(received_at, '%Y-%m-%d--%H') AS bucket
FROM app_events
"""

ROLLING_JSON_FILES_SQL = """
SELECT strftime(received_at, '%Y-%m-%d--%H') AS bucket, guid, session_id, event_id, ts_ms AS time_stamp,
       properties AS event_info
FROM app_events
"""

INGEST_ROW_METRICS_SQL = "SELECT event_id, count(*) AS rows FROM app_events GROUP BY event_id"
