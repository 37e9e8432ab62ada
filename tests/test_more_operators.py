"""Catalog views, snapshot diffs, user functions and streaming windows on built rows."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import assert_same_rows, sf_dir, spark_rows


def test_views_with_computed_columns_answer_sql(spark):
    from eventide.catalog import describe, list_views, register_query, register_tables
    from eventide.plans.actions import page_view_counts

    d = sf_dir("sf0.001")
    register_tables(spark, d)
    assert {"app_events", "user_profiles", "bids"} <= set(list_views(spark))
    cols = {r["col_name"] for r in describe(spark, "app_events").collect()}
    assert {"event_time", "page_id"} <= cols
    register_query(spark, "loads", "SELECT DISTINCT record_id, page_id FROM app_events "
                                   "WHERE event_id = 'pageload' AND page_id IS NOT NULL")
    got = spark.sql("SELECT page_id, count(*) AS views FROM loads GROUP BY page_id")
    assert_same_rows(spark_rows(got, ["page_id", "views"]), spark_rows(page_view_counts(spark, d), ["page_id", "views"]))


def test_append_query_inserts_rows(spark, scratch):
    from eventide.catalog import append_query, register_tables

    register_tables(spark, sf_dir("sf0.001"), ["bids"])
    target = os.path.join(scratch, "t")
    append_query(spark, "SELECT bid_id, price FROM bids", target)
    append_query(spark, "SELECT bid_id, price FROM bids", target)
    assert spark.read.parquet(target).count() == 2 * spark.table("bids").count()


def test_snapshot_diff_and_upsert_log(spark):
    from eventide.operators.changelog import diff_snapshots, upsert_log

    old = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (3, None, 3.0)], "id long, name string, score double")
    new = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (4, "d", 4.0)], "id long, name string, score double")
    got = sorted(tuple(r) for r in diff_snapshots(old, new, ["id"]).collect())
    assert got == [(2, "+U", "b", 2.0), (2, "-U", "b", None), (3, "-D", None, 3.0), (4, "+I", "d", 4.0)]
    log = sorted((r["key"], r["value"]) for r in upsert_log(diff_snapshots(old, new, ["id"]), ["id"]).collect())
    assert log == [('{"id":2}', '{"name":"b","score":2.0}'), ('{"id":3}', None), ('{"id":4}', '{"name":"d","score":4.0}')]


def test_table_function_split_matches_builtin(spark):
    from eventide.functions.udfs import java_split, register_udfs

    register_udfs(spark)
    rows = [(1, "13888,137,1354455"), (2, ",a,,b,,"), (3, None), (4, "1366688,1374,132224455")]
    spark.createDataFrame(rows, "guid long, phones string").createOrReplaceTempView("phones_made_up")
    got = spark.sql("SELECT guid, t.pos, t.part, t.length FROM phones_made_up, LATERAL split_parts(phones) t")
    df = spark.table("phones_made_up")
    want = (df.select("guid", F.posexplode(java_split(F.col("phones"))).alias("p", "part"))
              .select("guid", (F.col("p") + 1).alias("pos"), "part", F.length("part").alias("length")))
    cols = ["guid", "pos", "part", "length"]
    assert_same_rows(spark_rows(got, cols), spark_rows(want, cols))
    assert {r["length"] for r in got.where("guid = 1").collect()} == {5, 3, 7}


def test_window_function_over_all_rows_matches_native(spark):
    from eventide.operators.windows import apply_per_window
    from eventide.plans.actions import window_event_sequence
    from eventide.tables import app_events

    d = sf_dir("sf0.001")

    def ordered_events(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["ts_ms", "record_id"])
        start = int(rows["window_start_ms"].iloc[0])
        return pd.DataFrame({"guid": [rows["guid"].iloc[0]], "ws": [start], "events": [rows["event_id"].tolist()]})

    got = apply_per_window(app_events(spark, d, ["guid", "event_id", "ts_ms"]), ["guid"], "ts_ms", 10000,
                           ordered_events, "guid long, ws long, events array<string>")
    want = window_event_sequence(spark, d).select("guid", (F.unix_millis("window_start")).alias("ws"), "events")
    assert_same_rows(spark_rows(got, ["guid", "ws", "events"]), spark_rows(want, ["guid", "ws", "events"]))


def test_process_function_setup_teardown(spark, scratch):
    from eventide.functions.udfs import process_rows

    marker = os.path.join(scratch, "teardown")
    lines = spark.createDataFrame([("a b",), ("",), ("c",)], "line string").repartition(2)

    def explode_words(batch, ctx):
        words = [w for line in batch["line"] for w in line.split()]
        return pd.DataFrame({"word": words, "tag": [ctx] * len(words)})

    def done(ctx):
        open(f"{marker}-{os.getpid()}-{id(ctx)}", "w").close()

    got = process_rows(lines, explode_words, "word string, tag string", setup=lambda: "ready", teardown=done)
    assert sorted((r["word"], r["tag"]) for r in got.collect()) == [("a", "ready"), ("b", "ready"), ("c", "ready")]
    assert any(n.startswith("teardown-") for n in os.listdir(scratch))


def test_streaming_window_counts_equal_batch_after_closing_row(spark, scratch):
    from eventide.streaming.files import write_file_stream
    from eventide.streaming.windows import windowed_counts

    t = pq.read_table(os.path.join(sf_dir("sf0.001"), "app_events.parquet"), columns=["record_id", "guid", "ts_ms"])
    t = t.sort_by("record_id")
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half), os.path.join(src, "a.parquet"))
    pq.write_table(t.slice(half), os.path.join(src, "b.parquet"))
    # a closing row far after every event moves the watermark past all windows
    closing = pa.table({"record_id": [-1], "guid": [-1], "ts_ms": [max(t.column("ts_ms").to_pylist()) + 10**12]})
    pq.write_table(closing, os.path.join(src, "c.parquet"))
    for i, n in enumerate(["a", "b", "c"]):
        os.utime(os.path.join(src, f"{n}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    schema = "record_id long, guid long, ts_ms long"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
    stream = stream.withColumn("event_time", F.timestamp_millis("ts_ms"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    counts = windowed_counts(stream, "event_time", ["guid"], "30 seconds", "10 seconds", delay="1000 days")
    write_file_stream(counts, out, ckpt).awaitTermination()
    got = spark.read.parquet(out).where("guid <> -1")
    raw = spark.read.parquet(os.path.join(src, "a.parquet"), os.path.join(src, "b.parquet")).withColumn(
        "event_time", F.timestamp_millis("ts_ms"))
    want_all = (raw.groupBy("guid", F.window("event_time", "30 seconds", "10 seconds").alias("w"))
                   .agg(F.count(F.lit(1)).alias("cnt"))
                   .select("guid", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"))
    cols = ["guid", "window_start", "window_end", "cnt"]
    assert_same_rows(spark_rows(got, cols), spark_rows(want_all, cols))


def test_streaming_sessions_equal_batch_sessions(spark, scratch):
    from eventide.plans.actions import guid_sessions
    from eventide.streaming.files import write_file_stream
    from eventide.streaming.windows import session_counts

    t = pq.read_table(os.path.join(sf_dir("sf0.001"), "app_events.parquet"), columns=["record_id", "guid", "ts_ms"])
    t = t.sort_by("record_id")
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half), os.path.join(src, "a.parquet"))
    pq.write_table(t.slice(half), os.path.join(src, "b.parquet"))
    # a closing row far after every event moves the watermark past all sessions
    closing = pa.table({"record_id": [-1], "guid": [-1], "ts_ms": [max(t.column("ts_ms").to_pylist()) + 10**12]})
    pq.write_table(closing, os.path.join(src, "c.parquet"))
    for i, n in enumerate(["a", "b", "c"]):
        os.utime(os.path.join(src, f"{n}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    stream = (spark.readStream.schema("record_id long, guid long, ts_ms long").option("maxFilesPerTrigger", "1")
              .parquet(src).dropDuplicates(["record_id"]).withColumn("event_time", F.timestamp_millis("ts_ms")))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    write_file_stream(session_counts(stream, "event_time", ["guid"], "30 seconds", "1000 days"), out, ckpt
                      ).awaitTermination()
    cols = ["guid", "session_start", "session_end", "cnt"]
    got = spark.read.parquet(out).where("guid <> -1")
    assert_same_rows(spark_rows(got, cols), spark_rows(guid_sessions(spark, sf_dir("sf0.001")), cols))
