"""Streaming forms: stream equals batch over any split into files, and restarts from the
checkpoint neither lose nor repeat rows, also after a failure injected mid-stream."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, sf_dir, spark_rows


def _split_table(name, out_dir, key, parts, data="sf0.001"):
    """Write a table as ``parts`` files ordered by ``key`` (oldest first), return their paths."""
    t = pq.read_table(os.path.join(sf_dir(data), f"{name}.parquet")).sort_by(key)
    n = t.num_rows
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, p)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(p)
    return t.schema, paths


def test_word_count_stream_equals_batch_across_restart(spark, scratch):
    from eventide.sinks.keyed import read_keyed
    from eventide.streaming.word_count import start_word_count, upper_word_counts

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    _, paths = _split_table("text_lines", staged, "line_id", 3)
    table, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    schema = spark.read.parquet(paths[0]).schema
    for i, p in enumerate(paths):
        os.link(p, os.path.join(src, os.path.basename(p)))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
        start_word_count(spark, stream.where(F.col("channel") == "wc"), table, ckpt).awaitTermination()
    got = read_keyed(spark, table)
    want = upper_word_counts(spark.read.parquet(*paths).where(F.col("channel") == "wc"))
    assert_same_rows(spark_rows(got, ["word", "cnt"]), spark_rows(want, ["word", "cnt"]))


def test_previous_value_stream_survives_injected_failure(spark, scratch):
    from eventide.plans.ordered import recoverable_prev_value
    from eventide.streaming.files import write_file_stream
    from eventide.streaming.prev_value import pair_with_previous, previous_values
    from eventide.streaming.recovery import run_with_restarts

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _split_table("app_events", src, "record_id", 4)
    flag = os.path.join(scratch, "failed-once")

    def failing_once(key, batches, state):
        # the injected failure: the first group of the second micro-batch raises, once
        if state.exists and not os.path.exists(flag):
            open(flag, "w").close()
            raise RuntimeError("injected failure")
        yield from pair_with_previous(key, batches, state)

    schema = spark.read.parquet(src).schema
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def start(_failures):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
        return write_file_stream(previous_values(stream, failing_once), out, ckpt)

    assert run_with_restarts(start) == 1 and os.path.exists(flag)
    got = spark.read.parquet(out)
    want = recoverable_prev_value(spark, sf_dir("sf0.001"))
    cols = ["record_id", "guid", "value"]
    assert_same_rows(spark_rows(got, cols), spark_rows(want, cols))


def test_bucketed_parquet_stream_writes_each_row_once_across_restart(spark, scratch):
    from eventide.functions.time import hour_bucket
    from eventide.streaming.files import write_file_stream

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    _, paths = _split_table("app_events", staged, "record_id", 3)
    schema = spark.read.parquet(paths[0]).schema
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for p in paths:
        os.link(p, os.path.join(src, os.path.basename(p)))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
        rows = stream.select("record_id", "guid", hour_bucket(F.col("received_at")).alias("bucket"))
        write_file_stream(rows, out, ckpt, "parquet", ["bucket"]).awaitTermination()
    got = spark.read.schema("record_id long, guid long, bucket string").parquet(out)
    want = spark.read.parquet(*paths).select("record_id", "guid", hour_bucket(F.col("received_at")).alias("bucket"))
    cols = ["record_id", "guid", "bucket"]
    assert_same_rows(spark_rows(got, cols), spark_rows(want, cols))


def test_shard_word_counts_stream_restores_state_across_restarts(spark, scratch):
    from eventide.plans.lines import shard_word_counts
    from eventide.sinks.keyed import read_keyed
    from eventide.streaming.word_count import shard_maps, start_shard_word_count

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    _, paths = _split_table("text_lines", staged, "line_id", 3)
    table, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    schema = spark.read.parquet(paths[0]).schema
    for p in paths:
        # each file arrives after a restart from the same checkpoint
        os.link(p, os.path.join(src, os.path.basename(p)))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
        start_shard_word_count(spark, stream.where(F.col("channel") == "wc"), table, ckpt).awaitTermination()
    got = shard_maps(read_keyed(spark, table))
    want = shard_word_counts(spark, sf_dir("sf0.001"))
    assert_same_rows(spark_rows(got, ["shard", "counts", "words"]), spark_rows(want, ["shard", "counts", "words"]))


def test_unpaid_reminders_stream_equals_batch(spark, scratch):
    import pyarrow as pa

    from eventide.plans.ordered import unpaid_order_reminders
    from eventide.streaming.files import write_file_stream
    from eventide.streaming.reminders import unpaid_reminders

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _, paths = _split_table("app_events", src, "record_id", 3)
    cols = ["record_id", "guid", "event_id", "ts_ms"]
    t = pq.read_table(paths[-1], columns=cols)
    # a closing order far after every event moves the watermark past all reminders
    closing = pa.table({"record_id": [-1], "guid": [-1], "event_id": ["submitOrder"],
                        "ts_ms": [max(t.column("ts_ms").to_pylist()) + 10**12]}, schema=t.schema)
    p = os.path.join(src, "part-999.parquet")
    pq.write_table(closing, p)
    os.utime(p, (1_800_000_000, 1_800_000_000))
    stream = (spark.readStream.schema("record_id long, guid long, event_id string, ts_ms long")
              .option("maxFilesPerTrigger", "1").parquet(src))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    write_file_stream(unpaid_reminders(stream, "1000 days"), out, ckpt).awaitTermination()
    got = spark.read.parquet(out).where("guid <> -1")
    want = unpaid_order_reminders(spark, sf_dir("sf0.001"))
    cols = ["guid", "order_record_id", "order_time", "remind_at"]
    assert want.count() > 0
    assert_same_rows(spark_rows(got, cols), spark_rows(want, cols))


def test_unpaid_reminders_stream_with_short_delay_emits_as_it_goes(spark, scratch):
    import pyarrow as pa
    import pyarrow.compute as pc

    from eventide.plans.ordered import unpaid_order_reminders
    from eventide.streaming.files import write_file_stream
    from eventide.streaming.reminders import unpaid_reminders

    # keep rows whose device clock lies within three weeks of the newest event (dropping
    # clocks years behind), so a five-day watermark delay covers every arrival
    t = pq.read_table(os.path.join(sf_dir("sf0.001"), "app_events.parquet"))
    newest = pc.max(t["ts_ms"]).as_py()
    t = t.filter(pc.greater(t["ts_ms"], newest - 21 * 86_400_000)).sort_by("record_id")
    data = os.path.join(scratch, "data")
    os.makedirs(data)
    pq.write_table(t, os.path.join(data, "app_events.parquet"))
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    n = t.num_rows
    for i in range(6):
        part = os.path.join(src, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * n // 6, (i + 1) * n // 6 - i * n // 6), part)
        os.utime(part, (1_700_000_000 + i, 1_700_000_000 + i))
    closing = pa.table({"record_id": [-1], "guid": [-1], "event_id": ["submitOrder"], "ts_ms": [newest + 10**12]})
    p = os.path.join(src, "part-999.parquet")
    pq.write_table(closing, p)
    os.utime(p, (1_800_000_000, 1_800_000_000))
    stream = (spark.readStream.schema("record_id long, guid long, event_id string, ts_ms long")
              .option("maxFilesPerTrigger", "1").parquet(src))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    write_file_stream(unpaid_reminders(stream, "5 days"), out, ckpt).awaitTermination()
    got = spark.read.parquet(out).where("guid <> -1")
    want = unpaid_order_reminders(spark, data)
    cols = ["guid", "order_record_id", "order_time", "remind_at"]
    assert want.count() > 0
    assert_same_rows(spark_rows(got, cols), spark_rows(want, cols))


def test_expiring_list_state_stream_equals_batch(spark, scratch):
    from eventide.plans.ordered import ttl_recent_events
    from eventide.streaming.files import write_file_stream
    from eventide.streaming.ttl_state import recent_events

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _split_table("app_events", src, "record_id", 4)
    stream = (spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", "1")
              .parquet(src))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    write_file_stream(recent_events(stream), out, ckpt).awaitTermination()
    cols = ["record_id", "guid", "recent"]
    want = ttl_recent_events(spark, sf_dir("sf0.001"))
    assert_same_rows(spark_rows(spark.read.parquet(out), cols), spark_rows(want, cols))


def test_value_state_counter_stream_equals_batch(spark, scratch):
    from eventide.plans.ordered import event_running_count
    from eventide.streaming.counters import running_counts
    from eventide.streaming.files import write_file_stream

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _split_table("app_events", src, "record_id", 3)
    stream = (spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", "1")
              .parquet(src))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    write_file_stream(running_counts(stream), out, ckpt).awaitTermination()
    cols = ["record_id", "event_id", "cnt"]
    want = event_running_count(spark, sf_dir("sf0.001"))
    assert_same_rows(spark_rows(spark.read.parquet(out), cols), spark_rows(want, cols))


def test_map_state_last_visits_stream_equals_batch(spark, scratch):
    from eventide.plans.ordered import page_last_visit_map
    from eventide.sinks.keyed import read_keyed, upsert_keyed
    from eventide.streaming.counters import last_visits

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _split_table("app_events", src, "record_id", 3)
    stream = (spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", "1")
              .parquet(src))
    table = os.path.join(scratch, "visits")

    def upsert(batch, batch_id):
        upsert_keyed(spark, batch, table, ["guid", "page"], order="last_record_id")

    (last_visits(stream).writeStream.foreachBatch(upsert).option("checkpointLocation", os.path.join(scratch, "ckpt"))
     .trigger(availableNow=True).start().awaitTermination())
    got = (read_keyed(spark, table).groupBy("guid")
           .agg(F.map_from_entries(F.collect_list(F.struct("page", "ts_ms"))).alias("pages"))
           .select("guid", "pages", F.size("pages").alias("page_cnt")))
    cols = ["guid", "pages", "page_cnt"]
    assert_same_rows(spark_rows(got, cols), spark_rows(page_last_visit_map(spark, sf_dir("sf0.001")), cols))


def test_list_state_session_history_stream_equals_batch(spark, scratch):
    from eventide.plans.ordered import session_history_concat
    from eventide.streaming.counters import session_histories
    from eventide.streaming.files import write_file_stream

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _split_table("app_events", src, "record_id", 3)
    stream = (spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", "1")
              .parquet(src))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    write_file_stream(session_histories(stream), out, ckpt).awaitTermination()
    got = spark.read.parquet(out).withColumn("len", F.col("len").cast("int"))
    cols = ["record_id", "session_id", "history", "len"]
    assert_same_rows(spark_rows(got, cols), spark_rows(session_history_concat(spark, sf_dir("sf0.001")), cols))


def test_running_unique_users_stream_equals_batch(spark, scratch):
    from eventide.plans.ordered import running_unique_users
    from eventide.streaming.unique_users import start_running_uv

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _split_table("app_events", src, "record_id", 4)
    stream = (spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", "1")
              .parquet(src))
    out = os.path.join(scratch, "out")
    start_running_uv(spark, stream, os.path.join(scratch, "seen"), out, os.path.join(scratch, "ckpt")).awaitTermination()
    got = spark.read.schema("record_id long, guid long, uv long").parquet(out)
    cols = ["record_id", "guid", "uv"]
    assert_same_rows(spark_rows(got, cols), spark_rows(running_unique_users(spark, sf_dir("sf0.001")), cols))


def test_latest_dimension_enrichment_stream_equals_batch(spark, scratch):
    from eventide.plans.lines import broadcast_enrich_actions
    from eventide.streaming.enrichment import enrich_actions
    from eventide.streaming.files import write_file_stream

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _split_table("text_lines", src, "line_id", 4)
    stream = (spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", "1")
              .parquet(src))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    write_file_stream(enrich_actions(stream), out, ckpt).awaitTermination()
    cols = ["line_id", "id", "event_id", "cnt", "gender", "city", "dim_line_id"]
    want = broadcast_enrich_actions(spark, sf_dir("sf0.001"))
    assert want.where("dim_line_id IS NOT NULL").count() > 0
    assert_same_rows(spark_rows(spark.read.parquet(out), cols), spark_rows(want, cols))


def test_order_payment_left_join_stream_applies_to_batch(spark, scratch):
    from eventide.plans.action_joins import order_payment_left_join
    from eventide.streaming.files import write_file_stream
    from eventide.streaming.left_join import applied, order_payment_changes

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _split_table("app_events", src, "record_id", 4)
    stream = (spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", "1")
              .parquet(src))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    write_file_stream(order_payment_changes(stream), out, ckpt).awaitTermination()
    changes = spark.read.parquet(out)
    cols = ["order_id", "guid", "order_record_id", "order_ts_ms", "pay_record_id", "pay_ts_ms"]
    want = order_payment_left_join(spark, sf_dir("sf0.001"))
    assert want.where("pay_record_id IS NOT NULL").count() > 0
    assert_same_rows(spark_rows(applied(changes), cols), spark_rows(want, cols))


def test_count_windows_stream_equals_batch(spark, scratch):
    from eventide.plans.ordered import count_window_tumble
    from eventide.streaming.count_windows import count_windows
    from eventide.streaming.files import write_file_stream

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _split_table("app_events", src, "record_id", 4)
    stream = (spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", "1")
              .parquet(src))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    write_file_stream(count_windows(stream), out, ckpt).awaitTermination()
    cols = ["guid", "window_no", "first_record_id", "last_record_id", "sum_act_time"]
    want = count_window_tumble(spark, sf_dir("sf0.001"))
    assert want.count() > 0
    assert_same_rows(spark_rows(spark.read.parquet(out), cols), spark_rows(want, cols))


def test_rolling_word_count_stream_equals_batch(spark, scratch):
    from eventide.plans.lines import word_count_rolling
    from eventide.streaming.files import write_file_stream
    from eventide.streaming.word_count import rolling_word_counts

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _split_table("text_lines", src, "line_id", 3)
    stream = (spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", "1")
              .parquet(src).where(F.col("channel") == "wc"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    write_file_stream(rolling_word_counts(stream), out, ckpt).awaitTermination()
    cols = ["line_id", "pos", "word", "cnt"]
    assert_same_rows(spark_rows(spark.read.parquet(out), cols),
                     spark_rows(word_count_rolling(spark, sf_dir("sf0.001")), cols))


def test_last_failure_is_raised_after_all_restarts(spark, scratch):
    from pyspark.errors import StreamingQueryException

    from eventide.streaming.files import stream_table, write_file_stream
    from eventide.streaming.recovery import run_with_restarts

    starts = []

    def start(failures):
        starts.append(failures)
        rows = stream_table(spark, sf_dir("odd"), "text_lines").select(F.raise_error(F.lit("always")).cast("string").alias("x"))
        return write_file_stream(rows, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))

    with pytest.raises(StreamingQueryException):
        run_with_restarts(start, restarts=2)
    assert starts == [0, 1, 2]
