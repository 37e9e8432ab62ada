"""Updating results over change streams: the final tables equal the batch jobs, and the
upsert logs describe them, deletes included."""

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import assert_same_rows, sf_dir, spark_rows


def _split(name, out_dir, key, parts, data="sf0.001", where=None):
    t = pq.read_table(os.path.join(sf_dir(data), f"{name}.parquet"))
    if where is not None:
        t = t.filter(where(t))
    t = t.sort_by(key)
    n = t.num_rows
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), p)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
    return t.schema


def _stream(spark, src):
    return spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", "1").parquet(src)


def _log_as_rows(spark, log_dir, keys, value_schema):
    from eventide.streaming.changelog import latest_log_values

    rows = []
    for r in latest_log_values(spark, log_dir).collect():
        k, v = json.loads(r["key"]), json.loads(r["value"])
        rows.append({**k, **v})
    return spark.createDataFrame(rows, value_schema) if rows else spark.createDataFrame([], value_schema)


def test_gender_counts_stream_and_log(spark, scratch):
    import pyarrow.compute as pc

    from eventide.plans.persons import upsert_gender_counts
    from eventide.streaming.changelog import gender_counts, keyed_merge, person_changes, start_result_log

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _split("broker_records", src, "offset", 3, where=lambda t: pc.equal(t["topic"], "person-upsert"))
    changes = person_changes(_stream(spark, src))
    merge = keyed_merge(spark, os.path.join(scratch, "persons"), ["id"], "offset", "deleted")
    table, log = os.path.join(scratch, "counts"), os.path.join(scratch, "log")
    start_result_log(spark, changes, merge, gender_counts, ["gender"], table, log,
                     os.path.join(scratch, "ckpt")).awaitTermination()
    from eventide.sinks.keyed import read_keyed

    want = upsert_gender_counts(spark, sf_dir("sf0.001"))
    assert_same_rows(spark_rows(read_keyed(spark, table), ["gender", "cnt"]), spark_rows(want, ["gender", "cnt"]))
    from_log = _log_as_rows(spark, log, ["gender"], "gender string, cnt long")
    assert_same_rows(spark_rows(from_log, ["gender", "cnt"]), spark_rows(want, ["gender", "cnt"]))


def test_emptied_group_gets_a_delete_record(spark, scratch):
    from eventide.streaming.changelog import gender_counts, keyed_merge, start_result_log

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    schema = "id long, gender string, offset long, deleted boolean"
    batches = [[(1, "f", 1, False), (2, "m", 2, False)], [(2, None, 3, True)]]
    for i, rows in enumerate(batches):
        p = os.path.join(src, f"b{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(p)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(os.path.join(src, "*"))
    merge = keyed_merge(spark, os.path.join(scratch, "base"), ["id"], "offset", "deleted")
    log = os.path.join(scratch, "log")
    start_result_log(spark, stream, merge, gender_counts, ["gender"], os.path.join(scratch, "t"), log,
                     os.path.join(scratch, "ckpt")).awaitTermination()
    from eventide.streaming.changelog import read_log

    records = read_log(spark, log).orderBy("batch_id").collect()
    assert [(r["batch_id"], r["key"], r["value"]) for r in records if r["key"] == '{"gender":"m"}'] == [
        (0, '{"gender":"m"}', '{"cnt":1}'), (1, '{"gender":"m"}', None)]


def test_top2_over_changing_scores_stream(spark, scratch):
    from eventide.plans.scores import cdc_gender_top2
    from eventide.sinks.keyed import read_keyed
    from eventide.streaming.changelog import keyed_merge, score_changes_as_base, start_result_log, top2_names

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _split("score_changes", src, "change_seq", 4)
    changes = score_changes_as_base(_stream(spark, src))
    merge = keyed_merge(spark, os.path.join(scratch, "scores"), ["id"], "change_seq", "deleted")
    table, log = os.path.join(scratch, "top"), os.path.join(scratch, "log")
    start_result_log(spark, changes, merge, top2_names, ["gender", "rn"], table, log,
                     os.path.join(scratch, "ckpt")).awaitTermination()
    cols = ["gender", "rn", "name", "score_amt"]
    want = cdc_gender_top2(spark, sf_dir("sf0.001"))
    assert_same_rows(spark_rows(read_keyed(spark, table), cols), spark_rows(want, cols))
    from_log = _log_as_rows(spark, log, ["gender", "rn"], "gender string, rn int, name string, score_amt double")
    assert_same_rows(spark_rows(from_log, cols), spark_rows(want, cols))


def test_top3_by_age_stream_then_odd_ages(spark, scratch):
    import pyarrow.compute as pc

    from eventide.plans.persons import PERSON_SCHEMA, person_top3_by_age, top3_odd_age_counts
    from eventide.sinks.keyed import read_keyed
    from eventide.sources.broker import decode_json, utf8
    from eventide.streaming.changelog import start_result_log, top_rows_merge

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _split("broker_records", src, "offset", 3, where=lambda t: pc.equal(t["topic"], "person-upsert"))
    recs = _stream(spark, src)
    p = decode_json(utf8("value"), PERSON_SCHEMA)
    rows = recs.select(p.alias("p"), "partition", "offset").where(F.col("p").isNotNull()).select(
        "p.id", "p.name", "p.age", "p.gender", "partition", "offset")
    order = [F.col("age").desc_nulls_last(), F.col("partition"), F.col("offset")]
    merge = top_rows_merge(spark, os.path.join(scratch, "top3"), ["gender"], order, 3, ["partition", "offset"])

    def odd_filtered(top):
        return top.where(F.col("age") % 2 != 0).select("gender", "rn", "age")

    log = os.path.join(scratch, "log")
    start_result_log(spark, rows, merge, odd_filtered, ["gender", "rn"], os.path.join(scratch, "odd"), log,
                     os.path.join(scratch, "ckpt")).awaitTermination()
    top = read_keyed(spark, os.path.join(scratch, "top3"))
    cols = ["gender", "rn", "id", "name", "age", "partition", "offset"]
    assert_same_rows(spark_rows(top, cols), spark_rows(person_top3_by_age(spark, sf_dir("sf0.001")), cols))
    upserted = _log_as_rows(spark, log, ["gender", "rn"], "gender string, rn int, age int")
    again = upserted.groupBy("gender").agg(F.max("age").alias("max_age"))
    want = top3_odd_age_counts(spark, sf_dir("sf0.001"))
    assert_same_rows(spark_rows(again, ["gender", "max_age"]), spark_rows(want, ["gender", "max_age"]))
