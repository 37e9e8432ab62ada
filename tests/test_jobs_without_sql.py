"""Jobs whose result DuckDB cannot state: checked against plain Python or by their laws."""

import csv
import glob
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from helpers import assert_same_rows, duck, duck_rows, sf_dir, spark_rows

DATA = ["odd", "sf0.001"]


def _lines(d, channel):
    t = pq.read_table(os.path.join(sf_dir(d), "text_lines.parquet")).to_pylist()
    return [r for r in t if r["channel"] == channel]


def _int(text):
    return text is not None and re.fullmatch(r"-?[0-9]+", text) is not None


@pytest.mark.parametrize("d", DATA)
def test_quoted_csv_matches_python_csv(spark, d):
    from eventide.plans.lines import quoted_csv_parse

    want = []
    for r in _lines(d, "csv"):
        line = r["line"]
        if line.startswith("#"):
            continue
        fields = next(csv.reader([line], quotechar="|"))
        if len(fields) != 3:
            continue
        fields = [None if f == "\\N" else f for f in fields]
        if fields[0] is not None and not _int(fields[0]) or fields[2] is not None and not _int(fields[2]):
            continue
        want.append((r["line_id"], None if fields[0] is None else int(fields[0]), fields[1],
                     None if fields[2] is None else int(fields[2])))
    got = spark_rows(quoted_csv_parse(spark, sf_dir(d)), ["line_id", "id", "name", "age"])
    assert_same_rows(got, want)


@pytest.mark.parametrize("d", DATA)
def test_json_name_map_matches_python_json(spark, d):
    from eventide.plans.lines import json_name_map

    want = []
    for r in _lines(d, "json"):
        try:
            obj = json.loads(r["line"])
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        name = obj.get("name")
        rid = obj.get("id") if isinstance(obj.get("id"), int) else None
        if isinstance(name, dict):
            m = {k: (v if isinstance(v, str) or v is None else json.dumps(v)) for k, v in name.items()}
            m = tuple(sorted(m.items()))
            nick = dict(m).get("nick")
        else:
            m, nick = None, None
        want.append((r["line_id"], rid, m, nick))
    got = spark_rows(json_name_map(spark, sf_dir(d)), ["line_id", "id", "name", "nick"])
    assert_same_rows(got, want)


@pytest.mark.parametrize("d", DATA)
def test_upper_udf_is_full_case_mapping(spark, d):
    from eventide.plans.profiles import udf_upper_name

    rows = udf_upper_name(spark, sf_dir(d)).collect()
    assert rows and all(r["name_upper"] == (r["name"].upper() if r["name"] is not None else None) for r in rows)
    assert spark.sql("SELECT upper_text('straße') AS u").first()["u"] == "STRASSE"


@pytest.mark.parametrize("d", DATA)
def test_lenient_lines_quarantine_holds_the_rest(spark, d, scratch):
    from eventide.plans.lines import lenient_action_lines

    q = os.path.join(scratch, "quarantine")
    good = lenient_action_lines(spark, sf_dir(d), quarantine=q)
    bad = spark.read.parquet(q)
    total = len(_lines(d, "act"))
    assert good.count() + bad.count() == total
    assert not set(r["line_id"] for r in good.collect()) & set(r["line_id"] for r in bad.collect())


@pytest.mark.parametrize("d", DATA)
def test_enrich_route_upsert_laws(spark, d, scratch):
    from pyspark.sql import functions as F

    from eventide.plans.lines import _enriched_actions, draw_number, enrich_route_upsert

    got = enrich_route_upsert(spark, sf_dir(d), outputs=os.path.join(scratch, "copies"),
                              table=os.path.join(scratch, "table")).collect()
    # brute force over the same enriched lines and the same numbers per copy
    rows = _enriched_actions(spark, sf_dir(d)).where(F.col("cnt") > 0).withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), F.col("cnt")))).withColumn(
        "number", draw_number(F.col("line_id"), F.col("copy_no"))).collect()
    best = {}
    misses = 0
    for r in sorted(rows, key=lambda r: (r["line_id"], r["copy_no"])):
        if r["dim"] is None:
            misses += 1
            continue
        g = r["dim"]["gender"]
        if g not in best or r["number"] > best[g][2]:
            best[g] = (r["id"], r["event_id"], r["number"], r["dim"]["city"])
    assert {r["gender"]: (r["id"], r["event_id"], r["cnt"], r["city"]) for r in got} == best
    assert all(10 <= r["cnt"] < 100 for r in got)
    side = spark.read.parquet(os.path.join(scratch, "copies")).where("not matched")
    assert side.count() == misses
    assert all(re.fullmatch(r"\d{4}-\d{2}-\d{2}--\d{2}", r["bucket"]) for r in side.select("bucket").distinct().collect())
    # the same input gives the same row for each key
    again = enrich_route_upsert(spark, sf_dir(d), outputs=os.path.join(scratch, "copies2"), table=os.path.join(scratch, "table2"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got))


@pytest.mark.parametrize("d", DATA)
def test_topic_publish_keeps_every_row_and_key_partition(spark, d, scratch):
    from pyspark.sql import functions as F

    from eventide.plans.stores import topic_event_publish

    got = topic_event_publish(spark, sf_dir(d), topic_dir=os.path.join(scratch, "topic"))
    cols = ["key", "guid", "session_id", "event_id", "time_stamp", "event_info"]
    want = duck_rows(duck(sf_dir(d)), "SELECT guid::VARCHAR AS key, guid, session_id, event_id, ts_ms AS time_stamp, "
                                      "properties AS event_info FROM app_events", cols)
    assert_same_rows(spark_rows(got, cols), want)
    per_key = got.groupBy("key").agg(F.count_distinct("partition")).collect()
    assert all(r[1] == 1 for r in per_key)


@pytest.mark.parametrize("d", DATA)
def test_partitioned_files_and_markers(spark, d, scratch):
    from eventide.plans.messages import partitioned_event_files

    target = os.path.join(scratch, "table")
    got = partitioned_event_files(spark, sf_dir(d), target=target, quarantine=os.path.join(scratch, "q"))
    cols = ["guid", "session_id", "event_id", "event_ts", "properties", "dt", "hour"]
    sql = """
    SELECT CAST(json_extract(v, '$.guid') AS BIGINT) AS guid, json_extract_string(v, '$.sessionId') AS session_id,
           json_extract_string(v, '$.eventId') AS event_id,
           make_timestamp(CAST(json_extract(v, '$.eventTs') AS BIGINT) * 1000) AS event_ts,
           CAST(json_extract(v, '$.properties') AS MAP(VARCHAR, VARCHAR)) AS properties,
           strftime(make_timestamp(CAST(json_extract(v, '$.eventTs') AS BIGINT) * 1000), '%Y-%m-%d') AS dt,
           strftime(make_timestamp(CAST(json_extract(v, '$.eventTs') AS BIGINT) * 1000), '%H') AS hour
    FROM (SELECT decode(value) AS v FROM broker_records WHERE topic = 'app-log' AND value IS NOT NULL)
    WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.guid') IN ('UBIGINT', 'BIGINT')
      AND json_type(v, '$.eventTs') IN ('UBIGINT', 'BIGINT')
    """
    assert_same_rows(spark_rows(got, cols), duck_rows(duck(sf_dir(d)), sql, cols))
    parts = glob.glob(os.path.join(target, "dt=*", "hour=*"))
    assert parts and all(os.path.exists(os.path.join(p, "_SUCCESS")) for p in parts)


def test_row_metrics_count_every_row(spark):
    from eventide.plans.stores import ingest_row_metrics

    d = sf_dir("sf0.001")
    got = ingest_row_metrics(spark, d)
    total = pq.read_metadata(os.path.join(d, "app_events.parquet")).num_rows
    assert sum(r["rows"] for r in got.collect()) == total
    assert ingest_row_metrics.last_metrics["rows"] == total


def test_text_export_round_trips_odd_text(spark, scratch):
    from eventide.sinks.files import read_csv_export, write_csv_export

    # made-up names with separators, quotes, blanks and line breaks, to test quoting
    rows = [(1, "a,b", ' "q" ', "\tx\n", None), (2, "", None, "ß  ", "[]"), (3, None, "", "é,\r\n", '["x"]')]
    schema = "id long, a string, b string, c string, d string"
    df = spark.createDataFrame(rows, schema)
    target = os.path.join(scratch, "csv")
    write_csv_export(df, target)
    write_csv_export(df, target)
    back = read_csv_export(spark, target, schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows


@pytest.mark.parametrize("d", DATA)
def test_gender_count_log_replays_to_the_table(spark, d, scratch):
    from pyspark.sql import functions as F

    from eventide.plans.persons import upsert_gender_counts

    log_dir = os.path.join(scratch, "log")
    table = upsert_gender_counts(spark, sf_dir(d), log_dir=log_dir)
    log = spark.read.parquet(log_dir)
    # plain loop over the messages in (offset, partition) order
    recs = [r for r in pq.read_table(os.path.join(sf_dir(d), "broker_records.parquet")).to_pylist()
            if r["topic"] == "person-upsert"]
    recs.sort(key=lambda r: (r["offset"], r["partition"]))
    state, counts, want = {}, {}, []
    for r in recs:
        v = None
        if r["value"] is not None:
            try:
                v = json.loads(r["value"].decode("utf-8"))
            except ValueError:
                continue
            if not isinstance(v, dict):
                continue
        try:
            kid = json.loads(r["key"].decode("utf-8")).get("id")
        except (ValueError, AttributeError):
            continue
        if not isinstance(kid, int):
            continue
        g_new = None if v is None else (v.get("gender") if isinstance(v.get("gender"), str) else None)
        old = state.get(kid)
        new = None if v is None else ("live", g_new)
        if old == new:
            continue
        for g, dlt in ([(old[1], -1)] if old else []) + ([(new[1], 1)] if new else []):
            if old and new and old[1] == new[1]:
                break
            counts[g] = counts.get(g, 0) + dlt
            want.append((json.dumps({"gender": g}, separators=(",", ":")) if g is not None else "{}",
                         None if counts[g] == 0 else json.dumps({"cnt": counts[g]}, separators=(",", ":"))))
        state[kid] = new
    got = [(r["key"], r["value"]) for r in log.orderBy("offset", "partition").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    live = {json.loads(r["key"]).get("gender"): json.loads(r["value"])["cnt"] for r in
            spark.read.parquet(log_dir).withColumn("batch_id", F.lit(0)).groupBy("key")
            .agg(F.max_by("value", F.struct("offset", "partition")).alias("value")).where("value IS NOT NULL").collect()}
    assert live == {r["gender"]: r["cnt"] for r in table.collect()}
