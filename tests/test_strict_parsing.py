"""Malformed and wrong-typed input, made up for these tests, and results under another session time zone."""

import datetime

import pytest
from pyspark.sql import functions as F

from eventide.functions.time import hour_bucket, parse_second_text_ms
from eventide.functions.udfs import SplitParts, java_split
from eventide.sources.broker import decode_json, is_json_object
from eventide.sources.lines import is_integer, quoted_csv


def test_only_whole_json_objects_pass(spark):
    texts = {'{"id":1}]': False, '{"id":1}] x': False, '{"id":NaN}': False, '{"a":1},"mark":1}': False, 'null': False, '{"id":2}': True, ' {"id":2, "id":3} ': True, '{}': True, '{"id":2} trailing': False, "{'id':4}": False,
             '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False, '[1]': False, '"{a"': False, '': False, '{"a":': False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object(F.col("t")).alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == texts


def test_text_fields_take_only_text(spark):
    texts = ['{"id":1,"n":"5","s":{"x":"a"}}', '{"id":2,"n":5,"s":{"x":true}}', '{"id":3,"n":{"a":1}}', '{"id":"4","n":null}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        decode_json(F.col("t"), "id long, n string, s struct<x: string>").alias("j")).select("j.id", "j.n", "j.s.x")
    assert [tuple(r) for r in rows.collect()] == [(1, "5", "a"), (2, None, None), (3, None, None), (None, None, None)]


def test_integers_end_with_their_last_digit(spark):
    texts = {"3": True, "-3": True, "3\n": False, "3\r": False, " 3": False, "": False, "99999999999999999999": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_integer(F.col("t")).alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == texts


def test_empty_csv_fields_are_empty_text(spark):
    lines = ["1,,5", ",bob,5", "2,\\N,\\N", "3,|a,b|,7", "#4,x,1", "5,x", ""]
    rows = quoted_csv(spark.createDataFrame([(t,) for t in lines], "line string"), "line", ["id", "name", "age"],
                      {"id": "long", "age": "int"}).where("_valid").select("id", "name", "age")
    assert [tuple(r) for r in rows.collect()] == [(1, "", 5), (2, None, None), (3, "a,b", 7)]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai", "America/New_York"])
def test_times_do_not_follow_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([("2024-03-10 02:30:00.5",), ("2024-03-10 02:30:00\n",), ("2024/03/10 02:30:00",)], "t string")
        ms = parse_second_text_ms(F.col("t"))
        got = [tuple(r) for r in rows.select(ms, hour_bucket(F.timestamp_millis(ms))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = int(datetime.datetime(2024, 3, 10, 2, 30, tzinfo=datetime.UTC).timestamp()) * 1000 + 500
    assert got == [(want, "2024-03-10--02"), (None, None), (None, None)]


def test_an_empty_text_is_one_empty_part(spark):
    parts = {"": [""], ",": [], None: None, "1,": ["1"], ",2": ["", "2"], "1,,2,,": ["1", "", "2"]}
    rows = spark.createDataFrame([(t,) for t in parts], "t string").select("t", java_split(F.col("t")).alias("parts")).collect()
    assert {r.t: r.parts for r in rows} == parts
    spark.udtf.register("split_parts", SplitParts)
    for text, want in parts.items():
        given = "null" if text is None else f"'{text}'"
        assert [r.part for r in spark.sql(f"SELECT * FROM split_parts({given}) ORDER BY pos").collect()] == (want or [])
