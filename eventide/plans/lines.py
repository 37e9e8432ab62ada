"""Jobs over raw text lines: word counts, action and user lines, CSV and JSON records.

Channels of ``text_lines``: ``wc`` (free text), ``act`` (``id,eventId,cnt``),
``dim`` (``id,gender,city``), ``csv`` (``id,name,age`` with ``|`` quotes) and
``json`` (person records with nested objects).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import tables
from eventide.functions.time import hour_bucket
from eventide.operators.joins import asof_latest
from eventide.operators.prefix import prefix_scan
from eventide.session import work_dir, written
from eventide.sinks.files import split_outputs
from eventide.sources.broker import decode_json
from eventide.sources.lines import delimited, quoted_csv, words

ACT_TYPES = {"id": "long", "cnt": "int"}


def action_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``act`` lines split into id, event_id, cnt with a ``_valid`` flag."""
    lines = tables.text_lines(spark, data_dir, "act").select("line_id", "line", "received_at")
    return delimited(lines, "line", ["id", "event_id", "cnt"], ACT_TYPES)


def user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ``dim`` lines: three fields with an integer id."""
    lines = tables.text_lines(spark, data_dir, "dim").select("line_id", "line")
    return delimited(lines, "line", ["id", "gender", "city"], {"id": "long"}).where("_valid")


def _word_rows(spark, data_dir) -> DataFrame:
    lines = tables.text_lines(spark, data_dir, "wc").select("line_id", "line")
    return lines.select("line_id", F.posexplode(words(F.col("line"))).alias("p", "word"))


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word (runs of non-ASCII-white-space characters)."""
    return _word_rows(spark, data_dir).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of each word, emitted at every occurrence in (line, position) order."""
    occ = _word_rows(spark, data_dir).withColumn("pos", (F.col("p") + 1).cast("int")).drop("p")
    run = prefix_scan(occ, ["line_id", "pos"], {"cnt": ("count", F.lit(1))}, keys=["word"])
    return run.select("line_id", "pos", "word", "cnt")


def shard_word_counts(spark: SparkSession, data_dir: str, shards: int = 4) -> DataFrame:
    """Word counts held per processing shard (``line_id mod shards``) instead of per word."""
    per = (_word_rows(spark, data_dir).withColumn("shard", (F.col("line_id") % shards).cast("int"))
           .groupBy("shard", "word").agg(F.count(F.lit(1)).alias("n")))
    return per.groupBy("shard").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("counts"),
                                    F.sum("n").alias("words"))


def quoted_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """``csv`` lines with ``|`` quotes, ``#`` comments and ``\\N`` nulls as typed rows."""
    lines = tables.text_lines(spark, data_dir, "csv").select("line_id", "line")
    parsed = quoted_csv(lines, "line", ["id", "name", "age"], {"id": "long", "age": "int"})
    return parsed.where("_valid").select("line_id", "id", "name", "age")


def lenient_action_lines(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Good ``act`` lines as rows; malformed ones are written to a quarantine folder."""
    parsed = action_lines(spark, data_dir)
    quarantine = quarantine or work_dir(spark, "lenient_action_lines_quarantine")
    parsed.where(~F.col("_valid")).select("line_id", F.col("line").alias("text")) \
        .write.mode("append").parquet(quarantine)
    return parsed.where("_valid").select("line_id", "id", "event_id", "cnt")


JSON_SCHEMA = ("id long, name map<string,string>, "
               "friends array<struct<name:string, info:map<string,string>>>")
JSON_STRUCT_SCHEMA = "id long, name struct<nick:string, formal:string, height:int>"


def _json_lines(spark, data_dir, schema) -> DataFrame:
    lines = tables.text_lines(spark, data_dir, "json").select("line_id", "line")
    return lines.select("line_id", decode_json(F.col("line"), schema).alias("j")).where(F.col("j").isNotNull())


def json_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON lines with the nested name object read as a string map."""
    rows = _json_lines(spark, data_dir, JSON_SCHEMA)
    return rows.select("line_id", "j.id", F.col("j.name").alias("name"),
                       F.col("j.name").getItem("nick").alias("nick"))


def json_name_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON lines with the nested name object read as a typed struct."""
    rows = _json_lines(spark, data_dir, JSON_STRUCT_SCHEMA)
    return rows.select("line_id", "j.id", "j.name.nick", "j.name.formal", "j.name.height")


def json_friends_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per friend of JSON person lines (array of structs holding maps)."""
    rows = _json_lines(spark, data_dir, JSON_SCHEMA)
    flat = rows.select("line_id", "j.id", F.posexplode("j.friends").alias("p", "f"))
    return flat.select("line_id", "id", (F.col("p") + 1).alias("pos"), F.col("f.name").alias("friend_name"),
                       F.col("f.info").getItem("addr").alias("addr"))


def _enriched_actions(spark, data_dir) -> DataFrame:
    facts = action_lines(spark, data_dir).where("_valid").drop("_valid", "line")
    dims = user_lines(spark, data_dir).select("id", "line_id", "gender", "city")
    return asof_latest(facts, dims, ["id"], "line_id", ["gender", "city"], fact_id="line_id",
                       versions_first=False, out="dim",
                       bounds_from=tables.read(spark, data_dir, "text_lines", ["line_id"]))


def broadcast_enrich_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action lines with the latest user line of their id received before them."""
    rows = _enriched_actions(spark, data_dir)
    return rows.select("line_id", "id", "event_id", "cnt", F.col("dim.gender").alias("gender"),
                       F.col("dim.city").alias("city"), F.col("dim.line_id").alias("dim_line_id"))


def draw_number(line_id, copy_no, low: int = 10, high: int = 100):
    """A reproducible number in ``[low, high)`` for one copy of an action line."""
    return (F.lit(low) + F.pmod(F.xxhash64(line_id, copy_no), F.lit(high - low))).cast("int")


def enrich_route_upsert(spark: SparkSession, data_dir: str, outputs: str | None = None, table: str | None = None) -> DataFrame:
    """Repeat, enrich and route action lines, then keep each gender's largest copy.

    Each act line yields ``cnt`` copies, each with its own number in [10, 100);
    copies take the latest earlier user line of their id. One pass writes matched and unmatched copies to folders of
    ``outputs``, in ``yyyy-MM-dd--HH`` buckets of arrival time. Per gender, the
    matched copy with the largest number (earliest copy on ties) is written to ``table`` and returned.
    """
    copies = (_enriched_actions(spark, data_dir).where(F.col("cnt") > 0)
              .withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("cnt"))))
              .select("line_id", "copy_no", "id", "event_id", draw_number(F.col("line_id"), F.col("copy_no")).alias("number"), "dim.gender", "dim.city",
                      F.col("dim").isNotNull().alias("matched"), hour_bucket(F.col("received_at")).alias("bucket")))
    routed = split_outputs(copies, outputs or work_dir(spark, "enrich_route_upsert_copies"), "matched", "bucket")
    best = routed.where("matched").groupBy("gender").agg(F.max_by(
        F.struct("id", "event_id", F.col("number").alias("cnt"), "city"),
        F.struct("number", -F.col("line_id"), -F.col("copy_no"))).alias("b"))
    return written(best.select("gender", "b.id", "b.event_id", "b.cnt", "b.city"), table or work_dir(spark, "enrich_route_upsert_table"))


def connect_two_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """App actions and act lines mapped to one shape, each with its own function, then merged."""
    acts = tables.app_events(spark, data_dir, ["guid", "event_id"])
    a = acts.select(F.lit("app").alias("origin"), F.col("record_id").alias("id"), "guid",
                    F.upper("event_id").alias("label"))
    lines = tables.text_lines(spark, data_dir, "act").select("line_id", "line")
    parsed = delimited(lines, "line", ["id", "event_id", "cnt"], {"id": "long", "cnt": "long"}).where("_valid")
    b = parsed.select(F.lit("act").alias("origin"), F.col("line_id").alias("id"), F.col("id").alias("guid"),
                      (F.col("cnt") * 10).cast("string").alias("label"))
    return a.unionByName(b)


_WORDS_SQL = """
SELECT line_id, unnest(list_filter(regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]+'), lambda x: x <> '')) AS word,
       generate_subscripts(list_filter(regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]+'), lambda x: x <> ''), 1) AS pos
FROM text_lines WHERE channel = 'wc'
"""

WORD_COUNT_BATCH_SQL = f"SELECT word, count(*) AS cnt FROM ({_WORDS_SQL}) GROUP BY word"

WORD_COUNT_ROLLING_SQL = f"""
SELECT line_id, pos::INTEGER AS pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos) AS cnt
FROM ({_WORDS_SQL})
"""

SHARD_WORD_COUNTS_SQL = f"""
WITH w AS (SELECT (line_id % 4)::INTEGER AS shard, word, count(*) AS n FROM ({_WORDS_SQL}) GROUP BY 1, 2)
SELECT shard, map_from_entries(list((word, n))) AS counts, sum(n)::BIGINT AS words FROM w GROUP BY shard
"""

_ACT_SQL = """
SELECT line_id, received_at, string_split(line, ',') AS f FROM text_lines WHERE channel = 'act'
"""

LENIENT_ACTION_LINES_SQL = f"""
SELECT line_id, CAST(f[1] AS BIGINT) AS id, f[2] AS event_id, CAST(f[3] AS INTEGER) AS cnt FROM ({_ACT_SQL})
WHERE len(f) = 3 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[3], '-?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""

_DIM_SQL = """
SELECT line_id, CAST(f[1] AS BIGINT) AS id, f[2] AS gender, f[3] AS city
FROM (SELECT line_id, string_split(line, ',') AS f FROM text_lines WHERE channel = 'dim')
WHERE len(f) = 3 AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
"""

BROADCAST_ENRICH_ACTIONS_SQL = f"""
WITH a AS ({LENIENT_ACTION_LINES_SQL}), d AS ({_DIM_SQL}),
m AS (SELECT a.line_id, max(d.line_id) AS dl FROM a JOIN d ON a.id = d.id AND d.line_id < a.line_id GROUP BY a.line_id)
SELECT a.line_id, a.id, a.event_id, a.cnt, d.gender, d.city, d.line_id AS dim_line_id
FROM a LEFT JOIN m USING (line_id) LEFT JOIN d ON d.line_id = m.dl
"""

CONNECT_TWO_STREAMS_SQL = f"""
SELECT 'app' AS origin, record_id AS id, guid, upper(event_id) AS label
FROM (SELECT DISTINCT record_id, guid, event_id FROM app_events)
UNION ALL
SELECT 'act', line_id, id, CAST(CAST(cnt AS BIGINT) * 10 AS VARCHAR) FROM ({LENIENT_ACTION_LINES_SQL})
"""

_JSON_SQL = """
SELECT line_id, line AS j FROM text_lines WHERE channel = 'json' AND json_valid(line) AND json_type(line) = 'OBJECT'
"""

JSON_NAME_STRUCT_SQL = f"""
SELECT line_id,
       CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.id') AS BIGINT) END AS id,
       CASE WHEN json_type(j, '$.name.nick') = 'VARCHAR' THEN json_extract_string(j, '$.name.nick') END AS nick,
       CASE WHEN json_type(j, '$.name.formal') = 'VARCHAR' THEN json_extract_string(j, '$.name.formal') END AS formal,
       CASE WHEN json_type(j, '$.name.height') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract(j, '$.name.height') AS INTEGER) END AS height
FROM ({_JSON_SQL})
"""

JSON_FRIENDS_NESTED_SQL = f"""
WITH f AS (SELECT line_id,
                  CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.id') AS BIGINT) END AS id,
                  json_extract(j, '$.friends') AS fr FROM ({_JSON_SQL}) WHERE json_type(j, '$.friends') = 'ARRAY')
SELECT line_id, id, i::INTEGER AS pos, json_extract_string(fr, '$[' || (i - 1) || '].name') AS friend_name,
       json_extract_string(fr, '$[' || (i - 1) || '].info.addr') AS addr
FROM (SELECT *, unnest(range(1, json_array_length(fr)::BIGINT + 1)) AS i FROM f)
"""
