"""Person messages from the ``person-upsert`` topic: as an upsert table, as an append
stream ranked by age, and counted per nick and per gender.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import tables
from eventide.operators.changelog import count_change_rows, diff_snapshots, state_deltas, upsert_log
from eventide.operators.ranking import top_n
from eventide.session import work_dir
from eventide.sources.broker import decode_json, upsert_table, utf8

TOPIC = "person-upsert"
PERSON_SCHEMA = "id long, name string, nick string, age int, gender string"


def person_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with a JSON-object value as an appended row (partition, offset kept)."""
    recs = tables.broker_records(spark, data_dir, TOPIC, ["value", "partition", "offset"])
    p = decode_json(utf8("value"), PERSON_SCHEMA)
    return recs.select(p.alias("p"), "partition", "offset").where(F.col("p").isNotNull()) \
        .select("p.*", "partition", "offset")


def person_upsert_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic read as a keyed table of latest values; a null value deletes the key."""
    recs = tables.broker_records(spark, data_dir, TOPIC, ["key", "value", "offset"])
    snap = upsert_table(recs, "id long", "id", PERSON_SCHEMA, ["name", "nick", "age", "gender"])
    return snap.where(F.col("id").isNotNull()).select("id", "name", "nick", "age", "gender", "last_offset")


def gender_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows (offset, partition, gender, kind, cnt) of the live count per gender, with messages applied by offset, then partition."""
    recs = tables.broker_records(spark, data_dir, TOPIC, ["key", "value", "partition", "offset"])
    person = decode_json(utf8("value"), "gender string")
    changes = recs.select(decode_json(utf8("key"), "id long")["id"].alias("id"), "offset", "partition",
                          F.col("value").isNull().alias("_del"), person.isNotNull().alias("_object"), person["gender"].alias("gender"))
    changes = changes.where("id is not null and (_del or _object)").drop("_object")
    order = ["offset", "partition"]
    bounds = recs.select("offset")
    deltas = state_deltas(changes, "id", order, "gender", ~F.col("_del"), bounds_from=bounds)
    return count_change_rows(deltas, "gender", order, bounds_from=bounds)


def gender_count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upsert log of the live count per gender, as messages.

    One record per change of a gender's count: key ``{"gender": ..}``, value
    ``{"cnt": ..}``, or a null value (a delete) when a gender empties.
    """
    return gender_count_changes(spark, data_dir).where(F.col("kind") != "-U").select(
        "offset", "partition", F.to_json(F.struct("gender"), {"ignoreNullFields": "false"}).alias("key"),
        F.when(F.col("kind") == "-D", F.lit(None).cast("string")).otherwise(F.to_json(F.struct("cnt"))).alias("value"))


def gender_count_upsert_log(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """The live count per gender after every person message, published as a keyed log and read back from it."""
    log_dir = log_dir or work_dir(spark, "gender_count_upsert_log")
    gender_count_log(spark, data_dir).write.parquet(log_dir)
    log = spark.read.schema("offset long, partition int, key string, value string").parquet(log_dir)
    return log.select("partition", "offset", F.from_json("key", "gender string")["gender"].alias("gender"),
                      F.from_json("value", "cnt long")["cnt"].alias("cnt"))


def upsert_gender_counts(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Live persons per gender over the upsert table; the count changes are written as an upsert log.

    The log (see ``gender_count_log``) goes to ``log_dir``; replaying it keeps the
    newest record per key and drops deleted keys, which gives the returned table.
    """
    log_dir = log_dir or work_dir(spark, "upsert_gender_counts_log")
    gender_count_log(spark, data_dir).write.parquet(log_dir)
    return person_upsert_snapshot(spark, data_dir).groupBy("gender").agg(F.count(F.lit(1)).alias("cnt"))


def nick_user_counts(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Distinct person ids per nick over all messages, also written as an upsert log keyed by nick."""
    rows = person_rows(spark, data_dir).where(F.col("nick").isNotNull() & F.col("id").isNotNull())
    counts = rows.groupBy("nick").agg(F.count_distinct("id").alias("user_cnt"))
    log_dir = log_dir or work_dir(spark, "nick_user_counts_log")
    empty = spark.createDataFrame([], counts.schema)
    upsert_log(diff_snapshots(empty, counts, ["nick"]), ["nick"]).write.parquet(log_dir)
    return counts


def person_top3_by_age(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` oldest person records per gender (ties by partition, then offset)."""
    ranked = top_n(person_rows(spark, data_dir), ["gender"],
                   [F.col("age").desc_nulls_last(), F.col("partition"), F.col("offset")], n)
    return ranked.select("gender", "rn", "id", "name", "age", "partition", "offset")


def top3_odd_age_counts(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Top-three-by-age ranks filtered to odd ages, upserted by (gender, rn), then aggregated again.

    The filtered ranks are written as an upsert log keyed by ``(gender, rn)``; the
    maximum age per gender is computed from the table that log describes.
    """
    top = person_top3_by_age(spark, data_dir)
    odd = top.where(F.col("age") % 2 != 0).select("gender", "rn", "age")
    log_dir = log_dir or work_dir(spark, "top3_odd_age_counts_log")
    empty = spark.createDataFrame([], odd.schema)
    upsert_log(diff_snapshots(empty, odd, ["gender", "rn"]), ["gender", "rn"]).write.parquet(log_dir)
    log = spark.read.schema("key string, value string").parquet(log_dir).where(F.col("value").isNotNull())
    upserted = log.select(F.from_json("key", "gender string, rn int")["gender"].alias("gender"),
                          F.from_json("value", "age int")["age"].alias("age"))
    return upserted.groupBy("gender").agg(F.max("age").alias("max_age"))


_PERSONS_SQL = """
SELECT json_extract_string(v, '$.name') AS name, json_extract_string(v, '$.nick') AS nick,
       json_extract_string(v, '$.gender') AS gender,
       CASE WHEN json_type(v, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.id') AS BIGINT) END AS id,
       CASE WHEN json_type(v, '$.age') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.age') AS INTEGER) END AS age,
       "partition", "offset", k
FROM (SELECT decode(value) AS v, decode(key) AS k, "partition", "offset"
      FROM broker_records WHERE topic = 'person-upsert' AND value IS NOT NULL)
WHERE json_valid(v) AND json_type(v) = 'OBJECT'
"""

NICK_USER_COUNTS_SQL = f"""
SELECT nick, count(DISTINCT id) AS user_cnt FROM ({_PERSONS_SQL}) WHERE nick IS NOT NULL AND id IS NOT NULL GROUP BY nick
"""

PERSON_TOP3_BY_AGE_SQL = f"""
SELECT gender, rn, id, name, age, "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY gender ORDER BY age DESC NULLS LAST, "partition", "offset") AS rn
  FROM ({_PERSONS_SQL})) WHERE rn <= 3
"""

TOP3_ODD_AGE_COUNTS_SQL = f"""
SELECT gender, max(age) AS max_age FROM ({PERSON_TOP3_BY_AGE_SQL}) WHERE age % 2 <> 0 GROUP BY gender
"""

_UPSERT_SQL = """
WITH m AS (SELECT CAST(json_extract(decode(key), '$.id') AS BIGINT) AS kid, "offset",
                  decode(value) AS v
           FROM broker_records WHERE topic = 'person-upsert'),
u AS (SELECT * FROM m WHERE v IS NULL OR (json_valid(v) AND json_type(v) = 'OBJECT')),
l AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY kid ORDER BY "offset" DESC) = 1)
SELECT kid AS id, json_extract_string(v, '$.name') AS name, json_extract_string(v, '$.nick') AS nick,
       CASE WHEN json_type(v, '$.age') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.age') AS INTEGER) END AS age,
       json_extract_string(v, '$.gender') AS gender, "offset" AS last_offset
FROM l WHERE v IS NOT NULL AND kid IS NOT NULL
"""

PERSON_UPSERT_SNAPSHOT_SQL = _UPSERT_SQL

UPSERT_GENDER_COUNTS_SQL = f"SELECT gender, count(*) AS cnt FROM ({_UPSERT_SQL}) GROUP BY gender"

GENDER_COUNT_UPSERT_LOG_SQL = """
WITH m AS (SELECT "offset" * 1000 + "partition" AS seq, "partition", "offset", decode(key) AS k, decode(value) AS v
           FROM broker_records WHERE topic = 'person-upsert'),
j AS (SELECT seq, "partition", "offset", CAST(json_extract(k, '$.id') AS BIGINT) AS id, v IS NOT NULL AS live,
             CASE WHEN json_type(v, '$.gender') = 'VARCHAR' THEN json_extract_string(v, '$.gender') END AS gender
      FROM m WHERE json_valid(k) AND json_type(k, '$.id') IN ('UBIGINT', 'BIGINT')
        AND (v IS NULL OR (json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT'))),
p AS (SELECT *, coalesce(lag(live) OVER w, false) AS was, lag(gender) OVER w AS old FROM j WINDOW w AS (PARTITION BY id ORDER BY seq)),
d AS (SELECT seq, "partition", "offset", gender, 1 AS n FROM p WHERE live UNION ALL
      SELECT seq, "partition", "offset", old, -1 FROM p WHERE was),
s AS (SELECT seq, "partition", "offset", gender, sum(n) AS n FROM d GROUP BY ALL HAVING sum(n) <> 0)
SELECT "partition", "offset", gender, nullif(sum(n) OVER (PARTITION BY gender ORDER BY seq), 0)::BIGINT AS cnt FROM s
"""
