"""Jobs over the score table kept current from its change log.

Changes are applied in ``change_seq`` order; ``r``, ``c`` and ``u`` set the row for
``id`` (nulls included), ``d`` removes it whatever image it carries, and a removed
id may come back. Redelivered copies share a ``change_seq`` and are one change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import tables
from eventide.functions.time import ms_ts
from eventide.operators.changelog import count_change_rows, snapshot, state_deltas, version_history
from eventide.operators.prefix import bucket_bounds, default_buckets
from eventide.operators.ranking import top_n
from eventide.operators.top_changes import top_n_changes
from eventide.session import cut_lineage, work_dir, written


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final score table: id, name, gender, score, last_seq, last_ts_ms."""
    changes = tables.score_changes(spark, data_dir)
    snap = snapshot(changes, ["id"], "change_seq", F.col("op") == "d")
    return snap.select("id", "name", "gender", "score", F.col("change_seq").alias("last_seq"),
                       F.col("ts_ms").alias("last_ts_ms"))


def score_table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final contents of the score table after every change is applied."""
    return score_table(spark, data_dir)


def score_gender_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live row count and mean score per gender."""
    return score_table(spark, data_dir).groupBy("gender").agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("score").alias("avg_score"))


def top2_scores_per_gender(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Per gender, the ``n`` highest non-null scores of live rows with their ranks."""
    live = score_table(spark, data_dir).where(F.col("score").isNotNull())
    ranked = top_n(live, ["gender"], [F.col("score").desc(), F.col("id")], n, "rank")
    return ranked.select("gender", "rank", "score")


def top2_rows_per_gender(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Per gender, the ``n`` live rows with the highest score; the earlier-changed row wins a tie."""
    live = score_table(spark, data_dir).where(F.col("score").isNotNull())
    ranked = top_n(live, ["gender"], [F.col("score").desc(), F.col("last_seq")], n, "rank")
    return ranked.select("gender", "rank", "id", "name", "score")


def cdc_gender_top2(spark: SparkSession, data_dir: str, n: int = 2, table: str | None = None) -> DataFrame:
    """Top ``n`` names per gender by summed score over the current table, upserted by (gender, rn).

    One row for each (gender, rn) is written to ``table`` and returned; ``cdc_gender_top2_changes`` gives the
    changes that lead there.
    """
    per_name = score_table(spark, data_dir).groupBy("gender", "name").agg(F.sum("score").alias("score_amt"))
    ranked = top_n(per_name, ["gender"], [F.col("score_amt").desc_nulls_last(), F.col("name").asc_nulls_first()], n)
    return written(ranked.select("gender", "rn", "name", "score_amt"), table or work_dir(spark, "cdc_gender_top2"))


def gender_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows of the live count per gender after every applied change.

    Each change is compared with the previous state of its id (the latest earlier
    change, found with a running ``last`` per id); a move between genders yields a
    -1 for the old gender and a +1 for the new one.
    """
    changes = tables.score_changes(spark, data_dir).select("change_seq", "id", "op", "gender")
    raw = tables.read(spark, data_dir, "score_changes", ["change_seq"])
    deltas = state_deltas(changes, "id", ["change_seq"], "gender", F.col("op") != "d", bounds_from=raw)
    return count_change_rows(deltas, "gender", "change_seq", bounds_from=raw)


def _score_versions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[float]]:
    """Versions of the score table's rows, and bounds that cut ``change_seq`` into even buckets."""
    raw = tables.read(spark, data_dir, "score_changes", ["change_seq"])
    bounds = bucket_bounds(raw, "change_seq", default_buckets(raw))
    changes = tables.score_changes(spark, data_dir)
    return version_history(changes, "id", "change_seq", "ts_ms", ["name", "gender", "score"], F.col("op") == "d", bounds), bounds


def score_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who held which score when: every version of every row of the score table, with the time it was valid."""
    versions, _ = _score_versions(spark, data_dir)
    return versions.select("id", "name", "gender", "score", F.col("from_change_seq").alias("valid_from_seq"),
                           F.col("to_change_seq").alias("valid_to_seq"), ms_ts(F.col("from_ts_ms")).alias("valid_from"),
                           ms_ts(F.col("to_ts_ms")).alias("valid_to"))


def cdc_gender_top2_changes(spark: SparkSession, data_dir: str, n: int = 2, log: str | None = None) -> DataFrame:
    """What the table of the top ``n`` names per gender by summed score receives after every score change.

    Upserts and deletes are keyed by (gender, rn). They are written to ``log`` and returned as written; applied in ``change_seq``
    order they leave the final ranks.
    """
    versions, bounds = _score_versions(spark, data_dir)
    versions = cut_lineage(spark, versions)
    comes = F.struct(F.col("from_change_seq").alias("change_seq"), F.lit(1).alias("sign"))
    goes = F.struct(F.col("to_change_seq").alias("change_seq"), F.lit(-1).alias("sign"))
    moves = versions.select("gender", "name", F.col("score").alias("score_amt"), F.inline(F.array(comes, goes))).where("change_seq is not null")
    log = log or work_dir(spark, "cdc_gender_top2_changes")
    changes = top_n_changes(moves, "gender", "name", "score_amt", "change_seq", bounds, n)
    changes.write.parquet(log)
    return spark.read.schema(changes.schema).parquet(log)


_TABLE_SQL = """
WITH c AS (SELECT DISTINCT * FROM score_changes),
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) = 1)
SELECT id, name, gender, score, change_seq AS last_seq, ts_ms AS last_ts_ms FROM l WHERE op <> 'd'
"""

SCORE_TABLE_SNAPSHOT_SQL = _TABLE_SQL

SCORE_GENDER_AGG_SQL = f"""
SELECT gender, count(*) AS cnt, avg(score) AS avg_score FROM ({_TABLE_SQL}) GROUP BY gender
"""

TOP2_SCORES_PER_GENDER_SQL = f"""
SELECT gender, rank, score FROM (
  SELECT gender, score, row_number() OVER (PARTITION BY gender ORDER BY score DESC, id) AS rank
  FROM ({_TABLE_SQL}) WHERE score IS NOT NULL) WHERE rank <= 2
"""

TOP2_ROWS_PER_GENDER_SQL = f"""
SELECT gender, rank, id, name, score FROM (
  SELECT *, row_number() OVER (PARTITION BY gender ORDER BY score DESC, last_seq) AS rank
  FROM ({_TABLE_SQL}) WHERE score IS NOT NULL) WHERE rank <= 2
"""

CDC_GENDER_TOP2_SQL = f"""
SELECT gender, rn, name, score_amt FROM (
  SELECT *, row_number() OVER (PARTITION BY gender ORDER BY score_amt DESC NULLS LAST, name ASC NULLS FIRST) AS rn
  FROM (SELECT gender, name, sum(score) AS score_amt FROM ({_TABLE_SQL}) GROUP BY gender, name)) WHERE rn <= 2
"""

GENDER_COUNT_CHANGELOG_SQL = """
WITH c AS (SELECT DISTINCT change_seq, id, op, gender FROM score_changes),
p AS (SELECT *, lag(op <> 'd') OVER w AS was, lag(gender) OVER w AS pg FROM c
      WINDOW w AS (PARTITION BY id ORDER BY change_seq)),
d AS (SELECT change_seq, pg AS gender, -1 AS delta FROM p
      WHERE coalesce(was, false) AND NOT (op <> 'd' AND pg IS NOT DISTINCT FROM gender)
      UNION ALL
      SELECT change_seq, gender, 1 FROM p
      WHERE op <> 'd' AND NOT (coalesce(was, false) AND pg IS NOT DISTINCT FROM gender)),
r AS (SELECT *, sum(delta) OVER (PARTITION BY gender ORDER BY change_seq) AS new FROM d)
SELECT change_seq, gender, '+I' AS kind, new AS cnt FROM r WHERE new - delta = 0
UNION ALL SELECT change_seq, gender, '-D', new - delta FROM r WHERE new = 0
UNION ALL SELECT change_seq, gender, '-U', new - delta FROM r WHERE new - delta <> 0 AND new <> 0
UNION ALL SELECT change_seq, gender, '+U', new FROM r WHERE new - delta <> 0 AND new <> 0
"""

SCORE_VERSION_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM score_changes),
p AS (SELECT *, lag(op) OVER w AS pop, lag(name) OVER w AS pn, lag(gender) OVER w AS pg, lag(score) OVER w AS ps FROM c
      WINDOW w AS (PARTITION BY id ORDER BY change_seq)),
e AS (SELECT * FROM p WHERE CASE WHEN op = 'd' THEN coalesce(pop, 'd') <> 'd'
        ELSE coalesce(pop, 'd') = 'd' OR name IS DISTINCT FROM pn OR gender IS DISTINCT FROM pg OR score IS DISTINCT FROM ps END),
v AS (SELECT *, lead(change_seq) OVER w AS to_seq, lead(ts_ms) OVER w AS to_ms FROM e WINDOW w AS (PARTITION BY id ORDER BY change_seq))
SELECT id, name, gender, score, change_seq AS valid_from_seq, to_seq AS valid_to_seq, make_timestamp(ts_ms * 1000) AS valid_from,
       make_timestamp(to_ms * 1000) AS valid_to
FROM v WHERE op <> 'd'
"""

# every state of the table after every change: for small inputs only
CDC_GENDER_TOP2_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM score_changes),
v AS (SELECT *, lead(change_seq) OVER (PARTITION BY id ORDER BY change_seq) AS until FROM c),
s AS (SELECT change_seq, row_number() OVER (ORDER BY change_seq) AS k FROM c),
a AS (SELECT k, gender, name, round(sum(score), 6) AS amt
      FROM s JOIN v ON v.change_seq <= s.change_seq AND s.change_seq < coalesce(v.until, 9223372036854775807)
      WHERE op <> 'd' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY k, gender ORDER BY amt DESC NULLS LAST, name ASC NULLS FIRST)::INTEGER AS rn FROM a
      QUALIFY rn <= 2),
b AS (SELECT k, gender, rn, name, amt, 1 AS now FROM r UNION ALL SELECT k + 1, gender, rn, name, amt, 0 FROM r),
d AS (SELECT k, gender, rn, max(now) AS has_new, min(now) = 0 AS has_old,
             first(name) FILTER (WHERE now = 1) AS name, first(amt) FILTER (WHERE now = 1) AS amt,
             first(name) FILTER (WHERE now = 0) AS old_name, first(amt) FILTER (WHERE now = 0) AS old_amt
      FROM b GROUP BY k, gender, rn)
SELECT change_seq, gender, rn, CASE WHEN has_new = 1 THEN 'upsert' ELSE 'delete' END AS op, name, amt AS score_amt
FROM d JOIN s USING (k)
WHERE has_new = 0 OR NOT has_old OR name IS DISTINCT FROM old_name OR amt IS DISTINCT FROM old_amt
"""
