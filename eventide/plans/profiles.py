"""Jobs over user profiles: nested arrays, running per-gender aggregates in guid
order, user-defined functions, a table function and a CSV export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import tables
from eventide.functions.udfs import MEAN, java_split, register_udfs, run_accumulator, upper_text
from eventide.operators.prefix import prefix_scan
from eventide.session import work_dir
from eventide.sinks.files import write_csv_export, read_csv_export


def _profiles(spark, data_dir, columns) -> DataFrame:
    return tables.read(spark, data_dir, "user_profiles", columns)


def friend_count():
    return F.when(F.col("friends").isNull(), F.lit(0)).otherwise(F.size("friends"))


def friends_flatten(spark: SparkSession, data_dir: str, max_friends: int = 3) -> DataFrame:
    """One row per friend of users with at most ``max_friends`` friends."""
    users = _profiles(spark, data_dir, ["guid", "gender", "name", "friends"]).where(
        F.col("friends").isNotNull() & (F.size("friends") <= max_friends))
    flat = users.select("guid", "gender", "name", F.posexplode("friends").alias("p", "f"))
    return flat.select("guid", "gender", "name", (F.col("p") + 1).alias("pos"),
                       F.col("f.fid").alias("fid"), F.col("f.name").alias("friend_name"))


def gender_running_friend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender in guid order, the running total of friend counts on each user row."""
    users = _profiles(spark, data_dir, ["guid", "gender", "name", "city", "friends"]).withColumn("_fc", friend_count())
    run = prefix_scan(users, ["guid"], {"running_total": ("sum", F.col("_fc").cast("long"))}, keys=["gender"])
    return run.select("guid", "gender", "name", "city", "running_total")


def gender_running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender in guid order, the running maximum friend count; other fields stay the first row's."""
    users = _profiles(spark, data_dir, ["guid", "gender", "name", "friends"]).withColumn("_fc", friend_count())
    run = prefix_scan(users, ["guid"], {"max_friends": ("max", F.col("_fc")),
                                        "_first": ("first", F.struct("guid", "name"))}, keys=["gender"])
    return run.select("guid", "gender", F.col("max_friends").cast("int"),
                      F.col("_first.guid").alias("first_guid"), F.col("_first.name").alias("first_name"))


def gender_running_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender in guid order, the user holding the most friends so far; the earlier user wins a tie.

    A running maximum over ``(friend count, -guid)`` carries the whole row of the
    extreme, so the first user to reach a count keeps it.
    """
    users = _profiles(spark, data_dir, ["guid", "gender", "name", "friends"]).withColumn("_fc", friend_count())
    best = F.struct(F.col("_fc").alias("friend_count"), (-F.col("guid")).alias("_neg"), F.col("guid").alias("guid"),
                    F.col("name").alias("name"))
    run = prefix_scan(users, ["guid"], {"_best": ("max", best)}, keys=["gender"])
    return run.select("guid", "gender", F.col("_best.guid").alias("best_guid"), F.col("_best.name").alias("best_name"),
                      F.col("_best.friend_count").alias("best_friend_count"))


def gender_argmax_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender, the user with the most friends; the greatest guid wins a tie."""
    users = _profiles(spark, data_dir, ["guid", "gender", "name", "city", "friends"]).withColumn("_fc", friend_count())
    best = users.groupBy("gender").agg(
        F.max_by(F.struct("guid", "name", "city", "_fc"), F.struct("_fc", "guid")).alias("b"))
    return best.select("gender", "b.guid", "b.name", "b.city", F.col("b._fc").alias("friend_count"))


def udf_upper_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile names through the registered ``upper_text`` function."""
    register_udfs(spark)
    users = _profiles(spark, data_dir, ["guid", "name"])
    return users.select("guid", "name", upper_text("name").alias("name_upper"))


def gender_mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles and mean age per gender through a user-defined accumulator."""
    users = _profiles(spark, data_dir, ["gender", "age"]).withColumnRenamed("age", "value")
    return run_accumulator(users, ["gender"], MEAN)


def profile_tags_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag of each profile."""
    users = _profiles(spark, data_dir, ["guid", "tags"])
    return users.select("guid", F.posexplode("tags").alias("p", "tag")).select(
        "guid", (F.col("p") + 1).alias("pos"), "tag")


def phone_number_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone numbers split into (pos, part, length) rows, left-joined so every user stays."""
    users = _profiles(spark, data_dir, ["guid", "phone_numbers"])
    parts = users.select("guid", F.posexplode_outer(java_split(F.col("phone_numbers"))).alias("p", "part"))
    return parts.select("guid", (F.col("p") + 1).alias("pos"), "part", F.length("part").alias("length"))


EXPORT_SCHEMA = "guid long, name string, age int, gender string, city string, tags_json string"


def text_csv_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Overwrite a CSV export of the profiles (tags as JSON) and read it back."""
    target = target or work_dir(spark, "text_csv_export")
    users = _profiles(spark, data_dir, ["guid", "name", "age", "gender", "city", "tags"])
    export = users.select("guid", "name", "age", "gender", "city", F.to_json("tags").alias("tags_json"))
    write_csv_export(export, target)
    return read_csv_export(spark, target, EXPORT_SCHEMA)


_PROFILES_FC_SQL = "SELECT *, coalesce(len(friends), 0) AS fc FROM user_profiles"

FRIENDS_FLATTEN_SQL = """
SELECT guid, gender, name, i::INTEGER AS pos, friends[i].fid AS fid, friends[i].name AS friend_name
FROM user_profiles, range(1, 4) r(i) WHERE friends IS NOT NULL AND len(friends) <= 3 AND i <= len(friends)
"""

GENDER_RUNNING_FRIEND_TOTALS_SQL = f"""
SELECT guid, gender, name, city, sum(fc) OVER (PARTITION BY gender ORDER BY guid) AS running_total
FROM ({_PROFILES_FC_SQL})
"""

GENDER_RUNNING_MAX_SQL = f"""
SELECT guid, gender, max(fc) OVER (PARTITION BY gender ORDER BY guid)::INTEGER AS max_friends,
       first_value(guid) OVER (PARTITION BY gender ORDER BY guid) AS first_guid,
       first_value(name) OVER (PARTITION BY gender ORDER BY guid) AS first_name
FROM ({_PROFILES_FC_SQL})
"""

GENDER_ARGMAX_LAST_SQL = f"""
SELECT gender, guid, name, city, fc::INTEGER AS friend_count FROM ({_PROFILES_FC_SQL})
QUALIFY row_number() OVER (PARTITION BY gender ORDER BY fc DESC, guid DESC) = 1
"""

GENDER_RUNNING_ARGMAX_SQL = f"""
SELECT guid, gender, b.guid AS best_guid, b.name AS best_name, b.fc::INTEGER AS best_friend_count FROM (
  SELECT guid, gender, max({{'fc': fc, 'neg': -guid, 'guid': guid, 'name': name}})
         OVER (PARTITION BY gender ORDER BY guid) AS b FROM ({_PROFILES_FC_SQL}))
"""

GENDER_MEAN_AGE_SQL = "SELECT gender, count(*) AS users, avg(age) AS avg_age FROM user_profiles GROUP BY gender"

PROFILE_TAGS_UNNEST_SQL = """
SELECT guid, generate_subscripts(tags, 1)::INTEGER AS pos, unnest(tags) AS tag FROM user_profiles
"""

PHONE_NUMBER_PARTS_SQL = """
WITH s AS (SELECT guid, phone_numbers AS p, regexp_replace(phone_numbers, ',+$', '') AS t FROM user_profiles),
a AS (SELECT guid, CASE WHEN p IS NULL OR (t = '' AND p <> '') THEN [] ELSE string_split(t, ',') END AS parts FROM s)
SELECT guid, pos, part, length(part)::INTEGER AS length
FROM (SELECT guid, generate_subscripts(parts, 1)::INTEGER AS pos, unnest(parts) AS part FROM a)
UNION ALL
SELECT guid, NULL, NULL, NULL FROM a WHERE len(parts) = 0
"""

TEXT_CSV_EXPORT_SQL = """
SELECT guid, name, age, gender, city, CASE WHEN tags IS NULL THEN NULL ELSE to_json(tags)::VARCHAR END AS tags_json
FROM user_profiles
"""
