"""Daily figures of app actions: active users with all subtotals, page views with restatements, and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide import tables
from eventide.functions.time import utc_day
from eventide.operators.id_sets import distinct_by_subsets
from eventide.session import work_dir
from eventide.sinks.files import read_if_written

TOTALS_SCHEMA = "view_day date, page_id string, prev_views long, views long, load_day date"


def active_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions and exact active users for every subset of day, release channel and operating system."""
    day = F.date_from_unix_date(F.floor(F.col("ts_ms") / 86_400_000).cast("int"))
    acts = tables.app_events(spark, data_dir, ["guid", "release_channel", "os_name"], derived={"day": day})
    rolled = distinct_by_subsets(acts, ["day", "release_channel", "os_name"], "guid", "actions", "users")
    return rolled.select("day", "release_channel", "os_name", F.col("all_day").alias("all_days"),
                         F.col("all_release_channel").alias("all_channels"), F.col("all_os_name").alias("all_os"), "actions", "users")


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views with the day they happened (``view_day``) and the day they arrived (``load_day``)."""
    page = F.col("properties").getItem("pageId")
    return tables.app_events(spark, data_dir, [], where=(F.col("event_id") == "pageload") & page.isNotNull(), derived={
        "page_id": page, "view_day": F.date_from_unix_date(F.floor(F.col("ts_ms") / 86_400_000).cast("int")),
        "load_day": utc_day(F.col("received_at")).cast("date")})


def publish_page_views(views: DataFrame, totals: str) -> None:
    """Adds to the table ``totals`` what each night's load changes: the new total per view day and page, and the one before.

    Only load days that the table lacks are worked on, and they build on the totals it holds. So one night can be loaded
    at a time, or many at once, and loading a day again changes nothing.
    """
    spark = views.sparkSession
    known = read_if_written(spark, totals, TOTALS_SCHEMA)
    loaded = known.select("load_day").distinct()  # one row for each night
    gains = views.join(F.broadcast(loaded), "load_day", "left_anti").groupBy("load_day", "view_day", "page_id").agg(F.count("*").alias("gain"))
    held = known.groupBy("view_day", "page_id").agg(F.max("views").alias("held"))  # totals only grow
    nights = Window.partitionBy("view_day", "page_id").orderBy("load_day")
    total = F.coalesce("held", F.lit(0)) + F.sum("gain").over(nights)
    (gains.join(held, ["view_day", "page_id"], "left").withColumn("views", total)
          .select("view_day", "page_id", F.nullif(F.col("views") - F.col("gain"), F.lit(0)).alias("prev_views"), "views", "load_day")
          .hint("rebalance", "load_day").write.mode("append").partitionBy("load_day").parquet(totals))


def page_view_restatements(spark: SparkSession, data_dir: str, totals: str | None = None) -> DataFrame:
    """Daily page views as each night's load published them, restated when late views arrived."""
    totals = totals or work_dir(spark, "page_view_restatements")
    publish_page_views(page_views(spark, data_dir), totals)
    return read_if_written(spark, totals, TOTALS_SCHEMA).select("load_day", "view_day", "page_id", "prev_views", "views")


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the users first seen on a day: how many are active again on each later day."""
    active = tables.read(spark, data_dir, "app_events", ["guid", "received_at"]).select(
        "guid", utc_day(F.col("received_at")).cast("date").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("guid"))  # a user has at most one row for each day
    counts = active.withColumn("cohort_day", first).groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_no")).agg(
        F.count("*").alias("active_users"))
    cohort = F.max(F.when(F.col("day_no") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_users", cohort).select(
        "cohort_day", "day_no", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


ACTIVE_USERS_ROLLUP_SQL = """
WITH a AS (SELECT DISTINCT record_id, guid, release_channel, os_name, make_timestamp(ts_ms * 1000)::DATE AS day FROM app_events)
SELECT day, release_channel, os_name, grouping(day) = 1 AS all_days, grouping(release_channel) = 1 AS all_channels,
       grouping(os_name) = 1 AS all_os, count(*) AS actions, count(DISTINCT guid) AS users
FROM a GROUP BY CUBE (day, release_channel, os_name)
"""

PAGE_VIEW_RESTATEMENTS_SQL = """
WITH v AS (SELECT DISTINCT record_id, make_timestamp(ts_ms * 1000)::DATE AS view_day, (received_at AT TIME ZONE 'UTC')::DATE AS load_day,
                  properties['pageId'] AS page_id
           FROM app_events WHERE event_id = 'pageload' AND properties['pageId'] IS NOT NULL),
g AS (SELECT load_day, view_day, page_id, count(*) AS n FROM v GROUP BY ALL),
t AS (SELECT *, sum(n) OVER (PARTITION BY view_day, page_id ORDER BY load_day)::BIGINT AS views FROM g)
SELECT load_day, view_day, page_id, nullif(views - n, 0) AS prev_views, views FROM t
"""

USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT guid, (received_at AT TIME ZONE 'UTC')::DATE AS day FROM app_events),
c AS (SELECT guid, min(day) AS cohort_day FROM a GROUP BY guid),
s AS (SELECT cohort_day, count(*) AS cohort_users FROM c GROUP BY cohort_day)
SELECT cohort_day, (a.day - cohort_day)::INTEGER AS day_no, cohort_users, count(*) AS active_users, count(*) / cohort_users AS retention
FROM a JOIN c USING (guid) JOIN s USING (cohort_day) GROUP BY cohort_day, a.day, cohort_users
"""
