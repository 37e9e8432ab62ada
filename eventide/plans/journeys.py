"""What users do in the shop: steps to a purchase, searches that lead to orders, grades of paying users, time per action."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import tables
from eventide.functions.udfs import largest, run_accumulator
from eventide.operators.prefix import bucket_bounds, default_buckets, prefix_scan, with_bucket
from eventide.session import cut_lineage

PURCHASE_STEPS = ("pageload", "addcart", "submitOrder", "payOrder")
PERCENTILES = (50, 90, 95, 99)
WHITE_SPACE = r"[\p{Z}\t-\r\x{85}]+"  # all characters that Unicode counts as white space
AMOUNT = r"\A[0-9]{1,12}(\.[0-9]{1,2})?\z"


def steps_reached(actions: DataFrame, steps: int, keys: list[str], bounds: list[float]) -> DataFrame:
    """Per ``keys``, how many of the steps 1, 2, ... were taken in this order (``reached``), and the first row of step 1 (``first``).

    ``actions`` has ``step``, ``info`` and the order (ts_ms, record_id). Rows are cut at ``bounds`` of ts_ms. Each part says
    where it leads from every step at which it may be entered, and these short answers are put together in order. So one
    session may hold most of the rows, and no task gathers them.
    """
    def onward(start: int) -> Column:
        return F.aggregate("rows", F.lit(start), lambda at, r: F.when(r["step"] == at + 1, r["step"]).otherwise(at))

    parts = with_bucket(actions, "ts_ms", bounds, "part").groupBy(*keys, "part").agg(
        F.sort_array(F.collect_list(F.struct("ts_ms", "record_id", "step"))).alias("rows"),
        F.min(F.when(F.col("step") == 1, F.struct("ts_ms", "record_id", "info"))).alias("first"))
    ends = parts.select(*keys, "first", F.struct("part", F.array(*[onward(s) for s in range(steps)], F.lit(steps)).alias("ends")).alias("p"))
    whole = ends.groupBy(*keys).agg(F.sort_array(F.collect_list("p")).alias("parts"), F.min("first").alias("first"))
    return whole.select(*keys, "first", F.aggregate("parts", F.lit(0), lambda at, p: p["ends"][at]).alias("reached"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and release channel, how many sessions get from a page view to cart, order and payment."""
    event = F.col("event_id")
    step = F.array_position(F.array(*[F.lit(s) for s in PURCHASE_STEPS]), event).cast("int")
    acts = tables.app_events(spark, data_dir, ["guid", "session_id", "ts_ms"], where=event.isin(*PURCHASE_STEPS), derived={
        "step": step, "info": F.when(event == PURCHASE_STEPS[0], F.col("release_channel"))})
    bounds = bucket_bounds(tables.read(spark, data_dir, "app_events", ["ts_ms"]), "ts_ms", default_buckets(acts))
    sessions = steps_reached(acts, len(PURCHASE_STEPS), ["guid", "session_id"], bounds).where("reached > 0")
    day = F.date_from_unix_date(F.floor(F.col("first.ts_ms") / 86_400_000).cast("int"))
    counts = sessions.groupBy(day.alias("day"), F.col("first.info").alias("release_channel")).agg(
        *[F.count_if(F.col("reached") >= k).alias(f"n{k}") for k in range(1, len(PURCHASE_STEPS) + 1)])
    return counts.select("day", "release_channel", F.inline(F.array(*[
        F.struct(F.lit(k).alias("step"), F.lit(name).alias("event_id"), F.col(f"n{k}").alias("sessions"),
                 (F.col(f"n{k}") / F.col("n1")).alias("rate")) for k, name in enumerate(PURCHASE_STEPS, 1)])))


def search_phrase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches, users and the orders that follow, per phrase. An order counts for the latest search before it in its session."""
    event = F.col("event_id")
    phrase = F.trim(F.regexp_replace(F.lower(F.col("properties")["searchWord"]), WHITE_SPACE, " "))
    acts = tables.app_events(spark, data_dir, ["guid", "session_id", "ts_ms", "event_id"], where=event.isin("search", "submitOrder"),
                             derived={"words": F.when(event == "search", phrase)})
    found = prefix_scan(acts, ["ts_ms", "record_id"], {"phrase": ("last", F.col("words"))}, keys=["guid", "session_id"],
                        bounds_from=tables.read(spark, data_dir, "app_events", ["ts_ms"]))
    return found.where(F.col("phrase").isNotNull()).groupBy("phrase").agg(
        F.count("words").alias("searches"), F.count_distinct(F.when(F.col("words").isNotNull(), F.col("guid"))).alias("users"),
        F.count_if(event == "submitOrder").alias("orders"))


def fifths(rows: DataFrame, measures: list[str]) -> dict[str, Column]:
    """Per measure, the grade from 1 to 5 by the share of ``rows`` with a lower value; equal values get equal grades.

    The values are counted and ranked in parts. Only the least value of each grade comes back, five for each measure.
    """
    total = rows.count()
    stacked = rows.select(F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(30,2)").alias("value")) for m in measures])))
    values = stacked.groupBy("measure", "value").agg(F.count("*").alias("n"))
    ranked = prefix_scan(values, ["value"], {"lower": ("sum", F.col("n"))}, keys=["measure"], inclusive=False)
    grade = F.expr(f"1 + (5 * coalesce(lower, 0)) div {max(total, 1)}")
    starts = ranked.groupBy("measure", grade.alias("grade")).agg(F.min("value").alias("least")).orderBy("grade").collect()
    one = F.lit(1)  # twice below, as greatest takes two values or more
    return {m: F.greatest(one, one, *[F.when(F.col(m) >= F.lit(s.least), s.grade) for s in starts if s.measure == m]).cast("int")
            for m in measures}


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """All paying users, graded by how recently, how often and how much they paid.

    Recency is the time of arrival, as device clocks may be wrong. An amount that is no plain number counts as 0.
    """
    amount = F.col("properties")["amount"]
    value = F.when(amount.rlike(AMOUNT), F.expr("try_cast(properties['amount'] AS decimal(14,2))")).otherwise(0).cast("decimal(14,2)")
    paid = tables.app_events(spark, data_dir, ["guid", "received_at"], where=F.col("event_id") == "payOrder", derived={"value": value})
    customers = cut_lineage(spark, paid.groupBy("guid").agg(
        F.max("received_at").alias("last_paid_at"), F.count("*").alias("payments"), F.sum("value").cast("decimal(24,2)").alias("paid"))
        .withColumn("recency", F.unix_micros("last_paid_at")))
    grades = fifths(customers, ["recency", "payments", "paid"])
    return customers.select("guid", "last_paid_at", "payments", "paid", grades["recency"].alias("r_score"),
                            grades["payments"].alias("f_score"), grades["paid"].alias("m_score"))


def action_time_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and upper percentiles of the time spent, per kind of action and app version.

    Sketches of the ranks merge before the shuffle, so the size of a group does not matter; a rank is wrong by at most
    one part in ``accuracy``.
    """
    acts = tables.app_events(spark, data_dir, ["event_id", "app_version", "act_time_ms"], where=F.col("act_time_ms").isNotNull())
    found = acts.groupBy("event_id", "app_version").agg(
        F.count("*").alias("actions"), F.percentile_approx("act_time_ms", [p / 100 for p in PERCENTILES], accuracy).alias("times"))
    return found.select("event_id", "app_version", "actions", F.inline(F.arrays_zip(
        F.array(*[F.lit(p) for p in PERCENTILES]).alias("percentile"), F.col("times").alias("time_ms")))).select(
        "event_id", "app_version", "percentile", "actions", "time_ms")


def longest_times_per_action(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The longest times spent on each kind of action, by a user-defined aggregate that returns several rows.

    Each task keeps ``n`` values per kind and only these are merged, so no task gathers the rows of a frequent kind.
    """
    acts = tables.app_events(spark, data_dir, ["event_id", "act_time_ms"], where=F.col("act_time_ms").isNotNull())
    return run_accumulator(acts.select("event_id", "act_time_ms"), ["event_id"], largest(n, "act_time_ms"))


PURCHASE_FUNNEL_SQL = """
WITH a AS (SELECT DISTINCT record_id, guid, session_id, ts_ms, event_id, release_channel FROM app_events),
o AS (SELECT *, row_number() OVER (PARTITION BY guid, session_id ORDER BY ts_ms, record_id) AS n FROM a),
s1 AS (SELECT guid, session_id, min(n) AS n1, arg_min(ts_ms, n) AS t, first(release_channel ORDER BY n) AS release_channel
       FROM o WHERE event_id = 'pageload' GROUP BY ALL),
s2 AS (SELECT guid, session_id, min(n) AS n2 FROM o JOIN s1 USING (guid, session_id) WHERE event_id = 'addcart' AND n > n1 GROUP BY ALL),
s3 AS (SELECT guid, session_id, min(n) AS n3 FROM o JOIN s2 USING (guid, session_id) WHERE event_id = 'submitOrder' AND n > n2 GROUP BY ALL),
s4 AS (SELECT guid, session_id, min(n) AS n4 FROM o JOIN s3 USING (guid, session_id) WHERE event_id = 'payOrder' AND n > n3 GROUP BY ALL),
c AS (SELECT make_timestamp(t * 1000)::DATE AS day, s1.release_channel, [count(n1), count(n2), count(n3), count(n4)] AS reached
      FROM s1 LEFT JOIN s2 USING (guid, session_id) LEFT JOIN s3 USING (guid, session_id) LEFT JOIN s4 USING (guid, session_id) GROUP BY ALL)
SELECT day, release_channel, step::INTEGER AS step, ['pageload', 'addcart', 'submitOrder', 'payOrder'][step] AS event_id,
       reached[step] AS sessions, reached[step] / reached[1] AS rate
FROM c, range(1, 5) AS r(step)
"""

SEARCH_PHRASE_ORDERS_SQL = r"""
WITH a AS (SELECT DISTINCT record_id, guid, session_id, ts_ms, event_id,
                  CASE WHEN event_id = 'search' THEN
                      trim(regexp_replace(lower(properties['searchWord']), '[\p{Z}\t-\r\x{85}]+', ' ', 'g')) END AS words
           FROM app_events WHERE event_id IN ('search', 'submitOrder')),
f AS (SELECT *, last_value(words IGNORE NULLS) OVER (PARTITION BY guid, session_id ORDER BY ts_ms, record_id) AS phrase FROM a)
SELECT phrase, count(words) AS searches, count(DISTINCT guid) FILTER (words IS NOT NULL) AS users,
       count(*) FILTER (event_id = 'submitOrder') AS orders
FROM f WHERE phrase IS NOT NULL GROUP BY phrase
"""

CUSTOMER_RFM_SQL = r"""
WITH p AS (SELECT DISTINCT record_id, guid, received_at,
                  CASE WHEN regexp_full_match(properties['amount'], '[0-9]{1,12}(\.[0-9]{1,2})?')
                       THEN properties['amount']::DECIMAL(14, 2) ELSE 0 END AS value
           FROM app_events WHERE event_id = 'payOrder'),
c AS (SELECT guid, max(received_at) AS last_paid_at, count(*) AS payments, sum(value)::DECIMAL(24, 2) AS paid FROM p GROUP BY guid)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_paid_at) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY paid) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM c
"""

LONGEST_TIMES_PER_ACTION_SQL = """
WITH a AS (SELECT DISTINCT record_id, event_id, act_time_ms FROM app_events WHERE act_time_ms IS NOT NULL)
SELECT event_id, row_number() OVER (PARTITION BY event_id ORDER BY act_time_ms DESC)::INTEGER AS rn, act_time_ms
FROM a QUALIFY rn <= 2
"""
