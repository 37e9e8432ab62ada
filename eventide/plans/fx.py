"""Currency conversion of orders with the exchange-rate version valid at order time.

A temporal (as-of) join: each order takes the version of its currency with the
greatest ``update_time <= order_time``; among distinct versions sharing that time the
larger rate wins (null lowest). Versions are unioned with orders and carried
forward by ``asof_latest``, so a currency with most of the orders is still split
by time range, and no order is paired with more than the one version it takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import tables
from eventide.functions.time import ms_ts
from eventide.operators.joins import asof_latest


def fx_order_temporal_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order converted with the rate version valid at its order time."""
    orders = tables.read(spark, data_dir, "fx_orders", ["order_id", "currency", "price", "order_time"])
    versions = (tables.read(spark, data_dir, "rate_versions", ["currency", "rate", "update_time"]).distinct()
                .withColumnRenamed("update_time", "t"))
    facts = orders.withColumn("t", F.col("order_time"))
    joined = asof_latest(facts, versions, ["currency"], "t", ["rate"], fact_id="order_id", tie=["rate"],
                         versions_first=True, out="v", bounds_from=orders.select(F.col("order_time").alias("t")))
    return joined.select("order_id", "currency", "price", ms_ts(F.col("order_time")).alias("order_time"),
                         F.col("v.rate").alias("rate"), ms_ts(F.col("v.t")).alias("rate_time"),
                         (F.col("price") * F.col("v.rate")).alias("converted"))


FX_ORDER_TEMPORAL_JOIN_SQL = """
WITH v AS (SELECT DISTINCT currency, rate, update_time FROM rate_versions),
m AS (SELECT o.order_id, max(v.update_time) AS ut FROM fx_orders o JOIN v ON o.currency = v.currency
      AND v.update_time <= o.order_time GROUP BY o.order_id),
r AS (SELECT currency, update_time, rate FROM v
      QUALIFY row_number() OVER (PARTITION BY currency, update_time ORDER BY rate DESC NULLS LAST) = 1)
SELECT o.order_id, o.currency, o.price, make_timestamp(o.order_time * 1000) AS order_time, r.rate,
       make_timestamp(m.ut * 1000) AS rate_time, o.price * r.rate AS converted
FROM fx_orders o LEFT JOIN m USING (order_id) LEFT JOIN r ON r.currency = o.currency AND r.update_time = m.ut
"""
