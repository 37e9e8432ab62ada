"""Supplier bid windows: tumbling, sliding and cumulating totals, and window top-N.

Bid times are text; only ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of up to
three digits is accepted (read as UTC); other bids are dropped. All windows are
half-open and aligned to the epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import tables
from eventide.functions.time import parse_second_text_ms
from eventide.operators.ranking import top_n
from eventide.operators.windows import cumulate_sum, hop, tumble, window_cols

MINUTE = 60_000
DAY = 86_400_000


def timed_bids(spark: SparkSession, data_dir: str, columns=("bid_id", "price", "item", "supplier_id")) -> DataFrame:
    """Bids with a parsed event time ``t_ms``; bids with unusable times are dropped."""
    df = tables.read(spark, data_dir, "bids", [*columns, "bidtime"])
    return df.withColumn("t_ms", parse_second_text_ms(F.col("bidtime"))).where(F.col("t_ms").isNotNull()).drop("bidtime")


def _window_totals(windowed: DataFrame) -> DataFrame:
    return (windowed.groupBy("window_start_ms", "window_end_ms")
                    .agg(F.sum("price").alias("price_amt"))
                    .select(*window_cols(), "price_amt"))


def bid_window_tumble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total bid price per 2-minute tumbling window."""
    bids = timed_bids(spark, data_dir, ["price"])
    return _window_totals(tumble(bids, "t_ms", 2 * MINUTE))


def bid_window_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total bid price per 5-minute window sliding every minute."""
    bids = timed_bids(spark, data_dir, ["price"])
    return _window_totals(hop(bids, "t_ms", 5 * MINUTE, MINUTE))


def bid_window_cumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running bid total since the start of each UTC day, at every 2-minute step."""
    bids = timed_bids(spark, data_dir, ["price"])
    return cumulate_sum(bids, "t_ms", "price", 2 * MINUTE, DAY, out="price_amt")


def window_cumulate_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running bid total of each supplier since the start of each UTC day, at every 2-minute step."""
    bids = timed_bids(spark, data_dir, ["supplier_id", "price"])
    return cumulate_sum(bids, "t_ms", "price", 2 * MINUTE, DAY, keys=["supplier_id"], out="price_amt")


def bid_window_top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two highest-priced bids per 10-minute tumbling window (ties by bid id)."""
    bids = tumble(timed_bids(spark, data_dir), "t_ms", 10 * MINUTE)
    ranked = top_n(bids, ["window_start_ms"], [F.col("price").desc_nulls_last(), F.col("bid_id")], 2)
    return ranked.select(*window_cols(), "rn", "bid_id", "price", "item", "supplier_id")


def bid_window_top_suppliers(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Per 10-minute tumbling window, the ``n`` suppliers with the largest total price."""
    bids = tumble(timed_bids(spark, data_dir, ["price", "supplier_id"]), "t_ms", 10 * MINUTE)
    per_supplier = (bids.groupBy("window_start_ms", "window_end_ms", "supplier_id")
                        .agg(F.sum("price").alias("price_amt"), F.count(F.lit(1)).alias("bid_cnt")))
    ranked = top_n(per_supplier, ["window_start_ms"],
                   [F.col("price_amt").desc_nulls_last(), F.col("supplier_id")], n)
    return ranked.select(*window_cols(), "rn", "supplier_id", "price_amt", "bid_cnt")


# DuckDB statements stating each result over the raw ``bids`` table.
_PARSED_BIDS_SQL = r"""
SELECT *, epoch_ms(try_strptime(substr(bidtime, 1, 19), '%Y-%m-%d %H:%M:%S'))
          + CAST(rpad(regexp_extract(bidtime, '\.(\d{1,3})$', 1), 3, '0') AS BIGINT) AS t
FROM bids
WHERE regexp_full_match(bidtime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?')
"""

BID_WINDOW_TUMBLE_SQL = f"""
WITH b AS ({_PARSED_BIDS_SQL}), w AS (SELECT *, floor(t / 120000)::BIGINT * 120000 AS ws FROM b WHERE t IS NOT NULL)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 120000) * 1000) AS window_end,
       sum(price) AS price_amt
FROM w GROUP BY ws
"""

BID_WINDOW_HOP_SQL = f"""
WITH b AS ({_PARSED_BIDS_SQL}),
w AS (SELECT price, floor(t / 60000)::BIGINT * 60000 - k * 60000 AS ws
      FROM b, range(0, 5) r(k) WHERE t IS NOT NULL)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 300000) * 1000) AS window_end,
       sum(price) AS price_amt
FROM w GROUP BY ws
"""

BID_WINDOW_CUMULATE_SQL = f"""
WITH b AS ({_PARSED_BIDS_SQL}),
d AS (SELECT price, floor(t / 86400000)::BIGINT * 86400000 AS ds,
             floor((t - floor(t / 86400000)::BIGINT * 86400000) / 120000)::BIGINT + 1 AS k
      FROM b WHERE t IS NOT NULL),
firsts AS (SELECT ds, min(k) AS k0 FROM d GROUP BY ds),
grid AS (SELECT ds, g.k FROM firsts, range(1, 721) g(k) WHERE g.k >= firsts.k0)
SELECT make_timestamp(grid.ds * 1000) AS window_start,
       make_timestamp((grid.ds + grid.k * 120000) * 1000) AS window_end,
       (SELECT sum(price) FROM d WHERE d.ds = grid.ds AND d.k <= grid.k) AS price_amt
FROM grid
"""

BID_WINDOW_TOP_ROWS_SQL = f"""
WITH b AS ({_PARSED_BIDS_SQL}),
w AS (SELECT *, floor(t / 600000)::BIGINT * 600000 AS ws FROM b WHERE t IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY price DESC NULLS LAST, bid_id) AS rn FROM w)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 600000) * 1000) AS window_end,
       rn, bid_id, price, item, supplier_id
FROM r WHERE rn <= 2
"""

BID_WINDOW_TOP_SUPPLIERS_SQL = f"""
WITH b AS ({_PARSED_BIDS_SQL}),
w AS (SELECT *, floor(t / 600000)::BIGINT * 600000 AS ws FROM b WHERE t IS NOT NULL),
s AS (SELECT ws, supplier_id, sum(price) AS price_amt, count(*) AS bid_cnt FROM w GROUP BY ws, supplier_id),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY price_amt DESC NULLS LAST, supplier_id) AS rn FROM s)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 600000) * 1000) AS window_end,
       rn, supplier_id, price_amt, bid_cnt
FROM r WHERE rn <= 2
"""

WINDOW_CUMULATE_KEYED_SQL = f"""
WITH b AS ({_PARSED_BIDS_SQL}),
d AS (SELECT supplier_id, floor(t / 86400000)::BIGINT * 86400000 AS ds,
             floor((t - floor(t / 86400000)::BIGINT * 86400000) / 120000)::BIGINT + 1 AS k, sum(price) AS price
      FROM b WHERE t IS NOT NULL GROUP BY ALL),
firsts AS (SELECT supplier_id, ds, min(k) AS k0 FROM d GROUP BY ALL),
grid AS (SELECT supplier_id, ds, g.k FROM firsts, range(1, 721) g(k) WHERE g.k >= firsts.k0)
SELECT supplier_id, make_timestamp(ds * 1000) AS window_start, make_timestamp((ds + k * 120000) * 1000) AS window_end,
       sum(price) OVER (PARTITION BY supplier_id, ds ORDER BY k) AS price_amt
FROM grid LEFT JOIN d USING (supplier_id, ds, k)
"""
