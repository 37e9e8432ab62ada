"""Streaming left join of orders to payments by order id, as change rows.

State per order id keeps the orders and payments seen so far. A new order emits
one row per known payment, or a null-padded row when there is none yet. A new
payment emits one row per known order and, for an order that had no payment, a
retraction (``-D``) of its null-padded row. Applying the change rows in batch
order gives the final left join, in which a later payment has replaced the
null-padded row. Orders without an order id match nothing and are emitted once,
padded. State per order id holds that id's orders and payments only.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = ("op string, order_id string, guid long, order_record_id long, order_ts_ms long, "
                 "pay_record_id long, pay_ts_ms long")
STATE_SCHEMA = "orders string, pays string"


def _join(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (order_id,) = key
    orders, pays = ({}, {})
    if state.exists:
        o, p = state.get
        orders = {int(k): v for k, v in json.loads(o).items()}
        pays = {int(k): v for k, v in json.loads(p).items()}
    rows = pd.concat(list(batches), ignore_index=True).drop_duplicates("record_id").sort_values("record_id")
    out = []
    for r in rows.itertuples(index=False):
        rid = int(r.record_id)
        if r.event_id == "submitOrder":
            if order_id is None:
                out.append(("+I", None, int(r.guid), rid, int(r.ts_ms), None, None))
                continue
            if rid in orders:
                continue
            orders[rid] = [int(r.guid), int(r.ts_ms)]
            if pays:
                out += [("+I", order_id, int(r.guid), rid, int(r.ts_ms), p, pt) for p, pt in pays.items()]
            else:
                out.append(("+I", order_id, int(r.guid), rid, int(r.ts_ms), None, None))
        elif order_id is not None and rid not in pays:
            first = not pays
            pays[rid] = int(r.ts_ms)
            for o, (g, ot) in orders.items():
                if first:
                    out.append(("-D", order_id, g, o, ot, None, None))
                out.append(("+I", order_id, g, o, ot, rid, int(r.ts_ms)))
    if order_id is not None:
        state.update((json.dumps(orders), json.dumps(pays)))
    if out:
        yield pd.DataFrame(out, columns=["op", "order_id", "guid", "order_record_id", "order_ts_ms",
                                         "pay_record_id", "pay_ts_ms"])


def order_payment_changes(actions: DataFrame) -> DataFrame:
    """Change rows of the order-to-payment left join for a stream of actions."""
    rows = (actions.where(F.col("event_id").isin("submitOrder", "payOrder"))
                   .select("record_id", "guid", "event_id", "ts_ms",
                           F.col("properties").getItem("orderId").alias("order_id")))
    return rows.groupBy("order_id").applyInPandasWithState(_join, OUTPUT_SCHEMA, STATE_SCHEMA, "append",
                                                           GroupStateTimeout.NoTimeout)


def applied(changes: DataFrame) -> DataFrame:
    """The join the change rows describe: inserted rows minus retracted ones."""
    keys = ["order_id", "guid", "order_record_id", "order_ts_ms", "pay_record_id", "pay_ts_ms"]
    signed = changes.select(*keys, F.when(F.col("op") == "+I", 1).otherwise(-1).alias("_n"))
    net = signed.groupBy(*keys).agg(F.sum("_n").alias("_n")).where(F.col("_n") > 0)
    return net.select(*keys, F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))).alias("_one")).drop("_one")
