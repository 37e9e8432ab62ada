"""Streaming unpaid-order reminders: keyed state with event-time timers.

Per guid, orders and payments arrive out of order. Rows wait in state until the
watermark passes them and are then applied in (time, record id) order, as the
batch job does: an order becomes the guid's latest; a payment cancels the latest
order if its reminder is due after the payment. An order's reminder is final (and
emitted) once it can no longer be cancelled: when a newer order replaces it, or
when the watermark passes its due time. A timer at the next point where the
watermark would decide something re-invokes the guid without new rows.

State per guid is the rows inside the watermark delay plus one order, so it is
bounded by the delay, not by the guid's history. Rows later than the watermark
are dropped by Spark before they reach the state; the delay must cover the
lateness to be tolerated.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = "guid long, order_record_id long, order_time timestamp, remind_at timestamp"
STATE_SCHEMA = "pending string, latest string"


def _reminders(delay_ms: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (guid,) = key
        pending, latest = ([], None)
        if state.exists:
            p, lt = state.get
            pending, latest = json.loads(p), json.loads(lt) if lt else None
        seen = {r[1] for r in pending}
        for b in batches:
            for ts, rid, kind in zip(b["ts_ms"], b["record_id"], b["event_id"]):
                if int(rid) not in seen:
                    seen.add(int(rid))
                    pending.append([int(ts), int(rid), kind])
        wm = state.getCurrentWatermarkMs()
        out = []
        ready = sorted(r for r in pending if r[0] < wm)
        pending = [r for r in pending if r[0] >= wm]
        for ts, rid, kind in ready:
            if kind == "submitOrder":
                if latest and not latest[2]:
                    out.append(latest)
                latest = [ts, rid, False]
            elif latest and not latest[2] and latest[0] + delay_ms > ts:
                latest[2] = True
        if latest and not latest[2] and latest[0] + delay_ms <= wm:
            out.append(latest)
            latest = None
        if pending or (latest and not latest[2]):
            state.update((json.dumps(pending), json.dumps(latest) if latest else None))
            wake = min([r[0] + 1 for r in pending] + ([latest[0] + delay_ms] if latest and not latest[2] else []))
            state.setTimeoutTimestamp(max(wake, wm + 1))
        else:
            state.remove()
        if out:
            ms = [o[0] for o in out]
            yield pd.DataFrame({"guid": [guid] * len(out), "order_record_id": [o[1] for o in out],
                                "order_time": pd.to_datetime(ms, unit="ms", utc=True),
                                "remind_at": pd.to_datetime([m + delay_ms for m in ms], unit="ms", utc=True)})

    return step


def unpaid_reminders(actions: DataFrame, watermark_delay: str, delay_ms: int = 30_000) -> DataFrame:
    """Reminders for a stream of actions with record_id, guid, event_id, ts_ms."""
    rows = (actions.where(F.col("event_id").isin("submitOrder", "payOrder"))
                   .select("record_id", "guid", "event_id", "ts_ms", F.timestamp_millis("ts_ms").alias("event_time"))
                   .withWatermark("event_time", watermark_delay))
    return rows.groupBy("guid").applyInPandasWithState(
        _reminders(delay_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
