"""Streaming list state whose entries expire a fixed time after they were written.

Per guid, state holds the entries written within the time to live of the newest
arrival (record id, write time, event id). Each micro-batch sorts a guid's rows by
record id; each row first drops entries with ``now - written >= ttl``, then appends
itself and emits the live list, the current one last. Reading never refreshes an
entry. The clock is the arrival time of the rows themselves, so results do not
depend on when batches run; state is bounded by the rows of one time-to-live span.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = "record_id long, guid long, recent array<string>"
STATE_SCHEMA = "entries string, last_record_id long"


def _expiring(ttl_us: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (guid,) = key
        entries, last = ([], -1)
        if state.exists:
            e, last = state.get
            entries = json.loads(e)
        rows = pd.concat(list(batches), ignore_index=True).drop_duplicates("record_id").sort_values("record_id")
        rows = rows[rows["record_id"] > last]
        if rows.empty:
            return
        rids, lists = [], []
        for rid, now, event in zip(rows["record_id"], rows["t_us"], rows["event_id"]):
            entries = [x for x in entries if now - x[1] < ttl_us]
            entries.append([int(rid), int(now), event])
            rids.append(int(rid))
            lists.append([x[2] for x in entries])
        state.update((json.dumps(entries), rids[-1]))
        yield pd.DataFrame({"record_id": rids, "guid": [guid] * len(rids), "recent": lists})

    return step


def recent_events(actions: DataFrame, ttl_ms: int = 4000) -> DataFrame:
    """``(record_id, guid, recent)`` for a stream of actions with record_id, guid, event_id, received_at."""
    rows = actions.select("record_id", "guid", "event_id", F.unix_micros("received_at").alias("t_us"))
    return rows.groupBy("guid").applyInPandasWithState(
        _expiring(ttl_ms * 1000), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
