"""Streaming tumbling count windows: one window per ``size`` rows of a key.

State per key holds the rows of the incomplete window (fewer than ``size``), the
number of windows fired so far and the last record id applied. Each micro-batch
appends a key's new rows in record-id order and fires every window that became
complete; an incomplete window never fires. Replayed rows (at or below the last
record id) are skipped. State is bounded by ``size`` rows per key.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = "guid long, window_no long, first_record_id long, last_record_id long, sum_act_time long"
STATE_SCHEMA = "open string, fired long, last_record_id long"


def _tumbling(size: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (guid,) = key
        open_rows, fired, last = ([], 0, -1)
        if state.exists:
            o, fired, last = state.get
            open_rows = json.loads(o)
        rows = pd.concat(list(batches), ignore_index=True).drop_duplicates("record_id").sort_values("record_id")
        rows = rows[rows["record_id"] > last]
        if rows.empty:
            return
        out = []
        for rid, act in zip(rows["record_id"], rows["act_time_ms"]):
            open_rows.append([int(rid), None if pd.isna(act) else int(act)])
            if len(open_rows) == size:
                fired += 1
                acts = [a for _, a in open_rows if a is not None]
                out.append((guid, fired, open_rows[0][0], open_rows[-1][0], sum(acts) if acts else None))
                open_rows = []
        state.update((json.dumps(open_rows), fired, int(rows["record_id"].iloc[-1])))
        if out:
            df = pd.DataFrame(out, columns=["guid", "window_no", "first_record_id", "last_record_id", "sum_act_time"])
            yield df.astype({"sum_act_time": "Int64"})

    return step


def count_windows(actions: DataFrame, size: int = 10) -> DataFrame:
    """Complete windows of ``size`` actions per guid for a stream with record_id, guid, act_time_ms."""
    return (actions.select("record_id", "guid", "act_time_ms").groupBy("guid")
            .applyInPandasWithState(_tumbling(size), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.NoTimeout))
