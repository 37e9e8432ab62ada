"""Streaming ``previous:UPPER(current)`` per guid with keyed state and an exactly-once sink.

State per guid holds the last record id and event id seen. Within a micro-batch a
guid's rows are sorted by record id; rows at or below the stored record id are
redelivered copies or replays and are skipped. The output goes to Spark's file
sink, which commits files with the batch, so after a failure and a restart from
the checkpoint the written rows are exactly the batch result.

A micro-batch bounds how many rows one guid brings to one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = "record_id long, guid long, value string"
STATE_SCHEMA = "last_record_id long, last_event_id string"


def pair_with_previous(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (guid,) = key
    last_rid, last_event = state.get if state.exists else (None, None)
    rows = pd.concat(list(batches), ignore_index=True).drop_duplicates("record_id").sort_values("record_id")
    if last_rid is not None:
        rows = rows[rows["record_id"] > last_rid]
    if rows.empty:
        return
    events = rows["event_id"].tolist()
    prev = [last_event or ""] + events[:-1]
    values = [f"{p}:{e.upper()}" for p, e in zip(prev, events)]
    state.update((int(rows["record_id"].iloc[-1]), events[-1]))
    yield pd.DataFrame({"record_id": rows["record_id"].astype("int64").values,
                        "guid": [guid] * len(rows), "value": values})


def previous_values(actions: DataFrame, fn=pair_with_previous) -> DataFrame:
    """``(record_id, guid, value)`` for a stream of actions with record_id, guid, event_id.

    ``fn`` is the per-guid state function (``pair_with_previous`` unless wrapped).
    """
    return (actions.select("record_id", "guid", "event_id").groupBy("guid")
            .applyInPandasWithState(fn, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout))
