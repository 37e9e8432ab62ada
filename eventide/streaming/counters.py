"""Streaming keyed state with ``transformWithStateInPandas``: a value-state counter,
a list-state session history and a map-state dictionary of last visits.

A ``StatefulProcessor`` for ``transformWithStateInPandas`` keeps one value per key:
the count so far. Each micro-batch sorts a key's rows by record id, emits the
running count after every row, skips rows at or below the last counted record id
(redelivered copies and replays), and stores the new count. The processor needs
the RocksDB state store; ``running_counts`` selects it for queries started
afterwards (a query restarted from a checkpoint keeps the store it was created with).

A key's rows of one micro-batch meet in one task, so a micro-batch bounds the
work per key and task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StringType, StructField, StructType

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

OUTPUT = StructType([StructField("record_id", LongType()), StructField("event_id", StringType()),
                     StructField("cnt", LongType())])


class RunningCount(StatefulProcessor):
    """Value state ``(cnt, last_record_id)`` per key; one output row per new input row."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("count", StructType(
            [StructField("cnt", LongType()), StructField("last", LongType())]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        cnt, last = (0, -1)
        if self.state.exists():
            cnt, last = self.state.get()
        batch = pd.concat(list(rows), ignore_index=True).drop_duplicates("record_id").sort_values("record_id")
        batch = batch[batch["record_id"] > last]
        if batch.empty:
            return
        counts = list(range(cnt + 1, cnt + len(batch) + 1))
        self.state.update((counts[-1], int(batch["record_id"].iloc[-1])))
        yield pd.DataFrame({"record_id": batch["record_id"].astype("int64").values,
                            "event_id": [key[0]] * len(batch), "cnt": counts})

    def close(self) -> None:
        return None


def running_counts(actions: DataFrame) -> DataFrame:
    """``(record_id, event_id, cnt)`` for a stream of actions with record_id and event_id."""
    spark = actions.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return (actions.select("record_id", "event_id").groupBy("event_id")
            .transformWithStateInPandas(statefulProcessor=RunningCount(), outputStructType=OUTPUT,
                                        outputMode="Append", timeMode="None"))


MAP_OUTPUT = StructType([StructField("guid", LongType()), StructField("page", StringType()),
                         StructField("ts_ms", LongType()), StructField("last_record_id", LongType())])


class LastVisits(StatefulProcessor):
    """Map state page -> (ts_ms, record id) per guid; a later record id overwrites a page.

    After each micro-batch the processor emits the entries it changed, so a keyed
    table upserted with them holds every guid's current map.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pages = handle.getMapState(
            "pages", StructType([StructField("page", StringType())]),
            StructType([StructField("ts_ms", LongType()), StructField("rid", LongType())]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values("record_id")
        changed = {}
        for page, ts, rid in zip(batch["page"], batch["ts_ms"], batch["record_id"]):
            current = changed.get(page)
            if current is None and self.pages.containsKey((page,)):
                current = tuple(self.pages.getValue((page,)))
            if current is None or int(rid) > current[1]:
                changed[page] = (int(ts), int(rid))
        for page, (ts, rid) in changed.items():
            self.pages.updateValue((page,), (ts, rid))
        if changed:
            yield pd.DataFrame({"guid": [key[0]] * len(changed), "page": list(changed),
                                "ts_ms": [v[0] for v in changed.values()],
                                "last_record_id": [v[1] for v in changed.values()]})

    def close(self) -> None:
        return None


def last_visits(actions: DataFrame) -> DataFrame:
    """Changed ``(guid, page, ts_ms, last_record_id)`` entries for a stream of actions with a page id."""
    actions.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    rows = actions.select("record_id", "guid", "ts_ms", F.col("properties").getItem("pageId").alias("page")) \
        .where(F.col("page").isNotNull())
    return rows.groupBy("guid").transformWithStateInPandas(
        statefulProcessor=LastVisits(), outputStructType=MAP_OUTPUT, outputMode="Append", timeMode="None")


HISTORY_OUTPUT = StructType([StructField("record_id", LongType()), StructField("session_id", StringType()),
                             StructField("history", StringType()), StructField("len", LongType())])


class SessionHistory(StatefulProcessor):
    """List state of event ids per session; after every row the list so far, joined with ','.

    A value state keeps the last record id, so replayed rows are skipped. The list
    is keyed by session, which bounds it by the session's length.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.events = handle.getListState("events", StructType([StructField("event_id", StringType())]))
        self.last = handle.getValueState("last", StructType([StructField("rid", LongType())]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        last = self.last.get()[0] if self.last.exists() else -1
        batch = pd.concat(list(rows), ignore_index=True).drop_duplicates("record_id").sort_values("record_id")
        batch = batch[batch["record_id"] > last]
        if batch.empty:
            return
        history = []
        if self.events.exists():
            for item in self.events.get():
                # values come back as pandas frames of the element schema, or as tuples
                history.extend(item["event_id"].tolist() if isinstance(item, pd.DataFrame) else [item[0]])
        rids, joined, lens = [], [], []
        for rid, event in zip(batch["record_id"], batch["event_id"]):
            history.append(event)
            rids.append(int(rid))
            joined.append(",".join(history))
            lens.append(len(history))
        self.events.appendList([(e,) for e in batch["event_id"].tolist()])
        self.last.update((rids[-1],))
        yield pd.DataFrame({"record_id": rids, "session_id": [key[0]] * len(rids), "history": joined, "len": lens})

    def close(self) -> None:
        return None


def session_histories(actions: DataFrame) -> DataFrame:
    """``(record_id, session_id, history, len)`` for a stream of actions."""
    actions.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return (actions.select("record_id", "session_id", "event_id").groupBy("session_id")
            .transformWithStateInPandas(statefulProcessor=SessionHistory(), outputStructType=HISTORY_OUTPUT,
                                        outputMode="Append", timeMode="None"))
