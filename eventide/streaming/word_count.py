"""Streaming upper-cased word count with an idempotent keyed sink.

Lines arrive as a file stream; counts are kept in Spark's state store and each
micro-batch emits the words whose count changed (update mode). The sink upserts
them into a keyed table with the batch id as the order, so a batch replayed after
a failure changes nothing, and a restart from the checkpoint never counts a line
twice.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.sinks.keyed import upsert_keyed
from eventide.sources.lines import words


def upper_word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Running counts of upper-cased words (works on batch and streaming frames)."""
    w = lines.select(F.explode(words(F.col(line))).alias("w")).select(F.upper("w").alias("word"))
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def start_word_count(spark: SparkSession, lines: DataFrame, table: str, checkpoint: str,
                     processing_time: str | None = None) -> StreamingQuery:
    """Start the streaming count of ``lines`` into the keyed ``table`` (key: word)."""
    return start_keyed_counts(spark, upper_word_counts(lines), ["word"], table, checkpoint, processing_time)


def shard_word_rows(lines: DataFrame, shards: int = 4) -> DataFrame:
    """Words of each line with the line's processing shard ``line_id mod shards``."""
    return lines.select((F.col("line_id") % shards).cast("int").alias("shard"),
                        F.explode(words(F.col("line"))).alias("word"))


def start_shard_word_count(spark: SparkSession, lines: DataFrame, table: str, checkpoint: str,
                           shards: int = 4, processing_time: str | None = None) -> StreamingQuery:
    """Word counts held per shard: state keyed by (shard, word), restored from the checkpoint."""
    counts = shard_word_rows(lines, shards).groupBy("shard", "word").agg(F.count(F.lit(1)).alias("cnt"))
    return start_keyed_counts(spark, counts, ["shard", "word"], table, checkpoint, processing_time)


def shard_maps(counts: DataFrame) -> DataFrame:
    """Per shard, the map word -> count and the total number of words."""
    return counts.groupBy("shard").agg(F.map_from_entries(F.collect_list(F.struct("word", "cnt"))).alias("counts"),
                                       F.sum("cnt").alias("words"))


def start_keyed_counts(spark: SparkSession, counts: DataFrame, keys: list[str], table: str, checkpoint: str,
                       processing_time: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate in update mode into a keyed table, idempotent per batch id."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_keyed(spark, batch.withColumn("_batch", F.lit(batch_id).cast("long")), table, keys, order="_batch")

    w = (counts.writeStream.outputMode("update").foreachBatch(upsert_batch)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start()


ROLLING_SCHEMA = "line_id long, pos int, word string, cnt long"


def _rolling(key: tuple, batches, state):
    (word,) = key
    cnt, last = state.get if state.exists else (0, -1)
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["line_id", "pos"])
    rows = rows[rows["line_id"] > last]
    if rows.empty:
        return
    counts = list(range(cnt + 1, cnt + len(rows) + 1))
    state.update((counts[-1], int(rows["line_id"].iloc[-1])))
    yield pd.DataFrame({"line_id": rows["line_id"].astype("int64").values, "pos": rows["pos"].astype("int32").values,
                        "word": [word] * len(rows), "cnt": counts})


def rolling_word_counts(lines: DataFrame) -> DataFrame:
    """Per word occurrence, the count of that word so far (keyed value state), for a line stream.

    Lines must arrive in line-id order across micro-batches; lines at or below the
    last counted line of a word are replays and skipped.
    """
    occ = lines.select("line_id", F.posexplode(words(F.col("line"))).alias("p", "word")) \
        .select("line_id", (F.col("p") + 1).cast("int").alias("pos"), "word")
    return occ.groupBy("word").applyInPandasWithState(_rolling, ROLLING_SCHEMA, "cnt long, last long", "append",
                                                      GroupStateTimeout.NoTimeout)
