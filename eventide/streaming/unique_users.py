"""Streaming distinct users so far, after every action.

Actions arrive in record-id order across micro-batches. Per batch:

1. each guid's first record id in the batch is merged into a keyed table of first
   sightings, where the smallest record id wins, so replaying a batch changes
   nothing;
2. the guids first seen before the batch are counted from that table;
3. inside the batch, a guid's first sighting is the row whose record id equals
   its stored first record id, and the running count of first sightings comes
   from ``prefix_scan`` (global, split into order buckets, never one task);
4. the rows ``(record_id, guid, uv)`` are written to one folder per batch id,
   skipped when a replayed batch finds its folder complete.

State is one row per guid ever seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.prefix import prefix_scan
from eventide.sinks.keyed import is_complete, upsert_keyed


def start_running_uv(spark: SparkSession, actions: DataFrame, seen_table: str, out_dir: str,
                     checkpoint: str) -> StreamingQuery:
    """Start the stream over actions with record_id and guid."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{out_dir}/batch_id={batch_id}"
        if is_complete(spark, target):
            return
        rows = batch.select("record_id", "guid").distinct()
        bounds = rows.agg(F.min("record_id").alias("lo")).first()
        if bounds["lo"] is None:
            return
        firsts = rows.groupBy("guid").agg(F.min("record_id").alias("first_record_id"))
        seen = upsert_keyed(spark, firsts.withColumn("_order", -F.col("first_record_id")), seen_table, ["guid"],
                            order="_order").select("guid", "first_record_id")
        before = seen.where(F.col("first_record_id") < bounds["lo"]).count()
        new = seen.where(F.col("first_record_id") >= bounds["lo"]).select(
            F.col("first_record_id").alias("record_id"), "guid", F.lit(1).alias("_first"), F.lit(0).alias("_kind"))
        marks = new.join(rows.select("record_id"), "record_id", "left_semi")
        acts = rows.select("record_id", "guid", F.lit(0).alias("_first"), F.lit(1).alias("_kind"))
        scanned = prefix_scan(marks.unionByName(acts), ["record_id", "_kind"], {"uv": ("sum", F.col("_first"))})
        (scanned.where(F.col("_kind") == 1)
                .select("record_id", "guid", (F.col("uv") + F.lit(before)).cast("long").alias("uv"))
                .write.mode("append").parquet(target))

    return (actions.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
