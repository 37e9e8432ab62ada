"""Updating results over change streams, published as keyed upsert logs.

Each micro-batch of a change stream is merged into a keyed base table (the latest
change per key wins by an order column, deletes kept as tombstones), the result
is recomputed from the base table, diffed against the previous result, and the
differences are appended to an upsert log: one record per changed key, with a
null value when a key disappears (a rank that drops out, a group that empties).
The newest result is kept as a keyed table too. Every step is keyed by the batch
id or by the order column, so a replayed batch writes the same records again and
leaves the tables unchanged.

The base table is read in full for each batch; the work per batch grows with the
table, not only with the batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.changelog import diff_snapshots, upsert_log
from eventide.operators.ranking import top_n
from eventide.sinks.keyed import is_complete, read_keyed, upsert_keyed
from eventide.sources.broker import decode_json, utf8


def keyed_merge(spark: SparkSession, base_table: str, keys: Sequence[str], order: str | None,
                deleted: str | None = None) -> Callable[[DataFrame], DataFrame]:
    """Merge function for ``start_result_log``: upsert the batch into a keyed base table."""
    return lambda batch: upsert_keyed(spark, batch, base_table, keys, order=order, deleted=deleted)


def top_rows_merge(spark: SparkSession, table: str, partition_by: Sequence[str], order_by: Sequence,
                   n: int, row_id: Sequence[str], rank_col: str = "rn") -> Callable[[DataFrame], DataFrame]:
    """Merge function keeping the top ``n`` rows per group of an append-only stream.

    New rows can only push old ones out, so the top rows of (previous top rows and
    the batch) are the top rows of everything seen so far. Rows are identified by
    ``row_id``, so a replayed batch cannot enter twice.
    """

    def merge(batch: DataFrame) -> DataFrame:
        old = read_keyed(spark, table)
        pool = batch if old is None else old.drop(rank_col).unionByName(batch)
        pool = pool.dropDuplicates(list(row_id))
        top = top_n(pool, partition_by, order_by, n, rank_col)
        return upsert_keyed(spark, top, table, [*partition_by, rank_col], replace_all=True)

    return merge


def start_result_log(spark: SparkSession, changes: DataFrame, merge: Callable[[DataFrame], DataFrame],
                     result: Callable[[DataFrame], DataFrame], result_keys: Sequence[str],
                     result_table: str, log_dir: str, checkpoint: str,
                     processing_time: str | None = None) -> StreamingQuery:
    """Start the stream: ``merge`` each batch into the base, recompute ``result(base)``, log the differences."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new = result(merge(batch))
        batch_dir = f"{log_dir}/batch_id={batch_id}"
        if not complete_attempts(spark, batch_dir):
            # a replayed batch whose log is complete already must not log it again as empty;
            # each attempt writes a fresh folder, so nothing is ever removed
            old = read_keyed(spark, result_table)
            if old is None:
                old = spark.createDataFrame([], new.schema)
            changes = diff_snapshots(old.select(*new.columns), new, result_keys)
            upsert_log(changes, result_keys).write.parquet(f"{batch_dir}/attempt={uuid.uuid4().hex}")
        upsert_keyed(spark, new, result_table, result_keys, order=None, replace_all=True)

    w = changes.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start()


def complete_attempts(spark: SparkSession, batch_dir: str) -> list[str]:
    """Attempt folders of one logged batch whose write finished."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(batch_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(path)
                  if st.getPath().getName().startswith("attempt=") and is_complete(spark, st.getPath().toString()))


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """All records of an upsert log: one complete attempt per batch, with its ``batch_id``.

    The attempt folders are listed on the driver (one per batch) and read in one scan;
    the batch id comes from each file's path.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(log_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = []
    if fs.exists(root):
        for st in fs.listStatus(root):
            if st.getPath().getName().startswith("batch_id="):
                attempts = complete_attempts(spark, st.getPath().toString())
                if attempts:
                    paths.append(attempts[0])
    if not paths:
        return spark.createDataFrame([], "key string, value string, batch_id long")
    log = spark.read.schema("key string, value string").parquet(*paths)
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=(\d+)/", 1).cast("long")
    return log.select("key", "value", batch.alias("batch_id"))


def latest_log_values(spark: SparkSession, log_dir: str) -> DataFrame:
    """The live contents an upsert log describes: the newest record per key, deletes removed."""
    latest = read_log(spark, log_dir).groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))
    return latest.where(F.col("value").isNotNull())


PERSON_SCHEMA = "id long, name string, nick string, age int, gender string"


def person_changes(records: DataFrame) -> DataFrame:
    """Person upsert records as base-table changes: id, fields, offset, and a delete flag."""
    rows = records.select(decode_json(utf8("key"), "id long")["id"].alias("id"), decode_json(utf8("value"), PERSON_SCHEMA).alias("v"),
                          "offset", F.col("value").isNull().alias("deleted"))
    return rows.where("id is not null and (deleted or v is not null)").select(
        "id", "v.name", "v.nick", "v.age", "v.gender", "offset", "deleted")


def gender_counts(persons: DataFrame) -> DataFrame:
    return persons.groupBy("gender").agg(F.count(F.lit(1)).alias("cnt"))


def score_changes_as_base(changes: DataFrame) -> DataFrame:
    """Score change rows as base-table changes keyed by id, ordered by change_seq."""
    return changes.select("id", "name", "gender", "score", "change_seq", (F.col("op") == "d").alias("deleted"))


def top2_names(scores: DataFrame, n: int = 2) -> DataFrame:
    per_name = scores.groupBy("gender", "name").agg(F.sum("score").alias("score_amt"))
    ranked = top_n(per_name, ["gender"], [F.col("score_amt").desc_nulls_last(), F.col("name").asc_nulls_first()], n)
    return ranked.select("gender", "rn", "name", "score_amt")
