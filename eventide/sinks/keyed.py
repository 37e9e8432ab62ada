"""Keyed tables: upserts with last-write-wins per key, stored as Parquet snapshots.

This is the target of the key-value and database-upsert jobs when no external
store is attached. A table is a folder of snapshot versions ``v=<n>``; an upsert
reads the newest complete version, merges the batch, and writes version ``n + 1``.
A version is never rewritten while it may be read.

With an ``order`` column the merge keeps, per key, the row with the greatest
order among the stored rows and the batch. That makes an upsert idempotent and
order-independent: applying any part of the input again leaves the contents
unchanged. Deletes are kept as tombstones (``deleted`` true) so a replayed older
row cannot bring a deleted key back; readers see live rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a finished Spark write (its ``_SUCCESS`` marker exists)."""
    jvm, path, fs = _fs(spark, folder)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def _versions(spark: SparkSession, table: str) -> list[int]:
    jvm, path, fs = _fs(spark, table)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def _all_versions(spark: SparkSession, table: str) -> list[int]:
    """Every version folder, complete or not (a new version never reuses a number)."""
    jvm, path, fs = _fs(spark, table)
    if not fs.exists(path):
        return []
    return sorted(int(st.getPath().getName()[2:]) for st in fs.listStatus(path)
                  if st.getPath().getName().startswith("v="))


def read_keyed(spark: SparkSession, table: str, deleted: str | None = None,
               live_only: bool = True) -> DataFrame | None:
    """Newest complete version of a keyed table (live rows only, by default)."""
    v = _versions(spark, table)
    if not v:
        return None
    df = spark.read.parquet(f"{table}/v={v[-1]}")
    if deleted is not None and live_only:
        df = df.where(~F.coalesce(F.col(deleted), F.lit(False))).drop(deleted)
    return df


def upsert_keyed(spark: SparkSession, batch: DataFrame, table: str, keys: Sequence[str],
                 order: str | None = None, deleted: str | None = None, retries: int = 3,
                 replace_all: bool = False) -> DataFrame:
    """Merge ``batch`` into the keyed ``table``; return the live contents afterwards.

    Without ``order`` every key in the batch replaces the stored row (keys must be
    unique in the batch). With ``order`` the greatest order per key wins across
    stored and new rows. Rows whose ``deleted`` column is true delete their key.
    The write is retried up to ``retries`` times; a failed attempt leaves no
    ``_SUCCESS`` marker, so readers never see it. With ``replace_all`` the batch is
    the complete new contents.
    """
    current = None if replace_all else read_keyed(spark, table, deleted, live_only=False)
    cols = batch.columns
    if replace_all:
        merged = batch
    elif order is not None:
        pool = batch if current is None else current.select(*cols).unionByName(batch)
        merged = pool.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r")).select("_r.*")
    elif current is None:
        merged = batch
    else:
        kept = current.join(batch.select(*keys), [current[k].eqNullSafe(batch[k]) for k in keys], "left_anti")
        merged = kept.select(*cols).unionByName(batch)
    versions = _all_versions(spark, table)
    target = f"{table}/v={(versions[-1] + 1) if versions else 0}"
    error = None
    for attempt in range(max(1, retries)):
        try:
            # the first attempt creates the version folder; a retry replaces only what
            # this call wrote there itself
            merged.write.mode("overwrite" if attempt else "errorifexists").parquet(target)
            error = None
            break
        except Exception as e:
            error = e
    if error is not None:
        raise error
    return read_keyed(spark, table, deleted)


def write_jdbc_batch(batch: DataFrame, url: str, staging_table: str, properties: dict | None = None) -> None:
    """Append one batch to a staging table of a database through Spark's JDBC writer.

    The database then merges the staging rows into the keyed target in one
    statement (and consumes them); Spark's JDBC writer has no merge of its own.
    """
    batch.write.mode("append").jdbc(url, staging_table, properties=properties or {})
