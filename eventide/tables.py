"""Loaders for the clickstream tables.

Every loader takes the folder holding ``<name>.parquet`` and projects only the
columns a job asks for, so Parquet column pruning and filter pushdown reach the
scan. Redelivered copies (identical rows sharing a delivery id) are removed after
projection with a hash ``distinct``, so the shuffle carries only the needed columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, base_dir: str, name: str,
         columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def without_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` where rows equal in ``key`` are identical copies.

    A hash ``distinct`` over the projected columns is the cheapest form; columns of
    map type cannot be grouped, so then the rows are deduplicated on ``key``.
    """
    if any(f.dataType.typeName() == "map" for f in df.schema.fields):
        return df.dropDuplicates([key])
    return df.distinct()


def app_events(spark: SparkSession, base_dir: str, columns: Sequence[str], where=None,
               derived: dict | None = None) -> DataFrame:
    """App actions with ``columns`` (plus record_id), one row per ``record_id``.

    ``where`` is applied and ``derived`` columns (name -> expression, such as one
    property of the map) are computed before copies are removed; copies are
    identical, so this changes nothing but the cost.
    """
    cols = [c for c in columns if c != "record_id"]
    df = read(spark, base_dir, "app_events")
    if where is not None:
        df = df.where(where)
    df = df.select("record_id", *cols, *[e.alias(n) for n, e in (derived or {}).items()])
    return without_copies(df, "record_id")


def score_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score change log, one row per ``change_seq`` (redelivered copies removed)."""
    return without_copies(read(spark, base_dir, "score_changes"), "change_seq")


def broker_records(spark: SparkSession, base_dir: str, topic: str | None = None,
                   columns: Sequence[str] | None = None) -> DataFrame:
    df = read(spark, base_dir, "broker_records")
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df.select(*columns) if columns else df


def text_lines(spark: SparkSession, base_dir: str, channel: str | None = None) -> DataFrame:
    df = read(spark, base_dir, "text_lines")
    if channel is not None:
        df = df.where(F.col("channel") == channel)
    return df
