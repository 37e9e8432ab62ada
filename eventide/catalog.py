"""Tables and views for SQL users.

``register_tables`` defines one temporary view per table of a data folder, with
computed columns derived at scan time (event and arrival instants from epoch
milliseconds, the page id property). Queries over the views are ordinary Spark SQL,
planned by Catalyst exactly like the DataFrame jobs. ``register_query`` names a
query as a view so later queries can use it, and ``append_query`` appends a
query's result to a Parquet table (``INSERT INTO ... SELECT``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.tables import table_path

# Columns computed at scan time, per table: name -> expression text.
COMPUTED = {
    "app_events": {"event_time": "timestamp_millis(ts_ms)", "page_id": "properties['pageId']"},
    "fx_orders": {"order_ts": "timestamp_millis(order_time)"},
    "rate_versions": {"update_ts": "timestamp_millis(update_time)"},
    "score_changes": {"commit_time": "timestamp_millis(ts_ms)"},
}

TABLES = ("app_events", "user_profiles", "score_changes", "broker_records", "bids", "fx_orders",
          "rate_versions", "text_lines")


def define_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet", schema: str | None = None,
                 computed: dict[str, str] | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Register ``name`` as a view over files at ``path`` with optional computed columns."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema:
        reader = reader.schema(schema)
    df = reader.load(path)
    if computed:
        df = df.withColumns({c: F.expr(e) for c, e in computed.items()})
    df.createOrReplaceTempView(name)
    return df


def register_tables(spark: SparkSession, data_dir: str, names: Sequence[str] = TABLES) -> list[str]:
    """Define a view for every table of ``data_dir`` (with its computed columns)."""
    for n in names:
        define_table(spark, n, table_path(data_dir, n), computed=COMPUTED.get(n))
    return list(names)


def register_query(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Run ``sql`` lazily and register it as view ``name`` for later queries."""
    df = spark.sql(sql)
    df.createOrReplaceTempView(name)
    return df


def append_query(spark: SparkSession, sql: str, target: str, partition_by: Sequence[str] = ()) -> None:
    """Append the result of ``sql`` to the Parquet table at ``target``."""
    w = spark.sql(sql).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)


def describe(spark: SparkSession, name: str) -> DataFrame:
    """Columns and types of a registered table or view."""
    return spark.sql(f"DESCRIBE {name}")


def list_views(spark: SparkSession) -> list[str]:
    return sorted(t.name for t in spark.catalog.listTables() if t.isTemporary)
