"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.session import work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read again.

    This cuts the lineage, survives lost executors, and tells Spark the true size of the
    table, so that it broadcasts the table in a later join only if it is small.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
