"""File sinks: CSV export, bucketed Parquet and JSON, partitioned tables with
per-partition success markers.

All writers take the target folder as an argument. Markers are written through
the Hadoop file system of the target path, so they work on any shared store.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options under which every text value round-trips: nothing is trimmed, the
# empty string is quoted while null is left empty, and quoted newlines are read back.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "multiLine": "true",
    "encoding": "UTF-8",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing has been written there yet."""
    _, folder, fs = _fs(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(folder) else spark.createDataFrame([], schema)


def export_versions(spark: SparkSession, target: str, complete_only: bool = True) -> list[int]:
    jvm, path, fs = _fs(spark, target)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and (not complete_only or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))):
            out.append(int(name[2:]))
    return sorted(out)


def write_csv_export(df: DataFrame, target: str) -> str:
    """Write a CSV export of ``df`` as the new current version of ``target``.

    Each run writes a new folder ``v=<n>`` and readers take the newest complete one,
    so an export replaces the previous one without deleting anything.
    """
    spark = df.sparkSession
    versions = export_versions(spark, target, complete_only=False)
    folder = f"{target}/v={(versions[-1] + 1) if versions else 0}"
    df.write.options(**CSV_OPTIONS).csv(folder)
    return folder


# Read-side marker of a quoted empty field; it differs from the (unquoted, empty) null marker.
EMPTY_MARKER = "\u0000\u0001empty\u0001\u0000"


def read_csv_export(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Read the current CSV export back: unquoted empty fields are null, quoted ones the empty string."""
    opts = dict(CSV_OPTIONS)
    opts["emptyValue"] = EMPTY_MARKER
    versions = export_versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"no complete export under {target}")
    df = spark.read.schema(schema).options(**opts).option("mode", "FAILFAST").csv(f"{target}/v={versions[-1]}")
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(F.col(c) == EMPTY_MARKER, F.lit("")).otherwise(F.col(c)) for c in strings})


def write_partitioned(df: DataFrame, target: str, partition_by: Sequence[str], fmt: str = "json",
                      mode: str = "append", max_records_per_file: int | None = None) -> None:
    """Write ``df`` into one folder per value of ``partition_by``.

    A rebalance on the partition columns gathers each folder's rows into few tasks
    (few files per folder); adaptive execution splits a folder holding a large share
    of the rows over several tasks instead of one.
    """
    w = df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", str(max_records_per_file))
    w.format(fmt).save(target)


def split_outputs(df: DataFrame, target: str, tag: str, *folders: str) -> DataFrame:
    """Write all outputs of ``df`` in one pass, each row to the folder of its ``tag``, and return them as written.

    Further ``folders`` divide each output. A filter on ``tag`` then reads the files of that output only.
    """
    write_partitioned(df, target, [tag, *folders], "parquet")
    return df.sparkSession.read.schema(df.schema).parquet(target)


def mark_partitions_done(spark: SparkSession, target: str, partition_by: Sequence[str], marker: str = "_SUCCESS",
                         threads: int = 16, before: Sequence[str] | None = None) -> int:
    """Write an empty ``marker`` file into each partition folder of ``target`` that has none yet.

    With ``before``, only folders whose values sort before these are marked; the others may still get rows.
    The folders are listed, not derived from the rows. The markers are independent metadata
    writes, issued from a few driver threads. Returns the number of marked folders.
    """
    jvm, pattern, fs = _fs(spark, "/".join([target, *[f"{c}=*" for c in partition_by]]))
    folders = [st.getPath() for st in fs.globStatus(pattern) or []]
    if before is not None:
        ends = "/".join(f"{c}={v}" for c, v in zip(partition_by, before, strict=True))
        folders = [f for f in folders if "/".join(f.toString().split("/")[-len(partition_by):]) < ends]

    def touch(folder) -> None:
        path = jvm.org.apache.hadoop.fs.Path(folder, marker)
        if not fs.exists(path):
            fs.create(path, False).close()

    with ThreadPoolExecutor(max_workers=threads) as pool:
        list(pool.map(touch, folders))
    return len(folders)
