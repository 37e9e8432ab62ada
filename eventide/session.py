"""Spark session settings and the shared working folder.

Jobs that write (sinks, lineage cuts, streaming checkpoints) use the folder the
cluster names in ``spark.checkpoint.dir``. On a local master with no such setting
a fresh folder under the system temp dir is taken instead, so tests and laptops
work; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "eventide",
                shuffle_partitions: int | None = None,
                extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, sink output and stream checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        # set on the context (a static setting cannot change once the session runs)
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="eventide-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder path for one run of ``job`` inside the shared root.

    The folder is not created here: Spark's writers and stream checkpoints create
    their own output folders.
    """
    return f"{checkpoint_root(spark)}/eventide/{job}/{uuid.uuid4().hex}"


def cut_lineage(spark: SparkSession, df):
    """Materialize ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def written(df, target: str):
    """``df`` written as a new Parquet table ``target`` and read back."""
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)
