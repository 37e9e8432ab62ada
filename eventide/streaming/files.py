"""Tables read as file streams, and exactly-once file sinks.

Spark's file sink commits the files of a micro-batch in its metadata log only
after they are complete, and a restart from the checkpoint replays from the last
committed offsets; readers of the output folder see committed files only. So a
query stopped at any point and restarted writes every input row exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream of its Parquet files."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def write_file_stream(df: DataFrame, target: str, checkpoint: str, fmt: str = "parquet",
                      partition_by: Sequence[str] = (), max_records_per_file: int | None = None,
                      processing_time: str | None = None, name: str | None = None, files_per_folder: int = 1) -> StreamingQuery:
    """Start an exactly-once file sink; ``processing_time`` rolls files by age, the record cap by size.

    Without ``processing_time`` the query processes what is available and stops. In each batch, the rows of a folder go to
    ``files_per_folder`` tasks, so many input files do not become many small ones; raise it for large batches.
    """
    if partition_by:
        plain = [f.name for f in df.schema if f.dataType.typeName() not in ("map", "array", "struct", "variant")]
        df = df.repartition(*partition_by, F.pmod(F.xxhash64(*plain), F.lit(files_per_folder)))
    w = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", str(max_records_per_file))
    if name:
        w = w.queryName(name)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start(target)
