"""Streaming jobs run over the tables as file streams, returning their final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_dir
from eventide.sinks.keyed import read_keyed
from eventide.streaming.files import stream_table
from eventide.streaming.word_count import start_word_count


def word_count_stream(spark: SparkSession, data_dir: str, table: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Upper-cased word counts over ``wc`` lines read as a stream; final counts read back."""
    table = table or work_dir(spark, "word_count_stream")
    checkpoint = checkpoint or work_dir(spark, "word_count_stream_checkpoint")
    lines = stream_table(spark, data_dir, "text_lines").where(F.col("channel") == "wc")
    start_word_count(spark, lines, table, checkpoint).awaitTermination()
    counts = read_keyed(spark, table)
    if counts is None:
        return spark.createDataFrame([], "word string, cnt long")
    return counts.select("word", "cnt")


WORD_COUNT_STREAM_SQL = """
SELECT upper(word) AS word, count(*) AS cnt
FROM (SELECT unnest(list_filter(regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]+'), lambda x: x <> '')) AS word
      FROM text_lines WHERE channel = 'wc')
GROUP BY 1
"""
