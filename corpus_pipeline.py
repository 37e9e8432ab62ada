"""Training corpus pipeline: raw documents in, token ids out.

Each stage takes what its predecessor kept, as a table in the shared checkpoint folder. Toxic documents and near
duplicates go, personal data is replaced by its kind, sources are mixed to their weights (a
document taken twice is there twice), and the texts are encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import byte_pairs, mixing, personal_data, simhash_groups, toxicity
from eventide.llm.storage import stored

MAX_TOXICITY = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity limit."""
    lexicon = toxicity.lexicon_of(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_texts(docs, lexicon, score="_toxicity").where(F.col("_toxicity") < MAX_TOXICITY).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_groups.one_per_group(docs, shingle=4, radius=4)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    clean = personal_data.with_spans(docs, spans="_spans").withColumn(
        "text", personal_data.sanitised(F.col("text"), F.col("_spans")))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).drop("_spans")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    mixed = mixing.mix(docs).where("mix_copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE))
    return byte_pairs.encode_texts(docs, ranks)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
