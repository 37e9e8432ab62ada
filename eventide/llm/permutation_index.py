"""Approximate nearest neighbours with a permutation index.

Vectors are represented by their nearest pivots in order and posted in one inverted file for each pivot.
A query adds up, over the files of its own pivots, how close the places are (footrule); the best
share of the rows is then ranked by exact cosine. Queries run in blocks of bounded size
against all rows, and each task returns only its own best few.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 4_000  # queries that are sent to the tasks at once
SAMPLE = 2_000  # rows, at most, that set each query's footrule limit


def usable(vector: str) -> Column:
    """True for vectors with a length above zero and finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
            pivots: int = 128, prefix: int = 32, share: float = 0.5) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``k`` nearest rows found for each row that meets ``queries``.

    Unusable vectors and null ids take no part; ties go to the smaller id, and repeated rows count once. ``share`` is the part of the rows, by
    footrule, that is ranked exactly, and never fewer than ``k``; its limit for a query comes from a fixed sample, so results do not
    depend on how rows are dealt to tasks. Tables of any size are searched alike. If vectors differ in length, those of the most common length take part.
    """
    spark = vectors.sparkSession
    usable_rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v"), queries.alias("q")).where(
        F.col("id").isNotNull() & usable("v"))
    schema = "query_id long, vec_id long, score double"
    length = usable_rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = usable_rows.where(F.size("v") == length.n).dropDuplicates(["id", "v"])
    sampled = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "v").toPandas()
    sample_ids, sample = sampled["id"].to_numpy(), np.stack(sampled["v"].to_list()).astype(float)
    some = sample[:pivots]
    base = some / np.linalg.norm(some, axis=1, keepdims=True)
    m = min(prefix, len(base))

    def inverted(data: np.ndarray) -> tuple[int, list]:
        """How many rows there are, and for each pivot, which of them have it among their nearest, and in which place."""
        order = np.argsort(-(data @ base.T), axis=1, kind="stable")[:, :m]
        return len(data), [np.nonzero(order == p) for p in range(len(base))]

    def closeness(mine: np.ndarray, files: tuple[int, list]) -> np.ndarray:
        near = np.zeros(files[0])
        for place, p in enumerate(mine):
            who, where = files[1][p]
            near[who] += m - np.abs(where - place)
        return near

    posted = inverted(sample)

    def limit(mine: np.ndarray, own: int) -> float:
        """The closeness that the best ``share`` of the other sampled rows reach, ``k`` rows at least; 0 if there are fewer."""
        near = np.sort(closeness(mine, posted)[sample_ids != own])[::-1]
        last = max(k, math.ceil(share * len(near)))
        return near[last - 1] if last <= len(near) else 0.0

    asked = rows.where("q")
    blocks = max(1, -(-asked.count() // BLOCK) * 2 - 1)
    found = None
    for b in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).select("id", "v").toPandas()
        if not len(part):
            continue
        sent = spark.sparkContext.broadcast((part["id"].to_numpy(), np.stack(part["v"].to_list()).astype(float)))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, asked_vectors = sent.value
            orders = np.argsort(-(asked_vectors @ base.T), axis=1, kind="stable")[:, :m]
            limits = [limit(mine, own) for mine, own in zip(orders, ids, strict=True)]
            lengths = np.sqrt((asked_vectors ** 2).sum(axis=1))
            for batch in batches:
                if not batch.num_rows:
                    continue
                own = batch.column(0).to_numpy()
                data = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(own), -1)
                norms = np.sqrt((data ** 2).sum(axis=1))
                files = inverted(data)
                out = []
                for i, mine in enumerate(orders):
                    best = np.flatnonzero((closeness(mine, files) >= limits[i]) & (own != ids[i]))
                    score = (data[best] * asked_vectors[i]).sum(axis=1) / (norms[best] * lengths[i])
                    top = np.lexsort((own[best], -score))[:k]
                    out.append((np.full(len(top), ids[i]), own[best][top], score[top]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)],
                                                 ["query_id", "vec_id", "score"])

        hits = rows.select("id", "v").mapInArrow(search, schema)
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
