"""Quality scores from a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins. Boosting visits the features in turn and fits a tree of two cuts to what
is still unexplained; the trees of a feature add up to one lookup table. Then the pairs of features
that explain most of the rest get small two-way tables. A score is a sum of looked-up values.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_ROWS = 20_000  # bound on the labelled texts the model is fitted on
BINS = 32
UPPER, DIGITS, SIGNS = bytes(range(65, 91)), b"0123456789", b"#$%&*|!<>{}=_~^"


def features(text: str) -> list[float]:
    """Length, word, line and character statistics of a whole text."""
    raw = text.encode("utf-8", "replace")
    words, lines = text.split(), text.split("\n")
    n, size = max(len(words), 1), max(len(raw), 1)

    def share(chars: bytes) -> float:
        return (len(raw) - len(raw.translate(None, chars))) / size

    return [np.log1p(len(words)), len(text) / n, len(set(words)) / n, sum(a == b for a, b in zip(words, words[1:])) / n,
            len(set(lines)) / len(lines), n / len(lines), share(UPPER), share(DIGITS), share(SIGNS), share(b"|"),
            share(b".,;:"), share(b"!")]


class AdditiveModel:
    def __init__(self, x: np.ndarray, y: np.ndarray, turns: int = 60, rate: float = 0.3, pairs: int = 5):
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        bins = self.bins(x)
        self.base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        self.tables = np.zeros((x.shape[1], BINS))
        self.pairs: list[tuple[int, int, np.ndarray]] = []
        total = np.full(len(y), self.base)
        for _ in range(turns):
            for f in range(x.shape[1]):
                step = rate * self.tree(bins[:, f], *self.slopes(total, y))
                self.tables[f] += step
                total += step[bins[:, f]]
        gains = []
        for a, b in combinations(range(x.shape[1]), 2):
            g, h = self.slopes(total, y)
            cell = bins[:, a] // 8 * 4 + bins[:, b] // 8
            sums, weights = np.bincount(cell, g, 16), np.bincount(cell, h, 16)
            gains.append(((sums ** 2 / (weights + 5)).sum(), a, b))
        chosen = [(a, b, np.zeros(16)) for _, a, b in sorted(gains, reverse=True)[:pairs]]
        for _ in range(turns // 3):
            for a, b, table in chosen:
                g, h = self.slopes(total, y)
                cell = bins[:, a] // 8 * 4 + bins[:, b] // 8
                step = rate * np.bincount(cell, g, 16) / (np.bincount(cell, h, 16) + 5)
                table += step
                total += step[cell]
        self.pairs = chosen

    @staticmethod
    def slopes(total: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    @staticmethod
    def tree(bins: np.ndarray, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        """Values by bin of the tree with the best two cuts, one after the other."""
        g, h = np.bincount(bins, g, BINS), np.bincount(bins, h, BINS)
        cuts = [0, BINS]
        for _ in range(2):
            def gain(c: int) -> float:
                edges = sorted({*cuts, c})
                return sum(g[i:j].sum() ** 2 / (h[i:j].sum() + 5) for i, j in zip(edges, edges[1:]))
            cuts = sorted({*cuts, max(range(1, BINS), key=gain)})
        out = np.zeros(BINS)
        for i, j in zip(cuts, cuts[1:]):
            out[i:j] = g[i:j].sum() / (h[i:j].sum() + 5)
        return out

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, col, "right") for c, col in zip(self.cuts, x.T, strict=True)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        bins = self.bins(x)
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        for a, b, table in self.pairs:
            total += table[bins[:, a] // 8 * 4 + bins[:, b] // 8]
        return 1 / (1 + np.exp(-total))


def fit(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> AdditiveModel | None:
    """The model of rows (text, quality), or None if there are none; ``max_rows`` bounds the sample."""
    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([features(t.as_py() or "") for t in batch], pa.list_(pa.float64()))

    rows = labelled.select(measure("text").alias("x"), F.col("quality").cast("double").alias("y")).limit(max_rows).toPandas()
    return AdditiveModel(np.stack(rows.x.to_list()), rows.y.to_numpy()) if len(rows) else None


def score_quality(docs: DataFrame, model: AdditiveModel | None, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score`` (0 to 1) for each whole text, null and empty ones too; 0.5 without a model."""
    @F.arrow_udf("double")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = np.array([features(t.as_py() or "") for t in batch]).reshape(len(batch), -1)
            yield pa.array(model.score(x) if model and len(batch) else np.full(len(batch), 0.5))

    return docs.withColumn(score, rate(F.col(text)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document; a fifth of the labels is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held & F.col("quality").isNotNull())
    sample = labels.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    model = fit(docs.join(F.broadcast(sample), "doc_id"))
    return score_quality(docs, model).select("doc_id", held.alias("held_out"), "score",
                                             (F.col("score") >= 0.3).cast("int").alias("predicted"))
