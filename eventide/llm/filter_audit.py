"""What each filter of a chain removes, in every order of the filters, from one count of the data.

Documents are counted once by part and by the set of filters that they fail: 2 x 2 x 2 x 2 x 2 counts
for five filters. Any question about an order asks, along each axis, for those that pass, those that fail, or
all. One tensor contraction answers all these questions for every part, so the number of orders costs
nothing at the size of the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PASS, FAIL, ALL = range(3)
SELECT = np.array([[1, 0], [0, 1], [1, 1]])  # how each of the three adds up the counts of an axis (passing, failing)
PARTS_AT_ONCE = 200

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
NOT_FIRST = bytes(range(0x80, 0xC0))  # every byte of a character but its first
SYMBOLS = b"#$%&*|"


def contracted(counts: np.ndarray) -> np.ndarray:
    """Counts of shape (n, 2, 2, ...) added up for each choice of pass, fail or all along each axis: (n, 3, 3, ...)."""
    axes = counts.ndim - 1
    args = [x for k in range(axes) for x in (SELECT, [axes + 1 + k, k])]
    return np.einsum(counts, [axes, *range(axes)], *args, [axes, *range(axes + 1, 2 * axes + 1)])


def steps_of(filters: Sequence[str], docs: np.ndarray, marks: Mapping[str, np.ndarray]) -> Iterator[dict]:
    """The columns of each step of each order; ``docs`` and ``marks`` hold contracted counts, the parts first."""
    n = len(filters)

    def pick(of: np.ndarray, **at: int) -> np.ndarray:
        return of[(slice(None), *(at.get(f, ALL) for f in filters))]

    removed = {order: [pick(docs, **dict.fromkeys(order[:k], PASS), **{order[k]: FAIL}) for k in range(n)]
               for order in permutations(filters)}
    shapley = {f: sum(r[order.index(f)] for order, r in removed.items()) for f in filters}
    for order, gone in removed.items():
        for k, f in enumerate(order):
            earlier = dict.fromkeys(order[:k], PASS)
            yield {"filter_order": "".join(order), "step": k + 1, "kept": pick(docs, **earlier, **{f: PASS}), "removed": gone[k],
                   "redundant": pick(docs, **{f: FAIL}) - gone[k],
                   "unique_fails": pick(docs, **dict.fromkeys(filters, PASS) | {f: FAIL}),
                   **{f"{m}_lost": pick(of, **earlier, **{f: FAIL}) for m, of in marks.items()}, "shapley": shapley[f]}


def audit(rows: DataFrame, filters: Sequence[str], part: str = "part", count: str | None = None,
          marks: Sequence[str] = ()) -> DataFrame:
    """One row for each part, order of the filters and step, with what the step keeps and removes there.

    ``filters`` names boolean columns that are true where a row fails; null counts as passed. Use one letter
    for each, as they are joined to ``filter_order``. A row stands for ``count`` rows (1 by default). For each column of
    ``marks`` (true for rows worth watching), ``<mark>_lost`` counts those removed at the step.
    ``redundant`` rows fail the filter but went earlier, ``unique_fails`` fail no other filter, and ``shapley`` adds up what the
    filter removes over all orders. A null part is a part of its own. An empty table gives no rows.
    All orders are listed, so this is meant for a handful of filters.
    """
    if not 1 <= len(filters) <= 6:
        raise ValueError("an audit takes one to six filters")
    weight = F.col(count) if count else F.lit(1)
    pattern = sum((F.coalesce(F.col(f), F.lit(False)).cast("int") * 2 ** (len(filters) - 1 - i) for i, f in enumerate(filters)), F.lit(0))
    sums = [F.sum(weight).alias("docs")] + [
        F.sum(F.when(F.col(m), weight).otherwise(0)).alias(f"m{i}") for i, m in enumerate(marks)]
    cells = rows.groupBy(F.col(part).alias("part"), pattern.alias("pattern")).agg(*sums)
    kinds = ["docs", *[f"m{i}" for i in range(len(marks))]]
    # a part has at most one row for each pattern
    tensors = cells.groupBy("part").agg(F.collect_list(F.struct("pattern", *kinds)).alias("cells"))
    numbers = ["kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in marks], "shapley"]
    schema = f"part string, filter_order string, step int, {', '.join(f'`{c}` bigint' for c in numbers)}"

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), PARTS_AT_ONCE):
                some = batch.iloc[start:start + PARTS_AT_ONCE]
                counts = np.zeros((len(kinds), len(some), 2 ** len(filters)), np.int64)
                for i, found in enumerate(some["cells"]):
                    for cell in found:
                        counts[:, i, cell["pattern"]] = [cell[k] for k in kinds]
                docs, *marked = (contracted(c.reshape(len(some), *[2] * len(filters))) for c in counts)
                for step in steps_of(filters, docs, dict(zip(marks, marked, strict=True))):
                    yield pd.DataFrame({"part": some["part"].to_numpy(), **step})

    return tensors.mapInPandas(answers, schema)


def text_failures(texts: pa.Array, min_words: int, min_distinct: int, max_capitals: int) -> list[int]:
    """For each text, the sum of 1 (too few words), 2 (too few different ones), 4 (too many capitals) and 8 (symbols)."""
    out = []
    for text in texts.cast(pa.binary()):
        raw = text.as_py() or b""
        words = raw.split()  # bytes: at ASCII white space only
        chars = len(raw.translate(None, NOT_FIRST))
        capitals = len(raw) - len(raw.translate(None, CAPITALS))
        out.append((len(words) < min_words) + 2 * (100 * len(set(words)) < min_distinct * len(words))
                   + 4 * (100 * capitals > max_capitals * chars) + 8 * (len(raw.translate(None, SYMBOLS)) < len(raw)))
    return out


def judged_texts(docs: DataFrame, min_words: int = 100, min_distinct: int = 80, max_capitals: int = 10, text: str = "text") -> DataFrame:
    """``docs`` with two facts in place of the text: ``text_md5``, and ``fails`` for the filters A to D.

    A: fewer than ``min_words`` words; B: fewer different words than ``min_distinct`` percent; C: more capitals A-Z than
    ``max_capitals`` percent of the characters; D: holds one of ``#$%&*|``. Null texts are empty ones.
    """
    @F.arrow_udf("int")
    def failures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(text_failures(batch, min_words, min_distinct, max_capitals), pa.int32())

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text.lower(), "text_md5", "fails")]
    return docs.select(*others, F.md5(F.coalesce(text, F.lit(""))).alias("text_md5"), failures(F.col(text)).alias("fails"))


def failed_filters(judged: DataFrame, part: str, marks: Mapping[str, Column], doc_id: str = "doc_id") -> DataFrame:
    """How many of the ``judged_texts`` fail which filters: columns part, A to E (boolean), the marks, and n.

    E fails rows whose text also stands under a smaller id; rows with a null id never fail it. Copies of a text are summed up
    before they meet in one place, so a text that a third of the rows share is no hot group.
    """
    facts = ["text_md5", "fails", "part", *marks]
    rows = judged.select(F.col(doc_id).alias("id"), "text_md5", "fails", F.col(part).alias("part"),
                         *[F.coalesce(c, F.lit(False)).alias(m) for m, c in marks.items()])
    by_id = rows.groupBy("id", *facts).agg(F.count("*").alias("n"))
    groups = by_id.groupBy(*facts).agg(
        F.sum("n").alias("n"), F.min("id").alias("low"), F.min_by("n", "id").alias("n_low"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("n_null"))
    first = F.min("low").over(Window.partitionBy("text_md5"))
    new = F.col("n_null") + F.when(F.col("low") == first, F.col("n_low")).otherwise(0)
    split = groups.withColumn("new", new).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("E"))
    return split.select("part", *[(F.col("fails").bitwiseAND(bit) > 0).alias(f) for f, bit in zip("ABCD", (1, 2, 4, 8), strict=True)],
                        "E", *marks, F.when(F.col("E"), F.col("n") - F.col("new")).otherwise(F.col("new")).alias("n"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language's documents in all 120 orders, good and toxic documents apart."""
    marked = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"))
    judged = judged_texts(docs).join(marked, "doc_id", "left")  # after the texts are gone
    return audit(failed_filters(judged, "lang", {"good": F.col("good"), "toxic": F.col("toxic")}), "ABCDE", count="n", marks=["good", "toxic"])
