"""Packing documents into training sequences by vector best-fit.

A sequence has room for tokens, documents and attention cost (the sum of squared lengths, if documents attend only to
themselves). Pieces go in from long to short, each to the open sequence in which it fits under every limit
and leaves the smallest residual norm.

What a piece takes depends on its length alone, and sequences with the same contents are alike. So the choice is made for
whole runs of equal pieces and sequences, from one count for each length: the driver's work is bounded by the
sequence length, not by the data. Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.storage import stored

VOCABULARY_FILE = "word_bpe_49k.json"
CHUNK = 25_000  # pieces of one length that are numbered together
REMEMBERED = 400_000  # words whose ids a worker keeps
WORD_END = r"([a-z0-9à-öø-ÿ])([!-&(-/:-@\[-`{-~])"  # the tokenizer always cuts here; an apostrophe can belong to a word
TEXTS_AT_ONCE = 1_000


class WordTokenizer:
    """Ids of texts by a tokenizer that lower-cases and never joins words across white space.

    Each different word is encoded once and remembered, which is many times faster than encoding running text.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts end to end, and where each text starts and the last one ends."""
        copied = texts.take(pa.array(np.arange(len(texts))))  # ascii_lower misreads slices
        plain = pc.ascii_lower(copied.cast(pa.large_string()).fill_null(""))
        lists = pc.ascii_split_whitespace(pc.replace_substring_regex(plain, WORD_END, r"\1 \2"))
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = [w for w in words if w not in self.known]
        fresh = {w: np.array(e.ids, "<u4").tobytes()
                 for w, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True)}
        ids = [self.known.get(w) or fresh.get(w, b"") for w in words]
        if len(self.known) < REMEMBERED:  # common words come early
            self.known |= fresh
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        each = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)])), pa.array(np.frombuffer(b"".join(ids), "<u4")))
        at = coded.indices
        ends = np.concatenate([[0], np.cumsum(sizes[at.to_numpy()])])
        starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        return each.take(at).flatten().to_numpy(), ends[starts]


@lru_cache(maxsize=1)
def tokenizer_of(spec: str) -> WordTokenizer:
    """One tokenizer for each worker process, whatever the number of tasks and jobs."""
    return WordTokenizer(spec)


def token_pieces(docs: DataFrame, spec: str, capacity: int = 2048, separator: int = 0, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """The token ids of each document, followed by ``separator``, cut into pieces of ``capacity`` ids.

    Rows (doc_id, piece, start, length, tokens): ``start`` counts the document's ids before the piece, and ``tokens`` holds the ids as
    little-endian unsigned 32-bit numbers. Only longer documents are cut. Null and empty texts give the separator
    alone. ``spec`` is the JSON of the tokenizer. Other columns of ``docs`` are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(spec)
    kind = docs.schema[doc_id].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, TEXTS_AT_ONCE) for i in range(0, whole.num_rows, TEXTS_AT_ONCE)):
                ids, ends = tokenizer_of(sent.value).encode(batch.column(1))
                ids = np.insert(ids, ends[1:], separator).astype("<u4")
                sizes = np.diff(ends) + 1
                first = np.cumsum(sizes) - sizes
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[row] - start, capacity)
                raw = [ids[a:b].tobytes() for a, b in zip(first[row] + start, first[row] + start + length, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(raw, pa.binary())],
                    ["doc_id", "piece", "start", "length", "tokens"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, tokens binary")


def best_fit(counts: Mapping[int, int], capacity: Sequence[int], weights: Sequence[float]) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length: rows (length, rank, pieces, sequence, offset).

    The pieces of one length from ``rank`` on go to consecutive sequences from ``sequence`` on, one to each, at ``offset``.
    ``capacity`` limits tokens, documents and attention cost of a sequence.
    """
    room = np.array(capacity, np.int64)
    scale = np.sqrt(np.array(weights)) / room
    free = np.zeros((0, 3), np.int64)  # what is left in each run of like sequences
    runs = np.zeros((0, 2), np.int64)  # their first sequence and their number
    places, used = [], 0
    lengths = sorted(counts, reverse=True)
    for k, length in enumerate(lengths):
        takes = np.array([length, 1, length * length])
        each = int((room // takes).min())
        if each < 1:
            raise ValueError(f"a piece of {length} tokens fits in no sequence")
        rank, left = 0, counts[length]
        while left:
            fits = np.flatnonzero((free >= takes).all(axis=1))
            if not len(fits):
                free = np.vstack([free, room])
                runs = np.vstack([runs, [used, -(-left // each)]])
                used += -(-left // each)
                continue
            best = fits[np.argmin((((free[fits] - takes) * scale) ** 2).sum(axis=1))]
            first, number = runs[best]
            n = min(left, int(number))
            places.append((length, rank, n, first, room[0] - free[best, 0]))
            if n < number:
                free = np.vstack([free, free[best]])
                runs = np.vstack([runs, [first + n, number - n]])
                runs[best, 1] = n
            free[best] -= takes
            rank, left = rank + n, left - n
        if k + 1 < len(lengths):  # sequences that are full for the shortest piece are done
            open_ = free[:, 0] >= lengths[-1]
            free, runs = free[open_], runs[open_]
    return np.array(places, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 2048, max_documents: int | None = None, max_attention: int | None = None,
         weights: Sequence[float] = (1.0, 0.01, 0.01), length: str = "length") -> DataFrame:
    """``pieces`` with the sequence (``sequence_id``) and the place in it (``offset``) of each.

    A sequence holds at most ``capacity`` tokens, ``max_documents`` pieces and ``max_attention`` squared tokens; without the last two,
    only tokens limit it. Offsets leave no gaps. Repeated rows are packed like any others. Rows without a length, or with
    none above 0, get nulls. Columns already named like the two new ones are replaced.
    """
    spark = pieces.sparkSession
    kept = [F.col(f"item.`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    # numbered while it is written, so that a task that runs again later sees the same numbers
    rows = stored(pieces.select(F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("item"), F.col(length).cast("long").alias("size"),
                                F.monotonically_increasing_id().alias("row")), "packing-pieces")
    counts = {r["size"]: r["count"] for r in rows.where("size > 0").groupBy("size").count().collect()}
    limits = (capacity, max_documents or capacity, max_attention or capacity * capacity)
    places = best_fit(counts, limits, weights)
    places = spark.sparkContext.broadcast(places[np.lexsort((places[:, 1], places[:, 0]))])
    # at most one row for each length up to the capacity
    chunks = spark.createDataFrame([(s, -(-n // CHUNK)) for s, n in counts.items()], "size long, chunks long")
    dealt = rows.join(F.broadcast(chunks), "size", "left").withColumn("chunk", F.pmod(F.xxhash64("row"), F.col("chunks")))
    sizes = dealt.groupBy("size", "chunk").count()
    before = sizes.select("size", "chunk", (F.sum("count").over(Window.partitionBy("size").orderBy("chunk")) - F.col("count")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("size", "chunk").orderBy("row"))
    ranked = dealt.withColumn("inside", inside).join(before, ["size", "chunk"], "left").withColumn(
        "rank", F.col("before") + F.col("inside") - 1)

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        table = places.value
        keys = table[:, 0] << 44 | table[:, 1]
        for size, rank in batches:
            blank = rank.is_null()
            size, rank = (x.fill_null(0).to_numpy(zero_copy_only=False) for x in (size, rank))
            if len(table):
                at = np.maximum(np.searchsorted(keys, size << 44 | rank, "right") - 1, 0)
                found = table[at, 3] + rank - table[at, 1], table[at, 4]
            else:
                found = rank, rank
            yield pa.StructArray.from_arrays([pc.if_else(blank, None, pa.array(f)) for f in found], ["sequence_id", "offset"])

    return ranked.withColumn("place", place("size", "rank")).select(*kept, "place.*")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token pieces joined in order: one row (sequence_id, n_documents, tokens) for each sequence."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    joined = F.aggregate(parts, F.lit(b""), lambda so_far, p: F.concat(so_far, p["tokens"]))
    return packed.groupBy("sequence_id").agg(F.count("*").alias("n_documents"), joined.alias("tokens"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        spec = f.read()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = token_pieces(docs, spec).withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
