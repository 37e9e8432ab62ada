"""Byte-level BPE encoding and decoding in two tiers.

Each match of the split pattern (a pre-token) is encoded on its own. The first tier is a
minimal perfect hash over the vocabulary: one probe tells whether the whole pre-token is an
entry, which settles common words at once. The second tier takes the rest: the bytes of the
pre-token form a linked list, a heap holds the ranks of neighbouring pairs, and the lowest
rank is merged first until no pair is in the vocabulary, in O(n log n) for any length.

The vocabulary (a rank file of ``base64 rank`` lines) is read where the job is planned and
shipped with it, so executors need no copy of the file. Its size is that of the file.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
REMEMBERED = 200_000  # pre-tokens whose ids a Python worker keeps; only speed depends on it
SLICE = 500  # texts that are encoded or decoded at once; only memory depends on it

SPREAD = 0x9E3779B97F4A7C15  # odd, so that displacements reach all 64-bit values
MASK = (1 << 64) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary entries (bytes) to ids from a rank file."""
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in f if line.strip())}


class PerfectHash:
    """Minimal perfect hash: n keys in n slots, found with one probe.

    Keys are dealt into small groups by their hash. For each group, largest first, a
    displacement is searched that puts all its keys into free slots; groups of one key
    take the slots left over directly (stored as a negative number).
    """

    def __init__(self, ids: dict[bytes, int]):
        self.n = n = len(ids)
        self.groups = max(1, n // 4)
        by_group: dict[int, list[tuple[int, bytes]]] = {}
        for key in ids:
            h = xxhash.xxh64_intdigest(key)
            by_group.setdefault(h % self.groups, []).append((h, key))
        self.displace = [0] * self.groups
        self.keys: list[bytes | None] = [None] * n
        self.ids = [0] * n
        taken = np.zeros(n, dtype=bool)
        free = None
        for g, members in sorted(by_group.items(), key=lambda x: -len(x[1])):
            if len(members) == 1:
                free = iter(np.flatnonzero(~taken).tolist()) if free is None else free
                slots = [next(free)]
                self.displace[g] = -1 - slots[0]
            else:
                hashes = np.array([h for h, _ in members], dtype=np.uint64)
                start = 0
                while True:
                    tries = np.arange(start, start + 512, dtype=np.uint64)[:, None]
                    at = np.sort(((hashes ^ (tries * np.uint64(SPREAD))) * np.uint64(SPREAD) >> np.uint64(32)) % np.uint64(n), axis=1)
                    good = ~taken[at].any(axis=1) & (at[:, 1:] != at[:, :-1]).all(axis=1)
                    if good.any():
                        break
                    start += 512
                d = start + int(np.argmax(good))
                self.displace[g] = d
                slots = [self._slot(h, d) for h, _ in members]
            for slot, (_, key) in zip(slots, members, strict=True):
                taken[slot] = True
                self.keys[slot] = key
                self.ids[slot] = ids[key]

    def _slot(self, h: int, d: int) -> int:
        return (((h ^ (d * SPREAD & MASK)) * SPREAD & MASK) >> 32) % self.n

    def get(self, key: bytes) -> int | None:
        """The id of ``key``, or None if it is no entry."""
        if not self.n:
            return None
        h = xxhash.xxh64_intdigest(key)
        d = self.displace[h % self.groups]
        slot = -1 - d if d < 0 else self._slot(h, d)
        return self.ids[slot] if self.keys[slot] == key else None


class BytePairCodec:
    """Encoder and decoder over one vocabulary; each Python worker builds its own memory of words."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self.whole = PerfectHash(ranks)
        self._start()

    def _start(self) -> None:
        self.split = regex.compile(self.pattern).findall
        self.known: dict[str, tuple[int, ...]] = {}

    def __getstate__(self):
        return self.ranks, self.pattern, self.whole

    def __setstate__(self, state):
        self.ranks, self.pattern, self.whole = state
        self._start()

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Ids of a pre-token that is no entry: merge the lowest-ranked neighbours first."""
        ranks, n = self.ranks, len(word)
        end = list(range(1, n + 1))  # of the part that starts at an index; 0 once it is merged away
        before = list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            j = end[i]
            if not j or j >= n or end[j] != stop:
                continue  # one of the two parts has changed since
            end[i], end[j] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := ranks.get(word[i:end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if i and (r := ranks.get(word[(h := before[i]):stop])) is not None:
                heapq.heappush(heap, (r, h, stop))
        out, i = [], 0
        while i < n:
            out.append(ranks[word[i:end[i]]])
            i = end[i]
        return tuple(out)

    def ids_of(self, token: str) -> tuple[int, ...]:
        raw = token.encode()
        whole = self.whole.get(raw)
        return self.merge(raw) if whole is None else (whole,)

    def encode(self, text: str) -> list[int]:
        known = self.known
        out: list[int] = []
        add = out.extend
        for token in self.split(text):
            ids = known.get(token)
            if ids is None:
                ids = self.ids_of(token)
                if len(token) <= 64:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[token] = ids
            add(ids)
        return out

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; null texts give empty lists."""
        sizes, parts = [0], []
        for text in texts:
            ids = self.encode(text.as_py() or "")
            parts.append(np.array(ids, dtype=np.int32))
            sizes.append(len(ids))
        flat = np.concatenate(parts) if parts else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(flat, pa.int32()))

    def decoder(self) -> pa.Array:
        """Bytes of each id, by position; ids that the vocabulary lacks are null."""
        table: list[bytes | None] = [None] * (max(self.ranks.values(), default=-1) + 1)
        for raw, i in self.ranks.items():
            table[i] = raw
        return pa.array(table, pa.large_binary())


def decode_batch(table: pa.Array, ids: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for; null lists give empty bytes."""
    ids = ids.fill_null([]) if ids.null_count else ids
    flat = ids.flatten()
    raw = table.take(flat)
    if raw.null_count:
        raise ValueError("ids outside the vocabulary cannot be decoded")
    # the taken entries lie end to end, so a text is the stretch from its first to its last entry
    ends = np.frombuffer(raw.buffers()[1], np.int64, len(raw) + 1) if len(raw) else np.zeros(1, np.int64)
    counts = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    offsets = np.ascontiguousarray(ends[counts])
    data = raw.buffers()[2] or pa.py_buffer(b"")
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), data]).cast(pa.binary())


def slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """All rows of ``batches`` in order, a few at a time, so that a task never holds the results of a whole batch."""
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            yield batch.slice(start, SLICE)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with a column ``ids`` (array<int>): the token ids of each whole text.

    Null and empty texts give an empty array. A column already named ``ids`` is replaced;
    all other columns stay. Equal texts have equal ids.
    """
    codec = docs.sparkSession.sparkContext.broadcast(BytePairCodec(ranks, pattern))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in slices(batches):
            yield codec.value.encode_batch(part)

    return docs.withColumn(ids, encode(F.col(text)))


def decode_ids(docs: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with a column ``decoded`` (binary): the bytes that the ids stand for.

    Null and empty arrays give empty bytes. Any sequence of ids can be decoded, also one that cuts
    a character in two, which is why the result is binary; cast it to string for text. An id
    that the vocabulary lacks fails the job.
    """
    table = docs.sparkSession.sparkContext.broadcast(BytePairCodec(ranks).decoder())

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in slices(batches):
            yield decode_batch(table.value, part)

    return docs.withColumn(decoded, decode(F.col(ids)))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, one row per document."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    done = decode_ids(encode_texts(docs, ranks), ranks)
    return done.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
