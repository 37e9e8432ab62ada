"""Near-duplicate documents by SimHash fingerprints compared on vertical bit planes.

1. Each text gets a 64-bit fingerprint: every word shingle's hash votes on each bit.
2. Equal fingerprints are folded into one row, which stands for any number of exact copies.
3. Fingerprints are cut into six blocks. Two that differ in at most four bits agree in at least two
   blocks, so a table for each of the 15 pairs of blocks brings every linked pair together.
4. In a table, sorted fingerprints are stored 64 at a time as bit planes: word b of a plane holds bit b
   of all 64. One pass of XOR and carry-save counters gives 64 distances at once; a block
   is abandoned as soon as all its distances exceed the radius. Large buckets are dealt to
   many tasks as pairs of chunks.
5. Links are reduced to one per fingerprint and bucket, then joined to connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.storage import stored

SEED = 42
CHUNK = 2_000  # fingerprints of one bucket that are compared in one piece
BLOCKS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]  # first bit and width
ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str, shingle: int = 4) -> int:
    """The SimHash of a text: a bit is 1 if more than half of the shingle hashes have it."""
    words = text.encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space are special
    if not words:
        return 0
    count = max(len(words) - shingle + 1, 1)
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for start in range(0, count, 16_384):
        stop = min(start + 16_384, count)
        h = np.array([digest(b" ".join(words[i:i + shingle]), SEED) for i in range(start, stop)], dtype="<u8")
        votes += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", name: str = "simhash", shingle: int = 4) -> DataFrame:
    """``docs`` with its 64-bit fingerprints as a signed long; null and empty texts have 0."""
    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([fingerprint(t.as_py() or "", shingle) for t in batch], np.uint64).view(np.int64))

    return docs.withColumn(name, simhash(F.col(text)))


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Fingerprints, 64 to a row, as planes: bit j of word b in row i is bit b of print 64 * i + j."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    planes = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(planes).view(np.uint64)[:, :, 0]


def near_lanes(queries: np.ndarray, rows: np.ndarray, planes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query and its row of planes: which of the 64 stored prints are within ``radius``.

    Returns the positions of the pairs that have any, and their lanes as bits.
    """
    alive = np.arange(len(queries))
    width = int(radius + 1).bit_length()
    counters = [np.zeros(len(queries), np.uint64) for _ in range(width)]
    over = np.zeros(len(queries), np.uint64)
    for b in range(64):
        carry = planes[rows, b] ^ (np.uint64(0) - ((queries >> np.uint64(b)) & np.uint64(1)))
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if b % 8 == 7:
            # lanes whose counter is above the radius, by comparing from the highest bit down
            above, equal = over.copy(), ~over
            for k in reversed(range(width)):
                if radius >> k & 1:
                    equal &= counters[k]
                else:
                    above |= equal & counters[k]
                    equal &= ~counters[k]
            over = above
            keep = above != ONES
            if not keep.all():
                alive, queries, rows, over = alive[keep], queries[keep], rows[keep], over[keep]
                counters = [c[keep] for c in counters]
    return alive, ~over


def bucket_links(bucket: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i > j, of linked prints in the same bucket; ``bucket`` is sorted."""
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    first = np.repeat(starts, np.diff(np.r_[starts, len(bucket)]))
    at = np.arange(len(bucket))
    query = at[at > first]  # each print is compared with the earlier ones of its bucket
    planes = bit_planes(prints)
    lo, n = first[query] // 64, (query - 1) // 64 - first[query] // 64 + 1
    left, right = [], []
    ends = np.cumsum(n)
    begin = 0
    while begin < len(query):
        stop = max(int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + 500_000, "right")), begin + 1)
        q, k = query[begin:stop], n[begin:stop]
        rows = np.repeat(lo[begin:stop], k) + np.arange(k.sum()) - np.repeat(np.cumsum(k) - k, k)
        who = np.repeat(q, k)
        hit, lanes = near_lanes(prints[who], rows, planes, radius)
        pair, lane = np.nonzero(np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        i, j = who[hit][pair], rows[hit][pair] * 64 + lane
        good = (j < i) & (j >= first[i])
        # one link for each print and earlier print; a chain through the earliest is enough
        left.append(i[good])
        right.append(j[good])
        begin = stop
    return (np.concatenate(left), np.concatenate(right)) if left else (at[:0], at[:0])


def spanning(i: np.ndarray, j: np.ndarray) -> list[tuple[int, int]]:
    """Links of position pairs reduced to one for each member of a group, to the group's first."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = root[up]
            x = up
        return x

    for a, b in zip(i.tolist(), j.tolist(), strict=True):
        a, b = find(a), find(b)
        if a != b:
            root[max(a, b)] = min(a, b)
    return [(x, r) for x in list(root) if (r := find(x)) != x]


def print_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all rows (node, simhash) whose fingerprints differ in at most ``radius`` bits."""
    if not 0 <= radius <= 4:
        raise ValueError("six blocks find all links for a radius of 0 to 4 bits")
    def block(k: int):
        first, width = BLOCKS[k]
        return F.shiftrightunsigned("simhash", first).bitwiseAND(F.lit((1 << width) - 1))

    keys = [(block(a) * 2048 + block(b)) * 16 + n for n, (a, b) in enumerate(combinations(range(6), 2))]
    keyed = prints.select("node", "simhash", F.explode(F.array(*keys)).alias("bucket"))
    large = stored(keyed.groupBy("bucket").count().where(F.col("count") > CHUNK)
                   .select("bucket", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks")), "simhash-large-buckets")
    mine = F.pmod(F.xxhash64("simhash"), F.col("chunks")).cast("int")
    # a chunk meets every chunk of its bucket once, itself included
    meets = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                        lambda c: F.least(c, mine) * F.col("chunks") + F.greatest(c, mine))
    dealt = (keyed.join(large, "bucket", "left")
             .select("node", "simhash", "bucket", F.explode(F.coalesce(meets, F.array(F.lit(0)))).alias("part")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch])
            rest = table.combine_chunks().to_batches()[0] if table.num_rows else None
            if rest is None or rest.num_rows < 50_000:
                continue
            ids = rest.column(2).to_numpy()
            cut = int(np.searchsorted(ids, ids[-1]))  # the last bucket may go on in the next batch
            if cut:
                yield linked(rest.slice(0, cut))
                rest = rest.slice(cut)
        if rest is not None and rest.num_rows:
            yield linked(rest)

    def linked(batch: pa.RecordBatch) -> pa.RecordBatch:
        node, bits, bucket = (batch.column(k).to_numpy() for k in range(3))
        pairs = spanning(*bucket_links(bucket, np.ascontiguousarray(bits).view(np.uint64), radius))
        at = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(node[at[:, 0]]), pa.array(node[at[:, 1]])], ["a", "b"])

    group = F.xxhash64("bucket", "part").alias("bucket")
    return (dealt.select("node", "simhash", group).repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(compare, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                          radius: int = 4) -> DataFrame:
    """One row (doc_id, simhash, component, component_id, text_hash) for each row of ``docs``.

    ``component`` numbers the groups.
    ``component_id`` is the smallest id that can be reached over links, the document itself included.
    Texts without words have fingerprint 0 and are linked like any other. Rows with a null id keep
    their row; they are linked like others but never name a group unless all its ids are null.
    """
    marked = stored(with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle=shingle)
                    .select("doc_id", "simhash", F.xxhash64("text").alias("text_hash")), "simhash-prints")
    prints = stored(marked.groupBy("simhash").agg(F.min("doc_id").alias("node")), "simhash-distinct")
    # fingerprints are the nodes while linking, as ids may be null or repeated
    links = print_links(prints.select(F.col("simhash").alias("node"), "simhash"), radius)
    parts = connected_components(links)
    named = prints.join(parts.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "node", F.coalesce("component", "simhash").alias("component"))
    smallest = named.groupBy("component").agg(F.min("node").alias("component_id"))
    groups = stored(named.join(smallest, "component").select("simhash", "component", "component_id"), "simhash-groups")
    return marked.join(groups, "simhash", "left").select("doc_id", "simhash", "component", "component_id", "text_hash")


def one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                  radius: int = 4) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the row with the smallest id stays.

    Null ids count as the largest. If one id stands for several texts of a group, the text with the smallest hash stays; texts in other groups are
    not affected. Of rows equal in id and text, one stays. All columns are kept, whatever their names.
    """
    named = near_duplicate_groups(docs, doc_id, text, shingle, radius)
    first = named.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("f"))
    kept = stored(first.select(F.col("f.doc_id").alias("kept_id"), F.col("f.text_hash").alias("kept_hash")), "simhash-kept")
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("hash") == F.col("kept_hash"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "hash"]).select("doc.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
