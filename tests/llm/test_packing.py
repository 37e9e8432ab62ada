"""Packing: ids as the tokenizer gives them for whole texts, and sequences that keep every limit."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventide.llm import packing


@pytest.fixture(scope="module")
def spec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def whole(spec):
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_whole_texts(spec):
    words, reference = packing.WordTokenizer(spec), whole(spec)
    odd = st.sampled_from(["<|endoftext|>", "don't", "'s", " ", " ", " ", "\n\n", "é", "́", "̧́", "ΣΑΣ", "İ", "ﬁ", "한국", "가", "\0", "1,234"])

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.one_of(st.none(), st.text(), st.lists(st.one_of(odd, st.text(max_size=3)), max_size=12).map("".join)), max_size=5))
    def check(texts):
        ids, ends = words.encode(pa.array(["Éa. ", *texts], pa.string()).slice(1))
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [reference(t) for t in texts]

    check()


def test_documents_come_back_from_their_sequences(spark, spec):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["alpha", "Beta", "gamma's", "12", "délta"], k=rng.randrange(60))) for _ in range(200)]
    rows = [(i, t, 0) for i, t in enumerate([*texts, None, "", "word " * 500])] + [(None, "no id", 0), (7, texts[7], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    packed = packing.pack(packing.token_pieces(docs, spec, capacity=64), capacity=64)
    joined = {r.sequence_id: np.frombuffer(r.tokens, "<u4") for r in packing.sequences(packed).collect()}
    pieces, found = packed.collect(), {}
    for p in sorted(pieces, key=lambda p: (p.doc_id is None, p.doc_id or 0, p.piece)):
        part = joined[p.sequence_id][p.offset:p.offset + p.length]
        assert part.tobytes() == bytes(p.tokens)
        found.setdefault((p.doc_id, p.piece), []).append(part.tolist())
    reference = whole(spec)
    for doc_id, text, _ in rows:
        ids = [*reference(text), 0]
        for k in range(0, len(ids), 64):
            assert ids[k:k + 64] in found[doc_id, k // 64]
    total = sum(p.length for p in pieces)
    assert sum(map(len, joined.values())) == total and max(map(len, joined.values())) <= 64
    assert len(joined) <= -(-total // 64) + 1


@pytest.mark.parametrize("limits", [(100, 100, 10_000), (100, 3, 10_000), (100, 100, 2_600)])
def test_runs_of_like_pieces_keep_every_limit(limits):
    rng = random.Random(5)
    counts = {n: rng.randrange(1, 400) for n in range(1, 51)}
    places = packing.best_fit(counts, limits, (1.0, 0.01, 0.01))
    bins, ranks = {}, {n: [] for n in counts}
    for length, rank, n, first, offset in places.tolist():
        ranks[length] += range(rank, rank + n)
        for s in range(first, first + n):
            bins.setdefault(s, []).append((offset, length))
    assert all(sorted(ranks[n]) == list(range(c)) for n, c in counts.items())
    for parts in bins.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        used = [sum(n for _, n in parts), len(parts), sum(n * n for _, n in parts)]
        assert all(u <= most for u, most in zip(used, limits))
    bound = max(-(-sum(c * n ** p for n, c in counts.items()) // most) for p, most in zip((1, 0, 2), limits))
    assert len(bins) <= 1.06 * bound + 1


def test_large_groups_of_equal_length_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(packing, "CHUNK", 100)
    rows = [(i, 30) for i in range(2_000)] + [(i, 10) for i in range(500)] + [(1, None), (2, 0)]
    packed = packing.pack(spark.createDataFrame(rows, "size int, length int"), capacity=100).collect()
    placed = [(r.sequence_id, r.offset) for r in packed if r.length]
    assert len(packed) == len(rows) and len(set(placed)) == 2_500 and len({s for s, _ in placed}) == 667
    assert all(r.sequence_id is None for r in packed if not r.length)
    assert packing.pack(spark.createDataFrame([], "length int")).count() == 0
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(101,)], "length int"), capacity=100)
