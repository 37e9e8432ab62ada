"""Fingerprints and token ids against plain Python on odd rows; quality and toxicity on labels held out from learning."""

import random

import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import functions as F

from eventide.llm import byte_pairs, fingerprints, quality, toxicity
from helpers import sf_dir

ODD = [None, "", "   \n", "a", "same same same same", "ß İ ﬁ 漢字 🙂‍🙂 é", "x" * 50_000, "word " * 20_000, "\x00\x1f tab\tend\r\n"]


def random_texts(seed: int, n: int) -> list:
    rng = random.Random(seed)
    words = ["the", "then", "Hat", "I'll", "it's", "42", "don't", "é", "на", "\n", "  ", "?!", "rain"]
    return [rng.choice([" ", "", "  "]).join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(n)]


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def plain_fingerprint(text: str) -> int:
    words = text.lower().split()
    votes, total = [0] * 64, 0
    for a, b in zip(words, [*words[1:], None]):
        h, weight = xxhash.xxh64_intdigest(a.encode(), 42), min(len(a) + len(b or ""), 16)
        h = h if b is None else xxhash.xxh64_intdigest(b.encode(), h)
        total += weight
        votes = [v + weight * (h >> k & 1) for k, v in enumerate(votes)]
    return signed(sum(1 << k for k, v in enumerate(votes) if 2 * v > total))


def test_fingerprints_equal_counted_votes(spark):
    texts = ["", " ", "a", "same same same same", "漢字 🙂 x", "word " * 3_000, *random_texts(1, 60)]
    found = fingerprints.fingerprints(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), ["id"])
    assert {r.id: r.simhash for r in found.collect()} == {i: plain_fingerprint(t) for i, t in enumerate(texts)}


def test_near_fingerprints_equal_all_pairs(spark):
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), k % 6)) for k, p in enumerate(prints)] + [0, 1, (1 << 64) - 1]
    df = spark.createDataFrame([(signed(p),) for p in prints + prints[:5]], "simhash long")
    for radius in (0, 3, 4):
        found = [(r.a, r.b) for r in fingerprints.near_fingerprints(df, df, radius).collect()]
        want = {(signed(a), signed(b)) for a in prints for b in prints if (a ^ b).bit_count() <= radius}
        assert len(found) == len(want) and set(found) == want


def test_ids_equal_those_of_the_public_encoder_and_decode_to_the_text(spark):
    ranks = {bytes([b]): b for b in range(256)}
    for token in [a + b for a in "tahinre " for b in "tahinre "] + ["the", " th", " the", "then", "ain", "rain", "'ll", "xx", "xxxx"]:
        ranks.setdefault(token.encode(), len(ranks))
    public = tiktoken.Encoding("small", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD, *random_texts(3, 200)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id int, text string, source string")
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.id] or ""
        assert r.source == "kept" and list(r.ids or []) == public.encode_ordinary(text) and bytes(r.decoded) == text.encode()


def test_large_batches_are_encoded_a_few_texts_at_a_time():
    parts = list(byte_pairs.slices(iter([pa.array(range(1_203)), pa.array([], pa.int64()), pa.array([7])])))
    assert max(map(len, parts)) <= 500 and [x for part in parts for x in part.to_pylist()] == [*range(1_203), 7]


def judged(scores, labels, label: str) -> tuple[float, float]:
    """Precision and recall of the predictions for held-out labels."""
    rows = scores.where("held_out").join(labels, "doc_id").groupBy("predicted", label).count().collect()
    n = {(r.predicted, int(r[label])): r["count"] for r in rows if r[label] is not None}
    hit = n.get((1, 1), 0)
    return hit / max(hit + n.get((1, 0), 0), 1), hit / max(hit + n.get((0, 1), 0), 1)


def test_quality_and_toxicity_of_held_out_documents(spark):
    labels = spark.read.parquet(f"{sf_dir('sf0.1')}/labels.parquet")
    precision, recall = judged(quality.document_quality(spark, sf_dir("sf0.1")), labels, "quality")
    assert precision > 0.95 and recall > 0.95
    precision, recall = judged(toxicity.document_toxicity(spark, sf_dir("sf0.1")), labels, "toxic")
    assert precision > 0.85 and recall > 0.8


def test_scores_of_odd_texts_lie_between_0_and_1(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id int, text string")
    model = quality.fit(spark.createDataFrame([(t, i % 2) for i, t in enumerate(random_texts(4, 60))], "text string, quality int"))
    for found in (quality.score_quality(docs, model), quality.score_quality(docs, None), toxicity.score_texts(docs, {"moron": 4.0})):
        rows = found.agg(F.count("*"), F.count("score"), F.min("score"), F.max("score")).first()
        assert rows[0] == rows[1] == len(ODD) and 0 <= rows[2] <= rows[3] <= 1
