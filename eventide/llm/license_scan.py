"""Licence scan with a positional index of rare words.

Every licence phrase is posted under its rarest words with their places in the phrase. A text is searched for
these words only; each hit proposes a start, the second rarest word must stand at the right distance,
and the whole phrase is then verified. Word frequencies come from the scanned texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAMES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
# Key phrases of licence texts and notices that do not name the licence as above.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd", "redistribution and use in source and binary forms with or without modification"),
    ("mpl", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose"),
)
# Terms that a Creative Commons attribution licence can add, in the order of its name, with their spellings.
TERMS = {"nc": ("noncommercial", "non commercial"), "nd": ("noderivatives", "no derivatives", "noderivs"), "sa": ("sharealike", "share alike")}
NOT_WORD = bytes(c for c in range(128) if not (48 <= c <= 57 or 97 <= c <= 122))
TO_SPACE = bytes.maketrans(NOT_WORD, b" " * len(NOT_WORD))


def creative_commons() -> list[tuple[str, str]]:
    """Labels and phrases of the six attribution licences."""
    found = []
    for terms in ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd")):
        label = "-".join(("cc", "by", *terms))
        found.append((label, f"licensed under {label.replace('-', ' ')}"))
        found += [(label, " ".join(("creative commons attribution", *names))) for names in product(*(TERMS[t] for t in terms))]
    return found


def words_of(text: str) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.encode("utf-8", "replace").lower().translate(TO_SPACE).split(b" ")


def phrase_frequencies(docs: DataFrame, text: str = "text") -> Counter:
    """In how many texts each word of the phrases occurs (one row for each such word)."""
    known = {w.encode() for _, p in (*NAMES, *NOTICES, *creative_commons()) for w in p.split()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for t in batch.column(0):
                seen.update(known.intersection(words_of(t.as_py() or "")))
        yield pa.RecordBatch.from_pydict({"word": pa.array([w.decode() for w in seen], pa.string()),
                                          "n": pa.array(list(seen.values()), pa.int64())})

    rows = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return Counter({r.word.encode(): r.n for r in rows.collect()})


class LicenseIndex:
    def __init__(self, frequency: Counter):
        self.posts: dict[bytes, list] = {}
        for base, group in ((True, NAMES), (False, (*NOTICES, *creative_commons()))):
            for label, phrase in group:
                words = [w.encode() for w in phrase.split()]
                first, second = sorted(range(len(words)), key=lambda i: (frequency[words[i]], i))[:2]
                self.posts.setdefault(words[first], []).append((first, second, words, label, base))

    def scan(self, text: str) -> dict:
        words = [w for w in words_of(text) if w]
        places, base, notices = [], set(), {}
        for anchor in self.posts.keys() & set(words):
            at = -1
            for _ in range(words.count(anchor)):
                at = words.index(anchor, at + 1)
                for first, second, phrase, label, named in self.posts[anchor]:
                    start = at - first
                    if start < 0 or words[start + second:start + second + 1] != [phrase[second]]:
                        continue
                    if words[start:start + len(phrase)] == phrase:
                        if named:
                            places.append(start)
                            base.add(label)
                        # a longer phrase from the same word on names a stricter licence
                        notices[named, start] = max(notices.get((named, start), (0, "")), (len(phrase), label))
        labels = {label for _, label in notices.values()}
        longest = max((n for n, _ in notices.values()), default=0)
        return {"n_words": len(words), "n_base": len(places), "first_word": min(places, default=None),
                "last_word": max(places, default=None), "base_labels": ",".join(sorted(base)),
                "labels": ",".join(sorted(labels)), "score": 1 - 0.5 ** longest if labels else 0.0}


def scan_licenses(docs: DataFrame, text: str = "text", result: str = "license") -> DataFrame:
    """``docs`` with a struct ``license``: word count, places and labels. Null texts are empty."""
    index = LicenseIndex(phrase_frequencies(docs, text))
    kind = ("struct<n_words:long,n_base:long,first_word:long,last_word:long,base_labels:string,labels:string,"
            "score:double>")
    arrow = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                       ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])

    @F.arrow_udf(kind)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([index.scan(t.as_py() or "") for t in batch], arrow)

    return docs.withColumn(result, scan(F.col(text)))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "license.*")
