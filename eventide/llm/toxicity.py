"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and digits or signs
put for letters become plain letters. An Aho-Corasick automaton then finds all entries
of the lexicon in one walk over the text. Hits inside an exception phrase ("trash can") do
not count. The sum of weights is divided by a slowly growing function of the length, and for long texts by the length itself.

The lexicon is a small list of common insults, extended and weighted by labelled texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Insults that count even if no labelled text has them, all of one weight.
INSULTS = ("idiot", "moron", "stupid", "scum", "loser", "worthless", "pathetic", "disgusting", "bastard",
           "imbecile", "dumbass", "asshole", "bitch", "retard", "arschloch", "vollidiot", "connard", "salope",
           "gilipollas", "pendejo")
DEFAULT_WEIGHT = 4.0
# Phrases whose words are harmless together.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "class clown", "pond scum", "soap scum", "loser bracket",
              "stupid simple")
# Greek capitals that look like other Latin letters than their lower-case forms do.
CAPITALS = str.maketrans("ΒΗΜΝΥΖ", "BHMNYZ")
# Cyrillic and Greek letters, digits and signs that stand for the Latin letters below them.
LOOKALIKES = str.maketrans("аеорсухіјѕмткнвαεορυικντ013457@$",
                           "aeopcyxijsmtkhbaeopuikvtoieastas")
LONG_TEXT = 20_000  # characters from which on a text is judged by how dense its insults are
SIGNS_AFTER_WORD = regex.compile(r"[@$]+(?![\p{L}\p{N}])")
WORD = regex.compile(r"\p{L}+")
TRAINING_ROWS = 40_000  # bound on the labelled texts that the weights are learned from


def fold(text: str) -> str:
    """Lower case with look-alikes replaced; signs that end a word become spaces."""
    text = text.translate(CAPITALS).lower() if not text.isascii() else text.lower()
    if "$" in text or "@" in text:
        text = SIGNS_AFTER_WORD.sub(" ", text)
    return text.translate(LOOKALIKES)


def learn_lexicon(labelled: DataFrame, text: str = "text", toxic: str = "toxic",
                  min_share: float = 0.03, min_weight: float = 3.0) -> dict[str, float]:
    """Words to weights: the log-odds of a word in toxic against clean texts.

    A learned word must be in ``min_share`` of the toxic texts, which also bounds the size of the
    lexicon. Repeated texts count once. Rows with a null text or label are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for body, label in zip(batch.column(0), batch.column(1), strict=True):
                words = {w for w in WORD.findall(fold(body.as_py())) if 3 <= len(w) <= 40}
                seen.update((w, label.as_py()) for w in words | {""})
        yield pa.RecordBatch.from_pydict({
            "word": pa.array([w for w, _ in seen], pa.string()),
            "toxic": pa.array([t for _, t in seen], pa.int32()),
            "n": pa.array(list(seen.values()), pa.int64())})

    rows = (labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic"))
            .dropna().dropDuplicates(["text"]))
    counts = (rows.mapInArrow(count, "word string, toxic int, n long").groupBy("word")
              .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
                   F.sum(F.when(F.col("toxic") == 1, 0).otherwise(F.col("n"))).alias("good")))
    counts = counts.persist()
    total = counts.where("word = ''").first()
    lexicon = dict.fromkeys(INSULTS, DEFAULT_WEIGHT)
    if total and total.bad and total.good:
        weight = F.log((F.col("bad") + 0.5) / (total.bad + 1.0)) - F.log((F.col("good") + 0.5) / (total.good + 1.0))
        often = counts.where((F.col("word") != "") & (F.col("bad") >= max(5.0, min_share * total.bad)))
        lexicon |= {r.word: r.weight for r in often.select("word", weight.alias("weight"))
                    .where(F.col("weight") >= min_weight).collect()}
    counts.unpersist()
    return lexicon


def spellings(word: str) -> set[str]:
    """A folded word, and its forms with a 1 put for any l, as folding reads 1 as i."""
    forms = {""}
    for c in word:
        forms = {f + x for f in forms for x in ("li" if c == "l" and len(forms) < 8 else c)}
    return forms


class Matcher:
    """Finds lexicon entries as whole words and turns them into a score between 0 and 1."""

    def __init__(self, lexicon: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS):
        self.find = ahocorasick.Automaton()
        for word, weight in sorted(lexicon.items(), key=lambda w: "l" not in w[0]):  # own spellings replace others' forms
            for form in spellings(fold(word)):
                self.find.add_word(form, (len(form), weight))
        for phrase in exceptions:
            self.find.add_word(fold(phrase), (len(fold(phrase)), None))
        self.find.make_automaton()

    def score(self, text: str) -> float:
        text = fold(text)
        hits, spared = [], []
        for last, (size, weight) in self.find.iter(text):
            first = last - size + 1
            if (first and text[first - 1].isalpha()) or text[last + 1:last + 2].isalpha():
                continue
            if weight is None:
                spared.append((first, last))
            else:
                hits.append((first, last, weight))
        if not hits:
            return 0.0
        covered = {i for a, b in spared for i in range(a, b + 1)}
        total = sum(weight for first, _, weight in hits if first not in covered)
        return 1.0 - math.exp(-3.0 * total / (math.log2(4 + len(text) / 6) * max(1.0, len(text) / LONG_TEXT)))


def score_texts(docs: DataFrame, lexicon: dict[str, float], text: str = "text", score: str = "score",
                exceptions: tuple[str, ...] = EXCEPTIONS) -> DataFrame:
    """``docs`` with a column ``score`` (0 to 1, higher: likelier toxic) for each whole text.

    Null and empty texts score 0. An existing column ``score`` is replaced; others stay.
    """
    @F.arrow_udf("double")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon, exceptions)
        for batch in batches:
            yield pa.array([matcher.score(t.as_py() or "") for t in batch], pa.float64())

    return docs.withColumn(score, rate(F.col(text)))


def held_out(doc_id: str = "doc_id"):
    """True for documents whose labels are kept for judging the scores."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def lexicon_of(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> dict[str, float]:
    """The lexicon learned from at most about ``max_rows`` labelled documents, chosen by a hash of the id."""
    usable = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    share = min(1.0, max_rows / max(usable.count(), 1))
    usable = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return learn_lexicon(docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    lexicon = lexicon_of(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_texts(docs, lexicon).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
