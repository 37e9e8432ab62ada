"""Personal data: pattern matches, and terms that give the protected values away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by pattern. These
values are then the protected entities of an information-theoretic pass over the corpus: a term
that often shares a document with one entity, and seldom stands anywhere else, reveals the entity even
where the value itself is removed. The probability of the entity given the term is estimated from
co-occurrence counts; terms that raise it above a threshold are spans of kind ``term``.

Everything here is a Spark expression or join; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.fingerprints import word_pairs
from eventide.llm.storage import stored

KINDS = ("email", "ip", "card", "phone", "term")
# Possessive quantifiers and the look-behind keep matching linear on very long runs of letters or digits;
# \G lets a match begin right where the last one ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
MARK = "\x01"
SPAN = "struct<start:int,rank:int,end:int,value:string>"
MIN_DISCLOSURE = 0.5  # a term is removed if knowing it raises the probability of an entity by this much
COPY_KEYS = 4  # near copies agree in at least one of these keys, other texts seldom in any


def marked_spans(text: Column, pattern: Column, rank: int) -> Column:
    """All leftmost, non-overlapping matches as (start, rank, end, value), in code points.

    Matches are wrapped in a mark and the text is split at it: every second piece is a match.
    """
    pieces = F.split(F.regexp_replace(F.translate(text, MARK, "\x02"), pattern, F.lit(f"{MARK}$0{MARK}")), MARK, -1)

    def step(done, piece):
        end = done["at"] + F.char_length(piece)
        span = F.struct(done["at"].alias("start"), F.lit(rank).alias("rank"), end.alias("end"), piece.alias("value"))
        return F.struct(end.alias("at"), (~done["inside"]).alias("inside"),
                        F.when(done["inside"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.aggregate(pieces, start, step, lambda done: done["spans"])


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def pattern_spans(text: Column) -> Column:
    """Spans of all four kinds, by start and kind; null texts have none."""
    text = F.coalesce(text, F.lit(""))

    def found(rank: int, kind: str) -> Column:
        return F.filter(marked_spans(text, F.lit(PATTERNS[kind]), rank), lambda s: valid(kind, s["value"]))

    return F.array_sort(F.concat(*[found(rank, kind) for rank, kind in enumerate(KINDS[:4])]))


def terms(text: Column) -> Column:
    """The distinct words, in lower case."""
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))


def disclosing_terms(texts: DataFrame, min_disclosure: float = MIN_DISCLOSURE) -> DataFrame:
    """Terms (term) that reveal an entity, from rows (text, spans).

    The share of the documents with the term that also hold the entity is smoothed by one document in which the
    entity is as likely as anywhere. Near copies weigh as one document: their words are all alike, so
    they would seem to reveal whatever value they hold. With the default limit one document is thus no evidence, two are.
    """
    keys = [f"copy{k}" for k in range(COPY_KEYS)]
    different = F.least(*[F.count_distinct(k) for k in keys])
    total = texts.count()

    def smallest_hash(k: int) -> Column:
        return F.array_min(F.transform(word_pairs(F.col("text")), lambda pair: F.xxhash64(pair, F.lit(k))))

    # the words of a value itself say nothing about its surroundings
    outside = F.regexp_replace(sanitised(F.col("text"), F.col("spans")), f"<(?:{'|'.join(KINDS)})>", " ")
    holders = stored(texts.where(F.size("spans") > 0).select(
        F.monotonically_increasing_id().alias("id"), terms(outside).alias("terms"),
        F.array_distinct(F.transform("spans", lambda s: F.xxhash64(s["value"]))).alias("entities"),
        *[smallest_hash(k).alias(name) for k, name in enumerate(keys)]), "entity-documents")
    usual = F.col("holders") / F.lit(max(total, 1))
    # entities that no term could reveal, however rare it is, are left out
    entities = (holders.select(F.explode("entities").alias("entity"), *keys).groupBy("entity")
                .agg(F.count("*").alias("holders"), different.alias("different"))
                .where(F.col("different") * (1 - min_disclosure - usual) >= min_disclosure).select("entity", "holders"))
    held = stored(holders.select("id", F.explode("entities").alias("entity")).join(entities, "entity"), "shared-entities")
    # so are terms in too many documents for any entity they share one with
    near = stored(holders.select("id", "terms").join(held.groupBy("id").agg(F.max("holders").alias("most")), "id")
                  .select("most", F.explode("terms").alias("term")).where("term <> ''")
                  .groupBy("term").agg(F.max("most").alias("most")), "context-terms")
    rare = stored(texts.select(F.explode(terms(F.col("text"))).alias("term")).join(near, "term")
                  .groupBy("term", "most").agg(F.count("*").alias("documents"))
                  .where(F.col("documents") * min_disclosure <= F.col("most")).select("term", "documents"), "rare-terms")
    together = (holders.select("id", *keys, F.explode("terms").alias("term")).join(rare, "term").join(held, "id")
                .groupBy("entity", "term", "holders", "documents").agg(F.count("*").alias("both"), different.alias("different")))
    seen = F.col("different") * F.col("documents") / F.col("both")  # documents with the term, copies weighing as one
    return together.where((F.col("different") + usual) / (seen + 1) - usual >= min_disclosure).select("term").distinct()


def with_spans(docs: DataFrame, text: str = "text", spans: str = "spans",
               min_disclosure: float = MIN_DISCLOSURE) -> DataFrame:
    """``docs`` with a column ``spans``: array of (start, rank, end, value), sorted by start and kind.

    ``rank`` is the place of the kind in ``KINDS``. Offsets count code points, the end is exclusive.
    Null and empty texts have an empty array; an existing column of that name is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    source = docs.select(body.alias("text"), pattern_spans(body).alias("spans"))
    revealing = stored(disclosing_terms(source, min_disclosure), "disclosing-terms")
    # equal texts have equal terms, so the text's hash is the key
    key = F.struct(F.xxhash64(body).alias("h"), F.length(body).alias("n"))
    per_text = stored(docs.select(key.alias("_text_key"), F.explode(terms(body)).alias("term"))
                      .join(revealing, "term", "left_semi").groupBy("_text_key")
                      .agg(F.array_sort(F.collect_set("term")).alias("_terms")), "terms-of-texts")
    joined = docs.withColumn("_text_key", key).join(per_text, "_text_key", "left")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("_terms", "|"), F.lit(r")(?!\p{L})"))
    extra = F.when(F.col("_terms").isNotNull(), marked_spans(body, pattern, 4)).otherwise(F.array().cast(f"array<{SPAN}>"))
    return joined.withColumn(spans, F.array_sort(F.concat(pattern_spans(body), extra))).drop("_text_key", "_terms")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span generalised to its kind, such as ``<email>``; overlapping spans become one."""
    def merge(done, s):
        last = F.element_at(done, -1)
        joins = (F.size(done) > 0) & (s["start"] < F.when(F.size(done) > 0, last["end"]).otherwise(0))
        wider = F.struct(last["start"].alias("start"), last["rank"].alias("rank"),
                         F.greatest(last["end"], s["end"]).alias("end"), last["value"].alias("value"))
        return F.when(joins, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(wider))
                      ).otherwise(F.concat(done, F.array(s)))

    apart = F.aggregate(spans, F.array().cast(f"array<{SPAN}>"), merge)
    # each span brings the text between its predecessor and itself
    starts = F.concat(F.array(F.lit(0)), F.transform(apart, lambda s: s["end"]))
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    parts = F.zip_with(starts, apart, lambda at, s: F.when(
        s.isNull(), F.substring(text, at + 1, F.char_length(text))).otherwise(
        F.concat(F.substring(text, at + 1, s["start"] - at), F.element_at(names, s["rank"] + 1))))
    return F.when(F.size(spans) > 0, F.array_join(parts, "")).otherwise(text)


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = with_spans(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(rank: int, kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["rank"] < 4)
    counts = [count(rank, kind) for rank, kind in enumerate(KINDS[:4])]
    return docs.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                       listed(F.col("spans")).alias("spans"))
