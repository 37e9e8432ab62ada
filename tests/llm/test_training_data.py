"""Small, invented rows with odd cases: nulls, empty texts, copies, ties. All personal data is made up."""

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm import license_scan, mixing, page_text, permutation_index, personal_data, simhash_groups, toxicity

DOCS = "doc_id long, text string, source string"
LONG = " ".join(f"word{i}" for i in range(300))


def test_bit_planes_give_the_links_of_all_pairs():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**63, 200, dtype=np.uint64)
    for i in range(0, 200, 2):
        prints[i + 1] = prints[i] ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, i % 8, replace=False)))
    a, b = simhash_groups.bucket_links(np.zeros(200, np.int64), prints, 4)
    want = {(i, j) for i in range(200) for j in range(i) if bin(int(prints[i] ^ prints[j])).count("1") <= 4}
    assert set(zip(a.tolist(), b.tolist())) == want


def test_one_document_of_each_group_stays(spark):
    rows = [(1, LONG, "a"), (2, LONG, "a"), (3, "other words here now", "b"), (3, "other words here now", "b"),
            (4, None, None), (5, "", None), (None, "no id at all", "a")]
    kept = simhash_groups.one_per_group(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 1, 3, 4]


def test_no_text_goes_because_its_id_is_used_twice(spark):
    other = " ".join(f"other{i}" for i in range(300))
    rows = [(1, LONG, "x"), (1, other, "x"), (2, LONG, "x"), (3, other, "x")]
    kept = simhash_groups.one_per_group(spark.createDataFrame(rows, "doc_id long, text string, _id string"))
    assert kept.columns == ["doc_id", "text", "_id"] and sorted(r.text for r in kept.collect()) == sorted([LONG, other])


def test_pipeline_on_odd_rows(spark, scratch):
    rng = np.random.default_rng(7)
    texts = [" ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(60)) for _ in range(40)]  # made-up words
    rows = [(i, t, "en", f"s{i % 3}", len(t), "extra") for i, t in enumerate(texts)]
    rows += [(3, texts[20], "en", "s0", 0, None), (None, texts[5], None, None, None, None), (None, "no id", None, None, None, "x"),
             (50, None, "en", "s1", 0, "x"), (51, "", "en", None, 0, "x"), rows[0]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _id string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 7 == 0)) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, scratch).cache()
        assert set(before.columns) <= set(docs.columns)
        if name == "near_duplicates":
            assert {r.text for r in docs.collect()} >= {r.text for r in before.collect() if r.text}
            assert docs.count() == before.where("text <> ''").select("text").distinct().count() + 1
    assert docs.count() > 0 and all(r.ids for r in docs.collect())


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert simhash_groups.one_per_group(empty).count() == 0
    assert mixing.mix(empty).count() == 0
    assert personal_data.with_spans(empty).count() == 0


def test_personal_data_is_replaced(spark):
    rows = [(1, "é mail a.b@c.example.org, ip 10.0.0.1 or 10.0.0.999", "a"), (2, None, "a"), (3, "clean", "a")]
    docs = personal_data.with_spans(spark.createDataFrame(rows, DOCS))
    got = {r.doc_id: r.t for r in docs.select("doc_id", personal_data.sanitised(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert got == {1: "é mail <email>, ip <ip> or 10.0.0.999", 2: None, 3: "clean"}


def test_terms_that_reveal_a_value(spark):
    def prose(i, n=30):  # made-up words, others in each text
        return " ".join("q" + "".join(chr(97 + int(d)) for d in str(i * 1000 + k)) for k in range(n))

    # made-up people and addresses; the second address is only in near copies, the third in one text
    texts = [f"{prose(i)} Zwicky wrote. {prose(i + 50)} the list: fz@mail.example.org" for i in (1, 2)]
    texts += [f"{prose(3, 200)} Quimby the clerk, cq@mail.example.org {end}" for end in ("one", "two", "six")]
    texts += [f"{prose(4)} Oswald the smith, os@mail.example.org"] + [f"{prose(i)} the end" for i in range(5, 25)]
    rows = [(i, t, "a") for i, t in enumerate(texts)]
    docs = personal_data.with_spans(spark.createDataFrame(rows, DOCS)).select("doc_id", F.explode("spans").alias("s"))
    found = {(r.doc_id, r.s.value) for r in docs.where("s.rank = 4").collect()}
    assert {(0, "Zwicky"), (1, "Zwicky")} <= found
    assert {v for _, v in found} <= {"Zwicky", "wrote", "list"}


def test_targets_are_capped_and_reshared():
    assert mixing.share_out({"a": 10, "b": 90, "c": 100}, {"a": 5, "b": 2, "c": 1}) == {
        "a": 30.0, "b": 170 * 2 / 3, "c": 170 / 3}


def test_folded_insults_and_exceptions():
    matcher = toxicity.Matcher({"idiot": 4.0, "trash": 4.0})
    assert matcher.score("You 1d10t") > 0.3 and matcher.score("іdiоt$$$") > 0.3
    assert matcher.score("put it in the trash can") == 0 and matcher.score("idiotic") == 0 and matcher.score("") == 0


def test_one_insult_does_not_condemn_a_book():
    matcher = toxicity.Matcher({"stupid": 4.0, "moron": 4.0, "loser": 4.0})
    calm = "a calm sentence of a long book. " * 5_000
    assert matcher.score(calm + "stupid") < 0.1 < 0.3 < matcher.score("so stupid")
    assert min(matcher.score(t) for t in ("МОRОN", "ΜΟRΟΝ", "1oser", "LOSER")) > 0.3


def test_creative_commons_labels_name_every_term(spark):
    rows = [(1, "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0", ""), (2, "licensed under CC BY-NC-SA", ""),
            (3, "Creative Commons Attribution 4.0. Elsewhere: Creative Commons Attribution Share-Alike", ""), (4, "licensed under CC BY", "")]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, DOCS)).orderBy("doc_id").select("license.labels").collect()
    assert [r.labels for r in got] == ["cc-by-nc-nd", "cc-by-nc-sa", "cc-by,cc-by-sa", "cc-by"]


def test_neighbours_equal_all_pairs_on_odd_rows_and_recall_is_high(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    vectors = centres[rng.integers(0, 30, 3_000)] + 0.5 * rng.normal(size=(3_000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist())] * 3 + [(7, vectors[7].tolist())] * 9 + [(9_999, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def found(parts, **options):
        near = permutation_index.nearest(table.repartition(parts), F.col("vec_id") % 50 == 0, **options).collect()
        return {(r.query_id, r["rank"]): r.vec_id for r in near}

    want = {}
    for q in range(0, 3_000, 50):
        likeness = unit @ unit[q]
        likeness[q] = -2
        want |= {(q, k + 1): int(i) for k, i in enumerate(np.argsort(-likeness)[:5])}
    approximate = found(3)
    assert approximate == found(11)
    hits = sum(len({approximate[q, k] for k in range(1, 6)} & {want[q, k] for k in range(1, 6)}) for q in range(0, 3_000, 50))
    assert hits >= 0.9 * len(want)
    assert found(2, share=1.0) == want
    monkeypatch.setattr(permutation_index, "SAMPLE", 5_000)
    assert found(2) == shortlisted(vectors, range(0, 3_000, 50))


def shortlisted(vectors, queries, k=5, pivots=128, prefix=32):
    """The nearest rows among the better half by footrule, which a table that fits the sample gets like any other."""
    def hashed(i):
        h = xxhash.xxh64_intdigest(i.to_bytes(8, "little"), 42)
        return h - (1 << 64) if h >> 63 else h

    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    order = np.argsort(-(vectors @ unit[sorted(range(len(vectors)), key=hashed)[:pivots]].T), axis=1, kind="stable")[:, :prefix]
    places = [{int(p): i for i, p in enumerate(row)} for row in order]
    found = {}
    for q in queries:
        near = {i: sum(prefix - abs(there[p] - at) for p, at in places[q].items() if p in there) for i, there in enumerate(places) if i != q}
        limit = sorted(near.values(), reverse=True)[-(-len(near) // 2) - 1]
        best = sorted((i for i in near if near[i] >= limit), key=lambda i: -(unit[i] @ unit[q]))[:k]
        found |= {(q, rank): i for rank, i in enumerate(best, 1)}
    return found


def test_license_places(spark):
    rows = [(1, "The MIT License, mit-license", "a"), (2, None, "a")]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, DOCS)).orderBy("doc_id").select("license.*").collect()
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].labels) == (2, 1, 3, "mit")
    assert (got[1].n_words, got[1].n_base, got[1].first_word) == (0, 0, None)


def test_repeated_notices_leave_the_page(spark):
    rows = [(i, "http://h.example/x", f"<body><div><p>Same on all</p></div><article><p>Own &amp; {i}<br>text</article>")
            for i in range(8)] + [(9, None, None)]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Own & {i} text" for i in range(8)} | {9: ""}


def test_copies_with_other_scripts_are_one_page(spark):
    article = "<h1>Title</h1>" + "".join(f"<p>Paragraph {k}</p>" for k in range(5))
    rows = [(i, "http://h.example/x", f"<body><script>id = {i}</script><div data-visit='{i}'>{article}</div>") for i in range(1000)]
    rows += [(i, "http://h.example/y", f"<body><div><h1>Title {i}</h1><p>Other {i}</p></div>") for i in range(1000, 1100)]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    whole = "\n".join(["Title", *[f"Paragraph {k}" for k in range(5)]])
    assert got == {i: whole for i in range(1000)} | {i: f"Title {i}\nOther {i}" for i in range(1000, 1100)}


def test_layout_names_and_open_heads_keep_the_article():
    def text(html):
        return [b["text"] for b in page_text.blocks_of(html)]

    article = "<div class='ad'>Buy</div><article><h1>Title</h1><p>Text</p></article>"
    for name in ("site has-sidebar", "no-sidebar", "page-with-header", "sidebar-left"):
        assert text(f"<body><div class='{name}'><p>Before</p>{article}</div></body>") == ["Before", "Title", "Text"]
    assert text("<body><div class='no-sidebar'><p>Text</p></div><div class='sidebar'><p>Links</p></div>") == ["Text"]
    assert text(f"<body>{article}<div class='comments'><article>Me too</article></div>") == ["Title", "Text"]
    for start in ("<body>", "", "<noscript><img src='x'></noscript><meta name='a'><body>"):
        assert text(f"<html><head><title>Name</title>{start}{article}") == ["Title", "Text"]


def test_ordinary_pages_keep_their_article():
    def text(html):
        return [b["text"] for b in page_text.blocks_of(html)]

    article = "<article><header><h1>Title</h1><p>By A. N. Author</p></header><p>Text</p></article>"
    assert text(f"<body><form action='/'><header><h1>Site</h1></header>{article}<button>Send</button></form>") == ["Title", "By A. N. Author", "Text"]
    assert text(f"<body><form>Search <input></form>{article}") == ["Title", "By A. N. Author", "Text"]
    assert text("<table><tr><td class='sidebar'>Links<td><p>Main text<tr><td>More</table>") == ["Main text", "More"]
    assert text("<ul><li class='ad'>Buy<li>One<ul><li>Inner</ul><li>Two</ul><dl><dt>Term<dd>Meaning</dl>") == ["One", "Inner", "Two", "Term", "Meaning"]
    items = page_text.blocks_of("<ul>" + "".join(f"<li>Item {i}" for i in range(10_000)))
    assert len(items) == 10_000 and max(len(b["path"]) for b in items) < 20
    assert len({b["path"] for i in (77, 78) for b in page_text.blocks_of(f"<div class='postid-{i}'>Text</div>")}) == 1


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [1.0, float("nan")]), (5, [0.0, 1.0])]
    found = permutation_index.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert [(r.rank, r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(1, 1, 1.0), (2, 5, 0.0)]
