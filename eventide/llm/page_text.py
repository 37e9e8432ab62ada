"""Main text of web pages by a site style tree.

The pages of a host are merged into one tree: a node is the path of tags and classes of a block. Its importance
is the entropy of its contents over the host's different pages. Menus and notices say the same on every
page and score near 0; articles differ and score near 1. Unimportant branches are removed from each
page. Elements whose tag or class names their role (navigation, adverts, forms) go at once, as a host
with few pages gives no evidence. A class can also name the layout of what it wraps ("sidebar-left"), so an
element that holds the article stays; so does a form around the page, and the header of an article with its title.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.storage import stored

ASIDE_TAGS = frozenset("head title script style noscript template nav header footer aside button select textarea iframe "
                       "svg dialog".split())
ASIDE_NAMES = regex.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo|banner|cookies?|consent|notice|popup|sidebar|menu|"
                            r"nav\w*|breadcrumbs?|header|footer|comments?|share|social|related|newsletter)(?:$|[\s_-])", regex.I)
# "has-sidebar" or "page-with-header" tell of the layout
LAYOUT_NAMES = regex.compile(r"(?<!\S)(?:\S*[_-])?(?:has|no|with|without)[_-]\S*", regex.I)
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strong "
                   "strike sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that end open elements, up to the element that holds them all: their own end tags may be left out.
CELLS, ROWS, TERMS = (frozenset(t.split()) for t in ("td th", "tr td th", "dt dd"))
ENDED_BY = {"li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])), "td": (CELLS, frozenset(["tr", "table"])), "th": (CELLS, frozenset(["tr", "table"])),
            "tr": (ROWS, frozenset(["table"])), "dt": (TERMS, frozenset(["dl"])), "dd": (TERMS, frozenset(["dl"]))}
NUMBER = regex.compile(r"\d+")
MIN_PAGES = 5  # different pages that a node needs before its entropy counts
MIN_IMPORTANCE = 0.2


class Blocks(HTMLParser):
    """Collects (path, text) for each block outside of elements that are an aside by tag or name."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, tuple[int, ...]]] = []  # tag, path, aside by tag, elements around it named as asides
        self.blocks: list[tuple[str, list[tuple[str, tuple[int, ...]]]]] = []
        self.parts: list[tuple[str, tuple[int, ...]]] = []
        self.named = 0
        self.wrappers: set[int] = set()  # of these, the ones that hold the article
        self.article_seen = False

    def flush(self) -> None:
        if self.parts:
            self.blocks.append((next((o[1] for o in reversed(self.open) if o[0] not in INLINE), ""), self.parts))
        self.parts = []

    def found(self) -> Iterator[tuple[str, str]]:
        for path, parts in self.blocks:
            text = " ".join("".join(t for t, names in parts if self.wrappers.issuperset(names)).split())
            if text:
                yield path, text

    def close_last(self, tag: str) -> None:
        tags = [o[0] for o in self.open]
        if tag in tags:
            del self.open[len(tags) - 1 - tags[::-1].index(tag):]

    def close_implied(self, tag: str) -> None:
        ended, holders = ENDED_BY[tag]
        cut = len(self.open)
        for i in reversed(range(len(self.open))):
            if self.open[i][0] in holders:
                break
            if self.open[i][0] in ended:
                cut = i
        del self.open[cut:]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.flush()
        if tag == "body" or (tag not in IN_HEAD and self.open and self.open[-1][0] == "head"):
            self.close_last("head")  # its end tag may be left out
        if tag not in INLINE:
            self.close_last("p")  # a new block ends an open paragraph
        elif tag == "br":
            self.parts.append((" ", ()))
        if tag in ENDED_BY:
            self.close_implied(tag)
        if tag in EMPTY:
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        _, path, aside, around = self.open[-1] if self.open else ("", "", False, ())
        if not aside and (tag in ("main", "h1") or (tag == "article" and not self.article_seen)):
            self.wrappers.update(around)  # later articles can be comments or teasers
        self.article_seen |= tag == "article" and not aside
        title_block = tag == "header" and any(o[0] == "article" for o in self.open)
        if tag == "form" or title_block or (tag not in ("html", "body", "article", "main") and ASIDE_NAMES.search(names)
                                            and ASIDE_NAMES.search(LAYOUT_NAMES.sub("", names))):
            self.named += 1
            around = (*around, self.named)
        own = f"{path}/{tag}.{NUMBER.sub('0', names)}" if tag not in INLINE else path  # page numbers in names are no layout
        self.open.append((tag, own, aside or (tag in ASIDE_TAGS and not title_block), around))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        self.close_last(tag)

    def handle_data(self, data):
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.close_last("head")
        if not (self.open and self.open[-1][2]):
            self.parts.append((data, self.open[-1][3] if self.open else ()))


def blocks_of(html: str) -> list[dict]:
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return [{"path": p, "text": t} for p, t in parser.found()]


def main_text(pages: DataFrame, html: str = "html", url: str = "url", text: str = "text") -> DataFrame:
    """``pages`` with a column ``text``: the blocks of the main text, one to a line.

    Null and empty pages give an empty text; pages without a host are judged together.
    """
    kind = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string())]))

    @F.arrow_udf("array<struct<path:string,text:string>>")
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([blocks_of(h.as_py() or "") for h in batch], kind)

    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z]+://([^/?#]+)", 1)), F.lit(""))
    parsed = stored(pages.withColumn("_host", host).withColumn("_blocks", parse(F.col(html))).drop(html), "page-blocks")
    # copies of a page count once, also if their scripts, named adverts or attributes differ
    page = F.xxhash64(F.transform("_blocks", lambda b: b["text"])).alias("_page")
    contents = (parsed.select("_host", page, F.explode("_blocks").alias("b"))
                .select("_host", F.col("b.path").alias("path"), F.xxhash64("b.text").alias("content"), "_page").distinct()
                .groupBy("_host", "path", "content").agg(F.count("*").alias("n")))
    nodes = contents.groupBy("_host", "path").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.log("n")).alias("same"))
    importance = 1 - F.col("same") / (F.col("all") * F.log("all"))
    dull = stored(nodes.where((F.col("all") >= MIN_PAGES) & (importance < MIN_IMPORTANCE))
                  .groupBy("_host").agg(F.collect_set("path").alias("_dull")), "page-dull-nodes")
    kept = F.filter("_blocks", lambda b: ~F.coalesce(F.array_contains("_dull", b["path"]), F.lit(False)))
    return (parsed.join(dull, "_host", "left")
            .withColumn(text, F.array_join(F.transform(kept, lambda b: b["text"]), "\n"))
            .drop("_host", "_page", "_blocks", "_dull"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
