"""Main text of web pages, with the parts that a site repeats on its pages removed.

One parse per page yields its text blocks and a hash of every element subtree around them.
Spark counts on how many differently titled pages of a host each subtree occurs; copies of
one article share a title, so they do not make it a template.  Blocks inside a subtree
that many pages repeat are dropped, whatever the site calls it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.columns import stored

#: Elements whose text is never part of an article.
DROPPED = frozenset(
    "nav header footer aside script style noscript template iframe object svg math canvas audio video "
    "button select option datalist textarea dialog menu head".split()
)
#: Names of page furniture, as whole words of a class, id or role.  "has-sidebar" and the like describe the page.
_PARTS = (
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|popup|modal|nav(?:bar|igation)?|menu|breadcrumbs?|sidebar|widget|"
    r"disqus|respond|newsletter|footer|masthead|pagination|pager|toolbar|contentinfo|complementary"
)
#: Words that also stand in headings, from which sites make ids: they count only in names without a word of content.
_TOPICS = r"notice|related|share|social|comments?|replies|subscribe|search"
_PLAIN = (
    r"site|page|post|posts|entry|articles?|stor(?:y|ies)|links?|items?|news|content|area|box|bar|block|body|buttons?|"
    r"container|wrap|wrapper|inner|outer|list|section|form|field|input|icons?|media|title|header|top|bottom|main|"
    r"left|right|thread|count|meta|author|reply|user|products?|"
    r"facebook|twitter|linkedin|email|copyright|privacy|wp|js|[0-9]+"
)
FURNITURE = re.compile(
    rf"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?<!\bwithout[_-])(?:{_PARTS})(?:$|[\s_-])|"
    rf"(?:^|\s)(?:(?:{_PLAIN})[_-]+)*(?:{_TOPICS})(?:[_-]+(?:{_PLAIN}|{_TOPICS}))*(?:$|\s)",
    re.IGNORECASE,
)
#: Furniture that may hold articles of its own, beside the one of the page.
OTHER_ARTICLES = re.compile(r"(?:^|[\s_-])(?:related|comments?|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)
CONTAINERS = frozenset("html body div section article main ul ol dl table tbody thead tfoot tr figure details fieldset center form".split())
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption address hr summary legend".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that no name makes furniture.
NEVER_NAMED = ARTICLE | frozenset("html body h1 h2 h3 h4 h5 h6".split())
#: Elements whose end tag may be left out, and the elements whose start ends them.
_CELLS, _TERMS, _ROWS = ("td", "th"), ("dt", "dd"), ("thead", "tbody", "tfoot")
ENDED_BY = {"li": ("li",), "tr": ("tr",)} | {t: group for group in (_CELLS, _TERMS, _ROWS) for t in group}
LISTS = frozenset("ul ol menu dl table article main section".split())
#: Elements that may stand inside a paragraph.
INLINE = frozenset("script style noscript template iframe object svg math canvas audio video button select option datalist textarea".split())
NO_PARAGRAPH = CONTAINERS | DROPPED


TITLE_END = re.compile("</title", re.IGNORECASE)
OPEN_TITLE = re.compile(r"(<title\b[^>]*>[^<]*)", re.IGNORECASE)


class _Name:
    """A form, or an element named like furniture: it is that unless it turns out to hold the page's article."""

    __slots__ = ("other_articles", "furniture", "chars")

    def __init__(self, other_articles: bool):
        self.other_articles, self.furniture, self.chars = other_articles, True, 0


class _Element:
    __slots__ = ("tag", "dropped", "article", "digest", "ids", "names")

    def __init__(self, tag: str, dropped: bool, article: bool, ids: tuple[int, ...], names: tuple[_Name, ...]):
        self.tag, self.dropped, self.article, self.ids, self.names = tag, dropped, article, ids, names
        self.digest = xxhash.xxh64(tag)


class PageReader(HTMLParser):
    """Reads one page into ``blocks``: (text, numbers and names of the elements around it, in an article or not)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", False, False, (), ())]
        self.blocks: list[tuple[str, tuple[int, ...], tuple[_Name, ...], bool]] = []
        self.seen_article = False
        self.hashes: list[int] = []
        self.pending: list[str] = []
        self.title: list[str] = []
        self.in_title = False

    def end_block(self) -> None:
        if self.pending:
            text = " ".join("".join(self.pending).split())
            self.pending.clear()
            top = self.open[-1]
            if text:
                top.digest.update(text)
                if not top.dropped:
                    self.blocks.append((text, top.ids, top.names, top.article))

    def end_open(self, tags: tuple[str, ...], within: frozenset[str]) -> None:
        """Close the nearest open element of ``tags``, unless one of ``within`` is nearer."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                self.end_block()
                while len(self.open) > i:
                    self.close_element()
                return
            if self.open[i].tag in within:
                return

    def hold_article(self) -> None:
        """An article starts: what is around it is no furniture, save for comments and the like after the first."""
        for name in self.open[-1].names:
            if not (self.seen_article and name.other_articles):
                name.furniture = False

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.pending.append(" ")
        elif tag == "title":
            self.in_title = True
        elif tag in BLOCKS or tag in CONTAINERS or tag in DROPPED:
            self.end_block()
            if tag in ENDED_BY:
                self.end_open(ENDED_BY[tag], LISTS)
            if tag not in INLINE:
                self.end_open(("p",), NO_PARAGRAPH)
        names = [v for k, v in attrs if k in ("class", "id", "role") and v and FURNITURE.search(v)]
        named = tag == "form" or bool(names) and tag not in NEVER_NAMED
        if tag in VOID or not (tag in CONTAINERS or tag in DROPPED or named):
            return
        self.end_block()
        parent = self.open[-1]
        if tag in ARTICLE:
            self.hold_article()
            self.seen_article |= tag == "article"
        # An article may have a header of its own.
        dropped = parent.dropped or tag in DROPPED and not (tag == "header" and parent.article)
        inner = tag not in ("html", "body") and tag not in ARTICLE
        if inner:
            self.hashes.append(0)
        ids = parent.ids + (len(self.hashes) - 1,) if inner else parent.ids
        around = parent.names + (_Name(any(map(OTHER_ARTICLES.search, names))),) if named else parent.names
        self.open.append(_Element(tag, dropped, parent.article or tag in ARTICLE, ids, around))

    def handle_endtag(self, tag):
        if tag == "title":
            self.in_title = False
        elif tag in BLOCKS:
            self.end_block()
        if any(e.tag == tag for e in self.open[1:]):
            self.end_block()
            while self.close_element() != tag:
                pass

    def close_element(self) -> str:
        done = self.open.pop()
        value = done.digest.intdigest()
        if done.ids != self.open[-1].ids:
            self.hashes[done.ids[-1]] = value - (1 << 63)
        self.open[-1].digest.update(value.to_bytes(8, "big"))
        return done.tag

    def handle_data(self, data):
        if self.in_title:
            self.title.append(data)
        else:
            self.pending.append(data)


def read_page(html: str | None) -> tuple[str, list[tuple[str, list[int]]]]:
    """A page's title, and its text blocks with the hashes of the subtrees around each.

    Where the page marks an article, only that counts.  Elsewhere, what holds most of the page's text is
    no furniture, whatever its name: sites wrap whole pages in forms and in elements named for a feature.
    """
    reader = PageReader()
    html = html or ""
    if not TITLE_END.search(html):
        html = OPEN_TITLE.sub(r"\1</title>", html, count=1)
    reader.feed(html)
    reader.close()
    reader.end_block()
    while len(reader.open) > 1:
        reader.close_element()
    if not any(b[3] for b in reader.blocks):
        for text, _, names, _ in reader.blocks:
            for name in names:
                name.chars += len(text)
        half = sum(len(b[0]) for b in reader.blocks) / 2
        for name in {name for b in reader.blocks for name in b[2]}:
            name.furniture &= name.other_articles or name.chars <= half
    blocks = [b for b in reader.blocks if not any(name.furniture for name in b[2])]
    if any(b[3] for b in blocks):
        blocks = [b for b in blocks if b[3]]
    return " ".join("".join(reader.title).split()), [(text, [reader.hashes[i] for i in ids]) for text, ids, _, _ in blocks]


BLOCK_TYPE = pa.list_(pa.struct([("text", pa.string()), ("subtrees", pa.list_(pa.int64()))]))


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # A few pages at a time, so that parsed pages need little memory beside the batch.
        for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
            pages = [read_page(h) for h in part.column(2).to_pylist()]
            blocks = [[{"text": t, "subtrees": s} for t, s in found] for _, found in pages]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([t for t, _ in pages], pa.string()), pa.array(blocks, BLOCK_TYPE)],
                ["id", "url", "title", "blocks"],
            )


def extract_text(
    pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html", least_pages: int = 10
) -> DataFrame:
    """The main text of every page: its id, ``url`` and ``text``, blocks joined by newlines.

    ``least_pages`` is the number of differently titled pages of one host from which a subtree
    counts as part of the site's template.  NULL and empty pages have an empty text.  Pages
    without a host form a site of their own.
    """
    kinds = dict(pages.dtypes)
    read = stored(
        pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html")).mapInArrow(
            _read_pages,
            f"id {kinds[id]}, url {kinds[url]}, title string, blocks array<struct<text: string, subtrees: array<bigint>>>",
        ),
        "page-blocks",
    )
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    nested = F.exists("blocks", lambda b: F.size(b["subtrees"]) > 0)
    text = lambda blocks: F.array_join(F.transform(blocks, lambda b: b["text"]), "\n").alias("text")

    found = read.where(nested).select(
        "id", host.alias("host"), "title", F.explode(F.array_distinct(F.flatten("blocks.subtrees"))).alias("subtree")
    )
    repeated = found.select("host", "subtree", "title").distinct().groupBy("host", "subtree").count()
    template = repeated.where(F.col("count") >= least_pages).select("host", "subtree")
    removed = found.join(template, ["host", "subtree"]).groupBy("id").agg(F.collect_set("subtree").alias("removed"))
    removed = removed.withColumnRenamed("id", "page")

    cleaned = read.where(nested).join(removed, F.col("id").eqNullSafe(F.col("page")), "left").select(
        "id",
        "url",
        text(F.filter("blocks", lambda b: ~F.coalesce(F.arrays_overlap(b["subtrees"], "removed"), F.lit(False)))),
    )
    plain = read.where(~nested).select("id", "url", text(F.col("blocks")))
    return plain.union(cleaned).select(F.col("id").alias(id), "url", "text")
