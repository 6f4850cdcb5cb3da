"""Main text of web pages, with what the pages of a host share left out.

Navigation, forms, adverts and the like are never part of it.  If articles hold
most of the rest, a page's text is that of its articles.  Otherwise it is what
stands outside of them, but for lists of links and template text: what most pages
of the host repeat word for word in the same place.

Texts are compared between pages by their place, the path of elements around
them.  Counting them is a sum in any order, so no task needs all pages of a
host, and a fixed notice is told from the main text beside it even where both
have the same place.  Copies of a page count as one.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.storage import stored, written

TEMPLATE_PAGES = 3

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|template|noscript|svg|textarea|select)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^<>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HREF = re.compile(r"(?<![\w-])href\s*=", re.IGNORECASE)
NUMBERS = re.compile(r"[-_]*\d+")

#: Elements that run inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr q "
    "ruby rp rt s samp small span strike strong sub sup time tt u var wbr input".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that the beginning of another one of the same kind ends.
SELF_CLOSING = {
    "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
}
ARTICLE_TAGS = ("main", "article")
#: Elements that hold no main text, and those that hold none outside an article.
CHROME_TAGS = frozenset("head title nav footer aside form button menu dialog iframe object".split())
OUTER_CHROME_TAGS = frozenset(["header", "figure"])
#: Whole class, id and role names of elements that hold no main text.
COMMENT_NAMES = frozenset(
    "comment comments comment-list comments-area comment-section commentlist disqus disqus_thread replies reply respond".split()
)
CHROME_NAMES = COMMENT_NAMES | frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs cookie cookies cookie-banner "
    "cookie-bar cookie-consent cookie-notice consent footer site-footer page-footer masthead menu main-menu modal nav "
    "navbar navigation main-nav newsletter notice notices pagination popup promo promotion related related-posts search "
    "search-form share sharing share-buttons sidebar side-bar signup social social-links sponsor sponsored subscribe "
    "toolbar widget widget-area complementary contentinfo".split()
)


#: Longest path that is kept as it is.
PLACE_LETTERS = 500


class Element(NamedTuple):
    tag: str
    parent: int
    place: str
    names: frozenset[str]


class Block(NamedTuple):
    place: str
    text: str
    article: bool  # in an article
    chrome: bool  # in navigation, a form, an advert or the like
    links: bool  # in a list of links

    def code(self) -> int:
        """A hash of the text and its place."""
        return xxhash.xxh3_64_intdigest(f"{self.place}\n{self.text}") - 2**63


def _parsed(page: str) -> tuple[list[Element], list[tuple[int, str, str, int]]]:
    """The elements of a page, and its texts with their element, place and letters inside links."""
    elements = [Element("", 0, "", frozenset())]
    found: list[tuple[int, str, str, int]] = []
    opened: list[int] = []
    open_tags: Counter[str] = Counter()
    text: list[str] = []
    linked, in_link = 0, False

    def end_block() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            around = opened[-1] if opened else 0
            found.append((around, elements[around].place, joined, linked))
        text.clear()
        linked = 0

    def close(depth: int) -> None:
        open_tags.subtract([elements[i].tag for i in opened[depth:]])
        del opened[depth:]

    at = 0
    for token in TOKEN.finditer(page):
        piece = page[at : token.start()]
        at = token.end()
        if piece:
            text.append(piece)
            linked += len(piece) if in_link else 0
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not token[2] and HREF.search(token[4]) is not None
        if tag == "br":
            text.append(" ")
        if tag in INLINE or tag == "br":
            continue
        end_block()
        if tag in VOID:
            continue
        if token[2]:
            if open_tags[tag]:
                close(next(d for d in reversed(range(len(opened))) if elements[opened[d]].tag == tag))
            continue
        if opened and elements[opened[-1]].tag == "p":
            close(-1)
        if opened and elements[opened[-1]].tag in SELF_CLOSING.get(tag, ()):
            close(-1)
        if opened and elements[opened[-1]].tag == "head" and tag != "title":
            close(-1)
        names = frozenset(NUMBERS.sub("", " ".join(map("".join, NAMES.findall(token[4]))).lower()).split())
        parent = opened[-1] if opened else 0
        place = "/".join([elements[parent].place, ".".join([tag, *sorted(names)])]).lstrip("/")
        if len(place) > PLACE_LETTERS:
            place = f"#{xxhash.xxh3_64_hexdigest(place)}"
        elements.append(Element(tag, parent, place, names))
        opened.append(len(elements) - 1)
        open_tags[tag] += 1
    if at < len(page):
        text.append(page[at:])
    end_block()
    return elements, found


def _around_article(elements: list[Element], letters: list[int]) -> set[int]:
    """The elements around the longest article and the longest main element.

    One among comments is taken only if there is no other.
    """
    comment = [False] * len(elements)
    for i, element in enumerate(elements):
        comment[i] = comment[element.parent] or not COMMENT_NAMES.isdisjoint(element.names)
    around: set[int] = set()
    for tag in ARTICLE_TAGS:
        at = max((i for i, e in enumerate(elements) if e.tag == tag), key=lambda i: (not comment[i], letters[i]), default=0)
        while at:
            at = elements[at].parent
            around.add(at)
    return around


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order.

    A place is the path of block elements around the text with their class, id
    and role names, without numbers; the beginning of a very long one is hashed.  White space in a block is one space.
    Names on the page's body, on an article or on what holds the article say
    nothing about the text inside.
    """
    elements, found = _parsed(page or "")
    letters = [0] * len(elements)
    in_list, in_links = [0] * len(elements), [0] * len(elements)
    lists = [e.parent if e.tag in ("li", "dt", "dd") else i for i, e in enumerate(elements)]
    for at, _, text, linked in found:
        letters[at] += len(text)
        in_list[lists[at]] += len(text)
        in_links[lists[at]] += linked
    for i in range(len(elements) - 1, 0, -1):
        letters[elements[i].parent] += letters[i]

    around = _around_article(elements, letters)
    article, chrome = [False] * len(elements), [False] * len(elements)
    for i, (tag, parent, _, names) in enumerate(elements):
        article[i] = article[parent] or tag in ARTICLE_TAGS
        chrome[i] = (
            chrome[parent]
            or (tag in CHROME_TAGS and not (tag == "form" and i in around))
            or (tag in OUTER_CHROME_TAGS and not article[parent] and i not in around)
            or (tag not in ("html", "body", *ARTICLE_TAGS) and i not in around and not CHROME_NAMES.isdisjoint(names))
        )
    return [
        Block(place, text, article[at], chrome[at], 2 * in_links[lists[at]] > in_list[lists[at]])
        for at, place, text, _ in found
    ]


PLACES = pa.list_(
    pa.struct(
        [("place", pa.string()), ("times", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("texts", pa.list_(pa.int64()))]
    )
)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page a hash of its text without chrome, and its places with hashes of their texts."""
    for batch in batches:
        prints, places = [], []
        for page in batch.column(1):
            found = blocks(page.as_py())
            own = "\n".join([b.text for b in found if not b.chrome])
            prints.append(xxhash.xxh3_64_intdigest(own) - 2**63)
            codes: dict[str, list[int]] = {}
            outer: dict[str, set[int]] = {}
            for block in found:
                code = block.code()
                codes.setdefault(block.place, []).append(code)
                if not (block.article or block.chrome):
                    outer.setdefault(block.place, set()).add(code)
            places.append(
                [
                    {"place": p, "times": len(c), "low": min(c), "high": max(c), "texts": list(outer.get(p, ()))}
                    for p, c in codes.items()
                ]
            )
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(prints, pa.int64()), pa.array(places, PLACES)], ["host", "print", "places"]
        )


def _host(url_col: str) -> Column:
    """The host of a url in lower case, empty if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url_col, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per host and place that holds text on its pages, copies of a page counted once.

    Columns: ``host``, ``place`` (path of the element), ``optional`` and
    ``repeated``, ``slot`` (its text differs between pages or places) and
    ``template``, the hashes of texts outside articles that more than half of
    the pages with that place repeat there, three at least; null if there are none.
    """
    rows = pages.select(_host(url_col).alias("host"), F.col(html_col).alias("html"))
    kind = "array<struct<place: string, times: long, low: long, high: long, texts: array<long>>>"
    distinct = stored(
        rows.mapInArrow(_places, f"host string, print long, places {kind}").dropDuplicates(["host", "print"])
    )
    places = distinct.select("host", F.explode("places").alias("at")).select("host", "at.*")
    elements = places.groupBy("host", "place").agg(
        F.count("*").alias("pages"), F.max("times").alias("times"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    template = (
        places.select("host", "place", F.explode("texts").alias("text"))
        .groupBy("host", "place", "text")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= TEMPLATE_PAGES)
        .join(elements.select("host", "place", "pages"), ["host", "place"])
        .where("2 * n > pages")
        .groupBy("host", "place")
        .agg(F.collect_list("text").alias("template"))
    )
    counts = distinct.groupBy("host").agg(F.count("*").alias("all_pages"))
    return elements.join(counts, "host").join(template, ["host", "place"], "left").select(
        "host",
        "place",
        (F.col("pages") < F.col("all_pages")).alias("optional"),
        (F.col("times") > 1).alias("repeated"),
        ((F.col("low") != F.col("high")) | (F.col("pages") < TEMPLATE_PAGES)).alias("slot"),
        "template",
    )


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, template in zip(batch.column("html"), batch.column("template"), strict=True):
            found = [b for b in blocks(page.as_py()) if not b.chrome]
            known = set(template.as_py() or [])
            inside = [b.text for b in found if b.article]
            outside = [b.text for b in found if not (b.article or b.links or b.code() in known)]
            texts.append("\n\n".join(max(inside, outside, key=lambda part: sum(map(len, part)))))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page"), batch.column("url"), pa.array(texts, pa.string())], ["page", "url", "text"]
        )


def main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    r"""The main text of every page.

    Returns the id and url columns and ``text``: the blocks of the main text in
    page order, joined by a blank line, with character references decoded and
    white space inside a block turned into one space.  A null or empty page, or
    one without main text, has an empty text; pages without a host are compared
    like those of one host; an empty table gives no rows; other
    columns are ignored.
    """
    template = written(
        infer_wrappers(pages, url_col, html_col)
        .where("template is not null")
        .groupBy("host")
        .agg(F.flatten(F.collect_list("template")).alias("template"))
    )
    rows = pages.select(
        F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), _host(url_col).alias("host")
    )
    joined = rows.join(template, "host", "left")
    kind = pages.schema[id_col].dataType.simpleString()
    found = joined.select("page", "url", "html", "template").mapInArrow(
        _extracted, f"page {kind}, url string, text string"
    )
    return found.select(F.col("page").alias(id_col), F.col("url").alias(url_col), "text")
