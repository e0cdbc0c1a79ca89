"""Main text of web pages by page differencing.

Pages of one site repeat their frame. Pages are sorted by host and URL path, so the page
with the nearest URL is next to each one; their text lines are aligned by longest common
subsequence and shared lines are deleted. Markup has the last word where it is explicit:
lines of an article stay even if another page repeats them, and menus, adverts, footers and
the like go even if this page alone has them."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import input_table

ARTICLE, FRAME, OPEN = "article", "frame", "open"
ARTICLE_TAGS = {"article", "main"}
FRAME_TAGS = {"title", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea", "iframe", "object", "svg", "noscript", "template", "head"}
FRAME_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert"}
FRAME_NAMES = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar menu breadcrumb breadcrumbs sidebar footer cookie cookies "
    "consent notice popup modal newsletter subscribe share social related comment comments reply replies".split()
)
HEAD_TAGS = {"title", "meta", "link", "base", "script", "style", "noscript", "template"}
INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
               "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


# A start tag that ends an open element of its list or table row: those elements, and where to stop looking.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}


@dataclass
class Region:
    kind: str
    by_name: bool = False  # a frame by its class or id only, or a form: both can be around a whole page


class TextLines(HTMLParser):
    """Collects the text blocks of a page, each with the region that it is in.

    End tags may be missing where HTML lets them. Class names and ids count as a whole, not
    within a sentence, and never make the first article of a page or what is around it a frame."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, Region]] = []
        self.words: list[str] = []
        self.open: list[tuple[str, Region]] = [("", Region(OPEN))]
        self.has_article = False

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.lines.append((text, self.open[-1][1]))
        self.words = []

    def close_from(self, at: int) -> None:
        self.end_block()
        del self.open[at:]

    def close_implied(self, tag: str) -> None:
        """End the elements that this start tag ends without an end tag."""
        same, until = SIBLINGS.get(tag, ({"p"}, set()))
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name in same or name == "head" and at == len(self.open) - 1 and tag not in HEAD_TAGS:
                return self.close_from(at)
            if name in until or tag not in SIBLINGS and name not in INLINE_TAGS:
                return None

    def frame(self, tag: str, values: dict[str, str | None]) -> Region | None:
        """The frame that a tag starts, if it does."""
        if tag in FRAME_TAGS or values.get("role") in FRAME_ROLES or tag == "header" and self.open[-1][1].kind != ARTICLE:
            return Region(FRAME, tag == "form")
        names = f"{values.get('class') or ''} {values.get('id') or ''}".lower().split()
        named = tag not in INLINE_TAGS and tag not in ("html", "body") and not FRAME_NAMES.isdisjoint(names)
        return Region(FRAME, True) if named and (tag not in ARTICLE_TAGS or self.has_article) else None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.words.append(" ")
        if tag not in INLINE_TAGS and tag != "br" or self.open[-1][0] == "head":
            self.close_implied(tag)
        if tag in VOID_TAGS:
            if tag == "hr":
                self.end_block()
            return
        region = self.frame(tag, dict(attrs))
        if tag not in INLINE_TAGS or region:
            self.end_block()
        if region is None and tag in ARTICLE_TAGS:
            around = [outer for _, outer in self.open if outer.kind == FRAME]
            if not self.has_article and all(outer.by_name for outer in around):
                for outer in around:
                    outer.kind = OPEN
            if self.open[-1][1].kind != FRAME:
                region, self.has_article = Region(ARTICLE), True
        self.open.append((tag, region or self.open[-1][1]))

    def handle_endtag(self, tag: str) -> None:
        inline = tag in INLINE_TAGS
        if not inline and tag != "br":
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            name, region = self.open[at]
            if name == tag:
                if region is not self.open[at - 1][1]:
                    self.end_block()
                del self.open[at:]
                break
            if inline and name not in INLINE_TAGS:
                break

    def handle_data(self, data: str) -> None:
        if self.cdata_elem is None:
            if self.open[-1][0] == "head" and not data.isspace():
                self.close_from(len(self.open) - 1)
            self.words.append(data)


def text_lines(html: str | None) -> list[tuple[str, str]]:
    parser = TextLines()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return [(line, region.kind) for line, region in parser.lines]


def shared_lines(lines: list[str], other: list[str]) -> set[int]:
    """Indexes in ``lines`` of a longest common subsequence with ``other``: the longest
    rising run of matching positions, found by patience sorting."""
    places: dict[str, list[int]] = {}
    for at in range(len(other) - 1, -1, -1):
        places.setdefault(other[at], []).append(at)
    ends: list[int] = []
    chains: list[tuple] = []
    for index, line in enumerate(lines):
        for at in places.get(line, ()):
            size = bisect_left(ends, at)
            chain = (index, chains[size - 1] if size else None)
            if size == len(ends):
                ends.append(at)
                chains.append(chain)
            else:
                ends[size], chains[size] = at, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


@dataclass
class Page:
    key: object
    url: str | None
    host: str
    path: str
    lines: list[tuple[str, str]]
    outside: list[str] = field(default_factory=list)  # lines that differencing may delete

    def __post_init__(self) -> None:
        self.outside = [line for line, region in self.lines if region != ARTICLE]

    def nearness(self, other: Page | None) -> int:
        """Length of the common beginning of the paths; -1 for a page that tells nothing."""
        if other is None or other.host != self.host or other.lines == self.lines:
            return -1
        return next((i for i, (a, b) in enumerate(zip(self.path, other.path)) if a != b), min(len(self.path), len(other.path)))

    def main_text(self, before: Page | None, after: Page | None) -> str:
        nearest = max(before, after, key=self.nearness)
        deleted = shared_lines(self.outside, nearest.outside) if self.nearness(nearest) >= 0 else set()
        has_article = any(region == ARTICLE for _, region in self.lines)
        kept, outside = [], -1
        for line, region in self.lines:
            outside += region != ARTICLE
            if region == ARTICLE or region == OPEN and not has_article and outside not in deleted:
                kept.append(line)
        return "\n".join(kept)


def difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Main text of pages that arrive sorted by host and path. Holds three pages at a time:
    the last one of other content, the current one and the next."""
    before: Page | None = None
    current: Page | None = None
    for batch in batches:
        done: list[tuple[object, str | None, str]] = []
        for row in zip(*(column.to_pylist() for column in batch.columns[:4]), batch.column(4)):
            after = Page(*row[:4], text_lines(row[4].as_py()))
            if current:
                done.append((current.key, current.url, current.main_text(before, after)))
                before = current if current.lines != after.lines else before
            current = after
        yield to_batch(done, batch.schema.field(0).type)
        key_type = batch.schema.field(0).type
    if current:
        yield to_batch([(current.key, current.url, current.main_text(before, None))], key_type)


def to_batch(rows: list[tuple[object, str | None, str]], key_type: pa.DataType) -> pa.RecordBatch:
    keys, urls, texts = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array(urls, pa.string()), pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id, URL and ``text``, blocks joined by line feeds.

    A null or empty page has an empty text; a page without a URL is compared with others
    that have none. Copies of a page are not compared with each other. Pages are ranged by
    host, path and id, so a large host is spread over many tasks."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1).alias("path"),
        F.col(html_col).alias("html"),
    )
    ranged = rows.repartitionByRange("host", "path", "id").sortWithinPartitions("host", "path", "id")
    schema = f"id {rows.schema['id'].dataType.simpleString()}, url string, text string"
    return ranged.mapInArrow(difference, schema).toDF(id_col, url_col, "text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return extract_text(input_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
