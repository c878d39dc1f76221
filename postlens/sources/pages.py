"""Posts extracted from stored rendered pages.

The site's generated class names change, so where a post and its parts are found is data: a list of layouts, each with
the time it took effect.  Pages are parsed with the standard library's tolerant HTML parser inside ``mapInArrow``.  Each
task parses its own pages, nothing is shuffled, and malformed pages simply yield no posts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Elements that never have an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

ARTICLE = (
    "position int, url string, author string, timestamp string, content string, "
    "likes string, views string, reposts string, mentions array<string>"
)


@dataclass(frozen=True)
class Select:
    """Elements with a tag and, if ``attr`` is given, an attribute: a class among others, a part of it, or the whole."""

    tag: str
    attr: str | None = None
    value: str = ""
    part: bool = False

    def matches(self, node: Element) -> bool:
        if node.tag != self.tag or self.attr is None:
            return node.tag == self.tag
        found = node.attrs.get(self.attr) or ""
        return self.value in found if self.part else self.value in found.split() if self.attr == "class" else self.value == found


@dataclass(frozen=True)
class Layout:
    """Where a post and its parts are found in pages fetched from ``since`` on; ``time`` lies within ``link``."""

    since: datetime = datetime(1970, 1, 1, tzinfo=timezone.utc)
    post: Select = Select("article", "data-testid", "tweet")
    link: Select = Select("a", "class", "permalink")
    author: Select = Select("span", "class", "author")
    time: Select = Select("time")
    text: Select = Select("div", "data-testid", "tweetText")
    likes: Select = Select("a", "href", "/likes", part=True)
    reposts: Select = Select("a", "href", "/retweets", part=True)
    views: Select = Select("span", "class", "views")


LAYOUTS = (Layout(),)


@dataclass
class Element:
    tag: str
    attrs: dict[str, str | None]
    children: list[Element | str] = field(default_factory=list)
    closed: bool = False

    def walk(self, beneath: Select | None = None) -> Iterator[Element | str]:
        """Everything inside, in document order, but nothing within elements that ``beneath`` selects."""
        rest = self.children[::-1]
        while rest:
            node = rest.pop()
            if isinstance(node, str):
                yield node
            elif beneath is None or not beneath.matches(node):
                yield node
                rest += node.children[::-1]

    def find_all(self, wanted: Select, beneath: Select | None = None) -> Iterator[Element]:
        return (n for n in self.walk(beneath) if isinstance(n, Element) and wanted.matches(n))

    def text(self) -> str:
        return "".join(n for n in self.walk() if isinstance(n, str))


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("", {})
        self._open = [self.root]
        self._tags: Counter = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        node = Element(tag, dict(reversed(attrs)))  # of repeated attributes, the first counts
        self._open[-1].children.append(node)
        if tag not in _VOID:
            self._open.append(node)
            self._tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._open[-1].children.append(Element(tag, dict(reversed(attrs)), closed=True))

    def handle_endtag(self, tag: str) -> None:
        if not self._tags[tag]:
            return
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag == tag:
                self._open[i].closed = True
                self._tags.subtract(n.tag for n in self._open[i:])
                del self._open[i:]
                return
            if self._open[i].tag == "article":
                return  # a stray end tag must not cut off the article around it

    def handle_data(self, data: str) -> None:
        self._open[-1].children.append(data)


def read_page(html: str | None) -> Element:
    """A page as a tree of elements."""
    reader = _Reader()
    try:
        reader.feed(html or "")
        reader.close()
    except AssertionError:  # the parser's answer to some malformed declarations; what came before them counts
        pass
    return reader.root


def read_posts(html: str | None, layout: Layout = LAYOUTS[0]) -> list[dict]:
    """Every complete post of a page, in document order.  A post within another is a post of its own.

    Each part comes from its post's own elements, not from those of a post within it, and is '' where missing.
    """
    out: list[dict] = []
    for post in read_page(html).find_all(layout.post):
        if not post.closed:
            continue

        def first(wanted: Select, within: Element | None = post) -> Element | None:
            return next(within.find_all(wanted, layout.post), None) if within else None

        link, text = first(layout.link), first(layout.text)
        time = first(layout.time, link)
        parts = {"author": layout.author, "likes": layout.likes, "views": layout.views, "reposts": layout.reposts}
        texts = {name: node.text() if (node := first(wanted)) else "" for name, wanted in parts.items()}
        names = [a.text() for a in text.find_all(Select("a"))] if text else []
        out.append({
            "position": len(out),
            "url": (link.attrs.get("href") if link else None) or "",
            "timestamp": (time.attrs.get("datetime") if time else None) or "",
            "content": text.text() if text else "",
            "mentions": [n for n in names if n.startswith("@")],
            **texts,
        })
    return out


def layout_in_effect(fetched_at: Column, layouts: Sequence[Layout]) -> Column:
    """The number, from 1, of the latest layout that had taken effect; the first one for older pages."""
    number = F.lit(1)
    for i, layout in sorted(enumerate(layouts, 1), key=lambda x: x[1].since):
        number = F.when(fetched_at >= F.timestamp_micros(F.lit(round(layout.since.timestamp() * 1e6))), F.lit(i)).otherwise(number)
    return number


def extract_articles(pages: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """One row for each complete post of each page, with the page's other columns and the number of its ``layout``."""
    numbered = pages.withColumn("layout", layout_in_effect(F.col("fetched_at"), layouts) if len(layouts) > 1 else F.lit(1))
    keep = [c for c in numbered.columns if c != "html"]
    schema = T.StructType([numbered.schema[c] for c in keep] + T.StructType.fromDDL(ARTICLE).fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                found = [
                    (i, post) for i, (html, layout) in enumerate(zip(
                        part.column("html").to_pylist(), part.column("layout").to_pylist(), strict=True))
                    for post in read_posts(html, layouts[layout - 1])]
                at = pa.array([i for i, _ in found], pa.int32())
                columns = [part.column(c).take(at) for c in keep]
                columns += [pa.array([post[f.name] for _, post in found], f.type) for f in list(arrow)[len(keep):]]
                yield pa.RecordBatch.from_arrays(columns, names=arrow.names)

    return numbered.select(*keep, "html").mapInArrow(run, schema)


def extract_posts(pages: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Listing pages to one row per post, in page order: url, author, time and text, and the page's layout.

    With a single layout, pages need no ``fetched_at``.
    """
    listing = pages.where("kind = 'listing'").select("page_id", *(["fetched_at"] if len(layouts) > 1 else []), "html")
    return extract_articles(listing, layouts).select("page_id", "position", "layout", "url", "author", "timestamp", "content")


def extract_post_details(pages: DataFrame, language: str = "en") -> DataFrame:
    """Detail pages to one row each from their first complete post.

    The language is stamped, not detected, as the collector does.
    """
    detail = pages.where("kind = 'detail'").select("page_id", "html")
    return extract_articles(detail).where("position = 0").select(
        "page_id", "url", "author", "timestamp", "content", "likes", "views", "reposts", "mentions",
        F.lit(language).alias("language"),
    )
