"""An element tree of stored pages, for markup that nests to any depth.

``read_elements`` turns pages into rows inside Arrow batches: a small reader
gets the tree of one page and returns the texts of each item it finds there.
Only the page's markup travels to Python; everything else stays in Spark.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Workers get this module with each job, so they need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements without content or end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that the start of another one ends, unless a table or list opened in between.
ENDED_BY = {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "thead", "tbody"}, "li": {"li"}}
SCOPES = {"table", "ul", "ol"}


class Element:
    """One element: its attributes, its place in the page, and its texts and elements in order."""

    __slots__ = ("tag", "attrs", "parts", "start", "end")

    def __init__(self, tag: str, attrs: dict[str, str | None], start: int):
        self.tag, self.attrs, self.start, self.end = tag, attrs, start, start
        self.parts: list[Element | str] = []

    def has_class(self, name: str) -> bool:
        return name in (self.attrs.get("class") or "").split()

    def walk(self) -> Iterator[Element | str]:
        """All elements and texts inside, in the order of the page."""
        waiting = self.parts[::-1]
        while waiting:
            part = waiting.pop()
            yield part
            if isinstance(part, Element):
                waiting.extend(reversed(part.parts))

    def find(self, tag: str | None = None, cls: str | None = None, **attrs: str) -> Iterator[Element]:
        """The elements inside that have this tag, this class and these attributes."""
        for part in self.walk():
            if isinstance(part, Element) and tag in (None, part.tag) and (cls is None or part.has_class(cls)):
                if all(part.attrs.get(name) == value for name, value in attrs.items()):
                    yield part

    def texts(self) -> list[str]:
        """The texts inside that are more than white space, each trimmed."""
        return [text for part in self.walk() if isinstance(part, str) and (text := part.strip())]

    def text(self) -> str | None:
        """All text inside, trimmed; None where there is nothing to read."""
        return "".join(part for part in self.walk() if isinstance(part, str)).strip() or None


class _Builder(HTMLParser):
    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.html, self.root = html, Element("", {}, 0)
        self.open = [self.root]
        self.lines = [0]
        while at := html.find("\n", self.lines[-1]) + 1:
            self.lines.append(at)
        self.feed(html)
        self.close()
        self.end_from(0, len(html))

    def place(self) -> int:
        line, column = self.getpos()
        return self.lines[line - 1] + column

    def end_from(self, i: int, end: int) -> None:
        """End the i-th open element and all that are open inside it."""
        for element in self.open[i:]:
            element.end = end
        del self.open[i:]

    def handle_starttag(self, tag, attrs):
        start, ended = self.place(), ENDED_BY.get(tag, ())
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in SCOPES or not ended:
                break
            if self.open[i].tag in ended:
                self.end_from(i, start)
        element = Element(tag, dict(attrs), start)
        element.end = start + len(self.get_starttag_text() or "")
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        start = self.place()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                # The element itself ends after its end tag, those left open inside it end before.
                self.end_from(i + 1, start)
                self.end_from(i, (self.html.find(">", start) + 1) or len(self.html))
                break

    def handle_data(self, data):
        self.open[-1].parts.append(data)


def parse(html: str) -> Element:
    """The tree of a page. Unclosed elements end with the one around them; stray end tags are ignored."""
    return _Builder(html).root


def read_elements(pages: DataFrame, keep: list[str], fields: list[str], read: Callable[[Element, str], list[list[str | None]]]) -> DataFrame:
    """One row per item that ``read`` finds in a page: ``keep``, its number ``pos`` from 1, and its ``fields``.

    ``read`` gets the tree and the markup of a page and returns the fields of each
    item. Pages are independent, so nothing is shuffled.
    """

    def items(pages: pd.Series) -> pd.Series:
        return pages.map(lambda html: read(parse(html), html) if html else [])

    found = pages.select(*keep, F.posexplode(F.pandas_udf(items, "array<array<string>>")("html")).alias("_p", "_item"))
    return found.select(*keep, (F.col("_p") + 1).cast("int").alias("pos"), *[F.get("_item", F.lit(i)).alias(name) for i, name in enumerate(fields)])
