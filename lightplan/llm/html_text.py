"""The visible text of web pages, laid out as a browser would show it.

A page is parsed into a tree that closes what authors leave open, elements
that a browser hides are left out, and the rest is rendered block by block:
paragraphs apart, list items marked and indented, table cells in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightplan.llm.cluster import ship_code, slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head title style script template noscript iframe object video audio canvas svg datalist".split())
# All that may stand in a head; anything else begins the body.
IN_HEAD = frozenset("title meta link base style script template noscript".split())
# Blocks start on a new line; those in SPACED also have a blank line around them.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr".split())
BLOCKS = SPACED | frozenset("html body address article aside dd details dialog div dt fieldset figcaption footer form header legend li main nav option search section summary tr caption".split())
# What an opening tag ends when it is still open, and the elements that shield it.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "td", "th"}, {"table"}),
    **{t: ({"tr", "td", "th", "thead", "tbody", "tfoot", "caption"}, {"table"}) for t in ("thead", "tbody", "tfoot")},
    "body": ({"head"}, set()),
}
SHIELDS = frozenset("table td th caption button".split())
CONCEALED = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
# What is in deeper elements stays in the one around them, so that no page exhausts the stack.
# Hidden elements are never rendered and always kept; lists and tables may lie deeper than others.
MOST_DEPTH, MOST_LAID_OUT = 200, 350
LAID_OUT = frozenset("ul ol li table thead tbody tfoot tr td th caption pre textarea".split())


class Node:
    __slots__ = ("tag", "attrs", "inside", "depth")

    def __init__(self, tag: str, attrs: dict[str, str | None], depth: int = 0):
        self.tag, self.attrs, self.inside, self.depth = tag, attrs, [], depth


class TreeBuilder(HTMLParser):
    """Builds the tree of one page; end tags without a start are passed over."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]
        self.count = Counter()  # of open elements by tag, to search only for those there are

    def close_from(self, i: int) -> None:
        """Close the open elements from the ``i``-th on; a block whose content went to the one around it still ends its line."""
        ended = self.open[i:]
        del self.open[i:]
        self.count.subtract(node.tag for node in ended)
        if ended[0].inside is self.open[-1].inside and ended[0].tag in BLOCKS:
            self.open[-1].inside.append(Node(ended[0].tag, {}))

    def end_open(self, tags, shields) -> None:
        """Close the outermost open element of ``tags`` that no element of ``shields`` encloses."""
        if not any(self.count[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in shields:
                break
            if self.open[i].tag in tags:
                outer = i
                while outer > 1 and self.open[outer - 1].tag in tags:
                    outer -= 1
                self.close_from(outer)
                break

    def handle_starttag(self, tag, attrs):
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close_from(len(self.open) - 1)
        if tag in ENDS:
            self.end_open(*ENDS[tag])
        elif tag in BLOCKS:
            self.end_open({"p"}, SHIELDS)
        around = self.open[-1]
        node = Node(tag, dict(attrs), around.depth + 1)
        around.inside.append(node)
        if tag in VOID:
            return
        if around.depth >= (MOST_LAID_OUT if tag in LAID_OUT else MOST_DEPTH) and not is_hidden(node):
            node = Node(tag, {}, around.depth)
            node.inside = around.inside
        self.open.append(node)
        self.count[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if not self.count[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self.close_from(i)
                break
            if self.open[i].tag in ("table", "td", "th") and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                break

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self.close_from(len(self.open) - 1)
        self.open[-1].inside.append(data)


def is_hidden(node: Node) -> bool:
    a = node.attrs
    return (
        node.tag in HIDDEN or "hidden" in a or node.tag == "dialog" and "open" not in a
        or node.tag == "input" or bool(CONCEALED.search(a.get("style") or ""))
    )


class Layout:
    """Lines of text so far; ``gap`` is the number of line ends owed before the next word."""

    def __init__(self):
        self.parts: list[str] = []
        self.gap, self.space = 0, False

    def block(self, lines: int) -> None:
        self.gap, self.space = max(self.gap, lines), False

    def put(self, text: str) -> None:
        if self.gap and self.parts:
            self.parts.append("\n" * self.gap)
        elif self.space and self.parts:
            self.parts.append(" ")
        self.gap, self.space = 0, False
        self.parts.append(text)

    def flow(self, text: str) -> None:
        """Running text: white space counts as one space, none at the start of a line."""
        words = text.split()
        if text[:1].isspace() and not self.gap:
            self.space = True
        if words:
            self.put(" ".join(words))
            self.space = text[-1].isspace()

    def text(self) -> str:
        return "".join(self.parts)


def render(nodes: list, out: Layout, exact: bool = False) -> None:
    number = 0
    for node in nodes:
        if isinstance(node, str):
            if exact and node:
                out.put(node)
            else:
                out.flow(node)
            continue
        tag = node.tag
        if is_hidden(node):
            continue
        if tag == "br":
            out.gap, out.space = out.gap + 1 if out.parts else 0, False
        elif tag == "img":
            out.flow(node.attrs.get("alt") or "")
        elif tag == "table":
            out.block(2)
            table(node, out)
            out.block(2)
        elif tag in ("ul", "ol"):
            out.block(1 if number else 2)
            items(node, out)
            out.block(2)
        elif tag in BLOCKS:
            out.block(2 if tag in SPACED else 1)
            render(node.inside, out, exact or tag == "pre")
            out.block(2 if tag in SPACED else 1)
        else:
            render(node.inside, out, exact or tag == "textarea")


def apart(nodes: list) -> str:
    """Nodes rendered by themselves, to be placed as a whole."""
    out = Layout()
    render(nodes, out)
    return out.text()


def items(node: Node, out: Layout) -> None:
    """A list: each item behind its mark, later lines and inner lists indented below it."""
    start = node.attrs.get("start") or "1"
    number = int(start) if re.fullmatch(r"-?\d{1,9}", start) else 1
    for child in node.inside:
        if isinstance(child, Node) and child.tag == "li":
            if is_hidden(child):
                continue
            mark = f"{number}. " if node.tag == "ol" else "* "
            number += 1
            if text := re.sub(r"\n{2,}", "\n", apart(child.inside)):
                out.block(1)
                out.put(mark + text.replace("\n", "\n" + " " * len(mark)))
        else:
            out.block(1)
            render([child], out)


def table(node: Node, out: Layout) -> None:
    """A table: captions above, then a line or more per row with its cells in aligned columns."""
    rows, todo = [], list(reversed(node.inside))
    while todo:
        child = todo.pop()
        if isinstance(child, str):
            out.flow(child)
        elif is_hidden(child):
            continue
        elif child.tag in ("thead", "tbody", "tfoot"):
            todo.extend(reversed(child.inside))
        elif child.tag == "tr":
            row = []
            for cell in child.inside:
                if isinstance(cell, Node) and is_hidden(cell):
                    continue
                if text := apart(cell.inside if isinstance(cell, Node) and cell.tag in ("td", "th") else [cell]):
                    row.append(text.split("\n"))
                elif isinstance(cell, Node):
                    row.append([""])
                if isinstance(cell, Node) and (cell.attrs.get("colspan") or "").isdecimal():
                    row += [[""]] * (min(int(cell.attrs["colspan"]), 100) - 1)
            rows.append(row)
        else:
            render([child], out)
            out.block(1)
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], max(map(len, cell)))
    for row in rows:
        for line in range(max(map(len, row), default=0)):
            cells = (cell[line] if line < len(cell) else "" for cell in row)
            # The last column needs no padding, and a very wide one is not worth it.
            text = "  ".join(c.ljust(min(w, 80)) for c, w in zip(cells, widths)).rstrip()
            if text:
                out.block(1)
                out.put(text)


def page_text(html: str | None) -> str:
    """The visible text of one page; empty for a null or empty page."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return apart([builder.root])


def extract_text(pages: DataFrame, key: str, html: str) -> DataFrame:
    """``key`` and ``text``, the visible text of each whole page.

    A null or empty page, or one without visible text, has an empty text.
    Repeated rows stay repeated. Other columns are not carried.
    """
    ship_code(pages.sparkSession)

    def run(batches):
        for batch in batches:
            for part in slices(batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(map(page_text, part.column(1).to_pylist()), pa.string())], ["key", "text"])

    kind = pages.schema[key].dataType.simpleString()
    return pages.select(F.col(key).alias("key"), F.col(html).alias("html")).mapInArrow(run, f"key {kind}, text string").withColumnRenamed("key", key)
