"""Visible text of HTML pages, laid out roughly as a browser shows it.

A tree is built with the tags that HTML lets authors leave out; elements that are
never shown are skipped; the rest is rendered with blank lines between blocks,
marked list items and tables whose columns are aligned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose content is not shown.
UNSEEN = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "svg", "datalist", "audio",
          "video", "canvas"}
#: Start tags that leave an open head open.
HEAD_PARTS = {"base", "basefont", "bgsound", "head", "html", "link", "meta", "noframes", "noscript", "script", "style", "template",
              "title"}
#: Form fields that stand apart from the text around them.
FIELDS = {"textarea", "select"}
#: Blocks with a blank line around them, and blocks on lines of their own.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "dl", "table", "figure", "hr"}
BLOCKS = SPACED | {"html", "body", "div", "section", "article", "aside", "main", "nav", "header", "footer", "address", "form",
                   "fieldset", "li", "dt", "dd", "tr", "caption", "figcaption", "details", "summary", "center"}
#: Open elements that a start tag closes, up to the nearest element that holds such parts.
ENDED_BY = ({"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
             "body": ({"head"}, set()), "option": ({"option"}, {"select", "datalist"}),
             "optgroup": ({"option"}, {"select", "datalist"})}
            | {part: ({"tr", "td", "th", "thead", "tbody", "tfoot"}, {"table"}) for part in ("thead", "tbody", "tfoot")})
#: Cells longer than this are shown whole, but the rows around them are not padded to their width.
WIDEST = 200
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Node:
    __slots__ = ("tag", "attributes", "children", "holds_cells", "drawn")

    def __init__(self, tag: str, attributes: dict[str, str | None] | None = None):
        self.tag, self.attributes, self.children, self.holds_cells = tag, attributes or {}, [], False
        self.drawn = ""  # the text of a table, which is laid out before what holds it

    def is_shown(self) -> bool:
        own = self.attributes
        return (self.tag not in UNSEEN and "hidden" not in own and not HIDDEN_STYLE.search(own.get("style") or ""))


class TreeBuilder(HTMLParser):
    """Builds a tree from any input; what is left open ends with its parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Node("root")]

    def close_to(self, closed: set[str], within: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in within:
                return
            if self.open[depth].tag in closed:
                del self.open[depth:]
                if not closed & {"tr", "head", "thead"}:  # rows and sections also close the cells within them
                    return

    def mark_wrappers(self) -> None:
        """Notes in the open elements of a table that a row or cell begins within them."""
        for node in reversed(self.open):
            if node.tag == "table" or node.holds_cells:
                return
            node.holds_cells = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in HEAD_PARTS:
            self.open.pop()
        if tag in ENDED_BY:
            self.close_to(*ENDED_BY[tag])
        elif tag in BLOCKS:
            self.close_to({"p"}, {"td", "th", "table"})
        if tag in ("tr", "td", "th"):
            self.mark_wrappers()
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag == "svg":  # the slash has no meaning in HTML's own elements
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return
            if self.open[depth].tag in ("td", "th") and tag not in ("tr", "table", "thead", "tbody", "tfoot"):
                return

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections like ``<![if x]>`` and ``<![CDATA[`` mean nothing in HTML and end like a comment."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.open.pop()
        self.open[-1].children.append(data)


class Page:
    """Lines of rendered text; white space collapses except in preformatted text."""

    def __init__(self):
        self.lines: list[str] = [""]
        self.blank = self.pre = self.marked = False

    def text(self, data: str) -> None:
        if self.pre:
            first, *rest = data.split("\n")
            self.put(first)
            for line in rest:
                self.lines.append(line)
            return
        data = re.sub(r"[ \t\r\n\f]+", " ", data)
        self.put(data.lstrip(" ") if not self.lines[-1] or self.lines[-1].endswith(" ") else data)

    def put(self, data: str) -> None:
        if data:
            if self.blank and not self.marked and any(self.lines):
                self.lines += [""] if self.lines[-1] == "" else ["", ""]
            self.blank = self.marked = False
            self.lines[-1] += data

    def mark(self, mark: str) -> None:
        """Begin a list item, whose first text stays on the line of its mark."""
        self.put(mark)
        self.marked = True

    def new_line(self) -> None:
        if not self.marked and self.lines[-1].strip(" "):
            self.lines.append("")

    def result(self) -> str:
        return re.sub(r"\n{3,}", "\n\n", "\n".join(line.rstrip(" ") for line in self.lines)).strip("\n")


def _draw(root: Node, page: Page) -> None:
    """Depth first with a stack of its own, so that deep nesting is no problem."""
    stack: list = [root]
    while stack:
        node = stack.pop()
        if callable(node):
            node()
        elif isinstance(node, str):
            page.text(node)
        elif node.is_shown():
            spaced, block = node.tag in SPACED, node.tag in BLOCKS
            if node.tag == "br":
                page.lines.append("")
            elif block:
                page.new_line()
                page.blank |= spaced
            if node.tag == "table":
                for line in filter(None, node.drawn.split("\n")):
                    page.put(line)
                    page.new_line()
                page.blank = True
                continue

            def leave(block=block, spaced=spaced, pre=page.pre, item=node.tag == "li"):
                page.pre = pre
                page.marked &= not item
                if block:
                    page.new_line()
                    page.blank |= spaced

            if node.tag in FIELDS:
                page.text(" ")
                stack.append(lambda: page.text(" "))
            page.pre |= node.tag in ("pre", "textarea")
            stack.append(leave)
            children, number = [], 0
            for child in _options(node) if node.tag == "select" else node.children:
                if isinstance(child, Node) and child.tag == "li" and child.is_shown():
                    number += 1
                    mark = f"{number}. " if node.tag == "ol" else "- "
                    child.children.insert(0, lambda mark=mark: page.mark(mark))
                children.append(child)
            stack += reversed(children)


def _options(select: Node) -> list[Node | str]:
    """What a closed menu shows, its selected or first option, or all options of a list box."""
    options, stack = [], list(reversed(select.children))
    while stack:
        node = stack.pop()
        if isinstance(node, Node) and node.is_shown():
            if node.tag == "option":
                options.append(node)
            else:
                stack += reversed(node.children)
    own = select.attributes
    if "multiple" in own or (own.get("size") or "1").strip() not in ("0", "1"):
        return [part for option in options for part in (option, " ")]
    selected = [o for o in options if "selected" in o.attributes]
    return selected[-1:] or [o for o in options if "disabled" not in o.attributes][:1]


def _draw_table(table: Node, page: Page) -> None:
    """Rows and cells are also found within other elements; what stands outside of cells comes before the rows."""
    rows, stack, in_row = [], list(reversed(table.children)), False
    while stack:
        node = stack.pop()
        if node is None:
            in_row = False
        elif isinstance(node, str):
            if node.strip():
                page.text(node)
        elif not node.is_shown():
            continue
        elif node.tag in ("td", "th"):
            if not in_row:
                rows.append([])
                in_row = True
            rows[-1].append(_flat(node))
        elif node.tag == "tr":
            rows.append([])
            in_row = True
            stack += [None, *reversed(node.children)]
        elif node.holds_cells or node.tag in ("thead", "tbody", "tfoot"):
            stack += reversed(node.children)
        else:
            page.put(_flat(node))
            page.new_line()
    page.new_line()
    widths = [max((len(cell) for cell in column if len(cell) <= WIDEST), default=0) for column in zip_longest(*rows, fillvalue="")]
    for row in rows:
        page.put("  ".join(cell.ljust(width) for cell, width in zip(row, widths, strict=False)).rstrip())
        page.new_line()


def _flat(node: Node) -> str:
    """The text of a cell on one line."""
    own = Page()
    _draw(node, own)
    return " ".join(own.result().split())


def render(html: str | None) -> str:
    """All visible text of a page; null and empty pages have none."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    tables, stack = [], [builder.open[0]]
    while stack:
        node = stack.pop()
        if node.tag == "table":
            tables.append(node)
        stack += [child for child in node.children if isinstance(child, Node)]
    for table in reversed(tables):  # those within others come first
        own = Page()
        _draw_table(table, own)
        table.drawn = own.result()
    page = Page()
    _draw(builder.open[0], page)
    return page.result()


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the visible text of ``html``; a column of that name is replaced."""

    @F.pandas_udf("string")
    def rendered(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(render)

    return pages.withColumn("text", rendered("html"))


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, root, "pages").select("page_id", "url", "html")).select("page_id", "url", "text")
