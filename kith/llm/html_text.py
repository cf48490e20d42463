"""The visible text of web pages, laid out as a browser would.

A tree builder follows the open elements and closes or opens the tags that HTML
lets authors leave out.  Hidden elements give no text.  What is visible keeps its
layout: paragraphs are set apart by blank lines, list items are marked and
indented, and the cells of a table line up in columns.

Elements are rendered as they close, so nesting needs no recursion.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

HIDDEN = {"head", "script", "style", "template", "noscript", "iframe", "object", "datalist", "title"}
# What a drawing holds but does not show in its place.  Of the rest, only the text of these elements is drawn.
NOT_DRAWN = {"clippath", "defs", "desc", "marker", "mask", "metadata", "pattern", "symbol"}
DRAWN_TEXT = {"text", "foreignobject"}
VOID = {
    "area", "base", "basefont", "bgsound", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr",
}
# An open head ends before any other start tag, and before visible text.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "dl", "table", "figure"}
LINES = {
    "address", "article", "aside", "body", "center", "details", "dd", "div", "dt", "fieldset", "figcaption", "footer",
    "form", "header", "hr", "legend", "li", "main", "nav", "option", "section", "summary", "tr", "caption",
}

# A start tag closes these open elements, looking no further out than the given ones.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
} | {part: ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}) for part in ("thead", "tbody", "tfoot")}
CLOSES_PARAGRAPH = (PARAGRAPHS | LINES) - {"option", "tr", "caption", "legend", "body"}

# Columns wider than this are not padded, as they hold running text.
WIDEST_PADDED = 60

# Cells from this column on are not aligned.
LAST_COLUMN = 1000

_HIDING = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
_TAG = re.compile("<[a-zA-Z/!?]")
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Flow:
    """Text in the making: finished lines, and the line being written."""

    def __init__(self):
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.gap = 0  # blank lines owed before the next text

    def end_line(self, blank_lines: int = 0) -> None:
        text = _SPACE.sub(" ", "".join(self.inline)).strip(" ")
        self.inline = []
        if text:
            self.add([text])
        self.gap = max(self.gap, blank_lines)

    def add(self, lines: list[str]) -> None:
        """Lines that are laid out already."""
        if lines and self.lines:
            self.lines += [""] * self.gap
        self.lines += lines
        self.gap = 0 if lines else self.gap

    def finished(self) -> list[str]:
        self.end_line()
        return self.lines


def table_lines(rows: list[list[tuple[list[str], int, int]]]) -> list[str]:
    """Lines of a table whose cells are (lines, columns spanned, rows spanned)."""
    placed, taken = [], {}
    for row in rows:
        column, cells, still = 0, [], {c: n - 1 for c, n in taken.items() if n > 1}
        for lines, wide, high in row:
            while column < LAST_COLUMN and taken.get(column, 0):
                column += 1
            cells.append((column, wide, lines))
            if high > 1:
                still.update(dict.fromkeys(range(column, min(column + wide, LAST_COLUMN)), high - 1))
            column += wide
        taken = still
        placed.append(cells)
    widths: dict[int, int] = {}
    for column, wide, lines in (cell for cells in placed for cell in cells):
        longest = max(map(len, lines), default=0)
        if wide == 1 and longest <= WIDEST_PADDED and column < LAST_COLUMN:
            widths[column] = max(widths.get(column, 0), longest)
    starts, at = {}, 0
    for column in range(max(widths, default=0) + 2):
        starts[column] = at
        at += widths[column] + 2 if widths.get(column) else 0
    out = []
    for cells in placed:
        for k in range(max((len(lines) for _, _, lines in cells), default=0)):
            line = ""
            for column, _, lines in cells:
                if k < len(lines) and lines[k]:
                    line = (line + "  " if line else "").ljust(starts.get(column, 0)) + lines[k]
            out.append(line)
    return out


class Element:
    """An open element; ``flow`` is its own if it is laid out apart, else its parent's."""

    def __init__(self, tag: str, flow: Flow, hidden: bool, drawing: bool = False):
        self.tag, self.flow, self.hidden = tag, flow, hidden
        self.drawing = drawing  # in a drawing, outside its text
        self.rows: list[list[tuple[list[str], int, int]]] = []
        self.number = 0
        self.spans = (1, 1)


def _span(value: str | None, most: int) -> int:
    return min(most, max(1, int(value))) if value and value.isascii() and value.isdigit() and len(value) < 9 else 1


class Page(HTMLParser):
    """Tree builder and renderer of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", Flow(), False)]
        self.depth: Counter[str] = Counter()  # open elements by tag

    def is_open(self, tags: set[str], border: set[str]) -> bool:
        if not any(self.depth[tag] for tag in tags):
            return False
        for element in reversed(self.open):
            if element.tag in tags:
                return True
            if element.tag in border:
                return False
        return False

    def close_through(self, tags: set[str]) -> None:
        while self.open[-1].tag not in tags:
            self.close_last()
        self.close_last()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close_last()
        if tag in CLOSES_PARAGRAPH and self.is_open({"p"}, {"td", "th", "table", "li", "button"}):
            self.close_through({"p"})
        if tag in IMPLIED_ENDS:
            tags, border = IMPLIED_ENDS[tag]
            while self.is_open(tags, border):
                self.close_through(tags)
        if tag in ("td", "th") and not self.is_open({"tr"}, {"table"}) and self.is_open({"table"}, set()):
            self.handle_starttag("tr", [])
        here, own = self.open[-1], dict(attrs)
        if tag in VOID:
            if here.hidden:
                return
            if tag in ("br", "hr"):
                here.flow.end_line()
            elif tag == "input" and (own.get("type") or "").lower() in ("submit", "button", "reset"):
                here.flow.inline.append(f" {own.get('value') or ''} ")
            return
        hidden = here.hidden or tag in HIDDEN or "hidden" in own or bool(_HIDING.search(own.get("style") or ""))
        if not hidden and (tag in PARAGRAPHS or tag in LINES):
            nested = tag in ("ul", "ol") and self.depth["li"] > 0
            here.flow.end_line(int(tag in PARAGRAPHS and not nested))
        if self.depth["svg"]:
            hidden = hidden or tag in NOT_DRAWN or own.get("display") == "none" or own.get("visibility") == "hidden"
            if not hidden and (tag in DRAWN_TEXT or tag == "tspan" and own.keys() & {"x", "y", "dy"}):
                here.flow.inline.append(" ")  # it has a place of its own
        apart = tag in ("li", "td", "th", "pre", "blockquote")
        drawing = tag == "svg" or here.drawing and tag not in DRAWN_TEXT
        element = Element(tag, Flow() if apart else here.flow, hidden, drawing)
        element.spans = _span(own.get("colspan"), 1000), _span(own.get("rowspan"), 65534)
        self.open.append(element)
        self.depth[tag] += 1
        if tag == "tr" and not hidden and (table := self.innermost("table")):
            table.rows.append([])

    def innermost(self, *tags: str) -> Element | None:
        return next((e for e in reversed(self.open) if e.tag in tags), None)

    def handle_endtag(self, tag: str) -> None:
        border = set() if tag in ("table", "body", "html") else {"table"} if tag in ("tr", "td", "th") else {"td", "th"}
        if tag not in VOID and self.is_open({tag}, border):
            self.close_through({tag})

    def close_last(self) -> None:
        done = self.open.pop()
        self.depth[done.tag] -= 1
        if done.hidden:
            return
        outer = self.open[-1].flow
        if self.depth["svg"] and done.tag in DRAWN_TEXT:
            outer.inline.append(" ")
        if done.tag in ("td", "th") and (table := self.innermost("table")) and table.rows:
            table.rows[-1].append((done.flow.finished(), *done.spans))
        elif done.tag == "table":
            outer.end_line()
            outer.add(table_lines(done.rows))
        elif done.tag == "li":
            items = self.innermost("ul", "ol")
            if items:
                items.number += 1
            mark = f"{items.number}. " if items and items.tag == "ol" else "- "
            lines = done.flow.finished()
            outer.add([(" " * len(mark) if k else mark) + line if line else "" for k, line in enumerate(lines)])
        elif done.flow is not outer:
            lines = done.flow.finished()
            if done.tag == "pre":
                lines = [line.replace("\xa0", " ") for line in lines]
            outer.add([("  " if done.tag == "blockquote" and line else "") + line for line in lines])
        if done.tag in PARAGRAPHS or done.tag in LINES:
            nested = done.tag in ("ul", "ol") and self.depth["li"] > 0
            outer.end_line(int(done.tag in PARAGRAPHS and not nested))

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self.close_last()
        here = self.open[-1]
        if here.hidden or here.drawing:
            return
        if self.depth["pre"]:
            if here.tag == "pre" and not here.flow.lines and not here.flow.inline:
                data = data.removeprefix("\n")  # a line break right after the tag does not count
            first, *others = data.expandtabs().split("\n")
            here.flow.inline.append(first.replace(" ", "\xa0"))
            for line in others:
                here.flow.lines.append("".join(here.flow.inline).replace("\xa0", " ").rstrip())
                here.flow.inline = [line.replace(" ", "\xa0")]
        else:
            here.flow.inline.append(data)

    def text(self) -> str:
        self.close()
        while len(self.open) > 1:
            self.close_last()
        return "\n".join(self.open[0].flow.finished())


def page_text(html: str) -> str:
    """Visible text of one page."""
    page = Page()
    unfinished = _TAG.search(html, html.rfind(">") + 1)  # a tag or comment that the page breaks off
    page.feed(html[: unfinished.start()] if unfinished else html)
    return page.text()


def visible_text(html: Column) -> Column:
    """Visible text of each page; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def rendered(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([page_text(p) if p else "" for p in pages], dtype=object)

    return rendered(html)
