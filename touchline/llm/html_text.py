"""Visible text of web pages, laid out as a reader sees it.

A tree builder follows the tags, supplies the end tags that HTML lets authors omit and skips what a
browser does not show. Blocks are set apart, lists get markers and indents, and the cells of a
table are aligned."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|<[!?/a-zA-Z][^>]*(?:>|\Z)""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.IGNORECASE)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
NOT_SHOWN = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "audio", "video", "canvas", "svg", "datalist"}
IN_HEAD = {"base", "link", "meta", "title", "style", "script", "template", "noscript", "noframes"}  # all else ends an open head
RAW_TEXT = {"script", "style", "title", "textarea", "iframe", "noscript"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "table", "figure", "dl", "hr"}  # a blank line around
BLOCKS = SPACED | {"address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset",
                   "figcaption", "footer", "form", "header", "html", "legend", "li", "main", "menu", "nav", "ol", "option", "section",
                   "summary", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# An opening tag ends these open elements, as far out as the nearest of the scope.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tfoot": ({"thead", "tbody", "caption"}, {"table"}), "thead": ({"caption"}, {"table"}),
    "body": ({"head"}, set()),
}
CLOSES_PARAGRAPH = BLOCKS - {"body", "html", "option", "td", "th", "tr", "tbody", "thead", "tfoot"}
PARAGRAPH_SCOPE = {"td", "th", "table", "caption", "button"}
COLUMN_GAP = "  "


class Flow:
    """Lines of text under construction. `gap` asks for a blank line before the next text."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.open: list[str] = []
        self.gap = False

    def write(self, text: str, as_is: bool) -> None:
        if as_is:
            first, *more = text.split("\n")
            self.open.append(first)
            for line in more:
                self.end_line(True, True)
                self.open.append(line)
        else:
            self.open.append(text)

    def end_line(self, keep_blank: bool = False, as_is: bool = False) -> None:
        line = "".join(self.open)
        line = line.rstrip() if as_is else " ".join(line.split())
        self.open.clear()
        if line or keep_blank:
            self.add([line])

    def add(self, lines: list[str]) -> None:
        if self.gap and self.lines and self.lines[-1]:
            self.lines.append("")
        self.gap = False
        self.lines += lines


class Element:
    """`shown` elements take part in the layout; what is in them is written only where it is `visible` too."""

    __slots__ = ("tag", "flow", "shown", "visible", "rows", "count", "span")

    def __init__(self, tag: str, flow: Flow, shown: bool, visible: bool = True):
        self.tag, self.flow, self.shown, self.visible = tag, flow, shown, visible
        self.rows: list[list[tuple[list[str], int]]] | None = [] if tag == "table" else None
        self.count, self.span = 1, 1


class Page:
    def __init__(self) -> None:
        self.stack = [Element("", Flow(), True)]
        self.inside: Counter[str] = Counter()  # open elements by tag

    def text(self, text: str) -> None:
        if self.stack[-1].tag == "head" and text.strip(" \t\n\f\r"):
            self.close()
        top = self.stack[-1]
        if top.shown and top.visible and (top.tag not in ("table", "tr", "tbody", "thead", "tfoot") or not text.isspace()):  # outside the cells: above the rows
            top.flow.write(text, self.inside["pre"] > 0)

    def open(self, tag: str, attributes: str) -> None:
        if self.stack[-1].tag == "head" and tag not in IN_HEAD:
            self.close()
        if tag in CLOSES_PARAGRAPH:
            self.end({"p"}, PARAGRAPH_SCOPE)
        if tag in IMPLIED_ENDS:
            self.end(*IMPLIED_ENDS[tag])
        top = self.stack[-1]
        given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if "=" in attributes or "hidden" in attributes or "open" in attributes else {}
        shown = top.shown and tag not in NOT_SHOWN and "hidden" not in given and not NO_DISPLAY.search(given.get("style", "")) and (
            tag != "dialog" or "open" in given)
        visibility = VISIBILITY.search(given.get("style", ""))
        visible = visibility[1].lower() not in ("hidden", "collapse") if visibility else top.visible
        if shown and visible and tag == "br":
            top.flow.end_line(True, self.inside["pre"] > 0)
        elif shown and tag in BLOCKS and tag not in ("td", "th", "li"):
            self.block(top.flow, tag)
        if tag in VOID:
            return
        own = shown and tag in ("li", "td", "th", "blockquote", "table")
        if own:
            top.flow.end_line()
        element = Element(tag, Flow() if own else top.flow, shown, visible)
        if given.get("colspan", "").isdigit():
            element.span = min(1000, max(1, int(given["colspan"])))
        if tag == "ol" and re.fullmatch(r"-?\d{1,9}", given.get("start", "")):
            element.count = int(given["start"])
        if tag == "tr" and (table := self.nearest("table")):
            table.rows.append([])
        self.stack.append(element)
        self.inside[tag] += 1

    def block(self, flow: Flow, tag: str) -> None:
        flow.end_line(as_is=self.inside["pre"] > 0)
        nested = tag in ("ul", "ol", "menu") and self.inside["li"] > 0
        flow.gap |= tag in SPACED or tag in ("ul", "ol", "menu") and not nested

    def nearest(self, *tags: str) -> Element | None:
        return next((e for e in reversed(self.stack) if e.tag in tags), None)

    def end(self, tags: set[str], scope: set[str]) -> None:
        """Close the nearest open element of `tags`, and all in it, unless one of `scope` comes first."""
        if not any(self.inside[t] for t in tags):
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag in tags:
                while len(self.stack) > depth:
                    self.close()
                return
            if self.stack[depth].tag in scope:
                return

    def close(self) -> None:
        element = self.stack.pop()
        tag, flow, outer = element.tag, element.flow, self.stack[-1].flow
        if element.shown and tag == "pre":
            flow.end_line(as_is=True)
        self.inside[tag] -= 1
        if not element.shown or tag not in BLOCKS:
            return
        if flow is outer:
            self.block(flow, tag)
            return
        flow.end_line()
        lines = flow.lines
        if tag == "li":
            around = self.nearest("ul", "ol", "menu")
            mark = "- "
            if around and around.tag == "ol":
                mark, around.count = f"{around.count}. ", around.count + 1
            lines = [(mark if i == 0 else " " * len(mark)) + x if x or i == 0 else x for i, x in enumerate(lines)]
        elif tag == "blockquote":
            lines = ["  " + x if x else x for x in lines]
        elif tag in ("td", "th"):
            if table := self.nearest("table"):
                if not table.rows:
                    table.rows.append([])
                table.rows[-1].append((lines, element.span))
                return
        elif tag == "table":
            lines = lines + aligned(element.rows)
        if lines:
            outer.add(lines)
        outer.gap |= tag in SPACED

    def finish(self) -> str:
        while len(self.stack) > 1:
            self.close()
        flow = self.stack[0].flow
        flow.end_line()
        return "\n".join(flow.lines).strip("\n")


def aligned(rows: list[list[tuple[list[str], int]]]) -> list[str]:
    """Lines of a table whose columns begin at the same place in every row."""
    widths: list[int] = []
    for row in rows:
        column = 0
        for lines, span in row:
            widths += [0] * (column + span - len(widths))
            if span == 1:
                widths[column] = max([widths[column], *map(len, lines)])
            column += span
    out = []
    for row in rows:
        for i in range(max((len(lines) for lines, _ in row), default=0)):
            line, column = "", 0
            for lines, span in row:
                room = sum(widths[column:column + span]) + len(COLUMN_GAP) * (span - 1)
                line += (lines[i] if i < len(lines) else "").ljust(room) + COLUMN_GAP
                column += span
            out.append(line.rstrip())
    return out


def visible_text(html: str | None) -> str:
    """The text that a browser without scripts and style sheets shows; inline styles count."""
    html = (html or "").replace("\r\n", "\n")
    page, at = Page(), 0
    while at < len(html):
        token = TOKEN.search(html, at)
        start = token.start() if token else len(html)
        if start > at:
            page.text(unescape(html[at:start]))
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            page.end({tag}, {"table"} if tag not in ("table", "body", "html") else set())
            continue
        page.open(tag, token[3])
        if tag in RAW_TEXT:
            end = re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(html, at)
            stop = end.start() if end else len(html)
            if tag == "textarea":
                page.text(unescape(html[at:stop]))
            at = stop
    return page.finish()


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([visible_text(h.as_py()) for h in batch.column(2)], pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per input row: `page_id`, `url` and the page's visible `text`.

    Null and empty pages give an empty text; pages that break off in a tag or comment end there. Null
    ids and repeated rows pass through."""
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(_batches, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of all pages."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
