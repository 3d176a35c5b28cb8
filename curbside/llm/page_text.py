"""Visible text of web pages, laid out as a reader sees it.

A tree builder follows the tags, with the end tags that HTML lets authors leave
out, and drops what no reader sees. Blocks stand on lines of their own, list items
get their marks and indents, and the cells of a table line up in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
UNSEEN = {"head", "script", "style", "template", "noscript", "title", "iframe", "object", "svg", "datalist", "audio", "video"}
#: Any other start tag, or text, ends an open head.
IN_HEAD = {"title", "meta", "link", "style", "script", "base", "template", "noscript", "basefont", "bgsound", "noframes"}
#: Blocks with an empty line around them, and those without.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}
BLOCKS = SPACED | {"address", "article", "aside", "body", "caption", "dd", "details", "div", "dt", "fieldset", "figcaption",
                   "footer", "form", "header", "html", "legend", "li", "main", "nav", "option", "section", "summary",
                   "tbody", "td", "tfoot", "th", "thead", "tr"}
#: A start tag ends these open elements, up to the nearest element that holds them.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "body": ({"head"}, {"html"})}
ENDS |= {part: ({"tr", "td", "th", "thead", "tbody", "tfoot"}, {"table"}) for part in ("thead", "tbody", "tfoot")}
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Element:
    tag: str
    hidden: bool
    lines: list[str]
    rows: list[list[str]] = field(default_factory=list)
    items: int = 0


class Layout(HTMLParser):
    """Renders each element when it ends, so depth costs no recursion."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, [])]
        self.depths = Counter()  # open elements of each tag
        self.line: list[str] = []
        self.kept_space = 0

    def _end_line(self, empty: bool = False) -> None:
        lines = self.open[-1].lines
        text = "".join(self.line)
        self.line = []
        if self.kept_space:
            lines += text.strip("\n").split("\n") if text.strip() else []
        elif text := " ".join(text.split()):
            lines.append(text)
        if empty and lines and lines[-1]:
            lines.append("")

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._close(len(self.open) - 1)
        if self.open[-1].hidden:
            return
        if self.open[-1].tag == "textarea" and not self.kept_space:
            *lines, data = data.split("\n")
            for line in lines:
                self.line.append(line)
                self._end_line()
        self.line.append(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        if tag in ENDS:
            self._end_open(*ENDS[tag])
        elif tag in BLOCKS:
            self._end_open({"p"}, BLOCKS - {"p"})
        if tag == "br":
            self._end_line() if not self.kept_space else self.line.append("\n")
        elif tag in BLOCKS and not self.open[-1].hidden:
            self._end_line(tag in SPACED and len(self.open[-1].lines) > 0)
        if tag in VOID:
            return
        given = dict(attrs)
        hidden = self.open[-1].hidden or tag in UNSEEN or "hidden" in given or bool(HIDDEN.search(given.get("style") or ""))
        own = tag in ("li", "td", "th", "table", "blockquote", "dd")
        if tag == "li":
            self.open[-1].items += 1
        start = given.get("start") or ""
        before = int(start) - 1 if tag == "ol" and re.fullmatch(r"-?[0-9]{1,9}", start) else 0
        self.open.append(Element(tag, hidden, [] if own else self.open[-1].lines, items=before))
        self.depths[tag] += 1
        self.kept_space += tag == "pre"

    def _end_open(self, tags: set[str], within: set[str]) -> None:
        if not any(self.depths[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in within:
                break
            if self.open[depth].tag in tags:
                last = depth
                while last > 1 and self.open[last - 1].tag in tags:
                    last -= 1
                self._close(last)
                break

    def handle_endtag(self, tag: str) -> None:
        if not self.depths[tag]:
            return None
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                return self._close(depth)
            if self.open[depth].tag in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                return None  # a cell keeps to itself what it ends wrongly
        return None

    def _close(self, depth: int) -> None:
        while len(self.open) > depth:
            done = self.open[-1]
            if done.tag in BLOCKS and not done.hidden:
                self._end_line()
            self.open.pop()
            self.depths[done.tag] -= 1
            self.kept_space -= done.tag == "pre"
            if not done.hidden:
                self._place(done, self.open[-1])

    def _place(self, done: Element, parent: Element) -> None:
        lines = done.lines
        while lines is not parent.lines and lines and not lines[-1]:
            lines.pop()
        if done.tag == "li":
            mark = f"{parent.items}. " if parent.tag == "ol" else "- "
            parent.lines += [(mark if i == 0 else " " * len(mark)) + x if x else x for i, x in enumerate(lines)]
        elif done.tag in ("dd", "blockquote"):
            parent.lines += ["  " + x if x else x for x in lines]
        elif done.tag in ("td", "th", "tr"):
            table = next((e for e in reversed(self.open) if e.tag == "table"), None)
            if table is None:
                parent.lines += lines if done.tag != "tr" else []
            elif done.tag == "tr":
                table.items = 0
            else:
                if not table.items:
                    table.rows.append([])
                table.items = 1
                table.rows[-1].append(" ".join(filter(None, lines)))
        elif done.tag == "table":
            columns = max(map(len, done.rows), default=0)
            widths = [max((len(r[c]) for r in done.rows if c < len(r)), default=0) for c in range(columns)]
            parent.lines += lines + ["  ".join(x.ljust(w) for x, w in zip(r, widths, strict=False)).rstrip() for r in done.rows]
        if done.tag in SPACED and parent.lines and parent.lines[-1]:
            parent.lines.append("")


def rendered(html: str) -> str:
    layout = Layout()
    layout.feed(html)
    layout.close()
    layout._close(1)
    layout._end_line()
    return "\n".join(layout.open[0].lines).strip("\n")


def visible_text(html: Column) -> Column:
    """The laid-out visible text of a page; empty for NULL and empty pages."""
    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pd.Series([rendered(p) if p else "" for p in pages], dtype=object)
    return run(html.cast("string"))


def extract(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id_col, text``: one row per page, whatever its id; repeated rows are
    rendered each for itself, and other columns are ignored."""
    return pages.select(id_col, visible_text(F.col(html_col)).alias("text"))
