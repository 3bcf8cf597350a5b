"""Text of web pages as a reader sees it.

A tree is built from the markup, closing elements whose end tags may be left
out; hidden parts are skipped; the rest is laid out as lines: blocks apart,
list items marked and indented, table cells in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources import read_table

#: A quote holds a value together only right after an equals sign; any other one is a character like the rest.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|"
    r"<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+|[^>=])*+)(?:>|\Z)", re.S)
_SPACES = re.compile(r"[ \t\n\r\f\xa0]+")
_ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]*+)))?")
_MAY_HIDE = re.compile(r"hidden|style", re.I)
_HIDING_STYLE = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold text, not markup, up to their own end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
NEVER_SHOWN = frozenset("head script style template noscript title iframe noembed noframes datalist".split())
IN_HEAD = frozenset("base link meta title style script noscript template".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table ul".split())
#: Blocks with an empty line before and after.
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split())
_ROWS = frozenset("thead tbody tfoot tr td th caption".split())
#: What a start tag closes when it is still open, and the elements that such closing never crosses.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr", "caption"}, {"table"}),
    "thead": (_ROWS, {"table"}), "tbody": (_ROWS, {"table"}), "tfoot": (_ROWS, {"table"}),
}
_WALLS = frozenset({"table", "td", "th", "button"})
#: Elements nested deeper than this become siblings, as in browsers; their text stays.
_DEEPEST = 200
#: Columns of a table are padded up to this width; longer cells are written out and push the next one along.
_WIDEST = 60


class Element:
    __slots__ = ("tag", "shown", "inside")

    def __init__(self, tag: str, shown: bool = True):
        self.tag, self.shown, self.inside = tag, shown, []


def hides(attributes: str) -> bool:
    """Whether the attributes of a start tag hide its element: one named hidden, or the style."""
    if not _MAY_HIDE.search(attributes):
        return False
    named: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(attributes):
        named.setdefault(name.lower(), "".join(values))
    return "hidden" in named or bool(_HIDING_STYLE.search(unescape(named.get("style", ""))))


def parse(html: str) -> Element:
    """The tree of a page, however incomplete its markup."""
    root = Element("html")
    open_ = [root]

    def close(tags: set[str] | frozenset[str], walls: set[str] | frozenset[str]) -> None:
        """End the outermost open element among ``tags`` on this side of the nearest wall."""
        found = None
        for i in range(len(open_) - 1, 0, -1):
            if open_[i].tag in tags:
                found = i
            elif open_[i].tag in walls:
                break
        if found:
            del open_[found:]

    at = 0
    while match := _TAG.search(html, at):
        if match.start() > at:
            open_[-1].inside.append(unescape(html[at:match.start()]))
        at = match.end()
        ending, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if ending:
            if tag not in VOID:
                for i in range(len(open_) - 1, 0, -1):
                    if open_[i].tag == tag:
                        del open_[i:]
                        break
                    if open_[i].tag in _WALLS and tag not in _ROWS and tag != "table":
                        break
            continue
        if open_[-1].tag == "head" and tag not in IN_HEAD:
            open_.pop()
        if tag in BLOCKS:
            close({"p"}, _WALLS)
        if tag in _CLOSES:
            close(*_CLOSES[tag])
        element = Element(tag, tag not in NEVER_SHOWN and not hides(attributes))
        open_[-1].inside.append(element)
        if tag in RAW:
            end = re.compile(f"</{tag}(?=[\\s/>])[^>]*>?", re.I).search(html, at)
            element.inside.append(unescape(html[at:end.start() if end else len(html)]))
            at = end.end() if end else len(html)
        elif tag not in VOID and len(open_) < _DEEPEST:
            open_.append(element)
    open_[-1].inside.append(unescape(html[at:]))
    return root


class Page:
    """Lines laid out so far, the unfinished last line, and whether an empty line is due."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def end_line(self, always: bool = False) -> None:
        text = _SPACES.sub(" ", "".join(self.line)).strip(" ")
        self.line.clear()
        if text or always:
            self.add([text])

    def add(self, lines: list[str]) -> None:
        if lines:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.lines += lines

    def flow(self, element: Element) -> None:
        """Lay out what is inside an element."""
        number = 0
        for part in element.inside:
            if isinstance(part, str):
                self.line.append(part)
            elif not part.shown:
                continue
            elif part.tag == "br":
                self.end_line(always=True)
            elif part.tag in BLOCKS or part.tag in _ROWS:
                self.end_line()
                self.gap |= part.tag in SPACED
                if part.tag == "li":
                    number += 1
                    mark = f"{number}. " if element.tag == "ol" else "- "
                    self.add([((" " * len(mark) if i else mark) + line).rstrip() for i, line in enumerate(lay_out(part))])
                elif part.tag == "table":
                    self.add(table_lines(part))
                elif part.tag == "pre":
                    self.add(plain_text(part).strip("\n").split("\n"))
                elif part.tag in ("blockquote", "dd"):
                    self.add([("  " + line).rstrip() for line in lay_out(part)])
                else:
                    self.flow(part)
                    self.end_line()
                self.gap |= part.tag in SPACED
            else:
                self.flow(part)


def lay_out(element: Element) -> list[str]:
    """The lines of one element by itself."""
    page = Page()
    page.flow(element)
    page.end_line()
    return page.lines


def plain_text(element: Element) -> str:
    """Visible text with its own line breaks."""
    return "".join(p if isinstance(p, str) else "\n" if p.tag == "br" else plain_text(p) for p in element.inside
                   if isinstance(p, str) or p.shown)


def table_lines(table: Element) -> list[str]:
    """A table with its cells lined up in columns; what stands outside its cells comes first."""
    rows: list[list[list[str]]] = []
    outside = Element("div")

    def gather(part: Element) -> None:
        for inner in part.inside:
            if isinstance(inner, str) or inner.tag not in _ROWS:
                outside.inside.append(inner)
            elif inner.shown and inner.tag in ("td", "th"):
                if not rows or part.tag != "tr":
                    rows.append([])
                rows[-1].append(lay_out(inner))
            elif inner.shown and inner.tag == "caption":
                outside.inside += [inner, Element("br")]
            elif inner.shown:
                if inner.tag == "tr":
                    rows.append([])
                gather(inner)

    gather(table)
    widths = [min(_WIDEST, max((len(line) for row in rows if i < len(row) for line in row[i]), default=0)) for i in range(max(map(len, rows), default=0))]
    lines = [line for line in lay_out(outside) if line]
    for row in rows:
        for i in range(max(map(len, row), default=0)):
            lines.append("  ".join((cell[i] if i < len(cell) else "").ljust(w) for cell, w in zip(row, widths, strict=False)).rstrip())
    return lines


def page_text(html: str | None) -> str:
    """All visible text of a page. Null and empty pages have none; text without markup is kept as it reads."""
    return "\n".join(lay_out(parse(html))).strip("\n") if html else ""


def extract_text(pages: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """Add the visible text of every whole page, replacing a column of that name."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([page_text(page) for page in batch], dtype=object)

    return pages.withColumn(output, extract(F.col(html)))


def page_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visible text of all pages."""
    return extract_text(read_table(spark, source_dir, "pages")).select("page_id", "url", "text")
