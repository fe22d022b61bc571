"""Web pages as typed, ordered elements, in the layout of the dictionary's documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.session import ship_package

ELEMENTS = (
    "doc_id long, pos int, kind string, text string, heading_level int, font_size double, cells array<array<string>>"
)
#: Tags that begin and end a block of text. All others stand in the midst of it.
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset(("script", "style", "title", "template"))
#: Tags whose end may be left out, under the tags that end them within the same list or table.
ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "tfoot": {"td", "th", "tr", "thead", "tbody"},
}
OUTER = frozenset(("ul", "ol", "dl", "table"))
FONT_SIZE = re.compile(r"font-size\s*:\s*([0-9]*\.?[0-9]+)\s*(pt|px|em|rem|%)", re.IGNORECASE)
#: Points in a unit; the relative units go by the size around them.
POINTS = {"pt": 1.0, "px": 0.75}
PLAIN_SIZE = 12.0


class PageReader(HTMLParser):
    """Collects a page's elements while it keeps a stack of the tags that are open.

    A block of text ends where a block-level tag starts or ends. What kind it is, and in which font
    size it is set, follows from the tags open at its first letter.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, float | None]] = []
        self.elements: list[tuple] = []
        self.text: list[str] = []
        self.kind: tuple = ()
        self.rows: list[list[str]] | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append("\n")
            return
        if tag in BLOCKS:
            self.end_text()
            self.end_left_open(tag)
        if tag == "hr" and self.rows is None:
            self.elements.append(("rule", "", None, None, None))
        elif self.tables() == 0 and tag == "table":
            self.rows = []
        elif self.tables() == 1 and self.rows is not None:
            if tag == "tr":
                self.rows.append([])
            elif tag in ("td", "th"):
                self.rows = self.rows or [[]]
                self.rows[-1].append("")
        if tag not in VOID:
            self.open.append((tag, self.font_size(dict(attrs).get("style") or "")))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_text()
        places = [k for k, (name, _) in enumerate(self.open) if name == tag]
        if places and tag not in VOID:
            del self.open[places[-1] :]
        if tag == "table" and self.rows is not None and self.tables() == 0:
            self.end_table()

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] in HIDDEN:
            return
        if not self.kind and not data.isspace():
            blocks = [name for name, _ in self.open if name in HEADINGS or name in ("p", "li")]
            name = blocks[-1] if blocks else "p"
            size = self.open[-1][1] if self.open else None
            self.kind = ("heading", int(name[1]), size) if name in HEADINGS else ("list_item" if name == "li" else "paragraph", None, size)
        self.text.append(re.sub(r"\s", " ", data))

    def tables(self) -> int:
        return sum(name == "table" for name, _ in self.open)

    def font_size(self, style: str) -> float | None:
        around = self.open[-1][1] if self.open else None
        found = FONT_SIZE.search(style)
        if not found:
            return around
        size, unit = float(found[1]), found[2].lower()
        return size * POINTS[unit] if unit in POINTS else size / (100 if unit == "%" else 1) * (around or PLAIN_SIZE)

    def end_left_open(self, tag: str) -> None:
        """End what a block-level ``tag`` ends: an open paragraph or heading, and the items or cells before it."""
        for k in reversed(range(len(self.open))):
            if self.open[k][0] == "p" or self.open[k][0] in HEADINGS:
                del self.open[k:]
        for k in reversed(range(len(self.open))):
            if self.open[k][0] in OUTER:
                break
            if self.open[k][0] in ENDED_BY.get(tag, ()):
                del self.open[k:]

    def end_text(self) -> None:
        lines = [" ".join(line.split()) for line in "".join(self.text).split("\n")]
        text, kind = "\n".join(lines).strip("\n"), self.kind
        self.text, self.kind = [], ()
        if not text:
            return
        if self.rows is None:
            self.elements.append((kind[0], text, kind[1], kind[2], None))
        elif self.rows and self.rows[-1]:
            self.rows[-1][-1] = f"{self.rows[-1][-1]}\n{text}".strip("\n")

    def end_table(self) -> None:
        self.elements.append(("table", None, None, None, self.rows))
        self.rows = None

    def close(self) -> None:
        super().close()
        self.end_text()
        if self.rows is not None:
            self.end_table()


def read_page(html: str | None) -> list[tuple]:
    """Kind, text, heading level, font size and cells of each element of a page."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    return reader.elements


def html_elements(pages: DataFrame) -> DataFrame:
    """Headings, paragraphs, list items, tables and rules of raw web pages, in their order.

    ``pages`` has ``page_id`` and ``html``. End tags may be left out where HTML allows it. Text that
    stands in no paragraph, as straight in a ``div``, is a paragraph. Lines end at ``<br>`` only;
    other white space is one space. Blocks without text, scripts and comments give nothing. A
    table inside a cell is text of that cell. A null or empty page has no elements.
    """
    ship_package(pages.sparkSession)
    return pages.select(F.col("page_id").cast("long").alias("doc_id"), "html").mapInArrow(_read, ELEMENTS)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("kind", "text", "heading_level", "font_size", "cells")
    types = (pa.string(), pa.string(), pa.int32(), pa.float64(), pa.list_(pa.list_(pa.string())))
    for batch in batches:
        for doc_id, html in zip(batch.column("doc_id").to_pylist(), batch.column("html").to_pylist(), strict=True):
            elements = read_page(html)
            columns = list(zip(*elements, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_id] * len(elements), pa.int64()), pa.array(range(len(elements)), pa.int32()), *map(pa.array, columns, types)],
                ["doc_id", "pos", *names],
            )
