"""Files landed in a drop folder, stored as ``(path, size, modified_at, content)`` rows.

Spark's CSV reader binds columns by position across files and cannot read workbooks, so
files whose headers drift are decoded here instead: each file becomes rows of
``(path, format, row_pos, header, cells)`` where ``row_pos`` 0 is the header row. Decoding runs
on executors in ``mapInPandas`` (one file at a time, rows emitted in bounded batches);
everything after it - header binding, filters, joins, folds - is ordinary Spark.

Workbooks (``.xlsx``) are read with the standard library: the first worksheet's cell
values, with shared and inline strings, and sparse cells placed by their reference.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.session import ship_package

DECODED_SCHEMA = "path string, format string, row_pos long, header array<string>, cells array<string>"
BATCH_ROWS = 5000
BOM = "\ufeff"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def file_format(content: bytes) -> str:
    return "xlsx" if content[:2] == b"PK" else "csv"


def csv_records(content: bytes) -> Iterator[list[str | None]]:
    """Records of a CSV file (UTF-8, optional BOM, CRLF or LF, quoted fields); '' cells become None."""
    text = content.decode("utf-8", errors="replace")
    if text.startswith(BOM):
        text = text[1:]
    csv.field_size_limit(2**31 - 1)  # the module's own limit would refuse a long note
    for rec in csv.reader(io.StringIO(text, newline="")):
        if not rec:
            continue
        yield [c if c != "" else None for c in rec]


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def xlsx_records(content: bytes, sheet_name: str | None = None) -> Iterator[list[str | None]]:
    """Cell texts of a worksheet (the first, or the one named), row by row; empty cells become None."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        sheet = _sheet_path(z, names, sheet_name)
        root = ElementTree.fromstring(z.read(sheet))
        for row in root.iter(f"{{{_NS['m']}}}row"):
            cells: dict[int, str | None] = {}
            for pos, c in enumerate(row.findall("m:c", _NS)):
                ref = c.get("r")
                m = _REF.match(ref) if ref else None
                idx = _col_index(m.group(1)) if m else pos
                kind = c.get("t")
                if kind == "inlineStr":
                    val = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                else:
                    v = c.find("m:v", _NS)
                    val = v.text if v is not None else None
                    if kind == "s" and val is not None:
                        val = shared[int(val)]
                    elif kind == "b" and val is not None:
                        val = "TRUE" if val == "1" else "FALSE"
                cells[idx] = val if val != "" else None
            if cells:
                width = max(cells) + 1
                yield [cells.get(i) for i in range(width)]


def _sheet_path(z: zipfile.ZipFile, names: set[str], sheet_name: str | None = None) -> str:
    try:
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        sheets = wb.findall("m:sheets/m:sheet", _NS)
        matching = [sh for sh in sheets if sheet_name is None or sh.get("name") == sheet_name]
        if sheet_name is not None and not matching:
            raise KeyError(f"no worksheet named {sheet_name!r}")
        first = matching[0]
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        rid = first.get(_REL)
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    except (AttributeError, IndexError, ElementTree.ParseError):
        pass
    except KeyError:
        if sheet_name is not None:
            raise
    sheets = sorted(n for n in names if n.startswith("xl/worksheets/sheet"))
    return sheets[0]


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["path", "format", "row_pos", "header", "cells"]
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            content = bytes(content) if content is not None else b""
            fmt = file_format(content)
            records = xlsx_records(content) if fmt == "xlsx" else csv_records(content)
            buf = []
            header = None
            for i, rec in enumerate(records):
                if i == 0:
                    header = rec
                buf.append((path, fmt, i, header, rec))
                if len(buf) >= BATCH_ROWS:
                    yield pd.DataFrame(buf, columns=cols)
                    buf = []
            if buf:
                yield pd.DataFrame(buf, columns=cols)


def decode_files(files: DataFrame) -> DataFrame:
    """Rows of every file: (path, format, row_pos, header, cells); row_pos 0 is the header row.

    Each row carries its file's header, so binding cells to column names needs no join.
    """
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInPandas(_decode_batches, DECODED_SCHEMA)


def _decode_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        found = []
        for path, content in zip(pdf["path"], pdf["content"]):
            content = bytes(content) if content is not None else b""
            records = xlsx_records(content) if file_format(content) == "xlsx" else csv_records(content)
            found += [(path, record) for record in islice(records, 1)]
        yield pd.DataFrame(found, columns=["path", "header"])


def file_headers(files: DataFrame) -> DataFrame:
    """The header row of every file that has one: (path, header). Data rows are not decoded."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInPandas(_decode_headers, "path string, header array<string>")


def file_name(path: Column) -> Column:
    """The name of a file without its folder."""
    return F.element_at(F.split(path, "/"), -1)


def data_rows(decoded: DataFrame, lower: bool = False) -> DataFrame:
    """Data rows (row_pos > 0); ``lower`` lower-cases the header names."""
    rows = decoded.filter(F.col("row_pos") > 0)
    if lower:
        rows = rows.withColumn("header", F.transform("header", lambda x: F.lower(x)))
    return rows


def pick(header: str, names: list[str]) -> Column:
    """The cell under the first of ``names`` present in the row's header, else NULL.

    The choice is made per file (from its header), not per row.
    """
    expr = None
    for name in names:
        pos = F.array_position(F.col(header), F.lit(name))
        val = F.get(F.col("cells"), (pos - 1).cast("int"))
        expr = F.when(pos > 0, val) if expr is None else expr.when(pos > 0, val)
    return expr


def read_workbooks(files: DataFrame, sheet: str | None = None, skip: int = 0, columns: tuple[int, int] | None = None) -> DataFrame:
    """Rows of one worksheet of every workbook: ``(path, row_pos, cells)``.

    ``sheet`` names the worksheet (the first when None), the first ``skip`` rows are
    dropped, and ``columns`` = (first, last), 0-based and inclusive, keeps a column range.
    Decoding runs on executors, one workbook at a time.
    """
    ship_package(files.sparkSession)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = [(path, i, rec) for i, rec in enumerate(xlsx_records(bytes(content), sheet))]
                if rows:
                    yield pd.DataFrame(rows, columns=["path", "row_pos", "cells"])

    rows = files.select("path", "content").mapInPandas(decode, "path string, row_pos long, cells array<string>")
    rows = rows.filter(F.col("row_pos") >= skip)
    if columns is not None:
        first, last = columns
        rows = rows.withColumn("cells", F.slice("cells", first + 1, last - first + 1))
    return rows
