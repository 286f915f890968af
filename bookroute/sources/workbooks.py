"""Reading landed .xlsx workbooks: the first sheet, row 1 as header, all cells
as text.

Spark hands the files to ``mapInPandas`` tasks, which parse them one by one, so
workbooks are read in parallel; a single workbook cannot be split.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of workbooks that one batch hands to a Python worker.
BATCH_BYTES = 16 << 20
# What a damaged or foreign file raises while it is parsed.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, NotImplementedError,
              RuntimeError, LookupError, ValueError, ArithmeticError)
# Built-in number formats that show a date or a time of day.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), 45, 47, *range(50, 59)}
_RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_STRICT_RELATION = "{http://purl.oclc.org/ooxml/officeDocument/relationships}id"


def _shows_date(code: str) -> bool:
    """Whether a number format has date or time parts outside quoted text.
    Formats of elapsed time, such as ``[h]:mm``, show a duration instead."""
    if re.search(r"\[(h+|m+|s+)\]", code, re.I):
        return False
    return bool(re.search(r"[dmyhs]", re.sub(r'"[^"]*"|\\.|_.|\*.|\[[^\]]*\]|General', "", code.split(";")[0]), re.I))


def _number_text(value: str) -> str:
    """A stored number as a plain decimal, whole ones without a point."""
    if re.fullmatch(r"-?\d+", value):
        return str(int(value))
    text = format(Decimal(repr(float(value))), "f")
    text = text.rstrip("0").rstrip(".") if "." in text else text
    return "0" if text == "-0" else text


def _date_text(value: str, first_1904: bool) -> str:
    """A stored day number as a timestamp, rounded to the second."""
    days = float(value)
    # The 1900 calendar counts a 29 February 1900, so earlier days lie one further on.
    start = datetime(1904, 1, 1) if first_1904 else datetime(1899, 12, 30 if days >= 60 else 31)
    return (start + timedelta(seconds=round(days * 86400))).isoformat(" ")


class Workbook:
    """The sheets of an .xlsx file in workbook order."""

    def __init__(self, content: bytes):
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        book = self._xml("xl/workbook.xml")
        parts = {r.get("Id"): r for r in self._xml("xl/_rels/workbook.xml.rels")}

        def path(part: ElementTree.Element) -> str:
            return posixpath.normpath(posixpath.join("/xl", part.get("Target"))).lstrip("/")

        listed = [(s.get("name"), parts[s.get(_RELATION) or s.get(_STRICT_RELATION)]) for s in book.iterfind("{*}sheets/{*}sheet")]
        self.sheets = [(name, path(p)) for name, p in listed if p.get("Type").endswith("/worksheet")]
        other = {p.get("Type").rsplit("/", 1)[-1]: path(p) for p in parts.values()}
        self._texts = [self._text(si) for si in self._xml(other["sharedStrings"])] if "sharedStrings" in other else []
        self._dates = self._date_styles(self._xml(other["styles"])) if "styles" in other else set()
        properties = book.find("{*}workbookPr")
        self._first_1904 = properties is not None and properties.get("date1904") in ("1", "true")

    def _xml(self, path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._zip.read(path))

    @staticmethod
    def _text(item: ElementTree.Element) -> str:
        """A text with its formatted runs joined; reading aids are left out."""
        return "".join(t.text or "" for t in [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")])

    @staticmethod
    def _date_styles(styles: ElementTree.Element) -> set[str]:
        own = {f.get("numFmtId"): _shows_date(f.get("formatCode")) for f in styles.iterfind("{*}numFmts/{*}numFmt")}
        used = [x.get("numFmtId", "0") for x in styles.iterfind("{*}cellXfs/{*}xf")]
        return {str(i) for i, n in enumerate(used) if own.get(n, int(n) in _DATE_FORMATS)}

    def rows(self, path: str) -> Iterator[list[str | None]]:
        """All rows from sheet row 1 on, each from column A on; rows that the file
        leaves out are empty lists."""
        at = 0
        with self._zip.open(path) as sheet:
            for _, row in ElementTree.iterparse(sheet):
                if not row.tag.endswith("}row"):
                    continue
                number = int(row.get("r") or at + 1)
                yield from ([] for _ in range(at + 1, number))
                at = number
                cells: list[str | None] = []
                for c in row.iterfind("{*}c"):
                    if ref := c.get("r"):
                        cells += [None] * (_column(ref) - len(cells))
                    cells.append(self._cell(c))
                yield cells
                row.clear()

    def _cell(self, c: ElementTree.Element) -> str | None:
        kind, value = c.get("t", "n"), c.findtext("{*}v")
        if kind == "inlineStr":
            inline = c.find("{*}is")
            return None if inline is None else self._text(inline)
        if kind == "e" or not value:
            return None
        if kind == "s":
            return self._texts[int(value)]
        if kind == "d":
            return datetime.fromisoformat(value).replace(tzinfo=None, microsecond=0).isoformat(" ")
        if kind != "n":
            return value
        return _date_text(value, self._first_1904) if c.get("s") in self._dates else _number_text(value)


def _column(ref: str) -> int:
    """Columns to the left of a cell such as ``AB12``."""
    n = 0
    for letter in re.match(r"[A-Z]+", ref).group():
        n = n * 26 + ord(letter) - 64
    return n - 1


def read_xlsx(content: bytes) -> list[list[str | None]]:
    """Rows of all sheets in workbook order, cells as text or None."""
    book = Workbook(content)
    return [row for _, path in book.sheets for row in book.rows(path)]


def first_sheet(content: bytes | None) -> tuple[str | None, list[list[str | None]]]:
    """Name and rows of the first sheet, up to the last row and cell with a value.
    Empty texts count as no value. The name is None if the file cannot be read."""
    try:
        book = Workbook(content or b"")
        name, path = book.sheets[0]
        rows = []
        for cells in book.rows(path):
            cells = [c or None for c in cells]
            while cells and cells[-1] is None:
                cells.pop()
            rows.append(cells)
    except UNREADABLE:
        return None, []
    while rows and not rows[-1]:
        rows.pop()
    return name, rows


def parse_workbooks(files: DataFrame, key: str) -> DataFrame:
    """Rows of each file's first sheet. ``files`` has the column ``key`` and ``content``.

    Returns ``key``, ``row_no`` (0 for the header, empty rows counted),
    ``sheet_name`` and ``cells``. A file without rows gives one row with a null
    ``row_no``; if the file cannot be read, its ``sheet_name`` is null too."""
    files.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch[key], batch["content"], strict=True):
                name, rows = first_sheet(content)
                yield pd.DataFrame({key: [file] * max(len(rows), 1),
                                    "row_no": pd.array(range(len(rows)) if rows else [None], "Int32"),
                                    "sheet_name": pd.Series([name] * max(len(rows), 1), dtype=object),
                                    "cells": pd.Series(rows or [None], dtype=object)})

    kind = files.schema[key].dataType.simpleString()
    return files.select(key, "content").mapInPandas(parse, f"{key} {kind}, row_no int, sheet_name string, cells array<string>")


def read_workbooks(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Headers and data rows of every .xlsx under ``path``.

    Returns ``(headers, rows)``: one row per file (file_path, header) and one
    per data row (file_path, row_no from 1, cells), ready to be joined to the
    landing metadata on file_path."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(path)
    parsed = parse_workbooks(files.select(F.col("path").alias("file_path"), "content"), "file_path")
    headers = parsed.where("row_no = 0").select("file_path", F.col("cells").alias("header"))
    return headers, parsed.where("row_no > 0").select("file_path", "row_no", "cells")
