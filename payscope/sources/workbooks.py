"""Pay-in feeds delivered as Excel workbooks (.xlsx).

Workbooks are read as binary files and decoded on the executors, one file
at a time, with the standard library (an .xlsx file is a zip of XML parts).
Only the first sheet is used; its first row is a header and is skipped, and
the remaining rows bind to the pay-in fields by position. Each row becomes a
CSV line, so workbooks go through the same parser, type checks and
whole-file rejection as CSV feeds (:mod:`payscope.sources.feeds`).
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from payscope.sources.feeds import FEED_FIELDS

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Day zero of Excel's date serial numbers (1900 date system).
EXCEL_EPOCH = dt.datetime(1899, 12, 30)
TIME_FIELDS = {FEED_FIELDS.index("busi_date"), FEED_FIELDS.index("create_time")}
LINES_SCHEMA = "file_name string, line_no bigint, line string"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", NS)
    rid = sheet.get(f"{{{NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in root.findall("m:si", NS)]


def _cell_text(cell, strings: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{NS['m']}}}t"))
    v = cell.find("m:v", NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    return v.text


def _as_time_text(value: str) -> str:
    """Excel stores dates as day serial numbers; render them as feed text."""
    try:
        days = float(value)
    except ValueError:
        return value
    moment = EXCEL_EPOCH + dt.timedelta(days=days)
    return (moment + dt.timedelta(microseconds=500_000)).replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")


def workbook_rows(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as lists of cell texts, header row included."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for cell in row.findall("m:c", NS):
            cells[_column_index(cell.get("r"))] = _cell_text(cell, strings)
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _to_line(values: list[str | None]) -> str:
    out = io.StringIO()
    texts = []
    for i, v in enumerate(values):
        if v is not None and i in TIME_FIELDS:
            v = _as_time_text(v)
        texts.append("" if v is None else v)
    csv.writer(out, lineterminator="").writerow(texts)
    return out.getvalue()


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        names, numbers, lines = [], [], []
        for path, content in zip(batch["path"], batch["content"]):
            for i, values in enumerate(workbook_rows(bytes(content))[1:], start=1):
                names.append(path)
                numbers.append(i)
                lines.append(_to_line(values))
        yield pd.DataFrame({"file_name": names, "line_no": numbers, "line": lines})


def read_feed_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """First-sheet rows of the .xlsx workbooks under ``path`` as numbered CSV
    lines (file_name, line_no, line), ready for the feed loader. Files are
    decoded in parallel on the executors; a file is held whole by one task."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    return files.select("path", "content").mapInPandas(_decode, LINES_SCHEMA)
