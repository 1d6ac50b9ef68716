"""XLSX workbooks read on the executors.

Spark has no Excel source, so each workbook file (a ZIP of XML parts) is read
with ``binaryFile`` and parsed in ``mapInPandas`` with ``zipfile`` and a
streaming ``iterparse`` over the sheet: shared and inline strings, numbers,
booleans and date serials (by the cell's number format).  Every cell comes
out as text.  A workbook is one task; rows are handed back in Arrow batches.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalflow.session import ship_package

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_BATCH_ROWS = 5000

ROW_SCHEMA = T.StructType(
    [
        T.StructField("arquivo", T.StringType()),
        T.StructField("linha", T.IntegerType()),
        T.StructField("celulas", T.ArrayType(T.StringType())),
    ]
)


def read_workbook_files(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """One row per workbook file: ``(path, content)``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem: ET.Element) -> str:
    return "".join(t.text or "" for t in elem.iter(f"{_NS}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{_NS}si")]


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = set()
    for nf in root.iter(f"{_NS}numFmt"):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "")).lower()
        if re.search(r"[dmyhs]", code):
            custom.add(int(nf.get("numFmtId")))
    out = set()
    xfs = root.find(f"{_NS}cellXfs")
    if xfs is not None:
        for i, xf in enumerate(xfs.findall(f"{_NS}xf")):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or fid in custom:
                out.add(i)
    return out


def _sheet_path(zf: zipfile.ZipFile, sheet: str | None) -> str | None:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = list(wb.iter(f"{_NS}sheet"))
    chosen = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        return None
    rid = chosen.get(f"{_REL_NS}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return None


def _serial_to_text(value: str) -> str:
    serial = float(value)
    moment = dt.datetime(1899, 12, 30) + dt.timedelta(days=serial)
    moment = moment.replace(microsecond=0) if abs(serial * 86400 - round(serial * 86400)) < 1e-3 else moment
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _cell_text(c: ET.Element, shared: list[str], dates: set[int]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(f"{_NS}is")
        return _text_of(node) if node is not None else None
    v = c.find(f"{_NS}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if kind == "n" and int(c.get("s", "0")) in dates:
        try:
            return _serial_to_text(v.text)
        except (ValueError, OverflowError):
            return v.text
    return v.text


def sheet_rows(content: bytes, sheet: str | None = None) -> Iterator[tuple[int, dict[int, str]]]:
    """``(sheet row number, {column index: text})`` for each row of the sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        path = _sheet_path(zf, sheet)
        if path is None:
            return
        shared = _shared_strings(zf)
        dates = _date_styles(zf)
        with zf.open(path) as stream:
            next_row, rows = 1, None
            for event, elem in ET.iterparse(stream, events=("start", "end")):
                if event == "start":
                    rows = elem if elem.tag == f"{_NS}sheetData" else rows
                    continue
                if elem.tag != f"{_NS}row":
                    continue
                r = int(elem.get("r", next_row))
                next_row = r + 1
                cells = {}
                for pos, c in enumerate(elem.findall(f"{_NS}c")):
                    ref = c.get("r")
                    idx = _col_index(ref) if ref else pos
                    text = _cell_text(c, shared, dates)
                    if text is not None and text != "":
                        cells[idx] = text
                yield r, cells
                # The sheet would keep even emptied rows.
                rows.clear()


def _workbook_rows(skip: frozenset[str], titled: frozenset[str], sheet: str | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = os.path.basename(str(path))
                if name in skip:
                    continue
                header_at = 2 if name in titled else 1
                rows, header_row = [], None
                for r, cells in sheet_rows(bytes(content), sheet):
                    if r < header_at:
                        continue
                    values = [cells.get(i) for i in range(max(cells) + 1)] if cells else []
                    if header_row is None:
                        header_row = r
                        rows.append((name, 0, values))
                    elif values:
                        rows.append((name, r - header_row, values))
                    if len(rows) >= _BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=ROW_SCHEMA.names)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=ROW_SCHEMA.names)

    return run


def workbook_rows(
    files: DataFrame,
    skip_files: tuple[str, ...] = (),
    title_files: tuple[str, ...] = (),
    sheet: str | None = None,
) -> DataFrame:
    """``(arquivo, linha, celulas)`` for every workbook file: ``linha`` 0 is the header row.

    ``skip_files`` are not read; in ``title_files`` the header is the second
    row.  ``linha`` numbers data rows by their position below the header.
    Each row's ``celulas`` run from the first column to its own last
    non-empty cell (empty cells are null); rows with no cell are dropped.
    Widths are settled in Spark by :func:`fit_to_width`.
    """
    ship_package(files.sparkSession)
    fn = _workbook_rows(frozenset(skip_files), frozenset(title_files), sheet)
    return files.mapInPandas(fn, ROW_SCHEMA)


def fit_to_width(cells: Column, width: Column) -> Column:
    """Pad with nulls or cut ``cells`` to exactly ``width`` entries."""
    padded = F.concat(cells, F.array_repeat(F.lit(None).cast("string"), width))
    return F.slice(padded, 1, width)
