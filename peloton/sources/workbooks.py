"""Spreadsheet workbooks (.xlsx) to the cells table.

Spark has no Excel source, so a folder of workbooks is read with the
binaryFile source and every file is decoded inside its task (an .xlsx file is
a zip of XML parts and cannot be split). Sheets are decoded as a stream, row by
row, so a task holds one workbook's shared texts and a few thousand cells
beside the packed files that Spark hands it. All layout logic stays in the
DataFrame operators of peloton.operators.sheets; this reader only turns stored
cells into rows.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from itertools import islice
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from peloton.schemas import CELLS
from peloton.session import ship_with_tasks

ship_with_tasks(__name__)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"
# Built-in number formats that show a date, and those that show only a time.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 22}
_TIME_FORMAT_IDS = {18, 19, 20, 21, 45, 46, 47}
_REF = re.compile(r"([A-Z]+)([0-9]+)")
CELLS_PER_BATCH = 10_000


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(node: ET.Element) -> str:
    """Plain or formatted text; reading aids beside the text are left out."""
    parts = (*node.iterfind(f"{_MAIN}t"), *node.iterfind(f"{_MAIN}r/{_MAIN}t"))
    return "".join(t.text or "" for t in parts)


def _elements(zf: zipfile.ZipFile, part: str, tag: str) -> Iterator[ET.Element]:
    """The elements of one kind in an XML part, each dropped from memory once the next is asked for."""
    with zf.open(part) as stream:
        open_ = []
        for event, node in ET.iterparse(stream, events=("start", "end")):
            if event == "start":
                open_.append(node)
                continue
            open_.pop()
            if node.tag == _MAIN + tag:
                yield node
                if open_:
                    open_[-1].clear()


def _time_styles(zf: zipfile.ZipFile) -> dict[int, bool]:
    """Cell styles whose number format shows a time; True where it shows no date, so that days count as hours."""
    if "xl/styles.xml" not in zf.namelist():
        return {}
    root = ET.fromstring(zf.read("xl/styles.xml"))
    shown = dict.fromkeys(_DATE_FORMAT_IDS, False) | dict.fromkeys(_TIME_FORMAT_IDS, True)
    for f in root.iterfind(f"{_MAIN}numFmts/{_MAIN}numFmt"):
        # Quoted words and colours or languages in brackets are no format letters; [h] and its like are.
        code = re.sub(r'"[^"]*"|\\.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', "", f.get("formatCode", "").lower())
        if re.search("[hs]", code):
            shown[int(f.get("numFmtId"))] = not re.search("[dy]", code)
    formats = (int(xf.get("numFmtId", "0")) for xf in root.iterfind(f"{_MAIN}cellXfs/{_MAIN}xf"))
    return {i: shown[fid] for i, fid in enumerate(formats) if fid in shown}


def _render_number(text: str) -> str:
    v = float(text)
    return str(int(v)) if v.is_integer() else repr(v)


def _render_time(text: str, elapsed: bool) -> str:
    """A number of days as H:MM:SS: all its hours if it is elapsed time, else the time of day."""
    seconds = round(float(text) * 86400)
    if not elapsed:
        seconds %= 86400
    sign, seconds = "-" * (seconds < 0), abs(seconds)
    return f"{sign}{seconds // 3600}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def _value_of(cell: ET.Element, shared: list[str], time_styles: dict[int, bool]) -> tuple[str | None, str]:
    """Value and kind of a stored cell."""
    written, stored = cell.get("t", "n"), cell.findtext(f"{_MAIN}v")
    if written == "inlineStr":
        inline = cell.find(f"{_MAIN}is")
        return ("" if inline is None else _text_of(inline)), "text"
    if not stored:
        return None, "blank"
    if written == "s":
        return shared[int(stored)], "text"
    if written in ("str", "e"):
        return stored, "text"
    if written == "b":
        return ("TRUE" if stored == "1" else "FALSE"), "text"
    style = int(cell.get("s", "0"))
    if style in time_styles:
        return _render_time(stored, time_styles[style]), "time"
    return _render_number(stored), "number"


def workbook_cells(content: bytes) -> Iterator[tuple[str, int, int, str | None, str]]:
    """Every stored cell of every sheet of one workbook as (sheet, row, col, value, kind), row by row.

    Rows and cells that do not state their place follow the one before them.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = [_text_of(si) for si in _elements(zf, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in zf.namelist() else []
    time_styles = _time_styles(zf)
    links = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")).iter(f"{{{_PKG_REL}}}Relationship")
    targets = {r.get("Id"): r.get("Target") for r in links}
    for sheet in ET.fromstring(zf.read("xl/workbook.xml")).iterfind(f"{_MAIN}sheets/{_MAIN}sheet"):
        target = targets[sheet.get(f"{{{_REL_NS}}}id")]
        row = 0
        for line in _elements(zf, posixpath.normpath(posixpath.join("/xl", target)).lstrip("/"), "row"):
            row, col = int(line.get("r", row + 1)), 0
            for cell in line.iterfind(f"{_MAIN}c"):
                place = cell.get("r")
                col = _col_number(_REF.fullmatch(place).group(1)) if place else col + 1
                yield sheet.get("name"), row, col, *_value_of(cell, shared, time_styles)


def _without_scheme(path: str) -> str:
    return re.sub(r"^file:/*", "/", path).rstrip("/")


def _decoder(root: str):
    prefix = _without_scheme(root) + "/"
    schema = pa.schema([("file", pa.string()), ("sheet", pa.string()), ("row", pa.int32()), ("col", pa.int32()),
                        ("value", pa.string()), ("kind", pa.string())])

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                local = _without_scheme(path.as_py())
                file = local[len(prefix):] if local.startswith(prefix) else posixpath.basename(local)
                cells = workbook_cells(content.as_py())
                while some := list(islice(cells, CELLS_PER_BATCH)):
                    columns = [[file] * len(some), *zip(*some, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return decode


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """All stored cells of every .xlsx workbook below a folder, file paths relative to it.

    Whole numbers render without a decimal part; numbers in a time format as
    H:MM:SS, with more than 24 hours where the format shows no date; stored blank
    cells as a null value of kind 'blank'. Spark hands workbooks to a task in
    batches of at most `spark.sql.execution.arrow.maxBytesPerBatch`, or one by one
    where they are larger.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    return files.mapInArrow(_decoder(folder), CELLS)
