"""Downloaded archives and workbooks, opened where their rows lie.

Both readers take a table of ``path`` and ``content`` (the file's bytes), such
as a landed table or a ``binaryFile`` scan, and unpack it on the executors.
A file is read through once before its first row is given out, so a broken
download gives no rows at all rather than some; rows leave in small batches.
``faults`` names the files that were left out. Null paths stay null, null
contents count as unreadable, and an empty table gives no rows.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyline.sources.releases import TITLES

BATCH_ROWS = 10_000
DATA_FILES = ("lfs", "approvals-by-region")
RELEASE_COLUMNS = [
    "series_reference", "period", "data_value", "suppressed", "status", "units", "magnitude", "subject",
    "group_name", *TITLES,
]
# Number formats that workbooks name by number only.
BUILT_IN_FORMATS = {
    0: "General", 1: "0", 2: "0.00", 3: "#,##0", 4: "#,##0.00", 9: "0%", 10: "0.00%", 11: "0.00E+00",
    12: "# ?/?", 13: "# ??/??", 14: "mm-dd-yy", 15: "d-mmm-yy", 16: "d-mmm", 17: "mmm-yy", 18: "h:mm AM/PM",
    19: "h:mm:ss AM/PM", 20: "h:mm", 21: "h:mm:ss", 22: "m/d/yy h:mm", 37: "#,##0 ;(#,##0)",
    38: "#,##0 ;[Red](#,##0)", 39: "#,##0.00;(#,##0.00)", 40: "#,##0.00;[Red](#,##0.00)", 45: "mm:ss",
    46: "[h]:mm:ss", 47: "mmss.0", 48: "##0.0E+0", 49: "@",
}
BROKEN = (zipfile.BadZipFile, zlib.error, EOFError, ElementTree.ParseError, LookupError, ValueError, RuntimeError)


class NoDataFile(Exception):
    """An archive that opens but holds no member of a wanted name."""


def _archive_records(content: bytes, name_parts: Sequence[str]) -> Iterator[tuple]:
    csv.field_size_limit(sys.maxsize)
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        member = next((n for n in archive.namelist() if any(part in n for part in name_parts)), None)
        if member is None:
            raise NoDataFile
        with archive.open(member) as data:
            records = filter(None, csv.reader(io.TextIOWrapper(data, "latin-1", newline="")))
            header = [name.lower() for name in next(records, [])]
            places = [header.index(name) if name in header else sys.maxsize
                      for name in ("group" if c == "group_name" else c for c in RELEASE_COLUMNS)]
            for line_no, fields in enumerate(records, start=2):
                yield member, line_no, *(fields[i] or None if i < len(fields) else None for i in places)


def _text(item: ElementTree.Element) -> str:
    """All runs of a text joined, without the reading aids of Asian scripts."""
    return _unescaped("".join(t.text or "" for t in item.findall("{*}t") + item.findall("{*}r/{*}t")))


def _unescaped(text: str) -> str:
    """``_x000D_`` stands for the character of that code."""
    plain = re.sub("_x([0-9A-Fa-f]{4})_", lambda code: chr(int(code[1], 16)), text)
    return plain.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _cell_formats(styles: ElementTree.Element) -> list[str]:
    own = {f.get("numFmtId"): f.get("formatCode") for f in styles.findall("{*}numFmts/{*}numFmt")}
    ids = [style.get("numFmtId", "0") for style in styles.findall("{*}cellXfs/{*}xf")]
    return [own.get(i) or BUILT_IN_FORMATS.get(int(i), "General") for i in ids]


def _sheet_cells(sheet, strings: list[str], formats: list[str]) -> Iterator[tuple]:
    row_no = col_no = 0
    for event, node in ElementTree.iterparse(sheet, events=("start", "end")):
        tag = node.tag.rpartition("}")[2]
        if tag == "row" and event == "start":
            row_no, col_no = int(node.get("r", row_no + 1)), 0
        elif tag == "row":
            node.clear()
        elif tag == "c" and event == "end":
            col_no += 1
            if place := node.get("r"):
                letters = place.rstrip("0123456789")
                row_no, col_no = int(place[len(letters):]), 0
                for letter in letters:
                    col_no = col_no * 26 + ord(letter) - ord("A") + 1
            kind, value = node.get("t", "n"), node.findtext("{*}v")
            if kind == "inlineStr":
                value = "".join(map(_text, node.findall("{*}is")))
            elif kind == "s" and value:
                value = strings[int(value)]
            elif kind == "str" and value:
                value = _unescaped(value)
            if value and kind not in ("e", "b"):
                number_format = formats[int(node.get("s"))] if node.get("s") else "General"
                yield row_no, col_no, "n" if kind == "n" else "s", number_format, value


def _workbook_cells(content: bytes) -> Iterator[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        parts, by_kind = {}, {}
        for link in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels")):
            part = posixpath.normpath(posixpath.join("/xl", link.get("Target"))).lstrip("/")
            parts[link.get("Id")] = by_kind[posixpath.basename(link.get("Type"))] = part
        strings, formats = [], []
        if "sharedStrings" in by_kind:
            strings = [_text(item) for item in ElementTree.fromstring(book.read(by_kind["sharedStrings"])).findall("{*}si")]
        if "styles" in by_kind:
            formats = _cell_formats(ElementTree.fromstring(book.read(by_kind["styles"])))
        sheets = ElementTree.fromstring(book.read("xl/workbook.xml")).findall("{*}sheets/{*}sheet")
        for sheet_no, sheet in enumerate(sheets, start=1):
            link = next(value for key, value in sheet.items() if key.endswith("}id"))
            with book.open(parts[link]) as part:
                for cell in _sheet_cells(part, strings, formats):
                    yield sheet_no, sheet.get("name"), *cell


def _fault(read: Callable[[bytes], Iterator[tuple]], content: bytes | None) -> str | None:
    """Why a file cannot be used, or None after reading it to its end."""
    try:
        deque(read(content or b""), maxlen=0)
    except NoDataFile:
        return "no data file"
    except BROKEN:
        return "unreadable"
    return None


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield path.as_py(), content.as_py()


def _opened(files: DataFrame, read: Callable[[bytes], Iterator[tuple]], schema: str) -> DataFrame:
    arrow_types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
    names, types = zip(*((name, arrow_types[kind]) for name, kind in map(str.split, schema.split(", "))))

    def rows(batches):
        for path, content in _files(batches):
            if _fault(read, content) is None:
                found = read(content)
                while chunk := list(islice(found, BATCH_ROWS)):
                    columns = [[path] * len(chunk), *map(list, zip(*chunk))]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return files.select("path", "content").mapInArrow(rows, schema)


def archive_rows(archives: DataFrame, name_parts: Sequence[str] = DATA_FILES) -> DataFrame:
    """Text rows of the data file in every release archive.

    The data file is the first member whose name contains one of
    ``name_parts``: Latin-1 CSV, columns found by their header in any order,
    empty and absent fields null. ``line_no`` counts the records that are not
    blank, from 1 for the header. Repeated records stay. Outside quotes a
    lone carriage return ends a record as a line feed does."""
    schema = ", ".join(["archive string", "member string", "line_no long", *(f"{c} string" for c in RELEASE_COLUMNS)])
    return _opened(archives, partial(_archive_records, name_parts=name_parts), schema)


def workbook_cells(workbooks: DataFrame) -> DataFrame:
    """One row for every cell of every workbook that holds text or a number.

    Text is whole, whatever its formatting; numbers are as stored, so dates
    stay day serials; formulas give their stored result. Empty cells, errors
    and true/false cells give no row."""
    schema = ("file_name string, sheet_no int, sheet_name string, row_no int, col_no int, "
              "cell_type string, number_format string, cell_value string")
    return _opened(workbooks, _workbook_cells, schema)


def _faults(files: DataFrame, read: Callable[[bytes], Iterator[tuple]]) -> DataFrame:
    def rows(batches):
        for path, content in _files(batches):
            if reason := _fault(read, content):
                yield pa.RecordBatch.from_arrays([pa.array([path], pa.string()), pa.array([reason])], ["path", "reason"])

    return files.select("path", "content").mapInArrow(rows, "path string, reason string")


def archive_faults(archives: DataFrame, name_parts: Sequence[str] = DATA_FILES) -> DataFrame:
    """Archives that give no rows: ``unreadable``, or with ``no data file``."""
    return _faults(archives, partial(_archive_records, name_parts=name_parts))


def workbook_faults(workbooks: DataFrame) -> DataFrame:
    """Files that cannot be read as workbooks."""
    return _faults(workbooks, _workbook_cells)
