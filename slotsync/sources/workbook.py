"""Reading sheets out of ``.xlsx`` workbook files, one Spark task per file.

A workbook is a zip archive of XML parts; it cannot be split, so the unit of
parallelism is the file. Input is a DataFrame of ``path`` and ``content``
(from ``spark.read.format("binaryFile")`` or a table of stored files). Each
file decodes in a task of its own and is opened once for all sheets wanted
from it; ``decode_large_sheet`` shares a file's rows out among several tasks. The decoder parses the sheet XML some rows at a time, typing each cell
by the column it lands in.

Cell rules: a formula gives its cached value; empty cells, error cells and
the missing-value texts give null; in text columns a whole number becomes
its digits (``123``), other numbers their shortest decimal text, booleans
``TRUE``/``FALSE``; date serials count days from 1899-12-30 (or from
1904-01-01 in workbooks using that system). Text where a date, timestamp or
whole number belongs fails the job.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cache, lru_cache
from itertools import islice
from typing import BinaryIO
from xml.etree.ElementTree import Element, fromstring, iterparse, parse

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts read as a missing value.
MISSING_TEXTS = frozenset({"", "N/A", "n/a", "NA", "#N/A", "null", "NULL", "NaN", "nan", "None"})

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_EPOCH_1900 = dt.datetime(1899, 12, 30)
_EPOCH_1904 = dt.datetime(1904, 1, 1)
_ROW, _C, _V, _IS, _T, _R = (_NS + tag for tag in ("row", "c", "v", "is", "t", "r"))
_SHEET_DATA = re.compile(rb"<((?:[\w.-]+:)?)sheetData(?:\s[^>]*)?(?<!/)>")
_ASIDE = rb"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|"
# Bytes of a sheet's XML parsed at once.
_PART_BYTES = 1 << 20
# Bytes of a large workbook for each task that decodes it. Every task unpacks all of it, which takes much less time.
_TASK_BYTES = 1 << 24
_LAST_NUMBER = re.compile(rb'<row [^>]*?\br="([0-9]+)"')
# A row's start, or a whole cell that holds nothing but one plain text or value.
_TEXT = "([^<\x00-\x08\x0b-\x1f\ufffe\uffff]*)"
_PLAIN = re.compile('<row r="([0-9]+)"(?: [a-zA-Z:]+="[^"<&]*")*>|<c r="([A-Z]+)[0-9]+"(?: s="[0-9]+")?(?:'
                    f' t="(inlineStr)"><is><t(?: xml:space="preserve")?>{_TEXT}</t></is>|(?: t="(b|e|n|s|str|d)")?><v>{_TEXT}</v>)</c>')
_BATCH_ROWS = 10_000
_KEPT_VALUES = 10_000

# Ship this module's code with each job (it imports nothing else from the
# package), so executors decode files without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class WorkbookError(ValueError):
    """A workbook lacks a sheet, or a cell cannot take its column's type."""


@dataclass(frozen=True)
class SheetLayout:
    """Where a table sits in a sheet.

    ``columns`` are ``(output name, Spark type)`` pairs. With ``headers`` the
    columns are found by header text on ``header_row`` (``headers[i]`` names
    ``columns[i]``; a missing header fails the job); without, they are the
    sheet's first ``len(columns)`` columns in order, and ``first_header``, if
    given, must stand above the first. ``required`` lists the
    output columns of which at least one must be non-null for a row to count
    (all columns when empty; ``any_cell`` counts any cell of the row)."""

    sheet: str
    columns: tuple[tuple[str, T.DataType], ...]
    header_row: int = 1
    headers: tuple[str, ...] | None = None
    first_header: str | None = None
    required: tuple[str, ...] = ()
    any_cell: bool = False


@cache
def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(el) -> str:
    """Text of a string item: its plain ``<t>`` or its rich-text runs; phonetic
    guides (``<rPh>``) are not part of the value."""
    if len(el) == 1 and el[0].tag == _T:
        return el[0].text or ""
    parts = []
    for child in el:
        if child.tag == _T:
            parts.append(child.text or "")
        elif child.tag == _R:
            t = child.find(_T)
            if t is not None:
                parts.append(t.text or "")
    return "".join(parts)


def _unescaped(text: str) -> str:
    return fromstring(f"<t>{text}</t>").text or ""


def _rows_end(data: bytes, tag: bytes) -> int:
    """Where the last whole row of some sheet XML ends, or 0. Comments and quoted text may hold anything."""
    if b"<!" not in data:
        return data.rfind(tag) + len(tag) if tag in data else 0
    return max((m.end() for m in re.finditer(_ASIDE + re.escape(tag), data, re.DOTALL) if m[0] == tag), default=0)


def _sheet_parts(sheet: BinaryIO) -> Iterator[tuple[bytes, bytes, bytes]]:
    """The XML of a sheet as (head, rows, end): whole rows, and what makes a document of them.

    A sheet whose rows can't be found in its bytes is one part."""
    data = sheet.read(_PART_BYTES)
    start = _SHEET_DATA.search(data)
    if start is None:
        yield b"", data + sheet.read(), b""
        return
    head, data, space = data[:start.end()], data[start.end():], start[1]
    tag, close = b"</%srow>" % space, b"</%ssheetData></%sworksheet>" % (space, space)
    while more := sheet.read(_PART_BYTES):
        end = _rows_end(data, tag)
        if end:
            yield head, data[:end], close
        data = data[end:] + more
    end = _rows_end(data, tag)
    yield head, data[:end], close
    yield head, data[end:], b""


def _plain_cells(head: bytes, rows: bytes) -> list[tuple[str, ...]] | None:
    """The row starts and cells of ``rows``, or None if there is anything else in them, which takes an XML parser.

    Each tag has one ``<``, so their number tells whether the pattern found all there is."""
    encoding = re.search(rb"<\?xml[^>]*encoding=.([\w-]+)", head)
    if b'xmlns="%s"' % _NS[1:-1].encode() not in head or encoding and encoding[1].lower() != b"utf-8":
        return None
    found = _PLAIN.findall(rows.decode())
    starts = rows.count(b"<row ")
    return found if rows.count(b"<") == 2 * starts + 4 * (len(found) - starts) + 2 * rows.count(b"</is>") else None


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that a path names, and the place on it."""
    return fs.FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", path))


class _Workbook:
    def __init__(self, file: BinaryIO):
        self.zip = zipfile.ZipFile(file)
        names = set(self.zip.namelist())
        root = parse(self.zip.open("xl/workbook.xml")).getroot()
        pr = root.find(f"{_NS}workbookPr")
        self.date1904 = pr is not None and pr.get("date1904") in ("1", "true")
        rels = parse(self.zip.open("xl/_rels/workbook.xml.rels")).getroot()
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL_NS}Relationship")}
        self.sheets = {}
        for s in root.iter(f"{_NS}sheet"):
            target = targets.get(s.get(f"{_REL_NS}id"), "")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            self.sheets[s.get("name")] = path
        self.shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            for _, el in iterparse(self.zip.open("xl/sharedStrings.xml")):
                if el.tag == f"{_NS}si":
                    self.shared.append(_text_of(el))
                    el.clear()

    def rows(self, sheet: str, header_row: int = 0, share: int = 0, shares: int = 1) -> Iterator[tuple[bool, int, dict[int, tuple[str, object]]]]:
        """``(own, row number, {column index: (kind, value)})`` for each row element.
        Kinds: 's' text, 'n' number, 'b' boolean, 'e' error, 'd' ISO date text.

        With several ``shares`` each row is ``own`` in one of them; the others leave it out where they can,
        but not up to the header row."""
        last_row = 0
        for i, (head, rows, end) in enumerate(_sheet_parts(self.zip.open(self.sheets[sheet]))):
            own = i % shares == share
            if not own and last_row >= header_row and (last := _LAST_NUMBER.match(rows, max(rows.rfind(b"<row "), 0))):
                last_row = int(last[1])
                continue
            plain = _plain_cells(head, rows)
            if plain is not None:
                cells = None
                for number, letters, inline, text, kind, value in plain:
                    if number:
                        if cells is not None:
                            yield own, last_row, cells
                        last_row, cells = int(number), {}
                    elif inline:
                        cells[_col_index(letters)] = "s", (_unescaped(text) if "&" in text else text)
                    elif value:
                        cells[_col_index(letters)] = self._value(kind or "n", _unescaped(value) if "&" in value else value)
                if cells is not None:
                    yield own, last_row, cells
                continue
            for el in fromstring(head + rows + end).iter(_ROW):
                r = el.get("r")
                last_row = int(r) if r else last_row + 1
                cells = {}
                next_col = 0
                for c in el.iter(_C):
                    ref = c.get("r")
                    col = _col_index(ref.rstrip("0123456789")) if ref else next_col
                    next_col = col + 1
                    cell = self._cell(c)
                    if cell is not None:
                        cells[col] = cell
                yield own, last_row, cells

    def _cell(self, c: Element) -> tuple[str, object] | None:
        t = c.get("t", "n")
        if t == "inlineStr":
            is_ = c.find(_IS)
            return ("s", _text_of(is_)) if is_ is not None else None
        text = c.findtext(_V)
        return self._value(t, text) if text else None

    def _value(self, t: str, text: str) -> tuple[str, object]:
        if t == "s":
            return "s", self.shared[int(text)]
        if t in ("str", "d"):
            return ("s" if t == "str" else "d"), text
        if t == "b":
            return "b", text.strip() in ("1", "true")
        if t == "e":
            return "e", text
        return "n", float(text)

    def serial_to_datetime(self, serial: float) -> dt.datetime:
        base = _EPOCH_1904 if self.date1904 else _EPOCH_1900
        return base + dt.timedelta(milliseconds=round(serial * 86_400_000))


def _number_text(x: float) -> str:
    return str(int(x)) if x.is_integer() else format(Decimal(repr(x)), "f")


def _convert(wb: _Workbook, cell: tuple[str, object] | None, dtype: T.DataType):
    if cell is None:
        return None
    kind, value = cell
    if kind == "e" or (kind == "s" and value in MISSING_TEXTS):
        return None
    if isinstance(dtype, T.StringType):
        if kind == "n":
            return _number_text(value)
        if kind == "b":
            return "TRUE" if value else "FALSE"
        return value
    if kind == "d":
        stamp = dt.datetime.fromisoformat(str(value))
        return stamp.date() if isinstance(dtype, T.DateType) else stamp
    if kind != "n":
        raise WorkbookError(f"{value!r} is not a {dtype.simpleString()}")
    if isinstance(dtype, T.DateType):
        return wb.serial_to_datetime(value).date()
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return wb.serial_to_datetime(value)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        if not value.is_integer():
            raise WorkbookError(f"{value!r} is not a whole number")
        return int(value)
    if isinstance(dtype, T.DoubleType):
        return value
    raise WorkbookError(f"unsupported column type {dtype.simpleString()}")


def _find_columns(layout: SheetLayout, cells: dict[int, tuple[str, object]], where: str) -> dict[str, int]:
    """The place of each column, from the cells of the header row."""
    texts = {col: value for col, (kind, value) in cells.items() if kind == "s"}
    header = {text: col for col, text in sorted(texts.items(), reverse=True)}
    missing = [h for h in layout.headers or () if h not in header]
    if layout.first_header is not None and texts.get(0) != layout.first_header:
        missing.append(layout.first_header)
    if missing:
        raise WorkbookError(f"{where} has no column {', '.join(map(repr, missing))} in row {layout.header_row}")
    return {name: header[layout.headers[i]] if layout.headers else i for i, (name, _) in enumerate(layout.columns)}


def _sheet_rows(wb: _Workbook, path: str, layout: SheetLayout, share: int = 0, shares: int = 1) -> Iterator[tuple]:
    """Rows of one sheet, or a share of them: the row number, ``file_row`` (1.. over kept rows, in sheet order) and the layout's columns."""
    if layout.sheet not in wb.sheets:
        raise WorkbookError(f"{path}: no sheet named {layout.sheet!r}; sheets are {sorted(wb.sheets)}")
    where = f"{path}: sheet {layout.sheet!r}"
    # The same few days and numbers come again and again.
    kinds = [(name, isinstance(kind, T.StringType), lru_cache(_KEPT_VALUES)(lambda cell, kind=kind: _convert(wb, cell, kind))) for name, kind in layout.columns]
    required = [i for i, (name, _) in enumerate(layout.columns) if not layout.required or name in layout.required]
    places, kept = None, 0
    for own, row_no, cells in wb.rows(layout.sheet, layout.header_row, share, shares):
        if row_no < layout.header_row:
            continue
        if row_no == layout.header_row:
            places = _find_columns(layout, cells, where)
            continue
        if places is None:
            places = _find_columns(layout, {}, where)
        if not own:
            continue
        out = []
        for name, is_text, convert in kinds:
            cell = cells.get(places[name])
            if cell is None:
                out.append(None)
            elif is_text and cell[0] == "s":
                out.append(None if cell[1] in MISSING_TEXTS else cell[1])
            else:
                try:
                    out.append(convert(cell))
                except WorkbookError as error:
                    raise WorkbookError(f"{where} row {row_no} column {name}: {error}") from None
        if layout.any_cell:
            present = any(_convert(wb, c, T.StringType()) is not None for c in cells.values())
        else:
            present = any(out[i] is not None for i in required)
        if present:
            kept += 1
            yield row_no, kept, *out
    if places is None:
        _find_columns(layout, {}, where)


def _frames(rows: Iterator[tuple], layout: SheetLayout, names: Sequence[str], **same: str) -> Iterator[pd.DataFrame]:
    """Rows of ``_sheet_rows`` as tables with the columns ``names``, null where there is nothing for them."""
    while some := list(islice(rows, _BATCH_ROWS)):
        found = dict(zip(["sheet_row", "file_row", *[name for name, _ in layout.columns]], zip(*some)))
        found |= {name: [value] * len(some) for name, value in same.items()}
        yield pd.DataFrame({n: pd.Series(found.get(n), range(len(some)), dtype=object) for n in names})


def decode_sheets(files: DataFrame, layouts: Mapping[str, SheetLayout]) -> DataFrame:
    """Decode several sheets from every file of ``files`` (``path``, ``content``), each file opened once.

    Returns ``target`` (the layout's name in ``layouts``), ``path``, ``sheet_row``, ``file_row`` and the
    columns of all layouts, null where a sheet lacks them. Columns of one name must have one type. A file
    without one of the sheets, or a sheet without one of its headers, fails the job."""
    columns: dict[str, T.DataType] = {}
    for name, kind in (column for layout in layouts.values() for column in layout.columns):
        if columns.setdefault(name, kind) != kind:
            raise ValueError(f"column {name} has two types")
    schema = T.StructType(
        [T.StructField("target", T.StringType()), T.StructField("path", T.StringType()), T.StructField("sheet_row", T.IntegerType()),
         T.StructField("file_row", T.LongType())] + [T.StructField(n, t) for n, t in columns.items()])
    names, wanted = schema.fieldNames(), dict(layouts)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                wb = _Workbook(io.BytesIO(content))
                for target, layout in wanted.items():
                    yield from _frames(_sheet_rows(wb, path, layout), layout, names, target=target, path=path)

    n_files = files.select("path").count()
    # Files are numbered by path (one short row each), so that no two of them share a task.
    number = files.select(F.col("path").alias("__path"), (F.row_number().over(Window.orderBy("path")) - 1).alias("__file"))
    spread = files.join(number, F.col("path") == F.col("__path")).repartitionById(max(n_files, 1), F.col("__file").cast("int"))
    return spread.select("path", "content").mapInPandas(decode, schema)


def decode_sheet(files: DataFrame, layout: SheetLayout) -> DataFrame:
    """One sheet of every file: ``path``, ``sheet_row``, ``file_row`` and the layout's columns."""
    return decode_sheets(files, {layout.sheet: layout}).drop("target")


def decode_large_sheet(files: DataFrame, layout: SheetLayout, task_bytes: int = _TASK_BYTES) -> DataFrame:
    """One sheet of large workbooks, given as ``path`` and ``length``: ``path``, ``sheet_row`` and the layout's columns.

    Several tasks decode a file together, each some of its rows. They open it by its path, on any file system that pyarrow knows."""
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("sheet_row", T.IntegerType())] + [T.StructField(n, t) for n, t in layout.columns])
    names = schema.fieldNames()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, share, shares in zip(pdf["path"], pdf["share"], pdf["shares"]):
                system, place = located(path)
                with system.open_input_file(place) as file:
                    yield from _frames(_sheet_rows(_Workbook(file), path, layout, share, shares), layout, names, path=path)

    shares = files.select("path", F.ceil(F.greatest(F.col("length"), F.lit(1)) / task_bytes).cast("int").alias("shares"))
    each = shares.select("path", "shares", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    number = (F.row_number().over(Window.orderBy("path", "share")) - 1).cast("int")
    tasks = shares.agg(F.sum("shares")).first()[0] or 1
    return each.withColumn("__task", number).repartitionById(tasks, F.col("__task")).select("path", "share", "shares").mapInPandas(decode, schema)


def global_positions(rows: DataFrame, name: str = "_pos") -> DataFrame:
    """Number rows 1.. by ``(path, file_row)`` across all files.

    Each file's row count is summed over the files before it (a table with
    one row per file, so its window is small), and added to the row's place
    within its file; no step orders all rows in one task."""
    per_file = rows.groupBy("path").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(F.col("path").alias("__path"),
                              F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    joined = rows.join(offsets, rows["path"] == offsets["__path"])
    return joined.withColumn(name, (F.col("__offset") + F.col("file_row")).cast("long")).drop("__path", "__offset")


def files_under(files: DataFrame, prefix: str) -> DataFrame:
    """Files whose path starts with ``prefix``."""
    return files.filter(F.col("path").startswith(prefix))

