"""Writing large tables as ``.xlsx`` workbooks, one Spark task per file.

Every task streams its rows into a workbook below a shared folder, so no file is held in memory. A run has a folder of
its own and counts only once it is entered in the list ``exported``: a failed run leaves the earlier workbook as it was,
and a complete one replaces it with all its further files. Any file system that pyarrow knows will do.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import NativeFile
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotsync.sources.workbook import located

MOST_ROWS = 1 << 20
EXPORTED = "name string, run string, exported_at timestamp"
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_TYPES = "application/vnd.openxmlformats-officedocument.spreadsheetml"
# Dates are numbers of days since 1899-12-30, which lies this many days before 1970.
_DAYS_TO_1970 = 25_569
_DAY = 86_400_000_000
# XML can't hold these; workbooks write them as _x0007_ and the like.
_CONTROL = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]")


def letters(column: int) -> str:
    """The name of a sheet column, counted from 0."""
    name, column = "", column + 1
    while column:
        column, rest = divmod(column - 1, 26)
        name = chr(65 + rest) + name
    return name


def _escaped(texts: pa.Array) -> pa.Array:
    """Texts as they stand in XML."""
    if pc.any(pc.match_substring_regex(texts, _CONTROL.pattern)).as_py():
        texts = pa.array([t and _CONTROL.sub(lambda c: f"_x{ord(c[0]):04X}_", t) for t in texts.to_pylist()], pa.string())
    if pc.any(pc.match_substring_regex(texts, "[&<>\r]")).as_py():
        for plain, safe in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;")):
            texts = pc.replace_substring(texts, plain, safe)
    return texts


def _cells(column: str, numbers: pa.Array, values: pa.Array) -> pa.Array:
    """The cells of one column; blank text and missing values have none. Dates are day numbers in a date format."""
    kind, start, end = values.type, "><v>", "</v></c>"
    if pa.types.is_string(kind):
        values = _escaped(pc.if_else(pc.equal(values, ""), None, values))
        start, end = ' t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>"
    elif pa.types.is_date32(kind):
        values, start = pc.add(values.cast(pa.int32()), _DAYS_TO_1970), ' s="1"><v>'
    elif pa.types.is_timestamp(kind):
        since = pc.add(values.cast(pa.timestamp("us", kind.tz)).cast(pa.int64()), _DAYS_TO_1970 * _DAY)
        values, start = pc.divide(since.cast(pa.float64(), safe=False), float(_DAY)), ' s="1"><v>'
    elif not pa.types.is_null(kind):
        values = values.cast(pa.int64())
    return pc.binary_join_element_wise(f'<c r="{column}', numbers, f'"{start}', values.cast(pa.string()), end, "")


def sheet_rows(numbers: pa.Array, columns: Iterable[pa.Array]) -> bytes:
    """The XML of sheet rows with the given numbers. All rows are put together at once, column by column."""
    numbers = numbers.cast(pa.string())
    cells = [_cells(letters(i), numbers, values) for i, values in enumerate(columns)]
    rows = pc.binary_join_element_wise('<row r="', numbers, '">', *cells, "</row>", "", null_handling="replace", null_replacement="")
    return "".join(rows.to_pylist()).encode()


def _small_sheet(rows: Sequence[Sequence]) -> Iterator[bytes]:
    """A header and the rows below it."""
    header, *rest = rows
    yield sheet_rows(pa.array([1]), [pa.array([v]) for v in header])
    if rest:
        yield sheet_rows(pa.array(range(2, len(rows) + 1)), [pa.array(values) for values in zip(*rest)])


def _parts(sheets: Sequence[str]) -> dict[str, str]:
    """The small files of a workbook, by name."""
    kinds = "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{_TYPES}.worksheet+xml"/>' for i in range(1, len(sheets) + 1))
    entries = "".join(f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>' for i, name in enumerate(sheets, 1))
    links = "".join(f'<Relationship Id="rId{i}" Type="{_LINKS}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
    return {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE}/content-types"><Default Extension="rels" ContentType="application/vnd.openxmlformats-package.'
                               f'relationships+xml"/><Default Extension="xml" ContentType="application/xml"/><Override PartName="/xl/workbook.xml" '
                               f'ContentType="{_TYPES}.sheet.main+xml"/><Override PartName="/xl/styles.xml" ContentType="{_TYPES}.styles+xml"/>{kinds}</Types>',
        "_rels/.rels": f'<Relationships xmlns="{_PACKAGE}/relationships"><Relationship Id="rId1" Type="{_LINKS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}"><sheets>{entries}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE}/relationships">{links}<Relationship Id="rId{len(sheets) + 1}" Type="{_LINKS}/styles" '
                                      f'Target="styles.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet xmlns="{_MAIN}"><fonts count="1"><font/></fonts><fills count="1"><fill/></fills><borders count="1"><border/></borders>'
                         f'<cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="2"><xf/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>'}


def write_workbook(target, sheets: Mapping[str, Iterable[bytes]]) -> None:
    """Writes sheets, given as consecutive parts of their rows' XML, to a binary stream."""
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as book:
        for name, text in _parts(list(sheets)).items():
            book.writestr(name, f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>{text}')
        for i, rows in enumerate(sheets.values(), 1):
            with book.open(f"xl/worksheets/sheet{i}.xml", "w", force_zip64=True) as sheet:
                sheet.write(f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{_MAIN}"><sheetData>'.encode())
                for part in rows:
                    sheet.write(part)
                sheet.write(b"</sheetData></worksheet>")


def create(path: str) -> NativeFile:
    """A new file on the file system that the path names, with its folder."""
    system, place = located(path)
    system.create_dir(place.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(place)


def _file_number(here: Column, starts: Sequence[Column], number: int = 0) -> Column:
    """The number of the file that a row belongs to, by binary search in the places where further files start."""
    if not starts:
        return F.lit(number)
    half = len(starts) // 2
    return F.when(here < starts[half], _file_number(here, starts[:half], number)).otherwise(_file_number(here, starts[half + 1:], number + half + 1))


def export_workbooks(rows: DataFrame, numbered: DataFrame, root: str, name: str, sheet: str, top: Sequence[tuple[int, Sequence]],
                     others: Mapping[str, Sequence[Sequence]], columns: Sequence[str], most_rows: int = MOST_ROWS) -> str:
    """Writes the ``columns`` of a table to ``name``.xlsx below ``root``, and to name_2.xlsx and so on where one sheet is too short.

    ``numbered`` has the columns that order the table, and __row, their row numbers from 1 without gaps. It only tells where
    each file starts, so whole rows are moved once, to the task that writes their file. ``top`` are the sheet's first rows,
    as (row number, values), the last of them the header; ``others`` are small sheets that every file repeats. Returns the
    folder of the finished files."""
    run, first = uuid.uuid4().hex, max(n for n, _ in top) + 1
    place, room = f"{root.rstrip('/')}/runs/{run}", most_rows - first + 1
    order = [c for c in numbered.columns if c != "__row"]

    def body(parts: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        row = first
        for part in parts:
            yield sheet_rows(pa.array(range(row, row + part.num_rows)), [part[c] for c in columns])
            row += part.num_rows

    def write_file(number: int, parts: Iterable[pa.RecordBatch]) -> str:
        file = f"{name}.xlsx" if number == 0 else f"{name}_{number + 1}.xlsx"
        head = (sheet_rows(pa.array([n]), [pa.array([v]) for v in values]) for n, values in top)
        with create(f"{place}/{file}") as target:
            write_workbook(target, {sheet: chain(head, body(parts)), **{title: _small_sheet(values) for title, values in others.items()}})
        return file

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = (b for b in batches if b.num_rows)
        for batch in filled:
            yield pa.RecordBatch.from_pydict({"file": [write_file(batch["__file"][0].as_py(), chain([batch], filled))]})

    spark = rows.sparkSession
    # One short row for each further file.
    starts = numbered.filter((F.col("__row") > 1) & ((F.col("__row") - 1) % room == 0)).collect()
    place_of = lambda start: F.struct(*[F.lit(start[c]).cast(rows.schema[c].dataType).alias(c) for c in order])
    limits = [place_of(start) for start in sorted(starts, key=lambda start: start["__row"])]
    files = rows.withColumn("__file", _file_number(F.struct(*order), limits))
    # Each file's rows are one partition, which has the file's number; so rows needn't hold it while they are sorted.
    parts = files.repartitionById(len(starts) + 1, F.col("__file")).sortWithinPartitions(*order)
    done = parts.select(F.spark_partition_id().alias("__file"), *columns).mapInArrow(write, "file string").count()
    if not done:
        write_file(0, [])
    entry = spark.createDataFrame([(name, run, dt.datetime.now(dt.timezone.utc))], EXPORTED)
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/exported")
    return place


def exported_folder(spark: SparkSession, root: str, name: str) -> str:
    """The folder with the current files of ``name``."""
    runs = spark.read.schema(EXPORTED).parquet(f"{root.rstrip('/')}/exported").filter(F.col("name") == name)
    return f"{root.rstrip('/')}/runs/{runs.agg(F.max_by('run', F.struct('exported_at', 'run'))).first()[0]}"
