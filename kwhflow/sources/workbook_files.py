"""Uploaded .xlsx files themselves, read into a table of their cells.

An .xlsx file is a zip of XML parts. Tasks unzip the files and turn the parts into plain rows, as they
stream by: cells, shared strings and number formats. Spark then joins each cell with its string or its
format and works out types and values. A file with damage anywhere gives no cells, only a reason.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PARTS = "file_id long, part string, sheet int, row int, col int, kind string, number int, text string"
ROWS = 10_000  # rows of one batch that goes back to Spark

# Number formats that every workbook knows and that show a date or a time.
DATE_FORMATS = [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
# What a number format holds besides its codes: quoted text, escaped and padding characters, colours and conditions.
NOT_CODES = r'(?i)"[^"]*"?|\\.|_.|\*.|\[(?!h+\]|m+\]|s+\])[^\]]*\]|general'
# Milliseconds from 1970 to day 0, and the last day before the one that never was, 29 February 1900.
DAY_ZERO, LEAP_DAY = -2_209_161_600_000, 60


class Unreadable(ValueError):
    """The file is no workbook or is damaged."""


def _elements(book: zipfile.ZipFile, part: str) -> Iterator[tuple[str, str, ElementTree.Element]]:
    """(event, local name, element) as the part is read."""
    with book.open(part) as file:
        for event, element in ElementTree.iterparse(file, ("start", "end")):
            yield event, element.tag.rpartition("}")[2], element


def _related(book: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """{id: (kind, part)} of the parts that a part names."""
    folder, name = posixpath.split(part)
    return {e.get("Id"): (e.get("Type", "").rpartition("/")[2], posixpath.normpath(posixpath.join("/", folder, e.get("Target")))[1:])
            for event, tag, e in _elements(book, posixpath.join(folder, "_rels", f"{name}.rels"))
            if event == "end" and tag == "Relationship" and e.get("TargetMode") != "External"}


def _text(element: ElementTree.Element) -> str:
    """The text of a string item: that of all its runs, without phonetic guides."""
    own = [child for child in element if child.tag.rpartition("}")[2] in ("t", "r")]
    return "".join(_text(c) if c.tag.endswith("r") else c.text or "" for c in own)


def _strings(book: zipfile.ZipFile, part: str) -> Iterator[tuple]:
    number = 0
    for event, tag, element in _elements(book, part):
        if event == "end" and tag == "si":
            yield "string", None, None, None, None, number, _text(element)
            element.clear()
            number += 1


def _formats(book: zipfile.ZipFile, part: str) -> Iterator[tuple]:
    """The number format of each cell style: `kind` is its id, `text` its codes if the file has its own."""
    codes, number, inside = {}, 0, False
    for event, tag, element in _elements(book, part):
        if tag == "cellXfs":
            inside = event == "start"
        elif event == "end" and tag == "numFmt":
            codes[element.get("numFmtId")] = element.get("formatCode")
        elif event == "end" and tag == "xf" and inside:
            name = element.get("numFmtId", "0")
            yield "format", None, None, None, name, number, codes.get(name)
            number += 1


def _place(reference: str | None, row: int, col: int) -> tuple[int, int]:
    """Row and column of a reference such as B7; a cell without one follows the one before it."""
    if reference is None:
        return row, col + 1
    found = re.fullmatch(r"\$?([A-Za-z]{1,3})\$?([0-9]+)", reference)
    if not found:
        raise Unreadable("bad_reference")
    letters = 0
    for letter in found[1].upper():
        letters = letters * 26 + ord(letter) - 64
    return int(found[2]) - 1, letters - 1


def _value(cell: ElementTree.Element, strings: int) -> tuple[str, str | None]:
    """(kind, text) of a cell; the text is null if it has no content."""
    kind, parts = cell.get("t", "n"), {child.tag.rpartition("}")[2]: child for child in cell}
    if kind == "inlineStr":
        return kind, _text(parts["is"]) if "is" in parts else None
    text = parts["v"].text or "" if "v" in parts else None
    if text is None or not text and kind != "str":
        return kind, None
    if kind == "s" and not 0 <= int(text) < strings:
        raise Unreadable("missing_string")
    if kind == "n":
        float(text)
    return kind, text


def _cells(book: zipfile.ZipFile, part: str, sheet: int, strings: int) -> Iterator[tuple]:
    row, col, data = -1, -1, None
    for event, tag, element in _elements(book, part):
        if tag == "sheetData":
            data = element
        elif tag == "row" and event == "start":
            row, col = int(element.get("r", row + 2)) - 1, -1
        elif tag == "row":
            data.clear()
        elif tag == "c" and event == "end":
            row, col = _place(element.get("r"), row, col)
            kind, text = _value(element, strings)
            yield "cell", sheet, row, col, kind, int(element.get("s", 0)), text


def _parts(content: bytes) -> Iterator[tuple]:
    """The rows of a file without its id."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        raise Unreadable("not_a_zip")
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        names = set(book.namelist())
        main = [part for kind, part in _related(book, "").values() if kind == "officeDocument"] if "_rels/.rels" in names else []
        if not main or main[0] not in names:
            raise Unreadable("no_workbook")
        related, strings = _related(book, main[0]), 0
        for kind, part in related.values():
            if kind == "styles":
                yield from _formats(book, part)
            elif kind == "sharedStrings":
                for row in _strings(book, part):
                    yield row
                    strings += 1
        sheets = [next(v for k, v in e.items() if k.endswith("}id")) for event, tag, e in _elements(book, main[0])
                  if event == "end" and tag == "sheet"]
        if not sheets:
            raise Unreadable("no_workbook")
        for number, name in enumerate(sheets):
            kind, part = related[name]
            if kind == "worksheet":
                yield from _cells(book, part, number, strings)


def _rows(file_id: int, content: bytes | None) -> Iterator[tuple]:
    try:
        for row in _parts(content or b""):
            yield file_id, *row
    except Unreadable as error:
        yield file_id, "error", None, None, None, None, None, str(error)
    except Exception as error:  # whatever is wrong with one upload must not stop the others
        yield file_id, "error", None, None, None, None, None, f"damaged: {type(error).__name__}"


def unzip_workbooks(files: DataFrame) -> DataFrame:
    """The parts of each .xlsx file (`file_id, file_name, content`) as rows of :data:`PARTS`; an error gives a row `error`."""
    target = to_arrow_schema(StructType.fromDDL(PARTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch.column("file_id"), batch.column("content")):
                rows = _rows(file_id.as_py(), content.as_py())
                while chunk := list(islice(rows, ROWS)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*chunk), target)], schema=target)

    return files.where(F.regexp_extract("file_name", r"(?s)\.([^.]*)$", 1) == "xlsx").select("file_id", "content").mapInArrow(run, PARTS)


def shows_date(format_id: Column, codes: Column) -> Column:
    """Whether a number format shows a date or a time."""
    own = F.regexp_replace(codes, NOT_CODES, "").rlike("(?i)[ymdhs]")
    return F.coalesce(own, format_id.cast("int").isin(DATE_FORMATS), F.lit(False))


def date_of(serial: Column) -> Column:
    """The time that a day number stands for, to the millisecond."""
    days = serial + F.when(serial < LEAP_DAY, 1).otherwise(0)
    return F.timestamp_millis((F.round(days * 86_400_000) + DAY_ZERO).cast("long"))


def cells_of(parts: DataFrame) -> DataFrame:
    """The cells of all files without an error, with their types and values."""
    errors = parts.where("part = 'error'").select("file_id")
    strings = parts.where("part = 'string'").select("file_id", F.col("number").alias("at"), F.col("text").alias("shared"))
    formats = parts.where("part = 'format'").select("file_id", "number", shows_date(F.col("kind"), F.col("text")).alias("dated"))
    cells = parts.where("part = 'cell'").join(errors, "file_id", "left_anti").withColumn(
        "at", F.when(F.col("kind") == "s", F.col("text")).cast("int"))
    known = cells.join(strings, ["file_id", "at"], "left").join(formats, ["file_id", "number"], "left")
    kind = (F.when(F.col("text").isNull(), "blank").when(F.col("kind").isin("s", "str", "inlineStr"), "string")
            .when(F.col("kind") == "d", "date").when(F.col("kind") != "n", "other").when(F.col("dated"), "date").otherwise("numeric"))
    number = F.when(F.col("kind") == "n", F.col("text")).cast("double")
    date = F.coalesce(date_of(number), F.when(F.col("kind") == "d", F.col("text")).try_cast("timestamp"))
    return known.withColumn("cell_type", kind).select(
        "file_id", F.col("sheet").alias("sheet_index"), F.col("row").alias("row_index"), F.col("col").alias("col_index"), "cell_type",
        F.when(F.col("cell_type") == "string", F.coalesce("shared", "text")).alias("string_value"),
        F.when(F.col("cell_type") == "numeric", number).alias("numeric_value"),
        F.when(F.col("cell_type") == "date", date).alias("date_value"))
