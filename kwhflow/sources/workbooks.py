"""Uploaded workbooks, read from their cells.

An upload is one request; its workbook arrives as cells ``(request_id,
sheet_index, row_index, col_index, cell_type, string_value, numeric_value,
date_value)``.  Only the first sheet is read, by column position: text id,
text tag, sample time (text in ``.xlsx``, a date cell in legacy ``.xls``)
and numeric value.

* The reader is chosen by the text after the file name's last dot, exactly
  ``xlsx`` or ``xls``; other files give no rows.
* Row 0 must read ``id, measureTag, sampleTime, value`` (ignoring case,
  untrimmed); columns beyond the fourth are ignored.
* Every row whose first cell says ``id`` (ignoring case) is skipped.
* One absent or wrongly typed cell in a data row rejects the whole file; the
  first offending cell is reported.  A blank cell reads as '' or 0.0.

Cells are pivoted into one row per sheet row with a partial aggregate keyed
by (request, row), so a very large workbook is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwhflow.functions.times import format_sample_time

WORKBOOK_CHANNELS = ("xlsx", "xls")
HEADER = ("id", "measuretag", "sampletime", "value")


def file_kind(file_name: Column) -> Column:
    """'xlsx' or 'xls' from the text after the last dot; null otherwise."""
    suffix = F.substring_index(file_name, ".", -1)
    return F.when((F.instr(file_name, ".") > 0) & suffix.isin(*WORKBOOK_CHANNELS), suffix)


def workbook_requests(requests: DataFrame) -> DataFrame:
    """Upload requests with their file kind."""
    return requests.where(F.col("channel").isin(*WORKBOOK_CHANNELS)).select(
        "request_id", "received_at", "file_name", file_kind(F.col("file_name")).alias("kind"))


def first_sheet(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("sheet_index") == 0)


def sheet_rows(cells: DataFrame) -> DataFrame:
    """One row per present row of the first sheet, columns 0-3 side by side.

    ``t<c>`` is the cell type of column c (null when absent), ``s<c>`` its
    text, ``n3`` the value number and ``d2`` the date cell.
    """
    def at(c: int, col: str) -> Column:
        return F.max(F.when(F.col("col_index") == c, F.col(col)))

    return first_sheet(cells).groupBy("request_id", "row_index").agg(
        *[at(c, "cell_type").alias(f"t{c}") for c in range(4)],
        *[at(c, "string_value").alias(f"s{c}") for c in range(4)],
        at(2, "date_value").alias("d2"),
        at(3, "numeric_value").alias("n3"),
    )


def is_header_row(rows: DataFrame) -> Column:
    ok = None
    for c, text in enumerate(HEADER):
        cond = (F.col(f"t{c}") == F.lit("string")) & (F.lower(F.col(f"s{c}")) == F.lit(text))
        ok = cond if ok is None else ok & cond
    return F.coalesce(ok, F.lit(False))


def is_skipped_row() -> Column:
    """First cell is a text saying 'id' (ignoring case, untrimmed)."""
    return F.coalesce((F.col("t0") == F.lit("string")) & (F.lower(F.col("s0")) == F.lit("id")),
                      F.lit(False))


def bad_column(kind: Column) -> Column:
    """First column (0-3) of a data row whose cell is absent or mistyped; null if none."""
    def text_ok(t: Column) -> Column:
        return t.isin("string", "blank")

    date_ok = F.when(kind == F.lit("xls"), F.col("t2") == F.lit("date")).otherwise(text_ok(F.col("t2")))
    checks = [text_ok(F.col("t0")), text_ok(F.col("t1")), date_ok,
              F.col("t3").isin("numeric", "blank")]
    out = None
    for c, ok in enumerate(checks):
        cond = ~F.coalesce(ok, F.lit(False))
        out = F.when(cond, F.lit(c)) if out is None else out.when(cond, F.lit(c))
    return out.otherwise(F.lit(None).cast("int"))


def assess(requests: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-workbook verdicts and the per-row frame they came from.

    Returns ``(workbooks, rows)``: workbooks has request_id, received_at,
    file_name, kind, cells, header_ok, rows, skipped, data_rows, rejected,
    bad_row, bad_col; rows has the sheet rows of workbooks with a kind,
    marked ``skipped`` and ``bad_col``.
    """
    books = workbook_requests(requests)
    cell_counts = first_sheet(cells).groupBy("request_id").agg(F.count(F.lit(1)).alias("cells"))
    rows = sheet_rows(cells).join(books.select("request_id", "kind").where(F.col("kind").isNotNull()),
                                  "request_id")
    rows = rows.select("*", is_skipped_row().alias("skipped"),
                       F.when(~is_skipped_row(), bad_column(F.col("kind"))).alias("bad_col"))
    per_book = rows.groupBy("request_id").agg(
        F.max(F.when(F.col("row_index") == 0, is_header_row(rows))).alias("header_ok"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("skipped")).alias("skipped"),
        F.min(F.when(F.col("bad_col").isNotNull(),
                     F.struct(F.col("row_index").alias("r"), F.col("bad_col").alias("c")))).alias("bad"),
    )
    books = (books.join(cell_counts, "request_id", "left")
             .join(per_book, "request_id", "left")
             .select("request_id", "received_at", "file_name", "kind",
                     F.coalesce(F.col("cells"), F.lit(0)).alias("cells"),
                     F.when(F.col("kind").isNotNull(), F.coalesce(F.col("header_ok"), F.lit(False)))
                     .alias("header_ok"),
                     F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
                     F.coalesce(F.col("skipped"), F.lit(0)).alias("skipped"),
                     (F.coalesce(F.col("rows"), F.lit(0)) - F.coalesce(F.col("skipped"), F.lit(0)))
                     .alias("data_rows"),
                     F.col("bad").isNotNull().alias("rejected"),
                     F.col("bad.r").alias("bad_row"), F.col("bad.c").alias("bad_col")))
    return books, rows


def outcome(books: DataFrame) -> Column:
    return (F.when(F.col("kind").isNull(), F.lit("not_workbook"))
            .when(~F.col("header_ok"), F.lit("bad_header"))
            .when(F.col("rejected"), F.lit("bad_cell"))
            .when(F.col("data_rows") == 0, F.lit("empty"))
            .otherwise(F.lit("ok")))


def scan_rows(books: DataFrame, rows: DataFrame, kind: str | None = None) -> DataFrame:
    """Readings of accepted workbooks (optionally of one kind).

    seq is the sheet row; a blank text reads as '' and a blank value as 0.0;
    ``.xls`` date cells become ``yyyy-MM-dd HH:mm:ss`` text.
    """
    accepted = books.where(F.col("header_ok") & ~F.col("rejected"))
    if kind is not None:
        accepted = accepted.where(F.col("kind") == F.lit(kind))
    data = rows.where(~F.col("skipped")).join(
        accepted.select("request_id", "received_at"), "request_id")

    def text(c: int) -> Column:
        return F.when(F.col(f"t{c}") == F.lit("blank"), F.lit("")).otherwise(F.col(f"s{c}"))

    time_text = F.when(F.col("kind") == F.lit("xls"), format_sample_time(F.col("d2"))).otherwise(text(2))
    return data.select(
        "request_id", "received_at", "kind",
        F.col("row_index").cast("int").alias("seq"),
        text(0).alias("id"), text(1).alias("tag"),
        time_text.alias("sample_time"),
        F.when(F.col("t3") == F.lit("blank"), F.lit(0.0)).otherwise(F.col("n3")).alias("value"),
    )
