"""Jobs over uploaded workbooks: dispatch, header, row and cell checks, scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhflow import tables
from kwhflow.plans.context import Intake
from kwhflow.session import prepare, run_folder
from kwhflow.sources import workbooks as wb
from kwhflow.sources.workbook_files import PARTS, cells_of, unzip_workbooks


def _assess(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    ctx = Intake(spark, base)
    return wb.assess(ctx.requests, ctx.table("workbook_cells"))


def workbook_dispatch(spark: SparkSession, base: str) -> DataFrame:
    """Reader kind of each upload, from its file name, and its first-sheet cells."""
    ctx = Intake(spark, base)
    books = wb.workbook_requests(ctx.requests)
    cells = (wb.first_sheet(ctx.table("workbook_cells"))
             .groupBy("request_id").agg(F.count(F.lit(1)).alias("cells")))
    return books.join(cells, "request_id", "left").select(
        "request_id", "file_name", "kind", F.coalesce(F.col("cells"), F.lit(0)).alias("cells"))


def header_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether each workbook's first row is the expected header."""
    books, _ = _assess(spark, base)
    return books.where(F.col("kind").isNotNull()).select("request_id", "kind", "header_ok")


def header_row_skip(spark: SparkSession, base: str) -> DataFrame:
    """Rows, skipped 'id' rows and data rows of each workbook with a good header."""
    books, _ = _assess(spark, base)
    return books.where(F.col("header_ok")).select(
        "request_id", F.col("rows").cast("bigint").alias("rows"),
        F.col("skipped").cast("bigint").alias("skipped"),
        F.col("data_rows").cast("bigint").alias("data_rows"))


def workbook_reject(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Workbooks rejected for an absent or mistyped cell, with the first such cell.

    Rejected files are written to the rejects table ``target``, a new folder by default.
    """
    books, _ = _assess(spark, base)
    checked = books.where(F.col("header_ok")).select(
        "request_id", "rejected", F.col("bad_row").cast("int").alias("bad_row"),
        F.col("bad_col").cast("int").alias("bad_col"))
    (checked.where("rejected").select("request_id", F.lit("bad_cell").alias("reason"), "bad_row", "bad_col")
     .write.parquet(target or run_folder(spark, "workbook_reject")))
    return checked


def _scan(spark: SparkSession, base: str, kind: str) -> DataFrame:
    books, rows = _assess(spark, base)
    return wb.scan_rows(books, rows, kind).select(
        "request_id", "seq", "id", "tag", "sample_time", "value")


def xlsx_scan(spark: SparkSession, base: str) -> DataFrame:
    """Readings of accepted .xlsx uploads; sample times kept as text."""
    return _scan(spark, base, "xlsx")


def xls_scan(spark: SparkSession, base: str) -> DataFrame:
    """Readings of accepted .xls uploads; date cells written as text."""
    return _scan(spark, base, "xls")


def xlsx_file_scan(spark: SparkSession, base: str) -> DataFrame:
    """The cells of all uploaded .xlsx files; unreadable files are kept in ``unreadable`` with a reason."""
    prepare(spark)
    folder = run_folder(spark, "xlsx_file_scan")
    unzip_workbooks(tables.read(spark, base, "workbook_files")).write.partitionBy("part").parquet(f"{folder}/parts")
    parts = spark.read.schema(PARTS).parquet(f"{folder}/parts")
    parts.where("part = 'error'").select("file_id", F.col("text").alias("reason")).write.parquet(f"{folder}/unreadable")
    return cells_of(parts)
