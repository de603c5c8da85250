"""Workbook files made up for the tests: every kind of cell, odd layouts, and damage."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from kwhflow.plans import workbook_jobs
from kwhflow.sources.workbook_files import cells_of, date_of, shows_date, unzip_workbooks

REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def relations(**targets):
    return "<Relationships>" + "".join(
        f'<Relationship Id="{name}" Type="{REL}/{kind}" Target="{target}"/>' for name, (kind, target) in targets.items()) + "</Relationships>"


def workbook(*sheets, prefix="", strings="", formats="", **more):
    """An .xlsx file whose sheets come in the order of the tabs; their parts are numbered the other way round."""
    p = f"{prefix}:" if prefix else ""
    space = f'xmlns{":" + prefix if prefix else ""}="{MAIN}" xmlns:rel="{REL}"'
    n = len(sheets)
    parts = {
        "_rels/.rels": relations(a=("officeDocument", "/xl/workbook.xml")),
        "xl/workbook.xml": f"<{p}workbook {space}><{p}sheets>" + "".join(
            f'<{p}sheet name="{i}" sheetId="{n - i}" rel:id="s{i}"/>' for i in range(n)) + f"</{p}sheets></{p}workbook>",
        "xl/_rels/workbook.xml.rels": relations(
            x=("sharedStrings", "sharedStrings.xml"), y=("styles", "/xl/styles.xml"),
            **{f"s{i}": ("worksheet", f"worksheets/sheet{n - i}.xml") for i in range(n)}),
        "xl/sharedStrings.xml": f"<{p}sst {space}>{strings}</{p}sst>",
        "xl/styles.xml": f"<{p}styleSheet {space}>{formats}</{p}styleSheet>",
    } | {f"xl/worksheets/sheet{n - i}.xml": f"<{p}worksheet {space}><{p}sheetData>{rows}</{p}sheetData></{p}worksheet>"
         for i, rows in enumerate(sheets)} | more
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as book:
        for name, text in parts.items():
            book.writestr(name, text)
    return file.getvalue()


FORMATS = ('<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/><numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>'
           '<cellStyleXfs><xf numFmtId="22"/></cellStyleXfs><cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>')
FULL = workbook(
    '<row r="2"><c r="B2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="AA2" s="1"><v>45348.5</v></c></row>'
    '<row><c s="2"><v>1.5</v></c><c t="inlineStr"><is><t> in </t></is></c><c s="1"/><c t="b"><v>1</v></c>'
    '<c t="str"><f>A1</f><v></v></c><c t="e"><v>#N/A</v></c><c><f>1+1</f><v>2</v></c></row>',
    '<row r="1"><c r="A1"><v>7</v></c></row>',
    strings='<si><t xml:space="preserve"> a </t></si><si><r><t>b</t></r><r><rPr><b/></rPr><t>c</t></r><rPh sb="0" eb="1"><t>no</t></rPh></si>',
    formats=FORMATS)
EXPECTED = [
    (0, 1, 1, "string", " a ", None, None), (0, 1, 2, "string", "bc", None, None),
    (0, 1, 26, "date", None, None, dt.datetime(2024, 2, 26, 12)), (0, 2, 0, "numeric", None, 1.5, None),
    (0, 2, 1, "string", " in ", None, None), (0, 2, 2, "blank", None, None, None), (0, 2, 3, "other", None, None, None),
    (0, 2, 4, "string", "", None, None), (0, 2, 5, "other", None, None, None), (0, 2, 6, "numeric", None, 2.0, None),
    (1, 0, 0, "numeric", None, 7.0, None)]
ROW = '<row r="1"><c r="A1"><v>7</v></c></row>'
DAMAGED = {
    "not_a_zip": [None, b"", b"id,tag", FULL[:len(FULL) // 2]],
    "no_workbook": [workbook(ROW, **{"_rels/.rels": relations(a=("officeDocument", "word/document.xml"))}), workbook()],
    "missing_string": [workbook(ROW, '<row><c t="s"><v>9</v></c></row>')],
    "damaged: ParseError": [workbook(ROW, "<row><c>")],
    "damaged: ValueError": [workbook(ROW, "<row><c><v>x</v></c></row>")],
}


def test_cells_of_good_files_and_reasons_of_bad_ones(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    good = [("v1.2 月报.xlsx", FULL), ("again.xlsx", FULL), ("x.xlsx", workbook("<x:row><x:c><x:v>1</x:v></x:c></x:row>", prefix="x"))]
    bad = [(reason, content) for reason, contents in DAMAGED.items() for content in contents]
    files = [*good, *(("bad.xlsx", content) for _, content in bad), ("FULL.XLSX", FULL), ("xlsx", FULL), ("full.xlsx.csv", FULL)]
    parts = unzip_workbooks(spark.createDataFrame([(i, *f) for i, f in enumerate(files)], "file_id long, file_name string, content binary")).cache()
    cells = sorted(map(tuple, cells_of(parts).collect()), key=lambda c: c[:4])
    assert cells == [(i, *cell) for i in (0, 1) for cell in EXPECTED] + [(2, 0, 0, 0, "numeric", None, 1.0, None)]
    reasons = {r.file_id: r.text for r in parts.where("part = 'error'").collect()}
    assert reasons == {len(good) + i: reason for i, (reason, _) in enumerate(bad)}


@pytest.mark.parametrize("code, dated", [
    ("General", False), ("0.00E+00", False), ('0" days"', False), ("[Yellow]0", False), (r"0\d", False), ("[h]:mm", True),
    ("d/m/yy", True), ("[$-409]0.0", False), ("[Red]hh:mm", True), ("#,##0_y", False)])
def test_formats_that_show_a_date(spark, code, dated):
    row = spark.range(1).select(shows_date(F.lit("170"), F.lit(code)).alias("own"), shows_date(F.lit("14"), F.lit(None).cast("string")).alias("known"))
    assert row.first() == (dated, True)


def test_day_numbers_around_the_day_that_never_was(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    found = spark.createDataFrame([(1.0,), (59.0,), (61.0,), (45348.0000000116,)], "n double").select(date_of(F.col("n")).alias("d"))
    assert [r.d for r in found.collect()] == [dt.datetime(1900, 1, 1), dt.datetime(1900, 2, 28), dt.datetime(1900, 3, 1),
                                              dt.datetime(2024, 2, 26, 0, 0, 0, 1000)]


def test_stored_uploads(spark, sf0001):
    found = workbook_jobs.xlsx_file_scan(spark, sf0001).cache()
    assert found.groupBy("file_id", "sheet_index", "row_index", "col_index").count().where("count > 1").isEmpty()
    assert {r.cell_type for r in found.select("cell_type").distinct().collect()} >= {"string", "numeric", "date"}
