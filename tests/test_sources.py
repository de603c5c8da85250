"""Form bodies, id-map documents and workbooks from small rows built here."""

from __future__ import annotations

from kwhflow.sources import forms, id_map, workbooks


def test_form_walk_completes_on_value_and_splits_before_decoding(spark):
    posts = spark.createDataFrame([
        (1, "id=A1&tag=GEN.P&time=2024%2F1%2F5+17%3A30&value=12.5kWh&id=A2&value=1%2C869&id=A3"),
        (2, "id=V1&id=V2&note=x%3Dy&tag=&time=&value=&value=3"),
        (3, "id=V119+%26+Co%3D1&value=2"),
        (4, "id=nothing"),
    ], "request_id long, payload string")
    rows = sorted(tuple(r) for r in forms.scan_payloads(posts).collect())
    assert rows == [
        (1, 1, "A1", "GEN.P", "2024/1/5 17:30", "12.5kWh"),
        (1, 2, "A2", None, None, "1,869"),
        (2, 1, "V2", "", "", ""),
        (2, 2, None, None, None, "3"),
        (3, 1, "V119 & Co=1", None, None, "2"),
    ]


XML_OK = ("<?xml version='1.0'?><!-- c --><configuration><property><name>AC1</name><value>ST1</value>"
          "</property><PROPERTY><NAME>AC2</NAME><VALUE> ST2 </VALUE></PROPERTY>"
          "<property><name>AC1</name><value>ST9</value></property>"
          "<property><name>007</name><value>ST7</value></property></configuration>")
XML_ROOT = "<config><property><name>AC3</name><value>ST3</value></property></config>"
XML_BAD = ("<configuration><property><name>AC4</name></property><note>x</note>"
           "<property><value>S</value></property></configuration>")


def docs(spark):
    return spark.createDataFrame([(1, 1, XML_OK), (2, 2, XML_ROOT), (3, 3, XML_BAD)],
                                 "doc_id long, load_order int, xml_text string")


def test_id_map_scan_keeps_text_and_order(spark):
    rows = sorted(tuple(r) for r in id_map.scan_documents(docs(spark)).collect())
    assert rows[:4] == [(1, 1, "AC1", "ST1"), (1, 2, "AC2", " ST2 "), (1, 3, "AC1", "ST9"),
                        (1, 4, "007", "ST7")]
    assert (2, 1, "AC3", "ST3") in rows
    assert (3, 1, "AC4", None) in rows and (3, 2, None, "S") in rows


def test_id_map_check_counts_violations(spark):
    got = {r["doc_id"]: tuple(r)[1:] for r in id_map.check_documents(docs(spark)).collect()}
    assert got[1] == (True, 0, None)
    assert got[2] == (False, 1, "wrong_root")
    assert got[3] == (False, 3, "missing_value")


def test_first_entry_wins_over_valid_documents(spark):
    got = {r["account_id"]: r["station_id"] for r in id_map.id_map(docs(spark)).collect()}
    assert got == {"AC1": "ST1", "AC2": " ST2 ", "007": "ST7"}


def cell(rid, row, col, kind, s=None, n=None, d=None):
    return (rid, 0, row, col, kind, s, n, d)


def test_workbook_checks_and_scan(spark):
    import datetime as dt

    header = [cell(r, 0, c, "string", s) for r in (1, 2, 3)
              for c, s in enumerate(["ID", "measureTag", "SampleTime", "Value"])]
    cells = header + [
        cell(1, 1, 0, "string", "A1"), cell(1, 1, 1, "string", "GEN.P"),
        cell(1, 1, 2, "string", "2024-01-01 00:00:00"), cell(1, 1, 3, "numeric", n=2.5),
        cell(1, 2, 0, "string", "Id"), cell(1, 2, 1, "string", "x"),
        cell(1, 4, 0, "blank"), cell(1, 4, 1, "string", "GEN.P"), cell(1, 4, 2, "blank"),
        cell(1, 4, 3, "blank"),
        cell(2, 1, 0, "numeric", n=7.0), cell(2, 1, 1, "string", "GEN.P"),
        cell(2, 1, 2, "string", "t"), cell(2, 1, 3, "numeric", n=1.0),
        cell(3, 1, 0, "string", "A3"), cell(3, 1, 1, "string", "GEN.kWh"),
        cell(3, 1, 2, "date", d=dt.datetime(2024, 2, 3, 4, 5, 6)), cell(3, 1, 3, "numeric", n=4.0),
    ]
    schema = ("request_id long, sheet_index int, row_index int, col_index int, cell_type string, "
              "string_value string, numeric_value double, date_value timestamp")
    cell_df = spark.createDataFrame(cells, schema)
    requests = spark.createDataFrame(
        [(1, "a.b.xlsx", "xlsx"), (2, "b.xlsx", "xlsx"), (3, "c.xls", "xls"), (4, "d.XLSX", "xlsx")],
        "request_id long, file_name string, channel string").selectExpr(
        "request_id", "TIMESTAMP'2024-01-01 00:00:00' AS received_at", "file_name", "channel")
    books, rows = workbooks.assess(requests, cell_df)
    b = {r["request_id"]: r for r in books.collect()}
    assert b[4]["kind"] is None and b[1]["kind"] == "xlsx"
    assert b[1]["header_ok"] and b[1]["skipped"] == 2 and b[1]["data_rows"] == 2 and not b[1]["rejected"]
    assert b[2]["rejected"] and (b[2]["bad_row"], b[2]["bad_col"]) == (1, 0)
    scanned = sorted(tuple(r)[3:] for r in workbooks.scan_rows(books, rows).collect())
    assert scanned == [(1, "A1", "GEN.P", "2024-01-01 00:00:00", 2.5), (1, "A3", "GEN.kWh", "2024-02-03 04:05:06", 4.0),
                       (4, "", "GEN.P", "", 0.0)]
