"""Workbook export and read-back: exact rows, headers, empty reports."""

import pytest
from pyspark.sql import functions as F

from bookroute import jobs
from bookroute.plans import runs
from bookroute.schema import report_headers
from bookroute.session import ship_package
from bookroute.sinks.workbooks import build_xlsx, export_workbooks, write_workbook_files
from bookroute.sources.workbooks import read_workbooks, read_xlsx
from tests.golden import write_tables


def test_build_and_read_handmade_sheet():
    # Made-up cells with markup characters, blanks and non-ASCII text.
    rows = ["<row>" + "".join(f'<c t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>' for v in r) + "</row>"
            for r in (["007", "a &amp; b", ""], ["x", "&lt;tag&gt;", "café"])]
    back = read_xlsx(build_xlsx("All Corp BTC 14-May-2025", ["BookingNo", "Corporate", "Hub"], rows))
    assert back == [["BookingNo", "Corporate", "Hub"], ["007", "a & b", ""], ["x", "<tag>", "café"]]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden-books"))
    write_tables(spark, root)
    return root


def test_export_round_trip(spark, golden, tmp_path):
    ship_package(spark)
    books = runs.export_report_workbooks(spark, golden).collect()
    assert len(books) == 6
    rows = jobs.route_rows(spark, golden)
    for b in books:
        got = read_xlsx(b.content)
        assert got[0] == report_headers(b.route)
        want = rows.where((F.col("run_id") == b.run_id) & (F.col("route") == b.route)).orderBy("extract_id", "row_no")
        cols = [c for c in report_headers(b.route) if c != "Correct Cost Code"]
        expected = [[r[c] for c in cols] + ([""] if b.route == "key_account" else []) for r in want.collect()]
        assert got[1:] == expected
        assert b.n_rows == len(expected)
    assert {b.file_name for b in books if b.run_id == 20250514} == {
        "Key_Account_Report_14-May-2025.xlsx", "BTC_Report_14-May-2025.xlsx", "Non_BTC_Report_14-May-2025.xlsx"
    }


def test_written_files_read_back_with_spark(spark, golden, tmp_path):
    ship_package(spark)
    rows = jobs.route_rows(spark, golden)
    names = spark.createDataFrame(
        [(1, 20250514, "btc", "BTC_Report_14-May-2025.xlsx", "All Corp BTC 14-May-2025")],
        "branch_id long, run_id long, route string, file_name string, sheet_name string",
    ).withColumn("period", F.to_date(F.lit("2025-05-01")))
    books = export_workbooks(rows, names)
    write_workbook_files(books, str(tmp_path))
    headers, data = read_workbooks(spark, str(tmp_path))
    assert [list(r.header) for r in headers.collect()] == [report_headers("btc")]
    assert data.count() == 5
