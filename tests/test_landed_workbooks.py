"""Landed workbook files: cells as text, sheet order, gaps and damaged files."""

import io
import zipfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from bookroute import jobs
from bookroute.plans import runs
from bookroute.sources.workbooks import first_sheet

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# A made-up workbook whose first sheet is stored in the second file.
SHEET = """
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t xml:space="preserve"> Hub </t></is></c></row>
<row r="3"><c r="A3"><v>4087.0</v></c><c r="B3"><v>1.5165E3</v></c><c r="C3" s="1"><v>45791.4375</v></c>
<c r="D3" s="2"><v>45791.99999999</v></c><c r="E3" t="e"><v>#N/A</v></c></row>
<row r="4"><c r="A4" t="s"><v>1</v></c><c r="B4" s="3"><v>0.5</v></c><c r="C4" t="s"><v>2</v></c></row>
<row r="5"><c r="A5" t="s"><v>2</v></c></row>"""
PARTS = {
    "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet name="Rows" sheetId="1" r:id="b"/>'
                       '<sheet name="Sums" sheetId="2" r:id="a"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": "<Relationships>" + "".join(
        f'<Relationship Id="{i}" Type="{REL}/{t}" Target="{p}"/>' for i, t, p in [
            ("a", "worksheet", "worksheets/sheet1.xml"), ("b", "worksheet", "/xl/worksheets/sheet2.xml"),
            ("c", "styles", "styles.xml"), ("d", "sharedStrings", "sharedStrings.xml")]) + "</Relationships>",
    "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="164" formatCode="dd\\-mm\\-yyyy"/>'
                     '<numFmt numFmtId="165" formatCode="0.00&quot; days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
                     '<xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
    "xl/sharedStrings.xml": f"<sst {MAIN}><si><r><t>Booking</t></r><r><t>No</t></r><rPh><t>x</t></rPh></si>"
                            "<si><t>NA</t></si><si><t></t></si></sst>",
    "xl/worksheets/sheet1.xml": f'<worksheet {MAIN}><sheetData><row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>',
    "xl/worksheets/sheet2.xml": f"<worksheet {MAIN}><sheetData>{SHEET}</sheetData></worksheet>",
}
ROWS = [["BookingNo", None, " Hub "], [], ["4087", "1516.5", "2025-05-14 10:30:00", "2025-05-15 00:00:00"], ["NA", "0.5"]]


def workbook(**changed: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in {**PARTS, **changed}.items():
            z.writestr(name, text)
    return out.getvalue()


def test_first_sheet_as_text():
    assert first_sheet(workbook()) == ("Rows", ROWS)


@pytest.mark.parametrize("content", [None, b"", b"no workbook", workbook()[:900],
                                     workbook(**{"xl/worksheets/sheet2.xml": "<worksheet>"})])
def test_damaged_files_give_no_rows(content):
    assert first_sheet(content) == (None, [])


def test_job_stores_tables_and_lists_unreadable_files(spark, tmp_path, monkeypatch):
    empty = workbook(**{"xl/worksheets/sheet2.xml": f"<worksheet {MAIN}><sheetData/></worksheet>"})
    landed = (7, 20250514, date(2025, 5, 14), "2025-05-01", "in.xlsx", datetime(2025, 5, 14, 6))
    books = [(i, *landed, bytearray(c)) for i, c in enumerate([workbook(), b"broken", empty], 1)]
    spark.createDataFrame(books, "extract_id long, branch_id long, run_id long, run_date date, file_date string, "
                                 "file_path string, landed_at timestamp, content binary").write.parquet(f"{tmp_path}/extract_workbooks.parquet")
    monkeypatch.setattr(runs, "job_dir", lambda spark, job: f"{tmp_path}/out")
    got = runs.read_extract_workbooks(spark, str(tmp_path)).orderBy("row_no").collect()
    assert [tuple(r) for r in got] == [(1, i, "Rows", cells) for i, cells in enumerate(ROWS)]
    files = spark.read.parquet(f"{tmp_path}/out/extract_files.parquet").orderBy("extract_id").collect()
    assert [(f.extract_id, f.sheet_name, f.header) for f in files] == [(1, "Rows", ROWS[0]), (3, "Rows", [])]
    assert [r.extract_id for r in spark.read.parquet(f"{tmp_path}/out/unreadable_files").collect()] == [2]
    fields = {r.row_no: r.fields for r in jobs.read_extracts(spark, f"{tmp_path}/out").collect()}
    assert fields[2] == {"BookingNo": "4087", "Hub": "2025-05-14 10:30:00"}


def test_ledger_sizes_add_up_to_the_ledger(spark, sf001):
    sizes = runs.ledger_month_sizes(spark, sf001).collect()
    ledger = runs.rebuild_ledger(spark, sf001).groupBy("period", F.col("run_id").cast("long")).count().collect()
    assert {(r.period, r.run_id): r["keys"] for r in sizes} == {(r[0], r[1]): r[2] for r in ledger}
    for r in sizes:
        month = [s["keys"] for s in sizes if s.period == r.period]
        assert (r.month_pieces, r.month_keys) == (len(month), sum(month))
