"""One-sheet workbook export of reports, built inside the Spark job.

Rows are rendered to sheet XML by built-in column functions on the JVM; a
grouped Arrow UDF then only orders each report's rendered rows and zips them
into an .xlsx file. Every report of the grid gets a group (a marker row is
added for each), so empty reports still produce a workbook with a header.
A report longer than a sheet continues on further sheets.

A workbook is one file, so one task builds each report's file; reports are
bounded by one branch, run, month and route.
"""

from __future__ import annotations

import io
import re
import zipfile

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookroute.schema import report_columns, report_headers

SHEET_ROWS = 1_048_576  # rows per sheet, header included
SHEET_NAME_MAX = 31
REPORT_KEYS = ("branch_id", "run_id", "period", "route")

_XML_INVALID = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"


def _xml_text(c: Column) -> Column:
    c = F.regexp_replace(F.coalesce(c, F.lit("")), _XML_INVALID, "")
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    return F.replace(c, F.lit(">"), F.lit("&gt;"))


def _cell_xml(text: str) -> str:
    text = re.sub(_XML_INVALID, "", text).replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
    return f'<c t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def row_xml(columns: list[str]) -> Column:
    """A sheet row of inline-string cells for ``columns``, rendered on the JVM."""
    cells = [
        F.concat(F.lit('<c t="inlineStr"><is><t xml:space="preserve">'), _xml_text(F.col(c)), F.lit("</t></is></c>"))
        for c in columns
    ]
    return F.concat(F.lit("<row>"), *cells, F.lit("</row>"))


def _sheet(rows_xml: list[str]) -> str:
    return (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        + "".join(rows_xml)
        + "</sheetData></worksheet>"
    )


def build_xlsx(sheet_name: str, header: list[str], rows_xml: list[str]) -> bytes:
    """An .xlsx file: the header row then ``rows_xml`` on one sheet, continued
    on further sheets ('<name> (2)', ...) past a sheet's row limit."""
    head = "<row>" + "".join(_cell_xml(h) for h in header) + "</row>"
    per = SHEET_ROWS - 1
    chunks = [rows_xml[i:i + per] for i in range(0, len(rows_xml), per)] or [[]]
    names = [sheet_name] + [f"{sheet_name[:SHEET_NAME_MAX - 6]} ({i + 1})" for i in range(1, len(chunks))]
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    esc = [n.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;") for n in names]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(
            "[Content_Types].xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            + "".join(
                f'<Override PartName="/xl/worksheets/sheet{i + 1}.xml" '
                'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
                for i in range(len(chunks))
            )
            + "</Types>",
        )
        z.writestr(
            "_rels/.rels",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
            "</Relationships>",
        )
        z.writestr(
            "xl/workbook.xml",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
            + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(esc))
            + "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(
                f'<Relationship Id="rId{i + 1}" Type="{rel}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                for i in range(len(chunks))
            )
            + "</Relationships>",
        )
        for i, chunk in enumerate(chunks):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", _sheet([head, *chunk]))
    return buf.getvalue()


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("branch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("period", T.DateType()),
        T.StructField("route", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _export_group(pdf: pd.DataFrame) -> pd.DataFrame:
    first = pdf.iloc[0]
    body = pdf[pdf["xml"].notna()].sort_values(["extract_id", "row_no"])
    content = build_xlsx(first["sheet_name"], report_headers(first["route"]), body["xml"].tolist())
    return pd.DataFrame(
        [{
            "branch_id": first["branch_id"], "run_id": first["run_id"], "period": first["period"],
            "route": first["route"], "file_name": first["file_name"], "sheet_name": first["sheet_name"],
            "n_rows": len(body), "content": content,
        }]
    )


def export_workbooks(rows: DataFrame, names: DataFrame) -> DataFrame:
    """One workbook per report of ``names`` (branch_id, run_id, period, route,
    file_name, sheet_name), holding that report's ``rows`` (route rows)."""
    names = names.select(
        *REPORT_KEYS, "file_name", F.substring("sheet_name", 1, SHEET_NAME_MAX).alias("sheet_name")
    )
    rendered = None
    for route in sorted({"key_account", "btc", "non_btc"}):
        cols = report_columns(route)
        part = rows.where(F.col("route") == route)
        if "CorrectCostCode" in cols:
            part = part.withColumn("CorrectCostCode", F.lit(""))
        part = part.select(*REPORT_KEYS, "extract_id", "row_no", row_xml(cols).alias("xml"))
        rendered = part if rendered is None else rendered.unionByName(part)
    marks = names.select(*REPORT_KEYS, F.lit(None).cast("long").alias("extract_id"),
                         F.lit(None).cast("int").alias("row_no"), F.lit(None).cast("string").alias("xml"))
    body = rendered.join(names, list(REPORT_KEYS)).unionByName(marks.join(names, list(REPORT_KEYS)))
    return body.groupBy(*REPORT_KEYS).applyInPandas(_export_group, EXPORT_SCHEMA)


def write_workbook_files(workbooks: DataFrame, folder: str) -> None:
    """Write each workbook's content as a file under
    ``folder/branch_id=<b>/run_id=<r>/period=<p>/``, from the executors."""

    def write(it):
        from pyarrow import fs

        if folder.startswith("file:") or "://" not in folder:
            filesystem, base = fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", folder)
        else:
            filesystem, base = fs.FileSystem.from_uri(folder)
        for batch in it:
            for r in batch.itertuples():
                d = f"{base}/branch_id={r.branch_id}/run_id={r.run_id}/period={r.period}"
                filesystem.create_dir(d, recursive=True)
                with filesystem.open_output_stream(f"{d}/{r.file_name}") as out:
                    out.write(r.content)
            yield pd.DataFrame({"n": [0]})

    workbooks.mapInPandas(write, "n long").count()
