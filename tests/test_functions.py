"""Calendar, recipient and cleaning expressions on hand-derived cases."""

import datetime as dt

from pyspark.sql import functions as F

from bookroute.functions import clean, fiscal_year, month_windows, parse_recipients, report_label
from bookroute.functions.text import fold_corporate

CALENDAR = [
    # run_date, window start, window end, report label, fiscal year
    ("2025-05-14", "2025-05-01", "2025-05-31", "14-May-2025", "2025-2026"),
    ("2025-04-01", "2025-03-01", "2025-03-31", "Mar-2025", "2024-2025"),
    ("2025-04-01", "2025-04-01", "2025-04-30", "Apr-2025", "2025-2026"),
    ("2025-01-01", "2024-12-01", "2024-12-31", "Dec-2024", "2024-2025"),
    ("2025-01-01", "2025-01-01", "2025-01-31", "Jan-2025", "2024-2025"),
    ("2024-03-01", "2024-02-01", "2024-02-29", "Feb-2024", "2023-2024"),
    ("2024-03-01", "2024-03-01", "2024-03-31", "Mar-2024", "2023-2024"),
]


def test_calendar_cases(spark):
    dates = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in {c[0] for c in CALENDAR}], "run_date date")
    w = dates.select("run_date", F.explode(month_windows("run_date")).alias("period")).select(
        "run_date", "period", F.last_day("period").alias("to"),
        report_label("run_date", "period").alias("label"), fiscal_year("period").alias("fy"),
    )
    got = {(str(r.run_date), str(r.period), str(r.to), r.label, r.fy) for r in w.collect()}
    assert got == set(CALENDAR)


def test_recipient_cases(spark):
    df = spark.createDataFrame(
        [("a@x.example, ,***,b, a@x.example",), ("a@x.example;b@x.example",), ("c***@x.example",), (None,), ("",)],
        "raw string",
    )
    got = [list(r.to) for r in df.select(parse_recipients("raw").alias("to")).collect()]
    assert got == [["a@x.example", "a@x.example"], ["a@x.example;b@x.example"], [], [], []]


def test_clean_strips_unicode_space_and_is_idempotent(spark):
    df = spark.createDataFrame([("  007\t",), (None,), ("　a  b ",)], "s string")
    once = [r.c for r in df.select(clean("s").alias("c")).collect()]
    assert once == ["007", "", "a  b"]
    twice = [r.c for r in df.select(clean(clean("s")).alias("c")).collect()]
    assert twice == once


def test_fold_corporate(spark):
    df = spark.createDataFrame([("Acme – North",), ("ACME-NORTH",), ("acme  -  north ",)], "s string")
    assert {r.f for r in df.select(fold_corporate("s").alias("f")).collect()} == {"ACME-NORTH"}
