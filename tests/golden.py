"""A hand-made two-run table set (all names and values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

HEADER = ["BookingNo", "Corporate", "Status", "PaymentMode", "BookingBy"]

# One row per booking of run 1: BookingNo, Corporate, Status, PaymentMode, BookingBy.
RUN1 = [
    ["B01", "Globex", "Confirmed", "BTC", "amy"],
    [" B02 ", "Globex", "Confirmed", " btc ", " amy"],
    ["B03", "Globex", None, None, "Bo K"],
    ["B04", "Globex", " cancelled", "BTC", "amy"],
    ["B05", "Demo Co", "Void", "Cash", "amy"],
    ["B06", "Globex", "Canceled", "Cash", "amy"],
    ["B07", "Demo Co", "Confirmed", "BTC", "amy"],
    ["B08", "demo co", "Confirmed", "BTC", "amy"],
    ["B09", "Globex", "Confirmed", "BTC", "amy"],
    ["B10", "Globex", "Confirmed", "Cash", "amy"],
    ["B11", "Acme – North", "Confirmed", "BTC", "amy"],
    ["B12", "Acme – North", "Confirmed", "Cash", "zed"],
    ["B13", "Acme - North", "Confirmed", "Cash", "zed"],
    ["B14", "Acme - Shuttle", "Confirmed", "BTC", "amy"],
    ["B15", "Globex", "Confirmed", "BTC", "Amy"],
    ["B01", "Globex", "Confirmed", "BTC", "amy"],
    [None, "Globex", "Confirmed", "Cash", "amy"],
]


def run2_rows() -> list[list]:
    rows = [list(r) for r in RUN1]
    rows[1][2] = "Cancelled"
    rows[3][2] = "Confirmed"
    rows[14][4] = "amy"
    return rows


RULES = [
    (10, "status_exclude", "CANCELLED"),
    (20, "status_exclude", "VOID"),
    (30, "corporate_deny", "Demo Co"),
    (40, "corporate_deny", "Acme - Shuttle"),
    (50, "key_account", "Acme – North"),
    (60, "key_account", "Acme - Shuttle"),
    (70, "allowed_agent", "amy"),
    (80, "allowed_agent", "Bo K"),
]

ROUTES = [
    ("key_account", "KA {date}", "ka@x.example", None, None, False, "Key_Account", "Key Account Client"),
    ("btc", "BTC {date}", "a@x.example, ,***,b, a@x.example", None, None, False, "BTC", "All Corp BTC {date}"),
    ("non_btc", "Non BTC {date}", "c***@x.example", "d@x.example", None, False, "Non_BTC", "All Corp Non BTC {date}"),
]


def write_tables(spark, root: str) -> None:
    """Write the golden tables as Parquet under ``root``."""
    landed = dt.datetime(2025, 5, 14, 9, 0)
    files = [
        (1, 1, 20250514, dt.date(2025, 5, 14), "2025-05-01", "Bookings_Data_May_2025.xlsx", "Sheet1", landed, HEADER),
        (2, 1, 20250515, dt.date(2025, 5, 15), "2025-05-01", "Bookings_Data_May_2025.xlsx", "Sheet1",
         landed + dt.timedelta(days=1), HEADER),
    ]
    spark.createDataFrame(
        files,
        "extract_id long, branch_id long, run_id long, run_date date, file_date string, file_path string, "
        "sheet_name string, landed_at timestamp, header array<string>",
    ).write.mode("overwrite").parquet(f"{root}/extract_files.parquet")
    rows = [(1, i + 1, r) for i, r in enumerate(RUN1)] + [(2, i + 1, r) for i, r in enumerate(run2_rows())]
    spark.createDataFrame(rows, "extract_id long, row_no int, cells array<string>").write.mode("overwrite").parquet(
        f"{root}/extract_rows.parquet"
    )
    spark.createDataFrame(
        [("May-2025", 2, "B09"), ("Apr-2025", 2, "B10")], "store_month string, line_no int, BookingNo string"
    ).write.mode("overwrite").parquet(f"{root}/legacy_ledger.parquet")
    spark.createDataFrame(RULES, "rule_id long, list_name string, value string").write.mode("overwrite").parquet(
        f"{root}/routing_rules.parquet"
    )
    spark.createDataFrame(
        ROUTES,
        "route string, subject string, to_raw string, cc_raw string, bcc_raw string, send_if_empty boolean, "
        "file_prefix string, sheet_template string",
    ).write.mode("overwrite").parquet(f"{root}/report_routes.parquet")
