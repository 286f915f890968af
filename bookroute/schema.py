"""Column sets and fixed vocabularies of the booking extracts and reports."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 standard booking fields, in report order. They are also the whole
# required input of an extract.
STANDARD_FIELDS: tuple[str, ...] = (
    "BookingNo", "BookerName", "Corporate", "Traveller", "CabRequiredOn",
    "Mobile", "Email", "PaymentMode", "BookingBy", "BookingOn", "Status",
    "Hub", "Run", "EmployeeID", "CostCode", "TransNo", "PackageName",
)

# Columns of the key-account report, in order, before its blank review column.
KEY_ACCOUNT_FIELDS: tuple[str, ...] = (
    "BookingNo", "Corporate", "Traveller", "CabRequiredOn", "Mobile", "Email",
    "PaymentMode", "Status", "Hub", "CostCode",
)
# The review column: stored as CorrectCostCode, headed as below in written files.
REVIEW_COLUMN = "CorrectCostCode"
REVIEW_HEADER = "Correct Cost Code"

# Columns of the published status snapshot, in order.
SNAPSHOT_FIELDS: tuple[str, ...] = ("BookingNo", "Corporate", "CabRequiredOn", "Status", "Hub", "Run")

# Report routes, in the order reports are listed; "unrouted" is counted but never written.
REPORT_ROUTES: tuple[str, ...] = ("key_account", "btc", "non_btc")
COUNTED_ROUTES: tuple[str, ...] = REPORT_ROUTES + ("unrouted",)

# Names of the rule lists in the routing_rules table.
STATUS_EXCLUDE = "status_exclude"
CORPORATE_DENY = "corporate_deny"
KEY_ACCOUNT = "key_account"
ALLOWED_AGENT = "allowed_agent"

# Payment mode that sends an allowed agent's row to the bill-to-company report.
BTC = "BTC"

# Code points stripped from both ends of every cell and header name: the
# characters Python's str.strip() treats as white space.
WHITESPACE = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680,
              *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# Cell texts a spreadsheet reader treats as missing (pandas' default NA values).
NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Identity columns carried by every row-level result.
ROW_IDS: tuple[str, ...] = ("branch_id", "run_id", "extract_id", "row_no", "period")

ROUTE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("branch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("extract_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("period", T.DateType()),
        T.StructField("route", T.StringType()),
    ]
    + [T.StructField(f, T.StringType()) for f in STANDARD_FIELDS]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("BookingNo", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("extract_id", T.LongType()),
        T.StructField("period", T.DateType()),
    ]
)


def report_columns(route: str) -> list[str]:
    """Data columns of a written report for ``route``, in order."""
    if route == "key_account":
        return [*KEY_ACCOUNT_FIELDS, REVIEW_COLUMN]
    return list(STANDARD_FIELDS)


def report_headers(route: str) -> list[str]:
    """Header cells of a report file for ``route``, in order."""
    return [REVIEW_HEADER if c == REVIEW_COLUMN else c for c in report_columns(route)]
