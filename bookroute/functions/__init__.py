"""Column expressions used throughout the jobs. All are built-in Spark functions."""

from bookroute.functions.calendar import (
    extract_file_name,
    fiscal_year,
    month_label,
    month_windows,
    report_label,
)
from bookroute.functions.recipients import parse_recipients
from bookroute.functions.text import blank_null_token, clean, fold_agent, fold_corporate, strip_ws

__all__ = [
    "blank_null_token",
    "clean",
    "extract_file_name",
    "fiscal_year",
    "fold_agent",
    "fold_corporate",
    "month_label",
    "month_windows",
    "parse_recipients",
    "report_label",
    "strip_ws",
]
