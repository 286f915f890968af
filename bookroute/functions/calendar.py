"""Calendar expressions: month windows, labels and fiscal years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(period: Column | str) -> Column:
    """'May-2025': English month abbreviation and year; names output and ledger folders."""
    return F.date_format(_col(period), "MMM-yyyy")


def report_label(run_date: Column | str, period: Column | str) -> Column:
    """The month label for another month's report or for a run on the 1st,
    otherwise the run date as 'dd-MMM-yyyy'."""
    d, p = _col(run_date), _col(period)
    other_month = (F.year(d) != F.year(p)) | (F.month(d) != F.month(p))
    return F.when(other_month | (F.dayofmonth(d) == 1), month_label(p)).otherwise(
        F.date_format(d, "dd-MMM-yyyy")
    )


def fiscal_year(d: Column | str) -> Column:
    """April-to-March fiscal year as 'YYYY-YYYY', from the year three months earlier."""
    y = F.year(F.add_months(_col(d), -3))
    return F.format_string("%d-%d", y, y + 1)


def month_windows(run_date: Column | str) -> Column:
    """Array of the month starts a run fetches: on the 1st the previous month
    and then the current one, otherwise the current month only."""
    d = _col(run_date)
    m = F.trunc(d, "month")
    return F.when(F.dayofmonth(d) == 1, F.array(F.add_months(m, -1), m)).otherwise(F.array(m))


def extract_file_name(period: Column | str) -> Column:
    """'Bookings_Data_May_2025_(Complete May 2025).xlsx' for the month of ``period``."""
    p = _col(period)
    month, year = F.date_format(p, "MMMM"), F.date_format(p, "yyyy")
    return F.concat(
        F.lit("Bookings_Data_"), month, F.lit("_"), year,
        F.lit("_(Complete "), month, F.lit(" "), year, F.lit(").xlsx"),
    )
