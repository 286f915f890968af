"""Single filters applied alone, and run- or date-scoped row selections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookroute.schema import CORPORATE_DENY, STATUS_EXCLUDE
from bookroute.sources.rules import RuleLists


def exclude_statuses(conformed: DataFrame, rules: RuleLists) -> DataFrame:
    """Rows whose upper-cased status is not on the excluded list; blank passes."""
    flagged = rules.flag(conformed, STATUS_EXCLUDE, F.upper("Status"), "_excluded")
    return flagged.where(~F.col("_excluded")).drop("_excluded")


def exclude_corporates(conformed: DataFrame, rules: RuleLists) -> DataFrame:
    """Rows whose corporate equals no deny entry exactly; blank passes."""
    flagged = rules.flag(conformed, CORPORATE_DENY, "Corporate", "_denied")
    return flagged.where(~F.col("_denied")).drop("_denied")


def exclude_processed(conformed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows whose key is blank or absent from the ledger of the row's own period.

    Blank keys bypass the anti-join, so they never crowd one shuffle partition."""
    blank = F.col("BookingNo") == ""
    keyed = conformed.where(~blank).join(
        ledger.select("period", "BookingNo").distinct(), ["period", "BookingNo"], "left_anti"
    )
    return keyed.unionByName(conformed.where(blank))


def in_month_of(d: dt.date) -> Column:
    """Rows whose period is the first day of ``d``'s month."""
    return F.col("period") == F.lit(d.replace(day=1))


TRIP_FORMATS = ("dd-MM-yyyy HH:mm", "yyyy-MM-dd HH:mm:ss")


def trip_date(c: Column | str = "CabRequiredOn") -> Column:
    """The date of a trip date-time in either portal format; null if unreadable."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_date(F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in TRIP_FORMATS]))


def select_window_rows(rows: DataFrame, windows: DataFrame, date_column: str = "CabRequiredOn") -> DataFrame:
    """Rows whose date falls in one of their run's fetch windows.

    Windows are whole months, so the range test is an equi-join on the
    row's month and the window's period, per run date: no range or
    nested-loop join. ``rows`` carry ``run_date``; ``windows`` has
    (run_date, period, from_date, to_date)."""
    dated = rows.withColumn("_date", trip_date(date_column)).withColumn("_month", F.trunc("_date", "month"))
    w = windows.select("run_date", F.col("period").alias("_month"), F.col("period").alias("window"), "from_date", "to_date")
    hit = dated.join(w, ["run_date", "_month"])
    return hit.where(F.col("_date").between(F.col("from_date"), F.col("to_date"))).drop("_month", "from_date", "to_date")
