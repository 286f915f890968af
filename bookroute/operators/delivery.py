"""Report names, recipients and the delivery outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookroute.functions.calendar import extract_file_name, report_label
from bookroute.functions.recipients import parse_recipients


def recipients(routes: DataFrame) -> DataFrame:
    """Parsed To, Cc and Bcc lists, the envelope and the To header, per route."""
    to, cc, bcc = (parse_recipients(c) for c in ("to_raw", "cc_raw", "bcc_raw"))
    return routes.select(
        "route",
        to.alias("to"),
        cc.alias("cc"),
        bcc.alias("bcc"),
        F.concat(to, cc, bcc).alias("envelope"),
        F.array_join(to, ", ").alias("to_header"),
    )


def report_grid(reports: DataFrame, routes: DataFrame) -> DataFrame:
    """Each (branch_id, run_id, period) report set, once per configured route,
    with the route's settings and the report label."""
    names = routes.agg(F.collect_list("route")).scalar()
    grid = reports.select(
        "branch_id", "run_id", "run_date", "period", F.explode(names).alias("route"),
    )
    return grid.join(routes, "route").withColumn(
        "label", report_label("run_date", "period")
    )


def report_names(grid: DataFrame) -> DataFrame:
    """Extract name, report file name, sheet name and subject per report."""
    return grid.select(
        "branch_id", "run_id", "period", "route", "label",
        extract_file_name("period").alias("extract_name"),
        F.concat(F.col("file_prefix"), F.lit("_Report_"), F.col("label"), F.lit(".xlsx")).alias("file_name"),
        F.replace(F.col("sheet_template"), F.lit("{date}"), F.col("label")).alias("sheet_name"),
        F.replace(F.col("subject"), F.lit("{date}"), F.col("label")).alias("subject"),
    )


def outbox(grid: DataFrame, row_counts: DataFrame) -> DataFrame:
    """The mail decision per report: 'skipped_empty' for an empty report not
    sent when empty, else 'skipped_no_recipient' without a valid To, else 'ready'."""
    to, cc, bcc = (parse_recipients(c) for c in ("to_raw", "cc_raw", "bcc_raw"))
    counted = grid.join(row_counts, ["branch_id", "run_id", "period", "route"], "left").withColumn(
        "n_rows", F.coalesce("n_rows", F.lit(0)).cast("long")
    )
    out = counted.select(
        "branch_id", "run_id", "period", "route", "n_rows", "label",
        F.replace(F.col("subject"), F.lit("{date}"), F.col("label")).alias("subject"),
        F.concat(F.col("file_prefix"), F.lit("_Report_"), F.col("label"), F.lit(".xlsx")).alias("attachment"),
        to.alias("to"), cc.alias("cc"), bcc.alias("bcc"), "send_if_empty",
    )
    decision = (
        F.when((F.col("n_rows") == 0) & ~F.coalesce("send_if_empty", F.lit(False)), "skipped_empty")
        .when(F.size("to") == 0, "skipped_no_recipient")
        .otherwise("ready")
    )
    return out.withColumn("decision", decision).drop("send_if_empty")


def report_row_counts(route_rows: DataFrame) -> DataFrame:
    """Rows per (branch_id, run_id, period, route) of the report rows."""
    return route_rows.groupBy("branch_id", "run_id", "period", "route").agg(F.count("*").alias("n_rows"))
