"""Key-account reports whose review column comes with suggested cost codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookroute.operators.cost_codes import VOTE_FIELDS, suggest_codes
from bookroute.operators.history import booking_state
from bookroute.operators.quality import COST_CODE_PATTERN
from bookroute.plans.context import Context
from bookroute.plans.runs import stored_report, with_headers
from bookroute.schema import KEY_ACCOUNT, REVIEW_HEADER
from bookroute.session import job_dir
from bookroute.sinks.store import Store


def fill_reports(ctx: Context, store: Store) -> DataFrame:
    """Write the key-account reports of all runs with 'Correct Cost Code' filled in where
    a row lacks a proper code and other bookings suggest one.

    Returns every row that lacks one, with its suggestion, if any."""
    rows = store.stage(ctx.route_rows().where("route = 'key_account'"), "key-account-rows")
    gaps = rows.where(~F.col("CostCode").rlike(COST_CODE_PATTERN))
    bookings = booking_state(ctx.conformed(), fields=VOTE_FIELDS).select("BookingNo", *[f"s.{f}" for f in VOTE_FIELDS])
    # Only key accounts have gaps to fill, so no other corporate's bookings need to vote.
    voters = ctx.rules.flag(bookings, KEY_ACCOUNT, "Corporate", "votes_count").where("votes_count").drop("votes_count")
    suggested = store.stage(suggest_codes(gaps, voters), "suggested-codes")

    codes = suggested.select("extract_id", "row_no", "suggested")
    report = stored_report(rows, "key_account")
    filled = report.join(codes, ["extract_id", "row_no"], "left").withColumn(
        REVIEW_HEADER, F.coalesce("suggested", REVIEW_HEADER)).select(*report.columns)
    store.write_runs("reports/key_account", with_headers(filled, ctx.files.where("counted")), fresh=True)

    return gaps.join(suggested, ["extract_id", "row_no"], "left").select(
        "extract_id", "row_no", "run_id", "period", "BookingNo", "suggested", "basis",
        F.coalesce("votes", F.lit(0)).cast("long").alias("votes"))


def fill_cost_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested cost codes for the key-account report rows of all runs."""
    return fill_reports(Context(spark, tables_dir), Store(spark, job_dir(spark, "fill_cost_codes")))
