"""One function per named job, each taking ``(spark, tables_dir)``.

``tables_dir`` is the folder holding the input tables as
``<name>.parquet``. Each function returns a DataFrame; jobs that also write
tables write them under a new folder in the session's shared folder
(``spark.checkpoint.dir``). Jobs with a run or date parameter take the latest
run or date of the landed extracts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookroute.functions.calendar import extract_file_name, fiscal_year, month_label, month_windows, report_label
from bookroute.operators import audit as _audit
from bookroute.operators import delivery as _delivery
from bookroute.operators import filters as _filters
from bookroute.operators import history as _history
from bookroute.operators import quality as _quality
from bookroute.operators.conform import attach_files
from bookroute.operators.conform import match_keys as _match_keys
from bookroute.operators.history import run_date_of
from bookroute.operators.judge import is_btc
from bookroute.operators.ranking import rank_extracts
from bookroute.operators.routing import (
    agent_report,
    key_account_report as _key_account_report,
    unrouted_rows as _unrouted_rows,
)
from bookroute.plans.context import Context
from bookroute.schema import SNAPSHOT_FIELDS, STANDARD_FIELDS
from bookroute.session import job_dir
from bookroute.sinks.store import Store
from bookroute.sources.extracts import header_check, read_extracts as _read_extracts, tag_period as _tag_period

log = logging.getLogger(__name__)


def tag_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed extract with the month it covers."""
    files = Context(spark, tables_dir).tables.extract_files
    return _tag_period(files).select("extract_id", "branch_id", "run_id", "run_date", "period")


def read_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each extract row as a map from its file's own header names to cells."""
    ctx = Context(spark, tables_dir)
    return _read_extracts(ctx.tables.extract_files, ctx.tables.extract_rows)


def extract_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header validation per landed extract, with a warning if any lacks or repeats a
    standard column."""
    checks = header_check(Context(spark, tables_dir).tables.extract_files)
    lacking, repeating = checks.agg(F.count_if(F.size("missing") > 0), F.count_if(F.size("repeated") > 0)).first()
    if lacking or repeating:
        log.warning("%s extracts lack standard columns and %s repeat a column name", lacking, repeating)
    return checks


def conform_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extract row as the 17 cleaned standard fields."""
    ctx = Context(spark, tables_dir)
    return ctx.conformed(counted_only=False).select(
        "extract_id", "row_no", "branch_id", "run_id", "period", *STANDARD_FIELDS
    )


def match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison keys of every cleaned row."""
    return _match_keys(Context(spark, tables_dir).conformed(counted_only=False))


def route_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every backfill survivor once per report it lands in."""
    return Context(spark, tables_dir).route_rows()


def key_account_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _key_account_report(Context(spark, tables_dir).route_rows())


def btc_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agent_report(Context(spark, tables_dir).route_rows(), "btc")


def non_btc_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agent_report(Context(spark, tables_dir).route_rows(), "non_btc")


def unrouted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _unrouted_rows(Context(spark, tables_dir).routed(passing_only=True))


# --- parameters -------------------------------------------------------------

def latest_run_id(ctx: Context) -> int:
    """The run processed by run-scoped jobs (see ``Context.default_run_id``)."""
    return ctx.default_run_id()


def latest_run_date(ctx: Context):
    """The date used by date-scoped jobs: that run's date."""
    return ctx.run_date_of(ctx.default_run_id())


# --- filters ----------------------------------------------------------------

def exclude_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows whose upper-cased status is not excluded."""
    ctx = Context(spark, tables_dir)
    return _filters.exclude_statuses(ctx.conformed(counted_only=False), ctx.rules).select(
        "extract_id", "row_no", "run_id", "period", "Status"
    )


def exclude_corporates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows whose corporate is not on the deny list."""
    ctx = Context(spark, tables_dir)
    return _filters.exclude_corporates(ctx.conformed(counted_only=False), ctx.rules).select(
        "extract_id", "row_no", "run_id", "period", "Corporate"
    )


def ledger_before(ctx: Context, run_id: int) -> DataFrame:
    """The ledger as it stood before ``run_id``: legacy keys and keys of
    counted extracts of earlier runs."""
    earlier = ctx.conformed(files=ctx.files.where(F.col("counted") & (F.col("run_id") < run_id)))
    return ctx.ledger(conformed=earlier)


def exclude_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the default run whose key is blank or not yet in its month's ledger."""
    ctx = Context(spark, tables_dir)
    r = latest_run_id(ctx)
    rows = ctx.conformed(files=ctx.files.where(F.col("run_id") == r))
    return _filters.exclude_processed(rows, ledger_before(ctx, r)).select(
        "extract_id", "row_no", "period", "BookingNo"
    )


def current_period_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the default run date's extracts that cover that date's month."""
    ctx = Context(spark, tables_dir)
    d = latest_run_date(ctx)
    files = ctx.files.where((F.col("run_date") == F.lit(d)) & _filters.in_month_of(d))
    return ctx.conformed(files=files).select("extract_id", "row_no", "branch_id", "period", "BookingNo")


def select_window_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each landed extract whose trip date lies in one of its run's
    fetch windows: the rows the portal's date selection returns."""
    ctx = Context(spark, tables_dir)
    windows = extract_windows(spark, tables_dir)
    rows = ctx.conformed(counted_only=False)
    return _filters.select_window_rows(rows, windows).select(
        "extract_id", "row_no", "run_date", "window", F.col("_date").alias("trip_date"), "BookingNo"
    )


def status_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six cleaned columns of every row of every extract whose header has them."""
    ctx = Context(spark, tables_dir)
    ok = header_check(ctx.tables.extract_files).where("snapshot_ok").select("extract_id")
    files = ctx.files.join(ok, "extract_id", "left_semi")
    return ctx.conformed(files=files, fields=SNAPSHOT_FIELDS).select("extract_id", "row_no", *SNAPSHOT_FIELDS)


# --- backfill views -----------------------------------------------------------

def month_close_catchup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows of a closed month first surviving in the next month's 1st fetch."""
    rows = Context(spark, tables_dir).route_rows()
    return rows.where(F.col("period") < F.trunc(run_date_of(F.col("run_id")), "month"))


def filter_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return _audit.filter_funnel(ctx.files.where("counted"), ctx.judged())


def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return _audit.route_counts(ctx.files.where("counted"), ctx.routed(passing_only=True))


def new_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _audit.new_keys(Context(spark, tables_dir).judged())


def ledger_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return _audit.ledger_stats(ctx.ledger(), ctx.files.where("counted"))


def drop_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _audit.drop_reasons(Context(spark, tables_dir).routed())


def run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    counted = ctx.files.where("counted")
    # Counted in three ways, so judged once and stored; only what is counted.
    store = Store(spark, job_dir(spark, "run_audit"))
    routed = store.stage(ctx.routed().select("extract_id", "run_id", "period", "BookingNo", "outcome", "routes"), "judged")
    return _audit.run_audit(
        ctx.tables.extract_files,
        _audit.filter_funnel(counted, routed),
        _audit.route_counts(counted, routed),
        ctx.ledger_from(routed),
    )


def merge_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger before the default run united with that run's new keys."""
    ctx = Context(spark, tables_dir)
    r = latest_run_id(ctx)
    before = ledger_before(ctx, r)
    run_rows = ctx.conformed(files=ctx.files.where(F.col("counted") & (F.col("run_id") == r)))
    added = _audit.new_keys(ctx.judged(conformed=run_rows, prior=before))
    return (
        before.select("period", "BookingNo")
        .unionByName(added.select("period", "BookingNo"))
        .where(F.col("BookingNo") != "")
        .distinct()
    )


def latest_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's extracts of a month ranked newest first."""
    ctx = Context(spark, tables_dir)
    return rank_extracts(ctx.files).select("extract_id", "branch_id", "period", "rank", "state")


# --- calendar ---------------------------------------------------------------

def _run_dates(ctx: Context) -> DataFrame:
    return ctx.tables.extract_files.select("run_date").distinct()


def extract_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month windows each run date fetches."""
    ctx = Context(spark, tables_dir)
    return _run_dates(ctx).select("run_date", F.explode(month_windows("run_date")).alias("period")).select(
        "run_date", "period", F.col("period").alias("from_date"), F.last_day("period").alias("to_date")
    )


def plan_extract_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date and window: dates, file name, fiscal year and report label."""
    ctx = Context(spark, tables_dir)
    w = _run_dates(ctx).select("run_date", F.posexplode(month_windows("run_date")).alias("pos", "period"))
    return w.select(
        "run_date",
        (F.col("pos") + 1).cast("int").alias("window_no"),
        "period",
        F.col("period").alias("from_date"),
        F.last_day("period").alias("to_date"),
        extract_file_name("period").alias("file_name"),
        fiscal_year("period").alias("fiscal_year"),
        report_label("run_date", "period").alias("label"),
    )


def fiscal_year_of_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The April-to-March fiscal year of each extract month."""
    periods = Context(spark, tables_dir).files.select("period").distinct()
    return periods.select("period", fiscal_year("period").alias("fiscal_year"))


def month_label_of_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    periods = Context(spark, tables_dir).files.select("period").distinct()
    return periods.select("period", month_label("period").alias("label"))


def report_label_of_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = Context(spark, tables_dir).files.select("run_date", "period").distinct()
    return pairs.select("run_date", "period", report_label("run_date", "period").alias("label"))


# --- delivery -----------------------------------------------------------------

def _report_sets(ctx: Context) -> DataFrame:
    return ctx.files.where("counted").select("branch_id", "run_id", "run_date", "period").distinct()


def report_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return _delivery.report_names(_delivery.report_grid(_report_sets(ctx), ctx.tables.report_routes))


def parse_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _delivery.recipients(Context(spark, tables_dir).tables.report_routes)


def delivery_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    grid = _delivery.report_grid(_report_sets(ctx), ctx.tables.report_routes)
    return _delivery.outbox(grid, _delivery.report_row_counts(ctx.route_rows()))


# --- checks and analyses -------------------------------------------------------

def trip_window_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality.trip_window_check(Context(spark, tables_dir).conformed(counted_only=False))


def null_token_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    joined = attach_files(ctx.tables.extract_rows, ctx.layout(counted_only=False), ctx.files_broadcast_ok)
    return _quality.null_token_audit(joined)


def corporate_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return _quality.corporate_near_misses(ctx.conformed(counted_only=False), ctx.rules)


def agent_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return _quality.agent_near_misses(ctx.conformed(counted_only=False), ctx.rules)


def new_corporate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return _quality.new_corporate_names(ctx.conformed(counted_only=False), ctx.rules)


def rule_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return _quality.rule_list_audit(ctx.rules, ctx.conformed(counted_only=False))


def denied_key_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return _quality.denied_key_accounts(ctx.conformed(counted_only=False), ctx.rules)


def key_account_cost_code_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _key_account_report(Context(spark, tables_dir).route_rows())
    return _quality.key_account_cost_code_gaps(rows)


def missed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality.missed_runs(Context(spark, tables_dir).tables.extract_files)


def approx_distinct_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality.approx_distinct_bookings(Context(spark, tables_dir).conformed(counted_only=False))


def repeated_keys_in_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history.repeated_keys_in_extract(Context(spark, tables_dir).conformed(counted_only=False))


def extract_shrink_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return _history.extract_shrink_check(ctx.files.where("counted"), ctx.conformed())


def extract_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return _history.extract_changes(ctx.files.where("counted"), ctx.conformed())


def booking_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history.booking_status_history(Context(spark, tables_dir).conformed())


def report_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return _history.report_lag(ctx.ledger(), ctx.conformed())


def report_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history.report_lag_percentiles(report_lag(spark, tables_dir))


def reinstated_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history.reinstated_bookings(Context(spark, tables_dir).judged())


def cancelled_after_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return _history.cancelled_after_report(ctx.ledger(), ctx.conformed(), ctx.rules)


def cross_month_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history.cross_month_keys(Context(spark, tables_dir).ledger())


def duplicate_extract_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return _history.duplicate_extract_files(ctx.files, ctx.tables.extract_rows)


def multi_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows in the key-account report and in an agent report too."""
    routed = Context(spark, tables_dir).routed(passing_only=True)
    both = routed.where((F.col("outcome") == "kept") & F.col("key_account") & F.col("agent_ok"))
    return both.select(
        "extract_id", "row_no", "run_id", "period",
        F.when(is_btc(), "btc").otherwise("non_btc").alias("other_route"),
        "BookingNo", "Corporate", "BookingBy",
    )


def blank_key_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often blank-key rows are reported, per branch, month and report."""
    rows = Context(spark, tables_dir).route_rows().where(F.col("BookingNo") == "")
    return rows.groupBy("branch_id", "period", "route").agg(
        F.count("*").alias("rows"),
        F.countDistinct("extract_id").alias("extracts"),
        F.countDistinct("run_id").alias("runs"),
    )


def _volume(rows: DataFrame, *keys: str) -> DataFrame:
    key = F.when(F.col("BookingNo") != "", F.col("BookingNo"))
    return rows.groupBy(*keys).agg(
        F.count("*").alias("rows"), F.countDistinct(key).alias("keys"), F.countDistinct("run_id").alias("runs")
    )


def unrouted_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _volume(_unrouted_rows(Context(spark, tables_dir).routed(passing_only=True)), "period", "BookingBy")


def monthly_route_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _volume(Context(spark, tables_dir).route_rows(), "branch_id", "period", "route")


def late_arrivals_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = month_close_catchup(spark, tables_dir)
    keyed_row = F.col("BookingNo") != ""
    return rows.groupBy("branch_id", "period").agg(
        F.count("*").alias("rows"),
        F.count_if(keyed_row).alias("keyed_rows"),
        F.countDistinct(F.when(keyed_row, F.col("BookingNo"))).alias("keys"),
        F.count_if(~keyed_row).alias("blank_rows"),
    )
