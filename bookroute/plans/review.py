"""Jobs that review the reports: a change of rules, and what was missed or is out of date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookroute.operators import comparison
from bookroute.plans.context import Context
from bookroute.schema import CORPORATE_DENY, KEY_ACCOUNT, STANDARD_FIELDS
from bookroute.session import job_dir
from bookroute.sinks.store import Store
from bookroute.sources.rules import RuleLists


def preview_rules(ctx: Context, store: Store, changed: DataFrame) -> DataFrame:
    """Report rows that would appear or vanish over all runs if the table ``changed``
    replaced the routing rules. Nothing stored before is touched.

    The extracts are read once for both rule sets; what either lets pass is staged."""
    rows = comparison.under_both_rules(ctx.conformed(), ctx.rules, RuleLists.from_table(changed)).select(
        "extract_id", "row_no", "run_id", "landed_at", "period", "BookingNo", "Corporate",
        "passes", "routes", "new_passes", "new_routes")
    return comparison.changed_report_rows(store.stage(rows, "both-rules"), ctx.legacy)


def without_denied_key_accounts(rules: DataFrame) -> DataFrame:
    """The rules without the deny entries that keep a key account out of every report."""
    accounts = rules.where(F.col("list_name") == KEY_ACCOUNT).select("value").distinct()
    denied = F.col("list_name") == CORPORATE_DENY
    return rules.where(~denied).unionByName(rules.where(denied).join(accounts, "value", "left_anti").select(*rules.columns))


def preview_rule_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report rows that change if no key account is denied any more."""
    ctx = Context(spark, tables_dir)
    store = Store(spark, job_dir(spark, "preview_rule_change"))
    return preview_rules(ctx, store, without_denied_key_accounts(ctx.tables.routing_rules))


def due_rows(ctx: Context) -> DataFrame:
    """Report rows that the months' newest extracts call for, whatever was reported.

    A branch's month is judged by its newest extract that has rows."""
    filled = ctx.tables.extract_rows.select("extract_id").distinct()
    newest = ctx.files.join(filled, "extract_id", "left_semi").groupBy("branch_id", "period").agg(
        F.max(F.struct("run_id", "landed_at", "extract_id"))["extract_id"].alias("extract_id"))
    files = ctx.files.join(newest.select("extract_id"), "extract_id", "left_semi")
    rows = comparison.possible_routes(ctx.conformed(files=files), ctx.rules)
    return rows.where("passes").withColumn("route", F.explode("routes"))


def reconcile_month_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings that belong in a month's report but never got there, and reported ones
    that no longer belong, by the month's newest extracts."""
    ctx = Context(spark, tables_dir)
    return comparison.reconcile(comparison.reported_and_due(ctx.route_rows(), due_rows(ctx), ctx.legacy))


def correction_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a correction report per month and route, beside the earlier reports, and
    return what they hold: bookings to add, change or withdraw."""
    ctx = Context(spark, tables_dir)
    store = Store(spark, job_dir(spark, "correction_reports"))
    found = comparison.corrections(comparison.reported_and_due(ctx.route_rows(), due_rows(ctx), ctx.legacy, STANDARD_FIELDS))
    found.hint("rebalance", "period", "route").write.partitionBy("period", "route").parquet(store.path("corrections"))
    return spark.read.schema(found.schema).parquet(store.path("corrections")).select(*found.columns)
