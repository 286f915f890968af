"""From landed workbook files to finished reports, and what a shared ledger costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookroute.operators.comparison import possible_routes
from bookroute.operators.judge import RUN_ORDER
from bookroute.plans.context import Context
from bookroute.plans.runs import backfill, export_reports, land_workbooks
from bookroute.schema import ROUTE_ROW_SCHEMA, STANDARD_FIELDS
from bookroute.session import job_dir
from bookroute.sinks.store import Store
from bookroute.sources.tables import Tables


def _landed(spark: SparkSession, tables_dir: str, job: str) -> tuple[Context, Store]:
    """The workbook files read into a new store, and the job inputs with these extracts
    and an empty ledger."""
    store = Store(spark, job_dir(spark, job))
    land_workbooks(store, Tables(spark, tables_dir).extract_workbooks)
    ctx = Context(spark, tables_dir, extracts_dir=store.root)
    ctx.legacy = spark.createDataFrame([], "period date, BookingNo string, run_id long")
    return ctx, store


def workbook_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process landed workbook files from the bytes to the reports: read them, route their
    bookings, record the reported booking numbers per month, and write every report as a
    workbook. Returns the report rows; unreadable files are listed in the store."""
    ctx, store = _landed(spark, tables_dir, "workbook_reports")
    rows = backfill(ctx, store)
    export_reports(ctx, store, rows)
    return rows


def lost_to_other_branches(rows: DataFrame) -> DataFrame:
    """Report rows that only fail because another branch used their number first.

    ``rows`` come from ``possible_routes``. A month's ledger is shared, so of all extracts
    with a number the first one reports it. These are the rows of each other branch's own
    first extract, with the extract that was first of all as ``claimed_by``. Both firsts
    come from one aggregate per branch and number and a second over its result."""
    keyed = rows.where((F.col("BookingNo") != "") & F.col("passes"))
    own = keyed.groupBy("period", "BookingNo", "branch_id").agg(F.min(F.struct(*RUN_ORDER)).alias("own"))
    first = own.groupBy("period", "BookingNo").agg(F.min("own").alias("first"))
    lost = own.join(first, ["period", "BookingNo"]).where(F.col("own") != F.col("first")).select(
        "period", "BookingNo", F.col("own.extract_id").alias("extract_id"), F.col("first.extract_id").alias("claimed_by"))
    return keyed.join(lost, ["period", "BookingNo", "extract_id"]).withColumn("route", F.explode("routes")).select(
        *ROUTE_ROW_SCHEMA.names, "claimed_by")


def recover_branch_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write supplementary reports with the bookings that never reached one because another
    branch had used their number in the same month, and return their rows."""
    ctx, store = _landed(spark, tables_dir, "recover_branch_bookings")
    wanted = ["branch_id", "run_id", "extract_id", "row_no", "period", "landed_at", *STANDARD_FIELDS, "passes", "routes"]
    rows = store.stage(possible_routes(ctx.conformed(), ctx.rules).where("passes").select(*wanted), "possible")
    lost = lost_to_other_branches(rows)
    path = store.path("supplementary")
    lost.hint("rebalance", "branch_id", "period", "route").write.partitionBy("branch_id", "period", "route").parquet(path)
    return spark.read.schema(lost.schema).parquet(path).select(*lost.columns)
