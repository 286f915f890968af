"""Carrying on from a lasting store: take every landed run it has not processed.

The store's journal names the runs that are done. The others are judged together, with
the result of taking them one after another: a booking number goes to the first of them
that may report it, unless the ledger held it before. So a gap of a year costs one pass
over its extracts, not one per day.

The journal entry is a run's last write. Until then its keys do not count as held, and
doing the runs again replaces their outputs, so a stop at any point is repaired by the
next call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookroute.operators import audit, delivery
from bookroute.operators.history import run_states
from bookroute.operators.routing import route_rows
from bookroute.plans.context import Context
from bookroute.plans.runs import RunStopped, backfill, import_legacy_keys, stored_report, with_headers
from bookroute.plans.snapshot import publish_snapshot
from bookroute.schema import REPORT_ROUTES
from bookroute.session import job_dir
from bookroute.sinks.store import Store
from bookroute.sources.extracts import header_check

# The writes of a catch-up, in order.
STEPS = ("archive", "reports", "counts", "outbox", "snapshot", "state", "audit", "ledger", "journal")


def catch_up(ctx: Context, store: Store, stop_after: str | None = None) -> DataFrame:
    """Process all landed runs that the store's journal lacks, and return their report
    rows. Each run leaves the outputs of a daily run, also one without report rows.

    A new store first imports the old keys. Reports and keys of finished runs stay as
    they are, also where a run landed late and is older than they are. With nothing to
    do, nothing is written. ``stop_after`` ends the work after that step, for tests."""
    def step_done(step: str) -> None:
        if stop_after == step:
            raise RunStopped(step)

    if not store.has_ledger():
        import_legacy_keys(ctx, store)
    done = store.finished_runs()
    # Runs and months are calendar entries, not data: their lists stay short.
    landed = ctx.files.select("run_id", "run_date", "period").distinct().collect()
    pending = sorted({r.run_id for r in landed} - done)
    in_pending = F.col("run_id").isin(pending)
    files = ctx.files.where(in_pending)
    counted = files.where("counted")
    held = store.ledger().where(~in_pending)
    months = sorted({r.period for r in landed if r.run_id in pending})
    routed = ctx.routed(conformed=ctx.conformed(files=counted), prior=held.where(F.col("period").isin(months)))
    if not pending:
        return route_rows(routed)

    archive = ctx.rows_of(files).join(files.select("extract_id", "branch_id", "run_id", "period"), "extract_id")
    store.write_runs("archive", archive.select("extract_id", "row_no", "branch_id", "run_id", "period", "cells"), by=("run_id", "period"))
    problems = header_check(files.select("extract_id", "header")).where((F.size("missing") > 0) | (F.size("repeated") > 0))
    store.write_runs("header_problems", problems.join(files.select("extract_id", "run_id"), "extract_id"))
    step_done("archive")

    # Staging the judged rows fixes them before the ledger changes.
    routed = store.stage(routed.drop("landed_at", "run_date"), "catch-up")
    rows = route_rows(routed)
    for route in REPORT_ROUTES:
        store.write_runs(f"reports/{route}", with_headers(stored_report(rows, route), counted))
    step_done("reports")

    funnel, counts = audit.filter_funnel(counted, routed), audit.route_counts(counted, routed)
    store.write_runs("funnel", funnel)
    store.write_runs("route_counts", counts)
    step_done("counts")

    reports = counted.select("branch_id", "run_id", "run_date", "period").distinct()
    grid = delivery.report_grid(reports, ctx.tables.report_routes)
    store.write_runs("outbox", delivery.outbox(grid, delivery.report_row_counts(rows)))
    step_done("outbox")

    for day in snapshot_days(ctx.files, [r.run_date for r in landed if r.run_id in pending]):
        publish_snapshot(ctx, store, day)
    step_done("snapshot")

    store.write_runs("booking_state", run_states(ctx.conformed(files=counted), counted), placed=True)
    step_done("state")

    keys = audit.new_keys(routed)
    totals = audit.run_audit(files, funnel, counts, keys)
    store.write_runs("run_audit", totals.withColumn("ledger_keys", F.col("ledger_keys") + held.count()))
    step_done("audit")

    store.replace_runs(keys, pending)
    step_done("ledger")
    store.finish_runs(pending)
    step_done("journal")
    return rows


def snapshot_days(files: DataFrame, days: list[dt.date]) -> list[dt.date]:
    """The days to publish so that each branch ends with the snapshot that publishing
    every one of ``days`` would leave: its last day with a usable current extract. The
    last of all is always there, as it tells which branches fail now."""
    dates = files.sparkSession.createDataFrame([(d, d.replace(day=1)) for d in sorted(set(days))], "day date, period date")
    eligible = files.join(F.broadcast(dates), "period").where(F.col("run_date") <= F.col("day"))
    newest = Window.partitionBy("branch_id", "day").orderBy(F.desc("run_id"), F.desc("landed_at"), F.desc("extract_id"))
    current = eligible.withColumn("n", F.row_number().over(newest)).where("n = 1")
    usable = current.join(header_check(files.select("extract_id", "header")), "extract_id").where("snapshot_ok")
    last = usable.groupBy("branch_id").agg(F.max("day").alias("day")).select("day").distinct().collect()
    return sorted({max(days), *[r.day for r in last]})


def catch_up_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows of the newest month's runs, processed on a store that holds what
    all runs before that month left."""
    ctx, store = Context(spark, tables_dir), Store(spark, job_dir(spark, "catch_up_runs"))
    month = F.trunc(F.lit(ctx.tables.extract_files.agg(F.max("run_date")).first()[0]), "month")
    backfill(ctx, store, ctx.files.where(F.col("run_date") < month))
    return catch_up(ctx, store)
