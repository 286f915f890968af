"""Jobs that write tables: the daily run, its retry, the backfill and the sinks.

A daily run processes one run's extracts against the stored ledger and
writes, in this order: the raw archive, the three reports per (branch,
period), the filter funnel and route counts, the delivery outbox, the
status snapshot, the run's audit row, its new ledger keys, and last its entry
in the journal of finished runs. Every write replaces only that run's folders, and the run reads only ledger keys
of earlier runs, so a rerun after a stop anywhere reaches the same tables.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookroute.operators import audit
from bookroute.operators import delivery
from bookroute.operators.history import booking_state, merged_state, run_states, state_rows
from bookroute.operators.ranking import rank_extracts
from bookroute.operators.routing import report, route_rows
from bookroute.plans.context import Context
from bookroute.plans.snapshot import publish_snapshot
from bookroute.schema import COUNTED_ROUTES, REPORT_ROUTES, REVIEW_COLUMN, REVIEW_HEADER, report_headers
from bookroute.session import job_dir, ship_package
from bookroute.sinks.store import Store
from bookroute.sources.tables import Tables
from bookroute.sources.workbooks import parse_workbooks

log = logging.getLogger(__name__)

# The writes of a daily run, in order.
RUN_STEPS = ("archive", "reports", "counts", "outbox", "snapshot", "state", "audit", "ledger", "journal")


class RunStopped(RuntimeError):
    """Raised to stop a run after a given step (used to exercise retries)."""


def latest_run_id(ctx: Context) -> int:
    return ctx.default_run_id()


def seed_ledger(ctx: Context, store: Store, before_run: int | None = None, judged: DataFrame | None = None) -> None:
    """Write the ledger as the runs before ``before_run`` left it: the legacy
    keys as run 0 and each earlier key with the run that added it. With
    ``judged`` (all counted extracts, judged), the keys come from its kept rows."""
    if judged is not None:
        ledger = ctx.ledger_from(judged)
    else:
        files = ctx.files.where("counted")
        if before_run is not None:
            files = files.where(F.col("run_id") < before_run)
        ledger = ctx.ledger(conformed=ctx.conformed(files=files))
    store.write_ledger(ledger)


def run_periods(ctx: Context, run_id: int) -> list:
    """The months a run's extracts cover (a handful of values)."""
    return [r.period for r in ctx.files.where(F.col("run_id") == run_id).select("period").distinct().collect()]


def read_booking_state(store: Store) -> DataFrame:
    """One row per booking from its latest appearance, merged from what each run
    stored. A rerun replaces its own part, so nothing of a superseded copy stays."""
    return merged_state(store.read("booking_state").drop("run_id"))


def record_header_problems(ctx: Context, store: Store, run_id: int) -> None:
    """Store the run's extracts whose header lacks standard columns (they are
    read as blank) or repeats a standard name (the first one is read), as the
    table ``header_problems``, and log how many there are."""
    from bookroute.sources.extracts import header_check

    files = ctx.files.where(F.col("run_id") == run_id).select("extract_id", "header")
    checks = header_check(files).where((F.size("missing") > 0) | (F.size("repeated") > 0))
    store.write_run("header_problems", checks, run_id)
    n = store.read(f"header_problems/run_id={run_id}").count()
    if n:
        log.warning("run %s: %s extracts lack or repeat standard columns, see header_problems", run_id, n)


def archive_run(ctx: Context, store: Store, run_id: int) -> None:
    """Keep the raw rows of every extract landed by the run, copies included."""
    files = ctx.files.where(F.col("run_id") == run_id).select("extract_id", "branch_id", "period")
    rows = ctx.rows_of(files).join(F.broadcast(files) if ctx.files_broadcast_ok else files, "extract_id")
    (
        rows.select("extract_id", "row_no", "branch_id", "period", "cells")
        .write.mode("overwrite")
        .partitionBy("period")
        .parquet(store.path("archive", f"run_id={run_id}"))
    )


def stored_report(rows: DataFrame, route: str) -> DataFrame:
    """A route's report as written: its columns in order, headed as in the
    report file ('Correct Cost Code'), with the report's ids."""
    out = report(rows, route)
    if REVIEW_COLUMN in out.columns:
        out = out.withColumnRenamed(REVIEW_COLUMN, REVIEW_HEADER)
    return out


def with_headers(report_rows: DataFrame, reports: DataFrame) -> DataFrame:
    """Report rows preceded by one header record (null ``row_no``) per report of
    ``reports`` (branch_id, run_id, period), so that empty reports are stored too."""
    return reports.select("branch_id", F.col("run_id").cast("long"), "period").distinct().unionByName(
        report_rows, allowMissingColumns=True
    ).select(*report_rows.columns)


def write_run_reports(store: Store, rows: DataFrame, reports: DataFrame, run_id: int) -> None:
    """Each route's report rows of the run, ordered as reported."""
    for route in REPORT_ROUTES:
        out = with_headers(stored_report(rows, route), reports)
        store.write_run(f"reports/{route}", out.orderBy("branch_id", "period", "extract_id", "row_no"), run_id)


def daily_run(ctx: Context, store: Store, run_id: int, stop_after: str | None = None) -> DataFrame:
    """Process run ``run_id`` against the stored ledger and write its outputs.

    Returns the run's report rows (one per row and route) as staged on storage."""

    def step_done(step: str) -> None:
        if stop_after == step:
            raise RunStopped(step)

    periods = run_periods(ctx, run_id)
    record_header_problems(ctx, store, run_id)
    archive_run(ctx, store, run_id)
    step_done("archive")

    counted = ctx.files.where(F.col("counted") & (F.col("run_id") == run_id))
    prior = store.ledger().where(F.col("period").isin(periods) & (F.col("run_id") < run_id))
    routed = ctx.routed(conformed=ctx.conformed(files=counted), prior=prior)
    # Staging the judged rows fixes them before the ledger changes.
    routed = store.stage(routed.drop("landed_at", "run_date"), f"run-{run_id}")
    rows = route_rows(routed)

    counted_list = counted.select("extract_id", "branch_id", "run_id", "run_date", "period")
    counts = audit.route_counts(counted_list, routed)
    write_run_reports(store, rows, counted_list, run_id)
    step_done("reports")

    funnel = audit.filter_funnel(counted_list, routed)
    store.write_run("funnel", funnel, run_id)
    store.write_run("route_counts", counts, run_id)
    step_done("counts")

    grid = delivery.report_grid(counted_list.distinct(), ctx.tables.report_routes)
    outbox = delivery.outbox(grid, delivery.report_row_counts(rows))
    store.write_run("outbox", outbox, run_id)
    step_done("outbox")

    run_date = counted.select("run_date").first()
    if run_date is not None:
        publish_snapshot(ctx, store, run_date[0])
    step_done("snapshot")

    store.write_run("booking_state", booking_state(ctx.conformed(files=counted)), run_id)
    step_done("state")

    keys = audit.new_keys(routed).select("period", "BookingNo", "extract_id")
    held = ledger_size_before(store, run_id)
    n_new = keys.count()
    per_extract = counts.groupBy("extract_id").pivot("route", list(COUNTED_ROUTES)).agg(F.sum("n"))
    totals = funnel.join(per_extract, "extract_id", "left").agg(
        F.count("*").alias("extracts"),
        *[F.sum(c).alias(c) for c in (*audit.FUNNEL_COLUMNS, *COUNTED_ROUTES)],
    )
    audit_row = totals.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in totals.columns],
        F.lit(n_new).cast("long").alias("new_keys"),
        F.lit(held + n_new).cast("long").alias("ledger_keys"),
    )
    store.write_run("run_audit", audit_row, run_id)
    step_done("audit")

    store.commit_ledger(keys, run_id)
    step_done("ledger")
    store.finish_runs([run_id])
    step_done("journal")
    return rows


def ledger_size_before(store: Store, run_id: int) -> int:
    """Ledger keys held before ``run_id``: the latest earlier audit row's size
    when the store has one (no ledger scan), else a count of earlier keys."""
    if store.exists("run_audit"):
        prev = (
            store.read("run_audit").where(F.col("run_id") < run_id)
            .orderBy(F.desc("run_id")).select("run_id", "ledger_keys").limit(1).collect()
        )
        if prev:
            added_since = store.ledger().where(
                (F.col("run_id") > prev[0].run_id) & (F.col("run_id") < run_id)
            ).count()
            return int(prev[0].ledger_keys) + added_since
    return store.ledger().where(F.col("run_id") < run_id).count()


def _fresh_store(spark: SparkSession, job: str) -> Store:
    return Store(spark, job_dir(spark, job))


def process_run(spark: SparkSession, tables_dir: str, store_dir: str, run_id: int) -> DataFrame:
    """Process one run on the lasting store in ``store_dir`` and return its report
    rows. The first run on a new store imports the old keys; every run reads only
    its own extracts and the ledger months they cover."""
    ctx = Context(spark, tables_dir)
    store = Store(spark, store_dir)
    if not store.has_ledger():
        import_legacy_keys(ctx, store)
    return daily_run(ctx, store, run_id)


def import_legacy_keys(ctx: Context, store: Store) -> None:
    """Start the ledger with the keys of the old stores, as run 0."""
    store.write_ledger(ctx.legacy.withColumn("extract_id", F.lit(None).cast("long")))


def daily_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled run (the latest month-close run), after the ledger left by all earlier runs."""
    ctx = Context(spark, tables_dir)
    store = _fresh_store(spark, "daily_report_run")
    r = latest_run_id(ctx)
    seed_ledger(ctx, store, before_run=r)
    return daily_run(ctx, store, r)


def retry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default run, stopped once after its ledger write and then retried.

    The retry must give the rows and tables of one uninterrupted run, even
    though the first attempt already wrote the run's ledger keys."""
    ctx = Context(spark, tables_dir)
    store = _fresh_store(spark, "retry_run")
    r = latest_run_id(ctx)
    seed_ledger(ctx, store, before_run=r)
    try:
        daily_run(ctx, store, r, stop_after="ledger")
    except RunStopped:
        log.info("run %s stopped after its ledger write; retrying", r)
    return daily_run(ctx, store, r)


def backfill(ctx: Context, store: Store, files: DataFrame | None = None) -> DataFrame:
    """Process every counted extract (of ``files``, if given) in run order as one
    set-based job; write each route's reports for all runs at once, then the ledger
    and the journal. Returns the report rows as staged on storage."""
    reports = (ctx.files if files is None else files).where("counted")
    conformed = None if files is None else ctx.conformed(files=reports)
    kept = ctx.routed(conformed=conformed, passing_only=True).where("outcome = 'kept'")
    routed = store.stage(kept.drop("landed_at", "run_date"), "backfill")
    rows = route_rows(routed)
    for route in REPORT_ROUTES:
        store.write_runs(f"reports/{route}", with_headers(stored_report(rows, route), reports), fresh=True)
    seed_ledger(ctx, store, judged=routed)
    store.finish_runs([r.run_id for r in reports.select("run_id").distinct().collect()])
    return rows


def backfill_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report row of processing all landed extracts in run order."""
    ctx = Context(spark, tables_dir)
    return backfill(ctx, _fresh_store(spark, "backfill_runs"))


def write_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every report of the backfill and list them as read back from
    storage, with their row counts and column names."""
    store = _fresh_store(spark, "write_reports")
    backfill(Context(spark, tables_dir), store)
    listed = []
    for route in REPORT_ROUTES:
        stored = store.read(f"reports/{route}")
        columns = [c for c in stored.columns if c in report_headers(route)]
        listed.append(stored.groupBy("branch_id", F.col("run_id").cast("long").alias("run_id"), "period").agg(
            F.count("row_no").alias("n_rows")
        ).select("branch_id", "run_id", "period", F.lit(route).alias("route"), "n_rows",
                 F.array(*[F.lit(c) for c in columns]).alias("columns")))
    return reduce(DataFrame.unionByName, listed)


def export_reports(ctx: Context, store: Store, rows: DataFrame) -> DataFrame:
    """Write every report of the counted extracts as a workbook file, from their report
    ``rows``, and return the files with their content."""
    from bookroute.sinks.workbooks import export_workbooks, write_workbook_files

    ship_package(ctx.spark)
    sets = ctx.files.where("counted").select("branch_id", "run_id", "run_date", "period").distinct()
    names = delivery.report_names(delivery.report_grid(sets, ctx.tables.report_routes))
    books = store.stage(export_workbooks(rows, names), "workbooks")
    write_workbook_files(books, store.path("workbooks"))
    return books


def export_report_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every report of the backfill as a one-sheet workbook (empty
    reports included), write the files, and return them with their content."""
    ctx = Context(spark, tables_dir)
    store = _fresh_store(spark, "export_report_workbooks")
    return export_reports(ctx, store, store.stage(ctx.route_rows(), "report-rows"))


def rebuild_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the whole ledger from the old stores and the extracts, stored
    by month, and return it as read back."""
    ctx = Context(spark, tables_dir)
    store = _fresh_store(spark, "rebuild_ledger")
    seed_ledger(ctx, store)
    return store.ledger().select("period", "BookingNo", "run_id", "extract_id")


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the old stores into the ledger as run 0 and return the keys."""
    ctx = Context(spark, tables_dir)
    store = _fresh_store(spark, "read_ledger")
    import_legacy_keys(ctx, store)
    return store.ledger().select("period", "BookingNo", "run_id")


def commit_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process the default run, whose last write is its ledger keys, commit those
    keys a second time, and return the keys stored for the run (one copy each)."""
    ctx = Context(spark, tables_dir)
    store = _fresh_store(spark, "commit_ledger")
    r = latest_run_id(ctx)
    seed_ledger(ctx, store, before_run=r)
    daily_run(ctx, store, r)
    added = F.col("run_id") == r
    store.commit_ledger(store.stage(store.ledger().where(added), f"keys-{r}"), r)
    return store.ledger().where(added).select("period", "BookingNo", "run_id")


def compact_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ledger as its runs leave it, one piece per run and month, then
    compact it to one set of files per month and return it."""
    ctx = Context(spark, tables_dir)
    store = _fresh_store(spark, "compact_ledger")
    import_legacy_keys(ctx, store)
    store.commit_runs(ctx.ledger().where("run_id > 0"))
    return store.compact_ledger().select("period", "BookingNo", "run_id", "extract_id")


def ledger_month_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the ledger as its runs leave it: keys per month and run piece, with
    each month's pieces and keys, to decide which months to compact."""
    ctx = Context(spark, tables_dir)
    store = _fresh_store(spark, "ledger_month_sizes")
    import_legacy_keys(ctx, store)
    store.commit_runs(ctx.ledger().where("run_id > 0"))
    month = Window.partitionBy("period")
    pieces = store.ledger().groupBy("period", F.col("run_id").cast("long").alias("run_id")).agg(F.count("*").alias("keys"))
    return pieces.withColumns({"month_pieces": F.count("*").over(month), "month_keys": F.sum("keys").over(month)})


def land_workbooks(store: Store, books: DataFrame) -> DataFrame:
    """Read workbook files and return the rows of their first sheets, with the header as
    row 0.

    Stores them in the form that every other job reads, as ``extract_files`` and
    ``extract_rows``, and lists files that cannot be read in ``unreadable_files``."""
    ship_package(store.spark)
    parsed = store.stage(parse_workbooks(books, "extract_id"), "workbook-rows")
    landed = books.drop("content")
    headers = parsed.where("sheet_name is not null and coalesce(row_no, 0) = 0").select(
        "extract_id", "sheet_name", F.coalesce("cells", F.array().cast("array<string>")).alias("header"))
    landed.join(headers, "extract_id").write.parquet(store.path("extract_files.parquet"))
    parsed.where("row_no > 0").select("extract_id", "row_no", "cells").write.parquet(store.path("extract_rows.parquet"))
    landed.join(parsed.where("sheet_name is null"), "extract_id", "left_semi").write.parquet(store.path("unreadable_files"))
    return parsed.where("row_no is not null").select("extract_id", "row_no", "sheet_name", "cells")


def read_extract_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of all landed workbook files, also stored as extracts for the other jobs."""
    return land_workbooks(_fresh_store(spark, "read_extract_workbooks"), Tables(spark, tables_dir).extract_workbooks)


def archive_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every landed extract's raw rows under its run and month, and
    return them with each month's newest extract marked current."""
    ctx = Context(spark, tables_dir)
    store = _fresh_store(spark, "archive_extracts")
    files = ctx.files.select("extract_id", "branch_id", "run_id", "period")
    rows = ctx.tables.extract_rows.join(F.broadcast(files) if ctx.files_broadcast_ok else files, "extract_id")
    (
        rows.select("extract_id", "row_no", "branch_id", "run_id", "period", "cells")
        .hint("rebalance", "run_id", "period")
        .write.mode("append")
        .partitionBy("run_id", "period")
        .parquet(store.path("archive"))
    )
    archived = store.read("archive")
    state = rank_extracts(ctx.files).select("extract_id", "state")
    return archived.join(state, "extract_id").select(
        "extract_id", "row_no", "branch_id", F.col("run_id").cast("long"), "period", "state", "cells"
    )


def publish_status_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each branch's snapshot for the latest run date and return it."""
    ctx = Context(spark, tables_dir)
    store = _fresh_store(spark, "publish_status_snapshot")
    d = ctx.tables.extract_files.agg(F.max("run_date")).first()[0]
    return publish_snapshot(ctx, store, d)


def upsert_booking_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the state that each run leaves of its bookings, as a daily run does,
    and return the state after all runs."""
    store = _fresh_store(spark, "upsert_booking_state")
    ctx = Context(spark, tables_dir)
    store.write_runs("booking_state", run_states(ctx.conformed(), ctx.files.where("counted")), placed=True)
    return state_rows(read_booking_state(store))
