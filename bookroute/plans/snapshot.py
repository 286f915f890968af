"""Publishing each branch's status snapshot of its current month.

Per branch, the current extract for a run date D is the newest (run_id,
landed_at, extract_id) extract with run_date <= D covering D's month. If its
header lacks a snapshot column, the branch fails and its stored snapshot is
left as it was; otherwise the branch's snapshot is replaced as a whole by six
cleaned columns of all the extract's rows, with no filter.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookroute.plans.context import Context
from bookroute.schema import SNAPSHOT_FIELDS
from bookroute.sinks.store import Store
from bookroute.sources.extracts import header_check

log = logging.getLogger(__name__)

SNAPSHOT_COLUMNS = ("branch_id", "extract_id", "row_no", *SNAPSHOT_FIELDS)


def current_extracts(files: DataFrame, run_date: dt.date) -> DataFrame:
    """Per branch, the newest extract of ``run_date``'s month landed by then,
    with its header check."""
    month = run_date.replace(day=1)
    eligible = files.where((F.col("run_date") <= F.lit(run_date)) & (F.col("period") == F.lit(month)))
    w = Window.partitionBy("branch_id").orderBy(F.desc("run_id"), F.desc("landed_at"), F.desc("extract_id"))
    current = eligible.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")
    checks = header_check(files.select("extract_id", "header"))
    return current.join(checks, "extract_id")


def snapshot_rows(ctx: Context, current: DataFrame) -> DataFrame:
    ok = current.where("snapshot_ok").drop("missing", "extra", "repeated", "snapshot_ok", "padded")
    return ctx.conformed(files=ok, fields=SNAPSHOT_FIELDS).select(*SNAPSHOT_COLUMNS)


def publish_snapshot(ctx: Context, store: Store, run_date: dt.date) -> DataFrame:
    """Publish the snapshot of every branch whose current extract passes the
    header check, and return its rows.

    Each date has its own folders, and the index names the branches published
    for it, those with an empty extract included, and the failed ones with their
    missing columns. Publishing an older date again leaves newer ones as they are."""
    day = f"run_date={run_date.isoformat()}"
    current = store.stage(current_extracts(ctx.files, run_date), f"snapshot-{run_date.isoformat()}")
    rows = snapshot_rows(ctx, current)
    rows.write.mode("overwrite").parquet(store.path("snapshot", day))
    needed = F.array(*[F.lit(f) for f in SNAPSHOT_FIELDS])
    current.select(
        "branch_id", "extract_id", F.col("snapshot_ok").alias("published"),
        F.array_intersect("missing", needed).alias("missing"),
    ).write.mode("overwrite").parquet(store.path("snapshot_index", day))
    failed = current.where(~F.col("snapshot_ok")).count()
    if failed:
        log.warning("%s branches lack snapshot columns and keep their last snapshot, see snapshot_index", failed)
    return store.spark.read.schema(rows.schema).parquet(store.path("snapshot", day))


def read_snapshot(store: Store) -> DataFrame:
    """Each branch's rows as published for the latest date it did not fail on."""
    latest = store.read("snapshot_index").where("published").groupBy("branch_id").agg(F.max("run_date").alias("run_date"))
    return store.read("snapshot").join(latest, ["branch_id", "run_date"], "left_semi").select(*SNAPSHOT_COLUMNS)
