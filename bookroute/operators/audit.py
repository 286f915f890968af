"""Audit tables: filter funnel, route counts, new keys and ledger statistics.

Counts are grouped aggregates (partial aggregation before the shuffle) and
are left-joined from the list of counted extracts, so extracts without rows
or routes without rows still get their zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookroute.schema import COUNTED_ROUTES

FUNNEL_COLUMNS = ("loaded", "dropped_status", "dropped_corporate", "dropped_ledger", "survivors")


def _funnel_aggs():
    o = F.col("outcome")
    return [
        F.count("*").alias("loaded"),
        F.count_if(o == "status").alias("dropped_status"),
        F.count_if(o == "corporate").alias("dropped_corporate"),
        F.count_if(o == "ledger").alias("dropped_ledger"),
        F.count_if(o == "kept").alias("survivors"),
    ]


def filter_funnel(counted_files: DataFrame, judged: DataFrame) -> DataFrame:
    """Per counted extract: rows loaded, dropped by each filter in order, and left."""
    counts = judged.groupBy("extract_id").agg(*_funnel_aggs())
    base = counted_files.select("extract_id", "branch_id", "run_id", "period")
    out = base.join(counts, "extract_id", "left")
    return out.select(
        "extract_id", "branch_id", "run_id", "period",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in FUNNEL_COLUMNS],
    )


def route_counts(counted_files: DataFrame, routed: DataFrame) -> DataFrame:
    """Per counted extract and route (unrouted included): kept rows landing there."""
    kept = routed.where(F.col("outcome") == "kept")
    per_route = kept.select(
        "extract_id",
        F.explode(
            F.when(F.size("routes") == 0, F.array(F.lit("unrouted"))).otherwise(F.col("routes"))
        ).alias("route"),
    ).groupBy("extract_id", "route").agg(F.count("*").alias("n"))
    grid = counted_files.select(
        "extract_id", "branch_id", "run_id", "period",
        F.explode(F.array(*[F.lit(r) for r in COUNTED_ROUTES])).alias("route"),
    )
    return grid.join(per_route, ["extract_id", "route"], "left").select(
        "extract_id", "branch_id", "run_id", "period", "route",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def new_keys(judged: DataFrame) -> DataFrame:
    """Distinct non-blank keys of each extract's survivors, routed or not."""
    return (
        judged.where((F.col("outcome") == "kept") & (F.col("BookingNo") != ""))
        .select("extract_id", "BookingNo", "run_id", "period")
        .distinct()
    )


def ledger_stats(ledger: DataFrame, counted_files: DataFrame) -> DataFrame:
    """Per (period, run): keys held before, added by, and held after the run.

    The (period, run) list is the legacy periods as run 0 plus each counted
    extract's (period, run_id); a running sum over it within each period gives
    exact counts."""
    added = ledger.groupBy("period", "run_id").agg(F.count("*").alias("added"))
    legacy_periods = ledger.where(F.col("run_id") == 0).select("period", "run_id").distinct()
    runs = counted_files.select("period", "run_id").distinct().unionByName(legacy_periods).distinct()
    w = Window.partitionBy("period").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    out = runs.join(added, ["period", "run_id"], "left").withColumn(
        "added", F.coalesce("added", F.lit(0)).cast("long")
    )
    out = out.withColumn("before", F.coalesce(F.sum("added").over(w), F.lit(0)).cast("long"))
    return out.select("period", "run_id", "before", "added", (F.col("before") + F.col("added")).alias("after"))


def drop_reasons(routed: DataFrame) -> DataFrame:
    """Each row's outcome and the sorted list of reports it landed in."""
    return routed.select(
        "extract_id", "row_no", "run_id", "period", "BookingNo", "outcome",
        F.array_sort("routes").alias("routes"),
    )


def run_audit(files: DataFrame, funnel: DataFrame, counts: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per run of the landed files: counted extracts, funnel sums,
    rows per route, keys the run added and the ledger size after it.

    The running ledger size is a window over the run list, whose length is
    the number of run days, not the data size."""
    runs = files.select("run_id").distinct()
    # Run 0 stands for the legacy keys, so the running sum starts from them.
    with_legacy = runs.unionByName(files.sparkSession.range(1).select(F.lit(0).cast("long").alias("run_id"))).distinct()
    f = funnel.groupBy("run_id").agg(
        F.count("*").alias("extracts"), *[F.sum(c).alias(c) for c in FUNNEL_COLUMNS]
    )
    r = counts.groupBy("run_id").pivot("route", list(COUNTED_ROUTES)).agg(F.sum("n"))
    added = ledger.groupBy("run_id").agg(F.count("*").alias("new_keys"))
    out = with_legacy.join(f, "run_id", "left").join(r, "run_id", "left").join(added, "run_id", "left")
    metrics = ["extracts", *FUNNEL_COLUMNS, *COUNTED_ROUTES, "new_keys"]
    out = out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in metrics])
    running = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    out = out.withColumn("ledger_keys", F.sum("new_keys").over(running).cast("long"))
    return out.join(runs, "run_id", "left_semi")
