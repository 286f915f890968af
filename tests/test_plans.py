"""Physical plans: booking rows stay in the JVM, never meet a nested-loop
join, and the ledger scan of a run prunes months."""

from pyspark.sql import functions as F

from bookroute import jobs
from bookroute.plans.context import Context
from bookroute.plans.runs import seed_ledger
from bookroute.sinks.store import Store


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_backfill_plan_has_no_python_or_nested_loops(spark, sf001):
    p = plan(jobs.route_rows(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in p


def test_rule_lists_are_inlined_not_joined(spark, sf001):
    p = plan(jobs.route_rows(spark, sf001))
    assert "InSet" in p or "INSET" in p


def test_ledger_scan_prunes_months(spark, sf001, tmp_path):
    ctx = Context(spark, sf001)
    store = Store(spark, str(tmp_path))
    seed_ledger(ctx, store)
    months = [r.period for r in ctx.files.select("period").distinct().limit(2).collect()]
    scan = store.ledger().where(F.col("period").isin(months) & (F.col("run_id") < 20260101))
    p = plan(scan)
    assert "PartitionFilters: [" in p and "period" in p.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "PushedFilters: [" in p and "run_id" in p.split("PushedFilters: [", 1)[1].split("]", 1)[0]


def test_run_rows_push_extract_ids_into_the_scan(spark, sf001):
    ctx = Context(spark, sf001)
    r = ctx.default_run_id()
    p = plan(ctx.conformed(files=ctx.files.where(F.col("run_id") == r)))
    pushed = p.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "GreaterThanOrEqual(extract_id" in pushed and "LessThanOrEqual(extract_id" in pushed


def test_judging_does_not_sort_whole_rows(spark, sf001):
    """Rows meet their keys' claims by a hash of the claims; only the claims are sorted."""
    p = plan(jobs.route_rows(spark, sf001))
    assert "ShuffledHashJoin [period" in p and "SortMergeJoin" not in p
