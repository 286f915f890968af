"""History operators: state merging, change events, copies of files."""

import duckdb
from pyspark.sql import functions as F

from bookroute import jobs
from bookroute.operators import history
from bookroute.operators.history import booking_state, merge_state, state_rows
from bookroute.plans.context import Context


def test_state_merged_run_by_run_equals_one_pass(spark, sf001):
    ctx = Context(spark, sf001)
    rows = ctx.conformed()
    runs = sorted(r.run_id for r in ctx.files.where("counted").select("run_id").distinct().collect())
    cut = runs[len(runs) // 2]
    state = booking_state(rows.where(F.col("run_id") < cut))
    state = merge_state(state, rows.where(F.col("run_id") >= cut))
    merged = sorted(map(tuple, state_rows(state).collect()))
    once = sorted(map(tuple, state_rows(booking_state(rows)).collect()))
    assert merged == once


def test_duplicate_files_agree_with_duckdb(spark, sf01):
    got = {(r.extract_id, r.copy_no, r.counted, r.same_rows) for r in jobs.duplicate_extract_files(spark, sf01).collect()}
    con = duckdb.connect()
    sql = f"""
    WITH f AS (
      SELECT extract_id, branch_id, run_id, landed_at,
             CAST(date_trunc('month', COALESCE(CAST(file_date AS DATE), run_date)) AS DATE) AS period
      FROM '{sf01}/extract_files.parquet'),
    g AS (
      SELECT *, count(*) OVER (PARTITION BY branch_id, run_id, period) AS n,
             row_number() OVER (PARTITION BY branch_id, run_id, period ORDER BY landed_at, extract_id) AS copy_no,
             first_value(extract_id) OVER (PARTITION BY branch_id, run_id, period ORDER BY landed_at DESC, extract_id DESC) AS last_id
      FROM f),
    ms AS (SELECT extract_id, cells, count(*) AS c FROM '{sf01}/extract_rows.parquet' GROUP BY ALL),
    d AS (
      SELECT g.extract_id,
             (SELECT count(*) FROM (
                (SELECT cells, c FROM ms WHERE ms.extract_id = g.extract_id
                 EXCEPT SELECT cells, c FROM ms WHERE ms.extract_id = g.last_id)
                UNION ALL
                (SELECT cells, c FROM ms WHERE ms.extract_id = g.last_id
                 EXCEPT SELECT cells, c FROM ms WHERE ms.extract_id = g.extract_id))) = 0 AS same_rows
      FROM g WHERE n > 1)
    SELECT g.extract_id, g.copy_no, g.extract_id = g.last_id, d.same_rows FROM g JOIN d USING (extract_id)
    """
    want = {tuple(r) for r in con.execute(sql).fetchall()}
    assert got == want


def test_run_states_move_rows_once(spark, sf001, monkeypatch):
    """One shuffle brings a run's rows together, also if several tasks share a run."""
    monkeypatch.setattr(history, "EXTRACTS_PER_TASK", 1)
    ctx = Context(spark, sf001)
    states = history.run_states(ctx.conformed(), ctx.files.where("counted"))
    plan = states._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    once = booking_state(ctx.conformed(), by=("run_id",))
    assert sorted(map(repr, states.collect())) == sorted(map(repr, once.collect()))
