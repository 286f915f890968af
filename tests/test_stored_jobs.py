"""Jobs that store tables return what the one-by-one model gives."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from bookroute.operators.history import booking_state, state_rows
from bookroute.plans import runs
from bookroute.plans.context import Context
from bookroute.schema import REPORT_ROUTES, report_headers
from tests.brute import Model


@pytest.fixture(scope="module")
def model(sf001):
    return Model(sf001)


@pytest.fixture(scope="module")
def files(spark, sf001):
    return {f.extract_id: f for f in Context(spark, sf001).files.where("counted").collect()}


def ledger_of(df):
    return sorted((r.period, r.BookingNo, r.run_id) for r in df.collect())


def test_every_report_is_stored_with_its_columns(spark, sf001, model, files):
    want = Counter({(f.branch_id, f.run_id, f.period, route): 0 for f in files.values() for route in REPORT_ROUTES})
    for extract, _, route in model.route_rows():
        f = files[extract]
        want[f.branch_id, f.run_id, f.period, route] += 1
    got = runs.write_reports(spark, sf001).collect()
    assert len(got) == len(want)
    assert {(r.branch_id, r.run_id, r.period, r.route): r.n_rows for r in got} == dict(want)
    assert all(list(r.columns) == list(report_headers(r.route)) for r in got)


def test_committed_keys_are_the_run_s_own(spark, sf001, model):
    run = Context(spark, sf001).default_run_id()
    want = sorted((*key, r) for key, (r, _) in model.ledger.items() if r == run)
    assert ledger_of(runs.commit_ledger(spark, sf001)) == want


def test_compaction_keeps_every_key(spark, sf001, model):
    want = sorted((*key, r) for key, (r, _) in model.ledger.items())
    assert ledger_of(runs.compact_ledger(spark, sf001)) == want


def test_state_stored_by_run_equals_one_pass(spark, sf001):
    once = state_rows(booking_state(Context(spark, sf001).conformed()))
    assert sorted(map(repr, runs.upsert_booking_state(spark, sf001).collect())) == sorted(map(repr, once.collect()))


def test_retried_run_returns_its_backfill_rows(spark, sf001, files, model):
    run = Context(spark, sf001).default_run_id()
    want = sorted(row for row in model.route_rows() if files[row[0]].run_id == run)
    got = sorted((r.extract_id, r.row_no, r.route) for r in runs.retry_run(spark, sf001).collect())
    assert got == want


def test_published_snapshot_holds_all_rows_of_the_current_extract(spark, sf001):
    got = runs.publish_status_snapshot(spark, sf001)
    ids = [r.extract_id for r in got.select("extract_id").distinct().collect()]
    rows = Context(spark, sf001).tables.extract_rows.where(F.col("extract_id").isin(ids))
    assert ids and got.count() == rows.count()
