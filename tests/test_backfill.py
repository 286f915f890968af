"""The set-based backfill equals processing extracts one by one."""

import pytest

from bookroute import jobs
from bookroute.plans import runs
from tests.brute import Model


@pytest.fixture(scope="module")
def model(sf01):
    return Model(sf01)


def test_route_rows_match_sequential_model(spark, sf01, model):
    got = {(r.extract_id, r.row_no, r.route) for r in jobs.route_rows(spark, sf01).select("extract_id", "row_no", "route").collect()}
    assert got == model.route_rows()


def test_ledger_matches_sequential_model(spark, sf01, model):
    got = {(r.period, r.BookingNo): (r.run_id, r.extract_id) for r in runs.rebuild_ledger(spark, sf01).collect()}
    assert got == model.ledger


def test_funnel_matches_model(spark, sf01, model):
    got = {}
    for r in jobs.drop_reasons(spark, sf01).collect():
        got[(r.extract_id, r.row_no)] = r.outcome
    assert got == model.outcomes


def test_odd_tables_match_model(spark, data_root):
    odd = f"{data_root}/odd"
    m = Model(odd)
    got = {(r.extract_id, r.row_no, r.route) for r in jobs.route_rows(spark, odd).select("extract_id", "row_no", "route").collect()}
    assert got == m.route_rows()
