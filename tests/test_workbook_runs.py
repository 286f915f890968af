"""Reports straight from workbook files, compared with the one-by-one model."""

import pathlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bookroute.plans import workbook_runs
from bookroute.plans.runs import land_workbooks
from bookroute.sinks.store import Store
from bookroute.sources.tables import Tables
from tests.brute import Model


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    """The workbooks as extract tables, with the rules and an empty ledger."""
    root = tmp_path_factory.mktemp("workbooks")
    land_workbooks(Store(spark, str(root)), Tables(spark, sf001).extract_workbooks)
    (root / "routing_rules.parquet").symlink_to(f"{sf001}/routing_rules.parquet")
    schema = pa.schema([("store_month", pa.string()), ("line_no", pa.int32()), ("BookingNo", pa.string())])
    pq.write_table(schema.empty_table(), root / "legacy_ledger.parquet")
    return str(root)


def test_reports_equal_the_model(spark, sf001, landed, monkeypatch):
    stores = []
    monkeypatch.setattr(workbook_runs, "job_dir", lambda s, job: stores.append(f"{landed}-{job}") or stores[-1])
    rows = workbook_runs.workbook_reports(spark, sf001).collect()
    model = Model(landed)
    assert sorted((r.extract_id, r.row_no, r.route) for r in rows) == sorted(model.route_rows())
    store = Store(spark, stores[0])
    assert {(r.period, r.BookingNo): (r.run_id, r.extract_id) for r in store.ledger().collect()} == model.ledger
    reports = {(f["branch_id"], f["run_id"], f["period"]) for f in model.counted}
    assert len(list(pathlib.Path(stores[0], "workbooks").rglob("*.xlsx"))) == 3 * len(reports)


def test_bookings_lost_to_other_branches(spark, sf001, landed):
    """A ledger per branch gives just these rows more than the shared one."""
    model = Model(landed)
    branches = {f["branch_id"] for f in model.files}
    alone = [Model(landed, landed={f["extract_id"] for f in model.files if f["branch_id"] == b}) for b in branches]
    want = set().union(*[m.route_rows() for m in alone]) - model.route_rows()
    rows = workbook_runs.recover_branch_bookings(spark, sf001).collect()
    assert sorted((r.extract_id, r.row_no, r.route) for r in rows) == sorted(want) and want
    assert all(model.ledger[r.period, r.BookingNo][1] == r.claimed_by for r in rows)
