"""Catching up takes exactly the runs that a store lacks, whatever happened before."""

import pathlib
import shutil

import pytest
from pyspark.sql import functions as F

from bookroute.plans.catch_up import STEPS, catch_up, catch_up_runs
from bookroute.plans.context import Context
from bookroute.plans.runs import RunStopped, daily_run, import_legacy_keys, process_run, read_booking_state
from bookroute.plans.snapshot import read_snapshot
from bookroute.sinks.store import Store
from tests.brute import Model
from tests.golden import write_tables

RUNS = (20250514, 20250515)
TABLES = ["reports/key_account", "reports/btc", "reports/non_btc", "funnel", "route_counts", "outbox", "run_audit"]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden-catch-up"))
    write_tables(spark, root)
    return root


def contents(store):
    out = {t: sorted(repr(sorted(r.asDict().items())) for r in store.read(t).collect()) for t in TABLES}
    out["ledger"] = sorted(map(repr, store.ledger().collect()))
    out["state"] = sorted(map(repr, read_booking_state(store).collect()))
    out["snapshot"] = sorted(map(repr, read_snapshot(store).collect()))
    out["archive"] = sorted((r.extract_id, r.row_no, str(r.cells)) for r in store.read("archive").collect())
    return out


@pytest.fixture(scope="module")
def one_by_one(spark, golden, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("one-by-one")))
    for run in RUNS:
        process_run(spark, golden, store.root, run)
    return contents(store)


def files_in(folder):
    return {str(p): p.stat().st_mtime_ns for p in pathlib.Path(folder).rglob("*.parquet") if "_staging" not in str(p)}


@pytest.mark.parametrize("step", STEPS)
def test_a_stop_anywhere_is_repaired(spark, golden, one_by_one, tmp_path, step):
    ctx, store = Context(spark, golden), Store(spark, str(tmp_path))
    with pytest.raises(RunStopped):
        catch_up(ctx, store, stop_after=step)
    again = catch_up(ctx, store).count()
    assert contents(store) == one_by_one
    assert (again == 0) == (step == "journal")
    before = files_in(tmp_path)
    assert catch_up(ctx, store).count() == 0 and files_in(tmp_path) == before


def test_it_carries_on_after_a_daily_run(spark, golden, one_by_one, tmp_path):
    store = Store(spark, str(tmp_path))
    process_run(spark, golden, store.root, RUNS[0])
    rows = catch_up(Context(spark, golden), store)
    assert {r.run_id for r in rows.collect()} == {RUNS[1]}
    assert contents(store) == one_by_one


def test_a_late_older_run_leaves_later_reports_alone(spark, golden, tmp_path):
    ctx, store = Context(spark, golden), Store(spark, str(tmp_path))
    import_legacy_keys(ctx, store)
    later = {r.BookingNo for r in daily_run(ctx, store, RUNS[1]).collect()} - {""}
    keys = store.ledger().where(F.col("run_id") == RUNS[1]).collect()
    rows = catch_up(ctx, store).collect()
    assert {r.run_id for r in rows} == {RUNS[0]} and not later & {r.BookingNo for r in rows}
    assert sorted(store.ledger().where(F.col("run_id") == RUNS[1]).collect()) == sorted(keys)


def test_a_stopped_import_of_the_old_keys_is_repeated(spark, golden, tmp_path):
    """A first run that stops while importing leaves the folder, but no ledger."""
    ctx, whole = Context(spark, golden), Store(spark, str(tmp_path / "whole"))
    import_legacy_keys(ctx, whole)
    stopped = tmp_path / "stopped"
    shutil.copytree(tmp_path / "whole", stopped, ignore=shutil.ignore_patterns("*_SUCCESS*"))
    process_run(spark, golden, str(stopped), RUNS[0])
    assert Store(spark, str(stopped)).ledger().where("run_id = 0").count() == whole.ledger().count()


def test_the_newest_month_equals_the_model(spark, sf001):
    model = Model(sf001)
    month = max(f["run_date"] for f in model.files).replace(day=1)
    recent = {f["extract_id"] for f in model.files if f["run_date"] >= month}
    got = [(r.extract_id, r.row_no, r.route) for r in catch_up_runs(spark, sf001).collect()]
    assert sorted(got) == sorted(k for k in model.route_rows() if k[0] in recent)
