"""A run stopped after any of its writes and retried leaves the tables of
one uninterrupted run."""

import datetime as dt
import pathlib
import shutil

import pytest
from pyspark.sql import functions as F

from bookroute import jobs
from bookroute.plans.context import Context
from bookroute.plans.runs import RUN_STEPS, RunStopped, daily_run, process_run, read_booking_state, seed_ledger
from bookroute.plans.snapshot import publish_snapshot, read_snapshot
from bookroute.schema import SNAPSHOT_FIELDS
from bookroute.sinks.store import Store
from tests.golden import write_tables

RUN = 20250515
TABLES = ["reports/key_account", "reports/btc", "reports/non_btc", "funnel", "route_counts", "outbox", "run_audit"]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden-recovery"))
    write_tables(spark, root)
    return root


def snapshot(store):
    out = {t: sorted(map(repr, store.read(t).collect())) for t in TABLES}
    out["ledger"] = sorted(map(tuple, store.ledger().collect()))
    out["booking_state"] = sorted(map(repr, store.read("booking_state").collect()))
    return out


def fresh(spark, ctx, path):
    store = Store(spark, path)
    seed_ledger(ctx, store, before_run=RUN)
    return store


@pytest.fixture(scope="module")
def clean_run(spark, golden, tmp_path_factory):
    ctx = Context(spark, golden)
    store = fresh(spark, ctx, str(tmp_path_factory.mktemp("clean")))
    rows = sorted(map(tuple, daily_run(ctx, store, RUN).collect()))
    return rows, snapshot(store)


@pytest.mark.parametrize("step", RUN_STEPS)
def test_retry_after_stop(spark, golden, clean_run, tmp_path, step):
    ctx = Context(spark, golden)
    store = fresh(spark, ctx, str(tmp_path))
    with pytest.raises(RunStopped):
        daily_run(ctx, store, RUN, stop_after=step)
    rows = sorted(map(tuple, daily_run(ctx, store, RUN).collect()))
    want_rows, want_tables = clean_run
    assert rows == want_rows
    assert snapshot(store) == want_tables


def test_state_after_two_runs_equals_one_pass(spark, golden, tmp_path):
    from bookroute.operators.history import booking_state, state_rows

    ctx = Context(spark, golden)
    store = Store(spark, str(tmp_path))
    seed_ledger(ctx, store, before_run=20250514)
    for run in (20250514, RUN):
        daily_run(ctx, store, run)
    stored = sorted(map(tuple, state_rows(read_booking_state(store)).collect()))
    once = sorted(map(tuple, state_rows(booking_state(ctx.conformed())).collect()))
    assert stored == once


def files_of(folder):
    return {str(p): p.stat().st_mtime_ns for p in pathlib.Path(folder).rglob("*.parquet")}


def test_runs_on_a_lasting_store_equal_the_backfill(spark, golden, tmp_path):
    got = []
    for run in (20250514, RUN):
        got += process_run(spark, golden, str(tmp_path), run).select("extract_id", "row_no", "route").collect()
    want = jobs.route_rows(spark, golden).select("extract_id", "row_no", "route").collect()
    assert sorted(got) == sorted(want)
    ledger = Store(spark, str(tmp_path)).ledger()
    assert sorted(map(repr, ledger.collect())) == sorted(map(repr, Context(spark, golden).ledger().select(*ledger.columns).collect()))


def keys(spark, *names):
    return spark.createDataFrame([(dt.date(2025, 5, 1), n, 1) for n in names], "period date, BookingNo string, extract_id long")


def held(store):
    return sorted((r.run_id, r.BookingNo) for r in store.ledger().collect())


def test_commit_replaces_only_its_own_run(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit_ledger(keys(spark, "A"), 1)
    first = files_of(tmp_path)
    store.commit_ledger(keys(spark, "B", "C"), 2)
    store.commit_ledger(keys(spark, "C"), 2)
    assert held(store) == [(1, "A"), (2, "C")]
    assert first.items() <= files_of(tmp_path).items()
    store.compact_ledger()
    assert held(store) == [(1, "A"), (2, "C")]
    # A rerun that keeps nothing withdraws its keys, also compacted ones.
    store.commit_ledger(keys(spark), 2)
    assert held(store) == [(1, "A")]


def test_ledger_stays_readable_when_compaction_stops(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write_ledger(keys(spark, "A").selectExpr("*", "0L AS run_id"))
    store.commit_ledger(keys(spark, "B"), 1)
    # A stopped write leaves files without the marker that ends it.
    shutil.copytree(tmp_path / "ledger" / "base-1", tmp_path / "ledger" / "base-2", ignore=shutil.ignore_patterns("*_SUCCESS*"))
    assert held(store) == [(0, "A"), (1, "B")]
    store.compact_ledger()
    assert held(store) == [(0, "A"), (1, "B")]


def test_older_snapshot_does_not_replace_a_newer_one(spark, golden, tmp_path):
    # The golden header lacks some snapshot columns; add them all, the first of a name counts.
    root = str(tmp_path / "tables")
    shutil.copytree(golden, root, ignore=shutil.ignore_patterns("extract_files*"))
    header = F.concat("header", F.array(*[F.lit(f) for f in SNAPSHOT_FIELDS]))
    files = spark.read.parquet(f"{golden}/extract_files.parquet").withColumn("header", header)
    files.write.parquet(f"{root}/extract_files.parquet")
    ctx, store = Context(spark, root), Store(spark, str(tmp_path / "store"))
    newer = publish_snapshot(ctx, store, dt.date(2025, 5, 15)).collect()
    assert newer and {r.extract_id for r in publish_snapshot(ctx, store, dt.date(2025, 5, 14)).collect()} == {1}
    assert sorted(map(repr, read_snapshot(store).collect())) == sorted(map(repr, newer))


def test_files_landed_during_a_session_are_seen(spark, golden, tmp_path):
    root = str(tmp_path / "tables")
    shutil.copytree(golden, root)
    assert Context(spark, root).files.count() == 2
    part = next(pathlib.Path(root, "extract_files.parquet").glob("part-*.parquet"))
    n = spark.read.parquet(str(part)).count()
    shutil.copy(part, part.with_name("part-landed-later.parquet"))
    assert Context(spark, root).files.count() == 2 + n
