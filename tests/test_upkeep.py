"""Upkeep of the ledger rewrites only closed months and changes no key."""

import datetime as dt
import pathlib
import shutil
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bookroute.plans import upkeep
from bookroute.sinks.store import Store
from tests.brute import Model

JAN, FEB, MAR = (dt.date(2025, m, 1) for m in (1, 2, 3))


def keys(spark, *rows):
    return spark.createDataFrame([(p, k, 1) for p, k in rows], "period date, BookingNo string, extract_id long")


def held(store):
    return sorted((r.period, r.BookingNo, r.run_id) for r in store.ledger().collect())


def month_files(root, month):
    return {str(f) for f in pathlib.Path(root, "ledger").rglob(f"period={month}/*.parquet")}


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write_ledger(keys(spark, (JAN, "a")).withColumn("run_id", F.lit(0).cast("long")))
    store.commit_ledger(keys(spark, (JAN, "b"), (FEB, "b")), 1)
    store.commit_ledger(keys(spark, (FEB, "c"), (MAR, "c")), 2)
    return store


def test_only_closed_months_are_rewritten(store):
    keys_before, march = held(store), month_files(store.root, MAR)
    got = {r.period: r[1:] for r in upkeep.compact_closed(store, dt.date(2025, 3, 9)).collect()}
    assert got == {JAN: (2, 1, 2, True), FEB: (2, 1, 2, True), MAR: (1, 1, 1, False)}
    assert held(store) == keys_before and month_files(store.root, MAR) == march
    assert store.remove_replaced() == []
    assert held(store) == keys_before and month_files(store.root, MAR) == march
    assert len({str(pathlib.Path(f).parent) for f in month_files(store.root, FEB)}) == 1
    files = month_files(store.root, "*")
    assert not any(r.compacted for r in upkeep.compact_closed(store, dt.date(2025, 3, 9)).collect())
    assert month_files(store.root, "*") == files


def test_a_run_committed_again_replaces_its_merged_keys(spark, store):
    store.compact_months([JAN, FEB])
    store.commit_ledger(keys(spark, (FEB, "d")), 1)
    want = [(JAN, "a", 0), (FEB, "c", 2), (FEB, "d", 1), (MAR, "c", 2)]
    assert held(store) == want
    store.compact_months([FEB])
    assert held(store) == want
    store.commit_ledger(keys(spark), 2)
    assert held(store) == [(JAN, "a", 0), (FEB, "d", 1)]
    store.remove_replaced()
    store.compact_ledger()
    assert held(store) == [(JAN, "a", 0), (FEB, "d", 1)]


def test_a_stopped_rewrite_leaves_the_old_months(spark, store, tmp_path):
    """Without its success marker a version does not count, and is written anew."""
    before = held(store)
    shutil.copytree(tmp_path / "ledger" / "base-1", tmp_path / "ledger" / "months-2", ignore=shutil.ignore_patterns("*_SUCCESS*"))
    assert held(store) == before
    store.compact_months([JAN, FEB])
    assert held(store) == before


def test_pieces_of_earlier_sessions_are_listed_not_removed(spark, store):
    later = Store(spark, store.root)
    later.compact_months([JAN])
    left = later.remove_replaced()
    assert len(left) == 2 and all(pathlib.Path(path).exists() for path in left)


def test_closed_months_of_the_tables(spark, sf001):
    model = Model(sf001)
    today = max(f["run_date"] for f in model.files).replace(day=1)
    runs, n = defaultdict(set), defaultdict(int)
    for (period, _), (run, _) in model.ledger.items():
        runs[period].add(run)
        n[period] += 1
    want = {}
    for p in runs:
        merged = p < today and len(runs[p]) > 1
        want[p] = (len(runs[p]), 1 if merged else len(runs[p]), n[p], merged)
    got = {r.period: tuple(r[1:]) for r in upkeep.compact_closed_months(spark, sf001).collect()}
    assert got == want and any(w[3] for w in want.values())
