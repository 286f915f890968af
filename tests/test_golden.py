"""The hand-derived two-run case: filters, routes, ledger and outbox."""

import pytest

from bookroute import jobs
from bookroute.plans import runs
from tests.golden import write_tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    write_tables(spark, root)
    return root


def by_extract(df, *cols):
    return {r.extract_id: tuple(r[c] for c in cols) for r in df.collect()}


def test_funnel(spark, golden):
    f = by_extract(jobs.filter_funnel(spark, golden), "loaded", "dropped_status", "dropped_corporate", "dropped_ledger", "survivors")
    assert f == {1: (17, 2, 2, 1, 12), 2: (17, 2, 2, 11, 2)}


def test_route_counts(spark, golden):
    got = {(r.extract_id, r.route): r.n for r in jobs.route_counts(spark, golden).collect()}
    assert got == {
        (1, "key_account"): 2, (1, "btc"): 5, (1, "non_btc"): 4, (1, "unrouted"): 2,
        (2, "key_account"): 0, (2, "btc"): 1, (2, "non_btc"): 1, (2, "unrouted"): 0,
    }


def test_outcomes_per_row(spark, golden):
    got = {(r.extract_id, r.row_no): (r.outcome, list(r.routes)) for r in jobs.drop_reasons(spark, golden).collect()}
    assert got[(1, 2)] == ("kept", ["btc"])
    assert got[(1, 3)] == ("kept", ["non_btc"])
    assert got[(1, 5)] == ("status", [])
    assert got[(1, 6)] == ("kept", ["non_btc"])
    assert got[(1, 8)] == ("kept", ["btc"])
    assert got[(1, 9)] == ("ledger", [])
    assert got[(1, 11)] == ("kept", ["btc", "key_account"])
    assert got[(1, 12)] == ("kept", ["key_account"])
    assert got[(1, 13)] == ("kept", [])
    assert got[(1, 14)] == ("corporate", [])
    assert got[(1, 16)] == ("kept", ["btc"])
    assert got[(1, 17)] == ("kept", ["non_btc"])
    kept2 = sorted(k[1] for k, v in got.items() if k[0] == 2 and v[0] == "kept")
    assert kept2 == [4, 17]


def test_report_values_are_cleaned(spark, golden):
    rows = {(r.extract_id, r.row_no): r for r in jobs.btc_report(spark, golden).collect()}
    assert rows[(1, 2)].BookingNo == "B02" and rows[(1, 2)].PaymentMode == "btc"
    assert rows[(1, 2)].Hub == "" and rows[(1, 2)].TransNo == ""


def test_ledger_and_new_keys(spark, golden):
    led = runs.rebuild_ledger(spark, golden)
    may = [r for r in led.collect() if str(r.period) == "2025-05-01"]
    assert len(may) == 12
    nk = jobs.new_keys(spark, golden).collect()
    assert sorted(r.BookingNo for r in nk if r.extract_id == 2) == ["B04"]
    assert len([r for r in nk if r.extract_id == 1]) == 10


def test_ledger_stats(spark, golden):
    got = {(str(r.period), r.run_id): (r.before, r.added, r.after) for r in jobs.ledger_stats(spark, golden).collect()}
    assert got[("2025-05-01", 0)] == (0, 1, 1)
    assert got[("2025-05-01", 20250514)] == (1, 10, 11)
    assert got[("2025-05-01", 20250515)] == (11, 1, 12)
    assert got[("2025-04-01", 0)] == (0, 1, 1)


def test_outbox_decisions(spark, golden):
    got = {(r.run_id, r.route): (r.n_rows, list(r.to), r.decision, r.subject, r.attachment)
           for r in jobs.delivery_outbox(spark, golden).collect()}
    assert got[(20250514, "btc")] == (5, ["a@x.example", "a@x.example"], "ready", "BTC 14-May-2025", "BTC_Report_14-May-2025.xlsx")
    assert got[(20250514, "non_btc")][1:3] == ([], "skipped_no_recipient")
    assert got[(20250515, "key_account")][0] == 0 and got[(20250515, "key_account")][2] == "skipped_empty"


def test_daily_run_and_retry_agree(spark, golden):
    def key(r):
        return (r.extract_id, r.row_no, r.route)

    daily = sorted(key(r) for r in runs.daily_report_run(spark, golden).collect())
    retried = sorted(key(r) for r in runs.retry_run(spark, golden).collect())
    backfill = sorted(key(r) for r in jobs.route_rows(spark, golden).collect() if r.run_id == 20250515)
    assert daily == retried == backfill
    assert [k[1] for k in daily] == [4, 17]
