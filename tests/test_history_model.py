"""History jobs equal a direct Python computation over the conformed rows."""

from collections import defaultdict

import pytest

from bookroute import jobs
from bookroute.schema import STANDARD_FIELDS
from tests.brute import Model


@pytest.fixture(scope="module")
def model(sf001):
    return Model(sf001)


def chains(model):
    """Counted extracts per (branch, period) in run order."""
    by = defaultdict(list)
    for f in model.counted:
        by[(f["branch_id"], f["period"])].append(f)
    return by


def firsts(model, extract_id):
    out = {}
    for _, r in model.rows_of.get(extract_id, []):
        if r["BookingNo"] and r["BookingNo"] not in out:
            out[r["BookingNo"]] = r
    return out


def test_shrink_check(spark, sf001, model):
    want = {}
    for fs in chains(model).values():
        for prev, cur in zip(fs, fs[1:]):
            a, b = set(firsts(model, prev["extract_id"])), set(firsts(model, cur["extract_id"]))
            want[cur["extract_id"]] = (prev["extract_id"], len(a), len(b), len(a - b), len(b - a))
    got = {r.extract_id: (r.prev_extract_id, r.keys_prev, r.keys_now, r.lost, r.gained)
           for r in jobs.extract_shrink_check(spark, sf001).collect()}
    assert got == want


def test_extract_changes(spark, sf001, model):
    want = set()
    for fs in chains(model).values():
        for prev, cur in zip(fs, fs[1:]):
            a, b = firsts(model, prev["extract_id"]), firsts(model, cur["extract_id"])
            for k in b.keys() - a.keys():
                want.add((cur["extract_id"], k, "added", ()))
            for k in a.keys() - b.keys():
                want.add((cur["extract_id"], k, "removed", ()))
            for k in a.keys() & b.keys():
                diff = tuple(f for f in STANDARD_FIELDS if a[k][f] != b[k][f])
                if diff:
                    want.add((cur["extract_id"], k, "changed", diff))
    got = {(r.extract_id, r.BookingNo, r.change, tuple(r.fields)) for r in jobs.extract_changes(spark, sf001).collect()}
    assert got == want


def test_status_history(spark, sf001, model):
    seen = defaultdict(list)
    for f in model.counted:
        for k, r in firsts(model, f["extract_id"]).items():
            seen[k].append((f["run_id"], r["Status"].upper()))
    want = set()
    for k, apps in seen.items():
        intervals = []
        for run, st in apps:
            if intervals and intervals[-1][1] == st:
                intervals[-1][2] += 1
            else:
                intervals.append([run, st, 1])
        for i, (run, st, n) in enumerate(intervals):
            nxt = intervals[i + 1][0] if i + 1 < len(intervals) else None
            want.add((k, run, nxt, st, n))
    got = {(r.BookingNo, r.valid_from_run, r.valid_to_run, r.status, r.appearances)
           for r in jobs.booking_status_history(spark, sf001).collect()}
    assert got == want


def run_date(run_id):
    import datetime as dt

    return dt.date(run_id // 10000, run_id // 100 % 100, run_id % 100)


def test_report_lag(spark, sf001, model):
    first_seen = {}
    for f in model.counted:
        for _, r in model.rows_of.get(f["extract_id"], []):
            if r["BookingNo"]:
                key = (f["period"], r["BookingNo"])
                first_seen[key] = min(first_seen.get(key, f["run_id"]), f["run_id"])
    want = {(p, k, first_seen.get((p, k)), run, (run_date(run) - run_date(first_seen[(p, k)])).days)
            for (p, k), (run, _) in model.ledger.items() if run > 0}
    got = {(r.period, r.BookingNo, r.first_seen_run, r.reported_run, r.lag_days) for r in jobs.report_lag(spark, sf001).collect()}
    assert got == want


def test_reinstated_and_cancelled(spark, sf001, model):
    dropped, kept, cancels = {}, {}, defaultdict(list)
    for f in model.counted:
        for row_no, r in model.rows_of.get(f["extract_id"], []):
            k = r["BookingNo"]
            if not k:
                continue
            key = (f["period"], k)
            outcome = model.outcomes[(f["extract_id"], row_no)]
            if outcome == "status" and key not in dropped:
                dropped[key] = (f["run_id"], r["Status"])
            if outcome == "kept" and key in dropped and key not in kept:
                kept[key] = (f["run_id"], r["Status"])
            if r["Status"].upper() in model.lists["status_exclude"]:
                cancels[key].append((f["run_id"], row_no, r["Status"]))
    want = {(p, k, dropped[(p, k)][0], kept[(p, k)][0], dropped[(p, k)][1], kept[(p, k)][1]) for (p, k) in kept}
    got = {(r.period, r.BookingNo, r.dropped_run_id, r.reported_run_id, r.status_then, r.status_now)
           for r in jobs.reinstated_bookings(spark, sf001).collect()}
    assert got == want
    want_c = set()
    for (p, k), (run, _) in model.ledger.items():
        later = sorted(c for c in cancels.get((p, k), []) if c[0] > run)
        if run > 0 and later:
            want_c.add((p, k, run, later[0][0], later[0][2]))
    got_c = {(r.period, r.BookingNo, r.reported_run_id, r.cancelled_run_id, r.cancel_status)
             for r in jobs.cancelled_after_report(spark, sf001).collect()}
    assert got_c == want_c
