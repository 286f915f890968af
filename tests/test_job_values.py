"""Values of single jobs, compared with the one-by-one model."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from bookroute import jobs
from bookroute.plans import runs
from tests.brute import Model, load


@pytest.fixture(scope="module")
def model(sf01):
    model = Model(sf01)
    model.by_id = {f["extract_id"]: f for f in model.files}
    model.each_row = [(e, n, r) for e, rs in model.rows_of.items() for n, r in rs]
    # The latest run on a 1st, which the jobs for one run take.
    model.run = max(f["run_id"] for f in model.files if f["run_date"].day == 1)
    return model


def trip_day(text):
    for form in ("%d-%m-%Y %H:%M", "%Y-%m-%d %H:%M:%S"):
        try:
            return dt.datetime.strptime(text, form).date()
        except ValueError:
            pass
    return None


def test_exclude_processed(spark, sf01, model):
    held = {k for k, (run, _) in model.ledger.items() if run < model.run}
    want = []
    for e, n, r in model.each_row:
        f = model.by_id[e]
        if f["run_id"] == model.run and (not r["BookingNo"] or (f["period"], r["BookingNo"]) not in held):
            want.append((e, n, f["period"], r["BookingNo"]))
    assert sorted(map(tuple, jobs.exclude_processed(spark, sf01).collect())) == sorted(want) and want


def test_current_period_rows(spark, sf01, model):
    day = next(f["run_date"] for f in model.files if f["run_id"] == model.run)
    want = [(e, n, model.by_id[e]["branch_id"], day, r["BookingNo"]) for e, n, r in model.each_row
            if model.by_id[e]["run_date"] == day and model.by_id[e]["period"] == day]
    assert sorted(map(tuple, jobs.current_period_rows(spark, sf01).collect())) == sorted(want) and want


def test_merge_ledger(spark, sf01, model):
    want = [k for k, (run, _) in model.ledger.items() if run <= model.run]
    assert sorted(map(tuple, jobs.merge_ledger(spark, sf01).collect())) == sorted(want)


def test_run_audit(spark, sf01, model):
    want = {f["run_id"]: Counter() for f in model.files}
    for f in model.counted:
        want[f["run_id"]]["extracts"] += 1
    names = {"status": "dropped_status", "corporate": "dropped_corporate", "ledger": "dropped_ledger", "kept": "survivors"}
    for (e, n), outcome in model.outcomes.items():
        counts = want[model.by_id[e]["run_id"]]
        counts.update(["loaded", names[outcome]])
        if outcome == "kept":
            counts.update(model.routes[e, n] or ["unrouted"])
    for run, counts in want.items():
        counts["new_keys"] = sum(r == run for r, _ in model.ledger.values())
        counts["ledger_keys"] = sum(r <= run for r, _ in model.ledger.values())
    got = {r.run_id: r.asDict() for r in jobs.run_audit(spark, sf01).collect()}
    assert got.keys() == want.keys()
    assert all(got[run][c] == want[run][c] for run in want for c in got[run] if c != "run_id")


def test_repeated_keys_in_extract(spark, sf01, model):
    groups = defaultdict(list)
    for e, n, r in model.each_row:
        if r["BookingNo"]:
            groups[e, r["BookingNo"]].append((n, tuple(r.values())))
    want = [(*k, len(g), [n for n, _ in g], len({v for _, v in g}) == 1) for k, g in groups.items() if len(g) > 1]
    assert sorted(map(tuple, jobs.repeated_keys_in_extract(spark, sf01).collect())) == sorted(want) and want


def test_late_arrivals_by_period(spark, sf01, model):
    rows = {(e, n): r["BookingNo"] for e, n, r in model.each_row}
    late = defaultdict(list)
    for e, n, _ in model.route_rows():
        f = model.by_id[e]
        if f["period"] < f["run_date"].replace(day=1):
            late[f["branch_id"], f["period"]].append(rows[e, n])
    want = [(*k, len(v), sum(map(bool, v)), len(set(v) - {""}), v.count("")) for k, v in late.items()]
    assert sorted(map(tuple, jobs.late_arrivals_by_period(spark, sf01).collect())) == sorted(want) and want


def test_trip_windows(spark, sf01, model):
    """Rows outside their extract's month, and those inside their run's fetch windows."""
    outside, inside = [], []
    for e, n, r in model.each_row:
        f, day = model.by_id[e], trip_day(r["CabRequiredOn"])
        if day is None or day.replace(day=1) != f["period"]:
            outside.append((e, n, f["period"], r["CabRequiredOn"], day, "outside_window" if day else "unreadable"))
        first = f["run_date"].replace(day=1)
        months = {first} | ({(first - dt.timedelta(1)).replace(day=1)} if f["run_date"].day == 1 else set())
        if day and day.replace(day=1) in months:
            inside.append((e, n, f["run_date"], day.replace(day=1), day, r["BookingNo"]))
    assert sorted(map(tuple, jobs.trip_window_check(spark, sf01).collect()), key=lambda r: r[:2]) == sorted(outside, key=lambda r: r[:2])
    assert sorted(map(tuple, jobs.select_window_rows(spark, sf01).collect())) == sorted(inside)
    assert {o[5] for o in outside} == {"outside_window", "unreadable"}


def test_archive_keeps_every_row(spark, sf01, model):
    newest = {}
    for f in model.files:
        key = (f["run_id"], f["landed_at"], f["extract_id"])
        newest[f["branch_id"], f["period"]] = max(newest.get((f["branch_id"], f["period"]), key), key)
    current = {k[2] for k in newest.values()}
    want = Counter()
    for r in load(sf01, "extract_rows"):
        f = model.by_id[r["extract_id"]]
        state = "current" if r["extract_id"] in current else "archived"
        want[r["extract_id"], r["row_no"], f["branch_id"], f["run_id"], f["period"], state, tuple(r["cells"])] += 1
    assert Counter((*r[:6], tuple(r.cells)) for r in runs.archive_extracts(spark, sf01).collect()) == want


def test_header_problems_are_logged(spark, sf01, caplog):
    assert jobs.extract_header_check(spark, sf01).where("size(missing) > 0").count()
    assert "lack standard columns" in caplog.text
