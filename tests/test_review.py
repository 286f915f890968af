"""Reviews of the reports, compared with the one-by-one model."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bookroute.plans import review
from bookroute.schema import KEY_ACCOUNT_FIELDS, STANDARD_FIELDS
from tests.brute import Model, load


@pytest.fixture(scope="module")
def model(sf01):
    return Model(sf01)


def test_rule_change_equals_two_backfills(spark, sf01, model, tmp_path):
    rules = load(sf01, "routing_rules")
    accounts = {r["value"] for r in rules if r["list_name"] == "key_account"}
    changed = [r for r in rules if r["list_name"] != "corporate_deny" or r["value"] not in accounts]
    assert len(changed) < len(rules)
    for name in ("extract_files", "extract_rows", "legacy_ledger"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf01}/{name}.parquet")
    pq.write_table(pa.Table.from_pylist(changed), tmp_path / "routing_rules.parquet")
    now, then = model.route_rows(), Model(str(tmp_path)).route_rows()
    got = review.preview_rule_change(spark, sf01).collect()
    assert sorted((r.extract_id, r.row_no, r.route, r.change) for r in got) == sorted(
        [(*k, "added") for k in then - now] + [(*k, "removed") for k in now - then])
    assert {r.change for r in got} >= {"added"}
    rows = {(e, n): r for e, rs in model.rows_of.items() for n, r in rs}
    assert all((r.BookingNo, r.Corporate) == (rows[r.extract_id, r.row_no]["BookingNo"], rows[r.extract_id, r.row_no]["Corporate"]) for r in got)


def routes_of(model, r):
    """The reports a cleaned row belongs in, whatever the ledger holds."""
    lists = model.lists
    if r["Status"].upper() in lists["status_exclude"] or r["Corporate"] in lists["corporate_deny"]:
        return []
    agent = [("btc" if r["PaymentMode"].upper() == "BTC" else "non_btc")] if r["BookingBy"] in lists["allowed_agent"] else []
    return agent + (["key_account"] if r["Corporate"] in lists["key_account"] else [])


@pytest.fixture(scope="module")
def sides(sf01, model):
    """Reported and due rows by (period, route, BookingNo), each the first one."""
    old = {(p, k) for (p, k), (run, _) in model.ledger.items() if run == 0}
    files = {f["extract_id"]: f for f in model.files}
    rows = {(e, n): r for e, rs in model.rows_of.items() for n, r in rs}
    reported, due, newest = {}, {}, {}
    for e, n, route in sorted(model.route_rows()):
        if rows[e, n]["BookingNo"]:
            reported.setdefault((files[e]["period"], route, rows[e, n]["BookingNo"]), (e, n))
    for f in model.files:
        if model.rows_of.get(f["extract_id"]):
            key = (f["run_id"], f["landed_at"], f["extract_id"])
            newest[f["branch_id"], f["period"]] = max(newest.get((f["branch_id"], f["period"]), key), key)
    for _, _, e in sorted(newest.values(), key=lambda k: k[2]):
        for n, r in model.rows_of[e]:
            for route in routes_of(model, r):
                if r["BookingNo"] and (files[e]["period"], r["BookingNo"]) not in old:
                    due.setdefault((files[e]["period"], route, r["BookingNo"]), (e, n))
    return reported, due, files, rows


def test_reconciliation(spark, sf01, sides):
    reported, due, files, _ = sides
    want = [(*k, "missing", None) for k in due.keys() - reported.keys()]
    want += [(*k, "stale", files[reported[k][0]]["run_id"]) for k in reported.keys() - due.keys()]
    got = [tuple(r) for r in review.reconcile_month_reports(spark, sf01).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and {w[3] for w in want} == {"missing", "stale"}


def minute(text):
    for form in ("%d-%m-%Y %H:%M", "%Y-%m-%d %H:%M:%S"):
        try:
            return dt.datetime.strptime(text, form).replace(second=0)
        except ValueError:
            pass
    return text


def test_corrections(spark, sf01, sides):
    reported, due, _, rows = sides
    want = {k: ("add", [], *due[k]) for k in due.keys() - reported.keys()}
    want |= {k: ("withdraw", [], *reported[k]) for k in reported.keys() - due.keys()}
    for k in due.keys() & reported.keys():
        before, now = rows[reported[k]], rows[due[k]]
        fields = KEY_ACCOUNT_FIELDS if k[1] == "key_account" else STANDARD_FIELDS
        changed = [f for f in fields if f != "Status" and (
            minute(before[f]) != minute(now[f]) if f in ("CabRequiredOn", "BookingOn") else before[f] != now[f])]
        if changed:
            want[k] = ("change", changed, *due[k])
    got = {(r.period, r.route, r.BookingNo): (r.action, r.changed, r.extract_id, r.row_no)
           for r in review.correction_reports(spark, sf01).collect()}
    assert got == want and "change" in {w[0] for w in want.values()}
