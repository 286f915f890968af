"""Suggested cost codes, compared with a vote counted in plain Python."""

import re
from collections import Counter

from bookroute.operators.cost_codes import suggest_codes
from bookroute.plans.context import Context
from bookroute.plans.cost_codes import fill_reports
from bookroute.sinks.store import Store
from tests.brute import Model

FIELDS = (("booking", "BookingNo"), ("traveller", "Email"), ("booker", "BookerName"))


def proper(code):
    return re.fullmatch("CC-[0-9]+", code) is not None


def vote(row, bookings):
    for basis, field in FIELDS:
        codes = Counter(b["CostCode"] for b in bookings if row[field] and b[field] == row[field]
                        and b["Corporate"] == row["Corporate"] and proper(b["CostCode"]))
        if codes:
            code = min(codes, key=lambda c: (-codes[c], c))
            return code, basis, codes[code]
    return None


def test_groups_are_tried_in_turn(spark):
    """Invented bookings with ties, blank fields, improper codes and another corporate."""
    names = ["BookingNo", "Corporate", "Email", "BookerName", "CostCode"]
    bookings = [dict(zip(names, b)) for b in [
        ("1", "A", "x", "p", "CC-9"), ("2", "A", "x", "p", "CC-10"), ("3", "A", "y", "p", "CC-9"),
        ("4", "A", "", "", "CC-1"), ("5", "B", "z", "q", "CC-2"), ("6", "A", "z", "q", "NA"), ("7", "A", "z", "q", "CC-")]]
    gaps = [dict(zip(names, g)) for g in [
        ("1", "A", "y", "p", ""), ("8", "A", "x", "p", ""), ("6", "A", "z", "p", "NA"),
        ("9", "A", "z", "q", ""), ("", "A", "", "", ""), ("5", "A", "w", "", "")]]
    rows = spark.createDataFrame([(1, n, *g.values()) for n, g in enumerate(gaps)], ["extract_id", "row_no", *names])
    got = {r.row_no: tuple(r)[2:] for r in suggest_codes(rows, spark.createDataFrame(bookings)).collect()}
    want = {n: vote(g, bookings) for n, g in enumerate(gaps)}
    assert got == {n: w for n, w in want.items() if w}
    assert got == {0: ("CC-9", "booking", 1), 1: ("CC-10", "traveller", 1), 2: ("CC-9", "booker", 2)}


def test_reports_are_written_with_suggestions(spark, sf01, tmp_path):
    model, state = Model(sf01), {}
    rows = {(e, n): r for e, extract in model.rows_of.items() for n, r in extract}
    for f in model.counted:
        extract = model.rows_of.get(f["extract_id"], [])
        state.update({r["BookingNo"]: r for _, r in reversed(extract) if r["BookingNo"]})
    reported = [(e, n) for e, n, route in model.route_rows() if route == "key_account"]
    want = {k: vote(rows[k], state.values()) or (None, None, 0) for k in reported if not proper(rows[k]["CostCode"])}
    store = Store(spark, str(tmp_path))
    got = fill_reports(Context(spark, sf01), store).collect()
    assert {(r.extract_id, r.row_no): (r.suggested, r.basis, r.votes) for r in got} == want and len(got) == len(want)
    assert len({w[1] for w in want.values()}) > 1
    stored = store.read("reports/key_account").where("row_no is not null").collect()
    assert {(r.extract_id, r.row_no): r["Correct Cost Code"] for r in stored} == {k: want.get(k, ("",))[0] or "" for k in reported}
