"""Quality checks equal a direct Python computation over the raw tables."""

import re
from collections import Counter

import pytest

from bookroute import jobs
from bookroute.schema import NULL_TOKENS, STANDARD_FIELDS
from tests.brute import Model, load


@pytest.fixture(scope="module")
def model(sf001):
    return Model(sf001)


def test_null_token_audit(spark, sf001):
    files = {f["extract_id"]: f for f in load(sf001, "extract_files")}
    counts = Counter()
    tokens = set(NULL_TOKENS) - {""}
    for r in load(sf001, "extract_rows"):
        names = [h.strip() for h in files[r["extract_id"]]["header"]]
        for field in STANDARD_FIELDS:
            if field not in names:
                continue
            i = names.index(field)
            raw = r["cells"][i] if i < len(r["cells"]) else None
            if raw and raw.strip() in tokens:
                counts[(field, raw.strip(), raw == raw.strip())] += 1
    want = {}
    for (field, token, exact), n in counts.items():
        b, k = want.get((field, token), (0, 0))
        want[(field, token)] = (b + n, k) if exact else (b, k + n)
    got = {(r.field, r.token): (r.blanked, r.kept) for r in jobs.null_token_audit(spark, sf001).collect()}
    assert got == want


def fold_corporate(s):
    s = s.upper().replace("–", "-").replace("—", "-")
    s = re.sub(r"\s*-\s*", "-", s)
    return re.sub(r"\s+", " ", s).strip()


def fold_agent(s):
    return re.sub(r"\s+", " ", s.upper()).strip()


def values(model, field):
    c = Counter()
    for rows in model.rows_of.values():
        for _, r in rows:
            c[r[field]] += 1
    return c


def test_near_misses(spark, sf001, model):
    corp = values(model, "Corporate")
    want = {(v, r["rule_id"], r["list_name"], r["value"], n)
            for r in model.rules if r["list_name"] in ("corporate_deny", "key_account")
            for v, n in corp.items() if v != r["value"] and fold_corporate(v) == fold_corporate(r["value"])}
    got = {(r.Corporate, r.rule_id, r.list_name, r.value, r.rows) for r in jobs.corporate_near_misses(spark, sf001).collect()}
    assert got == want
    agents = values(model, "BookingBy")
    want_a = {(v, r["rule_id"], r["value"], n) for r in model.rules if r["list_name"] == "allowed_agent"
              for v, n in agents.items() if v != r["value"] and fold_agent(v) == fold_agent(r["value"])}
    got_a = {(r.BookingBy, r.rule_id, r.value, r.rows) for r in jobs.agent_near_misses(spark, sf001).collect()}
    assert got_a == want_a
