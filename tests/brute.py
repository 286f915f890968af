"""A plain-Python model of the extract rules, processing extracts one by one.

It follows the rules literally (one extract after another, a Python set per
month as the ledger) on small tables, so the set-based Spark jobs can be
compared with it.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq

from bookroute.schema import NULL_TOKENS, STANDARD_FIELDS

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def period_of(f: dict) -> dt.date:
    if f["file_date"] is not None:
        d = dt.date.fromisoformat(f["file_date"])
    else:
        d = f["run_date"]
    return d.replace(day=1)


def conform_row(header: list[str], cells: list[str | None]) -> dict:
    names = [h.strip() if h is not None else None for h in header]
    out = {}
    for field in STANDARD_FIELDS:
        v = None
        if field in names:
            i = names.index(field)
            if i < len(cells):
                v = cells[i]
        if v in NULL_TOKENS:
            v = None
        out[field] = (v or "").strip()
    return out


class Model:
    def __init__(self, tables_dir: str, order: str = "run", landed: set[int] | None = None):
        """The result over all extracts, or over those whose ids are in ``landed``."""
        self.files = [f for f in load(tables_dir, "extract_files") if landed is None or f["extract_id"] in landed]
        rows = [r for r in load(tables_dir, "extract_rows") if landed is None or r["extract_id"] in landed]
        self.rules = load(tables_dir, "routing_rules")
        legacy = load(tables_dir, "legacy_ledger")
        by_id = {f["extract_id"]: f for f in self.files}
        for f in self.files:
            f["period"] = period_of(f)
        self.rows_of = defaultdict(list)
        for r in rows:
            f = by_id[r["extract_id"]]
            self.rows_of[r["extract_id"]].append((r["row_no"], conform_row(f["header"], r["cells"])))
        for v in self.rows_of.values():
            v.sort(key=lambda t: t[0])
        groups = defaultdict(list)
        for f in self.files:
            groups[(f["branch_id"], f["run_id"], f["period"])].append(f)
        self.counted = []
        for g in groups.values():
            self.counted.append(max(g, key=lambda f: (f["landed_at"], f["extract_id"])))
        def run_key(f):
            return (f["run_id"], f["landed_at"], f["extract_id"])

        def arrival_key(f):
            return (f["landed_at"], f["extract_id"])

        self.counted.sort(key=run_key if order == "run" else arrival_key)
        lists = defaultdict(set)
        for r in self.rules:
            lists[r["list_name"]].add(r["value"])
        self.lists = lists
        self.ledger = {}
        for line in legacy:
            k = (line["BookingNo"] or "").strip()
            if not k:
                continue
            mon, year = line["store_month"].split("-")
            p = dt.date(int(year), MONTHS.index(mon) + 1, 1)
            self.ledger.setdefault((p, k), (0, None))
        self.outcomes = {}
        self.routes = {}
        for f in self.counted:
            self._process(f)

    def _process(self, f: dict) -> None:
        p = f["period"]
        added = set()
        for row_no, r in self.rows_of.get(f["extract_id"], []):
            key = (f["extract_id"], row_no)
            if r["Status"].upper() in self.lists["status_exclude"]:
                self.outcomes[key] = "status"
            elif r["Corporate"] in self.lists["corporate_deny"]:
                self.outcomes[key] = "corporate"
            elif r["BookingNo"] and (p, r["BookingNo"]) in self.ledger:
                self.outcomes[key] = "ledger"
            else:
                self.outcomes[key] = "kept"
                if r["BookingNo"]:
                    added.add(r["BookingNo"])
                routes = []
                agent = r["BookingBy"] in self.lists["allowed_agent"]
                btc = r["PaymentMode"].upper() == "BTC"
                if r["Corporate"] in self.lists["key_account"]:
                    routes.append("key_account")
                if agent and btc:
                    routes.append("btc")
                if agent and not btc:
                    routes.append("non_btc")
                self.routes[key] = sorted(routes)
        for k in added:
            self.ledger[(p, k)] = (f["run_id"], f["extract_id"])

    def route_rows(self) -> set[tuple]:
        return {(e, n, route) for (e, n), rs in self.routes.items() for route in rs}
