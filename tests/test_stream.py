"""The report stream equals judging extracts one by one in arrival order,
including a newer copy that arrives after other extracts were processed."""

import datetime as dt
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bookroute.plans.context import Context
from bookroute.sinks.store import Store
from bookroute.sources.extracts import counted_extracts
from bookroute.streaming.landing import LandingArea, land_extracts, run_stream
from bookroute.streaming.reports import MONTHLY_STATE, ReportStream
from tests.brute import Model, load, period_of
from tests.golden import HEADER, write_tables

T0 = dt.datetime(2025, 5, 14, 9, 0, tzinfo=dt.timezone.utc)

# Made-up extracts: (extract_id, run_id, run_date, landed_at, rows).
# Extract 3 is a newer copy of extract 1 (same branch, run and month) landing
# after extract 2; it no longer holds B01, so B01 passes to extract 2.
EXTRACTS = [
    (1, 20250514, dt.date(2025, 5, 14), T0, [
        ["B01", "Globex", "Confirmed", "BTC", "amy"],
        ["B02", "Globex", "Confirmed", "Cash", "amy"],
        [None, "Globex", "Confirmed", "Cash", "amy"],
    ]),
    (2, 20250515, dt.date(2025, 5, 15), T0 + dt.timedelta(days=1), [
        ["B01", "Globex", "Confirmed", "BTC", "amy"],
        ["B03", "Acme – North", "Confirmed", "Cash", "zed"],
        ["B02", "Globex", "Confirmed", "Cash", "amy"],
    ]),
    (3, 20250514, dt.date(2025, 5, 14), T0 + dt.timedelta(days=1, hours=2), [
        ["B02", "Globex", "Confirmed", "Cash", "amy"],
        ["B04", "Globex", "Confirmed", "BTC", "Bo K"],
    ]),
]


def write_stream_tables(spark, root):
    write_tables(spark, root)
    files = [(e, 1, r, d, "2025-05-01", "f.xlsx", "Sheet1", t.replace(tzinfo=None), HEADER) for e, r, d, t, _ in EXTRACTS]
    spark.createDataFrame(
        files,
        "extract_id long, branch_id long, run_id long, run_date date, file_date string, file_path string, "
        "sheet_name string, landed_at timestamp, header array<string>",
    ).write.mode("overwrite").parquet(f"{root}/extract_files.parquet")
    rows = [(e, i + 1, r) for e, _, _, _, rs in EXTRACTS for i, r in enumerate(rs)]
    spark.createDataFrame(rows, "extract_id long, row_no int, cells array<string>").write.mode("overwrite").parquet(
        f"{root}/extract_rows.parquet"
    )


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream-tables"))
    write_stream_tables(spark, root)
    area = LandingArea(spark, str(tmp_path_factory.mktemp("landing")))
    ctx = Context(spark, root)
    store = Store(spark, str(tmp_path_factory.mktemp("stream-store")))
    stream = ReportStream(spark, store, ctx.rules, ctx.legacy)
    checkpoint = store.path("_checkpoint")
    # Each extract lands separately; the stream stops and restarts between landings.
    for extract, *_ in EXTRACTS:
        area.land(ctx.tables.extract_files.where(F.col("extract_id") <= extract), ctx.tables.extract_rows)
        stream.start(area, checkpoint, files_per_batch=1).awaitTermination()
    return root, stream


def test_rows_equal_arrival_order_model(streamed):
    root, stream = streamed
    model = Model(root, order="arrival")
    got = {(r.extract_id, r.row_no, r.route) for r in stream.report_rows().collect()}
    assert got == model.route_rows()
    assert (2, 1, "btc") in got
    assert not any(e == 1 for e, _, _ in got)


def test_ledger_equals_model(streamed):
    root, stream = streamed
    got = {(r.period, r.BookingNo): (r.run_id, r.extract_id) for r in stream.ledger().collect()}
    assert got == Model(root, order="arrival").ledger


def test_funnel_totals_equal_model(streamed):
    root, stream = streamed
    model = Model(root, order="arrival")
    want = {"loaded": 0, "dropped_status": 0, "dropped_corporate": 0, "dropped_ledger": 0, "survivors": 0}
    names = {"status": "dropped_status", "corporate": "dropped_corporate", "ledger": "dropped_ledger", "kept": "survivors"}
    for outcome in model.outcomes.values():
        want["loaded"] += 1
        want[names[outcome]] += 1
    rows = stream.funnel_totals().collect()
    assert len(rows) == 1
    assert {k: rows[0][k] for k in want} == want


def test_late_extract_takes_its_keys_back(spark, streamed, tmp_path):
    """Extract 2 is processed first; extract 1, which arrived before it, shows up later."""
    root = str(tmp_path / "tables")
    write_stream_tables(spark, root)
    for table in ("extract_files", "extract_rows"):
        two = spark.read.parquet(f"{root}/{table}.parquet").where("extract_id < 3")
        two.write.parquet(f"{tmp_path}/two/{table}.parquet")
    for table in ("legacy_ledger", "routing_rules", "report_routes"):
        spark.read.parquet(f"{root}/{table}.parquet").write.parquet(f"{tmp_path}/two/{table}.parquet")
    ctx, store = Context(spark, f"{tmp_path}/two"), Store(spark, str(tmp_path / "store"))
    stream = ReportStream(spark, store, ctx.rules, ctx.legacy)
    area = LandingArea(spark, store.path("_landing"))
    for extract in (2, 1):
        area.land(ctx.tables.extract_files.where(F.col("extract_id") == extract), ctx.tables.extract_rows)
        stream.start(area, store.path("_checkpoint")).awaitTermination()
    model = Model(f"{tmp_path}/two", order="arrival")
    got = [(r.extract_id, r.row_no, r.route) for r in stream.report_rows().collect()]
    assert sorted(got) == sorted(model.route_rows())
    assert {(r.period, r.BookingNo): (r.run_id, r.extract_id) for r in stream.ledger().collect()} == model.ledger
    totals = stream.funnel_totals().first()
    outcomes = list(model.outcomes.values())
    assert (totals.survivors, totals.dropped_ledger) == (outcomes.count("kept"), outcomes.count("ledger"))


def withdrawn_by_model(root):
    """What each newer copy withdraws, from the model before and after it landed."""
    files = sorted(load(root, "extract_files"), key=lambda f: (f["landed_at"], f["extract_id"]))
    last, want = {}, []
    for i, f in enumerate(files):
        group = (f["branch_id"], f["run_id"], period_of(f))
        old = last.get(group)
        last[group] = f["extract_id"]
        if old is None:
            continue
        before, after = (Model(root, "arrival", {g["extract_id"] for g in files[:n]}) for n in (i, i + 1))
        for n, r in before.rows_of.get(old, []):
            if before.outcomes[old, n] == "kept":
                holder = after.ledger.get((group[2], r["BookingNo"]), (None, None))[1] if r["BookingNo"] else None
                want.append((old, n, group[2], r["BookingNo"], f["extract_id"], before.routes[old, n], holder))
    return want


def test_withdrawals_equal_model(streamed):
    root, stream = streamed
    got = [tuple(r) for r in stream.withdrawals().collect()]
    assert sorted(got) == sorted(withdrawn_by_model(root), key=lambda w: w[:2])
    assert {(r[3], r[6]) for r in got} == {("B01", 2), ("B02", 2), ("", None)}


def test_stored_tables_streamed_in_two_landings(spark, sf001):
    stream = run_stream(spark, sf001)
    got = sorted((r.extract_id, r.row_no, r.route) for r in stream.report_rows().collect())
    assert got == sorted(Model(sf001, order="arrival").route_rows())
    withdrawn = sorted((tuple(r) for r in stream.withdrawals().collect()), key=lambda w: w[:2])
    assert withdrawn == sorted(withdrawn_by_model(sf001), key=lambda w: w[:2]) and withdrawn


def test_landing_is_ordered_whole_and_repeatable(spark, sf001, tmp_path):
    files = sorted(load(sf001, "extract_files"), key=lambda f: (f["landed_at"], f["extract_id"]))
    rows = Counter(r["extract_id"] for r in load(sf001, "extract_rows"))
    want = [(f["extract_id"], i + 1, rows[f["extract_id"]]) for i, f in enumerate(files)]
    assert sorted(map(tuple, land_extracts(spark, sf001).collect()), key=lambda r: r[1]) == want
    area, tables = LandingArea(spark, str(tmp_path)), Context(spark, sf001).tables
    early = tables.extract_files.orderBy("landed_at", "extract_id").limit(20)
    # A landing that stopped before its log entry leaves rows that nobody sees.
    tables.extract_rows.limit(7).write.parquet(f"{tmp_path}/rows/landing=1")
    for part in (early, early, tables.extract_files, tables.extract_files):
        area.land(part, tables.extract_rows)
    log = area.log()
    assert [r.extract_id for r in log.orderBy("arrival_no").collect()] == [f["extract_id"] for f in files]
    assert Counter(r.extract_id for r in area.rows_of(log).select("extract_id").collect()) == rows
    assert log.select("landing").distinct().count() == 2


def test_a_batch_reads_only_its_months(streamed):
    """Months without arrivals are cut off by a partition filter, not read and dropped."""
    _, stream = streamed
    may, april = dt.date(2025, 5, 1), dt.date(2025, 4, 1)
    for table in MONTHLY_STATE:
        state = stream._read(table, upto=9, months=[may])
        plan = state._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [" in plan and "period" in plan.split("PartitionFilters: [")[1].split("]")[0]
        assert state.count() and not stream._read(table, months=[april]).count()


def test_cells_are_stored_in_the_landing_area_only(spark, streamed):
    """The stream's own tables hold results and keys, not a second copy of all cells."""
    _, stream = streamed
    tables = [p.name for p in Path(stream.store.path("stream")).iterdir()]
    assert {"files", "out", "claims"} <= set(tables)
    assert not [t for t in tables if "cells" in spark.read.parquet(stream.store.path("stream", t)).columns]


def test_rows_are_not_shuffled_to_their_layouts(spark, streamed):
    """Cells stay where they are read, also when the file list exceeds Spark's own broadcast limit."""
    _, stream = streamed
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = stream._rows(stream._files(), None)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
        assert rows.count() == sum(len(extract[-1]) for extract in EXTRACTS)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_keys_are_not_shuffled_to_the_list_of_extracts(spark, streamed):
    """Candidates meet the list where they are read, also when it exceeds Spark's own broadcast limit."""
    _, stream = streamed
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        may = [dt.date(2025, 5, 1)]
        keys = stream._read("candidates", months=may).select("period", "BookingNo").distinct()
        claims = stream._recompute_claims(keys, counted_extracts(stream._files()), 9, may)
        plan = claims._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning(extract_id" not in plan
        held = {(r.BookingNo, r.run_id, r.extract_id) for r in claims.collect() if r.extract_id}
        assert held == {(r.BookingNo, r.run_id, r.extract_id) for r in stream.ledger().collect() if r.extract_id}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_report_rows_are_shuffled_once(spark, streamed):
    """Whole rows go to the claims of their keys, not to the list of extracts, nor once more to find repeats."""
    _, stream = streamed
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = stream.report_rows()._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"hashpartitioning\(extract_id#\d+L?, \d+\)", plan)
        # Rows without a key have no claims to go to, so only they are spread by their own ids.
        assert "hashpartitioning(extract_id" not in plan.split("Union")[0] and plan.count("hashpartitioning(extract_id") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_repeated_bookings_take_little_room_in_the_landing_area(spark, tmp_path):
    """Daily extracts repeat the bookings of their month, here made-up cells that hardly compress by themselves."""
    def room(days: int) -> int:
        ids = spark.range(0, 20 * days * 400, numPartitions=1).selectExpr(
            "id div 400 AS extract_id", "int(id % 400) AS row_no", f"id div {400 * days} AS branch")
        cells = F.array(*[F.md5(F.concat_ws("-", "branch", "row_no", F.lit(i))) for i in range(10)])
        files = spark.range(20 * days).selectExpr(
            "id AS extract_id", f"id div {days} AS branch_id", "20250514L AS run_id", "date'2025-05-14' AS run_date",
            "string(null) AS file_date", "timestamp'2025-05-14 09:00:00' AS landed_at", "array('BookingNo') AS header")
        LandingArea(spark, str(tmp_path / f"{days}")).land(files, ids.select("extract_id", "row_no", cells.alias("cells")))
        return sum(p.stat().st_size for p in (tmp_path / f"{days}" / "rows").rglob("*.parquet"))

    assert room(days=6) < 2 * room(days=1)
