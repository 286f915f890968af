"""Booking history across successive extracts: changes, state and intervals.

Each extract is a full snapshot of a month, so consecutive counted extracts
of a (branch, period) can be compared key by key. Comparisons pair each
extract with its predecessor on the small file list, then join key sets on
(successor, BookingNo): a full outer equi-join, never pairs within a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookroute.schema import STANDARD_FIELDS, STATUS_EXCLUDE
from bookroute.sources.rules import RuleLists

ORDER = ("run_id", "landed_at", "extract_id")
VALUE_FIELDS = tuple(f for f in STANDARD_FIELDS if f != "BookingNo")

# Extracts of a run whose bookings may meet in one task; larger runs are split by key.
EXTRACTS_PER_TASK = 200


def keyed(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col("BookingNo") != "")


def predecessors(counted_files: DataFrame) -> DataFrame:
    """Each counted extract with the previous counted extract of its
    (branch_id, period) in run order, where there is one."""
    w = Window.partitionBy("branch_id", "period").orderBy(*ORDER)
    return (
        counted_files.withColumn("prev_extract_id", F.lag("extract_id").over(w))
        .where(F.col("prev_extract_id").isNotNull())
        .select("extract_id", "prev_extract_id", "branch_id", "period")
    )


def extract_shrink_check(counted_files: DataFrame, conformed: DataFrame) -> DataFrame:
    """Per counted extract with a predecessor: distinct keys before and now,
    and how many keys were lost or gained."""
    keys = keyed(conformed).select("extract_id", "BookingNo").distinct()
    pairs = predecessors(counted_files)
    prev = keys.join(
        pairs.select(F.col("prev_extract_id").alias("extract_id"), F.col("extract_id").alias("_succ")), "extract_id"
    ).select(F.col("_succ").alias("extract_id"), "BookingNo", F.lit(True).alias("_in_prev"))
    now = keys.join(pairs.select("extract_id"), "extract_id", "left_semi").withColumn("_in_now", F.lit(True))
    both = prev.join(now, ["extract_id", "BookingNo"], "full")
    counts = both.groupBy("extract_id").agg(
        F.count_if(F.col("_in_prev").isNotNull()).alias("keys_prev"),
        F.count_if(F.col("_in_now").isNotNull()).alias("keys_now"),
        F.count_if(F.col("_in_now").isNull()).alias("lost"),
        F.count_if(F.col("_in_prev").isNull()).alias("gained"),
    )
    out = pairs.join(counts, "extract_id", "left")
    return out.select(
        "extract_id", "prev_extract_id", "branch_id", "period",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("keys_prev", "keys_now", "lost", "gained")],
    )


def first_rows(conformed: DataFrame) -> DataFrame:
    """One row per (extract_id, BookingNo): the key's row with the smallest row_no."""
    return keyed(conformed).groupBy("extract_id", "BookingNo").agg(
        F.min(F.struct("row_no", *VALUE_FIELDS)).alias("r")
    )


def extract_changes(counted_files: DataFrame, conformed: DataFrame) -> DataFrame:
    """Keys added, removed or edited between consecutive counted extracts of a
    (branch, period), with the edited field names in standard order."""
    reps = first_rows(conformed)
    pairs = predecessors(counted_files)
    prev = reps.join(
        pairs.select(F.col("prev_extract_id").alias("extract_id"), F.col("extract_id").alias("_succ"), "prev_extract_id"),
        "extract_id",
    ).select(F.col("_succ").alias("extract_id"), "prev_extract_id", "BookingNo", F.col("r").alias("p"))
    now = reps.join(pairs.select("extract_id", F.col("prev_extract_id").alias("_pid")), "extract_id").select(
        "extract_id", "_pid", "BookingNo", F.col("r").alias("n")
    )
    both = prev.join(now, ["extract_id", "BookingNo"], "full")
    diff = F.filter(
        F.array(*[F.when(F.col(f"p.{f}") != F.col(f"n.{f}"), F.lit(f)) for f in VALUE_FIELDS]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("p").isNull(), "added")
        .when(F.col("n").isNull(), "removed")
        .when(F.size(diff) > 0, "changed")
    )
    out = both.select(
        "extract_id",
        F.coalesce("prev_extract_id", "_pid").alias("prev_extract_id"),
        "BookingNo",
        change.alias("change"),
        F.when(F.col("p").isNotNull() & F.col("n").isNotNull(), diff)
        .otherwise(F.array().cast("array<string>"))
        .alias("fields"),
    )
    return out.where(F.col("change").isNotNull())


def booking_state(conformed: DataFrame, by: tuple[str, ...] = (), fields: tuple[str, ...] = VALUE_FIELDS) -> DataFrame:
    """One current-state row per non-blank key (and columns ``by``, if given):
    ``fields`` from its row in the last extract holding it (run order; smallest
    row_no there).

    The aggregate is a max over a struct, which is associative: merging each
    run's rows into the previous state gives the same table as one pass."""
    latest = F.struct(
        *[F.col(c) for c in ORDER],
        (-F.col("row_no")).alias("_neg_row"),
        F.col("period"),
        *[F.col(f) for f in fields],
    )
    return keyed(conformed).groupBy(*by, "BookingNo").agg(
        F.max(latest).alias("s"),
        F.min(F.col("run_id")).alias("first_run_id"),
    )


def run_states(conformed: DataFrame, counted_files: DataFrame) -> DataFrame:
    """The state that each run leaves of its bookings, placed by run.

    Rows move once, to their run's tasks, which find the latest rows and can store
    them as they are."""
    most = counted_files.groupBy("run_id").count().agg(F.max("count")).first()[0] or 1
    part = F.pmod(F.xxhash64("BookingNo"), F.lit(-(-most // EXTRACTS_PER_TASK)))
    placed = keyed(conformed).withColumn("part", part).repartition("run_id", "part")
    return booking_state(placed, by=("run_id", "part")).drop("part")


def state_rows(state: DataFrame) -> DataFrame:
    return state.select(
        "BookingNo",
        F.col("s.period").alias("period"),
        "first_run_id",
        F.col("s.run_id").alias("last_run_id"),
        F.col("s.extract_id").alias("last_extract_id"),
        *[F.col(f"s.{f}").alias(f) for f in VALUE_FIELDS],
    )


def merge_state(state: DataFrame, run_rows: DataFrame) -> DataFrame:
    """Merge a run's cleaned rows into a state table built by ``booking_state``."""
    return merged_state(booking_state(run_rows).unionByName(state))


def merged_state(states: DataFrame) -> DataFrame:
    """The state after all runs, from the states that single runs left."""
    return states.groupBy("BookingNo").agg(
        F.max("s").alias("s"), F.min("first_run_id").alias("first_run_id")
    )


def booking_status_history(conformed: DataFrame) -> DataFrame:
    """Validity intervals of each key's upper-cased status over its counted
    extracts (one appearance per extract, smallest row_no).

    The window runs per key over its appearances, which number at most the
    extracts of a month, however many rows a key has."""
    appear = keyed(conformed).groupBy("BookingNo", *ORDER).agg(
        F.min(F.struct("row_no", F.upper("Status").alias("status"))).alias("a")
    ).select("BookingNo", *ORDER, F.col("a.status").alias("status"))
    w = Window.partitionBy("BookingNo").orderBy(*ORDER)
    marked = appear.withColumn(
        "_new", F.coalesce(F.lag("status").over(w) != F.col("status"), F.lit(True)).cast("int")
    ).withColumn("_interval", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    intervals = marked.groupBy("BookingNo", "_interval").agg(
        F.min(F.struct(*ORDER)).alias("_first"),
        F.first("status").alias("status"),
        F.count("*").alias("appearances"),
    )
    wi = Window.partitionBy("BookingNo").orderBy("_interval")
    return intervals.select(
        "BookingNo",
        F.col("_first.run_id").alias("valid_from_run"),
        F.lead(F.col("_first.run_id")).over(wi).alias("valid_to_run"),
        "status",
        "appearances",
    )


def run_date_of(run_id: Column) -> Column:
    return F.to_date(run_id.cast("string"), "yyyyMMdd")


def report_lag(ledger: DataFrame, conformed: DataFrame) -> DataFrame:
    """Days from a reported key's first appearance in its period to its report."""
    seen = keyed(conformed).groupBy("period", "BookingNo").agg(F.min("run_id").alias("first_seen_run"))
    reported = ledger.where(F.col("run_id") > 0).select("period", "BookingNo", F.col("run_id").alias("reported_run"))
    out = reported.join(seen, ["period", "BookingNo"], "left")
    return out.select(
        "period", "BookingNo", "first_seen_run", "reported_run",
        F.datediff(run_date_of(F.col("reported_run")), run_date_of(F.col("first_seen_run"))).alias("lag_days"),
    )


def report_lag_percentiles(lags: DataFrame) -> DataFrame:
    """Per period: row count and approximate median and 90th percentile of lag
    days (rank error below 0.1%)."""
    pct = F.percentile_approx("lag_days", [0.5, 0.9], 1000)
    return lags.groupBy("period").agg(F.count("*").alias("n"), pct.alias("_p")).select(
        "period", "n", F.col("_p")[0].cast("int").alias("p50"), F.col("_p")[1].cast("int").alias("p90")
    )


def reinstated_bookings(judged: DataFrame) -> DataFrame:
    """Keys dropped for status by one counted extract and kept by a later one."""
    rec = F.struct(*[F.col(c) for c in ORDER], "row_no", "Status")
    per_key = keyed(judged).groupBy("period", "BookingNo").agg(
        F.min(F.when(F.col("outcome") == "status", rec)).alias("d"),
        F.min(F.when(F.col("outcome") == "kept", rec)).alias("k"),
    )
    later = F.struct(*[F.col(f"k.{c}") for c in ORDER]) > F.struct(*[F.col(f"d.{c}") for c in ORDER])
    return per_key.where(F.col("d").isNotNull() & F.col("k").isNotNull() & later).select(
        "period", "BookingNo",
        F.col("d.run_id").alias("dropped_run_id"),
        F.col("k.run_id").alias("reported_run_id"),
        F.col("d.Status").alias("status_then"),
        F.col("k.Status").alias("status_now"),
    )


def cancelled_after_report(ledger: DataFrame, conformed: DataFrame, rules: RuleLists) -> DataFrame:
    """Reported keys that a later counted extract of the same month shows
    cancelled or void; reports never retract them."""
    statuses = rules.values(STATUS_EXCLUDE).withColumnRenamed("value", "_status_key")
    cancels = (
        keyed(conformed).withColumn("_status_key", F.upper("Status"))
        .join(statuses, "_status_key", "left_semi")
        .select("period", "BookingNo", "run_id", "row_no", "Status")
    )
    reported = ledger.where(F.col("run_id") > 0).select("period", "BookingNo", F.col("run_id").alias("reported_run_id"))
    later = reported.join(cancels, ["period", "BookingNo"]).where(F.col("run_id") > F.col("reported_run_id"))
    return later.groupBy("period", "BookingNo", "reported_run_id").agg(
        F.min(F.struct("run_id", "row_no", "Status")).alias("c")
    ).select(
        "period", "BookingNo", "reported_run_id",
        F.col("c.run_id").alias("cancelled_run_id"),
        F.col("c.Status").alias("cancel_status"),
    )


def repeated_keys_in_extract(conformed: DataFrame) -> DataFrame:
    """Keys on two or more rows of one extract, with their row numbers and
    whether all those rows are equal in the 17 fields."""
    fields = F.struct(*STANDARD_FIELDS)
    return (
        keyed(conformed).groupBy("extract_id", "BookingNo")
        .agg(
            F.count("*").alias("n_rows"),
            F.array_sort(F.collect_list("row_no")).alias("row_nos"),
            (F.min(fields) == F.max(fields)).alias("identical"),
        )
        .where(F.col("n_rows") >= 2)
    )


def cross_month_keys(ledger: DataFrame) -> DataFrame:
    """Keys standing under two or more months of the ledger."""
    per_key = ledger.groupBy("BookingNo").agg(
        F.array_sort(F.collect_list(F.struct("period", "run_id"))).alias("_p")
    ).where(F.size("_p") >= 2)
    return per_key.select(
        "BookingNo",
        F.transform("_p", lambda s: s["period"]).alias("periods"),
        F.transform("_p", lambda s: s["run_id"]).alias("run_ids"),
    )


def duplicate_extract_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Files landed more than once for one (branch, run, period), numbered by
    landing, with whether each copy's rows equal the counted copy's as a
    multiset of cell lists (an exact comparison of per-list counts)."""
    dups = files.where(F.col("copies") > 1)
    counted_of = dups.where("counted").select(
        "branch_id", "run_id", "period", F.col("extract_id").alias("_counted_id")
    )
    pairs = dups.join(counted_of, ["branch_id", "run_id", "period"]).select("extract_id", "_counted_id")
    ms = rows.join(pairs.select("extract_id"), "extract_id", "left_semi").groupBy("extract_id", "cells").agg(
        F.count("*").alias("n")
    )
    mine = ms.join(pairs, "extract_id").select("extract_id", "cells", F.col("n").alias("_mine"))
    theirs = ms.withColumnRenamed("extract_id", "_counted_id").join(pairs, "_counted_id").select(
        "extract_id", "cells", F.col("n").alias("_theirs")
    )
    diff = mine.join(theirs, ["extract_id", "cells"], "full").groupBy("extract_id").agg(
        F.count_if(~F.equal_null(F.col("_mine"), F.col("_theirs"))).alias("_diffs")
    )
    out = dups.join(diff, "extract_id", "left")
    return out.select(
        "extract_id", "branch_id", "run_id", "period", F.col("copy_no").cast("int"), "counted",
        (F.coalesce(F.col("_diffs"), F.lit(0)) == 0).alias("same_rows"),
    )
