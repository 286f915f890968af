"""Comparing report rows: under two sets of rules, and with what is due now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookroute.operators.filters import TRIP_FORMATS
from bookroute.operators.judge import RUN_ORDER, flag_filters
from bookroute.operators.routing import flag_routes
from bookroute.schema import KEY_ACCOUNT_FIELDS, STANDARD_FIELDS
from bookroute.sources.rules import RuleLists

TIME_FIELDS = ("CabRequiredOn", "BookingOn")
BOOKING = ("period", "route", "BookingNo")


def possible_routes(conformed: DataFrame, rules: RuleLists) -> DataFrame:
    """Rows with ``passes`` (neither the status nor the deny filter drops them) and
    ``routes``, the reports they belong in if no earlier extract reported them."""
    flagged = flag_filters(conformed, rules).withColumn("passes", ~F.col("excluded") & ~F.col("denied"))
    routed = flag_routes(flagged.withColumn("outcome", F.when(F.col("passes"), "kept").otherwise("dropped")), rules)
    return routed.select(*conformed.columns, "passes", "routes")


def under_both_rules(conformed: DataFrame, present: RuleLists, changed: RuleLists) -> DataFrame:
    """Rows that either rule set lets pass, with ``passes`` and ``routes`` under the
    present rules and ``new_passes`` and ``new_routes`` under the changed ones."""
    now = possible_routes(conformed, present).withColumnsRenamed({"passes": "_passes", "routes": "_routes"})
    both = possible_routes(now, changed).withColumnsRenamed(
        {"passes": "new_passes", "routes": "new_routes", "_passes": "passes", "_routes": "routes"})
    return both.where(F.col("passes") | F.col("new_passes"))


def changed_report_rows(rows: DataFrame, held: DataFrame) -> DataFrame:
    """Report rows that only one of two rule sets gives, as ``change`` 'added' (only the
    changed rules) or 'removed'.

    ``rows`` come from ``under_both_rules``; ``held`` are the (period, BookingNo) keys in
    the ledger before all extracts. One aggregate finds the first extract that may
    report a key under either rule set. Blank keys, which nothing claims, skip it."""
    order = F.struct(*RUN_ORDER)
    keyed = F.col("BookingNo") != ""
    candidates = rows.where(keyed).select(
        "period", "BookingNo", F.when(F.col("passes"), order).alias("now"), F.when(F.col("new_passes"), order).alias("new"),
        F.lit(False).alias("held"))
    claims = candidates.unionByName(held.select("period", "BookingNo", F.lit(True).alias("held")), allowMissingColumns=True).groupBy(
        "period", "BookingNo").agg(F.min("now").alias("now"), F.min("new").alias("new"), F.max("held").alias("held"))
    # Blank keys get keys of their own, which match nothing and spread over the shuffle.
    own = F.concat(F.lit("\t"), F.col("extract_id").cast("string"), F.lit(":"), F.col("row_no").cast("string"))
    joined = rows.withColumn("_key", F.when(keyed, F.col("BookingNo")).otherwise(own)).join(
        claims.withColumnRenamed("BookingNo", "_key"), ["period", "_key"], "left")

    def reported(passes: str, routes: str, claim: str) -> Column:
        first = ~F.col("held") & (F.col(f"{claim}.extract_id") == F.col("extract_id"))
        return F.when(F.col(passes) & (~keyed | first), F.col(routes)).otherwise(F.array().cast("array<string>"))

    now, new = reported("passes", "routes", "now"), reported("new_passes", "new_routes", "new")

    def listed(routes: Column, change: str) -> Column:
        return F.transform(routes, lambda r: F.struct(r.alias("route"), F.lit(change).alias("change")))

    differing = F.concat(listed(F.array_except(new, now), "added"), listed(F.array_except(now, new), "removed"))
    return joined.select("extract_id", "row_no", F.explode(differing).alias("d"), "run_id", "period", "BookingNo", "Corporate").select(
        "extract_id", "row_no", "d.route", "d.change", "run_id", "period", "BookingNo", "Corporate")


def reported_and_due(reported: DataFrame, due: DataFrame, held: DataFrame, fields: tuple[str, ...] = ()) -> DataFrame:
    """One row per (period, route, BookingNo) that was ``reported`` or is ``due``, each
    side as a struct of its first row's ids and ``fields``, null where it has none.

    Both sides are report rows. Blank keys and those ``held`` before all extracts take
    no part. Each side shrinks to one row per booking before the shuffle."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        kept = rows.where(F.col("BookingNo") != "")
        return kept.select(*BOOKING, F.struct("extract_id", "row_no", "run_id", *[f for f in fields if f != "BookingNo"]).alias(name))

    due = due.join(held.select("period", "BookingNo"), ["period", "BookingNo"], "left_anti")
    both = side(reported, "reported").unionByName(side(due, "due"), allowMissingColumns=True)
    return both.groupBy(*BOOKING).agg(F.min("reported").alias("reported"), F.min("due").alias("due"))


def reconcile(compared: DataFrame) -> DataFrame:
    """Bookings on one side only: 'missing' if due but not reported, else 'stale'."""
    missing = F.col("reported").isNull()
    return compared.where(missing | F.col("due").isNull()).select(
        *BOOKING, F.when(missing, "missing").otherwise("stale").alias("problem"), F.col("reported.run_id").alias("reported_run_id"))


def corrections(compared: DataFrame) -> DataFrame:
    """What a report's readers must be told: bookings to 'add' or 'withdraw', and those to
    'change' with the fields that differ. ``compared`` holds all standard fields. Status
    moves on with every trip and is not compared; a time counts by its minute."""
    def value(side: str, field: str) -> Column:
        text = F.col(f"{side}.{field}")
        if field not in TIME_FIELDS:
            return text
        minute = F.date_trunc("minute", F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in TRIP_FORMATS]))
        return F.coalesce(minute.cast("string"), text)

    def differing(fields: tuple[str, ...]) -> Column:
        return F.array_compact(F.array(*[
            F.when(value("reported", f) != value("due", f), F.lit(f)) for f in fields if f not in ("BookingNo", "Status")]))

    changed = F.when(F.col("route") == "key_account", differing(KEY_ACCOUNT_FIELDS)).otherwise(differing(STANDARD_FIELDS))
    action = F.when(F.col("reported").isNull(), "add").when(F.col("due").isNull(), "withdraw").when(F.size("changed") > 0, "change")
    both = F.col("reported").isNotNull() & F.col("due").isNotNull()
    row = F.coalesce("due", "reported")
    return compared.withColumn("changed", F.when(both, changed).otherwise(F.array().cast("array<string>"))).withColumn(
        "action", action).where("action is not null").select(
        *BOOKING, "action", "changed", row["extract_id"].alias("extract_id"), row["row_no"].alias("row_no"))
