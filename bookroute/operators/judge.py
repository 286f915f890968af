"""Judging rows against the status and deny lists and the ledger.

The required behaviour is sequential: extracts are processed one after
another, each against the ledger the earlier ones left. A key enters a
period's ledger only when a row holding it survives, so the sequential loop
has a closed form: a keyed row that passes the status and deny filters
survives exactly when its extract is the first one, in processing order,
where the key passes them, and the key was not in the ledger before. That is
a minimum per (period, BookingNo), computed with a map-side partial
aggregate, and a join back to the rows. No per-key group of rows is ever
gathered in one task, and blank keys, which never enter the ledger, skip the
aggregate entirely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookroute.schema import BTC, CORPORATE_DENY, STATUS_EXCLUDE
from bookroute.sources.rules import RuleLists

# Processing order of counted extracts in a backfill, and in arrival order
# for a stream.
RUN_ORDER: tuple[str, ...] = ("run_id", "landed_at", "extract_id")
ARRIVAL_ORDER: tuple[str, ...] = ("landed_at", "extract_id")

OUTCOMES: tuple[str, ...] = ("status", "corporate", "ledger", "kept")


def flag_filters(conformed: DataFrame, rules: RuleLists) -> DataFrame:
    """Add ``status_key``, ``payment_key``, ``excluded`` (status on the
    excluded list, upper-cased) and ``denied`` (corporate on the deny list,
    exactly)."""
    keyed = conformed.withColumns(
        {"status_key": F.upper("Status"), "payment_key": F.upper("PaymentMode")}
    )
    keyed = rules.flag(keyed, STATUS_EXCLUDE, "status_key", "excluded")
    return rules.flag(keyed, CORPORATE_DENY, "Corporate", "denied")


def _needs_ledger() -> Column:
    return ~F.col("excluded") & ~F.col("denied") & (F.col("BookingNo") != "")


def claims(flagged: DataFrame, prior: DataFrame, order: tuple[str, ...] = RUN_ORDER) -> DataFrame:
    """The first claim on each (period, BookingNo): from the prior ledger
    (``prior``, claim group 0) or the first extract in ``order`` where the key
    passes the filters (group 1). Columns: period, BookingNo, claim struct."""
    cand = flagged.where(_needs_ledger()).select(
        "period",
        "BookingNo",
        F.struct(
            F.lit(1).alias("g"),
            *[F.col(c).alias(c) for c in order],
            F.col("run_id").alias("claim_run_id"),
            F.col("extract_id").alias("claim_extract_id"),
        ).alias("claim"),
    )
    types = {f.name: f.dataType for f in cand.schema["claim"].dataType.fields}
    held = prior.select(
        "period",
        "BookingNo",
        F.struct(
            F.lit(0).alias("g"),
            *[F.lit(None).cast(types[c]).alias(c) for c in order],
            F.col("run_id").cast("long").alias("claim_run_id"),
            F.lit(None).cast("long").alias("claim_extract_id"),
        ).alias("claim"),
    )
    return cand.unionByName(held).groupBy("period", "BookingNo").agg(F.min("claim").alias("claim"))


def judge(
    conformed: DataFrame,
    rules: RuleLists,
    prior: DataFrame,
    order: tuple[str, ...] = RUN_ORDER,
    passing_only: bool = False,
) -> DataFrame:
    """Give every conformed row its ``outcome``: 'status', 'corporate',
    'ledger' or 'kept', charged to the first filter it fails.

    ``prior`` holds the (period, BookingNo) keys already in the ledger. Rows
    of many extracts and periods are judged at once, as if processed one by
    one in ``order``. Repeats of a key within its first surviving extract all
    survive; blank keys always pass the ledger. With ``passing_only``, rows
    dropped by the status or deny filter are left out before the shuffle
    (for consumers of surviving rows only)."""
    flagged = flag_filters(conformed, rules)
    # Joining on the aggregate's own keys lets the claims keep the
    # partitioning of their aggregate: only the rows are shuffled for the join.
    first = claims(flagged, prior, order).select(
        "period", F.col("BookingNo").alias("_claim_key"), "claim"
    )
    # Rows that need no lookup get a unique key that starts with a tab, which
    # no cleaned key does, so it never matches; such rows spread evenly over
    # the shuffle instead of piling onto one blank key.
    probe = flagged.where(~F.col("excluded") & ~F.col("denied")) if passing_only else flagged
    probe = probe.withColumns(
        {
            "_lookup": _needs_ledger(),
            "_claim_key": F.when(_needs_ledger(), F.col("BookingNo")).otherwise(
                F.concat(F.lit("\t"), F.col("extract_id").cast("string"), F.lit(":"), F.col("row_no").cast("string"))
            ),
        }
    )
    # Claims are small beside the rows: hashing them spares each task sorting whole rows.
    joined = probe.join(first.hint("shuffle_hash"), ["period", "_claim_key"], "left")
    first_extract = F.col("claim.claim_extract_id") == F.col("extract_id")
    outcome = (
        F.when(F.col("excluded"), "status")
        .when(F.col("denied"), "corporate")
        .when(~F.col("_lookup"), "kept")
        .when((F.col("claim.g") == 1) & first_extract, "kept")
        .otherwise("ledger")
    )
    return joined.withColumn("outcome", outcome).drop("_claim_key", "_lookup", "claim")


def ledger_keys(flagged_claims: DataFrame) -> DataFrame:
    """Ledger rows added by judged extracts: (period, BookingNo, run_id,
    extract_id) of each key's first surviving extract."""
    return flagged_claims.where(F.col("claim.g") == 1).select(
        "period",
        "BookingNo",
        F.col("claim.claim_run_id").alias("run_id"),
        F.col("claim.claim_extract_id").alias("extract_id"),
    )


def is_btc() -> Column:
    return F.col("payment_key") == BTC
