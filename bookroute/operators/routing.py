"""Routing survivors into the overlapping reports.

A survivor goes to 'key_account' when its corporate is a key account,
whatever the agent; to 'btc' or 'non_btc' when its agent is allowed,
split by payment mode. The two agent routes are disjoint, but a key-account
row with an allowed agent lands in two reports, so routing is a flag per
route and an explode, not a single CASE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookroute.schema import (
    ALLOWED_AGENT,
    KEY_ACCOUNT,
    KEY_ACCOUNT_FIELDS,
    REVIEW_COLUMN,
    ROW_IDS,
    STANDARD_FIELDS,
)
from bookroute.operators.judge import is_btc
from bookroute.sources.rules import RuleLists


def flag_routes(judged: DataFrame, rules: RuleLists) -> DataFrame:
    """Add ``key_account`` and ``agent_ok`` membership flags and ``routes``,
    the sorted list of reports a kept row lands in (empty for dropped rows)."""
    df = rules.flag(judged, KEY_ACCOUNT, "Corporate", "key_account")
    df = rules.flag(df, ALLOWED_AGENT, "BookingBy", "agent_ok")
    kept = F.col("outcome") == "kept"
    routes = F.array_compact(
        F.array(
            F.when(kept & F.col("agent_ok") & is_btc(), F.lit("btc")),
            F.when(kept & F.col("key_account"), F.lit("key_account")),
            F.when(kept & F.col("agent_ok") & ~is_btc(), F.lit("non_btc")),
        )
    )
    return df.withColumn("routes", routes)


def route_rows(routed: DataFrame) -> DataFrame:
    """One row per kept row and report it lands in, with the ids, ``route``
    and the 17 cleaned fields."""
    return routed.where(F.col("outcome") == "kept").select(
        *ROW_IDS[:4], "period", F.explode("routes").alias("route"), *STANDARD_FIELDS
    )


def unrouted_rows(routed: DataFrame) -> DataFrame:
    """Kept rows no report takes: agent not allowed and not a key account."""
    return routed.where((F.col("outcome") == "kept") & (F.size("routes") == 0)).select(
        *ROW_IDS, *STANDARD_FIELDS
    )


def key_account_report(rows: DataFrame) -> DataFrame:
    """The key-account report projection of route rows, with its blank review column."""
    return rows.where(F.col("route") == "key_account").select(
        *ROW_IDS, *KEY_ACCOUNT_FIELDS, F.lit("").alias(REVIEW_COLUMN)
    )


def agent_report(rows: DataFrame, route: str) -> DataFrame:
    """The 'btc' or 'non_btc' report projection of route rows."""
    return rows.where(F.col("route") == route).select(*ROW_IDS, *STANDARD_FIELDS)


def report(rows: DataFrame, route: str) -> DataFrame:
    return key_account_report(rows) if route == "key_account" else agent_report(rows, route)
