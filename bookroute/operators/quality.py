"""Data-quality checks on extracts and rule lists.

Each check is a grouped aggregate or a join against the (small, broadcast)
rule lists; distinct data values are aggregated before they meet the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookroute.functions.text import fold_agent, fold_corporate, strip_ws
from bookroute.schema import (
    ALLOWED_AGENT,
    CORPORATE_DENY,
    KEY_ACCOUNT,
    NULL_TOKENS,
    STANDARD_FIELDS,
    STATUS_EXCLUDE,
    WHITESPACE,
)
from bookroute.operators.filters import trip_date
from bookroute.sources.rules import RuleLists

COST_CODE_PATTERN = r"^CC-[0-9]+$"


def trip_window_check(conformed: DataFrame) -> DataFrame:
    """Rows whose trip date-time is unreadable in both portal formats, or whose
    date lies outside the extract's month."""
    df = conformed.withColumn("trip_date", trip_date("CabRequiredOn"))
    outside = (F.col("trip_date") < F.col("period")) | (F.col("trip_date") > F.last_day("period"))
    problem = F.when(F.col("trip_date").isNull(), "unreadable").when(outside, "outside_window")
    return df.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "extract_id", "row_no", "period", "CabRequiredOn", "trip_date", "problem"
    )


def null_token_audit(joined: DataFrame) -> DataFrame:
    """Per standard field and null token: cells read as blank (exact token) and
    cells kept as text (the token with outer white space).

    ``joined`` is extract rows joined to the file layout (header positions)."""
    tokens = [t for t in NULL_TOKENS if t != ""]
    cells = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.when(F.col(f"pos_{f}") > 0, F.get("cells", F.col(f"pos_{f}") - 1)).alias("raw"))
            for f in STANDARD_FIELDS
        ]
    )
    c = joined.select(F.explode(cells).alias("c")).select("c.field", "c.raw")
    c = c.withColumn("token", strip_ws("raw")).where(
        F.col("raw").isNotNull() & (F.col("raw") != "") & F.col("token").isin(*tokens)
    )
    return c.groupBy("field", "token").agg(
        F.count_if(F.col("raw") == F.col("token")).alias("blanked"),
        F.count_if(F.col("raw") != F.col("token")).alias("kept"),
    )


def _value_counts(conformed: DataFrame, column: str) -> DataFrame:
    return conformed.groupBy(column).agg(F.count("*").alias("rows"))


def corporate_near_misses(conformed: DataFrame, rules: RuleLists) -> DataFrame:
    """Corporate values that equal a deny or key-account entry only after
    folding case, dashes and spacing, and differ from it as written."""
    entries = rules.rules.where(F.col("list_name").isin(CORPORATE_DENY, KEY_ACCOUNT)).withColumn(
        "_fold", fold_corporate("value")
    )
    values = _value_counts(conformed, "Corporate").withColumn("_fold", fold_corporate("Corporate"))
    hits = values.join(F.broadcast(entries) if rules.broadcast_ok else entries, "_fold")
    return hits.where(F.col("Corporate") != F.col("value")).select(
        "Corporate", "rule_id", "list_name", "value", F.col("rows").cast("long")
    )


def agent_near_misses(conformed: DataFrame, rules: RuleLists) -> DataFrame:
    """Agents that equal an allowed-agent entry only after folding case and spacing."""
    entries = rules.rules.where(F.col("list_name") == ALLOWED_AGENT).withColumn("_fold", fold_agent("value"))
    values = _value_counts(conformed, "BookingBy").withColumn("_fold", fold_agent("BookingBy"))
    hits = values.join(F.broadcast(entries) if rules.broadcast_ok else entries, "_fold")
    return hits.where(F.col("BookingBy") != F.col("value")).select(
        "BookingBy", "rule_id", "value", F.col("rows").cast("long")
    )


def new_corporate_names(conformed: DataFrame, rules: RuleLists) -> DataFrame:
    """Every non-blank corporate with its first and last run, row count and
    exact rule-list membership."""
    names = conformed.where(F.col("Corporate") != "").groupBy("Corporate").agg(
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        F.count("*").alias("rows"),
    )
    names = rules.flag(names, CORPORATE_DENY, "Corporate", "denied")
    return rules.flag(names, KEY_ACCOUNT, "Corporate", "key_account")


def rule_list_audit(rules: RuleLists, conformed: DataFrame) -> DataFrame:
    """Rule entries that repeat, are padded, hold doubled white space, sit on
    both the key-account and deny lists, or match no value in the data."""
    r = rules.rules
    first = Window.partitionBy("list_name", "value").orderBy("rule_id")
    ws_class = "[" + "".join(f"\\x{{{ord(c):04X}}}" for c in WHITESPACE) + "]"
    denied = rules.values(CORPORATE_DENY).select(F.col("value").alias("_deny"), F.lit(True).alias("_on_deny"))
    flagged = (
        r.withColumn("_first", F.row_number().over(first) == 1)
        .join(denied, F.col("value") == F.col("_deny"), "left")
    )
    corporates = conformed.select(F.col("Corporate").alias("_v")).distinct()
    agents = conformed.select(F.col("BookingBy").alias("_v")).distinct()
    corp_rules = r.where(F.col("list_name").isin(CORPORATE_DENY, KEY_ACCOUNT))
    agent_rules = r.where(F.col("list_name") == ALLOWED_AGENT)
    side = F.broadcast if rules.broadcast_ok else (lambda d: d)
    matched = (
        corporates.join(side(corp_rules), F.col("_v") == F.col("value")).select("rule_id")
        .unionByName(agents.join(side(agent_rules), F.col("_v") == F.col("value")).select("rule_id"))
        .distinct()
        .withColumn("_matched", F.lit(True))
    )
    flagged = flagged.join(matched, "rule_id", "left")
    problems = F.array_compact(
        F.array(
            F.when(~F.col("_first"), F.lit("repeated")),
            F.when(strip_ws("value") != F.col("value"), F.lit("padded")),
            F.when(F.col("value").rlike(ws_class + "{2}"), F.lit("double_space")),
            F.when((F.col("list_name") == KEY_ACCOUNT) & F.coalesce("_on_deny", F.lit(False)), F.lit("deny_and_key")),
            F.when(
                F.col("list_name").isin(CORPORATE_DENY, KEY_ACCOUNT, ALLOWED_AGENT) & F.col("_matched").isNull(),
                F.lit("unmatched"),
            ),
        )
    )
    return flagged.select("rule_id", F.explode(problems).alias("problem"), "list_name", "value")


def denied_key_accounts(conformed: DataFrame, rules: RuleLists) -> DataFrame:
    """Rows of corporates on both the key-account and deny lists that pass the
    status filter: they can never be reported."""
    both = rules.values(KEY_ACCOUNT).join(rules.values(CORPORATE_DENY), "value")
    both = F.broadcast(both) if rules.broadcast_ok else both
    statuses = rules.values(STATUS_EXCLUDE).withColumnRenamed("value", "_status_key")
    rows = conformed.withColumn("_status_key", F.upper("Status")).join(statuses, "_status_key", "left_anti")
    return rows.join(both, F.col("Corporate") == F.col("value"), "left_semi").select(
        "extract_id", "row_no", "run_id", "period", "BookingNo", "Corporate"
    )


def key_account_cost_code_gaps(key_account_rows: DataFrame) -> DataFrame:
    """Key-account report rows whose cost code is blank or not 'CC-' and digits."""
    bad = ~F.col("CostCode").rlike(COST_CODE_PATTERN)
    return key_account_rows.where(bad).select(
        "extract_id", "row_no", "run_id", "period", "BookingNo", "Corporate", "CostCode",
        F.when(F.col("CostCode") == "", "blank").otherwise("malformed").alias("problem"),
    )


def missed_runs(files: DataFrame) -> DataFrame:
    """Days between a branch's first and last run without any landed file;
    a missed 1st also skips the previous month's full fetch."""
    span = files.groupBy("branch_id").agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
    days = span.select("branch_id", F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("day"))
    landed = files.select("branch_id", F.col("run_date").alias("day")).distinct()
    return days.join(landed, ["branch_id", "day"], "left_anti").withColumn(
        "month_close", F.dayofmonth("day") == 1
    )


def approx_distinct_bookings(conformed: DataFrame) -> DataFrame:
    """Per branch and month: estimated distinct non-blank keys (HyperLogLog++,
    1% standard error) and the exact row count, over all extracts."""
    key = F.when(F.col("BookingNo") != "", F.col("BookingNo"))
    return conformed.groupBy("branch_id", "period").agg(
        F.approx_count_distinct(key, rsd=0.01).cast("double").alias("approx_keys"),
        F.count("*").alias("rows"),
    )
