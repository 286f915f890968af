"""Jobs equal the SQL statements that state their results, on DuckDB."""

import duckdb
import pytest

from bookroute import jobs
from bookroute.plans import runs
from bookroute.sql.statements import ORACLE_SQL

JOBS = {
    "conform_extracts": jobs.conform_extracts,
    "route_rows": jobs.route_rows,
    "filter_funnel": jobs.filter_funnel,
    "key_account_report": jobs.key_account_report,
    "btc_report": jobs.btc_report,
    "non_btc_report": jobs.non_btc_report,
    "unrouted_rows": jobs.unrouted_rows,
    "month_close_catchup": jobs.month_close_catchup,
    "new_keys": jobs.new_keys,
    "rebuild_ledger": runs.rebuild_ledger,
    "route_counts": jobs.route_counts,
    "drop_reasons": jobs.drop_reasons,
    "exclude_statuses": jobs.exclude_statuses,
    "exclude_corporates": jobs.exclude_corporates,
    "match_keys": jobs.match_keys,
    "extract_header_check": jobs.extract_header_check,
    "parse_recipients": jobs.parse_recipients,
    "plan_extract_downloads": jobs.plan_extract_downloads,
    "status_snapshot": jobs.status_snapshot,
    "key_account_cost_code_gaps": jobs.key_account_cost_code_gaps,
    "monthly_route_volume": jobs.monthly_route_volume,
    "unrouted_by_agent": jobs.unrouted_by_agent,
    "blank_key_reports": jobs.blank_key_reports,
    "multi_report_rows": jobs.multi_report_rows,
    "denied_key_accounts": jobs.denied_key_accounts,
    "new_corporate_names": jobs.new_corporate_names,
    "cross_month_keys": jobs.cross_month_keys,
    "ledger_stats": jobs.ledger_stats,
    "tag_period": jobs.tag_period,
    "read_ledger": runs.read_ledger,
    "month_label": jobs.month_label_of_periods,
    "fiscal_year": jobs.fiscal_year_of_periods,
    "extract_windows": jobs.extract_windows,
    "report_label": jobs.report_label_of_runs,
    "missed_runs": jobs.missed_runs,
    "latest_extract": jobs.latest_extract,
}


def duck(tables_dir, sql):
    con = duckdb.connect()
    for t in ("extract_files", "extract_rows", "legacy_ledger", "routing_rules", "report_routes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    con.execute("SET enable_progress_bar = false")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v.isoformat() if hasattr(v, "isoformat") else v


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_sql(spark, sf01, name):
    got = sorted(tuple(norm(v) for v in r) for r in JOBS[name](spark, sf01).collect())
    want = sorted(tuple(norm(v) for v in r) for r in duck(sf01, ORACLE_SQL[name]))
    assert got == want
