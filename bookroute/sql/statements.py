"""DuckDB SQL over the input tables (registered as views under their names)
that states the result of some jobs independently of the DataFrame code.

Only jobs whose result SQL can state plainly are listed.
"""

from bookroute.schema import KEY_ACCOUNT_FIELDS, NULL_TOKENS, SNAPSHOT_FIELDS, STANDARD_FIELDS, WHITESPACE

# The white space set as a DuckDB expression, and the null tokens as a list.
_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


# Month start of each extract: of file_date when given, else of the run date.
TAG_PERIOD = """
SELECT extract_id, branch_id, run_id, run_date,
       CAST(date_trunc('month', COALESCE(CAST(file_date AS DATE), run_date)) AS DATE) AS period
FROM extract_files
"""

# Distinct stripped legacy keys per month, run 0.
READ_LEDGER = """
SELECT DISTINCT CAST(strptime('01-' || store_month, '%d-%b-%Y') AS DATE) AS period,
       trim(BookingNo, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
            || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
            || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232)
            || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS BookingNo,
       CAST(0 AS BIGINT) AS run_id
FROM legacy_ledger
WHERE BookingNo IS NOT NULL
  AND trim(BookingNo, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
            || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
            || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232)
            || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> ''
"""

def _cell(f: str) -> str:
    cell = f"CASE WHEN p.\"p_{f}\" IS NOT NULL AND p.\"p_{f}\" <= len(r.cells) THEN r.cells[p.\"p_{f}\"] END"
    return f"trim(COALESCE(CASE WHEN ({cell}) IN ({_TOKENS}) THEN NULL ELSE ({cell}) END, ''), {_WS}) AS \"{f}\""


_FIELDS = ", ".join('"' + x + '"' for x in STANDARD_FIELDS)

# Every extract row as the 17 cleaned standard fields, with ids and period;
# header positions are resolved once per file.
CONFORMED = f"""
SELECT r.extract_id, r.row_no, p.branch_id, p.run_id, p.run_date, p.landed_at, p.period,
       {", ".join(_cell(x) for x in STANDARD_FIELDS)}
FROM extract_rows r JOIN (
  SELECT extract_id, branch_id, run_id, run_date, landed_at,
         CAST(date_trunc('month', COALESCE(CAST(file_date AS DATE), run_date)) AS DATE) AS period,
         {", ".join(f"list_position(hs, '{x}') AS \"p_{x}\"" for x in STANDARD_FIELDS)}
  FROM (SELECT *, list_transform(header, lambda h: trim(h, {_WS})) AS hs FROM extract_files)
) p USING (extract_id)
"""

CONFORM_EXTRACTS = f"""
SELECT extract_id, row_no, branch_id, run_id, period, {_FIELDS}
FROM ({CONFORMED})
"""

# Rows of counted extracts (the last landed copy per branch, run and month),
# judged: the first extract in run order where a key passes the filters
# claims it, unless the old stores hold it.
_JUDGED = f"""
WITH c AS ({CONFORMED}),
counted AS (
  SELECT extract_id FROM (
    SELECT extract_id, row_number() OVER (
      PARTITION BY branch_id, run_id, CAST(date_trunc('month', COALESCE(CAST(file_date AS DATE), run_date)) AS DATE)
      ORDER BY landed_at DESC, extract_id DESC) AS n
    FROM extract_files) WHERE n = 1),
rules AS (SELECT DISTINCT list_name, value FROM routing_rules),
flagged AS (
  SELECT c.*, (s.value IS NOT NULL) AS excluded, (d.value IS NOT NULL) AS denied
  FROM c
  SEMI JOIN counted USING (extract_id)
  LEFT JOIN (SELECT value FROM rules WHERE list_name = 'status_exclude') s ON upper(c."Status") = s.value
  LEFT JOIN (SELECT value FROM rules WHERE list_name = 'corporate_deny') d ON c."Corporate" = d.value),
legacy AS ({READ_LEDGER}),
firsts AS (
  SELECT period, "BookingNo", arg_min(extract_id, (run_id, landed_at, extract_id)) AS claimer
  FROM flagged WHERE NOT excluded AND NOT denied AND "BookingNo" <> ''
  GROUP BY ALL),
judged AS (
  SELECT f.*,
         CASE WHEN excluded THEN 'status' WHEN denied THEN 'corporate'
              WHEN f."BookingNo" = '' THEN 'kept'
              WHEN l."BookingNo" IS NOT NULL THEN 'ledger'
              WHEN x.claimer = f.extract_id THEN 'kept'
              ELSE 'ledger' END AS outcome
  FROM flagged f
  LEFT JOIN legacy l ON l.period = f.period AND l."BookingNo" = f."BookingNo"
  LEFT JOIN firsts x ON x.period = f.period AND x."BookingNo" = f."BookingNo")
"""

ROUTE_ROWS = _JUDGED + f"""
, routed AS (
  SELECT j.*, (k.value IS NOT NULL) AS ka, (a.value IS NOT NULL) AS agent, upper(j."PaymentMode") = 'BTC' AS btc
  FROM judged j
  LEFT JOIN (SELECT value FROM rules WHERE list_name = 'key_account') k ON j."Corporate" = k.value
  LEFT JOIN (SELECT value FROM rules WHERE list_name = 'allowed_agent') a ON j."BookingBy" = a.value
  WHERE outcome = 'kept')
SELECT branch_id, run_id, extract_id, row_no, period, route, {_FIELDS}
FROM (
  SELECT *, 'key_account' AS route FROM routed WHERE ka
  UNION ALL SELECT *, 'btc' FROM routed WHERE agent AND btc
  UNION ALL SELECT *, 'non_btc' FROM routed WHERE agent AND NOT btc)
"""

FILTER_FUNNEL = _JUDGED + """
, files AS (
  SELECT extract_id, branch_id, run_id,
         CAST(date_trunc('month', COALESCE(CAST(file_date AS DATE), run_date)) AS DATE) AS period
  FROM extract_files SEMI JOIN counted USING (extract_id))
SELECT files.extract_id, files.branch_id, files.run_id, files.period,
       CAST(count(judged.row_no) AS BIGINT) AS loaded,
       CAST(count(*) FILTER (WHERE outcome = 'status') AS BIGINT) AS dropped_status,
       CAST(count(*) FILTER (WHERE outcome = 'corporate') AS BIGINT) AS dropped_corporate,
       CAST(count(*) FILTER (WHERE outcome = 'ledger') AS BIGINT) AS dropped_ledger,
       CAST(count(*) FILTER (WHERE outcome = 'kept') AS BIGINT) AS survivors
FROM files LEFT JOIN judged USING (extract_id)
GROUP BY ALL
"""

_FLAGS = _JUDGED + """
, routed AS (
  SELECT j.*, (k.value IS NOT NULL) AS ka, (a.value IS NOT NULL) AS agent, upper(j."PaymentMode") = 'BTC' AS btc
  FROM judged j
  LEFT JOIN (SELECT value FROM rules WHERE list_name = 'key_account') k ON j."Corporate" = k.value
  LEFT JOIN (SELECT value FROM rules WHERE list_name = 'allowed_agent') a ON j."BookingBy" = a.value),
route_rows AS (
  SELECT *, 'key_account' AS route FROM routed WHERE outcome = 'kept' AND ka
  UNION ALL SELECT *, 'btc' FROM routed WHERE outcome = 'kept' AND agent AND btc
  UNION ALL SELECT *, 'non_btc' FROM routed WHERE outcome = 'kept' AND agent AND NOT btc)
"""

_KA = ", ".join('"' + x + '"' for x in KEY_ACCOUNT_FIELDS)

KEY_ACCOUNT_REPORT = _FLAGS + f"""
SELECT branch_id, run_id, extract_id, row_no, period, {_KA}, '' AS CorrectCostCode
FROM route_rows WHERE route = 'key_account'
"""

BTC_REPORT = _FLAGS + f"""
SELECT branch_id, run_id, extract_id, row_no, period, {_FIELDS} FROM route_rows WHERE route = 'btc'
"""

NON_BTC_REPORT = _FLAGS + f"""
SELECT branch_id, run_id, extract_id, row_no, period, {_FIELDS} FROM route_rows WHERE route = 'non_btc'
"""

UNROUTED_ROWS = _FLAGS + f"""
SELECT branch_id, run_id, extract_id, row_no, period, {_FIELDS}
FROM routed WHERE outcome = 'kept' AND NOT ka AND NOT agent
"""

MONTH_CLOSE_CATCHUP = _FLAGS + f"""
SELECT branch_id, run_id, extract_id, row_no, period, route, {_FIELDS}
FROM route_rows
WHERE period < CAST(date_trunc('month', strptime(CAST(run_id AS VARCHAR), '%Y%m%d')) AS DATE)
"""

NEW_KEYS = _JUDGED + """
SELECT DISTINCT extract_id, "BookingNo", run_id, period FROM judged WHERE outcome = 'kept' AND "BookingNo" <> ''
"""

REBUILD_LEDGER = _JUDGED + """
SELECT period, "BookingNo", run_id, CAST(NULL AS BIGINT) AS extract_id FROM legacy
UNION ALL
SELECT DISTINCT period, "BookingNo", run_id, extract_id FROM judged WHERE outcome = 'kept' AND "BookingNo" <> ''
"""

ROUTE_COUNTS = _FLAGS + """
, files AS (
  SELECT extract_id, branch_id, run_id,
         CAST(date_trunc('month', COALESCE(CAST(file_date AS DATE), run_date)) AS DATE) AS period
  FROM extract_files SEMI JOIN counted USING (extract_id)),
grid AS (SELECT files.*, r.route FROM files, (VALUES ('key_account'), ('btc'), ('non_btc'), ('unrouted')) r(route)),
hits AS (
  SELECT extract_id, route FROM route_rows
  UNION ALL SELECT extract_id, 'unrouted' FROM routed WHERE outcome = 'kept' AND NOT ka AND NOT agent)
SELECT g.extract_id, g.branch_id, g.run_id, g.period, g.route, CAST(count(h.extract_id) AS BIGINT) AS n
FROM grid g LEFT JOIN hits h ON h.extract_id = g.extract_id AND h.route = g.route
GROUP BY ALL
"""

DROP_REASONS = _FLAGS + """
SELECT extract_id, row_no, run_id, period, "BookingNo", outcome,
       list_sort(list_filter([CASE WHEN outcome = 'kept' AND ka THEN 'key_account' END,
                              CASE WHEN outcome = 'kept' AND agent AND btc THEN 'btc' END,
                              CASE WHEN outcome = 'kept' AND agent AND NOT btc THEN 'non_btc' END],
                             lambda x: x IS NOT NULL)) AS routes
FROM routed
"""

EXCLUDE_STATUSES = f"""
SELECT extract_id, row_no, run_id, period, "Status"
FROM ({CONFORMED}) c
WHERE upper("Status") NOT IN (SELECT value FROM routing_rules WHERE list_name = 'status_exclude')
"""

EXCLUDE_CORPORATES = f"""
SELECT extract_id, row_no, run_id, period, "Corporate"
FROM ({CONFORMED}) c
WHERE "Corporate" NOT IN (SELECT value FROM routing_rules WHERE list_name = 'corporate_deny')
"""

MATCH_KEYS = f"""
SELECT extract_id, row_no, upper("Status") AS status_key, upper("PaymentMode") AS payment_key,
       "Corporate" AS corporate_key, "BookingBy" AS agent_key, "BookingNo" AS booking_key
FROM ({CONFORMED}) c
"""

_REQUIRED = "[" + ", ".join("'" + x + "'" for x in STANDARD_FIELDS) + "]"
_SNAPSHOT = "[" + ", ".join("'" + x + "'" for x in SNAPSHOT_FIELDS) + "]"

# Header validation after stripping, case-sensitive.
EXTRACT_HEADER_CHECK = f"""
WITH h AS (SELECT extract_id, header, list_transform(header, lambda x: trim(x, {_WS})) AS hs FROM extract_files)
SELECT extract_id,
       list_filter({_REQUIRED}, lambda f: NOT list_contains(hs, f)) AS missing,
       list_filter(hs, lambda x: NOT list_contains({_REQUIRED}, x)) AS extra,
       list_transform(list_filter(list_zip(hs, range(1, len(hs) + 1)),
                                  lambda z: list_position(hs, z[1]) = z[2] AND len(list_filter(hs, lambda y: y = z[1])) > 1),
                      lambda z: z[1]) AS repeated,
       len(list_filter({_SNAPSHOT}, lambda f: NOT list_contains(hs, f))) = 0 AS snapshot_ok,
       hs <> header AS padded
FROM h
"""

_SPLIT = "list_filter(list_transform(string_split(COALESCE({c}, ''), ','), lambda x: trim(x, " + _WS + ")), " \
         "lambda x: x <> '' AND contains(x, '@') AND NOT contains(x, '***'))"

PARSE_RECIPIENTS = f"""
SELECT route, {_SPLIT.format(c="to_raw")} AS "to", {_SPLIT.format(c="cc_raw")} AS cc, {_SPLIT.format(c="bcc_raw")} AS bcc,
       list_concat({_SPLIT.format(c="to_raw")}, {_SPLIT.format(c="cc_raw")}, {_SPLIT.format(c="bcc_raw")}) AS envelope,
       array_to_string({_SPLIT.format(c="to_raw")}, ', ') AS to_header
FROM report_routes
"""

PLAN_EXTRACT_DOWNLOADS = """
WITH d AS (SELECT DISTINCT run_date FROM extract_files),
w AS (
  SELECT run_date, CAST(CASE WHEN day(run_date) = 1 THEN 2 ELSE 1 END AS INTEGER) AS window_no,
         CAST(date_trunc('month', run_date) AS DATE) AS period FROM d
  UNION ALL
  SELECT run_date, 1, CAST(date_trunc('month', run_date) - INTERVAL 1 MONTH AS DATE) FROM d WHERE day(run_date) = 1
)
SELECT run_date, window_no, period, period AS from_date, CAST(last_day(period) AS DATE) AS to_date,
       'Bookings_Data_' || strftime(period, '%B_%Y') || '_(Complete ' || strftime(period, '%B %Y') || ').xlsx' AS file_name,
       CAST(year(period - INTERVAL 3 MONTH) AS VARCHAR) || '-' || CAST(year(period - INTERVAL 3 MONTH) + 1 AS VARCHAR) AS fiscal_year,
       CASE WHEN year(run_date) <> year(period) OR month(run_date) <> month(period) OR day(run_date) = 1
            THEN strftime(period, '%b-%Y') ELSE strftime(run_date, '%d-%b-%Y') END AS label
FROM w
"""

STATUS_SNAPSHOT = f"""
SELECT c.extract_id, c.row_no, "BookingNo", "Corporate", "CabRequiredOn", "Status", "Hub", "Run"
FROM ({CONFORMED}) c
JOIN ({EXTRACT_HEADER_CHECK}) h USING (extract_id)
WHERE h.snapshot_ok
"""

KEY_ACCOUNT_COST_CODE_GAPS = _FLAGS + """
SELECT extract_id, row_no, run_id, period, "BookingNo", "Corporate", "CostCode",
       CASE WHEN "CostCode" = '' THEN 'blank' ELSE 'malformed' END AS problem
FROM route_rows WHERE route = 'key_account' AND NOT regexp_full_match("CostCode", 'CC-[0-9]+')
"""

MONTHLY_ROUTE_VOLUME = _FLAGS + """
SELECT branch_id, period, route, count(*) AS rows,
       count(DISTINCT CASE WHEN "BookingNo" <> '' THEN "BookingNo" END) AS keys, count(DISTINCT run_id) AS runs
FROM route_rows GROUP BY ALL
"""

UNROUTED_BY_AGENT = _FLAGS + """
SELECT period, "BookingBy", count(*) AS rows,
       count(DISTINCT CASE WHEN "BookingNo" <> '' THEN "BookingNo" END) AS keys, count(DISTINCT run_id) AS runs
FROM routed WHERE outcome = 'kept' AND NOT ka AND NOT agent GROUP BY ALL
"""

BLANK_KEY_REPORTS = _FLAGS + """
SELECT branch_id, period, route, count(*) AS rows, count(DISTINCT extract_id) AS extracts, count(DISTINCT run_id) AS runs
FROM route_rows WHERE "BookingNo" = '' GROUP BY ALL
"""

MULTI_REPORT_ROWS = _FLAGS + """
SELECT extract_id, row_no, run_id, period, CASE WHEN btc THEN 'btc' ELSE 'non_btc' END AS other_route,
       "BookingNo", "Corporate", "BookingBy"
FROM routed WHERE outcome = 'kept' AND ka AND agent
"""

DENIED_KEY_ACCOUNTS = f"""
SELECT extract_id, row_no, run_id, period, "BookingNo", "Corporate"
FROM ({CONFORMED}) c
WHERE "Corporate" IN (SELECT value FROM routing_rules WHERE list_name = 'key_account'
                      INTERSECT SELECT value FROM routing_rules WHERE list_name = 'corporate_deny')
  AND upper("Status") NOT IN (SELECT value FROM routing_rules WHERE list_name = 'status_exclude')
"""

NEW_CORPORATE_NAMES = f"""
SELECT "Corporate", min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS rows,
       "Corporate" IN (SELECT value FROM routing_rules WHERE list_name = 'corporate_deny') AS denied,
       "Corporate" IN (SELECT value FROM routing_rules WHERE list_name = 'key_account') AS key_account
FROM ({CONFORMED}) c WHERE "Corporate" <> '' GROUP BY "Corporate"
"""

CROSS_MONTH_KEYS = f"""
WITH l AS ({REBUILD_LEDGER})
SELECT "BookingNo", list(period ORDER BY period, run_id) AS periods, list(run_id ORDER BY period, run_id) AS run_ids
FROM l GROUP BY "BookingNo" HAVING count(*) >= 2
"""

LEDGER_STATS = f"""
WITH l AS ({REBUILD_LEDGER}),
tagged AS (
  SELECT run_id, CAST(date_trunc('month', COALESCE(CAST(file_date AS DATE), run_date)) AS DATE) AS period
  FROM extract_files),
runs AS (
  SELECT DISTINCT period, run_id FROM tagged
  UNION SELECT DISTINCT period, run_id FROM l WHERE run_id = 0),
added AS (SELECT period, run_id, count(*) AS n FROM l GROUP BY ALL)
SELECT r.period, r.run_id,
       CAST((SELECT COALESCE(sum(n), 0) FROM added a WHERE a.period = r.period AND a.run_id < r.run_id) AS BIGINT) AS before,
       CAST(COALESCE((SELECT n FROM added a WHERE a.period = r.period AND a.run_id = r.run_id), 0) AS BIGINT) AS added,
       CAST((SELECT COALESCE(sum(n), 0) FROM added a WHERE a.period = r.period AND a.run_id <= r.run_id) AS BIGINT) AS after
FROM runs r
"""

# Month label and April-to-March fiscal year of each extract month.
MONTH_LABEL = """
SELECT DISTINCT p AS period, strftime(p, '%b-%Y') AS label
FROM (SELECT CAST(date_trunc('month', COALESCE(CAST(file_date AS DATE), run_date)) AS DATE) AS p FROM extract_files)
"""

FISCAL_YEAR = """
SELECT DISTINCT p AS period,
       CAST(year(p - INTERVAL 3 MONTH) AS VARCHAR) || '-' || CAST(year(p - INTERVAL 3 MONTH) + 1 AS VARCHAR) AS fiscal_year
FROM (SELECT CAST(date_trunc('month', COALESCE(CAST(file_date AS DATE), run_date)) AS DATE) AS p FROM extract_files)
"""

# Month windows fetched per run date: the previous month too on a 1st.
EXTRACT_WINDOWS = """
WITH d AS (SELECT DISTINCT run_date FROM extract_files),
w AS (
  SELECT run_date, CAST(date_trunc('month', run_date) AS DATE) AS period FROM d
  UNION ALL
  SELECT run_date, CAST(date_trunc('month', run_date) - INTERVAL 1 MONTH AS DATE) FROM d WHERE day(run_date) = 1
)
SELECT run_date, period, period AS from_date, CAST(last_day(period) AS DATE) AS to_date FROM w
"""

# Report label per (run_date, period).
REPORT_LABEL = """
SELECT DISTINCT run_date, p AS period,
       CASE WHEN year(run_date) <> year(p) OR month(run_date) <> month(p) OR day(run_date) = 1
            THEN strftime(p, '%b-%Y') ELSE strftime(run_date, '%d-%b-%Y') END AS label
FROM (SELECT run_date, CAST(date_trunc('month', COALESCE(CAST(file_date AS DATE), run_date)) AS DATE) AS p
      FROM extract_files)
"""

# Days between a branch's first and last run with no landed file.
MISSED_RUNS = """
WITH span AS (SELECT branch_id, min(run_date) AS lo, max(run_date) AS hi FROM extract_files GROUP BY branch_id),
days AS (SELECT branch_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT branch_id, day, day(day) = 1 AS month_close
FROM days
WHERE NOT EXISTS (SELECT 1 FROM extract_files f WHERE f.branch_id = days.branch_id AND f.run_date = days.day)
"""

# Newest-first rank of each branch's extracts of a month.
LATEST_EXTRACT = """
WITH t AS (
  SELECT extract_id, branch_id, run_id, landed_at,
         CAST(date_trunc('month', COALESCE(CAST(file_date AS DATE), run_date)) AS DATE) AS period
  FROM extract_files
)
SELECT extract_id, branch_id, period,
       CAST(row_number() OVER (PARTITION BY branch_id, period ORDER BY run_id DESC, landed_at DESC, extract_id DESC) AS INTEGER) AS rank,
       CASE WHEN row_number() OVER (PARTITION BY branch_id, period ORDER BY run_id DESC, landed_at DESC, extract_id DESC) = 1
            THEN 'current' ELSE 'archived' END AS state
FROM t
"""

ORACLE_SQL = {
    "conform_extracts": CONFORM_EXTRACTS,
    "route_rows": ROUTE_ROWS,
    "backfill_runs": ROUTE_ROWS,
    "filter_funnel": FILTER_FUNNEL,
    "key_account_report": KEY_ACCOUNT_REPORT,
    "btc_report": BTC_REPORT,
    "non_btc_report": NON_BTC_REPORT,
    "unrouted_rows": UNROUTED_ROWS,
    "month_close_catchup": MONTH_CLOSE_CATCHUP,
    "new_keys": NEW_KEYS,
    "rebuild_ledger": REBUILD_LEDGER,
    "route_counts": ROUTE_COUNTS,
    "drop_reasons": DROP_REASONS,
    "exclude_statuses": EXCLUDE_STATUSES,
    "exclude_corporates": EXCLUDE_CORPORATES,
    "match_keys": MATCH_KEYS,
    "extract_header_check": EXTRACT_HEADER_CHECK,
    "parse_recipients": PARSE_RECIPIENTS,
    "plan_extract_downloads": PLAN_EXTRACT_DOWNLOADS,
    "status_snapshot": STATUS_SNAPSHOT,
    "key_account_cost_code_gaps": KEY_ACCOUNT_COST_CODE_GAPS,
    "monthly_route_volume": MONTHLY_ROUTE_VOLUME,
    "unrouted_by_agent": UNROUTED_BY_AGENT,
    "blank_key_reports": BLANK_KEY_REPORTS,
    "multi_report_rows": MULTI_REPORT_ROWS,
    "denied_key_accounts": DENIED_KEY_ACCOUNTS,
    "new_corporate_names": NEW_CORPORATE_NAMES,
    "cross_month_keys": CROSS_MONTH_KEYS,
    "ledger_stats": LEDGER_STATS,
    "tag_period": TAG_PERIOD,
    "read_ledger": READ_LEDGER,
    "month_label": MONTH_LABEL,
    "fiscal_year": FISCAL_YEAR,
    "extract_windows": EXTRACT_WINDOWS,
    "report_label": REPORT_LABEL,
    "missed_runs": MISSED_RUNS,
    "latest_extract": LATEST_EXTRACT,
}
