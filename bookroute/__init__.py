"""Incremental report routing for booking extracts, built on Spark DataFrames.

The package turns recurring full-month booking extracts into incremental
reports: it conforms and cleans raw extract rows, applies status and account
rules, drops bookings already held in a per-month ledger, routes the rest into
overlapping reports, and produces audit counts, a current-month snapshot and a
delivery outbox.

Modules:

- ``functions``: column expressions (white space, null tokens, labels, recipients).
- ``sources``: readers for landed extracts, the ledger and rule tables.
- ``operators``: DataFrame -> DataFrame steps (conform, filter, judge, route, audit).
- ``sinks``: writers for reports, ledger, archive, snapshot, outbox and workbooks.
- ``plans``: composed jobs (daily run, backfill, retry, snapshot publishing).
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``jobs``: one callable per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
