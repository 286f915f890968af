"""Shared inputs of the jobs: tables, rule lists and the file layout.

A ``Context`` reads the small tables once, checks their sizes before anything
is broadcast, and builds the row-level DataFrames lazily. Nothing here
collects booking rows or ledger keys to the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookroute.operators.conform import MAX_BROADCAST_FILES, attach_files, conform
from bookroute.operators.judge import RUN_ORDER, claims, flag_filters, judge, ledger_keys
from bookroute.operators.routing import flag_routes, route_rows
from bookroute.schema import STANDARD_FIELDS
from bookroute.session import job_dir
from bookroute.sources.extracts import counted_extracts, extract_layout
from bookroute.sources.ledger import legacy_keys
from bookroute.sources.rules import RuleLists
from bookroute.sources.tables import Tables


class Context:
    """Inputs of one deployment, stored as Parquet tables under ``tables_dir``; the
    extracts may lie in a folder of their own, ``extracts_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, extracts_dir: str | None = None):
        self.spark = spark
        self.tables = Tables(spark, tables_dir, extracts_dir)

    @cached_property
    def rules(self) -> RuleLists:
        return RuleLists.from_table(self.tables.routing_rules)

    @cached_property
    def files(self) -> DataFrame:
        """Every landed file with ``period``, ``counted``, ``copy_no`` and ``copies``.

        One row per landed workbook (metadata, not booking rows). Every job joins
        it to the rows, often twice, so it is worked out once and stored. Unlike a
        cached table, a stored one cannot be mistaken for a later listing in which
        more files have landed."""
        files = counted_extracts(self.tables.extract_files)
        path = job_dir(self.spark, "files")
        files.write.parquet(path)
        return self.spark.read.schema(files.schema).parquet(path)

    @cached_property
    def files_broadcast_ok(self) -> bool:
        # One count of the file list (not of rows) bounds the broadcast side.
        return self.tables.extract_files.count() <= MAX_BROADCAST_FILES

    def layout(self, counted_only: bool = True) -> DataFrame:
        files = self.files.where("counted") if counted_only else self.files
        return extract_layout(files)

    def rows_of(self, files: DataFrame | None) -> DataFrame:
        """Extract rows in the id range of ``files``; the join with the files does
        the rest. The range is pushed into the scan, which skips row groups by
        their statistics, however many files are selected."""
        rows = self.tables.extract_rows
        if files is None:
            return rows
        first, last = files.agg(F.min("extract_id"), F.max("extract_id")).first()
        return rows.where(F.lit(False) if first is None else F.col("extract_id").between(first, last))

    def conformed(self, counted_only: bool = True, files: DataFrame | None = None,
                  fields: tuple[str, ...] = STANDARD_FIELDS) -> DataFrame:
        """Cleaned rows of (counted) extracts with their ids and period."""
        layout = extract_layout(files) if files is not None else self.layout(counted_only)
        joined = attach_files(self.rows_of(files), layout, self.files_broadcast_ok)
        return conform(joined, fields)

    def default_run_id(self) -> int:
        """The run a run-scoped job processes when none is named: the latest
        month-close run (on a 1st, fetching two months), else the latest run."""
        runs = self.tables.extract_files.select("run_id", "run_date")
        row = runs.agg(
            F.max(F.when(F.dayofmonth("run_date") == 1, F.col("run_id"))).alias("close"),
            F.max("run_id").alias("last"),
        ).first()
        return int(row["close"] if row["close"] is not None else row["last"])

    def run_date_of(self, run_id: int):
        return self.tables.extract_files.where(F.col("run_id") == run_id).agg(F.max("run_date")).first()[0]

    @cached_property
    def legacy(self) -> DataFrame:
        """The old stores' keys: (period, BookingNo, run_id = 0)."""
        return legacy_keys(self.tables.legacy_ledger)

    def judged(self, order: tuple[str, ...] = RUN_ORDER, conformed: DataFrame | None = None,
               prior: DataFrame | None = None, passing_only: bool = False) -> DataFrame:
        """Every row of the counted extracts with its outcome, judged in ``order``
        against ``prior`` (the legacy keys by default)."""
        rows = conformed if conformed is not None else self.conformed()
        return judge(rows, self.rules, self.legacy if prior is None else prior, order, passing_only)

    def routed(self, order: tuple[str, ...] = RUN_ORDER, conformed: DataFrame | None = None,
               prior: DataFrame | None = None, passing_only: bool = False) -> DataFrame:
        """Judged rows with route flags and the ``routes`` list."""
        return flag_routes(self.judged(order, conformed, prior, passing_only), self.rules)

    def route_rows(self, order: tuple[str, ...] = RUN_ORDER) -> DataFrame:
        """Report rows: only rows passing the status and deny filters are
        shuffled for the ledger lookup."""
        return route_rows(self.routed(order, passing_only=True))

    def ledger_from(self, judged: DataFrame, prior: DataFrame | None = None) -> DataFrame:
        """The final ledger from already judged rows: prior keys plus the keys
        of kept rows, whose extract is by construction the key's first
        surviving one. Saves recomputing the claims when the rows are at hand."""
        held = self.legacy if prior is None else prior
        added = judged.where((F.col("outcome") == "kept") & (F.col("BookingNo") != "")).select(
            "period", "BookingNo", F.col("run_id").cast("long"), F.col("extract_id").cast("long")
        ).distinct()
        base = held.select(
            "period", "BookingNo", F.col("run_id").cast("long"),
            (F.col("extract_id") if "extract_id" in held.columns else F.lit(None)).cast("long").alias("extract_id"),
        )
        return base.unionByName(added)

    def ledger(self, order: tuple[str, ...] = RUN_ORDER, conformed: DataFrame | None = None,
               prior: DataFrame | None = None) -> DataFrame:
        """The final ledger: prior keys (null extract_id) and every key added by
        a judged extract, with the run and extract that added it."""
        rows = conformed if conformed is not None else self.conformed()
        held = self.legacy if prior is None else prior
        flagged = flag_filters(rows, self.rules)
        added = ledger_keys(claims(flagged, held, order))
        base = held.select(
            "period", "BookingNo", F.col("run_id").cast("long"),
            (F.col("extract_id") if "extract_id" in held.columns else F.lit(None)).cast("long").alias("extract_id"),
        )
        return base.unionByName(added)
