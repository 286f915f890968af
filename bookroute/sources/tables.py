"""Access to the input tables of a deployment, stored as Parquet in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("extract_files", "extract_rows", "legacy_ledger", "routing_rules", "report_routes")


@dataclass(frozen=True)
class Tables:
    """The input tables under ``root``: ``<root>/<name>.parquet`` each.

    - extract_files: one row per landed workbook, with its header row.
    - extract_rows: one row per data row of a workbook, cells as text.
    - legacy_ledger: lines of the old per-month stores of reported keys.
    - routing_rules: the status, deny, key-account and agent lists.
    - report_routes: report subscriptions and name templates.
    - extract_workbooks: landed workbook files as bytes, not yet read.
    """

    spark: SparkSession
    root: str
    extracts_root: str | None = None  # folder of extract_files and extract_rows, if another

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def _extracts(self, name: str) -> DataFrame:
        return Tables(self.spark, self.extracts_root or self.root).read(name)

    @property
    def extract_files(self) -> DataFrame:
        return self._extracts("extract_files")

    @property
    def extract_rows(self) -> DataFrame:
        return self._extracts("extract_rows")

    @property
    def legacy_ledger(self) -> DataFrame:
        return self.read("legacy_ledger")

    @property
    def routing_rules(self) -> DataFrame:
        return self.read("routing_rules")

    @property
    def report_routes(self) -> DataFrame:
        return self.read("report_routes")

    @property
    def extract_workbooks(self) -> DataFrame:
        return self.read("extract_workbooks")
