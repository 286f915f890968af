"""The output tables of the jobs, kept as Parquet under one root folder.

Layout, one folder per table:

- ``reports/<route>/run_id=<r>/``: a run's report rows of one route, with
  branch_id and period columns. Each report (branch, period) begins with a
  header record, whose ``row_no`` is null, so an empty report is stored too.
- ``funnel/``, ``route_counts/``, ``outbox/``, ``run_audit/``,
  ``header_problems/``, ``booking_state/``: per-run folders ``run_id=<r>/``.
- ``archive/run_id=<r>/period=<p>/``: raw rows of every landed extract.
- ``journal/run_id=<r>/``: an entry per run whose outputs are complete.
- ``snapshot/run_date=<d>/``, ``snapshot_index/run_date=<d>/``: the status
  snapshots published for a date and the branches they were published for.
- ``ledger/base-<v>/period=<p>/``, ``ledger/months-<v>/period=<p>/`` and
  ``ledger/runs-<v>/run_id=<r>/period=<p>/``: reported keys with the run and extract
  that added them. Version ``v`` holds the whole ledger (base) or some of its months as
  written then, the run folders what each run committed since. A month's keys come from
  the newest version that holds it.

Every write for a run goes to that run's own folders and replaces only
them, so retrying a run reproduces its outputs; the ledger is written last.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookroute.schema import LEDGER_SCHEMA


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def _folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries in a folder; none if it is absent."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


class Store:
    """Output tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def exists(self, *parts: str) -> bool:
        return _path_exists(self.spark, self.path(*parts))

    # --- per-run tables -------------------------------------------------------

    def write_run(self, table: str, df: DataFrame, run_id: int) -> None:
        """Replace run ``run_id``'s folder of ``table`` with ``df`` (which holds
        no run_id column). An empty ``df`` still leaves its schema on storage."""
        df.drop("run_id").write.mode("overwrite").parquet(self.path(table, f"run_id={run_id}"))

    def write_runs(self, table: str, df: DataFrame, fresh: bool = False, by: tuple[str, ...] = ("run_id",),
                   placed: bool = False) -> None:
        """Write many runs at once, replacing the folders (of columns ``by``) present
        in ``df`` (or, with ``fresh``, the whole table, as a backfill of every run does).
        The rows of a run lie together already if ``placed``."""
        # Rebalancing by run gives few files per run folder; adaptive
        # execution splits a large run over several tasks.
        writer = (df if placed else df.hint("rebalance", *by)).write.mode("overwrite").partitionBy(*by)
        if not fresh:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(table))

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table))

    # --- journal --------------------------------------------------------------

    def finished_runs(self) -> set[int]:
        """The runs whose outputs are complete."""
        names = _folder_names(self.spark, self.path("journal"))
        return {int(n.removeprefix("run_id=")) for n in names if n.startswith("run_id=")}

    def finish_runs(self, run_ids: list[int]) -> None:
        """Record runs as complete, the last write of each."""
        entries = self.spark.createDataFrame([(r,) for r in run_ids], "run_id long")
        self.write_runs("journal", entries.withColumn("finished_at", F.current_timestamp()))

    # --- ledger ---------------------------------------------------------------

    def has_ledger(self) -> bool:
        """Whether a ledger was ever written to the end; a stopped import is none."""
        return self._ledger_version() > 0

    def _ledger_versions(self) -> dict[int, str]:
        """Folders of the complete versions, from the newest whole ledger on. The success
        marker, which a write leaves last, is what makes a version count."""
        found = {}
        for name in _folder_names(self.spark, self.path("ledger")):
            kind, _, version = name.partition("-")
            if kind in ("base", "months") and self.exists("ledger", name, "_SUCCESS"):
                found[int(version)] = name
        whole = max((v for v, name in found.items() if name.startswith("base")), default=0)
        return {v: found[v] for v in sorted(found) if v >= whole}

    def _ledger_version(self) -> int:
        """The newest complete version (0 if none)."""
        return max(self._ledger_versions(), default=0)

    def _values(self, folder: str, column: str) -> list[str]:
        """The partition values of ``column`` in a folder of the ledger."""
        names = _folder_names(self.spark, self.path("ledger", folder))
        return [n.removeprefix(f"{column}=") for n in names if n.startswith(f"{column}=")]

    def ledger(self) -> DataFrame:
        """The stored ledger (BookingNo, run_id, extract_id, period); empty if absent.

        A run's keys are those of its latest commit, or of the months as last written
        if it committed nothing since."""
        return self.ledger_pieces().drop("piece")

    def ledger_pieces(self) -> DataFrame:
        """The stored ledger with ``piece``, the part of its month that holds the key: a
        version of the month, or what one run committed since.

        Which parts count is read from folder names, one per month or run."""
        versions = self._ledger_versions()
        holder = {month: v for v, name in versions.items() for month in self._values(name, "period")}
        first = min(versions, default=0)
        commits = {v: self._values(f"runs-{v}", "run_id") for v in range(first, self._ledger_version() + 1)}
        latest = {run: v for v, runs in commits.items() for run in runs}

        def part(folder: str, replaced_runs: list[str], version: int) -> DataFrame:
            later = [dt.date.fromisoformat(month) for month, v in holder.items() if v > version]
            rows = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path("ledger", folder)).select(*LEDGER_SCHEMA.names)
            if later:
                rows = rows.where(~F.col("period").isin(later))
            return rows.where(~F.col("run_id").isin([int(r) for r in replaced_runs])) if replaced_runs else rows

        parts = [part(name, [r for r, last in latest.items() if last >= v], v).withColumn("piece", F.lit(name))
                 for v, name in versions.items()]
        for v, runs in commits.items():
            if runs:
                piece = F.concat(F.lit(f"runs-{v}/"), F.col("run_id"))
                parts.append(part(f"runs-{v}", [r for r in runs if latest[r] > v], v).withColumn("piece", piece))
        empty = self.spark.createDataFrame([], LEDGER_SCHEMA).withColumn("piece", F.lit(""))
        return reduce(DataFrame.unionByName, parts) if parts else empty

    def _ledger_path(self, *parts: str) -> str:
        """A folder of the ledger about to be written, noted as made here if it is new."""
        path = self.path("ledger", *parts)
        if not _path_exists(self.spark, path):
            self._made.add(path)
        return path

    def _write_version(self, rows: DataFrame, kind: str) -> None:
        (
            rows.select(*LEDGER_SCHEMA.names)
            .hint("rebalance", "period")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy("period")
            .parquet(self._ledger_path(f"{kind}-{self._ledger_version() + 1}"))
        )

    def write_ledger(self, rows: DataFrame) -> None:
        """Store ``rows`` as the whole ledger in a new version. Readers see the
        old version until the new one is complete; a stopped write changes nothing."""
        self._write_version(rows, "base")

    def write_months(self, rows: DataFrame) -> None:
        """Store ``rows`` as all keys of the months they cover. Other months are not
        touched, and readers see either all of these months as before or all as new."""
        self._write_version(rows, "months")

    def compact_months(self, months: list[dt.date]) -> None:
        """Merge the pieces of the given months into one each, keys unchanged."""
        if months:
            self.write_months(self.ledger().where(F.col("period").isin(months)))

    def remove_replaced(self) -> list[str]:
        """Delete the parts of months that newer versions replaced, once no reader uses
        them. Only folders that this object wrote are deleted; the paths of the others
        are returned, for whoever looks after the store."""
        versions = self._ledger_versions()
        holder = {month: v for v, name in versions.items() for month in self._values(name, "period")}
        replaced = [f"{name}/period={m}" for v, name in versions.items() for m in self._values(name, "period") if holder[m] > v]
        for v in range(min(versions, default=0), self._ledger_version()):
            for run in self._values(f"runs-{v}", "run_id"):
                months = self._values(f"runs-{v}/run_id={run}", "period")
                replaced += [f"runs-{v}/run_id={run}/period={m}" for m in months if holder.get(m, v) > v]
        left = []
        for path in (self.path("ledger", r) for r in replaced):
            if any(path.startswith(f"{made}/") for made in self._made):
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            else:
                left.append(path)
        return left

    def commit_ledger(self, keys: DataFrame, run_id: int) -> None:
        """Make ``keys`` (period, BookingNo, extract_id) the keys that run ``run_id``
        added. Only the run's own folder is replaced, also when ``keys`` is empty."""
        (
            keys.select("BookingNo", "extract_id", "period")
            .hint("rebalance", "period")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("period")
            .parquet(self._ledger_path(f"runs-{self._ledger_version()}", f"run_id={run_id}"))
        )

    def commit_runs(self, keys: DataFrame) -> None:
        """Commit the keys of many new runs at once, each to its own folder."""
        (
            keys.select(*LEDGER_SCHEMA.names)
            .hint("rebalance", "run_id", "period")
            .write.mode("append")
            .partitionBy("run_id", "period")
            .parquet(self._ledger_path(f"runs-{self._ledger_version()}"))
        )

    def replace_runs(self, keys: DataFrame, run_ids: list[int]) -> None:
        """Make ``keys`` the keys that the runs ``run_ids`` added. Runs that a stopped
        attempt committed before are replaced one by one, the others written together."""
        names = _folder_names(self.spark, self.path("ledger", f"runs-{self._ledger_version()}"))
        again = [r for r in run_ids if f"run_id={r}" in names]
        for run_id in again:
            self.commit_ledger(keys.where(F.col("run_id") == run_id), run_id)
        self.commit_runs(keys.where(~F.col("run_id").isin(again)))

    def compact_ledger(self) -> DataFrame:
        """Merge the runs' pieces into one set of files per month, rows unchanged."""
        self.write_ledger(self.ledger())
        return self.ledger()

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a staging table and read it back: cuts lineage, so
        later writes to the tables it was read from cannot change it."""
        path = self.path("_staging", name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
