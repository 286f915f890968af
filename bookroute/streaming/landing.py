"""The landing area of the report stream, and the stream jobs over stored tables.

Extracts land in two steps. Their rows are written first, all extracts of one landing
to a folder of their own. Then one log file with an entry per extract makes them visible
at once, numbered in arrival order. Readers follow the log, so they see an extract with
all its rows or not at all, and never a later one before an earlier one. Rows of a
landing that stopped in between are in no entry, and the next landing replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookroute.operators.conform import sent_to_rows
from bookroute.plans.context import Context
from bookroute.session import job_dir
from bookroute.sinks.store import Store
from bookroute.streaming.reports import FILE_COLUMNS, LANDING_SCHEMA, ReportStream

LOG_SCHEMA = T.StructType([
    *[LANDING_SCHEMA[c] for c in FILE_COLUMNS],
    T.StructField("arrival_no", T.LongType()),
    T.StructField("landing", T.LongType()),
])
ROW_SCHEMA = T.StructType([LANDING_SCHEMA[c] for c in ("extract_id", "row_no", "cells")] + [T.StructField("landing", T.LongType())])


class LandingArea:
    """Landed extracts under ``root``: ``log/`` and ``rows/landing=<n>/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = Store(spark, root)

    @property
    def log_dir(self) -> str:
        return self.store.path("log")

    def log(self) -> DataFrame:
        """One entry per landed extract, with its number in arrival order."""
        if not self.store.exists("log"):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.store.read("log", LOG_SCHEMA)

    def entries_of(self, files: DataFrame) -> DataFrame:
        """The log entries of the extracts in ``files``."""
        return self.log().join(self._ids(files, "extract_id"), "extract_id", "left_semi")

    def rows_of(self, entries: DataFrame) -> DataFrame:
        """The data rows of the extracts in ``entries``, from their landings' folders."""
        landings = [r.landing for r in entries.select("landing").distinct().collect()]
        if not landings or not self.store.exists("rows"):
            return self.spark.createDataFrame([], ROW_SCHEMA).drop("landing")
        rows = self.store.read("rows", ROW_SCHEMA).where(F.col("landing").isin(landings))
        return rows.join(self._ids(entries, "extract_id", "landing"), ["extract_id", "landing"], "left_semi").drop("landing")

    @staticmethod
    def _ids(entries: DataFrame, *columns: str) -> DataFrame:
        """The ids of ``entries``, sent to the rows joined with them, which then need no shuffle."""
        return sent_to_rows(entries.select(*columns))

    def land(self, files: DataFrame, rows: DataFrame) -> None:
        """Add the extracts of ``files`` that are not landed yet, with their ``rows``.

        Header and cells stay as they are; an extract without rows lands too."""
        landed = self.log()
        last = landed.agg(F.max("arrival_no"), F.max("landing")).first()
        number, landing = last[0] or 0, (last[1] or 0) + 1
        # One row per workbook: the list of files is small, whatever its rows are.
        order = Window.orderBy("landed_at", "extract_id")
        new = files.select(*FILE_COLUMNS).join(landed.select("extract_id"), "extract_id", "left_anti").select(
            *FILE_COLUMNS, (F.row_number().over(order) + number).cast("long").alias("arrival_no"), F.lit(landing).alias("landing"))
        new = self.store.stage(new, f"entries-{landing}")
        if new.isEmpty():
            return
        body = rows.select("extract_id", "row_no", "cells").join(self._ids(new, "extract_id"), "extract_id", "left_semi")
        # Each extract repeats most of its month's earlier ones; zstd reaches back far enough to use that.
        body.write.mode("overwrite").option("compression", "zstd").parquet(self.store.path("rows", f"landing={landing}"))
        new.coalesce(1).write.mode("append").parquet(self.log_dir)


def land_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every extract for the streams and list them with their number and rows as
    read back from the landing area."""
    tables = Context(spark, tables_dir).tables
    area = LandingArea(spark, job_dir(spark, "land_extracts"))
    area.land(tables.extract_files, tables.extract_rows)
    log = area.log()
    counts = area.rows_of(log).groupBy("extract_id").agg(F.count("*").alias("n_rows"))
    return log.join(counts, "extract_id", "left").select("extract_id", "arrival_no", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def run_stream(spark: SparkSession, tables_dir: str) -> ReportStream:
    """Stream the stored extracts in two landings, the earlier half of arrivals
    first. The stream stops in between and resumes from its checkpoint."""
    ctx = Context(spark, tables_dir)
    store = Store(spark, job_dir(spark, "stream"))
    area = LandingArea(spark, store.path("_landing"))
    stream = ReportStream(spark, store, ctx.rules, ctx.legacy)
    files = ctx.tables.extract_files
    arrival = F.unix_micros(F.col("landed_at").cast("timestamp"))
    half = files.agg(F.percentile_approx(arrival, 0.5)).first()[0]
    for part in (files.where(F.coalesce(arrival <= F.lit(half), F.lit(True))), files):
        area.land(part, ctx.tables.extract_rows)
        stream.start(area, store.path("_checkpoint")).awaitTermination()
    return stream


def stream_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows of all extracts, judged in arrival order."""
    return run_stream(spark, tables_dir).report_rows()


def stream_ledger_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after all extracts, judged in arrival order."""
    return run_stream(spark, tables_dir).ledger()


def stream_status_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's status snapshot after all extracts arrived."""
    return run_stream(spark, tables_dir).snapshot()


def stream_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running filter totals per branch and month after all extracts arrived."""
    return run_stream(spark, tables_dir).funnel_totals()


def stream_retraction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows and keys that newer copies of processed extracts withdrew or moved."""
    return run_stream(spark, tables_dir).withdrawals()
