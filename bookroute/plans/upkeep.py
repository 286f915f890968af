"""Upkeep of a lasting store: merging the ledger pieces of months that are over.

Each run adds a piece to one or two months of the ledger. A month that is over gets few
new pieces, so it is merged once and then left alone: the work follows the months that
closed since the last upkeep, not the size of the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookroute.plans.context import Context
from bookroute.plans.runs import import_legacy_keys
from bookroute.session import job_dir
from bookroute.sinks.store import Store


def month_pieces(store: Store) -> DataFrame:
    """Pieces and keys of each month of the stored ledger."""
    sizes = store.ledger_pieces().groupBy("period", "piece").agg(F.count("*").alias("keys"))
    return sizes.groupBy("period").agg(F.count("*").alias("pieces"), F.sum("keys").alias("keys"))


def compact_closed(store: Store, today: dt.date) -> DataFrame:
    """Merge the pieces of every month before that of ``today`` that has several, and
    return each month's pieces before and after, its keys, and whether it was rewritten.

    A reader that began before may still need the replaced pieces: they stay until
    ``Store.remove_replaced`` is called."""
    before = store.stage(month_pieces(store), "month-pieces")
    several = before.where((F.col("period") < F.lit(today.replace(day=1))) & (F.col("pieces") > 1))
    # Months are calendar entries, not data: their list stays short.
    months = [r.period for r in several.select("period").collect()]
    store.compact_months(months)
    after = month_pieces(store).select("period", F.col("pieces").alias("pieces_after"), "keys")
    return before.withColumnRenamed("pieces", "pieces_before").drop("keys").join(after, "period").select(
        "period", "pieces_before", "pieces_after", "keys", F.col("period").isin(months).alias("compacted"))


def compact_closed_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ledger as its runs leave it, merge the months that are over by the
    latest run date, and remove the pieces this replaced."""
    ctx, store = Context(spark, tables_dir), Store(spark, job_dir(spark, "compact_closed_months"))
    import_legacy_keys(ctx, store)
    store.commit_runs(ctx.ledger().where("run_id > 0"))
    today = ctx.tables.extract_files.agg(F.max("run_date")).first()[0]
    done = store.stage(compact_closed(store, today), "compacted-months")
    store.remove_replaced()
    return done
