"""Ranking a branch's extracts of a month from newest to oldest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_extracts(files: DataFrame) -> DataFrame:
    """Add ``rank`` (1 = newest by run_id, landed_at, extract_id) within each
    (branch_id, period), and ``state``: 'current' for rank 1, else 'archived'.

    The window runs over the file list, one row per landed workbook."""
    w = Window.partitionBy("branch_id", "period").orderBy(
        F.desc("run_id"), F.desc("landed_at"), F.desc("extract_id")
    )
    ranked = files.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("state", F.when(F.col("rank") == 1, "current").otherwise("archived"))
