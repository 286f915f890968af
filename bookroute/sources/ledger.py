"""The per-month ledger of reported booking numbers: legacy import and storage.

The ledger holds one row per (period, BookingNo) with the run that added it.
Keys of the old per-month stores are imported as run 0. The stored table is
Parquet partitioned by ``period``; each run appends only its own new keys, so
a daily run reads just the months it touches (partition pruning) and writes
only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookroute.functions.text import strip_ws
from bookroute.schema import LEDGER_SCHEMA


def legacy_keys(legacy: DataFrame) -> DataFrame:
    """Distinct cleaned keys per month of the old stores, as run 0.

    ``store_month`` is 'MMM-yyyy'. Keys are stripped; null and blank keys are
    dropped, while texts such as 'NA' stay keys. Keys filed under the wrong
    month stay there."""
    return (
        legacy.select(
            F.to_date(F.concat(F.lit("01-"), F.col("store_month")), "dd-MMM-yyyy").alias("period"),
            strip_ws("BookingNo").alias("BookingNo"),
        )
        .where(F.col("BookingNo").isNotNull() & (F.col("BookingNo") != ""))
        .distinct()
        .withColumn("run_id", F.lit(0).cast("long"))
    )


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)


def read_ledger_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored ledger with its explicit schema; an absent table is empty."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except Exception as exc:  # an absent path raises at analysis time
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return empty_ledger(spark)
        raise


def import_ledger_csv(spark: SparkSession, root: str) -> DataFrame:
    """Import old per-month CSV stores, ``<root>/<MMM-yyyy>/<file>.csv``, each
    with a header line naming ``BookingNo``, as distinct cleaned keys per
    month (run 0). Headers may be padded; every cell is read as text, so keys
    such as 'NA' stay keys."""
    raw = (
        spark.read.option("header", True).option("inferSchema", False).option("recursiveFileLookup", True)
        .csv(root)
    )
    key = next((c for c in raw.columns if c.strip() == "BookingNo"), None)
    if key is None:
        return spark.createDataFrame([], "period date, BookingNo string, run_id long")
    month = F.regexp_extract(F.input_file_name(), r"/([A-Z][a-z]{2}-[0-9]{4})/[^/]*$", 1)
    return legacy_keys(raw.select(month.alias("store_month"), F.col(f"`{key}`").alias("BookingNo")))
