"""Conforming extract rows to the 17 standard fields, cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookroute.functions.text import clean
from bookroute.schema import SNAPSHOT_FIELDS, STANDARD_FIELDS
from bookroute.sources.extracts import cell_at

# Above this many files the file-side join is left to Spark's own choice
# (sort-merge, or a runtime broadcast by adaptive execution). A file takes about 0.2 KB
# of the broadcast; sort-merge would shuffle the cells of every row instead.
MAX_BROADCAST_FILES = 500_000


def attach_files(rows: DataFrame, files: DataFrame, broadcast_ok: bool) -> DataFrame:
    """Inner join of row data to per-file columns on ``extract_id``.

    The file side has one row per landed workbook, so it is broadcast when its
    row count has been checked; rows never move for this join then."""
    side = F.broadcast(files) if broadcast_ok else files
    return rows.join(side, "extract_id")


def sent_to_rows(files: DataFrame) -> DataFrame:
    """A list of extracts for a join with rows or keys. It is small beside them and is
    sent to them, so that they need no shuffle for the join."""
    return F.broadcast(files) if files.count() <= MAX_BROADCAST_FILES else files


def conform(joined: DataFrame, fields: tuple[str, ...] = STANDARD_FIELDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned standard fields from rows joined to ``extract_layout``.

    Each field is the cell under the first header cell of that (stripped,
    case-sensitive) name; a missing column, a short row or a null token gives
    ''; outer white space is stripped; case and inner spacing are kept."""
    ids = [c for c in ("extract_id", "row_no", "branch_id", "run_id", "run_date", "landed_at", "period") if c in joined.columns]
    return joined.select(
        *ids,
        *keep,
        *[clean(cell_at(F.col(f"pos_{f}"))).alias(f) for f in fields],
    )


def match_keys(conformed: DataFrame) -> DataFrame:
    """Comparison keys: Status and PaymentMode upper-cased; Corporate,
    BookingBy and BookingNo as cleaned, case kept."""
    return conformed.select(
        "extract_id",
        "row_no",
        F.upper("Status").alias("status_key"),
        F.upper("PaymentMode").alias("payment_key"),
        F.col("Corporate").alias("corporate_key"),
        F.col("BookingBy").alias("agent_key"),
        F.col("BookingNo").alias("booking_key"),
    )


def snapshot_fields(joined: DataFrame) -> DataFrame:
    """The six snapshot fields, cleaned, with the row ids."""
    return conform(joined, SNAPSHOT_FIELDS)
