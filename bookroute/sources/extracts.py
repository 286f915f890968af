"""Landed extracts: period tagging, header layout and reading rows by header.

An extract is a workbook landed by one branch in one run. Its header row is
kept on the file's row in ``extract_files``; its data rows are arrays of text
cells in ``extract_rows``. Header positions are resolved once per file, on the
small file table, and joined to the rows, so the row side is scanned once and
never passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookroute.functions.text import blank_null_token, strip_ws
from bookroute.schema import SNAPSHOT_FIELDS, STANDARD_FIELDS


def tag_period(files: DataFrame) -> DataFrame:
    """Add ``period``: the month start of ``file_date`` ('yyyy-MM-dd') if given,
    else of the run date. Dates inside the rows play no part."""
    return files.withColumn(
        "period",
        F.trunc(F.coalesce(F.to_date("file_date", "yyyy-MM-dd"), F.col("run_date")), "month"),
    )


def _stripped_header() -> Column:
    return F.transform("header", strip_ws)


def extract_layout(files: DataFrame) -> DataFrame:
    """One row per file with the ids, ``period`` and, for each standard field,
    ``pos_<field>``: the 1-based position of its first header cell after
    stripping (case-sensitive), 0 when absent."""
    tagged = files if "period" in files.columns else tag_period(files)
    tagged = tagged.withColumn("_h", _stripped_header())
    pos = [F.array_position("_h", f).cast("int").alias(f"pos_{f}") for f in STANDARD_FIELDS]
    extra = [c for c in ("counted",) if c in tagged.columns]
    return tagged.select(
        "extract_id", "branch_id", "run_id", "run_date", "landed_at", "period", *extra, *pos
    )


def counted_extracts(files: DataFrame) -> DataFrame:
    """Tag files with ``period`` and ``counted``: of copies sharing
    (branch_id, run_id, period), only the last landed (landed_at, then
    extract_id) counts. ``copy_no`` numbers the copies from the first landed."""
    tagged = tag_period(files)
    group = Window.partitionBy("branch_id", "run_id", "period")
    newest = group.orderBy(F.desc("landed_at"), F.desc("extract_id"))
    oldest = group.orderBy("landed_at", "extract_id")
    return (
        tagged.select("extract_id", "branch_id", "run_id", "run_date", "file_date", "landed_at", "header", "period")
        .withColumn("counted", F.row_number().over(newest) == 1)
        .withColumn("copy_no", F.row_number().over(oldest))
        .withColumn("copies", F.count("*").over(group))
    )


def cell_at(pos: Column) -> Column:
    """The cell under header position ``pos`` (1-based, 0 = absent column), with
    null tokens read as null. Cells beyond the row's end are null."""
    return F.when(pos > 0, blank_null_token(F.get(F.col("cells"), pos - 1)))


def read_extracts(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Each row as ``fields``: a map from stripped header name to the cell at the
    same position. The first of two equal names wins; positions past the end of
    the cells are null; cells past the header are dropped; exact null tokens
    are null. Values are otherwise unchanged."""
    keyed = tag_period(files).withColumn("_h", _stripped_header()).select(
        "extract_id",
        # Positions whose stripped name occurs first there (duplicates dropped).
        F.filter(
            F.sequence(F.lit(1), F.greatest(F.size("_h"), F.lit(1))),
            lambda i: (F.size("_h") >= i)
            & F.element_at("_h", i).isNotNull()
            & (F.array_position("_h", F.element_at("_h", i)) == i),
        ).alias("_idx"),
        "_h",
    )
    joined = rows.join(keyed, "extract_id")
    return joined.select(
        "extract_id",
        "row_no",
        F.map_from_arrays(
            F.transform("_idx", lambda i: F.element_at("_h", i)),
            F.transform("_idx", lambda i: blank_null_token(F.get(F.col("cells"), i - 1))),
        ).alias("fields"),
    )


def header_check(files: DataFrame) -> DataFrame:
    """Validate each file's header after stripping, case-sensitively.

    ``missing`` lists absent standard fields in standard order; ``snapshot_ok``
    is true when no snapshot field is missing; ``extra`` lists the other names
    in header order; ``repeated`` lists names occurring more than once, by first
    occurrence; ``padded`` is true if stripping changed any name."""
    required = F.array(*[F.lit(f) for f in STANDARD_FIELDS])
    snapshot = F.array(*[F.lit(f) for f in SNAPSHOT_FIELDS])
    h = F.col("_h")
    firsts = F.filter(
        F.sequence(F.lit(1), F.greatest(F.size(h), F.lit(1))),
        lambda i: (F.size(h) >= i) & (F.array_position(h, F.element_at(h, i)) == i),
    )
    repeated = F.transform(
        F.filter(
            firsts,
            lambda i: F.size(F.filter(h, lambda x: x == F.element_at(h, i))) > 1,
        ),
        lambda i: F.element_at(h, i),
    )
    return (
        files.withColumn("_h", _stripped_header())
        .select(
            "extract_id",
            F.filter(required, lambda f: ~F.array_contains(h, f)).alias("missing"),
            F.filter(h, lambda x: ~F.array_contains(required, x)).alias("extra"),
            repeated.alias("repeated"),
            (F.size(F.array_except(snapshot, h)) == 0).alias("snapshot_ok"),
            F.exists(
                F.arrays_zip(F.col("header").alias("raw"), h.alias("s")),
                lambda z: z["raw"] != z["s"],
            ).alias("padded"),
        )
    )
