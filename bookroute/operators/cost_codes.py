"""Suggesting cost codes for report rows that lack a proper one.

Other bookings of the same corporate vote: the row's own booking as it stands now, else
those of the same traveller, else those of the same booker. The votes are counted once
for all bookings, so a row meets one result per group and never the group's bookings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookroute.operators.quality import COST_CODE_PATTERN

# Groups of bookings that may decide, in the order tried, with the field they share.
BASES = (("booking", "BookingNo"), ("traveller", "Email"), ("booker", "BookerName"))
VOTE_FIELDS = ("Corporate", "Email", "BookerName", "CostCode")


def _shared_values() -> Column:
    """The row's (place in ``BASES``, value) pairs, as rows. Blank values match nothing."""
    pairs = F.array(*[F.struct(F.lit(i).alias("place"), F.col(field).alias("value")) for i, (_, field) in enumerate(BASES)])
    return F.inline(F.filter(pairs, lambda p: p["value"] != ""))


def leading_codes(bookings: DataFrame) -> DataFrame:
    """The code most bookings have per (Corporate, place, value), with its ``votes``; of
    equally frequent ones the smallest as text. Improper codes have no vote."""
    proper = bookings.where(F.col("CostCode").rlike(COST_CODE_PATTERN))
    counts = proper.select("Corporate", "CostCode", _shared_values()).groupBy(
        "Corporate", "place", "value", "CostCode").agg(F.count("*").alias("n"))
    return counts.groupBy("Corporate", "place", "value").agg(
        F.min(F.struct((-F.col("n")).alias("rank"), "CostCode")).alias("top")
    ).select("Corporate", "place", "value", F.col("top.CostCode").alias("suggested"), (-F.col("top.rank")).alias("votes"))


def suggest_codes(gaps: DataFrame, bookings: DataFrame) -> DataFrame:
    """A suggestion per (extract_id, row_no) of ``gaps``, report rows without a proper
    code, from the current state of ``bookings``; none where no group has a vote.

    Columns: extract_id, row_no, suggested, basis (the group that decided), votes."""
    asked = gaps.select("extract_id", "row_no", "Corporate", _shared_values())
    found = asked.join(leading_codes(bookings), ["Corporate", "place", "value"])
    first = found.groupBy("extract_id", "row_no").agg(F.min(F.struct("place", "suggested", "votes")).alias("s"))
    names = F.array(*[F.lit(name) for name, _ in BASES])
    return first.select("extract_id", "row_no", "s.suggested", names[F.col("s.place")].alias("basis"), "s.votes")
