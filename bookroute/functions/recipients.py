"""Recipient list parsing as array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookroute.functions.text import strip_ws


def parse_recipients(raw: Column | str) -> Column:
    """Split on commas only, strip each item, and keep non-empty items holding
    '@' and no '***'. Order and repeats are kept; null or blank gives []."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    items = F.transform(F.split(F.coalesce(raw, F.lit("")), ","), strip_ws)
    return F.filter(
        items,
        lambda x: (x != "") & (F.instr(x, "@") > 0) & (F.instr(x, "***") == 0),
    )
