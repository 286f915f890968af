"""Text cleaning expressions: white space stripping, null tokens and folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookroute.schema import NULL_TOKENS, WHITESPACE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (the full Unicode set, not only ASCII)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_null_token(c: Column | str) -> Column:
    """Null when the cell text is exactly a null token; padded tokens stay as text."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def clean(c: Column | str) -> Column:
    """A report value: null becomes '', then outer white space is stripped."""
    return strip_ws(F.coalesce(_col(c).cast("string"), F.lit("")))


def _collapse_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+", " ")


def fold_corporate(c: Column | str) -> Column:
    """Loose form of a corporate name: upper case, en and em dashes read as '-',
    no white space next to '-', white space runs collapsed, outer space stripped."""
    c = _collapse_ws(F.upper(_col(c)))
    c = F.translate(c, "–—", "--")
    c = F.regexp_replace(c, r" ?- ?", "-")
    return strip_ws(c)


def fold_agent(c: Column | str) -> Column:
    """Loose form of an agent name: upper case, white space runs collapsed, stripped."""
    return strip_ws(_collapse_ws(F.upper(_col(c))))
