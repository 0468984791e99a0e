"""Text expressions shared by the cleaning and merchant reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_double_spaces(c: str | Column) -> Column:
    """One left-to-right pass turning each pair of spaces into one: k spaces become ceil(k/2)."""
    return F.replace(_col(c), F.lit("  "), F.lit(" "))


def count_matches(c: str | Column, pattern: str) -> Column:
    """Number of leftmost non-overlapping matches of a Java regex; 0 for NULL text."""
    return F.coalesce(F.size(F.regexp_extract_all(_col(c), F.lit(pattern), 0)), F.lit(0)).cast("int")


# Whitespace trimmed from merchant keys: the Unicode White_Space characters and
# the four information separators U+001C to U+001F.
EDGE_WHITESPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def merchant_name(c: str | Column) -> Column:
    """Merchant key of a cleaned description: edge whitespace removed, full Unicode upper case.

    Upper-casing uses the full case mapping ('ß' becomes 'SS'). NULL when the
    description is NULL or nothing is left.
    """
    m = F.upper(F.regexp_replace(_col(c), EDGE_WHITESPACE, ""))
    return F.when(F.char_length(m) > 0, m)
