"""Strict typing of raw feed text.

Every function returns a built-in Column expression, so parsing stays inside
whole-stage code generation and never leaves the JVM. Values that do not have
the exact expected form become NULL instead of raising, whatever the session's
ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A transaction id: 8-4-4-4-12 hexadecimal digits joined by hyphens (36 characters).
TXN_ID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"
# A date written exactly as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# An amount that fits decimal(10,2): optional '-', 1 to 8 digits, optional '.' and 1 or 2 digits.
AMOUNT_PATTERN = r"^-?[0-9]{1,8}(\.[0-9]{1,2})?\z"
# A plain decimal of any size: optional '-', digits, optional '.' and digits.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Longest description the transaction table stores, in characters.
MAX_DESC_CHARS = 100


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_txn_id(c: str | Column) -> Column:
    """True when the text is a well-formed transaction id; false for NULL."""
    return F.coalesce(_col(c).rlike(TXN_ID_PATTERN), F.lit(False))


def short_txn_id(c: str | Column) -> Column:
    """A key for a transaction id: its 16 bytes, or its text where it has small letters; ids differ if and only if their keys do.

    For shuffles that need ids only to tell transactions apart.
    """
    col = _col(c)
    return F.when(is_txn_id(col) & (F.upper(col) == col), F.unhex(F.replace(col, F.lit("-"), F.lit("")))).otherwise(col.cast("binary"))


def is_iso_date(c: str | Column) -> Column:
    """True when the text is exactly yyyy-MM-dd and a real calendar date."""
    return F.coalesce(iso_date_or_null(c).isNotNull(), F.lit(False))


def iso_date_or_null(c: str | Column) -> Column:
    """The date written as exactly yyyy-MM-dd, else NULL (impossible dates included)."""
    col = _col(c)
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def amount_or_null(c: str | Column) -> Column:
    """The amount as decimal(10,2) when the text has the accepted form, else NULL."""
    col = _col(c)
    return F.when(col.rlike(AMOUNT_PATTERN), col.cast("decimal(10,2)"))


def is_plain_decimal(c: str | Column) -> Column:
    """True when the text is an optional '-', digits and an optional fraction."""
    return F.coalesce(_col(c).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def trim_trailing_spaces(c: str | Column) -> Column:
    """Drops trailing U+0020 spaces only; tabs and leading spaces stay."""
    return F.rtrim(_col(c))


def desc_too_long(c: str | Column) -> Column:
    """True when the description, without trailing spaces, exceeds the stored width."""
    return F.coalesce(F.char_length(trim_trailing_spaces(c)) > MAX_DESC_CHARS, F.lit(False))
