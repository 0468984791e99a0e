"""Column-level building blocks: built-in Spark expressions only."""

from cardledger.functions.parsing import (
    amount_or_null,
    desc_too_long,
    iso_date_or_null,
    is_iso_date,
    is_plain_decimal,
    is_txn_id,
    short_txn_id,
    trim_trailing_spaces,
)
from cardledger.functions.text import collapse_double_spaces, count_matches, merchant_name

__all__ = [
    "amount_or_null",
    "collapse_double_spaces",
    "count_matches",
    "desc_too_long",
    "iso_date_or_null",
    "is_iso_date",
    "is_plain_decimal",
    "is_txn_id",
    "merchant_name",
    "short_txn_id",
    "trim_trailing_spaces",
]
