"""Helpers that let operators carry any input columns beside their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """The column with exactly this name, dots and back-ticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(df: DataFrame) -> Column:
    """All columns of `df` as one struct, so that helper columns cannot clash with them."""
    return F.struct(*[quoted(c) for c in df.columns])


def unpacked(df: DataFrame, row: str, columns: list[str], **changed: Column) -> DataFrame:
    """The columns packed in `row`; `changed` replaces those of the same name or adds new ones at the end."""
    new = {k.lower(): v for k, v in changed.items()}
    old = {c.lower() for c in columns}
    kept = [(new[c.lower()] if c.lower() in new else F.col(row).getField(c)).alias(c) for c in columns]
    return df.select(*kept, *[v.alias(k) for k, v in changed.items() if k.lower() not in old])


def body(text: str = "text") -> Column:
    """The text column, with NULL read as the empty text."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))
