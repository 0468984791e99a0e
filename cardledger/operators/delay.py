"""Posting delay in working days, by two methods.

* Sequence method (default): `seq(post_date) - seq(txn_date)`, where `seq` is the
  running count of working days. NULL when a date is NULL or off the calendar.
* Calendar-count method: calendar days less the non-working days in
  [txn_date, post_date], plus one when txn_date is itself non-working; 0 for equal
  dates. Days off the calendar count as working, and on reversed dates it counts
  calendar days.

Both are two broadcast equi-joins of the facts to a day lookup, so the
transactions are never shuffled. The range count of the second method is a
difference of two running counts looked up at dates clamped into the calendar,
which replaces a range join with equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.calendar import CalendarSpan, calendar_index, is_nonworking, validate_calendar


def day_lookup(calendar: DataFrame, span: CalendarSpan) -> DataFrame:
    """Per calendar day: working-day index, running non-working count, and flag."""
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar_index(calendar, span).select(
        "day",
        F.col("seq").cast("int").alias("seq"),
        F.sum(F.when(is_nonworking(), 1).otherwise(0)).over(running).cast("int").alias("nw_cum"),
        is_nonworking().alias("nw"),
    )


def _clamp(c: Column, span: CalendarSpan) -> Column:
    return F.least(F.greatest(c, F.lit(span.first_day)), F.lit(span.last_day))


def with_day_lookups(
    df: DataFrame, calendar: DataFrame, txn: str = "txn_date", post: str = "post_date", span: CalendarSpan | None = None
) -> DataFrame:
    """Adds the calendar facts both delay methods need, via two broadcast joins.

    Added columns: `_t_in`/`_p_in` (date is a calendar day), `_t_seq`/`_p_seq`,
    `_t_nw`/`_p_nw` (non-working calendar day), `_t_before` (non-working days
    before txn_date) and `_p_upto` (non-working days up to post_date).
    """
    span = span or validate_calendar(calendar)
    lk = F.broadcast(day_lookup(calendar, span))
    t = lk.select(*[F.col(c).alias(f"_t_{c}") for c in lk.columns])
    p = lk.select(*[F.col(c).alias(f"_p_{c}") for c in lk.columns])
    first, last = F.lit(span.first_day), F.lit(span.last_day)
    joined = (
        df.join(t, _clamp(F.col(txn), span) == F.col("_t_day"), "left")
        .join(p, _clamp(F.col(post), span) == F.col("_p_day"), "left")
    )
    t_in = F.col(txn).between(first, last)
    p_in = F.col(post).between(first, last)
    return joined.withColumns({
        "_t_in": t_in,
        "_p_in": p_in,
        "_t_seq": F.when(t_in, F.col("_t_seq")),
        "_p_seq": F.when(p_in, F.col("_p_seq")),
        "_t_nw": F.when(F.col(txn).isNotNull(), F.coalesce(t_in & F.col("_t_nw"), F.lit(False))),
        "_p_nw": F.when(F.col(post).isNotNull(), F.coalesce(p_in & F.col("_p_nw"), F.lit(False))),
        "_t_before": F.when(F.col(txn) < first, 0)
        .when(F.col(txn) > last, F.col("_t_nw_cum"))
        .otherwise(F.col("_t_nw_cum") - F.when(F.col("_t_nw"), 1).otherwise(0)),
        "_p_upto": F.when(F.col(post) < first, 0).otherwise(F.col("_p_nw_cum")),
    }).drop("_t_day", "_p_day", "_t_nw_cum", "_p_nw_cum")


def sequence_delay(txn: str = "txn_date", post: str = "post_date") -> Column:
    """Working days in (txn, post], negative when reversed; NULL off the calendar."""
    return (F.col("_p_seq") - F.col("_t_seq")).cast("int")


def nonworking_between(txn: str = "txn_date", post: str = "post_date") -> Column:
    """Non-working calendar days d with txn <= d <= post; 0 when reversed."""
    return F.when(F.col(txn).isNull() | F.col(post).isNull(), None).when(
        F.col(post) < F.col(txn), 0
    ).otherwise(F.col("_p_upto") - F.col("_t_before")).cast("int")


def calendar_count_delay(txn: str = "txn_date", post: str = "post_date") -> Column:
    """Calendar days less non-working days in [txn, post], plus one if txn is non-working."""
    return (
        F.when(F.col(txn).isNull() | F.col(post).isNull(), None)
        .when(F.col(txn) == F.col(post), 0)
        .otherwise(
            F.datediff(F.col(post), F.col(txn))
            - nonworking_between(txn, post)
            + F.when(F.col("_t_nw"), 1).otherwise(0)
        )
        .cast("int")
    )


def delay_by_sequence(df: DataFrame, calendar: DataFrame, span: CalendarSpan | None = None) -> DataFrame:
    """`df` plus `delay` by the working-day sequence method."""
    cols = df.columns
    return with_day_lookups(df, calendar, span=span).select(*cols, sequence_delay().alias("delay"))


def delay_by_calendar(df: DataFrame, calendar: DataFrame, span: CalendarSpan | None = None) -> DataFrame:
    """`df` plus `delay` by the calendar-count method."""
    cols = df.columns
    return with_day_lookups(df, calendar, span=span).select(*cols, calendar_count_delay().alias("delay"))


def add_delay(df: DataFrame, calendar: DataFrame, method: str = "sequence", span: CalendarSpan | None = None) -> DataFrame:
    if method == "sequence":
        return delay_by_sequence(df, calendar, span)
    if method == "calendar":
        return delay_by_calendar(df, calendar, span)
    raise ValueError(f"unknown delay method {method!r}: use 'sequence' or 'calendar'")


def nonworking_days_between(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows with both dates set, with the non-working days between them (ends included)."""
    both = df.where(F.col("txn_date").isNotNull() & F.col("post_date").isNotNull())
    return with_day_lookups(both, calendar).select(
        "txn_id", "txn_date", "post_date", nonworking_between().alias("nonworking")
    )


def flag_nonworking_dates(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Whether each transaction was made and posted on a non-working calendar day."""
    return with_day_lookups(df, calendar).select(
        "txn_id", F.col("_t_nw").alias("txn_nonworking"), F.col("_p_nw").alias("post_nonworking")
    )


def delay_method_disagreements(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows where the two methods differ, with both values and why."""
    looked = with_day_lookups(df, calendar)
    both = looked.select(
        "txn_id",
        "txn_date",
        "post_date",
        calendar_count_delay().alias("by_calendar"),
        sequence_delay().alias("by_sequence"),
        (
            (F.col("txn_date").isNotNull() & ~F.col("_t_in"))
            | (F.col("post_date").isNotNull() & ~F.col("_p_in"))
        ).alias("_outside"),
    )
    return both.where(~F.col("by_calendar").eqNullSafe(F.col("by_sequence"))).select(
        "txn_id",
        "txn_date",
        "post_date",
        "by_calendar",
        "by_sequence",
        F.when(F.col("_outside"), "outside")
        .when(F.col("post_date") < F.col("txn_date"), "reversed")
        .otherwise("other")
        .alias("reason"),
    )


def out_of_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Transactions with a set date that is not a calendar day, and which date."""
    span = validate_calendar(calendar)
    first, last = F.lit(span.first_day), F.lit(span.last_day)
    t_out = F.col("txn_date").isNotNull() & ~F.col("txn_date").between(first, last)
    p_out = F.col("post_date").isNotNull() & ~F.col("post_date").between(first, last)
    return df.where(t_out | p_out).select(
        "txn_id",
        "txn_date",
        "post_date",
        F.when(t_out & p_out, "both").when(t_out, "txn_date").otherwise("post_date").alias("which"),
    )
