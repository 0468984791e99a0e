"""The working-day calendar: validation, indexes and week lookups.

The calendar is a day dimension (one row per day, a few thousand rows for
decades), so after validation it is small enough to broadcast; its row count is
checked against `MAX_CALENDAR_DAYS` before any broadcast.

Indexes:
* `seq`: working days from the first calendar day up to and including the day.
* `wk_seq`: Monday-to-Sunday week number, 1 for the first week, never reset.
* `week_end`: the last day of the day's week.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Longest calendar accepted (about 270 years); keeps every broadcast of it bounded.
MAX_CALENDAR_DAYS = 100_000


class InvalidCalendarError(ValueError):
    """The calendar cannot be used; nothing was written."""


@dataclass(frozen=True)
class CalendarSpan:
    first_day: dt.date
    last_day: dt.date
    days: int


def is_nonworking(flag: str = "is_nonworking"):
    """Only exactly 'Y' marks a non-working day; anything else, NULL included, is working."""
    return F.coalesce(F.col(flag) == F.lit("Y"), F.lit(False))


def validate_calendar(calendar: DataFrame) -> CalendarSpan:
    """Checks the calendar in one aggregate and returns its span.

    Fails when a day is NULL or repeated, the days have a gap, the first day is
    not a Monday, the last day is not a Sunday, or it is too long to broadcast.
    """
    s = calendar.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("day").alias("days"),
        F.count_distinct("day").alias("distinct_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    ).collect()[0]
    problems = []
    if s["rows"] == 0:
        raise InvalidCalendarError("the calendar is empty")
    if s["days"] != s["rows"]:
        problems.append(f"{s['rows'] - s['days']} NULL day(s)")
    if s["distinct_days"] != s["days"]:
        problems.append(f"{s['days'] - s['distinct_days']} repeated day(s)")
    first, last = s["first_day"], s["last_day"]
    if first is not None and (last - first).days + 1 != s["distinct_days"]:
        problems.append("the days do not form one run without gaps")
    if first is not None and first.weekday() != 0:
        problems.append(f"first day {first} is not a Monday")
    if last is not None and last.weekday() != 6:
        problems.append(f"last day {last} is not a Sunday")
    if s["rows"] > MAX_CALENDAR_DAYS:
        problems.append(f"{s['rows']} days exceed the limit of {MAX_CALENDAR_DAYS}")
    if problems:
        raise InvalidCalendarError("; ".join(problems))
    return CalendarSpan(first, last, int(s["rows"]))


def calendar_index(calendar: DataFrame, span: CalendarSpan | None = None) -> DataFrame:
    """Each day with `seq`, `wk_seq` and `week_end` (the calendar must be valid).

    `seq` is a running sum over the whole calendar in day order: one window
    partition, which is fine because the calendar is a bounded dimension. Week
    numbers are plain date arithmetic from the first Monday.
    """
    span = span or validate_calendar(calendar)
    first = F.lit(span.first_day)
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wk = (F.floor(F.datediff(F.col("day"), first) / 7) + 1).cast("int")
    return calendar.select(
        "day",
        "is_nonworking",
        F.sum(F.when(is_nonworking(), 0).otherwise(1)).over(running).cast("smallint").alias("seq"),
        wk.cast("smallint").alias("wk_seq"),
        F.date_add(first, wk * 7 - 1).alias("week_end"),
    )


def week_table(calendar: DataFrame) -> DataFrame:
    """One row per calendar week: first and last day and working days."""
    span = validate_calendar(calendar)
    idx = calendar_index(calendar, span)
    return (
        idx.groupBy("wk_seq")
        .agg(
            F.min("day").alias("week_start"),
            F.max("day").alias("week_end"),
            F.sum(F.when(is_nonworking(), 0).otherwise(1)).cast("int").alias("working_days"),
        )
        .select("wk_seq", "week_start", "week_end", "working_days")
    )


def resolve_week_ends(dates: DataFrame, calendar: DataFrame, col: str = "as_of") -> DataFrame:
    """Distinct dates of `col` with the last day of their calendar week, NULL off the calendar."""
    span = validate_calendar(calendar)
    idx = calendar_index(calendar, span).select(F.col("day").alias(col), "week_end")
    return dates.select(col).distinct().join(F.broadcast(idx), col, "left")


def resolve_week_end(calendar: DataFrame, today: dt.date) -> dt.date:
    """The week end of one date; raises when the date has no calendar week."""
    span = validate_calendar(calendar)
    if not (span.first_day <= today <= span.last_day):
        raise ValueError(
            f"{today} has no week end in the calendar ({span.first_day} to {span.last_day})"
        )
    row = (
        calendar_index(calendar, span)
        .where(F.col("day") == F.lit(today))
        .select("week_end")
        .collect()
    )
    if not row:
        raise ValueError(f"{today} has no week end in the calendar")
    return row[0]["week_end"]


def build_calendar(
    spark: SparkSession, start: dt.date, end: dt.date, holidays: DataFrame | None = None
) -> DataFrame:
    """A calendar of whole weeks covering [start, end]: weekends and `holidays.day` are non-working.

    The range is widened to the Monday on or before `start` and the Sunday on or
    after `end`, so the last day is never a false week end.
    """
    first = start - dt.timedelta(days=start.weekday())
    last = end + dt.timedelta(days=6 - end.weekday())
    if (last - first).days + 1 > MAX_CALENDAR_DAYS:
        raise InvalidCalendarError(f"{first} to {last} exceeds the limit of {MAX_CALENDAR_DAYS} days")
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("day")
    )
    weekend = F.dayofweek("day").isin(1, 7)
    if holidays is not None:
        # Only holidays inside the range are kept, so the broadcast side is
        # bounded by the calendar's length.
        hol = (
            holidays.select(F.col("day").alias("_h"))
            .where(F.col("_h").between(F.lit(first), F.lit(last)))
            .distinct()
        )
        days = days.join(F.broadcast(hol), F.col("day") == F.col("_h"), "left")
        flag = weekend | F.col("_h").isNotNull()
    else:
        flag = weekend
    return days.select("day", F.when(flag, F.lit("Y")).otherwise(F.lit("N")).alias("is_nonworking"))
