"""Calendar validation, indexes and both delay methods on a built calendar."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardledger.operators import calendar as cal
from cardledger.operators import delay

D = dt.date

# Weekday public holidays of the calendar built for these tests (2019 to 2021).
HOLIDAYS = [
    D(2019, 1, 1), D(2019, 4, 19), D(2019, 4, 22), D(2019, 5, 6), D(2019, 5, 27), D(2019, 8, 26),
    D(2019, 12, 25), D(2019, 12, 26), D(2020, 1, 1), D(2020, 4, 10), D(2020, 4, 13), D(2020, 5, 8),
    D(2020, 5, 25), D(2020, 8, 31), D(2020, 12, 25), D(2020, 12, 28), D(2021, 1, 1),
]

# (txn_date, post_date, calendar-count delay, sequence delay)
CASES = [
    (D(2019, 6, 14), D(2019, 6, 14), 0, 0),
    (D(2019, 6, 16), D(2019, 6, 19), 3, 3),
    (D(2019, 6, 14), D(2019, 6, 18), 2, 2),
    (D(2019, 6, 14), D(2019, 6, 15), 0, 0),
    (D(2019, 6, 15), D(2019, 6, 16), 0, 0),
    (D(2019, 5, 26), D(2019, 5, 29), 2, 2),
    (D(2020, 5, 25), D(2020, 5, 27), 2, 2),
    (D(2019, 12, 23), D(2019, 12, 25), 1, 1),
    (D(2019, 1, 7), D(2019, 1, 4), -3, -1),
    (D(2019, 1, 6), D(2019, 1, 4), -1, 0),
    (D(2021, 1, 8), D(2021, 1, 11), 3, None),
    (None, D(2019, 1, 4), None, None),
    (D(2019, 1, 4), None, None, None),
]


@pytest.fixture(scope="module")
def calendar(spark):
    hol = spark.createDataFrame([(d,) for d in HOLIDAYS], "day date")
    return cal.build_calendar(spark, D(2019, 1, 1), D(2021, 1, 3), hol).cache()


@pytest.fixture()
def txns(spark):
    rows = [(f"t{i}", c[0], c[1]) for i, c in enumerate(CASES)]
    return spark.createDataFrame(rows, "txn_id string, txn_date date, post_date date")


def test_built_calendar_is_whole_weeks(calendar):
    span = cal.validate_calendar(calendar)
    assert span.first_day == D(2018, 12, 31) and span.last_day == D(2021, 1, 3)
    idx = {r["day"]: r for r in cal.calendar_index(calendar).collect()}
    assert idx[D(2018, 12, 31)]["wk_seq"] == 1 and idx[D(2019, 1, 6)]["wk_seq"] == 1
    assert idx[D(2019, 1, 7)]["wk_seq"] == 2
    assert idx[D(2019, 1, 6)]["week_end"] == D(2019, 1, 6)
    # 2018-12-31 is a working Monday, 2019-01-01 a holiday.
    assert idx[D(2018, 12, 31)]["seq"] == 1 and idx[D(2019, 1, 1)]["seq"] == 1 and idx[D(2019, 1, 2)]["seq"] == 2


def test_delay_golden(calendar, txns):
    by_cal = {r["txn_id"]: r["delay"] for r in delay.delay_by_calendar(txns, calendar).collect()}
    by_seq = {r["txn_id"]: r["delay"] for r in delay.delay_by_sequence(txns, calendar).collect()}
    assert by_cal == {f"t{i}": c[2] for i, c in enumerate(CASES)}
    assert by_seq == {f"t{i}": c[3] for i, c in enumerate(CASES)}


def test_sequence_delay_is_additive(spark, calendar):
    days = [D(2019, 1, 1) + dt.timedelta(days=k) for k in range(0, 700, 3)]
    rows = [(f"p{k}", a, b) for k, (a, b) in enumerate(zip(days, days[1:]))]
    rows.append(("whole", days[0], days[-1]))
    df = spark.createDataFrame(rows, "txn_id string, txn_date date, post_date date")
    got = {r["txn_id"]: r["delay"] for r in delay.delay_by_sequence(df, calendar).collect()}
    assert sum(v for k, v in got.items() if k != "whole") == got["whole"]


def test_methods_agree_on_forward_dates_inside(spark, calendar):
    days = [D(2019, 1, 1) + dt.timedelta(days=k) for k in range(0, 720, 5)]
    rows = [(f"p{k}", a, a + dt.timedelta(days=k % 11)) for k, a in enumerate(days)]
    df = spark.createDataFrame(rows, "txn_id string, txn_date date, post_date date")
    assert delay.delay_method_disagreements(df, calendar).count() == 0


def test_nonworking_between_and_flags(calendar, txns):
    nw = {r["txn_id"]: r["nonworking"] for r in delay.nonworking_days_between(txns, calendar).collect()}
    assert nw["t1"] == 1  # Sunday 13th to Wednesday 16th: the Sunday only
    assert nw["t8"] == 0  # reversed
    assert "t11" not in nw and "t12" not in nw
    flags = {r["txn_id"]: (r["txn_nonworking"], r["post_nonworking"]) for r in
             delay.flag_nonworking_dates(txns, calendar).collect()}
    assert flags["t1"] == (True, False)
    assert flags["t10"] == (False, False)  # outside the calendar
    assert flags["t11"] == (None, False)


@pytest.mark.parametrize("bad", ["gap", "dup", "start", "end", "null"])
def test_invalid_calendars_are_rejected(spark, calendar, bad):
    df = calendar
    if bad == "gap":
        df = df.where(F.col("day") != F.lit(D(2019, 6, 5)))
    elif bad == "dup":
        df = df.unionByName(df.where(F.col("day") == F.lit(D(2019, 6, 5))))
    elif bad == "start":
        df = df.where(F.col("day") > F.lit(D(2018, 12, 31)))
    elif bad == "end":
        df = df.where(F.col("day") < F.lit(D(2021, 1, 3)))
    else:
        df = df.unionByName(spark.createDataFrame([(None, "N")], "day date, is_nonworking string"))
    with pytest.raises(cal.InvalidCalendarError):
        cal.validate_calendar(df)


def test_week_end_resolution(calendar):
    assert cal.resolve_week_end(calendar, D(2020, 8, 27)) == D(2020, 8, 30)
    assert cal.resolve_week_end(calendar, D(2020, 8, 30)) == D(2020, 8, 30)
    with pytest.raises(ValueError):
        cal.resolve_week_end(calendar, D(2021, 1, 4))


def test_only_exact_y_is_nonworking(spark):
    cal_df = spark.createDataFrame(
        [(D(2024, 1, 1) + dt.timedelta(days=k), f) for k, f in enumerate(["Y", "y", None, "N", " Y", "Y", "Y"])],
        "day date, is_nonworking string",
    )
    idx = [r["seq"] for r in cal.calendar_index(cal_df).orderBy("day").collect()]
    assert idx == [0, 1, 2, 3, 4, 4, 4]
