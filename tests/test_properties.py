"""Properties checked on generated rows: method agreement, additivity, idempotence."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardledger.operators import delay
from cardledger.operators.calendar import build_calendar
from cardledger.operators.cleaning import clean_by_passes, clean_by_rules
from cardledger.operators.merge import merge_sync
from cardledger.operators.rules import Rule

# Pattern pool made up for the tests; rule tables are random subsets with random priorities.
PATTERNS = [r"0\d{3} ?\d{3}", r" [A-Z]\d ?\d[A-Z]{2}", r" (GBR|IRL) *$", r" #\d+", r"X+", r"  ", r"\d", r"^ +"]
TOKENS = ["SHOP", "CAFE", "GBR", "IRL", "#12", "0113 496", "A1 2BC", "XX", " ", "  ", "9", "ß", "\t", "x"]

PROPS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@st.composite
def rule_tables(draw):
    chosen = draw(st.lists(st.sampled_from(range(len(PATTERNS))), min_size=1, max_size=len(PATTERNS), unique=True))
    priorities = draw(st.lists(st.integers(1, 1000), min_size=len(chosen), max_size=len(chosen), unique=True))
    return [Rule(f"r{k}", p, PATTERNS[k]) for k, p in zip(chosen, priorities)]


descriptions = st.lists(
    st.one_of(st.none(), st.lists(st.sampled_from(TOKENS), max_size=8).map(" ".join)), min_size=1, max_size=40
)


@PROPS
@given(rules=rule_tables(), texts=descriptions)
def test_cleaning_methods_agree(spark, rules, texts):
    df = spark.createDataFrame([(f"t{i}", t) for i, t in enumerate(texts)], "txn_id string, txn_desc string")
    a = clean_by_rules(df, rules).select("txn_id", "desc_cleaned")
    b = clean_by_passes(df, rules).select("txn_id", "desc_cleaned")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@PROPS
@given(
    # At most 12 steps of 20 days from a start before October stays inside the calendar.
    start=st.dates(dt.date(2023, 1, 2), dt.date(2023, 9, 30)),
    steps=st.lists(st.integers(0, 20), min_size=1, max_size=12),
    holidays=st.lists(st.dates(dt.date(2023, 1, 1), dt.date(2024, 6, 30)), max_size=15),
)
def test_sequence_delay_is_additive(spark, start, steps, holidays):
    hol = spark.createDataFrame([(d,) for d in holidays], "day date")
    calendar = build_calendar(spark, dt.date(2023, 1, 1), dt.date(2024, 6, 30), hol)
    days = [start]
    for s in steps:
        days.append(days[-1] + dt.timedelta(days=s))
    rows = [(f"p{k}", a, b) for k, (a, b) in enumerate(zip(days, days[1:]))] + [("all", days[0], days[-1])]
    df = spark.createDataFrame(rows, "txn_id string, txn_date date, post_date date")
    got = {r["txn_id"]: r["delay"] for r in delay.delay_by_sequence(df, calendar).collect()}
    assert sum(v for k, v in got.items() if k != "all") == got["all"]
    both = delay.delay_method_disagreements(df, calendar)
    assert both.count() == 0


@PROPS
@given(
    target=st.dictionaries(st.sampled_from("abcdefgh"), st.integers(0, 5), max_size=8),
    source=st.dictionaries(st.sampled_from("abcdefgh"), st.integers(0, 5), max_size=8),
)
def test_merge_is_idempotent_and_source_shaped(spark, target, source):
    t = spark.createDataFrame(sorted(target.items()), "k string, v int")
    s = spark.createDataFrame(sorted(source.items()), "k string, v int")
    once = merge_sync(t, s, "k", ["v"], update={"v": lambda sv, tv: sv("v")}, delete_missing=True)
    twice = merge_sync(once, s, "k", ["v"], update={"v": lambda sv, tv: sv("v")}, delete_missing=True)
    assert sorted(map(tuple, once.collect())) == sorted(source.items())
    assert sorted(map(tuple, twice.collect())) == sorted(source.items())
    kept = merge_sync(t, s, "k", ["v"], delete_missing=False).where(F.col("k").isNotNull())
    assert sorted(map(tuple, kept.collect())) == sorted({**target, **source}.items())
