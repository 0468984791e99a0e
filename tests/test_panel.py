"""The periodic panel: bounds, golden rows built in the test, and laws on the real tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cardledger.operators import calendar as cal
from cardledger.operators import ingest, panel
from cardledger.plans import catalog
from cardledger.plans.inputs import REPORT_DATE, Inputs
from tests.conftest import data_dir

D = dt.date


def test_year_earlier_moves_leap_day():
    assert panel.year_earlier(D(2024, 2, 29)) == D(2023, 2, 28)
    assert panel.year_earlier(D(2024, 8, 25)) == D(2023, 8, 25)


def test_single_date_bounds(spark):
    b = {r["N"]: r for r in panel.single_date_bounds(spark, D(2020, 8, 30)).collect()}
    assert b[4]["curr_start"] == D(2020, 8, 3) and b[4]["prev_start"] == D(2019, 8, 3)
    assert b[52]["curr_start"] == D(2019, 9, 2) and b[52]["prev_start"] == D(2018, 9, 2)
    assert b[13]["prev_end"] == D(2019, 8, 30)


def test_panel_golden(spark):
    # Transactions made up for the test; the week ends on Sunday 2024-08-25.
    rows = [
        ("t1", "C1", D(2024, 8, 20), Decimal("10.00")),
        ("t2", "C1", D(2024, 8, 20), None),
        ("t3", "C1", D(2024, 8, 25), Decimal("5.50")),   # after today, same week: counts
        ("t4", "C1", D(2023, 8, 1), Decimal("1.00")),    # prior period of N=4
        ("t5", "C2", D(2024, 8, 21), Decimal("7.00")),   # no prior-year row
        ("t6", None, D(2024, 8, 21), Decimal("7.00")),   # NULL customer
        ("t7", None, D(2023, 8, 21), Decimal("7.00")),
        ("t8", "C3", D(2024, 7, 29), Decimal("2.00")),   # first day of the 4-week period
        ("t9", "C3", D(2023, 7, 29), Decimal("2.00")),   # first day of its prior period
        ("t10", "C3", D(2024, 8, 26), Decimal("99.00")), # after the week end
        ("t11", "C4", D(2024, 7, 28), Decimal("3.00")),  # one day before the 4-week period
        ("t12", "C4", D(2023, 8, 25), Decimal("3.00")),
        ("t13", "C1", None, Decimal("50.00")),           # NULL date counts nowhere
    ]
    df = spark.createDataFrame(rows, "txn_id string, cust_key string, txn_date date, txn_amt decimal(10,2)")
    out = {(r["cust_key"], r["N"]): r for r in panel.periodic_panel(df, D(2024, 8, 25), horizons=(4, 9)).collect()}
    assert set(out) == {("C1", 4), ("C1", 9), ("C3", 4), ("C3", 9), ("C4", 9)}
    c1 = out[("C1", 4)]
    assert (c1["total_spent_amt"], c1["total_active_days"], c1["total_txn_cnt"]) == (Decimal("15.50"), 2, 3)
    assert c1["last_day_of_curr_wk"] == D(2024, 8, 25)
    assert out[("C3", 4)]["total_spent_amt"] == Decimal("2.00")


def test_all_null_amounts_give_null_spend(spark):
    rows = [("a", "C", D(2024, 8, 20), None), ("b", "C", D(2023, 8, 20), Decimal("1.00"))]
    df = spark.createDataFrame(rows, "txn_id string, cust_key string, txn_date date, txn_amt decimal(10,2)")
    r = panel.periodic_panel(df, D(2024, 8, 25), horizons=(4,)).collect()[0]
    assert r["total_spent_amt"] is None and r["total_txn_cnt"] == 1


@pytest.fixture(scope="module")
def real(spark):
    i = Inputs(spark, data_dir("sf0.01"))
    week_end = cal.resolve_week_end(i.calendar, REPORT_DATE)
    return i, week_end, panel.periodic_panel(i.current(), week_end).cache()


def test_panel_laws(real):
    _, _, p = real
    assert p.where(F.col("total_active_days") > F.least(F.col("total_txn_cnt"), F.col("N") * 7)).count() == 0
    sets = {n: {r["cust_key"] for r in p.where(F.col("N") == n).collect()} for n in (4, 9, 13, 26, 52)}
    assert sets[4] <= sets[9] <= sets[13] <= sets[26] <= sets[52]


def test_panel_equals_union_of_single_horizons(spark, real):
    i, week_end, p = real
    parts = None
    for n in (4, 9, 13, 26, 52):
        one = panel.periodic_panel(i.current(), week_end, horizons=(n,))
        parts = one if parts is None else parts.unionByName(one)
    assert p.exceptAll(parts).count() == 0 and parts.exceptAll(p).count() == 0


def test_today_without_week_end_fails(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    with pytest.raises(ValueError, match="week end"):
        cal.resolve_week_end(i.calendar, D(2025, 6, 1))


def test_backfill_skips_unresolvable_dates(spark):
    out = catalog.panel_backfill(spark, data_dir("sf0.001"))
    dates = {r["as_of"] for r in out.select("as_of").distinct().collect()}
    assert all(d <= D(2025, 1, 5) for d in dates)
    assert out.columns[0] == "as_of"


def test_backfill_replaces_only_the_requested_dates(spark, scratch):
    from cardledger.plans import job

    i = Inputs(spark, data_dir("sf0.001"))
    cur = i.current("cust_key", "txn_date", "txn_amt")
    job.backfill_panels(cur, i.calendar, i.report_dates, scratch)
    before = job.read_panel_history(spark, scratch)
    target = before.groupBy("as_of").count().orderBy(F.col("count").desc()).first()["as_of"]
    # Rerun one date with no transactions at all: its panel becomes empty.
    empty = cur.where(F.lit(False))
    job.backfill_panels(empty, i.calendar, i.report_dates.where(F.col("as_of") == F.lit(target)), scratch)
    after = job.read_panel_history(spark, scratch)
    assert after.where(F.col("as_of") == F.lit(target)).count() == 0
    others = before.where(F.col("as_of") != F.lit(target))
    assert others.exceptAll(after).count() == 0 and after.exceptAll(others).count() == 0


def test_backfill_history_compacts(spark, scratch):
    from cardledger.plans import job
    from cardledger.sources.snapshots import segment_count

    i = Inputs(spark, data_dir("sf0.001"))
    cur = i.current("cust_key", "txn_date", "txn_amt")
    dates = [r["as_of"] for r in i.report_dates.select("as_of").distinct().orderBy("as_of").limit(3).collect()]
    for d in dates:
        job.backfill_panels(cur, i.calendar, i.report_dates.where(F.col("as_of") == F.lit(d)), scratch,
                            compact_after=2)
    path = job.table_path(scratch, "panel_history")
    assert segment_count(spark, path) == 1
    full = job.backfill_panels(cur, i.calendar, i.report_dates.where(F.col("as_of").isin(dates)),
                               f"{scratch}/fresh")
    got = job.read_panel_history(spark, scratch)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_customers_stay_whole_across_batches(spark):
    """Tiny batches and few totals at once give the same rows; the customers and amounts are made up for the test."""
    start = D(2023, 8, 1)
    rows = [(f"C{k % 7}", start + dt.timedelta(k * 3 % 390), Decimal(k) if k % 5 else None) for k in range(400)]
    df = spark.createDataFrame(rows, "cust_key string, txn_date date, txn_amt decimal(10,2)")

    def panels():
        return sorted(map(str, panel.periodic_panel(df, D(2024, 8, 25)).collect()))

    expected, size = panels(), panel.CELLS_AT_ONCE
    rows_per_batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        panel.CELLS_AT_ONCE = 1
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
        assert panels() == expected and len(expected) > 7
    finally:
        panel.CELLS_AT_ONCE = size
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)


def test_many_dates_do_not_multiply_what_a_task_holds(spark):
    """Each as-of date adds panel rows, which may not pass through a join, a sort or an aggregate on their way out."""
    i = Inputs(spark, data_dir("sf0.001"))
    week_ends = cal.resolve_week_ends(i.report_dates, i.calendar, "as_of")
    rows = panel.panel_for_bounds(i.current("cust_key", "txn_date", "txn_amt"), panel.period_bounds(week_ends))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    above = plan[: plan.index("MapInArrow")]
    assert not any(step in above for step in ("Join", "Aggregate", "Sort", "Repartition"))


def test_backfill_is_stored_without_a_sort_by_date(spark, scratch):
    from cardledger.plans import job

    i = Inputs(spark, data_dir("sf0.001"))
    job.backfill_panels(i.current("cust_key", "txn_date", "txn_amt"), i.calendar, i.report_dates, scratch)
    assert not list(Path(scratch).glob("panel_history/snapshot-*/as_of=*"))


def test_active_set_of_many_weeks_needs_no_map_of_days(spark):
    """One horizon over every week end of the calendar: no table of days is sent to the tasks."""
    i = Inputs(spark, data_dir("sf0.001"))
    weeks = cal.week_table(i.calendar).select(F.col("week_end").alias("as_of"), "week_end")
    rows = panel.panel_for_bounds(i.current("cust_key", "txn_date", "txn_amt"), panel.period_bounds(weeks, horizons=(4,)))
    assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.groupBy("as_of", "cust_key").count().where("count > 1").count() == 0 and rows.count() > 0


def test_changes_between_active_sets(spark):
    """Sets of made-up customers on made-up dates; the last compared date has no panel, and one date is not compared."""
    active = {D(2024, 1, 4): "AB", D(2024, 1, 11): "BC", D(2024, 1, 18): "BC", D(2024, 2, 8): "A"}
    rows = sorted((c, d) for d, customers in active.items() for c in customers)
    dates = spark.createDataFrame([(D(2024, 1, 11),), (D(2024, 1, 18),), (D(2024, 1, 25),)], "as_of date")
    changes = panel.active_set_changes(spark.createDataFrame(rows, "cust_key string, as_of date").coalesce(1), dates)
    assert sorted(map(tuple, changes.collect())) == [
        (D(2024, 1, 11), "A", "left"), (D(2024, 1, 11), "C", "entered"), (D(2024, 1, 25), "B", "left"), (D(2024, 1, 25), "C", "left"),
    ]


def test_weekly_changes_gather_no_panel_rows(spark):
    """Each week adds a panel row per active customer, which may not be gathered again to compare the weeks."""
    plan = catalog.panel_week_over_week(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    above = plan[: plan.rindex("MapInArrow")]
    assert not any(step in above for step in ("Join", "Aggregate", "Sort", "Repartition"))


def test_more_versions_take_more_tasks(spark, monkeypatch):
    raw = Inputs(spark, data_dir("sf0.001")).raw
    monkeypatch.setattr(ingest, "VERSIONS_PER_TASK", 50)
    values = ingest.current_values(raw, "cust_key", "txn_date")
    assert values.rdd.getNumPartitions() == -(-raw.count() // 50) > 8
    assert values.count() == ingest.current_transactions(raw).count()
