"""Refund matching, recurring payments, restated months and panel histories, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cardledger import schemas
from cardledger.operators import history, refunds, reports
from cardledger.plans import job
from cardledger.sources.feed import read_deliveries, read_headers, write_csv_landing
from cardledger.sources.snapshots import read_table

PAYMENTS = "txn_id string, cust_key string, merchant string, txn_date date, txn_amt decimal(10,2)"


def payments(spark, rows):
    return spark.createDataFrame([(i, c, m, dt.date.fromisoformat(d), Decimal(a)) for i, c, m, d, a in rows], PAYMENTS)


def test_refunds_go_to_the_latest_purchase_that_is_large_enough(spark):
    rows = [
        ("p1", "a", "TEA", "2022-12-30", "50.00"), ("p2", "a", "TEA", "2023-01-05", "5.00"), ("p3", "a", "TEA", "2023-01-05", "5.00"),
        ("p4", "a", "TEA", "2023-01-05", "7.00"), ("p5", "a", "TEA", "2023-02-01", "90.00"), ("p6", "b", "TEA", "2023-01-09", "9.00"),
        ("r1", "a", "TEA", "2023-01-10", "-5.00"), ("r2", "a", "TEA", "2023-01-10", "-6.00"), ("r3", "a", "TEA", "2023-01-10", "-8.00"),
        ("r4", "a", "TEA", "2023-01-10", "-50.01"), ("r5", "a", "COFFEE", "2023-01-10", "-1.00"), ("r6", "a", "TEA", "2023-01-05", "-5.00"),
    ]
    got = {r.refund_id: (r.purchase_id, r.days_between) for r in refunds.match_refunds(payments(spark, rows)).collect()}
    assert got == {"r1": ("p2", 5), "r2": ("p4", 5), "r3": ("p1", 11), "r4": (None, None), "r5": (None, None), "r6": ("p2", 0)}
    assert refunds.match_refunds(payments(spark, [])).collect() == []


def test_runs_of_months_pass_the_year_and_end_at_a_gap(spark):
    days = ["2022-11-30", "2022-12-01", "2022-12-31", "2023-01-15", "2023-03-01", "2023-04-01", "2023-06-01", "2023-07-01", "2023-08-31"]
    rows = [(str(k), "a", "GYM", d, str(k + 1)) for k, d in enumerate(days)]
    got = sorted((str(r.first_month), str(r.last_month), r.months, r.payments, r.min_amt, r.spend) for r in history.recurring_payments(payments(spark, rows)).collect())
    assert got == [("2022-11-01", "2023-01-01", 3, 4, 1, 10), ("2023-06-01", "2023-08-01", 3, 3, 7, 24)]


def test_months_are_restated_as_versions_land(spark):
    def row(i, day, amt, landed):
        return i, day and dt.date.fromisoformat(day), amt and Decimal(amt), dt.datetime.fromisoformat(landed + "T10:00:00+00:00")

    rows = [
        row("a", "2023-01-05", "10", "2023-01-06"), row("a", "2023-01-05", "10", "2023-02-06"), row("a", "2023-02-05", "12", "2023-03-06"),
        row("b", "2023-01-07", None, "2023-01-07"), row("b", "2023-01-07", "3", "2023-03-07"), row("b", None, "3", "2023-04-07"), row("c", None, "9", "2023-01-07"),
    ]
    df = spark.createDataFrame(rows, "txn_id string, txn_date date, txn_amt decimal(10,2), landed_at timestamp")
    got = sorted((r.txn_month, str(r.known_on), r.txns, r.spend, r.txns_change, r.spend_change) for r in history.month_end_restatements(df).collect())
    assert got == [
        ("2023-01", "2023-01-31", 2, 10, 2, 10), ("2023-01", "2023-03-31", 1, 3, -1, -7), ("2023-01", "2023-04-30", 0, 0, -1, -3),
        ("2023-02", "2023-03-31", 1, 12, 1, 12),
    ]


def test_panel_histories_compared_both_ways(spark):
    columns = "as_of date, N smallint, cust_key string, total_spent_amt decimal(20,2), total_active_days int, total_txn_cnt int"
    day = dt.date(2024, 1, 4)
    old = spark.createDataFrame([(day, 4, "same", None, 1, 1), (day, 4, "gone", Decimal(1), 1, 1), (day, 4, "other", None, 1, 1)], columns)
    new = spark.createDataFrame([(day, 4, "same", None, 1, 1), (day, 9, "gone", Decimal(1), 1, 1), (day, 4, "other", Decimal(0), 1, 1)], columns)
    assert history.panel_history_diff(old, old).collect() == []
    there = {(r.N, r.cust_key): r.change for r in history.panel_history_diff(old, new).collect()}
    back = {(r.N, r.cust_key): r.change for r in history.panel_history_diff(new, old).collect()}
    assert there == {(4, "gone"): "removed", (9, "gone"): "added", (4, "other"): "changed"}
    assert back == {(4, "gone"): "added", (9, "gone"): "removed", (4, "other"): "changed"}


def test_panel_histories_are_dealt_out_once_by_customer(spark):
    columns = "as_of date, N smallint, cust_key string, total_spent_amt decimal(20,2), total_active_days int, total_txn_cnt int"
    rows = spark.createDataFrame([(dt.date(2024, 1, 4), 4, "a", None, 1, 1)], columns)
    plan = history.panel_history_diff(rows, rows)._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange ") == 1 and "hashpartitioning(cust_key" in plan and "SortAggregate" not in plan


def test_the_last_line_of_the_last_delivery_counts(spark, scratch):
    """The deliveries are made up; their texts are what CSV files tend to spoil."""
    lines = [
        (2, "a.csv", "A", "1", "old"), (2, "a.csv", "A", "2", "x\ny"), (2, "a.csv", "B", "3", "\\N"), (2, "a.csv", "C", "4", ""),
        (2, "a.csv", "D", "5", None), (1, "b.csv", "A", "9", "older"), (1, "b.csv", "E", "6", ' "quoted", \\ '), (1, "b.csv", "long", "1", "x"),
    ]
    rows = [(f"0A1B2C3D-0000-4000-8000-00000000000{i}", "2024-08-01", "2024-08-02", amt, text, "CUST000000000001", n, name) for n, name, i, amt, text in lines]
    columns = [f"{c} string" for c in schemas.RAW_TEXT_COLUMNS] + ["delivery int", "src_file string"]
    write_csv_landing(spark.createDataFrame(rows, ", ".join(columns)).coalesce(1), f"{scratch}/feed", partition_by=["delivery", "src_file"])
    write_csv_landing(spark.createDataFrame([("no_match", 1, "ZZZ+")], schemas.RULES), f"{scratch}/rules")
    days = [(dt.date(2023, 1, 2) + dt.timedelta(k), "N") for k in range(7 * 105)]
    write_csv_landing(spark.createDataFrame(days, schemas.CALENDAR), f"{scratch}/calendar")

    def run():
        return job.report_from_deliveries(spark, f"{scratch}/feed", f"{scratch}/rules", f"{scratch}/calendar", f"{scratch}/out", dt.date(2024, 8, 22))

    got = {r.txn_id[-1]: (str(r.txn_amt), r.txn_desc, r.delay) for r in run().collect()}
    assert got == {"A": ("2.00", "x\ny", 1), "B": ("3.00", "\\N", 1), "C": ("4.00", "", 1), "D": ("5.00", None, 1), "E": ("6.00", ' "quoted", \\', 1)}
    assert {r.txn_id[-1]: (str(r.txn_amt), r.txn_desc, r.delay) for r in run().collect()} == got
    assert read_table(spark, f"{scratch}/out/gold_panel").count() == 0
    profile = reports.delivery_profile(read_deliveries(spark, f"{scratch}/feed", schemas.DELIVERED), read_headers(spark, f"{scratch}/feed"))
    text = {r.src_file: (r.position, r.rows, r.non_null, r.max_chars, r.suggested) for r in profile.collect() if r.column_name == "txn_desc"}
    assert text == {"a.csv": (5, 5, 4, 3, "string"), "b.csv": (5, 3, 3, 13, "string")}
