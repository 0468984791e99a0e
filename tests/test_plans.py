"""Plan shapes that keep the jobs scalable."""

from __future__ import annotations

import contextlib
import io

from cardledger.operators.cleaning import clean_by_passes, clean_by_rules
from cardledger.operators.delay import delay_by_calendar, delay_by_sequence
from cardledger.plans import catalog
from cardledger.plans.inputs import Inputs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_cleaning_is_a_projection(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    raw = i.raw.select("txn_id", "txn_desc")
    for df in (clean_by_rules(raw, i.rules), clean_by_passes(raw, i.rules)):
        plan = plan_of(df)
        assert "Exchange" not in plan
        assert not any(n in plan for n in PYTHON_NODES)


def test_delays_only_broadcast_the_calendar(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    cur = i.current()
    for df in (delay_by_sequence(cur, i.calendar, i.span), delay_by_calendar(cur, i.calendar, i.span)):
        plan = plan_of(df)
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert not any(n in plan for n in PYTHON_NODES)


def test_feed_scan_prunes_columns_and_panel_scans_once(spark):
    df = catalog.period_panel_single_horizon(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    assert plan.count("card_txns.parquet") == 1
    assert "SortMergeJoin" not in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_reports_stay_in_the_jvm(spark):
    root = data_dir("sf0.001")
    for name in ("daily_totals", "merchant_monthly_spend", "customer_row_share", "delay_distribution",
                 "weekly_customer_spend", "snapshot_drift"):
        plan = plan_of(getattr(catalog, name)(spark, root))
        assert not any(n in plan for n in PYTHON_NODES), name


def test_scale_settings_grow_with_input():
    from cardledger.plans.settings import scale_settings

    small = scale_settings(10 * 1024 * 1024, cores=8)
    huge = scale_settings(100 * 1024**4, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(huge["spark.sql.shuffle.partitions"]) == 409600
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"
