"""The whole reporting job: method combinations, stored tables and early failure."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cardledger.operators import delay
from cardledger.operators.calendar import InvalidCalendarError
from cardledger.operators.rules import InvalidRulesError
from cardledger.plans import job
from cardledger.plans.inputs import REPORT_DATE, Inputs
from cardledger.sources.snapshots import read_table, table_exists
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, data_dir("sf0.001"))


def run(spark, i, wh, clean_method, delay_method):
    return job.run_reporting_job(
        spark, i.raw, i.table("clean_rules"), i.calendar, wh, REPORT_DATE,
        initial_gold=i.ledger, clean_method=clean_method, delay_method=delay_method,
    )


def test_cleaning_choice_never_changes_gold(spark, inputs, scratch):
    for delay_method in ("sequence", "calendar"):
        a = run(spark, inputs, f"{scratch}/r-{delay_method}", "rules", delay_method)
        b = run(spark, inputs, f"{scratch}/p-{delay_method}", "passes", delay_method)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_delay_choice_differs_only_where_methods_disagree(spark, inputs, scratch):
    seq = run(spark, inputs, f"{scratch}/s", "rules", "sequence")
    cal = run(spark, inputs, f"{scratch}/c", "rules", "calendar")
    differing = seq.exceptAll(cal).select("txn_id")
    expected = delay.delay_method_disagreements(inputs.silver(), inputs.calendar).select("txn_id")
    assert sorted(differing.collect()) == sorted(expected.collect())


def test_job_stores_every_table(spark, inputs, scratch):
    gold = run(spark, inputs, scratch, "rules", "sequence")
    assert gold.count() == inputs.current().count()
    for name in ("ingest", "rules", "calendar", "gold_txn", "gold_panel"):
        assert table_exists(spark, job.table_path(scratch, name)), name
    panel = read_table(spark, job.table_path(scratch, "gold_panel"))
    fresh = job.build_panel(inputs.current(), inputs.calendar, REPORT_DATE)
    assert panel.exceptAll(fresh).count() == 0 and fresh.exceptAll(panel).count() == 0
    assert spark.table("global_temp.silver_txn_data").count() == gold.count()


def test_job_stores_no_table_between_bronze_and_gold(spark, inputs, scratch):
    run(spark, inputs, scratch, "rules", "sequence")
    assert {p.name for p in Path(scratch).iterdir()} == {"ingest", "rules", "calendar", "gold_txn", "gold_panel"}


def test_invalid_rules_stop_the_job_before_any_write(spark, inputs, scratch):
    bad = inputs.table("clean_rules").withColumn("priority", F.lit(5))
    with pytest.raises(InvalidRulesError):
        job.run_reporting_job(spark, inputs.raw, bad, inputs.calendar, scratch, REPORT_DATE)
    assert not table_exists(spark, job.table_path(scratch, "ingest"))
    assert not table_exists(spark, job.table_path(scratch, "gold_txn"))


def test_invalid_calendar_or_date_stop_the_job_before_any_write(spark, inputs, scratch):
    gappy = inputs.calendar.where(F.col("day") != F.lit(dt.date(2023, 3, 1)))
    with pytest.raises(InvalidCalendarError):
        job.run_reporting_job(spark, inputs.raw, inputs.table("clean_rules"), gappy, scratch, REPORT_DATE)
    with pytest.raises(ValueError):
        job.run_reporting_job(spark, inputs.raw, inputs.table("clean_rules"), inputs.calendar, scratch,
                              dt.date(2030, 1, 1))
    assert not table_exists(spark, job.table_path(scratch, "gold_txn"))


def test_incremental_ingest_loads_each_file_once(spark, inputs, scratch):
    landing, early = f"{scratch}/landing", F.col("landed_at") < F.lit(dt.datetime(2023, 1, 1))
    inputs.raw.where(~early).repartition("src_file").write.parquet(f"{landing}/late")
    first = job.ingest_new_files(spark, f"{landing}/*", scratch)
    # Older rows that arrive afterwards are loaded too, and only their files are opened.
    inputs.raw.where(early).repartition("src_file").write.parquet(f"{landing}/early")
    rest = job.ingest_new_files(spark, f"{landing}/*", scratch)
    opened = spark.read.text(f"{scratch}/ingest_log_progress/sources/0/1").where("value LIKE '%path%'").collect()
    assert opened and all("/early/" in r["value"] for r in opened)
    # The same files delivered once more under other names are not loaded again.
    inputs.raw.where(early).coalesce(1).write.parquet(f"{landing}/again")
    assert job.ingest_new_files(spark, f"{landing}/*", scratch) == 0
    assert job.ingest_new_files(spark, f"{landing}/*", scratch) == 0
    files = inputs.raw.select("src_file").distinct().count()
    assert first + rest == files
    log = job.read_file_log(spark, scratch)
    assert log.count() == files and log.select("src_file").distinct().count() == files
    bronze = job.read_incremental_bronze(spark, scratch)
    from cardledger.operators.ingest import accepted_rows

    full = accepted_rows(inputs.raw)
    assert bronze.exceptAll(full).count() == 0 and full.exceptAll(bronze).count() == 0


def test_views_answer_sql(spark, inputs, scratch):
    from cardledger.plans.views import register_views

    run(spark, inputs, scratch, "rules", "sequence")
    names = register_views(spark, root=data_dir("sf0.001"), warehouse=scratch)
    assert {"card_txns", "current_transactions", "silver_txn", "bronze", "quarantine", "gold_txn",
            "gold_panel"} <= set(names)
    n_gold = spark.sql("SELECT count(*) AS n FROM gold_txn").first()["n"]
    n_cur = spark.sql("SELECT count(DISTINCT txn_id) AS n FROM bronze").first()["n"]
    assert n_gold == n_cur == inputs.current().count()
    top = spark.sql("SELECT N, count(*) AS c FROM gold_panel GROUP BY N ORDER BY N").collect()
    assert [r["N"] for r in top] == sorted(r["N"] for r in top)
