"""Session views for SQL users.

`register_views` names the input tables, the derived sets and every committed
warehouse table as temporary views, so a reporting team can work in SQL:

    register_views(spark, root="/data/landing", warehouse="/data/warehouse")
    spark.sql("SELECT * FROM gold_txn ORDER BY txn_date").show()

Views are lazy: a query against one runs the plan behind it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cardledger.operators import calendar as cal
from cardledger.plans import job
from cardledger.plans.inputs import Inputs
from cardledger.sources.snapshots import read_table, table_exists

INPUT_TABLES = ["card_txns", "ledger_snapshot", "clean_rules", "work_calendar", "report_dates"]
# Warehouse tables exposed under their own names.
WAREHOUSE_TABLES = ["rules", "calendar", "calendar_index", "gold_txn", "gold_panel", "panel_history"]


def register_views(spark: SparkSession, root: str | None = None, warehouse: str | None = None) -> list[str]:
    """Registers the views and returns their names."""
    names: list[str] = []

    def add(df, name):
        df.createOrReplaceTempView(name)
        names.append(name)

    if root is not None:
        i = Inputs(spark, root)
        for t in INPUT_TABLES:
            add(i.table(t), t)
        add(i.current(), "current_transactions")
        add(i.silver(), "silver_txn")
        add(i.delayed(), "delayed_txn")
        add(cal.calendar_index(i.calendar, i.span), "calendar_days")
    if warehouse is not None:
        if table_exists(spark, job.table_path(warehouse, "ingest")):
            add(job.read_bronze(spark, warehouse), "bronze")
            add(job.read_quarantine(spark, warehouse), "quarantine")
        for t in WAREHOUSE_TABLES:
            path = job.table_path(warehouse, t)
            if table_exists(spark, path):
                add(read_table(spark, path), t)
    return names
