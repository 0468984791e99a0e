"""The named reporting queries, each a function of (spark, root).

`root` is a folder holding the input tables as Parquet: card_txns,
ledger_snapshot, clean_rules, work_calendar and report_dates. Each function
returns a DataFrame; the ones whose job writes tables do so under a fresh run
folder inside the session's shared checkpoint folder and return what they
committed, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.operators import calendar as cal
from cardledger.operators import cleaning, delay, history, ingest, merge, panel, refunds, reports
from cardledger.operators.ordering import number_in_order
from cardledger.plans import job
from cardledger.plans.inputs import REPORT_DATE, Inputs
from cardledger.sources.feed import read_csv_typed, write_csv_landing
from cardledger.sources.snapshots import read_table, replace_table, table_profile
from cardledger.sources.workspace import new_run_dir
from cardledger.streaming import feed

# The checkpoint whose next rule the one-step query looks up.
NEXT_RULE_AFTER = 20
# The rule the stand-alone stripping step applies.
STRIP_RULE = "phone_number"
# The reporting period pulled by `transactions_in_period` (the 13-week panel period).
PERIOD_START, PERIOD_END = dt.date(2024, 5, 27), dt.date(2024, 8, 25)

DRIFT_PAIRS = [
    ("txn_date", "txn_date"), ("post_date", "post_date"), ("delay", "delay"),
    ("txn_amt", "txn_amt"), ("txn_desc", "desc_cleaned"), ("cust_key", "cust_key"),
]


# ---- ingest -------------------------------------------------------------


def ingest_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Types the raw feed into bronze (quarantine stored beside it); returns bronze."""
    wh = new_run_dir(spark, "ingest")
    job.ingest_feed(Inputs(spark, root).raw, wh)
    return job.read_bronze(spark, wh)


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected raw row with its reason, as stored by the ingest."""
    wh = new_run_dir(spark, "ingest")
    job.ingest_feed(Inputs(spark, root).raw, wh)
    return job.read_quarantine(spark, wh)


def current_transactions(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).current()


def raw_row_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.raw_row_count(Inputs(spark, root).raw)


def preview_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ten raw rows as delivered (which ten is not fixed)."""
    return Inputs(spark, root).raw.limit(10)


def infer_raw_types(spark: SparkSession, root: str) -> DataFrame:
    return reports.infer_raw_types(Inputs(spark, root).raw)


def max_field_lengths(spark: SparkSession, root: str) -> DataFrame:
    return reports.max_field_lengths(ingest.accepted_rows(Inputs(spark, root).raw))


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.validation_summary(Inputs(spark, root).raw)


def file_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.file_arrival_profile(Inputs(spark, root).raw)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_arrival_report(ingest.accepted_rows(Inputs(spark, root).raw))


def duplicate_txn_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_txn_report(Inputs(spark, root).raw)


def correction_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.correction_history(Inputs(spark, root).raw)


# ---- dimensions ---------------------------------------------------------


def load_clean_rules(spark: SparkSession, root: str) -> DataFrame:
    wh = new_run_dir(spark, "rules")
    job.load_rules(Inputs(spark, root).table("clean_rules"), wh)
    return read_table(spark, job.table_path(wh, "rules"))


def load_work_calendar(spark: SparkSession, root: str) -> DataFrame:
    wh = new_run_dir(spark, "calendar")
    job.load_calendar(Inputs(spark, root).calendar, wh)
    return read_table(spark, job.table_path(wh, "calendar"))


def build_calendar_index(spark: SparkSession, root: str) -> DataFrame:
    wh = new_run_dir(spark, "calendar")
    job.store_calendar_index(Inputs(spark, root).calendar, wh)
    return read_table(spark, job.table_path(wh, "calendar_index"))


def week_end_days(spark: SparkSession, root: str) -> DataFrame:
    return cal.week_table(Inputs(spark, root).calendar)


def resolve_week_end(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return cal.resolve_week_ends(i.report_dates, i.calendar, "as_of")


def period_bounds(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return panel.period_bounds(cal.resolve_week_ends(i.report_dates, i.calendar, "as_of"))


# ---- cleaning -----------------------------------------------------------


def clean_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Silver: every rule applied once in priority order, then the space pass."""
    i = Inputs(spark, root)
    return job.publish_silver(job.clean(i.current(), i.rules, "rules"))


def clean_descriptions_by_passes(spark: SparkSession, root: str) -> DataFrame:
    """Silver by the pass method, with how many rules fired and the last one."""
    i = Inputs(spark, root)
    out = cleaning.clean_by_passes(i.current(), i.rules)
    job.publish_silver(out.select("txn_id", "txn_date", "post_date", "txn_amt", "desc_cleaned", "cust_key"))
    return out.select("txn_id", "desc_cleaned", "rules_applied", "last_rule")


def next_matching_rule(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return cleaning.next_matching_rule(i.current(), i.rules, NEXT_RULE_AFTER).select(
        "txn_id", "rule_name", "priority"
    )


def apply_one_rule(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    rule = next((r for r in i.rules if r.name == STRIP_RULE), None)
    if rule is None:
        raise ValueError(f"no rule named {STRIP_RULE!r}")
    return cleaning.strip_rule(i.current(), rule).select("txn_id", "desc_stripped", "removed")


def rule_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return cleaning.rule_hit_counts(i.current(), i.rules)


def removed_fragments(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return cleaning.removed_fragments(i.current(), i.rules)


def residual_rule_matches(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return cleaning.residual_matches(i.silver(), i.rules)


def clean_method_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Rows where the two cleaning methods differ; computed in one projection, no join."""
    i = Inputs(spark, root)
    both = cleaning.clean_by_passes(i.current(), i.rules).withColumn(
        "by_rules", cleaning.clean_text("txn_desc", i.rules)
    )
    return both.where(~F.col("by_rules").eqNullSafe(F.col("desc_cleaned"))).select(
        "txn_id", "by_rules", F.col("desc_cleaned").alias("by_passes")
    )


# ---- delay --------------------------------------------------------------


def delay_by_sequence(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return delay.delay_by_sequence(i.silver(), i.calendar, i.span)


def delay_by_calendar(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return delay.delay_by_calendar(i.silver(), i.calendar, i.span)


def nonworking_days_between(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return delay.nonworking_days_between(i.current("txn_date", "post_date"), i.calendar)


def flag_nonworking_dates(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return delay.flag_nonworking_dates(i.current("txn_date", "post_date"), i.calendar)


def delay_method_disagreements(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return delay.delay_method_disagreements(i.silver(), i.calendar)


def out_of_calendar_transactions(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return delay.out_of_calendar(i.current("txn_date", "post_date"), i.calendar)


def calendar_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.calendar_day_gaps(Inputs(spark, root).current("txn_date", "post_date", "txn_amt"))


def posting_lag_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return reports.posting_lag_by_weekday(Inputs(spark, root).delayed())


def delay_by_merchant(spark: SparkSession, root: str) -> DataFrame:
    return reports.delay_by_merchant(Inputs(spark, root).delayed())


def delay_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.delay_distribution(Inputs(spark, root).delayed())


def approx_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_delay_percentiles(Inputs(spark, root).delayed())


# ---- gold transaction table --------------------------------------------


def sync_gold_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Syncs a gold table that starts as the ledger snapshot; returns the committed table."""
    i = Inputs(spark, root)
    return job.sync_gold(i.delayed(), new_run_dir(spark, "gold"), initial=i.ledger)


def reproduce_merge_fault(spark: SparkSession, root: str) -> DataFrame:
    """The sync with the original fault: matched rows store txn_date as post_date."""
    i = Inputs(spark, root)
    return job.sync_gold(
        i.delayed(), new_run_dir(spark, "gold"), initial=i.ledger, update=job.faulty_post_date_update()
    )


def merge_change_counts(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    pairs = DRIFT_PAIRS
    return merge.change_counts(i.ledger, i.delayed(), "txn_id", pairs)


def snapshot_drift(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return merge.column_drift(i.ledger, i.delayed(), "txn_id", DRIFT_PAIRS)


def profile_gold_table(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    wh = new_run_dir(spark, "gold")
    job.sync_gold(i.delayed(), wh, initial=i.ledger)
    return table_profile(spark, job.table_path(wh, "gold_txn"), key="txn_id")


def run_reporting_job(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled job with its defaults; returns the gold transaction table."""
    i = Inputs(spark, root)
    return job.run_reporting_job(
        spark, i.raw, i.table("clean_rules"), i.calendar, new_run_dir(spark, "job"),
        REPORT_DATE, initial_gold=i.ledger,
    )


# ---- transactions and customers ----------------------------------------


def transactions_in_period(spark: SparkSession, root: str) -> DataFrame:
    cur = Inputs(spark, root).current()
    return cur.where(F.col("txn_date").between(F.lit(PERIOD_START), F.lit(PERIOD_END)))


def refund_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.refund_summary(Inputs(spark, root).current("cust_key", "txn_date", "txn_amt"))


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_totals(ingest.current_values(Inputs(spark, root).raw, "cust_key", "txn_date", "txn_amt"))


def customer_row_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_row_share(Inputs(spark, root).current("cust_key"))


def customer_activity_span(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_activity_span(Inputs(spark, root).current("cust_key", "txn_date", "txn_amt"))


def customer_yoy_spend(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_yoy_spend(Inputs(spark, root).current("cust_key", "txn_date", "txn_amt"))


def weekly_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.weekly_customer_spend(i.current("cust_key", "txn_date", "txn_amt"), i.span)


def approx_distinct_customers_per_week(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.approx_customers_per_week(i.current("cust_key", "txn_date"), i.span)


def merchant_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    return reports.merchant_monthly_spend(Inputs(spark, root).silver())


def top_merchants_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_merchants_by_spend(Inputs(spark, root).silver())


def approx_top_merchants(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_top_merchants(Inputs(spark, root).silver())


def _payments(spark: SparkSession, root: str) -> DataFrame:
    """Dated amounts of known customers at named merchants, stored so that reports can read them more than once."""
    rows = reports.with_merchant(Inputs(spark, root).silver().where("cust_key IS NOT NULL AND txn_date IS NOT NULL AND txn_amt IS NOT NULL"))
    path = f"{new_run_dir(spark, 'payments')}/payments"
    rows.where(F.col("merchant").isNotNull()).select("txn_id", "cust_key", "merchant", "txn_date", "txn_amt").write.parquet(path)
    return spark.read.parquet(path)


def match_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Every refund with the purchase it most likely reverses, so that spend can be netted per purchase."""
    return refunds.match_refunds(_payments(spark, root))


def recurring_payments(spark: SparkSession, root: str) -> DataFrame:
    """Standing payments such as subscriptions: customers who pay the same merchant month after month."""
    return history.recurring_payments(_payments(spark, root).where(F.col("txn_amt") > 0))


def month_end_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each month's reported figures moved afterwards, month end by month end."""
    return history.month_end_restatements(ingest.accepted_rows(Inputs(spark, root).raw))


def customer_spend_by_channel(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    current = i.current("cust_key", "txn_amt")
    return reports.customer_spend_by_channel(current, i.table("txn_merchants"), i.table("merchant_categories"))


def merchant_directory(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.merchant_directory(i.silver(), i.table("txn_merchants"))


# ---- panel --------------------------------------------------------------


def _week_end(i: Inputs, today: dt.date = REPORT_DATE) -> dt.date:
    return cal.resolve_week_end(i.calendar, today)


def periodic_panel(spark: SparkSession, root: str) -> DataFrame:
    """The gold panel for the report date, staged and committed; returns the committed table."""
    i = Inputs(spark, root)
    return job.store_panel(ingest.current_values(i.raw, "cust_key", "txn_date", "txn_amt"), i.calendar, REPORT_DATE, new_run_dir(spark, "panel"))


def period_panel_single_horizon(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return panel.periodic_panel(ingest.current_values(i.raw, "cust_key", "txn_date", "txn_amt"), _week_end(i), horizons=(13,))


def active_customers(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return panel.periodic_panel(ingest.current_values(i.raw, "cust_key", "txn_date", "txn_amt"), _week_end(i)).select("cust_key", "N")


def dormant_customers(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return panel.dormant_customers(ingest.current_values(i.raw, "cust_key", "txn_date", "txn_amt"), _week_end(i))


def panel_backfill(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return job.backfill_panels(ingest.current_values(i.raw, "cust_key", "txn_date", "txn_amt"), i.calendar, i.report_dates, new_run_dir(spark, "panel"))


def panel_history_diff(spark: SparkSession, root: str) -> DataFrame:
    """What a rerun of the panel history changes against the one built from the ledger of an earlier run."""
    i = Inputs(spark, root)
    columns = ("cust_key", "txn_date", "txn_amt")
    old = job.backfill_panels(i.ledger.select(*columns), i.calendar, i.report_dates, new_run_dir(spark, "panel-old"))
    new = job.backfill_panels(ingest.current_values(i.raw, *columns), i.calendar, i.report_dates, new_run_dir(spark, "panel-new"))
    return history.panel_history_diff(old, new)


def active_customer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customers and spend per (as_of, N), with 0 for horizons nobody qualifies for."""
    i = Inputs(spark, root)
    week_ends = cal.resolve_week_ends(i.report_dates, i.calendar, "as_of")
    bounds = panel.period_bounds(week_ends)
    rows = panel.panel_for_bounds(ingest.current_values(i.raw, "cust_key", "txn_date", "txn_amt"), bounds)
    counts = rows.groupBy("as_of", "N").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_spent_amt").alias("spend")
    )
    # One count row per requested (as_of, N) at most: bounded, so broadcast.
    return bounds.select("as_of", "N").join(F.broadcast(counts), ["as_of", "N"], "left").select(
        "as_of",
        "N",
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.col("spend").cast("decimal(20,2)").alias("spend"),
    )


def panel_week_over_week(spark: SparkSession, root: str) -> DataFrame:
    """Customers entering or leaving the 4-week active set between consecutive weekly dates."""
    i = Inputs(spark, root)
    weekly = i.report_dates.where(F.col("run_kind") == "weekly").select("as_of").distinct()
    prior = weekly.select(F.date_add("as_of", 7).alias("as_of"))
    pairs = weekly.join(prior, "as_of", "left_semi")
    wanted = pairs.unionByName(pairs.select(F.date_sub("as_of", 7).alias("as_of"))).distinct()
    week_ends = cal.resolve_week_ends(wanted, i.calendar, "as_of")
    active = panel.panel_for_bounds(ingest.current_values(i.raw, "cust_key", "txn_date", "txn_amt"), panel.period_bounds(week_ends, horizons=(4,)))
    return panel.active_set_changes(active, pairs)


def panel_report_ordered(spark: SparkSession, root: str) -> DataFrame:
    """The panel numbered by (N, cust_key) and written in that order."""
    i = Inputs(spark, root)
    rows = panel.periodic_panel(ingest.current_values(i.raw, "cust_key", "txn_date", "txn_amt"), _week_end(i))
    numbered = number_in_order(rows, ["N", "cust_key"], "row_no")
    wh = new_run_dir(spark, "panel")
    path = job.table_path(wh, "panel_report")
    cols = ["row_no", "cust_key", "N", "last_day_of_curr_wk", "total_spent_amt", "total_active_days", "total_txn_cnt"]
    replace_table(numbered.select(*cols), path, sort_within=["row_no"])
    return read_table(spark, path)


# ---- streaming ----------------------------------------------------------


def _feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """The feed table as a stream, whether it is stored as one file or as a folder of part files."""
    jvm, table = spark.sparkContext._jvm, f"{root.rstrip('/')}/card_txns.parquet"
    path = jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return feed.read_feed_stream(spark, table)
    return feed.read_feed_stream(spark, root, name_glob="card_txns.parquet")


def stream_ingest_transactions(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream-ingest")
    feed.start_ingest(_feed_stream(spark, root), f"{run}/bronze", f"{run}/checkpoint").awaitTermination()
    return feed.read_ingested_bronze(spark, f"{run}/bronze")


def stream_late_row_alerts(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream-alerts")
    feed.start_late_alerts(_feed_stream(spark, root), f"{run}/alerts", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/alerts")


def stream_upsert_gold(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    run = new_run_dir(spark, "stream-gold")
    feed.start_gold_upserts(
        _feed_stream(spark, root), i.rules, i.calendar, i.span, f"{run}/gold", f"{run}/checkpoint", start=i.ledger
    ).awaitTermination()
    return feed.gold_view(spark, i.ledger, f"{run}/gold")


def stream_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream-daily")
    feed.start_version_log(_feed_stream(spark, root), f"{run}/versions", f"{run}/checkpoint").awaitTermination()
    return feed.daily_totals_from_versions(spark, f"{run}/versions")


def stream_daily_totals_watermarked(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream-spend")
    feed.start_spend_in_time(_feed_stream(spark, root), f"{run}/spend", f"{run}/checkpoint").awaitTermination()
    return feed.spend_in_time(spark, f"{run}/spend")


# ---- calendar and landing-file round trips ------------------------------


def rebuild_work_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilds the calendar from weekends plus the weekday holidays it lists.

    A calendar that follows the weekend-and-holiday rule is reproduced exactly,
    so any difference from the stored table points at a flag set by hand.
    """
    i = Inputs(spark, root)
    span = i.span
    holidays = i.calendar.where(cal.is_nonworking() & ~F.dayofweek("day").isin(1, 7)).select("day")
    return cal.build_calendar(spark, span.first_day, span.last_day, holidays)


def feed_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Delivers the feed as CSV landing files and reads them back with the declared schema.

    The result equals the feed row for row: spaces, empty strings, NULLs, quotes
    and timestamps survive, which is what typed ingest of CSV deliveries needs.
    """
    run = new_run_dir(spark, "csv-landing")
    write_csv_landing(Inputs(spark, root).raw, f"{run}/landing")
    return read_csv_typed(spark, f"{run}/landing", schemas.RAW_FEED)
