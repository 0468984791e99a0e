"""The scheduled reporting job and its table-writing steps.

Raw feed -> bronze and quarantine -> current transactions -> silver (cleaned)
-> delay -> gold transaction table (synced by key) -> gold panel.

Every table lives under one warehouse folder and is written as a committed
snapshot (see `cardledger.sources.snapshots`), so a run that stops part-way
leaves each table in its old or its new state, and running again with the same
inputs ends with the same tables as one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.operators import calendar as cal
from cardledger.operators import ingest, merge, panel
from cardledger.operators.cleaning import clean_by_passes, clean_by_rules
from cardledger.operators.delay import add_delay
from cardledger.operators.rules import Rule, collect_rules
from cardledger.sources.feed import read_csv_typed, read_deliveries
from cardledger.sources.snapshots import append_to_table, ensure_table, read_table, replace_table, segment_count, table_exists
from cardledger.streaming.feed import read_feed_stream

log = logging.getLogger(__name__)

GOLD_COLUMNS = [f.name for f in schemas.GOLD_TXN.fields]


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


# ---- ingest -------------------------------------------------------------


def ingest_feed(raw: DataFrame, warehouse: str, arrival: tuple[str, ...] = ingest.ARRIVAL) -> None:
    """Types the feed and stores bronze and the quarantine as one snapshot, from one scan.

    The snapshot is partitioned by outcome, so each side reads only its own files.
    """
    replace_table(ingest.triage(raw, arrival), table_path(warehouse, "ingest"), partition_by=["outcome"])


def read_bronze(spark: SparkSession, warehouse: str, arrival: tuple[str, ...] = ingest.ARRIVAL) -> DataFrame:
    return ingest.bronze_from_triage(read_table(spark, table_path(warehouse, "ingest")), arrival)


def read_quarantine(spark: SparkSession, warehouse: str, arrival: tuple[str, ...] = ingest.ARRIVAL) -> DataFrame:
    return ingest.quarantine_from_triage(read_table(spark, table_path(warehouse, "ingest")), arrival)


def read_current(spark: SparkSession, warehouse: str, arrival: tuple[str, ...] = ingest.ARRIVAL) -> DataFrame:
    """Current transactions of the stored bronze table, without the landing file, which no later step needs."""
    return ingest.latest_versions(read_bronze(spark, warehouse, arrival).select(*ingest.TYPED_COLUMNS, arrival[0]), order=arrival[0])


# ---- dimensions ---------------------------------------------------------


def load_rules(rules: DataFrame, warehouse: str) -> list[Rule]:
    """Validates the rule table (raising before any write) and replaces the stored one."""
    valid = collect_rules(rules)
    df = rules.sparkSession.createDataFrame(
        [(r.name, r.priority, r.pattern) for r in valid], schemas.RULES
    )
    replace_table(df, table_path(warehouse, "rules"), schemas.RULES)
    return valid


def load_calendar(calendar: DataFrame, warehouse: str) -> cal.CalendarSpan:
    """Validates the calendar (raising before any write) and replaces the stored day table."""
    span = cal.validate_calendar(calendar)
    replace_table(
        calendar.select("day", "is_nonworking", (~cal.is_nonworking()).alias("is_working")),
        table_path(warehouse, "calendar"),
    )
    return span


def store_calendar_index(calendar: DataFrame, warehouse: str) -> None:
    span = cal.validate_calendar(calendar)
    replace_table(cal.calendar_index(calendar, span).coalesce(1), table_path(warehouse, "calendar_index"))


# ---- silver and gold ----------------------------------------------------


def clean(current: DataFrame, rules: list[Rule], method: str = "rules") -> DataFrame:
    """Silver rows by the chosen cleaning method ('rules': one pass of all rules; 'passes')."""
    if method == "rules":
        out = clean_by_rules(current, rules)
    elif method == "passes":
        out = clean_by_passes(current, rules)
    else:
        raise ValueError(f"unknown cleaning method {method!r}: use 'rules' or 'passes'")
    return out.select(*schemas.SILVER_COLUMNS)


def publish_silver(silver: DataFrame, name: str = "silver_txn_data") -> DataFrame:
    """Makes silver visible to later steps of the same application as a global view."""
    silver.createOrReplaceGlobalTempView(name)
    return silver


def gold_rows(delayed: DataFrame) -> DataFrame:
    """Delayed silver rows in gold columns: the cleaned description is stored as txn_desc."""
    return delayed.select(
        "txn_id", "txn_date", "post_date", "delay", "txn_amt",
        F.col("desc_cleaned").alias("txn_desc"), "cust_key",
    )


def faulty_post_date_update():
    """Update rule of the original sync: matched rows got post_date from txn_date."""
    return {"post_date": lambda s, t: s("txn_date")}


def sync_gold(
    delayed: DataFrame,
    warehouse: str,
    initial: DataFrame | None = None,
    update: dict | None = None,
) -> DataFrame:
    """Merges the delayed rows into the gold transaction table by txn_id and commits it.

    `initial` is the table's state when no gold table is committed yet (for
    example a table carried over from an earlier system); without it the table
    starts empty. The merged rows are written to a new snapshot and committed
    only if the write finishes; a repeated txn_id fails the write itself, so
    nothing is committed.
    """
    spark = delayed.sparkSession
    path = table_path(warehouse, "gold_txn")
    if table_exists(spark, path):
        target = read_table(spark, path)
    elif initial is not None:
        target = initial.select(*GOLD_COLUMNS)
    else:
        target = spark.createDataFrame([], schemas.GOLD_TXN)
    source = gold_rows(delayed)
    merged = merge.merge_sync(target, source, "txn_id", GOLD_COLUMNS[1:], update=update)
    try:
        replace_table(merge.fail_on_duplicate_key(merged, "txn_id"), path, schemas.GOLD_TXN)
    except Exception as e:
        if merge.DUPLICATE_KEY_MESSAGE in str(e):
            raise merge.DuplicateSourceKeyError(merge.DUPLICATE_KEY_MESSAGE) from e
        raise
    return read_table(spark, path)


# ---- panel --------------------------------------------------------------


def build_panel(current: DataFrame, calendar: DataFrame, today: dt.date) -> DataFrame:
    """The periodic panel for `today`; raises when `today` has no week end in the calendar."""
    week_end = cal.resolve_week_end(calendar, today)
    return panel.periodic_panel(current, week_end)


def store_panel(current: DataFrame, calendar: DataFrame, today: dt.date, warehouse: str) -> DataFrame:
    """Stages the panel for `today` as a new snapshot, then commits it as the gold panel."""
    out = build_panel(current, calendar, today)
    path = table_path(warehouse, "gold_panel")
    replace_table(out, path, schemas.PANEL)
    return read_table(out.sparkSession, path)


def panel_history(current: DataFrame, calendar: DataFrame, dates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Panel rows for every distinct as_of in `dates`, and the as_of dates with no week end."""
    week_ends = cal.resolve_week_ends(dates, calendar, "as_of")
    rows = panel.panel_for_bounds(current, panel.period_bounds(week_ends))
    unresolved = week_ends.where(F.col("week_end").isNull()).select("as_of")
    return rows, unresolved


def backfill_panels(
    current: DataFrame, calendar: DataFrame, dates: DataFrame, warehouse: str, compact_after: int = 20
) -> DataFrame:
    """Replaces the stored panel of each requested as_of, keeping other dates' panels.

    Each run appends one committed segment holding only the dates it computed,
    plus one marker row per date (so a date whose panel became empty replaces
    its old rows too); readers keep, per as_of, the newest segment. A date is
    therefore never visible half-written, and a backfill writes what it
    computed, not the whole history. Once more than `compact_after` segments
    are live, the newest rows per date are committed as one replacing snapshot.
    """
    spark = current.sparkSession
    path = table_path(warehouse, "panel_history")
    rows, unresolved = panel_history(current, calendar, dates)
    bad = [r["as_of"] for r in unresolved.collect()]
    if bad:
        log.warning("as_of dates with no calendar week, skipped: %s", ", ".join(map(str, bad)))
    resolved = cal.resolve_week_ends(dates, calendar, "as_of").where(F.col("week_end").isNotNull())
    markers = resolved.select(
        "as_of", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.PANEL.fields]
    )
    seq = time.time_ns()
    segment = rows.select(*PANEL_HISTORY_COLUMNS).unionByName(markers.select(*PANEL_HISTORY_COLUMNS))
    # Not partitioned by date: that would sort all rows first, and split each customer's similar ones among many files.
    append_to_table(segment.withColumn("_seq", F.lit(seq)), path)
    if segment_count(spark, path) > compact_after:
        # Fold the segments into one snapshot so reads stay bounded.
        current_history = read_panel_history(spark, warehouse, keep_seq=True)
        replace_table(current_history, path)
    return read_panel_history(spark, warehouse)


PANEL_HISTORY_COLUMNS = ["as_of", *[f.name for f in schemas.PANEL.fields]]


def read_panel_history(spark: SparkSession, warehouse: str, keep_seq: bool = False) -> DataFrame:
    """Stored panels: per as_of, the rows of the newest segment that computed it.

    With `keep_seq`, marker rows and the segment order are kept (for compaction).
    """
    stored = read_table(spark, table_path(warehouse, "panel_history"))
    # One row per stored as_of: bounded by the dates ever requested, so broadcast.
    newest = stored.groupBy("as_of").agg(F.max("_seq").alias("_seq"))
    kept = stored.join(F.broadcast(newest), ["as_of", "_seq"], "inner")
    if keep_seq:
        return kept.select(*PANEL_HISTORY_COLUMNS, "_seq")
    return kept.where(F.col("cust_key").isNotNull()).select(*PANEL_HISTORY_COLUMNS)


# ---- the whole job ------------------------------------------------------


def run_reporting_job(
    spark: SparkSession,
    raw: DataFrame,
    rules: DataFrame,
    calendar: DataFrame,
    warehouse: str,
    today: dt.date,
    initial_gold: DataFrame | None = None,
    clean_method: str = "rules",
    delay_method: str = "sequence",
    arrival: tuple[str, ...] = ingest.ARRIVAL,
) -> DataFrame:
    """Runs ingest, cleaning, delay, the gold sync and the panel; returns the gold table.

    Rules and calendar are validated first, so an invalid one stops the job
    before any write. Each step commits its table as a snapshot; a restart
    after a stop recomputes from the inputs and commits the same tables.
    """
    valid_rules = collect_rules(rules)
    span = cal.validate_calendar(calendar)
    cal.resolve_week_end(calendar, today)

    load_rules(rules, warehouse)
    load_calendar(calendar, warehouse)
    ingest_feed(raw, warehouse, arrival)
    silver = publish_silver(clean(read_current(spark, warehouse, arrival), valid_rules, clean_method))
    delayed = add_delay(silver, calendar, delay_method, span)
    gold = sync_gold(delayed, warehouse, initial=initial_gold)
    # After the sync the gold table holds exactly the current transactions, so they are not put together again.
    store_panel(gold, calendar, today, warehouse)
    return gold


def report_from_deliveries(
    spark: SparkSession, deliveries: str, rules_file: str, calendar_file: str, warehouse: str, today: dt.date
) -> DataFrame:
    """Runs the whole job from delivered CSV files alone; returns the gold transaction table.

    `deliveries` is laid out as for `read_deliveries`. A transaction's current version is its last accepted line in the
    file that arrived last. Tables that the warehouse lacks are created first, so it may be empty. Running again over
    the same files ends with the same tables.
    """
    for name, schema in (("gold_txn", schemas.GOLD_TXN), ("gold_panel", schemas.PANEL)):
        ensure_table(spark, table_path(warehouse, name), schema)
    raw = read_deliveries(spark, deliveries, schemas.DELIVERED)
    rules, calendar = read_csv_typed(spark, rules_file, schemas.RULES), read_csv_typed(spark, calendar_file, schemas.CALENDAR)
    return run_reporting_job(spark, raw, rules, calendar, warehouse, today, arrival=("arrived", "src_file"))


# ---- incremental ingest -------------------------------------------------

# Columns of the file log kept beside the loaded rows.
LOG_COLUMNS = [
    ("rows_read", "bigint"), ("rows_accepted", "bigint"), ("rows_rejected", "bigint"),
    ("first_landed", "timestamp"), ("last_landed", "timestamp"),
]


def file_log_rows(triaged: DataFrame) -> DataFrame:
    """Per landing file: rows read, accepted and rejected, first and last landing time."""
    return triaged.groupBy("src_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_read"),
        F.count_if(F.col("outcome") == "accepted").cast("bigint").alias("rows_accepted"),
        F.count_if(F.col("outcome") == "rejected").cast("bigint").alias("rows_rejected"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def ingest_new_files(spark: SparkSession, landing: str, warehouse: str) -> int:
    """Loads the landing files that no earlier run has loaded; returns how many.

    `landing` is a folder of Parquet files or a pattern. Spark's file source notes in a checkpoint which of them it has
    read, so a run opens new ones only, whenever their rows landed. The accepted and rejected rows are appended to the
    ingest table as one segment, and their log rows are written into the same snapshot folder before the segment
    commits, so a file is either fully loaded and logged or not at all. A file name that is already logged is skipped,
    also when a stopped run is repeated or a file is delivered again.
    """
    path = table_path(warehouse, "ingest_log")
    loaded = []

    def load(batch: DataFrame, _: int) -> None:
        session = batch.sparkSession
        if table_exists(session, path):
            batch = batch.join(read_file_log(session, warehouse).select("src_file"), "src_file", "left_anti")
        if not batch.isEmpty():
            loaded.append(_append_files(ingest.triage(batch), path))

    progress = f"{table_path(warehouse, 'ingest_log')}_progress"
    stream = read_feed_stream(spark, landing).writeStream.option("checkpointLocation", progress)
    stream.trigger(availableNow=True).foreachBatch(load).start().awaitTermination()
    return sum(loaded)


def _append_files(triaged: DataFrame, path: str) -> int:
    """Commits the rows of whole landing files with their log; returns the number of files."""
    spark = triaged.sparkSession
    # Row files and log files carry the same columns (the other kind's are NULL),
    # so the table reads without schema merging.
    row_cols = [c for c in triaged.columns if c != "outcome"]
    rows = triaged.select(*row_cols, *[F.lit(None).cast(t).alias(c) for c, t in LOG_COLUMNS], "outcome")

    def add_file_log(folder: str) -> None:
        # The log is computed from the rows just written (a few columns read
        # back), so the files are read once, and it commits with them.
        written = spark.read.parquet(f"{folder}/kind=row")
        log = file_log_rows(written)
        log_rows = log.select(
            *[F.lit(None).cast(written.schema[c].dataType).alias(c) if c != "src_file" else F.col(c) for c in row_cols],
            *[F.col(c).cast(t).alias(c) for c, t in LOG_COLUMNS],
            F.lit(None).cast("string").alias("outcome"),
        )
        log_rows.write.partitionBy("outcome").parquet(f"{folder}/kind=file")

    segment = append_to_table(rows.withColumn("kind", F.lit("row")), path, partition_by=["kind", "outcome"], before_commit=add_file_log)
    return spark.read.parquet(f"{path}/{segment}/kind=file").count()


def read_file_log(spark: SparkSession, warehouse: str) -> DataFrame:
    log_df = read_table(spark, table_path(warehouse, "ingest_log")).where(F.col("kind") == "file")
    return log_df.select("src_file", "rows_read", "rows_accepted", "rows_rejected", "first_landed", "last_landed")


def read_incremental_bronze(spark: SparkSession, warehouse: str) -> DataFrame:
    rows = read_table(spark, table_path(warehouse, "ingest_log")).where(F.col("kind") == "row")
    return ingest.bronze_from_triage(rows)
