"""Streaming jobs over the card feed.

Every job reads the feed as a stream of landing files, keeps its progress in a
checkpoint folder and writes through a sink that commits each micro-batch once,
so a stop and restart loses and repeats nothing:

* `start_ingest` appends typed rows and rejects (Parquet file sink, one folder
  partitioned by outcome).
* `start_late_alerts` appends one alert per row that landed over 30 days late.
* `start_gold_upserts` commits each micro-batch's arriving versions, cleaned and
  delayed, as a segment appended to a snapshot table, tagged with the batch id
  so a replayed batch is skipped; every `compact_every` batches it commits the
  resolved table as a replacing snapshot (in the same thread, so no append can
  race it). The gold view keeps the latest-landed version per txn_id over the
  starting table and the live segments, so an older version never replaces a
  newer one, whatever the order of arrival, and reads stay bounded by the
  compaction interval.
* `start_version_log` keeps, per txn_id, the latest-landed accepted version in a
  compacting snapshot table (the same keyed upsert as the gold stream), and
  `daily_totals_from_versions` totals those versions, so corrections and
  re-sends replace rather than add to earlier versions. The work stays in the JVM.
* `start_stored_totals` keeps the totals themselves stored and changes only the
  days that a micro-batch touches, for readers who ask for them often.
* `start_spend_in_time` is daily spend with a lateness limit: records that land
  too long after their day are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger import schemas
from cardledger.functions import short_txn_id
from cardledger.operators import ingest
from cardledger.operators.calendar import CalendarSpan
from cardledger.operators.cleaning import clean_by_rules
from cardledger.operators.delay import delay_by_sequence
from cardledger.operators.ingest import latest_versions
from cardledger.operators.reports import daily_totals, late_rows, totals_by_day
from cardledger.operators.rules import Rule
from cardledger.sources.feed import csv_options
from cardledger.sources.snapshots import append_to_table, has_tag, read_table, replace_table, table_exists


def read_feed_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    fmt: str = "parquet",
    name_glob: str | None = None,
) -> DataFrame:
    """The landing files in folder `path` as a stream, oldest first.

    `name_glob` keeps only files whose names match it (for example one table's
    file in a folder shared with other tables). CSV files are read as by
    `read_csv_typed`. A file counts as new however old its time stamp is, so a
    copy that keeps an old one is not lost.
    """
    reader = spark.readStream.schema(schemas.RAW_FEED).format(fmt).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if fmt == "csv":
        reader = reader.options(**csv_options())
    return reader.load(path)


def _start(df: DataFrame, sink: str, checkpoint: str, partition_by: list[str] | None = None,
           available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(sink)


# ---- ingest and alerts --------------------------------------------------


def start_ingest(stream: DataFrame, sink: str, checkpoint: str, **kw) -> StreamingQuery:
    return _start(ingest.triage(stream), sink, checkpoint, ["outcome"], **kw)


def read_ingested_bronze(spark: SparkSession, sink: str) -> DataFrame:
    return ingest.bronze_from_triage(spark.read.parquet(sink))


def read_ingested_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    return ingest.quarantine_from_triage(spark.read.parquet(sink))


def start_late_alerts(stream: DataFrame, sink: str, checkpoint: str, days: int = 30, **kw) -> StreamingQuery:
    return _start(late_rows(ingest.accepted_rows(stream), days), sink, checkpoint, **kw)


# ---- gold upserts -------------------------------------------------------

VERSION_COLUMNS = [f.name for f in schemas.GOLD_TXN.fields] + ["landed_at"]


def gold_versions(stream: DataFrame, rules: list[Rule], calendar: DataFrame, span: CalendarSpan) -> DataFrame:
    """Accepted arriving rows, cleaned and delayed, in gold columns plus landed_at.

    The calendar join is a stream-static broadcast join; cleaning is a projection.
    """
    accepted = ingest.accepted_rows(stream)
    cleaned = clean_by_rules(accepted, rules)
    delayed = delay_by_sequence(cleaned, calendar, span)
    return delayed.select(
        "txn_id", "txn_date", "post_date", "delay", "txn_amt",
        F.col("desc_cleaned").alias("txn_desc"), "cust_key", "landed_at",
    )


def start_keyed_upserts(
    versions: DataFrame,
    table: str,
    checkpoint: str,
    key: str = "txn_id",
    order: str = "landed_at",
    start: DataFrame | None = None,
    compact_every: int = 50,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps a snapshot table at `table` holding, per `key`, the version with the greatest `order`.

    Each micro-batch is committed as an appended segment tagged with its batch
    id, so a replayed batch is skipped. Every `compact_every` batches the
    resolved table is committed as a replacing snapshot, in the same thread as
    the appends, so reads stay bounded by the compaction interval. `start` holds
    the rows before the stream (they lose to any arriving version); the first
    compaction folds them in, so `keyed_view` must be given the same one.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_versions(batch, batch_id, table, key, order, start, compact_every)

    w = versions.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.foreachBatch(write_batch).start()


def write_versions(
    batch: DataFrame,
    batch_id: int,
    table: str,
    key: str = "txn_id",
    order: str = "landed_at",
    start: DataFrame | None = None,
    compact_every: int = 50,
) -> None:
    """Commits one micro-batch to the table of `start_keyed_upserts`, unless it has been."""
    spark = batch.sparkSession
    tag = f"batch{batch_id:012d}"
    if not has_tag(spark, table, tag):
        append_to_table(batch, table, tag=tag)
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact_tag = f"compact{batch_id:012d}"
        if not has_tag(spark, table, compact_tag):
            resolved = keyed_view(spark, table, batch.columns, key, order, start)
            replace_table(resolved, table, tag=compact_tag)


def keyed_view(
    spark: SparkSession,
    table: str,
    columns: list[str],
    key: str = "txn_id",
    order: str = "landed_at",
    start: DataFrame | None = None,
) -> DataFrame:
    """Per `key`, the row with the greatest `order` over `start` and the table's live segments."""
    parts = []
    compacted = False
    if table_exists(spark, table):
        parts.append(read_table(spark, table).select(*columns))
        compacted = has_tag(spark, table, "compact*")
    if start is not None and not compacted:
        parts.append(start.select(*columns))
    if not parts:
        return spark.createDataFrame([], start.schema) if start is not None else None
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    # Rows without an order value (carried over from the start) lose to any version.
    floor = F.lit("0001-01-01 00:00:00").cast("timestamp")
    ordered = both.withColumn("_order", F.coalesce(F.col(order), floor))
    return latest_versions(ordered, key=key, order="_order").drop("_order").select(*columns)


def start_gold_upserts(
    stream: DataFrame,
    rules: list[Rule],
    calendar: DataFrame,
    span: CalendarSpan,
    table: str,
    checkpoint: str,
    start: DataFrame | None = None,
    compact_every: int = 50,
    available_now: bool = True,
) -> StreamingQuery:
    """Upserts arriving versions, cleaned and delayed, into the gold snapshot table at `table`.

    `start` is the gold table before the stream; `gold_view` must be given the same one.
    """
    return start_keyed_upserts(
        gold_versions(stream, rules, calendar, span), table, checkpoint,
        start=_gold_start(start), compact_every=compact_every, available_now=available_now,
    )


def _gold_start(start: DataFrame | None) -> DataFrame | None:
    if start is None:
        return None
    return start.select(*[f.name for f in schemas.GOLD_TXN.fields]).withColumn(
        "landed_at", F.lit(None).cast("timestamp")
    )


def gold_view(spark: SparkSession, start: DataFrame | None, table: str) -> DataFrame:
    """The gold table: per txn_id, the latest-landed streamed version, else the starting row."""
    gold_cols = [f.name for f in schemas.GOLD_TXN.fields]
    view = keyed_view(spark, table, VERSION_COLUMNS, start=_gold_start(start))
    if view is None:
        return spark.createDataFrame([], schemas.GOLD_TXN)
    return view.select(*gold_cols)


# ---- daily totals ---------------------------------------------------------

VERSION_LOG_COLUMNS = ["txn_id", "txn_date", "post_date", "txn_amt", "txn_desc", "cust_key", "landed_at", "src_file"]


def start_version_log(stream: DataFrame, table: str, checkpoint: str, compact_every: int = 50, **kw) -> StreamingQuery:
    """Keeps the latest-landed accepted version of each transaction as it lands."""
    versions = ingest.accepted_rows(stream).select(*VERSION_LOG_COLUMNS)
    return start_keyed_upserts(versions, table, checkpoint, compact_every=compact_every, **kw)


def daily_totals_from_versions(spark: SparkSession, table: str) -> DataFrame:
    """Daily totals over the latest-landed version of each transaction."""
    current = keyed_view(spark, table, VERSION_LOG_COLUMNS)
    if current is None:
        current = spark.createDataFrame([], schemas.BRONZE)
    return daily_totals(current)


def start_stored_totals(
    stream: DataFrame, folder: str, checkpoint: str, compact_every: int = 50, available_now: bool = True
) -> StreamingQuery:
    """Keeps daily totals stored under `folder`; each micro-batch recomputes only the days that its records touch.

    Three tables are kept: the current version of each transaction, the totals of each customer's day, and those of
    each day. A batch takes the versions it replaces out of their customer-days, adds its own, and then totals the days
    concerned. Each step is tagged with the batch, and the versions come last, so a batch that was stopped anywhere
    and is replayed changes each table once.
    """
    versions, customer_days, days = (f"{folder}/{name}" for name in ("versions", "customer_days", "days"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, tag = batch.sparkSession, f"batch{batch_id:012d}"
        if not has_tag(spark, customer_days, tag):
            stored = read_table(spark, versions) if table_exists(spark, versions) else None
            append_to_table(customer_day_changes(batch, stored).withColumn("batch", F.lit(batch_id)), customer_days, tag=tag)
        if not has_tag(spark, days, tag):
            changes = read_table(spark, customer_days)
            touched = changes.where(F.col("batch") == batch_id).select("txn_date").distinct()
            totals = totals_by_day(_summed(changes.join(touched, "txn_date", "left_semi")))
            append_to_table(totals.withColumn("batch", F.lit(batch_id)), days, tag=tag)
        write_versions(batch, batch_id, versions, compact_every=compact_every)
        compact_tag = f"compact{batch_id:012d}"
        if compact_every and (batch_id + 1) % compact_every == 0:
            if not has_tag(spark, customer_days, compact_tag):
                whole = _summed(read_table(spark, customer_days)).where("n <> 0")
                replace_table(whole.withColumn("batch", F.lit(batch_id)), customer_days, tag=compact_tag)
            if not has_tag(spark, days, compact_tag):
                replace_table(latest_versions(read_table(spark, days), "txn_date", "batch"), days, tag=compact_tag)

    rows = ingest.accepted_rows(stream).select("txn_id", "txn_date", "cust_key", "txn_amt", "landed_at")
    w = rows.writeStream.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.foreachBatch(write_batch).start()


def customer_day_changes(arriving: DataFrame, stored: DataFrame | None) -> DataFrame:
    """What arriving versions change in the totals of each customer's day: (txn_date, cust_key, n, pos, neg, nulls).

    A version counts if it landed after the stored one of its transaction, which is then taken out.
    """
    arriving = arriving.withColumn("txn_id", short_txn_id("txn_id"))
    stored = stored.withColumn("txn_id", short_txn_id("txn_id")) if stored is not None else None
    new = latest_versions(arriving)
    old = latest_versions(stored.join(new.select("txn_id"), "txn_id", "left_semi")) if stored is not None else new.limit(0)
    both = new.select("txn_id", F.struct(*new.columns).alias("new")).join(
        old.select("txn_id", F.struct(*new.columns).alias("old")), "txn_id", "left"
    )
    newer = both.where("old IS NULL OR new.landed_at > old.landed_at")
    signed = newer.select(F.inline(F.array(*[
        F.struct(*[F.col(f"{side}.{c}").alias(c) for c in ("txn_date", "cust_key", "txn_amt")], F.lit(sign).alias("sign"))
        for side, sign in (("new", 1), ("old", -1))
    ]))).where("txn_date IS NOT NULL")
    amount = F.when(F.col("sign") > 0, F.col("txn_amt")).otherwise(-F.col("txn_amt"))
    return _summed(signed.select(
        "txn_date", "cust_key", F.col("sign").cast("bigint").alias("n"),
        F.when(F.col("txn_amt") > 0, amount).alias("pos"), F.when(F.col("txn_amt") < 0, amount).alias("neg"),
        F.when(F.col("txn_amt").isNull(), F.col("sign")).otherwise(0).cast("bigint").alias("nulls"),
    ))


def _summed(customer_days: DataFrame) -> DataFrame:
    """One row per date and customer."""
    amounts = [F.sum(c).cast("decimal(20,2)").alias(c) for c in ("pos", "neg")]
    return customer_days.groupBy("txn_date", "cust_key").agg(F.sum("n").alias("n"), *amounts, F.sum("nulls").alias("nulls"))


def stored_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The daily totals that `start_stored_totals` keeps, as of its last batch."""
    days = latest_versions(read_table(spark, f"{folder}/days"), "txn_date", "batch")
    return days.where("txns > 0").drop("batch")


# ---- daily spend with a lateness limit -------------------------------------


def start_spend_in_time(stream: DataFrame, sink: str, checkpoint: str, limit_days: int = 30, **kw) -> StreamingQuery:
    """Appends the amounts of records that landed at most `limit_days` after their transaction date.

    Each record is judged by its own two dates, so neither the order of arrival nor a record with a date in the
    future closes another day.
    """
    accepted = ingest.accepted_rows(stream).where(F.datediff(F.to_date("landed_at"), "txn_date") <= limit_days)
    return _start(accepted.select("txn_date", "txn_amt"), sink, checkpoint, **kw)


def spend_in_time(spark: SparkSession, sink: str) -> DataFrame:
    """Records and spend per transaction date, from what `start_spend_in_time` has appended so far."""
    rows = spark.read.schema("txn_date date, txn_amt decimal(10,2)").parquet(sink)
    return rows.groupBy("txn_date").agg(F.count("*").alias("txns"), F.sum("txn_amt").cast("decimal(20,2)").alias("spend"))
