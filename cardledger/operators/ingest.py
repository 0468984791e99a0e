"""Typed ingest of the raw card feed.

One projection over the raw feed decides, per row, whether it can be stored
(`reason` is NULL) or must be set aside, and types the accepted values. Rows
whose only faults are unreadable dates or amounts are stored with NULLs; only a
malformed id or an over-long description rejects a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.functions import (
    amount_or_null,
    desc_too_long,
    iso_date_or_null,
    is_txn_id,
    short_txn_id,
    trim_trailing_spaces,
)

# Rejection reasons, in the order they are tested.
REASON_BAD_ID = "bad_id"
REASON_DESC_TOO_LONG = "desc_too_long"

# When and in which file a row arrived. The first of these columns orders the versions of a transaction.
ARRIVAL = ("landed_at", "src_file")
TYPED_COLUMNS = [f.name for f in schemas.BRONZE.fields if f.name not in ARRIVAL]
RAW_COLUMNS = [f.name for f in schemas.RAW_FEED.fields]
# Delivered versions among which one task picks the current ones of `current_values`.
VERSIONS_PER_TASK = 1_000_000


def rejection_reason(raw: DataFrame):
    """Column: why a raw row cannot be stored, NULL when it can."""
    return (
        F.when(~is_txn_id("txn_id"), F.lit(REASON_BAD_ID))
        .when(desc_too_long("txn_desc"), F.lit(REASON_DESC_TOO_LONG))
    )


def triage(raw: DataFrame, arrival: tuple[str, ...] = ARRIVAL) -> DataFrame:
    """Raw feed rows with the typed bronze values, a `reason` and an `outcome`.

    `outcome` is 'accepted' or 'rejected'. The raw text of the typed columns is
    kept under `raw_*` names for rejected rows only, so that bronze and the
    quarantine are written from one scan, as one partitioned snapshot.
    """
    reason = rejection_reason(raw)

    def raw_if_rejected(c: str):
        return F.when(reason.isNotNull(), F.col(c))

    return raw.select(
        F.col("txn_id"),
        iso_date_or_null("txn_date").alias("txn_date"),
        iso_date_or_null("post_date").alias("post_date"),
        amount_or_null("txn_amt").alias("txn_amt"),
        trim_trailing_spaces("txn_desc").alias("txn_desc"),
        F.col("cust_key"),
        *arrival,
        raw_if_rejected("txn_date").alias("raw_txn_date"),
        raw_if_rejected("post_date").alias("raw_post_date"),
        raw_if_rejected("txn_amt").alias("raw_txn_amt"),
        raw_if_rejected("txn_desc").alias("raw_txn_desc"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
    )


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Bronze: every accepted raw row, typed; repeated rows stay repeated."""
    return (
        raw.where(rejection_reason(raw).isNull())
        .select(
            F.col("txn_id"),
            iso_date_or_null("txn_date").alias("txn_date"),
            iso_date_or_null("post_date").alias("post_date"),
            amount_or_null("txn_amt").alias("txn_amt"),
            trim_trailing_spaces("txn_desc").alias("txn_desc"),
            F.col("cust_key"),
            F.col("landed_at"),
            F.col("src_file"),
        )
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Quarantine: every rejected raw row unchanged, with its reason."""
    reason = rejection_reason(raw)
    return raw.select(*RAW_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def bronze_from_triage(triaged: DataFrame, arrival: tuple[str, ...] = ARRIVAL) -> DataFrame:
    return triaged.where(F.col("outcome") == "accepted").select(*TYPED_COLUMNS, *arrival)


def quarantine_from_triage(triaged: DataFrame, arrival: tuple[str, ...] = ARRIVAL) -> DataFrame:
    return triaged.where(F.col("outcome") == "rejected").select(
        "txn_id",
        F.col("raw_txn_date").alias("txn_date"),
        F.col("raw_post_date").alias("post_date"),
        F.col("raw_txn_amt").alias("txn_amt"),
        F.col("raw_txn_desc").alias("txn_desc"),
        "cust_key",
        *arrival,
        "reason",
    )


def latest_versions(bronze: DataFrame, key: str = "txn_id", order: str = "landed_at") -> DataFrame:
    """Keeps, per key, the row with the greatest `order` value.

    An aggregate with a map-side partial step: each task sends at most one
    row per key to the shuffle, so repeated deliveries collapse before it.
    Rows that tie on (key, order) must be identical, so the pick is unique.
    """
    others = [c for c in bronze.columns if c != key]
    picked = bronze.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_v"))
    return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in others]).select(*bronze.columns)


def current_transactions(raw: DataFrame, *columns: str) -> DataFrame:
    """The latest-landed accepted version of each transaction id.

    With `columns`, only those (with txn_id and landed_at) go through the
    de-duplicating shuffle, which keeps wide text out of it.
    """
    accepted = accepted_rows(raw)
    if columns:
        accepted = accepted.select("txn_id", *[c for c in columns if c not in ("txn_id", "landed_at")], "landed_at")
    return latest_versions(accepted)


def current_values(raw: DataFrame, *columns: str) -> DataFrame:
    """These columns of the current transactions, for totals that need no ids.

    The number of tasks follows that of the rows, so more rows don't make a task hold more of them.
    """
    versions = accepted_rows(raw).select(short_txn_id("txn_id").alias("txn_id"), *columns, "landed_at")
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, -(-raw.count() // VERSIONS_PER_TASK))
    return latest_versions(versions.repartition(tasks, "txn_id")).select(*columns)
