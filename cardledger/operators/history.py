"""Reports on how figures and customers develop from month to month, and from one stored result to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.reports import month_of, utc_date

LEAST_MONTHS = 3
PANEL_KEY = ["as_of", "N", "cust_key"]
PANEL_VALUES = {"total_spent_amt": "spent_amt", "total_active_days": "active_days", "total_txn_cnt": "txn_cnt"}


def month_end_restatements(accepted: DataFrame) -> DataFrame:
    """How each month's transactions and spend changed from one month end to the next, as later versions landed.

    Each landing month of a transaction leaves its latest version. This takes back what the version before it
    counted, and counts anew, so only changes are added up and no month end is computed from the start. `known_on` is
    the last day of the landing month (UTC). Months without any change have no row; NULL dates count nowhere.
    """
    rows = accepted.select("txn_id", "txn_date", "txn_amt", "landed_at", F.last_day(utc_date("landed_at")).alias("known_on"))
    version = F.struct(F.date_format("txn_date", "yyyy-MM").alias("txn_month"), "txn_amt")
    versions = rows.groupBy("txn_id", "known_on").agg(F.max_by(version, "landed_at").alias("new"))
    # At most one row for each landing month of a transaction.
    before = F.lag("new").over(Window.partitionBy("txn_id").orderBy("known_on"))
    signed = versions.withColumn("old", before).select("known_on", F.inline(F.array(
        F.struct(F.col("new.txn_month").alias("txn_month"), F.lit(1).alias("sign"), F.col("new.txn_amt").alias("amt")),
        F.struct(F.col("old.txn_month").alias("txn_month"), F.lit(-1).alias("sign"), (-F.col("old.txn_amt")).cast("decimal(10,2)").alias("amt")),
    ))).where("txn_month IS NOT NULL")
    zero = F.lit(0).cast("decimal(20,2)")
    changes = signed.groupBy("txn_month", "known_on").agg(
        F.sum("sign").alias("txns_change"), F.coalesce(F.sum("amt").cast("decimal(20,2)"), zero).alias("spend_change")
    ).where("txns_change <> 0 OR spend_change <> 0")
    # One row for each pair of months, whatever the size of the feed.
    so_far = Window.partitionBy("txn_month").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "txn_month", "known_on", F.sum("txns_change").over(so_far).alias("txns"),
        F.sum("spend_change").over(so_far).cast("decimal(20,2)").alias("spend"), "txns_change", "spend_change",
    )


def recurring_payments(payments: DataFrame, least_months: int = LEAST_MONTHS) -> DataFrame:
    """Unbroken runs of months in which a customer paid the same merchant, of `least_months` or more.

    `payments` has (cust_key, merchant, txn_date, txn_amt) without NULLs. Payments first become one row per month, so
    a customer and merchant have at most as many rows as there are months, however many payments they share.
    """
    months = payments.groupBy("cust_key", "merchant", month_of().alias("month")).agg(
        F.count("*").alias("n"), F.min("txn_amt").alias("low"), F.max("txn_amt").alias("high"), F.sum("txn_amt").alias("spend")
    )
    # In a run, month numbers and row numbers grow alike, so their difference stays the same.
    number = F.year("month") * 12 + F.month("month")
    run = number - F.row_number().over(Window.partitionBy("cust_key", "merchant").orderBy("month"))
    runs = months.withColumn("run", run).groupBy("cust_key", "merchant", "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").cast("int").alias("months"),
        F.sum("n").alias("payments"), F.min("low").alias("min_amt"), F.max("high").alias("max_amt"),
        F.sum("spend").cast("decimal(20,2)").alias("spend"),
    )
    return runs.where(F.col("months") >= least_months).drop("run")


def panel_history_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that only one of two panel histories holds ('added', 'removed'), or whose figures differ ('changed').

    Both histories go through one aggregate by key, which brings equal keys together without a join. NULL equals NULL.
    Rows are dealt out by customer, so that a customer's rows, which are much alike, stay together and pack well. They
    pack so well that the number of partitions must be given: merged by packed size, one would outgrow a task's memory.
    """
    rows = [side.select(*PANEL_KEY, *PANEL_VALUES, F.lit(is_new).alias("is_new")) for is_new, side in ((False, old), (True, new))]
    sides = {"old": ~F.col("is_new"), "new": F.col("is_new")}
    figures = [(side, c, f"{side}_{name}") for c, name in PANEL_VALUES.items() for side in sides]
    # Plain values, not structs, so that the aggregate need not sort.
    partitions = int(old.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = rows[0].unionByName(rows[1]).repartition(partitions, "cust_key").groupBy(*PANEL_KEY).agg(
        *[F.max(held).alias(side) for side, held in sides.items()],
        *[F.max(F.when(sides[side], F.col(c))).alias(name) for side, c, name in figures],
    )
    change = F.when(~F.col("old"), "added").when(~F.col("new"), "removed").otherwise("changed")
    equal = F.col("old") & F.col("new")
    for name in PANEL_VALUES.values():
        equal = equal & F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    return both.where(~equal).select(*PANEL_KEY, change.alias("change"), *[name for _, _, name in figures])
