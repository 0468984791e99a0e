"""Matches each refund to the purchase that it most likely reverses."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ["cust_key", "merchant", "year"]


class LatestLargeEnough:
    """The latest purchase of at least some amount, among those added so far in order of time.

    A purchase that is no larger than a later one is never the answer again, so only ever smaller ones are kept, and
    the answer is found by bisection.
    """

    def __init__(self) -> None:
        self.below_zero: list[int] = []
        self.purchases: list[tuple] = []

    def add(self, amount: int, purchase: tuple) -> None:
        while self.below_zero and -self.below_zero[-1] <= amount:
            self.below_zero.pop()
            self.purchases.pop()
        self.below_zero.append(-amount)
        self.purchases.append(purchase)

    def find(self, amount: int) -> tuple | None:
        at = bisect_right(self.below_zero, -amount)
        return self.purchases[at - 1] if at else None


def match_refunds(payments: DataFrame) -> DataFrame:
    """One row per refund (negative txn_amt) with the purchase it most likely reverses, NULL where there is none.

    That is the latest purchase of the same customer at the same merchant, dated on or before the refund and at least as
    large. Purchases of one day go by the smallest amount, then by the least txn_id.

    `payments` has (txn_id, cust_key, merchant, txn_date, txn_amt) without NULLs and must be stored, as it is read twice.
    A customer's payments are matched year by year, and each refund is looked for in its own year and all earlier ones,
    so that no task gets all payments of a large customer. Payments pass through in order of time, so a task holds only
    the purchases that can still be an answer.
    """
    years = [r["y"] for r in payments.select(F.year("txn_date").alias("y")).distinct().collect()]
    own = F.year("txn_date")
    searched = F.filter(F.array(*[F.lit(y) for y in years] or [F.lit(0)]), lambda y: y <= own)
    cents = (F.col("txn_amt") * 100).cast("long")
    events = payments.where("txn_amt <> 0").select(
        "txn_id", "cust_key", "merchant", "txn_date", cents.alias("cents"),
        F.explode(F.when(F.col("txn_amt") < 0, searched).otherwise(F.array(own))).alias("year"),
    )
    in_time = events.repartition(*GROUP).sortWithinPartitions(
        *GROUP, "txn_date", F.col("cents") < 0, F.desc("cents"), F.desc("txn_id")
    )

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, held = None, LatestLargeEnough()
        for batch in batches:
            found = []
            for txn_id, cust, merchant, date, amount, year in batch.itertuples(index=False, name=None):
                if group != (cust, merchant, year):
                    group, held = (cust, merchant, year), LatestLargeEnough()
                if amount > 0:
                    held.add(amount, (txn_id, date, amount))
                else:
                    found.append((txn_id, cust, merchant, date, amount, *(held.find(-amount) or (None, None, None))))
            out = pd.DataFrame(found, columns=["refund_id", "cust_key", "merchant", "refund_date", "cents", "id", "date", "paid"])
            yield out.astype({"paid": "Int64"})

    schema = "refund_id string, cust_key string, merchant string, refund_date date, cents long, id string, date date, paid long"
    # The years of a refund have different dates, so the latest of their answers is the only one.
    best = in_time.mapInPandas(match, schema).groupBy("refund_id", "cust_key", "merchant", "refund_date", "cents").agg(
        F.max(F.when(F.col("id").isNotNull(), F.struct("date", "id", "paid"))).alias("p")
    )

    def amount(c: str):
        return (F.col(c).cast("decimal(12,0)") / 100).cast("decimal(10,2)")

    return best.select(
        "refund_id", "cust_key", "merchant", "refund_date", amount("cents").alias("refund_amt"),
        F.col("p.id").alias("purchase_id"), F.col("p.date").alias("purchase_date"), amount("p.paid").alias("purchase_amt"),
        F.datediff("refund_date", "p.date").alias("days_between"),
    )
