"""The periodic customer panel.

For an as-of date, `end` is the last day of its calendar week. For each horizon
of N weeks the current period is [end - (7N - 1), end] and the prior period is
both bounds one calendar year earlier. A customer with transactions in both
periods gets a row with spend, active days and transaction count over the
current period.

Plan: the facts are pre-aggregated to one row per (customer, day) with a
map-side partial aggregate, which bounds every later row count by active
customer-days, even for a customer holding a large share of the rows. These rows
are clustered by customer. Running totals over a customer's days then give any
period as the difference of two of them, so each task holds a few customers at a
time, however many dates are asked for, and panel rows leave it as they are found.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.schemas import PANEL_HORIZONS

# Running totals, or panel figures, that a task holds at once for each measure.
CELLS_AT_ONCE = 2**18


def year_earlier(d: dt.date) -> dt.date:
    """The same date one calendar year earlier; 29 February becomes 28 February."""
    try:
        return d.replace(year=d.year - 1)
    except ValueError:
        return d.replace(year=d.year - 1, day=28)


def period_bounds(week_ends: DataFrame, horizons=PANEL_HORIZONS, as_of: str = "as_of") -> DataFrame:
    """Current and prior-year bounds for each (as-of, N); rows with a NULL week end are dropped."""
    return (
        week_ends.where(F.col("week_end").isNotNull())
        .select(as_of, "week_end", F.explode(F.array(*[F.lit(n) for n in horizons])).alias("N"))
        .select(
            F.col(as_of),
            F.col("N").cast("smallint").alias("N"),
            F.date_sub(F.col("week_end"), F.col("N") * 7 - 1).alias("curr_start"),
            F.col("week_end").alias("curr_end"),
        )
        .withColumns({
            "prev_start": F.add_months(F.col("curr_start"), -12),
            "prev_end": F.add_months(F.col("curr_end"), -12),
        })
    )


def _collect_bounds(bounds: DataFrame) -> list:
    return bounds.select("as_of", "N", "curr_start", "curr_end", "prev_start", "prev_end").collect()


def customer_days(txns: DataFrame, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """One row per (cust_key, txn_date): amount in cents (NULL when all NULL) and row count `txn_rows`.

    NULL customers and dates are dropped; `lo`/`hi` bound the dates scanned.
    """
    f = txns.where(F.col("cust_key").isNotNull() & F.col("txn_date").isNotNull())
    if lo is not None:
        f = f.where(F.col("txn_date") >= F.lit(lo))
    if hi is not None:
        f = f.where(F.col("txn_date") <= F.lit(hi))
    # Amounts are summed as whole cents in a long: exact for decimal(10,2) and
    # kept in the fixed-width fast path of the hash aggregate.
    cents = (F.col("txn_amt") * 100).cast("long")
    return f.groupBy("cust_key", "txn_date").agg(
        F.sum(cents).alias("amt_cents"), F.count(F.lit(1)).alias("txn_rows")
    )


def panel_for_bounds(txns: DataFrame, bounds: DataFrame) -> DataFrame:
    """Panel rows for every (as_of, N) in `bounds` (from `period_bounds`).

    Columns: as_of, cust_key, N, last_day_of_curr_wk, total_spent_amt,
    total_active_days, total_txn_cnt. A customer's rows follow each other in one
    partition.
    """
    spark = txns.sparkSession
    rows = sorted(_collect_bounds(bounds), key=lambda b: (b["as_of"], b["N"]))
    if not rows:
        return spark.createDataFrame([], (
            "as_of date, cust_key string, N smallint, last_day_of_curr_wk date, "
            "total_spent_amt decimal(20,2), total_active_days int, total_txn_cnt int"
        ))
    lo = min(min(b["curr_start"], b["prev_start"]) for b in rows)
    hi = max(max(b["curr_end"], b["prev_end"]) for b in rows)
    # Customer-days are few per customer (at most one per calendar day, however
    # many rows a customer holds), so clustering them by customer is skew-safe.
    days = customer_days(txns, lo, hi).repartition("cust_key").sortWithinPartitions("cust_key")
    found = days.mapInArrow(_panel_rows(rows, lo, hi), (
        "as_of date, cust_key string, N smallint, last_day_of_curr_wk date, "
        "spent_cents bigint, total_active_days int, total_txn_cnt int"
    ))
    spent = (F.col("spent_cents").cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("total_spent_amt")
    return found.select("as_of", "cust_key", "N", "last_day_of_curr_wk", spent, "total_active_days", "total_txn_cnt")


def _whole_customers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows, sorted by customer, in tables that split no customer, with the place of each customer's first row."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = (pa.concat_tables([rest, table]) if rest is not None else table).combine_chunks()
        if not table.num_rows:
            continue
        keys = table["cust_key"].to_numpy()
        firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        if len(firsts) > 1:
            yield table.slice(0, firsts[-1]), firsts[:-1]
        rest = table.slice(firsts[-1])
    if rest is not None:
        yield rest, np.array([0])


def _panel_rows(bounds: list, lo: dt.date, hi: dt.date) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from customer-days, sorted by customer, to the panel rows of all `bounds`, which lie from `lo` to `hi`.

    A customer has a row where both periods hold a day. Spend is in cents, NULL when all its amounts are.
    """
    start, end, prev_start, prev_end = (
        np.array([(b[name] - lo).days + last for b in bounds])
        for name, last in (("curr_start", 0), ("curr_end", 1), ("prev_start", 0), ("prev_end", 1))
    )
    as_of, week_end = (pa.array([b[name] for b in bounds], pa.date32()) for name in ("as_of", "curr_end"))
    horizon = pa.array([b["N"] for b in bounds], pa.int16())
    width, first_day = (hi - lo).days + 2, (lo - dt.date(1970, 1, 1)).days
    at_once = max(1, CELLS_AT_ONCE // max(width, len(bounds)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, firsts in _whole_customers(batches):
            ends = np.append(firsts[1:], table.num_rows)
            for k in range(0, len(firsts), at_once):
                own, lengths = firsts[k : k + at_once], (ends - firsts)[k : k + at_once]
                part = table.slice(own[0], lengths.sum())
                customer = np.repeat(np.arange(len(own)), lengths)
                day = part["txn_date"].cast(pa.int32()).to_numpy() - first_day + 1
                cents = part["amt_cents"]
                # Column d has the totals of the days before day d.
                totals = np.zeros((4, len(own), width), np.int64)
                totals[:, customer, day] = cents.fill_null(0), cents.is_valid(), np.ones(len(day)), part["txn_rows"]
                totals.cumsum(axis=2, out=totals)
                spent, known, active, txns = totals[:, :, end] - totals[:, :, start]
                before = totals[2][:, prev_end] - totals[2][:, prev_start]
                who, which = np.nonzero((active > 0) & (before > 0))
                yield pa.RecordBatch.from_arrays([
                    as_of.take(pa.array(which)),
                    part["cust_key"].combine_chunks().take(pa.array(own[who] - own[0])),
                    horizon.take(pa.array(which)),
                    week_end.take(pa.array(which)),
                    pa.array(spent[who, which], mask=known[who, which] == 0),
                    pa.array(active[who, which].astype(np.int32)),
                    pa.array(txns[who, which].astype(np.int32)),
                ], ["as_of", "cust_key", "N", "last_day_of_curr_wk", "spent_cents", "total_active_days", "total_txn_cnt"])

    return rows


def active_set_changes(panel: DataFrame, dates: DataFrame, days: int = 7) -> DataFrame:
    """Customers in just one of two active sets: that of an as_of in `dates`, and that of the date `days` days before.

    `panel` comes from `panel_for_bounds`, for one horizon. As it keeps a customer's rows together, the sets are compared
    customer by customer: no task gathers more, and only changes leave it.
    """
    compared = np.array(sorted((r["as_of"] - dt.date(1970, 1, 1)).days for r in dates.select("as_of").distinct().collect()), np.int64)

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, firsts in _whole_customers(batches):
            customer = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, table.num_rows)))
            day = table["as_of"].cast(pa.int32()).to_numpy()
            later, earlier = (
                customer[known] * len(compared) + np.searchsorted(compared, on[known])
                for on, known in ((on, np.isin(on, compared)) for on in (day, day + days))
            )
            for change, found in (("entered", np.setdiff1d(later, earlier)), ("left", np.setdiff1d(earlier, later))):
                if len(found):
                    who, which = np.divmod(found, len(compared))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(compared[which].astype(np.int32)).cast(pa.date32()),
                        table["cust_key"].combine_chunks().take(pa.array(firsts[who])),
                        pa.array([change] * len(found)),
                    ], ["as_of", "cust_key", "change"])

    return panel.select("as_of", "cust_key").mapInArrow(changes, "as_of date, cust_key string, change string")


def single_date_bounds(spark: SparkSession, week_end: dt.date, horizons=PANEL_HORIZONS, as_of: dt.date | None = None) -> DataFrame:
    """Bounds for one resolved week end, computed on the driver (a handful of rows)."""
    rows = []
    for n in horizons:
        start = week_end - dt.timedelta(days=7 * n - 1)
        rows.append((as_of or week_end, n, start, week_end, year_earlier(start), year_earlier(week_end)))
    return spark.createDataFrame(
        rows, "as_of date, N smallint, curr_start date, curr_end date, prev_start date, prev_end date"
    )


def periodic_panel(txns: DataFrame, week_end: dt.date, horizons=PANEL_HORIZONS) -> DataFrame:
    """The panel for one resolved week end, in the gold panel's columns."""
    bounds = single_date_bounds(txns.sparkSession, week_end, horizons)
    return panel_for_bounds(txns, bounds).drop("as_of")


def dormant_customers(txns: DataFrame, week_end: dt.date, weeks: int = 52) -> DataFrame:
    """Customers with transactions in the prior period of horizon `weeks` and none in its current one."""
    curr_start = week_end - dt.timedelta(days=7 * weeks - 1)
    prev_start, prev_end = year_earlier(curr_start), year_earlier(week_end)
    f = txns.where(
        F.col("cust_key").isNotNull() & F.col("txn_date").isNotNull() & (F.col("txn_date") <= F.lit(week_end))
    )
    in_prev = F.col("txn_date").between(F.lit(prev_start), F.lit(prev_end))
    in_curr = F.col("txn_date").between(F.lit(curr_start), F.lit(week_end))
    agg = f.groupBy("cust_key").agg(
        F.count_if(in_prev).alias("prior_txns"),
        F.sum(F.when(in_prev, F.col("txn_amt"))).alias("prior_spend"),
        F.count_if(in_curr).alias("curr_txns"),
        F.max("txn_date").alias("last_txn"),
    )
    return agg.where((F.col("prior_txns") > 0) & (F.col("curr_txns") == 0)).select(
        "cust_key",
        F.col("prior_txns").cast("bigint").alias("prior_txns"),
        F.col("prior_spend").cast("decimal(20,2)").alias("prior_spend"),
        "last_txn",
    )
