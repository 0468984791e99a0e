"""Aggregate reports over the feed, the current transactions and silver.

Every report is one or two hash aggregates with map-side partial aggregation,
so a customer or merchant holding a large share of the rows sends at most one
partial row per task to the shuffle. Global totals are scalar subqueries, never
a window without a partition, and top-k uses Spark's distributed take-ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import iso_date_or_null, is_plain_decimal, merchant_name
from cardledger.functions.parsing import amount_or_null
from cardledger.operators.calendar import CalendarSpan
from cardledger.operators.ingest import rejection_reason
from cardledger.schemas import DECLARED_WIDTHS, RAW_TEXT_COLUMNS


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def month_of(c: str = "txn_date") -> Column:
    return F.trunc(F.col(c), "month")


def _dec(c: Column) -> Column:
    return c.cast("decimal(20,2)")


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(_dec(c), F.lit(0).cast("decimal(20,2)"))


def ranked(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first `n` rows in `order` with a 1-based rank (distributed top-k, then n rows numbered)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---- feed-level reports -------------------------------------------------


def raw_row_count(raw: DataFrame) -> DataFrame:
    """Rows, distinct landing files and distinct ids, each from its own aggregate."""
    files = raw.groupBy("src_file").agg(F.count(F.lit(1)).alias("n"))
    ids = raw.groupBy("txn_id").agg(F.lit(1).alias("one"))
    return raw.sparkSession.range(1).select(
        files.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).scalar().alias("rows"),
        files.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("files"),
        ids.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("txn_ids"),
    )


def _value_counts(columns: list[str]) -> list[Column]:
    """Per text column: non-NULL values, those that read as dates and as decimals, and the longest in characters."""
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__nn"),
            F.count_if(iso_date_or_null(c).isNotNull()).alias(f"{c}__date"),
            F.count_if(is_plain_decimal(c)).alias(f"{c}__dec"),
            F.max(F.char_length(c)).alias(f"{c}__max"),
        ]
    return aggs


def _suggested(non_null: Column, dates: Column, decimals: Column) -> Column:
    """The type that fits all values of a column."""
    some = non_null > 0
    return F.when(some & (dates == non_null), "date").when(some & (decimals == non_null), "decimal").otherwise("string")


def delivery_profile(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Per delivered file and column: header text, rows, how full and how wide the column is, and a type that fits it.

    `rows` has the text columns in the files' order and `src_file`; `headers` has one row per file: (src_file, names).
    A file with nothing but a header has 0 rows.
    """
    columns = [c for c in rows.columns if c not in ("arrived", "src_file")]
    totals = rows.groupBy("src_file").agg(F.count("*").alias("rows"), *_value_counts(columns))

    def number(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    profile = [
        F.struct(
            F.lit(at + 1).alias("position"), F.get("names", F.lit(at)).alias("column_name"), number("rows").alias("rows"),
            number(f"{c}__nn").alias("non_null"), F.col(f"{c}__max").cast("int").alias("max_chars"),
            _suggested(*[number(f"{c}__{kind}") for kind in ("nn", "date", "dec")]).alias("suggested"),
        )
        for at, c in enumerate(columns)
    ]
    return headers.join(totals, "src_file", "left").select("src_file", F.inline(F.array(*profile)))


def infer_raw_types(raw: DataFrame) -> DataFrame:
    """Per raw text column: counts of values that read as dates or decimals, and the longest."""
    totals = raw.agg(*_value_counts(RAW_TEXT_COLUMNS))
    rows = []
    for c in RAW_TEXT_COLUMNS:
        nn, d, dec = F.col(f"{c}__nn"), F.col(f"{c}__date"), F.col(f"{c}__dec")
        rows.append(F.struct(
            F.lit(c).alias("column_name"),
            nn.cast("bigint").alias("non_null"),
            d.cast("bigint").alias("date_ok"),
            dec.cast("bigint").alias("decimal_ok"),
            F.col(f"{c}__max").cast("int").alias("max_chars"),
            _suggested(nn, d, dec).alias("suggested"),
        ))
    return totals.select(F.inline(F.array(*rows)))


def max_field_lengths(bronze: DataFrame) -> DataFrame:
    """Longest stored value of each bronze text column, beside its declared width."""
    cols = ["txn_id", "txn_desc", "cust_key", "src_file"]
    totals = bronze.agg(*[F.max(F.char_length(c)).alias(c) for c in cols])
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).cast("int").alias("max_chars"),
            F.lit(DECLARED_WIDTHS.get(c)).cast("int").alias("declared"),
        )
        for c in cols
    ]
    return totals.select(F.inline(F.array(*rows)))


def validation_summary(raw: DataFrame) -> DataFrame:
    """Per landing file: rows, rejects, and accepted rows with unreadable values or no customer."""
    ok = rejection_reason(raw).isNull()

    def unreadable(c: str, parsed: Column) -> Column:
        return F.count_if(ok & F.col(c).isNotNull() & parsed.isNull())

    return raw.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~ok).alias("rejected"),
        unreadable("txn_date", iso_date_or_null("txn_date")).alias("bad_txn_date"),
        unreadable("post_date", iso_date_or_null("post_date")).alias("bad_post_date"),
        unreadable("txn_amt", amount_or_null("txn_amt")).alias("bad_amount"),
        F.count_if(ok & F.col("cust_key").isNull()).alias("null_cust"),
    ).select(
        "src_file", *[F.col(c).cast("bigint").alias(c) for c in
                      ["rows", "rejected", "bad_txn_date", "bad_post_date", "bad_amount", "null_cust"]]
    )


def file_arrival_profile(raw: DataFrame) -> DataFrame:
    """Per landing file: rows, range of readable transaction dates, and rows landed over 30 days late."""
    d = iso_date_or_null("txn_date")
    late = F.datediff(utc_date("landed_at"), d) > 30
    return raw.groupBy("src_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min(d).alias("min_txn_date"),
        F.max(d).alias("max_txn_date"),
        F.count_if(F.coalesce(late, F.lit(False))).cast("bigint").alias("late_rows"),
    )


def late_arrival_report(bronze: DataFrame) -> DataFrame:
    """Per landing month: accepted rows with a date, those over 30 days late, and the largest lag."""
    landed = utc_date("landed_at")
    lag = F.datediff(landed, F.col("txn_date"))
    return (
        bronze.where(F.col("txn_date").isNotNull())
        .groupBy(F.trunc(landed, "month").alias("landed_month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(lag > 30).cast("bigint").alias("late_rows"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )


def late_rows(bronze: DataFrame, days: int = 30) -> DataFrame:
    """Accepted rows with a readable date that landed more than `days` after it."""
    lag = F.datediff(utc_date("landed_at"), F.col("txn_date"))
    return bronze.where(F.col("txn_date").isNotNull() & (lag > days)).select(
        "txn_id", "txn_date", "landed_at", lag.cast("int").alias("lag_days"), "src_file"
    )


def duplicate_txn_report(raw: DataFrame) -> DataFrame:
    """Ids delivered more than once, classified as exact repeats, re-sends or corrections.

    Level one collapses copies (same id and landing time are identical rows);
    level two counts landings and distinct versions per id.
    """
    version = F.struct(*[F.col(c) for c in ["txn_date", "post_date", "txn_amt", "txn_desc", "cust_key"]])
    landings = raw.groupBy("txn_id", "landed_at").agg(
        F.count(F.lit(1)).alias("n"), F.max(version).alias("v")
    )
    per_id = landings.groupBy("txn_id").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).cast("bigint").alias("landings"),
        F.count_distinct("v").cast("bigint").alias("versions"),
    )
    return per_id.where(F.col("deliveries") > 1).withColumn(
        "kind",
        F.when(F.col("versions") > 1, "correction").when(F.col("landings") > 1, "resend").otherwise("repeat"),
    )


def correction_history(raw: DataFrame) -> DataFrame:
    """Ids whose first and latest delivered versions differ, naming the changed fields."""
    fields = ["txn_date", "post_date", "txn_amt", "txn_desc", "cust_key"]
    v = F.struct(*[F.col(c) for c in fields])
    per_id = raw.groupBy("txn_id").agg(
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("latest_landed"),
        F.min_by(v, "landed_at").alias("a"),
        F.max_by(v, "landed_at").alias("b"),
    )
    changed = F.filter(
        F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in fields]),
        lambda x: x.isNotNull(),
    )
    return per_id.select("txn_id", "first_landed", "latest_landed", changed.alias("changed")).where(
        F.size("changed") > 0
    )


# ---- transaction-level reports ------------------------------------------


def refund_summary(current: DataFrame) -> DataFrame:
    f = current.where(
        F.col("cust_key").isNotNull() & F.col("txn_date").isNotNull() & (F.col("txn_amt") < 0)
    )
    return f.groupBy("cust_key", month_of().alias("txn_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("refunds"),
        _dec(F.sum("txn_amt")).alias("refund_amt"),
    )


def daily_totals(current: DataFrame) -> DataFrame:
    """Per transaction date: rows, distinct customers, spend, refunds and NULL amounts."""
    amt = F.col("txn_amt")
    per_cust = current.where(F.col("txn_date").isNotNull()).groupBy("txn_date", "cust_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(amt > 0, amt)).alias("pos"),
        F.sum(F.when(amt < 0, amt)).alias("neg"),
        F.count_if(amt.isNull()).alias("nulls"),
    )
    return totals_by_day(per_cust)


def totals_by_day(per_cust: DataFrame) -> DataFrame:
    """Daily totals from one row per date and customer; a date whose rows have all gone (n = 0) has 0 `txns`."""
    return per_cust.groupBy("txn_date").agg(
        F.sum("n").cast("bigint").alias("txns"),
        F.count(F.when(F.col("n") > 0, F.col("cust_key"))).cast("bigint").alias("customers"),
        _zero_if_null(F.sum("pos")).alias("spend"),
        _zero_if_null(F.sum("neg")).alias("refunds"),
        F.sum("nulls").cast("bigint").alias("null_amounts"),
    )


def compare_daily_totals(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Both sides' transactions and spend for each day that either holds, and whether all their totals agree."""
    sides = [
        totals.select("txn_date", F.struct("txns", "customers", "spend", "refunds", "null_amounts").alias(side))
        for side, totals in (("batch", batch), ("stream", stream))
    ]
    return sides[0].join(sides[1], "txn_date", "full").select(
        "txn_date",
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("txns", "spend") for side in ("batch", "stream")],
        F.col("batch").eqNullSafe(F.col("stream")).alias("agree"),
    )


def calendar_day_gaps(current: DataFrame) -> DataFrame:
    f = current.where(F.col("txn_date").isNotNull() & F.col("post_date").isNotNull())
    return f.groupBy(F.datediff("post_date", "txn_date").cast("int").alias("gap")).agg(
        F.count(F.lit(1)).cast("bigint").alias("txns"), _dec(F.sum("txn_amt")).alias("amount")
    )


def customer_row_share(current: DataFrame, n: int = 20) -> DataFrame:
    """The `n` customers with the most rows and their share of all rows (NULL is one group)."""
    per_cust = current.groupBy("cust_key").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    total = per_cust.agg(F.sum("rows")).scalar()
    top = ranked(per_cust, n, [F.col("rows").desc(), F.col("cust_key").asc_nulls_first()])
    return top.select("rank", "cust_key", "rows", (F.col("rows") / total).cast("double").alias("share"))


def customer_activity_span(current: DataFrame) -> DataFrame:
    days = current.where(F.col("cust_key").isNotNull()).groupBy("cust_key", "txn_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("txn_amt").alias("amt")
    )
    return days.groupBy("cust_key").agg(
        F.min("txn_date").alias("first_txn"),
        F.max("txn_date").alias("last_txn"),
        F.sum("n").cast("bigint").alias("txns"),
        F.count("txn_date").cast("bigint").alias("active_days"),
        _dec(F.sum("amt")).alias("spend"),
    )


def customer_yoy_spend(current: DataFrame, year_a: int = 2023, year_b: int = 2024) -> DataFrame:
    y = F.year("txn_date")
    f = current.where(F.col("cust_key").isNotNull() & y.isin(year_a, year_b))
    agg = f.groupBy("cust_key").agg(
        _zero_if_null(F.sum(F.when(y == year_a, F.col("txn_amt")))).alias(f"spend_{year_a}"),
        _zero_if_null(F.sum(F.when(y == year_b, F.col("txn_amt")))).alias(f"spend_{year_b}"),
    )
    return agg.withColumn(
        "change", (F.col(f"spend_{year_b}") - F.col(f"spend_{year_a}")).cast("decimal(21,2)")
    )


def weekly_customer_spend(current: DataFrame, span: CalendarSpan) -> DataFrame:
    """Per customer and calendar week: rows, active days and spend.

    Weeks are date arithmetic from the calendar's first Monday (the calendar is
    whole weeks without gaps), so no join to the calendar is needed.
    """
    first, last = F.lit(span.first_day), F.lit(span.last_day)
    f = current.where(F.col("cust_key").isNotNull() & F.col("txn_date").between(first, last))
    days = f.groupBy("cust_key", "txn_date").agg(F.count(F.lit(1)).alias("n"), F.sum("txn_amt").alias("amt"))
    wk = (F.floor(F.datediff("txn_date", first) / 7) + 1).cast("int")
    return (
        days.groupBy("cust_key", wk.alias("wk"))
        .agg(
            F.sum("n").cast("bigint").alias("txns"),
            F.count(F.lit(1)).cast("int").alias("active_days"),
            _dec(F.sum("amt")).alias("spend"),
        )
        .select(
            "cust_key",
            F.col("wk").cast("smallint").alias("wk_seq"),
            F.date_add(first, F.col("wk") * 7 - 1).alias("week_end"),
            "txns",
            "active_days",
            "spend",
        )
    )


def approx_customers_per_week(current: DataFrame, span: CalendarSpan, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per calendar week."""
    first, last = F.lit(span.first_day), F.lit(span.last_day)
    f = current.where(F.col("cust_key").isNotNull() & F.col("txn_date").between(first, last))
    wk = (F.floor(F.datediff("txn_date", first) / 7) + 1).cast("int")
    return f.groupBy(wk.alias("wk")).agg(F.approx_count_distinct("cust_key", rsd).alias("est")).select(
        F.col("wk").cast("smallint").alias("wk_seq"),
        F.date_add(first, F.col("wk") * 7 - 1).alias("week_end"),
        F.col("est").cast("double").alias("customers_est"),
    )


# ---- silver / delayed reports ------------------------------------------


def with_merchant(silver: DataFrame) -> DataFrame:
    """Silver with the merchant that its cleaned description names, NULL where it names none.

    As a generated column it is computed once per row; a filter on a plain column would clean each description again.
    """
    return silver.select("*", F.explode(F.array(merchant_name("desc_cleaned"))).alias("merchant"))


def merchant_monthly_spend(silver: DataFrame) -> DataFrame:
    f = with_merchant(silver.where(F.col("txn_date").isNotNull())).where(F.col("merchant").isNotNull())
    return f.groupBy("merchant", month_of().alias("txn_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("txns"),
        F.count_distinct("cust_key").cast("bigint").alias("customers"),
        _dec(F.sum("txn_amt")).alias("spend"),
    )


def top_merchants_by_spend(silver: DataFrame, year: int = 2024, n: int = 20) -> DataFrame:
    f = with_merchant(silver.where(F.year("txn_date") == year)).where(F.col("merchant").isNotNull())
    per = f.groupBy("merchant").agg(
        _dec(F.sum("txn_amt")).alias("spend"), F.count(F.lit(1)).cast("bigint").alias("txns")
    ).where(F.col("spend").isNotNull())
    top = ranked(per, n, [F.col("spend").desc(), F.col("merchant").asc()])
    return top.select("rank", "merchant", "spend", "txns")


def approx_top_merchants(silver: DataFrame, year: int = 2024, share: float = 0.01) -> DataFrame:
    """Merchants with at least `share` of the year's rows.

    Counted with one partially-aggregated group-by, whose shuffle carries one row
    per merchant and task; the counts are exact, within any error allowance.
    """
    f = with_merchant(silver.where(F.year("txn_date") == year)).where(F.col("merchant").isNotNull())
    per = f.groupBy("merchant").agg(F.count(F.lit(1)).cast("bigint").alias("txns_est"))
    total = per.agg(F.sum("txns_est")).scalar()
    return per.where(F.col("txns_est") >= total * F.lit(share))


def delay_by_merchant(delayed: DataFrame, min_txns: int = 100) -> DataFrame:
    f = with_merchant(delayed.where(F.col("delay").isNotNull())).where(F.col("merchant").isNotNull())
    agg = f.groupBy("merchant").agg(
        F.count(F.lit(1)).cast("bigint").alias("txns"),
        F.avg("delay").cast("double").alias("avg_delay"),
        F.max("delay").cast("int").alias("max_delay"),
        F.count_if(F.col("delay") < 0).cast("bigint").alias("reversed"),
    )
    return agg.where(F.col("txns") >= min_txns)


def posting_lag_by_weekday(delayed: DataFrame) -> DataFrame:
    f = delayed.where(F.col("delay").isNotNull())
    return f.groupBy((F.weekday("txn_date") + 1).cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).cast("bigint").alias("txns"),
        F.avg("delay").cast("double").alias("avg_delay"),
        F.count_if(F.col("post_date") == F.col("txn_date")).cast("bigint").alias("same_day"),
    )


def delay_distribution(delayed: DataFrame) -> DataFrame:
    f = delayed.where(F.col("txn_date").isNotNull())
    return f.groupBy(month_of().alias("txn_month"), "delay").agg(
        F.count(F.lit(1)).cast("bigint").alias("txns"), _dec(F.sum("txn_amt")).alias("amount")
    )


def approx_delay_percentiles(delayed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of delay per month from a mergeable quantile sketch.

    `accuracy` 10,000 bounds the rank error by n/10,000.
    """
    f = delayed.where(F.col("delay").isNotNull() & F.col("txn_date").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return f.groupBy(month_of().alias("txn_month")).agg(q.alias("q")).select(
        "txn_month",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


# ---- merchants as the card scheme reports them ---------------------------


def customer_spend_by_channel(current: DataFrame, merchants: DataFrame, categories: DataFrame) -> DataFrame:
    """Transactions and spend per customer and merchant category, 'unknown' where no category is known.

    `current` comes shuffled by txn_id from the removal of older versions, so only `merchants` is shuffled for the join.
    """
    codes = merchants.select("txn_id", "category_code")
    known = current.where(F.col("cust_key").isNotNull()).join(codes, "txn_id", "left").join(categories, "category_code", "left")
    return known.groupBy("cust_key", F.coalesce("category", F.lit("unknown")).alias("category")).agg(
        F.count("*").alias("txns"), _dec(F.sum("txn_amt")).alias("spend")
    )


def merchant_directory(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per merchant id: its most usual name, number of spellings, transactions, customers and spend.

    Ties between names go to the first in alphabetical order. Transactions are first counted by merchant, name and
    customer, so a merchant with many of them sends few rows on.
    """
    ids = merchants.where(F.col("merchant_id").isNotNull()).select("txn_id", "merchant_id")
    counts = with_merchant(silver).join(ids, "txn_id").groupBy("merchant_id", F.col("merchant").alias("spelling"), "cust_key").agg(
        F.count("*").alias("n"), F.sum("txn_amt").alias("amt")
    )
    totals = counts.groupBy("merchant_id").agg(
        F.count_distinct("spelling").alias("spellings"), F.sum("n").alias("txns"),
        F.count_distinct("cust_key").alias("customers"), _dec(F.sum("amt")).alias("spend"),
    )
    usual = counts.where(F.col("spelling").isNotNull()).groupBy("merchant_id", "spelling").agg(F.sum("n").alias("n"))
    names = usual.groupBy("merchant_id").agg(F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("name"))
    return totals.join(names, "merchant_id", "left").select("merchant_id", "name", "spellings", "txns", "customers", "spend")
