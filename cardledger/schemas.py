"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# Raw feed as delivered: every source value is text, arrival columns typed.
RAW_FEED = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("txn_date", T.StringType()),
    T.StructField("post_date", T.StringType()),
    T.StructField("txn_amt", T.StringType()),
    T.StructField("txn_desc", T.StringType()),
    T.StructField("cust_key", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("src_file", T.StringType()),
])

# Columns of a delivered feed file, in their order.
DELIVERED = T.StructType(RAW_FEED.fields[:6])

RAW_TEXT_COLUMNS = ["txn_id", "txn_date", "post_date", "txn_amt", "txn_desc", "cust_key"]

# Bronze: typed feed rows that passed validation.
BRONZE = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("post_date", T.DateType()),
    T.StructField("txn_amt", T.DecimalType(10, 2)),
    T.StructField("txn_desc", T.StringType()),
    T.StructField("cust_key", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("src_file", T.StringType()),
])

QUARANTINE = T.StructType(RAW_FEED.fields + [T.StructField("reason", T.StringType())])

SILVER_COLUMNS = ["txn_id", "txn_date", "post_date", "txn_amt", "desc_cleaned", "cust_key"]

GOLD_TXN = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("post_date", T.DateType()),
    T.StructField("delay", T.IntegerType()),
    T.StructField("txn_amt", T.DecimalType(10, 2)),
    T.StructField("txn_desc", T.StringType()),
    T.StructField("cust_key", T.StringType()),
])

RULES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("pattern", T.StringType()),
])

CALENDAR = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("is_nonworking", T.StringType()),
])

PANEL = T.StructType([
    T.StructField("cust_key", T.StringType()),
    T.StructField("N", T.ShortType()),
    T.StructField("last_day_of_curr_wk", T.DateType()),
    T.StructField("total_spent_amt", T.DecimalType(20, 2)),
    T.StructField("total_active_days", T.IntegerType()),
    T.StructField("total_txn_cnt", T.IntegerType()),
])

# Horizons of the periodic panel, in weeks.
PANEL_HORIZONS = (4, 9, 13, 26, 52)

# Declared widths of the fixed-width text columns of the transaction table.
DECLARED_WIDTHS = {"txn_id": 36, "txn_desc": 100, "cust_key": 16}
