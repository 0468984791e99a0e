"""CSV readers: declared schemas bound by position, CRLF line ends, kept spaces."""

from __future__ import annotations

import datetime as dt
import os

from cardledger import schemas
from cardledger.operators import ingest
from cardledger.plans import catalog
from cardledger.sources.feed import read_csv_inferred, read_csv_raw, read_csv_typed, write_csv_landing
from cardledger.streaming.feed import read_feed_stream
from tests.conftest import data_dir

# A delivery made up for the test: CRLF line ends, header names unlike the
# table's, a description with trailing spaces and a rule starting with a space.
FEED = (
    "payment,made on,booked on,euros,shop,payer\r\n"
    "0A1B2C3D-0000-4000-8000-00000000000A,2022-06-08,2022-06-09,17.3,TEA HOUSE 12  ,CUST000000000001\r\n"
    "0A1B2C3D-0000-4000-8000-00000000000B,2022-06-31,2022-07-01,1.5,  LEADING,CUST000000000002\r\n"
    "0A1B2C3D-0000-4000-8000-00000000000C,,2022-07-04,12,,\r\n"
)
RULES = "rule,order,deletes\ntill_number,3, TILL [0-9]+$\n"

RAW6 = schemas.RAW_FEED.fields[:6]


def write(path, text):
    with open(path, "w", newline="") as f:
        f.write(text)


def test_typed_read_binds_by_position_and_keeps_spaces(spark, scratch):
    from pyspark.sql.types import StructType

    write(os.path.join(scratch, "data.csv"), FEED)
    df = read_csv_typed(spark, scratch, StructType(RAW6))
    rows = sorted(df.collect(), key=lambda r: r["txn_id"])
    assert df.columns == [f.name for f in RAW6]
    assert rows[0]["txn_desc"] == "TEA HOUSE 12  " and rows[1]["txn_desc"] == "  LEADING"
    assert rows[2]["txn_date"] is None and rows[2]["cust_key"] is None
    typed = ingest.accepted_rows(df.selectExpr("*", "timestamp'2019-03-01 00:00:00' AS landed_at",
                                               "'data.csv' AS src_file"))
    got = {r["txn_id"][-1]: r for r in typed.collect()}
    assert got["A"]["txn_date"] == dt.date(2022, 6, 8) and str(got["A"]["txn_amt"]) == "17.30"
    assert got["A"]["txn_desc"] == "TEA HOUSE 12"
    assert got["B"]["txn_date"] is None and str(got["B"]["txn_amt"]) == "1.50"


def test_rules_file_keeps_the_leading_space(spark, scratch):
    write(os.path.join(scratch, "rules.csv"), RULES)
    rules = read_csv_typed(spark, scratch, schemas.RULES).collect()
    assert rules[0]["pattern"] == " TILL [0-9]+$" and rules[0]["priority"] == 3


def test_inferred_and_raw_reads(spark, scratch):
    write(os.path.join(scratch, "data.csv"), FEED)
    inferred = read_csv_inferred(spark, scratch)
    assert inferred.columns[0] == "payment" and inferred.count() == 3
    raw = read_csv_raw(spark, scratch)
    assert raw.columns[:2] == ["_c0", "_c1"] and raw.count() == 4


def test_feed_round_trips_through_csv(spark):
    root = data_dir("odd")
    back = catalog.feed_csv_round_trip(spark, root)
    orig = spark.read.parquet(f"{root}/card_txns.parquet")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_streamed_csv_keeps_nulls_apart_from_text(spark, scratch):
    orig = spark.read.parquet(f"{data_dir('odd')}/card_txns.parquet")
    write_csv_landing(orig, f"{scratch}/landing")
    feed = read_feed_stream(spark, f"{scratch}/landing", fmt="csv")
    sink = feed.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/progress")
    sink.trigger(availableNow=True).start(f"{scratch}/out").awaitTermination()
    back = spark.read.parquet(f"{scratch}/out")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_calendar_rebuilds_from_its_holidays(spark):
    root = data_dir("sf0.01")
    rebuilt = catalog.rebuild_work_calendar(spark, root)
    stored = spark.read.parquet(f"{root}/work_calendar.parquet").select("day", "is_nonworking")
    assert rebuilt.exceptAll(stored).count() == 0 and stored.exceptAll(rebuilt).count() == 0
