"""Streaming jobs over landing files built in the test, with a stop and restart."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cardledger import schemas
from cardledger.functions import short_txn_id
from cardledger.operators import ingest, reports
from cardledger.operators.calendar import build_calendar, validate_calendar
from cardledger.operators.rules import Rule
from cardledger.plans import catalog
from cardledger.streaming import feed
from tests.conftest import data_dir

TS = dt.datetime
# Feed rows made up for the test: a correction, an exact repeat, a re-send, a reject
# and a late arrival; txn ids are well-formed but invented.
ID_A = "AAAAAAAA-0000-4000-8000-000000000001"
ID_B = "BBBBBBBB-0000-4000-8000-000000000002"
ID_C = "CCCCCCCC-0000-4000-8000-000000000003"
WAVE1 = [
    (ID_A, "2024-03-04", "2024-03-05", "10.00", "SHOP GBR", "C1", TS(2024, 3, 5, 1), "f1"),
    (ID_B, "2024-03-04", "2024-03-04", "-5.00", "CAFE  IRL", "C2", TS(2024, 3, 5, 2), "f1"),
    (ID_B, "2024-03-04", "2024-03-04", "-5.00", "CAFE  IRL", "C2", TS(2024, 3, 5, 2), "f1"),
    ("not-an-id", "2024-03-04", "2024-03-04", "1.00", "X", "C3", TS(2024, 3, 5, 3), "f1"),
]
WAVE2 = [
    (ID_A, "2024-03-06", "2024-03-07", "12.00", "SHOP GBR", "C1", TS(2024, 3, 8, 1), "f2"),
    (ID_C, "2024-01-02", "2024-01-03", "7.00", "LATE", "C1", TS(2024, 3, 8, 2), "f2"),
    (ID_B, "2024-03-04", "2024-03-04", "-5.00", "CAFE  IRL", "C2", TS(2024, 3, 8, 3), "f2"),
]
RULES = [Rule("country", 90, r" (GBR|IRL) *$")]
# A gold row from before the stream whose id never arrives; it must survive compactions.
ID_D = "DDDDDDDD-0000-4000-8000-000000000004"
START = [(ID_D, dt.date(2023, 1, 2), dt.date(2023, 1, 3), 1, Decimal("3.00"), "KEPT", "C9"),
         (ID_A, dt.date(2023, 1, 2), dt.date(2023, 1, 3), 1, Decimal("1.00"), "OLD", "C1")]


def land(spark, rows, path):
    spark.createDataFrame(rows, schemas.RAW_FEED).coalesce(1).write.parquet(path)


def test_streams_survive_restart_and_match_batch(spark, scratch):
    calendar = build_calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 3, 31))
    span = validate_calendar(calendar)
    landing = f"{scratch}/landing"

    START_DF = spark.createDataFrame(START, schemas.GOLD_TXN)

    def run_all():
        stream = feed.read_feed_stream(spark, f"{landing}/*", files_per_batch=1)
        for q in (
            feed.start_ingest(stream, f"{scratch}/bronze", f"{scratch}/ck1"),
            feed.start_gold_upserts(stream, RULES, calendar, span, f"{scratch}/gold", f"{scratch}/ck2",
                                    start=START_DF, compact_every=2),
            feed.start_stored_totals(stream, f"{scratch}/totals", f"{scratch}/ck3", compact_every=2),
            feed.start_late_alerts(stream, f"{scratch}/alerts", f"{scratch}/ck4"),
            feed.start_version_log(stream, f"{scratch}/log", f"{scratch}/ck5"),
        ):
            q.awaitTermination()

    land(spark, WAVE1, f"{landing}/w1")
    run_all()
    land(spark, WAVE2, f"{landing}/w2")
    run_all()
    run_all()  # a restart with nothing new changes nothing

    raw = spark.createDataFrame(WAVE1 + WAVE2, schemas.RAW_FEED)
    bronze = feed.read_ingested_bronze(spark, f"{scratch}/bronze")
    assert sorted(map(tuple, bronze.collect()), key=repr) == sorted(
        map(tuple, ingest.accepted_rows(raw).collect()), key=repr)
    assert feed.read_ingested_quarantine(spark, f"{scratch}/bronze").count() == 1

    gold = {r["txn_id"]: r for r in feed.gold_view(spark, spark.createDataFrame(START, schemas.GOLD_TXN),
                                                    f"{scratch}/gold").collect()}
    assert set(gold) == {ID_A, ID_B, ID_C, ID_D}
    assert gold[ID_D]["txn_desc"] == "KEPT"
    assert gold[ID_A]["txn_amt"] == Decimal("12.00") and gold[ID_A]["txn_desc"] == "SHOP"
    assert gold[ID_B]["txn_desc"] == "CAFE "

    totals = sorted(map(tuple, feed.stored_totals(spark, f"{scratch}/totals").collect()))
    expected = sorted(map(tuple, reports.daily_totals(ingest.current_transactions(raw)).collect()))
    assert totals == expected
    from_log = sorted(map(tuple, feed.daily_totals_from_versions(spark, f"{scratch}/log").collect()))
    assert from_log == expected

    alerts = spark.read.parquet(f"{scratch}/alerts")
    assert [r["txn_id"] for r in alerts.collect()] == [ID_C]


def test_older_version_never_replaces_newer(spark, scratch):
    calendar = build_calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 3, 31))
    span = validate_calendar(calendar)
    landing = f"{scratch}/landing"
    # The newer version lands first, the older one later.
    land(spark, [WAVE2[0]], f"{landing}/w1")
    land(spark, [WAVE1[0]], f"{landing}/w2")
    stream = feed.read_feed_stream(spark, f"{landing}/*", files_per_batch=1)
    feed.start_gold_upserts(stream, RULES, calendar, span, f"{scratch}/v", f"{scratch}/ck",
                            compact_every=1).awaitTermination()
    row = feed.gold_view(spark, None, f"{scratch}/v").collect()[0]
    assert row["txn_amt"] == Decimal("12.00")


def test_spend_in_time_is_the_same_in_one_batch_and_in_many(spark, scratch):
    # Feed rows made up for the test. The second has a date in the future, which must not close earlier days; the
    # fourth lands more than 30 days after its date.
    def row(k, day, amt, landed):
        return (f"EEEEEEEE-0000-4000-8000-{k:012d}", day, day, amt, "SHOP", "C1", landed, "f")

    rows = [row(1, "2024-01-01", "5.00", TS(2024, 1, 2)), row(2, "2029-03-31", "1.00", TS(2024, 1, 2)),
            row(3, "2024-01-01", "2.00", TS(2024, 1, 31)), row(4, "2024-01-01", "7.00", TS(2024, 2, 1))]
    for name, waves in {"one": [rows], "many": [[r] for r in rows]}.items():
        for k, wave in enumerate(waves):
            land(spark, wave, f"{scratch}/{name}/w{k}")
            stream = feed.read_feed_stream(spark, f"{scratch}/{name}/*", files_per_batch=1)
            feed.start_spend_in_time(stream, f"{scratch}/{name}-spend", f"{scratch}/{name}-ck").awaitTermination()
        out = {str(r["txn_date"]): (r["txns"], str(r["spend"])) for r in feed.spend_in_time(spark, f"{scratch}/{name}-spend").collect()}
        assert out == {"2024-01-01": (2, "7.00"), "2029-03-31": (1, "1.00")}


def test_streams_read_a_feed_stored_as_a_folder(spark, scratch):
    feed_table = spark.read.parquet(f"{data_dir('sf0.001')}/card_txns.parquet")
    feed_table.repartition(3).write.parquet(f"{scratch}/card_txns.parquet")
    for query in (catalog.stream_daily_totals, catalog.stream_daily_totals_watermarked, catalog.stream_late_row_alerts):
        whole, parts = query(spark, data_dir("sf0.001")), query(spark, scratch)
        assert whole.count() > 0 and whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0


def test_stored_totals_drop_a_day_whose_records_all_moved(spark, scratch):
    # Feed rows made up for the test: a correction moves the only record of 4 March, an unreadable date takes one out of
    # 5 March, and an older version that arrives last changes nothing.
    def row(k, day, amt, cust, hour):
        return (f"FFFFFFFF-0000-4000-8000-{k:012d}", day, day, amt, "SHOP", cust, TS(2024, 3, 9, hour), "f")

    waves = [
        [row(1, "2024-03-04", "5.00", "C1", 1), row(2, "2024-03-05", None, None, 1), row(3, "2024-03-05", "-2.00", "C1", 1)],
        [row(1, "2024-03-05", "6.00", "C1", 3), row(3, "soon", "-2.00", "C1", 3)],
        [row(1, "2024-03-04", "5.00", "C1", 2)],
    ]
    seen = []
    for k, wave in enumerate(waves):
        land(spark, wave, f"{scratch}/landing/w{k}")
        stream = feed.read_feed_stream(spark, f"{scratch}/landing/*")
        feed.start_stored_totals(stream, f"{scratch}/totals", f"{scratch}/ck").awaitTermination()
        seen.append({r["txn_date"].day: tuple(r)[1:] for r in feed.stored_totals(spark, f"{scratch}/totals").collect()})
    zero, two = Decimal("0.00"), Decimal("-2.00")
    assert seen[0] == {4: (1, 1, Decimal("5.00"), zero, 0), 5: (2, 1, zero, two, 1)}
    assert seen[1] == seen[2] == {5: (2, 1, Decimal("6.00"), zero, 1)}


def test_days_that_differ_are_listed(spark):
    schema = "txn_date date, txns long, customers long, spend decimal(20,2), refunds decimal(20,2), null_amounts long"

    def totals(*rows):
        return spark.createDataFrame([(dt.date(2024, 3, d), 1, c, Decimal(5), Decimal(0), 0) for d, c in rows], schema)

    # 1 March agrees, 2 March differs in customers only, and each side lacks a day of the other.
    compared = reports.compare_daily_totals(totals((1, 1), (2, 1), (3, 1)), totals((1, 1), (2, 0), (4, 1)))
    found = {r["txn_date"].day: (r["batch_txns"], r["stream_txns"], r["agree"]) for r in compared.collect()}
    assert found == {1: (1, 1, True), 2: (1, 1, False), 3: (1, None, False), 4: (None, 1, False)}


def test_short_ids_tell_apart_what_ids_do(spark):
    """Made-up ids: the same digits in capitals and small letters are two transactions."""
    ids = ["0A1B2C3D-0000-4000-8000-00000000000F", "0a1b2c3d-0000-4000-8000-00000000000f", "0A1B2C3D-0000-4000-8000-00000000000f", "x", None]
    keys = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "i string").select(short_txn_id("i")).collect()]
    assert len(set(map(str, keys))) == 5 and [k and len(k) for k in keys] == [16, 36, 36, 1, None]
