"""The snapshot table store, the key-based sync and ordered numbering."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.operators.merge import DuplicateSourceKeyError, change_counts, merge_sync
from cardledger.operators.ordering import number_in_order
from cardledger.plans import job
from cardledger.sources.snapshots import append_to_table, read_table, replace_table, table_exists, table_profile

D = dt.date


def _dec(v):
    return None if v is None else Decimal(str(v))


def gold(spark, rows):
    return spark.createDataFrame([(*r[:4], _dec(r[4]), *r[5:]) for r in rows], schemas.GOLD_TXN)


def delayed(spark, rows):
    return spark.createDataFrame(
        [(*r[:3], _dec(r[3]), *r[4:]) for r in rows],
        "txn_id string, txn_date date, post_date date, txn_amt decimal(10,2), desc_cleaned string, "
        "cust_key string, delay int",
    )


def test_replace_append_and_uncommitted_folders(spark, scratch):
    path = f"{scratch}/t"
    assert not table_exists(spark, path)
    replace_table(spark.createDataFrame([(1,), (2,)], "x int"), path)
    append_to_table(spark.createDataFrame([(3,)], "x int"), path)
    # A snapshot folder without a commit record, as a stopped write leaves it.
    spark.createDataFrame([(99,)], "x int").write.parquet(f"{path}/snapshot-unfinished")
    assert sorted(r.x for r in read_table(spark, path).collect()) == [1, 2, 3]
    replace_table(spark.createDataFrame([(7,)], "x int"), path)
    assert [r.x for r in read_table(spark, path).collect()] == [7]
    prof = table_profile(spark, path, key="x").collect()[0]
    assert (prof["rows"], prof["distinct_ids"]) == (1, 1) and prof["files"] >= 1 and prof["bytes"] > 0


def test_failed_check_leaves_the_table_unchanged(spark, scratch):
    path = f"{scratch}/t"
    replace_table(spark.createDataFrame([(1,)], "x int"), path)

    def reject(_):
        raise RuntimeError("no")

    with pytest.raises(RuntimeError):
        replace_table(spark.createDataFrame([(5,)], "x int"), path, check=reject)
    assert [r.x for r in read_table(spark, path).collect()] == [1]


def test_sync_updates_inserts_deletes_and_is_idempotent(spark, scratch):
    target = gold(spark, [
        ("a", D(2024, 1, 1), D(2024, 1, 2), 1, 1.0, "A", "c1"),
        ("b", D(2024, 1, 1), D(2024, 1, 2), 1, 2.0, "B", "c1"),
    ])
    source = delayed(spark, [
        ("b", D(2024, 2, 1), D(2024, 2, 5), 9.0, "B2", "c2", 2),
        ("c", D(2024, 3, 1), D(2024, 3, 1), 3.0, "C", "c3", 0),
    ])
    out = job.sync_gold(source, scratch, initial=target)
    got = {r["txn_id"]: r for r in out.collect()}
    assert set(got) == {"b", "c"}
    assert got["b"]["post_date"] == D(2024, 2, 5) and got["b"]["txn_desc"] == "B2"
    again = job.sync_gold(source, scratch, initial=target)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_faulty_update_rule_reproduces_the_old_sync(spark, scratch):
    target = gold(spark, [("b", D(2024, 1, 1), D(2024, 1, 2), 1, 2.0, "B", "c1")])
    source = delayed(spark, [
        ("b", D(2024, 2, 1), D(2024, 2, 5), 9.0, "B2", "c2", 2),
        ("c", D(2024, 3, 1), D(2024, 3, 4), 3.0, "C", "c3", 1),
    ])
    out = {r["txn_id"]: r for r in job.sync_gold(
        source, scratch, initial=target, update=job.faulty_post_date_update()).collect()}
    assert out["b"]["post_date"] == D(2024, 2, 1)
    assert out["c"]["post_date"] == D(2024, 3, 4)


def test_duplicate_source_key_fails_without_writing(spark, scratch):
    target = gold(spark, [("a", D(2024, 1, 1), D(2024, 1, 2), 1, 1.0, "A", "c1")])
    ok = delayed(spark, [("a", D(2024, 1, 1), D(2024, 1, 1), 1.0, "A", "c1", 0)])
    job.sync_gold(ok, scratch, initial=target)
    dup = delayed(spark, [("x", None, None, None, None, None, None)] * 2)
    with pytest.raises(DuplicateSourceKeyError):
        job.sync_gold(dup, scratch, initial=target)
    assert [r["txn_id"] for r in read_table(spark, f"{scratch}/gold_txn").collect()] == ["a"]


def test_change_counts_and_null_keys(spark):
    t = spark.createDataFrame([("a", 1), ("b", 2), ("d", None)], "k string, v int")
    s = spark.createDataFrame([("a", 1), ("b", 3), ("c", 4), ("d", None)], "k string, v int")
    got = {r["action"]: r["txns"] for r in change_counts(t, s, "k", [("v", "v")]).collect()}
    assert got == {"insert": 1, "update": 1, "unchanged": 2, "delete": 0}
    kept = merge_sync(t, s.where(F.col("k") != "a"), "k", ["v"], update={"v": lambda sv, tv: tv("v")},
                      delete_missing=False)
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(
        [("a", 1), ("b", 2), ("c", 4), ("d", None)], key=repr)


def test_number_in_order_is_gap_free(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), F.col("id").cast("string").alias("b"))
    out = number_in_order(df.repartition(7), ["a", "b"], "row_no").collect()
    nums = sorted(r["row_no"] for r in out)
    assert nums == list(range(1, 5001))
    by_no = sorted(out, key=lambda r: r["row_no"])
    keys = [(r["a"], r["b"]) for r in by_no]
    assert keys == sorted(keys)


def test_run_folders_live_under_the_shared_checkpoint_folder(spark):
    from cardledger.sources.workspace import new_run_dir, shared_dir

    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a.startswith(base + "/cardledger/x-") and a != b


def test_snapshots_are_packed_with_zstd(spark, scratch):
    name = replace_table(spark.range(3).toDF("n"), f"{scratch}/t")
    files = [p.name for p in Path(f"{scratch}/t/{name}").glob("part-*")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)
