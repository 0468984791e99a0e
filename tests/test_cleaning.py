"""Golden cases for both cleaning methods, on a small rule table made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardledger.operators.cleaning import (
    clean_by_passes,
    clean_by_rules,
    next_matching_rule,
    residual_matches,
    rule_hit_counts,
    strip_rule,
)
from cardledger.operators.rules import InvalidRulesError, Rule, collect_rules

# Rules made up for the test: a phone number, a store number and a trailing country code.
RULES = [
    Rule("phone", 20, r"0\d{2,4}[ \-]?\d{3,4}[ \-]?\d{3,4}"),
    Rule("store", 60, r" #\d{1,6}"),
    Rule("country", 90, r" (GBR|IRL) *$"),
]

# (input, cleaned, rules applied, last rule); the descriptions are made up for the test.
CASES = [
    ("CORNER SHOP", "CORNER SHOP", 0, None),
    ("CORNER SHOP GBR", "CORNER SHOP", 1, "country"),
    ("CORNER SHOP LUX", "CORNER SHOP LUX", 0, None),
    ("CAB CO 020-7946-0123 GBR", "CAB CO ", 2, "country"),
    ("CAB CO 020 7946 0123 GBR", "CAB CO ", 2, "country"),
    ("CAB CO 0113-496-0123", "CAB CO ", 1, "phone"),
    ("CAFE GBR 020 7946 0123", "CAFE", 2, "country"),
    ("CAFE IRL GBR", "CAFE IRL", 1, "country"),
    ("SHOP #12 GBR", "SHOP", 2, "country"),
    ("REF 01234567890123", "REF 3", 1, "phone"),
    ("cafe gbr", "cafe gbr", 0, None),
    ("A    B", "A  B", 0, None),
    ("A   B", "A  B", 0, None),
    ("TAB\tSHOP  GBR", "TAB\tSHOP ", 1, "country"),
    ("", "", 0, None),
    (None, None, 0, None),
]


@pytest.fixture()
def descs(spark):
    rows = [(f"id{i}", c[0]) for i, c in enumerate(CASES)]
    return spark.createDataFrame(rows, "txn_id string, txn_desc string")


def test_clean_by_rules_golden(descs):
    got = {r["txn_id"]: r["desc_cleaned"] for r in clean_by_rules(descs, RULES).collect()}
    assert got == {f"id{i}": c[1] for i, c in enumerate(CASES)}


def test_clean_by_passes_golden(descs):
    got = {r["txn_id"]: (r["desc_cleaned"], r["rules_applied"], r["last_rule"])
           for r in clean_by_passes(descs, RULES).collect()}
    assert got == {f"id{i}": (c[1], c[2], c[3]) for i, c in enumerate(CASES)}


def test_rule_order_in_the_table_does_not_matter(descs):
    a = clean_by_rules(descs, list(reversed(RULES))).collect()
    b = clean_by_rules(descs, RULES).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_large_rule_tables_fold_the_same_way(spark):
    # 150 rules made up for the test, each deleting one number; the array fold
    # used above the literal limit must agree with applying them one by one.
    many = [Rule(f"n{k}", k + 1, f"X{k}Y") for k in range(150)]
    df = spark.createDataFrame([("aX3YbX149YcX3Y",), ("X0YX1Y",), (None,)], "txn_desc string")
    out = sorted((r[0] for r in clean_by_rules(df, many).select("desc_cleaned").collect()), key=repr)
    assert out == sorted(["abc", "", None], key=repr)
    passes = clean_by_passes(df.withColumn("txn_id", F.lit("x")), many).select("desc_cleaned", "rules_applied")
    assert sorted(map(tuple, passes.collect()), key=repr) == sorted([("abc", 2), ("", 2), (None, 0)], key=repr)


def test_next_matching_rule_and_strip(spark):
    df = spark.createDataFrame(
        [("a", "SHOP 020 7946 0123 GBR"), ("b", "SHOP"), ("c", None), ("d", "S #1 020 7946 0123")],
        "txn_id string, txn_desc string",
    )
    nxt = {r["txn_id"]: (r["rule_name"], r["priority"]) for r in next_matching_rule(df, RULES, 20).collect()}
    assert nxt == {"a": ("country", 90), "d": ("store", 60)}
    stripped = {r["txn_id"]: (r["desc_stripped"], r["removed"]) for r in strip_rule(df, RULES[0]).collect()}
    assert stripped == {"a": ("SHOP  GBR", 1), "b": ("SHOP", 0), "c": (None, 0), "d": ("S #1 ", 1)}


def test_hit_counts_and_residuals(spark):
    df = spark.createDataFrame(
        [("a", "CAFE GBR 020 7946 0123"), ("b", "SHOP GBR"), ("c", None)], "txn_id string, txn_desc string"
    )
    hits = {r["name"]: (r["raw_hits"], r["applied_hits"]) for r in rule_hit_counts(df, RULES).collect()}
    assert hits == {"phone": (1, 1), "store": (0, 0), "country": (1, 2)}
    cleaned = clean_by_rules(df, RULES)
    assert residual_matches(cleaned, RULES).count() == 0


@pytest.mark.parametrize(
    "rows",
    [
        [("a", 1, "x"), ("a", 2, "y")],
        [("a", 1, "x"), ("b", 1, "y")],
        [("a", 0, "x")],
        [("a", -3, "x")],
        [("a", None, "x")],
        [(None, 1, "x")],
        [("a", 1, None)],
        [("a", 1, "(unclosed")],
    ],
)
def test_invalid_rule_tables_are_rejected(spark, rows):
    with pytest.raises(InvalidRulesError):
        collect_rules(spark.createDataFrame(rows, "name string, priority int, pattern string"))


def test_valid_rules_keep_their_spaces(spark):
    got = collect_rules(spark.createDataFrame([("c", 9, " (GBR) *$"), ("p", 2, "0\\d+")],
                                              "name string, priority int, pattern string"))
    assert [r.name for r in got] == ["p", "c"]
    assert got[1].pattern == " (GBR) *$"


def test_merchant_key_trims_unicode_edges_and_folds_case(spark):
    from cardledger.functions import merchant_name

    # Descriptions made up for the test.
    rows = [("  straße\t",), ("  ",), (None,), ("café  bar 　",), ("\x1fX\x1c",)]
    df = spark.createDataFrame(rows, "d string")
    got = [r[0] for r in df.select(merchant_name("d")).collect()]
    assert got == ["STRASSE", None, None, "CAFÉ  BAR", "X"]
