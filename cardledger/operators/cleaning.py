"""Rule-driven cleaning of transaction descriptions.

Two methods give the same text:

* `clean_by_rules` applies every rule once, in ascending priority, deleting all
  of its matches from the previous rule's output (one stacked expression).
* `clean_by_passes` runs passes; each pass applies, per row, the first rule above
  the row's checkpoint that matches the current text and moves the checkpoint to
  it. A row is finished when no rule above its checkpoint matches.

Both finish with one pass that turns each pair of spaces into one. The rules are
collected once and inlined as literal patterns, so each method is a projection
with no shuffle, join or Python code; Spark compiles each pattern once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions import collapse_double_spaces, count_matches
from cardledger.operators.rules import Rule

# Up to this many rules are inlined as nested literal expressions; larger rule
# tables are folded with `aggregate` over an array, which keeps the expression
# tree small (deep nesting overflows the JVM stack at about a thousand rules).
LITERAL_RULE_LIMIT = 100


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _delete(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, F.lit(pattern), F.lit(""))


def apply_rules(text: str | Column, rules: list[Rule]) -> Column:
    """Text with every rule applied once in ascending priority (no space collapse)."""
    out = _col(text)
    ordered = sorted(rules, key=lambda r: r.priority)
    if len(ordered) <= LITERAL_RULE_LIMIT:
        for r in ordered:
            out = _delete(out, r.pattern)
        return out
    patterns = F.array(*[F.lit(r.pattern) for r in ordered])
    return F.aggregate(patterns, out, lambda acc, p: F.regexp_replace(acc, p, F.lit("")))


def clean_text(text: str | Column, rules: list[Rule]) -> Column:
    """Cleaning method one as a column: all rules once, then the space pass."""
    return collapse_double_spaces(apply_rules(text, rules))


def clean_by_rules(df: DataFrame, rules: list[Rule], text: str = "txn_desc", out: str = "desc_cleaned") -> DataFrame:
    """Adds `out`, the cleaned `text`, keeping the other columns in place."""
    cols = [clean_text(text, rules).alias(out) if c == text else F.col(c) for c in df.columns]
    if text == out:
        return df.select(*cols)
    return df.withColumn(out, clean_text(text, rules))


def intermediate_texts(text: str | Column, rules: list[Rule]) -> list[Column]:
    """The text each rule sees in method one: entry k is the input of rule k."""
    ordered = sorted(rules, key=lambda r: r.priority)
    seen, cur = [], _col(text)
    for r in ordered:
        seen.append(cur)
        cur = _delete(cur, r.pattern)
    return seen


def _pass_step(acc: Column, rules: list[Rule]) -> Column:
    """One pass over a row's state: apply the first rule above the checkpoint that matches.

    The rules are literals, so each pattern is compiled once per task.
    """
    def state(t, cp, n, last, done):
        return F.struct(t.alias("t"), cp.alias("cp"), n.alias("n"), last.alias("last"), done.alias("done"))

    expr = F.when(acc["done"], acc)
    for r in rules:
        hit = (acc["cp"] < F.lit(r.priority)) & acc["t"].rlike(r.pattern)
        expr = expr.when(
            hit,
            state(_delete(acc["t"], r.pattern), F.lit(r.priority), acc["n"] + 1, F.lit(r.name), F.lit(False)),
        )
    return expr.otherwise(state(acc["t"], acc["cp"], acc["n"], acc["last"], F.lit(True)))


def _run_passes(text: Column, rules: list[Rule]) -> Column:
    """The row's state after len(rules) passes, enough to finish every row.

    A pass that changes a row raises its checkpoint to a higher priority, so a
    row changes at most once per rule. The passes run inside one expression
    (`aggregate` over the pass numbers), which keeps the plan flat however many
    passes there are.
    """
    init = F.struct(
        text.alias("t"),
        F.lit(0).alias("cp"),
        F.lit(0).alias("n"),
        F.lit(None).cast("string").alias("last"),
        text.isNull().alias("done"),
    )
    passes = F.sequence(F.lit(1), F.lit(len(rules)))
    return F.aggregate(passes, init, lambda acc, _: _pass_step(acc, rules))


def _fold_passes(text: Column, rules: list[Rule]) -> Column:
    """The pass method for large rule tables, as one ordered fold per row.

    Passes only ever move a checkpoint upwards, and the rules skipped between two
    applications do not match the unchanged text, so visiting the rules once in
    ascending priority and applying each one that matches gives the same text,
    count and last rule as running the passes.
    """
    arr = F.array(*[F.struct(F.lit(r.name).alias("name"), F.lit(r.pattern).alias("pattern")) for r in rules])
    init = F.struct(text.alias("t"), F.lit(0).alias("n"), F.lit(None).cast("string").alias("last"))

    def step(acc, r):
        hit = F.coalesce(F.rlike(acc["t"], r["pattern"]), F.lit(False))
        return F.struct(
            F.when(hit, F.regexp_replace(acc["t"], r["pattern"], F.lit(""))).otherwise(acc["t"]).alias("t"),
            (acc["n"] + F.when(hit, 1).otherwise(0)).alias("n"),
            F.when(hit, r["name"]).otherwise(acc["last"]).alias("last"),
        )

    return F.aggregate(arr, init, step)


def clean_by_passes(df: DataFrame, rules: list[Rule], text: str = "txn_desc") -> DataFrame:
    """Adds `desc_cleaned`, `rules_applied` and `last_rule` by the pass method.

    No driver-side loop and no action per pass: every row runs its own passes
    until it is finished, inside one projection without a shuffle.
    """
    ordered = sorted(rules, key=lambda r: r.priority)
    if not ordered:
        final = F.struct(F.col(text).alias("t"), F.lit(0).alias("n"), F.lit(None).cast("string").alias("last"))
    elif len(ordered) <= LITERAL_RULE_LIMIT:
        final = _run_passes(F.col(text), ordered)
    else:
        final = _fold_passes(F.col(text), ordered)
    return df.withColumn("_state", final).withColumns({
        "desc_cleaned": collapse_double_spaces(F.col("_state.t")),
        "rules_applied": F.col("_state.n").cast("int"),
        "last_rule": F.col("_state.last"),
    }).drop("_state")


def next_matching_rule(df: DataFrame, rules: list[Rule], after: int, text: str = "txn_desc") -> DataFrame:
    """Rows whose text matches a rule with priority above `after`, with the first such rule.

    Rows with no such rule, or NULL text, are dropped.
    """
    above = [r for r in sorted(rules, key=lambda r: r.priority) if r.priority > after]
    pick = None
    for r in above:
        cond = F.col(text).rlike(r.pattern)
        val = F.struct(F.lit(r.name).alias("rule_name"), F.lit(r.priority).alias("priority"))
        pick = F.when(cond, val) if pick is None else pick.when(cond, val)
    if pick is None:
        pick = F.lit(None).cast("struct<rule_name:string,priority:int>")
    return (
        df.withColumn("_next", pick)
        .where(F.col("_next").isNotNull())
        .withColumns({"rule_name": F.col("_next.rule_name"), "priority": F.col("_next.priority")})
        .drop("_next")
    )


def strip_rule(df: DataFrame, rule: Rule, text: str = "txn_desc") -> DataFrame:
    """Adds `desc_stripped` (all matches of one rule deleted) and `removed` (how many)."""
    return df.withColumns({
        "desc_stripped": _delete(F.col(text), rule.pattern),
        "removed": count_matches(text, rule.pattern),
    })


def rule_hit_counts(df: DataFrame, rules: list[Rule], text: str = "txn_desc") -> DataFrame:
    """Per rule: descriptions matched on the raw text, and when its turn comes in method one.

    One scan and one global aggregate of 2R counters; the R-row result is then
    unpivoted, so no rule-by-row join is needed.
    """
    ordered = sorted(rules, key=lambda r: r.priority)
    spark = df.sparkSession
    if not ordered:
        return spark.createDataFrame([], "name string, priority int, raw_hits bigint, applied_hits bigint")
    seen = intermediate_texts(text, ordered)
    aggs = []
    for i, r in enumerate(ordered):
        aggs.append(F.count_if(F.coalesce(F.col(text).rlike(r.pattern), F.lit(False))).alias(f"raw{i}"))
        aggs.append(F.count_if(F.coalesce(seen[i].rlike(r.pattern), F.lit(False))).alias(f"app{i}"))
    totals = df.agg(*aggs)
    per_rule = F.array(*[
        F.struct(
            F.lit(r.name).alias("name"),
            F.lit(r.priority).alias("priority"),
            F.col(f"raw{i}").cast("bigint").alias("raw_hits"),
            F.col(f"app{i}").cast("bigint").alias("applied_hits"),
        )
        for i, r in enumerate(ordered)
    ])
    return totals.select(F.inline(per_rule))


def removed_fragments(df: DataFrame, rules: list[Rule], text: str = "txn_desc", key: str = "txn_id") -> DataFrame:
    """Each distinct fragment each rule deletes in method one, with its count and rows."""
    ordered = sorted(rules, key=lambda r: r.priority)
    spark = df.sparkSession
    if not ordered:
        return spark.createDataFrame([], "rule_name string, fragment string, occurrences bigint, txns bigint")
    seen = intermediate_texts(text, ordered)
    def tag(name: str):
        return lambda m: F.struct(F.lit(name).alias("rule_name"), m.alias("fragment"))

    pieces = [
        F.transform(
            F.coalesce(F.regexp_extract_all(seen[i], F.lit(r.pattern), 0), F.array().cast("array<string>")),
            tag(r.name),
        )
        for i, r in enumerate(ordered)
    ]
    exploded = df.select(F.col(key), F.explode(F.concat(*pieces)).alias("_f")).select(
        key, "_f.rule_name", "_f.fragment"
    )
    return exploded.groupBy("rule_name", "fragment").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct(F.col(key)).alias("txns"),
    )


def residual_matches(df: DataFrame, rules: list[Rule], text: str = "desc_cleaned", key: str = "txn_id") -> DataFrame:
    """One row per key and rule whose pattern still matches the cleaned text."""
    ordered = sorted(rules, key=lambda r: r.priority)
    if not ordered:
        return df.sparkSession.createDataFrame([], f"{key} string, rule_name string")
    hits = F.array(*[F.when(F.col(text).rlike(r.pattern), F.lit(r.name)) for r in ordered])
    return df.select(F.col(key), F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("rule_name"))
