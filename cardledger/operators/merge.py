"""Key-based sync of a target table to a source, and reports about it.

`merge_sync` gives the table a MERGE with update, insert and delete-missing
would leave. When every column of a matched row is overwritten from the source
and missing keys are deleted, the result is the source itself, so no join is
planned at all; a join is only needed for custom update rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UpdateRule = Callable[[Callable[[str], Column], Callable[[str], Column]], Column]


class DuplicateSourceKeyError(ValueError):
    """The merge source holds a key twice; nothing was written."""


def merge_sync(
    target: DataFrame,
    source: DataFrame,
    key: str,
    columns: list[str],
    update: dict[str, UpdateRule] | None = None,
    delete_missing: bool = True,
) -> DataFrame:
    """The target after merging `source` into it by `key`.

    Matched rows take the source's values, except for columns in `update`, whose
    rule gets accessors `s(col)` and `t(col)` for the source and target values.
    Source-only keys are inserted with the source's values. Target-only keys are
    deleted when `delete_missing`, else kept. A NULL key never matches.
    """
    out_cols = [key, *columns]
    if not update and delete_missing:
        return source.select(*out_cols)
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in out_cols]).withColumn("_s", F.lit(True))
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in out_cols]).withColumn("_t", F.lit(True))
    how = "left" if delete_missing else "full"
    j = s.join(t, F.col(f"_s_{key}") == F.col(f"_t_{key}"), how)
    matched = F.col("_s").isNotNull() & F.col("_t").isNotNull()

    def sv(c: str) -> Column:
        return F.col(f"_s_{c}")

    def tv(c: str) -> Column:
        return F.col(f"_t_{c}")

    exprs = []
    for c in out_cols:
        on_match = update[c](sv, tv) if update and c in update else sv(c)
        exprs.append(
            F.when(matched, on_match).when(F.col("_s").isNotNull(), sv(c)).otherwise(tv(c)).alias(c)
        )
    return j.select(*exprs)


DUPLICATE_KEY_MESSAGE = "merge source holds a key more than once"


def fail_on_duplicate_key(df: DataFrame, key: str) -> DataFrame:
    """`df` unchanged, but evaluating it fails when a non-NULL `key` value repeats.

    The count runs in the job that consumes `df`. A source coming out of an
    aggregate or join on `key` is already clustered and sorted by it, so the
    check adds no shuffle; any other source is shuffled by the key once.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    guard = F.when(
        F.col(key).isNotNull() & (F.col("_key_rows") > 1),
        F.raise_error(F.concat(F.lit(DUPLICATE_KEY_MESSAGE + ": "), F.col(key).cast("string"))),
    ).otherwise(F.lit(True))
    return df.withColumn("_key_rows", n).where(guard).drop("_key_rows")


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def change_counts(
    target: DataFrame, source: DataFrame, key: str, pairs: list[tuple[str, str]]
) -> DataFrame:
    """Rows a merge would insert, update, leave unchanged and delete.

    `pairs` lists (target column, source column) compared with NULL equal to NULL.
    One full outer join on the key; all four actions appear, with 0 when none.
    """
    s = source.select(F.col(key).alias("_k"), *[F.col(sc).alias(f"_s{i}") for i, (_, sc) in enumerate(pairs)])
    s = s.withColumn("_in_s", F.lit(True))
    t = target.select(F.col(key).alias("_k"), *[F.col(tc).alias(f"_t{i}") for i, (tc, _) in enumerate(pairs)])
    t = t.withColumn("_in_t", F.lit(True))
    j = s.join(t, "_k", "full")
    all_same = F.lit(True)
    for i in range(len(pairs)):
        all_same = all_same & _same(F.col(f"_s{i}"), F.col(f"_t{i}"))
    action = (
        F.when(F.col("_in_t").isNull(), "insert")
        .when(F.col("_in_s").isNull(), "delete")
        .when(all_same, "unchanged")
        .otherwise("update")
    )
    counted = j.groupBy(action.alias("action")).agg(F.count(F.lit(1)).alias("txns"))
    spark = source.sparkSession
    zeros = spark.createDataFrame(
        [(a, 0) for a in ("insert", "update", "unchanged", "delete")], "action string, txns bigint"
    )
    return counted.unionByName(zeros).groupBy("action").agg(F.sum("txns").cast("bigint").alias("txns"))


def column_drift(target: DataFrame, source: DataFrame, key: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """Per compared column: ids in both tables and ids whose values differ."""
    s = source.select(F.col(key).alias("_k"), *[F.col(sc).alias(f"_s{i}") for i, (_, sc) in enumerate(pairs)])
    t = target.select(F.col(key).alias("_k"), *[F.col(tc).alias(f"_t{i}") for i, (tc, _) in enumerate(pairs)])
    j = s.join(t, "_k", "inner")
    aggs = [F.count(F.lit(1)).alias("compared")] + [
        F.count_if(~_same(F.col(f"_s{i}"), F.col(f"_t{i}"))).alias(f"d{i}") for i in range(len(pairs))
    ]
    totals = j.agg(*aggs)
    per_col = F.array(*[
        F.struct(
            F.lit(tc).alias("column_name"),
            F.col("compared").cast("bigint").alias("compared"),
            F.col(f"d{i}").cast("bigint").alias("differing"),
        )
        for i, (tc, _) in enumerate(pairs)
    ])
    return totals.select(F.inline(per_col))
