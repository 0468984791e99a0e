"""Tables stored as immutable Parquet snapshots plus a commit log.

A table is a folder. Each write puts a complete new snapshot into its own
sub-folder and only then appends a one-row commit record naming it; readers
take the newest committed snapshot. A job that stops part-way therefore leaves
the table in its old state, and a finished write is never half-visible. Nothing
is deleted: superseded and abandoned snapshot folders stay where they are.

Concurrent writers to one table are not coordinated; the later commit wins.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("committed_at", T.LongType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("mode", T.StringType()),
])

# Commit modes: a replace starts the table afresh; an append adds a segment to it.
REPLACE, APPEND = "replace", "append"


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(_COMMIT_SCHEMA).json(f"{path}/_commits/*")
    except AnalysisException:
        return None


def _live_segments(spark: SparkSession, path: str) -> list[str]:
    """Snapshot folders that make up the table: the last replace and the appends after it."""
    commits = _commits(spark, path)
    if commits is None:
        return []
    rows = commits.orderBy("committed_at", "snapshot").collect()
    live: list[str] = []
    for r in rows:
        if (r["mode"] or REPLACE) == REPLACE:
            live = [r["snapshot"]]
        else:
            live.append(r["snapshot"])
    return live


def segment_count(spark: SparkSession, path: str) -> int:
    """Number of snapshot folders a read of the table goes through."""
    return len(_live_segments(spark, path))


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(_live_segments(spark, path))


def read_table(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """The committed rows of the table at `path`.

    `merge_schema` reads tables whose snapshots hold files with different
    columns (absent columns read as NULL).
    """
    live = _live_segments(spark, path)
    if not live:
        raise FileNotFoundError(f"no committed table at {path}")
    out = None
    for seg in live:
        df = spark.read.option("mergeSchema", merge_schema).parquet(f"{path}/{seg}")
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def replace_table(
    df: DataFrame,
    path: str,
    schema: T.StructType | None = None,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
    check=None,
    mode: str = REPLACE,
    tag: str | None = None,
    before_commit=None,
) -> str:
    """Writes `df` as the table's new snapshot and commits it; returns the snapshot name.

    With `mode` APPEND the snapshot is added to the table as a new segment
    instead of replacing it. `tag` (letters, digits, '-' and '_') is kept in the
    snapshot's name so that `has_tag` can tell whether such a write committed.
    `before_commit`, when given, is called with the snapshot folder after the
    rows are written, to add files that must commit together with them.

    `schema`, when given, casts and orders the columns by name. `check`, when
    given, is called with the written (not yet committed) snapshot and may raise
    to abandon the write, which leaves the table unchanged.
    """
    spark = df.sparkSession
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    snap = f"snapshot-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    if tag:
        snap = f"{snap}-{tag}"
    writer_df = df.sortWithinPartitions(*sort_within) if sort_within else df
    # Ids and descriptions make up most of the bytes, and zstd packs them better than the default.
    writer = writer_df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{snap}")
    if check is not None:
        check(spark.read.parquet(f"{path}/{snap}"))
    if before_commit is not None:
        before_commit(f"{path}/{snap}")
    record = spark.createDataFrame([(time.time_ns(), snap, None, mode)], _COMMIT_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").json(f"{path}/_commits/{snap}")
    return snap


def has_tag(spark: SparkSession, path: str, tag: str) -> bool:
    """True when a write tagged `tag` has committed to the table at `path`."""
    try:
        return bool(spark.read.schema(_COMMIT_SCHEMA).json(f"{path}/_commits/*-{tag}").limit(1).collect())
    except AnalysisException:
        return False


def append_to_table(df: DataFrame, path: str, **kwargs) -> str:
    """Adds `df` to the table as a committed segment; returns the segment name."""
    return replace_table(df, path, mode=APPEND, **kwargs)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Creates an empty table with `schema` unless one is already committed."""
    if not table_exists(spark, path):
        replace_table(spark.createDataFrame([], schema), path, schema)


def table_profile(spark: SparkSession, path: str, key: str | None = None) -> DataFrame:
    """Rows, distinct keys, data files and bytes of the table's current snapshot."""
    df = read_table(spark, path)
    per_file = df.groupBy(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
    ).agg(F.count(F.lit(1)).alias("rows"))
    file_rows = per_file.select(
        F.col("rows").cast("bigint").alias("rows"),
        F.lit(1).cast("bigint").alias("files"),
        F.col("file_size").cast("bigint").alias("bytes"),
        F.lit(None).cast("bigint").alias("distinct_ids"),
    )
    id_rows = df.agg(
        F.lit(0).cast("bigint").alias("rows"),
        F.lit(0).cast("bigint").alias("files"),
        F.lit(0).cast("bigint").alias("bytes"),
        (F.count_distinct(F.col(key)) if key else F.lit(None)).cast("bigint").alias("distinct_ids"),
    )
    both = file_rows.unionByName(id_rows)
    return both.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.max("distinct_ids").alias("distinct_ids"),
        F.coalesce(F.sum("files"), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )
