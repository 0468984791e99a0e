"""Readers for the landing inputs.

Inputs are either Parquet tables (one folder or file per table under a root
folder) or the comma-separated landing files the feed is delivered as. CSV is
always read with a declared schema bound by position in production; inference
is only for a first look at a new delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

# What Spark's reader puts in place of a field with nothing in it, not even quotes. No text holds it.
_NOTHING = "\x00\x00"
_TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def read_input(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Reads the Parquet table `name` under `root`, optionally pruned to `columns`."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def csv_options(header: bool = True, lines_in_fields: bool = True) -> dict[str, str | bool]:
    """How landing files are read, in one batch or as a stream; see `read_csv_typed`."""
    return {
        "header": header,
        "sep": ",",
        "escape": '"',
        "nullValue": _NOTHING,
        "emptyValue": "",
        "mode": "PERMISSIVE",
        "multiLine": lines_in_fields,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": _TIMESTAMPS,
    }


def read_csv_typed(
    spark: SparkSession, path: str, schema: StructType, header: bool = True, lines_in_fields: bool = True
) -> DataFrame:
    """Reads delimited files with a declared schema, bound by position.

    The header line is skipped, not used for names. Spaces at either end are kept, since a cleaning rule may start with
    one. A field with nothing in it is NULL, one with just a pair of quotes is the empty text, and quotes inside a
    field are doubled. CRLF and LF line ends are both read.

    With `lines_in_fields`, a quoted field may span lines, and each file is read by one task. Turn it off for files so
    large that they should be split.
    """
    return spark.read.schema(schema).options(**csv_options(header, lines_in_fields)).csv(path)


def read_deliveries(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads delivered files with the declared columns, `arrived` and `src_file`.

    The file NAME that arrived as the n-th lies in the folder `delivery=n/src_file=NAME` under `path`. `arrived` orders
    rows by arrival of their file and place in it, whichever task reads them.
    """
    found = read_csv_typed(spark, path, schema.add("delivery", IntegerType()).add("src_file", StringType()))
    return found.select(*[c for c in found.columns if c not in ("delivery", "src_file")], _arrived().alias("arrived"), "src_file")


def _arrived():
    """A task reads a part of a file from top to bottom, so its rows are numbered in order within the part."""
    return F.struct("delivery", "src_file", F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("row"))


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """The header of each file below `path`, stored as for `read_deliveries`: (src_file, names)."""
    raw = read_csv_raw(spark, path)
    names = F.array(*[c for c in raw.columns if c.startswith("_c")])
    lines = raw.select(F.col("src_file").cast("string").alias("src_file"), names.alias("names"), _arrived().alias("arrived"))
    return lines.groupBy("src_file").agg(F.min_by("names", "arrived").alias("names"))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Reads CSV with header names and inferred types, to explore a new file."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Reads CSV with no options: string columns _c0, _c1, ... and the header as a row."""
    return spark.read.csv(path)


def write_csv_landing(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Writes rows as comma-separated landing files with a header, so that `read_csv_typed` gives every value back.

    NULL is written as nothing and the empty text as a pair of quotes; timestamps keep their microseconds.
    """
    options = {k: v for k, v in csv_options().items() if k not in ("mode", "multiLine", "nullValue", "emptyValue")}
    writer = df.write.options(**options | {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "emptyValue": '""'})
    (writer.partitionBy(*partition_by) if partition_by else writer).csv(path)
