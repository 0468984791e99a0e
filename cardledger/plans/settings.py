"""Session settings that size the jobs for the data they read.

Spark's defaults (200 shuffle partitions, 128 MB scan splits) suit neither a
laptop nor a large cluster. `scale_settings` derives the shuffle width from the
input size so that each shuffle partition holds roughly `target_partition_bytes`
before adaptive execution coalesces small ones, and turns on adaptive skew
handling for joins whose keys are uneven.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Shuffle partitions are sized for about this many bytes each.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, cores: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Spark settings for a run reading about `input_bytes` on `cores` executor cores."""
    by_size = -(-input_bytes // target_partition_bytes)
    partitions = max(cores * 2, by_size)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
