"""Gap-free row numbers in a global order, without a single-partition window.

The rows are range-partitioned and sorted by Spark, the sorted result is
checkpointed (so partition contents are fixed), the rows per partition are
counted (one small row per partition reaches the driver; the number of
partitions bounds what is collected and broadcast), and each row's number
is its partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.sources.workspace import shared_dir


def number_in_order(df: DataFrame, order: list[str], out: str = "row_no") -> DataFrame:
    shared_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumns({
        "_pid": F.spark_partition_id(),
        "_mid": F.monotonically_increasing_id(),
    }).checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()
    offsets, running = {}, 0
    for r in sorted(counts, key=lambda r: r["_pid"]):
        offsets[r["_pid"]] = running
        running += r["n"]
    spark = df.sparkSession
    offs = spark.createDataFrame([(k, v) for k, v in offsets.items()], "_pid int, _off long")
    # monotonically_increasing_id is (partition index << 33) + position in the partition.
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = sorted_df.join(F.broadcast(offs), "_pid").withColumn(
        out, (F.col("_off") + position + 1).cast("int")
    )
    return numbered.drop("_pid", "_mid", "_off")
