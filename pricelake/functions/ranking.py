"""Distributed dense ranking of distinct labels.

A global ``row_number() OVER (ORDER BY label)`` moves every label into one
task.  Instead the distinct labels are range-partitioned, sorted and written to
the checkpoint folder once; a label's code is its partition's offset plus its
place in the partition.  Offsets and places must come from the same copy, as
Spark samples new range boundaries each time it partitions.  Codes are 0-based,
gapless and follow the binary (code-point) order of the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.config import shared_dir


def dense_codes(labels: DataFrame, column: str) -> DataFrame:
    """One row ``(column, code)`` per distinct non-NULL label."""
    spark = labels.sparkSession
    shared_dir(spark)
    distinct = labels.select(column).where(F.col(column).isNotNull()).distinct()
    placed = (
        distinct.repartitionByRange(column)
        .sortWithinPartitions(column)
        .select(column, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place"))
        .checkpoint()
    )
    # One row per partition: bounded by the partition count.
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.min("_place").alias("first"))
    shifts, total = [], 0
    for part in sizes.orderBy("_part").collect():
        shifts.append((part["_part"], total - part["first"]))
        total += part["n"]
    table = spark.createDataFrame(shifts, "_part int, _shift long")
    return placed.join(F.broadcast(table), "_part").select(
        column, (F.col("_place") + F.col("_shift")).cast("int").alias("code")
    )


def attach(rows: DataFrame, codes: DataFrame, on: str, code: str) -> DataFrame:
    """Join codes to rows; a label without a code fails the job instead of getting one."""
    joined = rows.join(codes, on, "left")
    unseen = F.raise_error(F.concat(F.lit(f"unseen {on} label: "), F.coalesce(F.col(on), F.lit("NULL"))))
    return joined.withColumn(code, F.coalesce(F.col(code), unseen.cast("int")))
