"""Global row numbers without a global window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.config import shared_dir


def number_rows(rows: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """Number rows from 0 in the given order; returns them with ``row_number``, and how many there are.

    Rows are range-partitioned and sorted, written to the checkpoint folder
    once, and numbered by their partition's offset plus their place in it.
    Only one row per partition reaches the driver.  Rows that are equal in
    all ``order`` columns get their numbers in any order.
    """
    shared_dir(rows.sparkSession)
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = sorted_rows.withColumns(
        {"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    ).checkpoint()
    sizes = placed.groupBy("_part").agg(F.count("*").alias("n"), F.min("_place").alias("first")).orderBy("_part").collect()
    offsets, total = [], 0
    for part in sizes:
        offsets.append((part["_part"], total - part["first"]))
        total += part["n"]
    table = rows.sparkSession.createDataFrame(offsets, "_part int, _shift long")
    numbered = placed.join(F.broadcast(table), "_part").withColumn("row_number", F.col("_place") + F.col("_shift"))
    return numbered.drop("_part", "_place", "_shift"), total
