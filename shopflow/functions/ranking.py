"""Gap-free positions over a global order, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import storage_root


def with_dense_position(df: DataFrame, order_by: list[str], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in `order_by` order, computed in parallel.

    A window over the whole table would pull every row into one task.  Here
    the rows are range-partitioned on the order, numbered inside each
    partition, and each partition's count is turned into a starting offset.
    Only one row per partition reaches the offset table, so broadcasting it
    is bounded by the partition count, not by the data.  The numbered rows are
    checkpointed first (into the session's shared storage folder), so both
    uses see one and the same partitioning.
    """
    storage_root(df.sparkSession)
    numbered = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_row_id"), 33))
        .withColumn("_local", F.col("_row_id") - F.shiftleft(F.col("_part"), 33))
        .checkpoint()
    )
    offsets = (
        numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
        .select("_part", "_offset")
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_row_id", "_part", "_local", "_offset")
    )
