"""Distributed 1-based positions for large sorted results.

``row_number()`` over an unpartitioned window moves every row into one task.
For results that grow with the data (deal or customer rows) the position is
computed instead from a distributed sort: rows are range-partitioned and
sorted, each partition's row count gives its offset, and a row's position is
its partition offset plus its index within the partition. The sorted rows are
checkpointed first so both passes see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.session import checkpoint_root


def global_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Add ``name``: 1-based position in the total order ``order`` (give unique tie-breakers)."""
    checkpoint_root(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_index", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    # monotonically_increasing_id puts the partition id in the upper 31 bits and
    # the index within the partition in the lower 33 bits.
    local = F.col("_index") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, numbered in one small task.
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (sorted_rows.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
            .drop("_part", "_index", "_offset"))
