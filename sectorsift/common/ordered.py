"""Running aggregates over sequences too long for one window partition.

Both functions work in two phases: a window aggregate within each slice of the sequence, and a carry-over
from the preceding slices, computed from one summary row per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, spark_partition_id

from sectorsift.common.scratch import checkpoint


def with_preceding_sum(
    df: DataFrame, order_by: str, value: Column, output_col: str
) -> DataFrame:
    """Add the sum of `value` over all preceding rows, ordered by the unique column `order_by`."""
    # Checkpoint to freeze the sampled range boundaries, so both phases and any retries see the same slices.
    sliced_df = checkpoint(
        df.repartitionByRange(order_by).withColumn("_slice", spark_partition_id())
    )
    totals_df = sliced_df.groupBy("_slice").agg(F.sum(value).alias("_total"))
    carry = F.sum("_total").over(Window.orderBy("_slice")) - col("_total")
    carry_df = totals_df.select("_slice", carry.alias("_carry"))
    slice_window = (
        Window.partitionBy("_slice")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        # Safe to broadcast: one row per shuffle partition, regardless of data size.
        sliced_df.join(broadcast(carry_df), "_slice")
        .withColumn(output_col, col("_carry") + F.sum(value).over(slice_window) - value)
        .drop("_slice", "_carry")
    )


def with_preceding_max(
    df: DataFrame, key: str, block: str, order_by: str, value: Column, output_col: str
) -> DataFrame:
    """Add the maximum `value` over preceding rows with the same `key`, or null if there are none.

    `block` must be non-decreasing in `order_by` order. It limits the number of rows that one task sorts.
    """

    def preceding_window(partition_cols: list[str], order_col: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    block_max_df = df.groupBy(key, block).agg(F.max(value).alias("_peak"))
    carry_df = block_max_df.select(
        key, block, F.max("_peak").over(preceding_window([key], block)).alias("_carry")
    )
    return (
        df.withColumn(
            output_col, F.max(value).over(preceding_window([key, block], order_by))
        )
        .join(carry_df, [key, block])
        .withColumn(output_col, greatest(output_col, "_carry"))
        .drop("_carry")
    )
