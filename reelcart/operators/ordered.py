"""Running totals, maxima and row numbers over groups too large for one task.

A window function moves a whole group into one task. These operators instead range-partition the
rows into sorted partitions of similar size. Each partition is scanned independently and combined
with a single carry-over value: the aggregate of the same group in all preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from reelcart.workspace import materialize

Order = Sequence[str | Column]


def running_total(
    df: DataFrame,
    value_col: str,
    output_col: str,
    order_by: Order,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the sum of the non-null ``value_col`` up to and including each row."""
    preceding_totals = _aggregate_preceding(
        df, col(value_col), output_col, order_by, group_by, F.sum, _null_safe_add
    )
    return preceding_totals.withColumn(output_col, col(output_col) + col(value_col))


def with_row_number(
    df: DataFrame, output_col: str, order_by: Order, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``: a consecutive, zero-based row number within each group."""
    return _aggregate_preceding(
        df, lit(1), output_col, order_by, group_by, F.sum, _null_safe_add
    )


def preceding_max(
    df: DataFrame,
    value_col: str,
    output_col: str,
    order_by: Order,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the maximum ``value_col`` of all preceding rows; null for the first."""
    return _aggregate_preceding(
        df, col(value_col), output_col, order_by, group_by, F.max, greatest
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


def _aggregate_preceding(
    df: DataFrame,
    value: Column,
    output_col: str,
    order_by: Order,
    group_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    merge_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range bounds are sampled and differ between executions, so materialize the partitions.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {
                "_group": struct(*group_by) if group_by else lit(0),
                "_slice": spark_partition_id(),
            }
        )
    )
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    partition_window = preceding_frame.partitionBy("_group").orderBy("_slice")
    row_window = preceding_frame.partitionBy("_group", "_slice").orderBy(*order_by)
    # Only a partition's first group can continue from an earlier partition, so this has at most
    # one row per shuffle partition.
    carry_over = (
        partitioned.groupBy("_group", "_slice")
        .agg(agg_func(value).alias("_carried"))
        .withColumn("_carried", agg_func(col("_carried")).over(partition_window))
        .filter(col("_carried").isNotNull())
    )
    return (
        partitioned.withColumn(output_col, agg_func(value).over(row_window))
        .join(broadcast(carry_over), ["_group", "_slice"], "left")
        .select(
            *df.columns, merge_func(col("_carried"), col(output_col)).alias(output_col)
        )
    )
