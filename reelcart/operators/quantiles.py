"""Discrete (non-interpolated) quantiles, approximated with a sketch or computed exactly."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, percentile_approx, when

from reelcart.operators.joins import join_dimension
from reelcart.operators.ordered import running_total
from reelcart.session import map_concurrently

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000


def approx_quantiles(column: str, probabilities: Sequence[float]) -> Column:
    """Aggregate to an array of approximate quantiles in bounded memory; null if no values exist."""
    return percentile_approx(column, list(probabilities), SKETCH_ACCURACY)


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return a ``quantiles`` array per group, ignoring rows with a null value or group key.

    The quantile ``p`` of ``n`` values is the value at rank ``ceil(p * n)`` in ascending order.
    Unlike Spark's built-in exact percentiles, this does not collect a group's values in one task.
    """
    values = df.select(*group_by, col(column).alias("value")).dropna()
    histogram = values.groupBy(*group_by, "value").count()
    cumulative_counts = running_total(
        histogram, "count", "reached", ["value"], group_by
    )
    group_sizes = values.groupBy(*group_by).agg(count("*").alias("size"))
    cumulative_counts = (
        join_dimension(cumulative_counts, group_sizes, group_by)
        if group_by
        else cumulative_counts.withColumn("size", group_sizes.scalar())
    )

    def build_quantile_expr(probability: float) -> Column:
        target_rank = col("size") * lit(Decimal(str(probability)))
        return F.min(when(col("reached") >= target_rank, col("value")))

    quantiles = array(*map(build_quantile_expr, probabilities))
    return cumulative_counts.groupBy(*group_by).agg(quantiles.alias("quantiles"))


def compute_cut_points(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    *,
    exact: bool = False,
) -> dict[str, list[Any]]:
    """Return the quantiles of each column's non-null values; all ``None`` if it has no values."""
    if exact:
        column_quantiles = map_concurrently(
            df.sparkSession,
            lambda name: exact_quantiles(df, name, probabilities).first().quantiles,
            columns,
        )
    else:
        column_quantiles = df.agg(
            *(approx_quantiles(name, probabilities) for name in columns)
        ).first()
    return {
        name: cut_points or [None] * len(probabilities)
        for name, cut_points in zip(columns, column_quantiles)
    }
