"""Grouped means and last-value lookups. All use map-side aggregation, so hot keys are cheap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, try_divide, when

Keys = Sequence[str | Column]


def sum_and_count(df: DataFrame, keys: Keys, value: str) -> DataFrame:
    """Return ``<value>_sum`` and ``n_<value>s`` per key, as mergeable partial aggregates."""
    return df.groupBy(*keys).agg(
        F.sum(value).alias(f"{value}_sum"), F.count(value).alias(f"n_{value}s")
    )


def merge_sums(partials: DataFrame, keys: Keys, value: str) -> DataFrame:
    """Merge partial aggregates from :func:`sum_and_count` by the same or coarser keys."""
    names = (f"{value}_sum", f"n_{value}s")
    return partials.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in names))


def with_mean(sums: DataFrame, value: str) -> DataFrame:
    """Replace the ``<value>_sum`` from :func:`sum_and_count` with the mean, ``avg_<value>``."""
    sum_col = f"{value}_sum"
    means = sums.withColumn(sum_col, try_divide(sum_col, f"n_{value}s"))
    return means.withColumnRenamed(sum_col, f"avg_{value}")


def mean_and_count(df: DataFrame, keys: Keys, value: str) -> DataFrame:
    """Return ``avg_<value>`` and ``n_<value>s`` per key."""
    return with_mean(sum_and_count(df, keys, value), value)


def merge_means(partials: DataFrame, keys: Keys, value: str) -> DataFrame:
    """Merge partial sums into the mean and count of the underlying rows, not a mean of means."""
    return with_mean(merge_sums(partials, keys, value), value)


def pivot_mean(
    partials: DataFrame,
    keys: Keys,
    pivot_col: str,
    columns: Mapping[str, str],
    value: str,
) -> DataFrame:
    """Pivot partial sums into one mean per key and category of ``pivot_col``.

    ``columns`` maps the categories to output column names. The mean is null for a category
    with no rows.
    """

    def category_mean(category: str) -> Column:
        total, count = (
            F.sum(when(col(pivot_col) == category, col(name)))
            for name in (f"{value}_sum", f"n_{value}s")
        )
        return try_divide(total, count)

    return partials.groupBy(*keys).agg(
        *(category_mean(category).alias(name) for category, name in columns.items())
    )


def sum_where(condition: Column, count_col: str) -> Column:
    """Sum ``count_col`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(count_col))), lit(0))


def last_non_null(attribute: str, order_col: str) -> Column:
    """Aggregate to the non-null ``attribute`` with the greatest ``order_col``, or null if none."""
    return max_by(attribute, when(col(attribute).isNotNull(), col(order_col)))


def latest_per_key(
    df: DataFrame, key: str, order_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per key, taking the latest non-null value of each attribute independently."""
    return df.groupBy(key).agg(
        *(last_non_null(name, order_col).alias(name) for name in attributes)
    )
