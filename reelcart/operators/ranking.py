"""Top-k selection without a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_k(df: DataFrame, order_by: Sequence[str | Column], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``. Each task emits only its local top ``k``."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return each group's first ``k`` rows by ``order_by``, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle (for ``k`` up to 1000), so the task for a hot
    group receives at most ``k`` rows from each upstream task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)
