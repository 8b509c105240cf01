"""Approximate distinct counts using HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate

# 2**14 registers: 16 KB per sketch and a standard error of 0.8%.
REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column into a sketch that can be stored and merged."""
    return hll_sketch_agg(column, REGISTER_BITS)


def estimated_distinct(column: str) -> Column:
    """Aggregate to an approximate count of distinct non-null values."""
    return hll_sketch_estimate(distinct_sketch(column))
