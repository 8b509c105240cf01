"""Convert numeric values to labels and flags. Null input always gives null output."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when


def bucketize(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label a value by its half-open bucket.

    Each edge is an exclusive upper bound. Values at or above the last edge get the last label.
    """
    if len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError("bands need ascending edges and one more label than edges")
    cases = [when(value < edge, label) for edge, label in zip(edges, labels)]
    return coalesce(*cases, when(value.isNotNull(), labels[-1]))


def tier(value: Column, low: Column | float, mid: Column | float) -> Column:
    """Label a value ``Low`` up to and including ``low``, ``Mid`` up to ``mid``, else ``High``."""
    return when(value <= low, "Low").when(value <= mid, "Mid").when(value > mid, "High")


def level_flags(value: Column, levels: Iterable[int]) -> dict[str, Column]:
    """One-hot encode ``value`` as one boolean column per level, named ``level_<n>``."""
    return {f"level_{level}": value == level for level in levels}
