"""Data quality checks, reported as ``check_name``, ``n_checked`` and ``n_failed``.

Cross-table checks need no joins. A single aggregation counts the occurrences of every id in each
table, and all checks on that id are evaluated against those counts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnull, lit, struct, when

from reelcart.operators.rows import union_all


class Check(NamedTuple):
    """A failure predicate and an optional column holding the number of rows each row represents."""

    fails: Column
    weight: str | None = None


def run_checks(df: DataFrame, **checks: Check) -> DataFrame:
    """Run named checks in one pass. Return one row per check, even if the input is empty."""

    def summarize_check(name: str, check: Check) -> Column:
        weight = col(check.weight) if check.weight else lit(1)
        return struct(
            lit(name).alias("check_name"),
            F.sum(weight).alias("n_checked"),
            F.sum(when(check.fails, weight)).alias("n_failed"),
        )

    results = array(*(summarize_check(name, check) for name, check in checks.items()))
    return df.agg(results.alias("results")).select(inline("results")).fillna(0)


def count_key_occurrences(key: str, **tables: DataFrame) -> DataFrame:
    """Return one row per value of ``key``, as ``id``, with its row count in each table."""
    all_keys = union_all(
        df.select(col(key).alias("id"), lit(1).alias(name))
        for name, df in tables.items()
    )
    return all_keys.groupBy("id").agg(*(count(name).alias(name) for name in tables))


def foreign_key_check(table: str, referenced_table: str) -> Check:
    """Build a check for rows of ``table`` whose id is null or missing from ``referenced_table``.

    The check runs on the output of :func:`count_key_occurrences`.
    """
    return Check(isnull("id") | (col(referenced_table) == 0), weight=table)
