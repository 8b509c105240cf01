"""High-cardinality aggregations with a bounded number of rows per task.

Spark sizes tasks by compressed bytes, and builds a hash table of all of a task's groups both before
and after the shuffle. In that table, narrow rows take twenty times their stored size. The rows are
therefore counted and repartitioned first, so more data means more tasks rather than larger ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

ROWS_PER_TASK = 500_000

# Number of hash slots used to count keys, and the maximum number that can be marked as hot.
_SLOTS = 1 << 14
_HOT_SLOTS = 1 << 10


def required_task_count(n_rows: float) -> int:
    """Return the number of tasks needed to hold ``n_rows`` rows in memory."""
    return max(math.ceil(n_rows / ROWS_PER_TASK), 1)


@dataclass(frozen=True)
class SkewAwarePartitioner:
    """A plan for repartitioning by ``keys``. Slots in ``hot_slots`` are too large for one task."""

    keys: Sequence[str]
    n_tasks: int
    hot_slots: Sequence[int]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], weight: Column | None = None
    ) -> SkewAwarePartitioner:
        """Build a partitioner in one eager pass over ``rows``, counting each as ``weight`` rows."""
        row_count = count("*") if weight is None else F.sum(weight)
        slot_counts = rows.groupBy(_hash_slot(keys).alias("slot")).agg(
            row_count.alias("load")
        )
        total = zeroifnull(F.sum("load"))
        hot_threshold = greatest(total / _HOT_SLOTS, lit(ROWS_PER_TASK))
        hot_slot_counts = F.filter(
            collect_list(struct("slot", "load")),
            lambda slot: slot["load"] > hot_threshold,
        )
        n_rows, hot_slots = slot_counts.agg(total, hot_slot_counts["slot"]).first()
        return cls(keys, required_task_count(n_rows), sorted(hot_slots))

    def is_hot(self) -> Column:
        """Return whether a row's keys hash to a hot slot. Null keys are hashed like any other."""
        return _hash_slot(self.keys).isin(*self.hot_slots)

    def aggregate(
        self, rows: DataFrame, group: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return ``group(rows)``, which must group by ``keys`` or a superset of them.

        Hot keys skip the repartition and are partially aggregated map-side, so they do not overload
        a task. The result is correct for any input; the measured counts only affect task sizes.
        """
        if self.n_tasks == 1:
            return group(rows)
        n_tasks = max(self.n_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        if not self.hot_slots:
            return group(rows.repartition(n_tasks, *self.keys))
        is_hot = _hash_slot(self.keys).isin(*self.hot_slots)
        non_hot_rows = rows.filter(~is_hot).repartition(n_tasks, *self.keys)
        return group(non_hot_rows).union(group(rows.filter(is_hot)))


def _hash_slot(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_SLOTS))
