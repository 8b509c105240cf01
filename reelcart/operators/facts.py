"""Fact tables with a single join key, which may be skewed by hot keys or heavily duplicated rows.

:class:`FactTable` collapses duplicate rows before each join. :class:`BucketedFactTable` does so
once and stores the result bucketed by the key, so later joins and aggregations on that key need no
shuffle. :class:`UnskewedFactTable` has no hot keys, so one shuffle serves both a join and the
aggregations after it. All three provide ``COPY_COUNT_COLUMN``, so they are interchangeable.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, greatest, lit

from reelcart.operators.joins import (
    join_dimension,
    filter_to_key_range,
    bloom_prefilter,
)
from reelcart.operators.portions import SkewAwarePartitioner, required_task_count
from reelcart.operators.rows import (
    COPY_COUNT_COLUMN,
    merge_copies,
    get_shuffle_partitions,
    union_all,
)
from reelcart.workspace import materialize, new_scratch_path

_ROWS_PER_BUCKET = 2_000_000
# A key is hot if its row count exceeds both this fraction of a bucket and _SMALL_ROW_COUNT.
_HOT_KEY_FRACTION = 1 / 4
_SMALL_ROW_COUNT = 1000
# A joined row uses the memory of about two narrow rows in each of an aggregation's two hash tables.
_JOINED_WEIGHT = 4


@dataclass(frozen=True)
class FactTable:
    """A fact table as scanned, with no particular partitioning."""

    rows: DataFrame
    key: str

    @staticmethod
    def of(rows: DataFrame | FactTable, key: str) -> FactTable:
        """Wrap a DataFrame with a copy count of 1 per row, or return a fact table unchanged."""
        return (
            rows
            if isinstance(rows, FactTable)
            else FactTable(rows.withColumn(COPY_COUNT_COLUMN, lit(1)), key)
        )

    def join(
        self, dimension: DataFrame, columns: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the key, ``columns`` and copy count to a dimension that has one row per key."""
        deduplicated = merge_copies(
            self.rows.select(self.key, *columns, COPY_COUNT_COLUMN)
        )
        return join_dimension(deduplicated, dimension, self.key, how)

    def aggregate(self, *measures: Column, by: Sequence[str] = ()) -> DataFrame:
        """Aggregate ``measures``, grouping by the key and any ``by`` columns."""
        return self.rows.groupBy(self.key, *by).agg(*measures)

    def narrowed_to(self, dimension: DataFrame) -> FactTable:
        """Filter out at scan time most rows that an inner join with ``dimension`` would drop."""
        in_range = filter_to_key_range(self.rows, dimension, self.key)
        return replace(self, rows=bloom_prefilter(in_range, dimension, self.key))

    def split_for(self, *sources: DataFrame) -> list[FactTable]:
        """Isolate hot keys before a join with a dimension derived from the ``sources`` tables.

        The parts have disjoint keys, so each can be joined and aggregated independently. Facts and
        sources are counted eagerly to size the tasks. A table that fits in one task is not split.
        """
        partitioner = SkewAwarePartitioner.of(
            self.rows, [self.key], lit(_JOINED_WEIGHT)
        )
        if partitioner.n_tasks == 1:
            return [self]
        required_tasks = partitioner.n_tasks + required_task_count(
            sum(source.count() for source in sources)
        )
        n_tasks = max(required_tasks, get_shuffle_partitions(self.rows.sparkSession))
        unskewed_df = self.rows.filter(~partitioner.is_hot())
        hot_df = self.rows.filter(partitioner.is_hot())
        return [
            UnskewedFactTable(unskewed_df, self.key, n_tasks),
            FactTable(hot_df, self.key),
        ]


@dataclass(frozen=True)
class UnskewedFactTable(FactTable):
    """A fact table without hot keys. It and its dimension fit in memory across ``n_tasks`` tasks."""

    n_tasks: int

    def join(
        self, dimension: DataFrame, columns: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join with a shuffle hash join, leaving the result partitioned by key.

        Duplicate rows are not collapsed, since they cannot overload a task.
        """
        fact_df = self.rows.select(self.key, *columns, COPY_COUNT_COLUMN).repartition(
            self.n_tasks, self.key
        )
        dimension_df = dimension.repartition(self.n_tasks, self.key)
        return fact_df.join(dimension_df.hint("shuffle_hash"), self.key, how)


@dataclass(frozen=True)
class BucketedFactTable(FactTable):
    """A fact table stored bucketed by key.

    Rows with ``hot_keys`` would overfill a bucket, so they are stored separately in ``apart``.
    """

    bucketed: DataFrame
    apart: DataFrame
    hot_keys: list
    n_buckets: int

    @classmethod
    def store(cls, rows: DataFrame, key: str, n_buckets: int) -> BucketedFactTable:
        """Bucket and store a table with no null keys. It is scanned repeatedly but shuffled once."""
        n_rows = rows.groupBy().count().scalar()
        hot_key_threshold = greatest(
            n_rows * _HOT_KEY_FRACTION / n_buckets, lit(_SMALL_ROW_COUNT)
        )
        # At most four keys per bucket can exceed the threshold.
        hot_key_counts = (
            rows.groupBy(key).count().filter(col("count") > hot_key_threshold)
        )
        hot_keys = [row[0] for row in hot_key_counts.collect()]
        is_hot = col(key).isin(hot_keys)
        unskewed_df = merge_copies(rows.filter(~is_hot).repartition(n_buckets, key))
        bucketed_df = store_bucketed(unskewed_df, key, n_buckets)
        hot_df = (
            materialize(merge_copies(rows.filter(is_hot)))
            if hot_keys
            else bucketed_df.limit(0)
        )
        return cls(
            bucketed_df.union(hot_df), key, bucketed_df, hot_df, hot_keys, n_buckets
        )

    def join(
        self, dimension: DataFrame, columns: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        hot_dimension = broadcast(dimension.filter(col(self.key).isin(self.hot_keys)))
        return union_all(
            fact_df.select(self.key, *columns, COPY_COUNT_COLUMN).join(
                dimension_df, self.key, how
            )
            for fact_df, dimension_df in (
                (self.bucketed, dimension),
                (self.apart, hot_dimension),
            )
        )

    def aggregate(self, *measures: Column, by: Sequence[str] = ()) -> DataFrame:
        parts = self.bucketed, self.apart
        return union_all(
            fact_df.groupBy(self.key, *by).agg(*measures) for fact_df in parts
        )

    def narrowed_to(self, dimension: DataFrame) -> FactTable:
        """Return the table unchanged: it is not shuffled, so prefiltering would save nothing."""
        return self

    def split_for(self, *sources: DataFrame) -> list[FactTable]:
        """Return the table unsplit, since its hot keys are already stored separately."""
        return [self]


def choose_bucket_count(rows: DataFrame) -> int:
    """Choose a bucket count from the table's row count, with at least one bucket per core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(rows.count() / _ROWS_PER_BUCKET), cores)


def store_bucketed(rows: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Write rows to scratch space as one file per bucket of ``key``, and return a scan of them.

    Two such tables with the same bucket count join without a shuffle. There must be no hot keys.
    """
    spark = rows.sparkSession
    table_name = f"reelcart_{uuid.uuid4().hex}"
    writer = rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "buckets"))
    # Spark reads bucketing metadata only from the catalog. The scan retains it after the drop.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
