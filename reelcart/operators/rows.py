"""DataFrame helpers that control how rows are evaluated and partitioned."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from reelcart.operators.portions import SkewAwarePartitioner

# Column holding the number of identical rows that a deduplicated row represents.
COPY_COUNT_COLUMN = "n_copies"

_COPIES_PER_CHUNK = 4096


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a projected expression into every filter and conditional branch that
    uses it, which would split or parse a line many times. Wrapping the expressions in a generator
    prevents this.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_cols, inline(array(computed)))


def repeat_rows(rows: DataFrame, n_copies: Column, index_col: str) -> DataFrame:
    """Repeat each row ``n_copies`` times, with a zero-based copy index in ``index_col``.

    Each row's index range is first split into chunks and shuffled, so a row with a very large
    count is exploded across many tasks.
    """
    last_index = col("_last")
    chunks = (
        rows.withColumn("_last", n_copies.cast("bigint") - 1)
        .filter(last_index >= 0)
        .withColumn(
            "_first", explode(sequence(lit(0), last_index, lit(_COPIES_PER_CHUNK)))
        )
    )
    chunk_indices = sequence(
        "_first", least(last_index, col("_first") + (_COPIES_PER_CHUNK - 1))
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(rows.sparkSession), *chunks.columns
    )
    return repartitioned.select(*rows.columns, explode(chunk_indices).alias(index_col))


def merge_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, counting copies in :data:`COPY_COUNT_COLUMN`. Existing counts are summed.

    Duplicate rows compress so well that adaptive query execution, which measures bytes, does not
    detect them as skew. They are therefore collapsed before a join.
    """
    copy_count = (
        F.sum(COPY_COUNT_COLUMN) if COPY_COUNT_COLUMN in rows.columns else count("*")
    )
    return rows.groupBy(*rows.drop(COPY_COUNT_COLUMN).columns).agg(
        copy_count.alias(COPY_COUNT_COLUMN)
    )


def restore_duplicates(rows: DataFrame) -> DataFrame:
    """Undo :func:`merge_copies`. Only rows with a very large copy count are shuffled."""
    copy_count = col(COPY_COUNT_COLUMN)
    explode_copies = explode(array_repeat(lit(0), copy_count.cast("int")))
    low_count_rows = rows.filter(copy_count <= _COPIES_PER_CHUNK).withColumn(
        "_copy", explode_copies
    )
    high_count_rows = repeat_rows(
        rows.filter(copy_count > _COPIES_PER_CHUNK), copy_count, "_copy"
    )
    return low_count_rows.union(high_count_rows).drop(COPY_COUNT_COLUMN, "_copy")


def transform_distinct_rows(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply row-wise joins and filters to the distinct rows, then restore the duplicates.

    ``transform`` must pass through any columns it does not use. The rows are counted eagerly so
    that they can be deduplicated in tasks of bounded size.
    """
    distinct_rows = SkewAwarePartitioner.of(
        rows, rows.drop(COPY_COUNT_COLUMN).columns
    ).aggregate(rows, merge_copies)
    return restore_duplicates(transform(distinct_rows))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from query plans."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    ]
    return spark.range(1).select(*null_cols).limit(0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly to ``repartition`` stops adaptive query execution from coalescing
    partitions that are small in bytes but about to fan out into expensive work.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
