"""Skew-aware joins between a large fact table and a dimension table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from reelcart.operators.portions import required_task_count
from reelcart.operators.rows import get_shuffle_partitions, transform_distinct_rows

# Use several salt buckets per task for hot keys, since hashing assigns buckets to tasks at random.
_SLICES_PER_TASK = 16

# Maximum number of 64-bit words in a Bloom filter, and the bits each key sets within one word.
_BLOOM_WORDS = 1 << 20
_BLOOM_BITS_PER_KEY = 3


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a dimension that has at most a few rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Null keys never match.

    There is no broadcast hint, because users, movies and orders all grow with the data: Spark
    broadcasts a side when its size is under the session's threshold and shuffles otherwise. In
    a shuffle join, adaptive query execution (AQE) splits a hot key's fact rows across tasks. It
    detects skew by compressed size and so misses skew caused by duplicate rows: collapse those
    first, or use :func:`join_dimension_salted`. If both sides are unique on the join key, prefer
    a plain join, which can reuse their partitioning.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"the facts of a {how} join cannot be split")
    keys = [on] if isinstance(on, str) else list(on)
    fact_keys = {f"_fact_{key}": _skew_join_key(key) for key in keys}
    dimension_keys = {f"_dimension_{key}": _skew_join_key(key) for key in keys}
    for key in keys:
        dimension = dimension.filter(col(key).isNotNull())
        if how in ("inner", "semi"):
            facts = facts.filter(col(key).isNotNull())
    join_conditions = [
        col(left) == col(right) for left, right in zip(fact_keys, dimension_keys)
    ]
    return (
        facts.withColumns(fact_keys)
        .join(dimension.withColumns(dimension_keys).drop(*keys), join_conditions, how)
        .drop(*fact_keys, *dimension_keys)
    )


def disable_broadcast_if_large(dimension: DataFrame) -> DataFrame:
    """Eagerly count a dimension and hint a sort-merge join if it has too many rows for one task.

    Spark estimates size from stored bytes, so a narrow table with millions of rows can fall under
    the broadcast threshold.
    """
    return (
        dimension.hint("merge")
        if required_task_count(dimension.count()) > 1
        else dimension
    )


def join_dimension_salted(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join like :func:`join_dimension`, but salt hot keys based on their exact row counts.

    A key's number of salts is proportional to its share of the fact rows, and its dimension rows
    are replicated once per salt. ``counts`` has the columns ``key`` and ``count``; pass it when it
    is cheaper to obtain than by counting ``facts``.

    A fact row's salt is derived from its values and its input partition, never from row order, so
    a retried task sends each row to the same shuffle partition.
    """
    if counts is None:
        counts = facts.groupBy(key).count()
    n_buckets = _SLICES_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    buckets_per_key = ceil(
        col("count") / counts.agg(F.sum("count")).scalar() * n_buckets
    )
    # Fewer than ``n_buckets`` keys can need more than one bucket, which bounds the broadcast size.
    hot_keys = counts.select(
        col(key).alias("_hot"), buckets_per_key.alias("_salts")
    ).filter("_salts > 1")

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(broadcast(hot_keys), col(key).eqNullSafe(col("_hot")), "left")
        return joined.withColumn("_salt", salt).drop("_hot", "_salts")

    n_salts = coalesce("_salts", lit(1))
    salt_hash = F.hash(*facts.columns).cast("bigint") + spark_partition_id()
    salted_facts = with_salt(facts, pmod(salt_hash, n_salts))
    replicated_dimension = with_salt(dimension, explode(sequence(lit(0), n_salts - 1)))
    return join_dimension(salted_facts, replicated_dimension, [key, "_salt"], how).drop(
        "_salt"
    )


def find_unmatched(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the fact rows whose join key is null or missing from the dimension."""
    return transform_distinct_rows(
        facts, lambda df: join_dimension(df, dimension, on, "anti")
    )


def filter_to_key_range(dimension: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Filter a dimension to the key range of ``facts``, without affecting which rows match.

    The bounds are computed eagerly so that they are pushed down to the Parquet scan as literals.
    If IDs increase over time, a small batch of recent facts then reads only a small part of a
    large dimension.
    """
    min_key, max_key = facts.agg(F.min(key), F.max(key)).first()
    return dimension.filter(col(key).between(min_key, max_key))


def bloom_prefilter(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Drop most unmatched fact rows in the scan stage, using a Bloom filter of the dimension keys.

    Matching rows are never dropped. Spark only injects its own runtime Bloom filter for
    dimensions of a few megabytes. This one is broadcast as a table of its non-zero words, so its
    size is bounded. The false positive rate is about 10% at ten million keys, and most unmatched
    rows pass beyond fifty million.
    """
    key_hash = xxhash64(col(key).try_cast(facts.schema[key].dataType))
    word_index = pmod(shiftright(key_hash, 32), lit(_BLOOM_WORDS))
    mask = lit(0)
    for i in range(_BLOOM_BITS_PER_KEY):
        bit_index = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index).bitwiseOR(
            mask
        )
    bloom_filter = dimension.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bloom")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bloom").bitwiseAND(mask) == mask
    )
    return facts.join(broadcast(bloom_filter), might_contain, "semi")


def _skew_join_key(key: str) -> Column:
    """Wrap a join key in an identity expression so that the join gets its own shuffle.

    AQE splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on the output partitioning. An aggregation or another join on the same key,
    upstream or downstream, would share the shuffle and pin the hot key to a single task.
    """
    return greatest(key, key)
