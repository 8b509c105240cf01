"""Exact co-occurrence counts for frequent item pairs, such as products ordered together.

A self-join would enumerate every pair in every group, which is quadratic in the size of a huge
group. Three optimizations avoid this while keeping the counts exact:

* Items that are in fewer groups than required are dropped first.
* Each item is excluded from pair generation in its ``min_shared - 1`` largest oversized groups. A
  pair that shares ``min_shared`` groups is still generated in the smallest of them, and the
  excluded groups are then looked up for that pair alone. This is the prefix filter of
  set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006). The largest group therefore yields no
  pairs at all.
* The rest of each group is split into blocks of about ``block_size`` items, and each pair of
  blocks is a separate unit of work, so no task ever holds a large group.

Pairs from small groups are not shuffled. Instead, each item is shuffled with an array of its
partners in a group, and the pairs are exploded and counted after the shuffle, with the number of
tasks scaled to the number of pairs.

Jobs that need only each item's nearest neighbours, or only connectivity, use ``cohorts``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from reelcart.operators.joins import join_dimension, disable_broadcast_if_large
from reelcart.operators.portions import SkewAwarePartitioner, required_task_count
from reelcart.operators.ranking import top_k_per_group
from reelcart.operators.rows import get_shuffle_partitions, union_all
from reelcart.workspace import materialize

BLOCK_SIZE = 256

PAIR_COLUMNS = ("item_a", "item_b")

# Number of array elements that use about as much memory as one row.
_ITEMS_PER_ROW = 8


class SplitGroups(NamedTuple):
    """Frequent items, their pair counts in small groups, and their oversized-group memberships.

    ``reach`` has each ``item`` and its ``count`` of groups. ``meetings`` has one row per pair, with
    the number of shared small groups as ``n_both``, and ``n_meetings`` is the sum of those counts.
    ``crowd`` has one row per oversized ``group`` and ``item``, or is ``None`` if there are none.
    """

    reach: DataFrame
    meetings: DataFrame
    n_meetings: float
    crowd: DataFrame | None

    def with_reach(self, pairs: DataFrame) -> DataFrame:
        """Add ``n_a`` and ``n_b``, the number of groups containing each item of the pair."""
        pairs = join_dimension(pairs, self.reach.toDF("item_a", "n_a"), "item_a")
        return join_dimension(pairs, self.reach.toDF("item_b", "n_b"), "item_b")


def frequent_pairs(
    rows: DataFrame,
    group: str,
    item: str,
    min_shared: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each pair ``item_a < item_b`` that co-occurs in at least ``min_shared`` groups.

    ``n_both`` counts the groups with both items, and ``n_a`` and ``n_b`` those with each.
    Duplicate rows count once and rows with a null are dropped.
    """
    groups = split_groups_by_size(rows, group, item, min_shared, block_size)
    if groups.crowd is None:
        pairs = groups.meetings
    else:
        pairs = add_large_group_counts(
            groups.meetings, groups.crowd, min_shared, block_size, groups.n_meetings
        )
    return groups.with_reach(pairs.filter(col("n_both") >= min_shared).drop("n_large"))


def split_groups_by_size(
    rows: DataFrame, group: str, item: str, min_shared: int, block_size: int
) -> SplitGroups:
    """Drop items in fewer than ``min_shared`` groups, and separate small from oversized groups."""
    if min_shared < 1:
        raise ValueError("pairs must share at least one group")
    group_items = rows.select(
        col(group).alias("group"), col(item).alias("item")
    ).dropna()
    deduplicated = SkewAwarePartitioner.of(group_items, group_items.columns).aggregate(
        group_items, lambda df: df.distinct()
    )
    memberships = materialize(deduplicated)
    count = col("count")
    item_counts = materialize(
        memberships.groupBy("item").count().filter(count >= min_shared)
    )
    frequent_memberships = join_dimension(
        memberships, disable_broadcast_if_large(item_counts), "item", "semi"
    )
    partitioner = SkewAwarePartitioner.of(memberships, ["group"])
    group_sizes = materialize(
        partitioner.aggregate(
            frequent_memberships, lambda df: df.groupBy("group").count()
        )
    )
    oversized = materialize(group_sizes.filter(count > block_size))
    small_memberships = join_dimension(frequent_memberships, oversized, "group", "anti")
    pair_counts, n_cooccurrences = _count_cooccurrences(
        small_memberships, group_sizes.filter(count <= block_size), item_counts
    )
    if oversized.isEmpty():
        return SplitGroups(item_counts, pair_counts, n_cooccurrences, None)
    large_memberships = materialize(
        join_dimension(frequent_memberships, oversized, "group", "semi")
    )
    return SplitGroups(item_counts, pair_counts, n_cooccurrences, large_memberships)


def _count_cooccurrences(
    memberships: DataFrame, group_sizes: DataFrame, item_counts: DataFrame
) -> tuple[DataFrame, float]:
    """Return the number of groups each pair shares, and the sum of those counts."""
    count = col("count")
    totals = (zeroifnull(F.sum(expr)) for expr in (count, count * (count - 1) / 2))
    n_members, n_pairs = group_sizes.agg(*totals).first()
    blocks = _collect_blocks(
        memberships, "group", n_rows=n_members + n_pairs / _ITEMS_PER_ROW
    )
    higher_items = F.slice("items", col("place") + 2, size("items"))
    adjacency_lists = (
        blocks.select(sort_array("items").alias("items"))
        .select(posexplode("items").alias("place", "item_a"), "items")
        .filter(col("place") + 1 < size("items"))
        .select("item_a", higher_items.alias("partners"))
    )

    def count_pairs(df: DataFrame) -> DataFrame:
        pairs = df.select("item_a", explode("partners").alias("item_b"))
        return pairs.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("n_both"))

    expected_pairs = count * (n_pairs / max(n_members, 1))
    partitioner = SkewAwarePartitioner.of(
        item_counts.toDF("item_a", "count"), ["item_a"], expected_pairs
    )
    return partitioner.aggregate(adjacency_lists, count_pairs), n_pairs


def add_up(pairs: DataFrame) -> DataFrame:
    """Group by item pair and sum each count column."""
    count_cols = pairs.drop(*PAIR_COLUMNS).columns
    return pairs.groupBy(*PAIR_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def add_large_group_counts(
    pair_counts: DataFrame,
    large_memberships: DataFrame,
    min_shared: int,
    block_size: int,
    n_cooccurrences: float = 0,
) -> DataFrame:
    """Count each pair's shared oversized groups as ``n_large``, and add that to ``n_both``.

    Pairs that cannot reach ``min_shared`` may be omitted. If ``large_memberships`` has a
    ``settled`` column, two members that both have the flag in a group are not paired there, so
    they may be undercounted. ``n_cooccurrences`` is an upper bound on the row count of
    ``pair_counts``, used only to choose the number of tasks.
    """
    if "settled" not in large_memberships.columns:
        large_memberships = large_memberships.withColumn("settled", lit(False))
    group_sizes = large_memberships.groupBy("group").agg(
        F.count("*"), count_if("settled")
    )
    large_memberships = materialize(
        join_dimension(
            large_memberships, group_sizes.toDF("group", "size", "n_settled"), "group"
        )
    )
    largest_groups = top_k_per_group(
        large_memberships, ["item"], [desc("size"), "group"], min_shared - 1
    )
    excluded = largest_groups.select("group", "item")
    prefix_memberships = large_memberships.join(excluded, ["group", "item"], "anti")
    blocks = _split_into_blocks(prefix_memberships, block_size)
    block_pairs = _pairs_within_blocks(blocks.filter("block < n_partners")).union(
        _pairs_across_blocks(blocks)
    )
    unit_counts = {"n_both": lit(1), "n_large": lit(1)}
    all_pairs = pair_counts.withColumn("n_large", lit(0)).union(
        block_pairs.withColumns(unit_counts)
    )
    # A pair has at most one row per oversized group, so there are no hot keys.
    partitioner = SkewAwarePartitioner(
        PAIR_COLUMNS,
        required_task_count(
            n_cooccurrences + _count_candidate_pairs(prefix_memberships)
        ),
        hot_slots=[],
    )
    partial_counts = partitioner.aggregate(all_pairs, add_up)

    excluded_by_item = excluded.groupBy("item").agg(collect_list("group"))
    for item_col, excluded_col in zip(PAIR_COLUMNS, ("out_a", "out_b")):
        partial_counts = join_dimension(
            partial_counts,
            excluded_by_item.toDF(item_col, excluded_col),
            item_col,
            "left",
        )
        partial_counts = partial_counts.withColumn(
            excluded_col, coalesce(excluded_col, array())
        )
    # The shared groups excluded for either item all appear in one of the two exclusion lists.
    upper_bound = col("n_both") + greatest(size("out_a"), size("out_b"))
    candidates = materialize(partial_counts.filter(upper_bound >= min_shared))

    excluded_only_b = array_except("out_b", "out_a")
    probes = union_all(
        candidates.select(
            *PAIR_COLUMNS, explode(groups).alias("group"), col(other_item).alias("item")
        )
        for groups, other_item in (
            (col("out_a"), "item_b"),
            (excluded_only_b, "item_a"),
        )
    )
    membership_lookup = disable_broadcast_if_large(
        large_memberships.select("group", "item")
    )
    matches = join_dimension(probes, membership_lookup, ["group", "item"], "semi")
    counts = candidates.drop("out_a", "out_b").union(
        matches.select(*PAIR_COLUMNS).withColumns(unit_counts)
    )
    return SkewAwarePartitioner.of(candidates, PAIR_COLUMNS).aggregate(counts, add_up)


def _count_candidate_pairs(memberships: DataFrame) -> float:
    """Count the pairs the groups generate, excluding those where both members are ``settled``."""
    n_members = F.count("*")
    n_connected = count_if("settled")
    n_pairs = n_members / 2 * (n_members - 1) - n_connected / 2 * (n_connected - 1)
    per_group = memberships.groupBy("group").agg(n_pairs.alias("n_pairs"))
    return per_group.agg(zeroifnull(F.sum("n_pairs"))).first()[0]


def _collect_blocks(memberships: DataFrame, *keys: str, n_rows: float = 0) -> DataFrame:
    n_tasks = max(
        required_task_count(n_rows), get_shuffle_partitions(memberships.sparkSession)
    )
    repartitioned = memberships.repartition(n_tasks, *keys)
    return repartitioned.groupBy(*keys).agg(collect_list("item").alias("items"))


def _split_into_blocks(memberships: DataFrame, block_size: int) -> DataFrame:
    """Hash each group's members into blocks, numbering the blocks of ``settled`` members last.

    Each block is to be paired with the first ``n_partners`` blocks of its group.
    """
    is_connected = col("settled")
    n_unconnected_blocks = ceil((col("size") - col("n_settled")) / block_size)
    n_connected_blocks = ceil(col("n_settled") / block_size)
    block_index = pmod(
        xxhash64("item"),
        when(is_connected, n_connected_blocks).otherwise(n_unconnected_blocks),
    )
    block_cols = {
        "block": block_index + when(is_connected, n_unconnected_blocks).otherwise(0),
        "n_partners": n_unconnected_blocks
        + when(is_connected, 0).otherwise(n_connected_blocks),
    }
    return _collect_blocks(
        memberships.withColumns(block_cols).filter("n_partners > 0"),
        "group",
        *block_cols,
    )


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    return (
        blocks.select(explode("items").alias("item_a"), "items")
        .select("item_a", explode("items").alias("item_b"))
        .filter(col("item_a") < col("item_b"))
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    partner_ids = sequence(lit(0), col("n_partners") - 1)
    replicated = blocks.withColumn("partner", explode(partner_ids))
    lower = replicated.filter(col("block") < col("partner"))
    upper = replicated.filter(col("block") > col("partner"))
    join_keys = ["group", "low", "high"]
    n_tasks = get_shuffle_partitions(blocks.sparkSession)
    lower = lower.select("group", "block", "partner", "items").toDF(*join_keys, "these")
    upper = upper.select("group", "partner", "block", "items").toDF(*join_keys, "those")
    return (
        lower.repartition(n_tasks, *join_keys)
        .join(upper.repartition(n_tasks, *join_keys).hint("merge"), join_keys)
        .select(explode("these").alias("this"), "those")
        .select("this", explode("those").alias("that"))
        .select(least("this", "that"), greatest("this", "that"))
        .toDF(*PAIR_COLUMNS)
    )
