"""Exact top-k similar items, and exact spanning edges for the graph of frequent pairs.

Neither requires enumerating every pair in a huge group. Items that belong to the same oversized
groups form a *cohort*, regardless of their small groups, and only each cohort's representative
(its lowest item) is paired within those groups (see ``cooccurrence``). The overlap of two items
is then the overlap of their cohorts plus the small groups they share. A million items in the same
few oversized groups therefore take linear work, even if no two have identical sets of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelcart.operators.cooccurrence import (
    BLOCK_SIZE,
    PAIR_COLUMNS,
    add_large_group_counts,
    split_groups_by_size,
)
from reelcart.operators.joins import join_dimension, disable_broadcast_if_large
from reelcart.operators.portions import SkewAwarePartitioner
from reelcart.operators.ranking import top_k_per_group
from reelcart.operators.rows import union_all
from reelcart.workspace import materialize

_COHORT_PAIR = ("low", "high")


def nearest_items(
    rows: DataFrame,
    group: str,
    item: str,
    min_shared: int,
    k: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each ``item``'s ``k`` most similar ``other`` items that share ``min_shared`` groups.

    ``similarity`` is the Jaccard index: ``n_both`` divided by the number of groups containing
    either item. ``place`` is the 1-based rank, with ties broken in favour of the lower item.
    Duplicate rows count once and rows with a null are dropped.

    The cost is quadratic only in the number of distinct cohorts in one group.
    """
    groups = split_groups_by_size(rows, group, item, min_shared, block_size)
    pairs = groups.meetings
    if groups.crowd is None:
        return _top_k_neighbours(
            _symmetrize_pairs(
                groups.with_reach(pairs.filter(col("n_both") >= min_shared))
            ),
            k,
        )
    cohorts, representatives = _find_cohorts(groups.crowd)
    pairs, cohort_pairs = _count_overlaps(
        pairs, cohorts, representatives, min_shared, block_size
    )
    scored = _symmetrize_pairs(materialize(groups.with_reach(pairs)))
    direct_candidates = (
        SkewAwarePartitioner.of(scored, ["item"])
        .aggregate(scored, lambda df: _top_k_neighbours(df, k))
        .drop("place")
    )
    # A pair that shares a small group may also be a cohort candidate, with a lower count.
    candidates = direct_candidates.unionByName(
        _cohort_candidates(cohorts.join(groups.reach, "item"), cohort_pairs, k)
    )
    max_scores = (F.max(name).alias(name) for name in ("n_both", "similarity"))
    return _top_k_neighbours(candidates.groupBy("item", "other").agg(*max_scores), k)


def find_spanning_edges(
    rows: DataFrame,
    group: str,
    item: str,
    min_shared: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return a subset of the pairs sharing ``min_shared`` groups that preserves connectivity.

    An edge (``item_a``, ``item_b``) may be duplicated, in either direction. Members of an
    oversized group that are already known to be connected are not paired with each other.
    """
    groups = split_groups_by_size(rows, group, item, min_shared, block_size)
    pairs = groups.meetings
    if groups.crowd is None:
        return pairs.filter(col("n_both") >= min_shared).select(*PAIR_COLUMNS)
    cohorts, representatives = _find_cohorts(groups.crowd)
    hub_edges = materialize(_link_to_hubs(representatives, min_shared))
    pairs, cohort_pairs = _count_overlaps(
        pairs,
        cohorts,
        _flag_hub_connected(representatives, hub_edges),
        min_shared,
        block_size,
    )
    member_edges = cohorts.filter(col("n_large") >= min_shared).select("item", "cohort")
    edge_dfs = (
        pairs.select(*PAIR_COLUMNS),
        cohort_pairs.select(*_COHORT_PAIR),
        member_edges,
        hub_edges,
    )
    return union_all(df.toDF(*PAIR_COLUMNS) for df in edge_dfs).filter(
        "item_a != item_b"
    )


def _find_cohorts(large_memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each item's ``cohort`` and ``n_large`` count, and the representatives' memberships.

    Sets of groups are compared by 128-bit digests.
    """
    digest = array(*(bit_xor(xxhash64(lit(seed), "group")) for seed in range(2)))
    signatures = large_memberships.groupBy("item").agg(
        count("*").alias("n_large"), digest.alias("digest")
    )
    cohort_ids = signatures.groupBy("digest").agg(F.min("item").alias("cohort"))
    cohorts = materialize(
        join_dimension(signatures, cohort_ids, "digest").select(
            "item", "cohort", "n_large"
        )
    )
    return cohorts, join_dimension(
        large_memberships, cohorts.filter("item = cohort").drop("cohort"), "item"
    )


def _count_overlaps(
    pairs: DataFrame,
    cohorts: DataFrame,
    representatives: DataFrame,
    min_shared: int,
    block_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent ``pairs`` with their total counts, and the frequent cohort pairs."""
    # Pairs are counted in the task of their first item, so most are pruned without a shuffle.
    pairs = pairs.join(cohorts.toDF("item_a", "cohort_a", "large_a"), "item_a", "left")
    pairs = pairs.filter(col("n_both") + zeroifnull("large_a") >= min_shared)
    pairs = join_dimension(
        pairs, cohorts.toDF("item_b", "cohort_b", "large_b"), "item_b", "left"
    )
    max_large_overlap = least(zeroifnull("large_a"), zeroifnull("large_b"))
    cohort_cols = (
        when(max_large_overlap > 0, func("cohort_a", "cohort_b"))
        for func in (least, greatest)
    )
    candidates = pairs.filter(col("n_both") + max_large_overlap >= min_shared).select(
        *PAIR_COLUMNS, "n_both", *cohort_cols
    )
    pairs = materialize(candidates.toDF(*PAIR_COLUMNS, "n_both", *_COHORT_PAIR))

    # A cohort pair is needed only if its overlap makes its highest-count item pair frequent.
    cross_cohort = pairs.filter("low < high")
    max_counts = SkewAwarePartitioner.of(cross_cohort, _COHORT_PAIR).aggregate(
        cross_cohort, lambda df: df.groupBy(*_COHORT_PAIR).agg(F.max("n_both"))
    )
    cross_counts = add_large_group_counts(
        max_counts.toDF(*PAIR_COLUMNS, "n_both"),
        representatives,
        min_shared,
        block_size,
    )
    overlaps = cross_counts.drop("n_both").union(cohorts.filter("item = cohort"))
    overlaps = materialize(overlaps.toDF(*_COHORT_PAIR, "n_large"))
    total_count = (col("n_both") + zeroifnull("n_large")).alias("n_both")
    pairs = join_dimension(
        pairs, disable_broadcast_if_large(overlaps), _COHORT_PAIR, "left"
    ).select(*PAIR_COLUMNS, total_count)
    return pairs.filter(col("n_both") >= min_shared), overlaps.filter(
        col("n_large") >= min_shared
    )


def _cohort_candidates(
    members: DataFrame, cohort_pairs: DataFrame, k: int
) -> DataFrame:
    """Generate each item's top-k neighbour candidates from oversized groups alone.

    For equal overlap, an item in fewer groups is more similar. For each overlap size a cohort
    therefore needs only the ``k + 1`` least frequent items, one of which may be the query item.
    """
    frequency_order = ["n_b", "other"]
    neighbours = members.select("cohort", "item", "count").toDF(
        "partner", "other", "n_b"
    )
    least_frequent = top_k_per_group(
        neighbours, ["partner"], frequency_order, k + 1
    ).drop("place")
    reversed_pairs = cohort_pairs.filter("low < high").select("high", "low", "n_large")
    symmetric_pairs = cohort_pairs.union(reversed_pairs).toDF(
        "cohort", "partner", "n_both"
    )
    cohort_candidates = join_dimension(symmetric_pairs, least_frequent, "partner")
    top_candidates = top_k_per_group(
        cohort_candidates, ["cohort", "n_both"], frequency_order, k + 1
    )
    item_candidates = join_dimension(
        members.withColumnRenamed("count", "n_a"), top_candidates, "cohort"
    )
    return _with_jaccard_similarity(
        item_candidates.filter("item != other"), "item", "other"
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    both_directions = stack(lit(2), *PAIR_COLUMNS, *reversed(PAIR_COLUMNS)).alias(
        "item", "other"
    )
    return _with_jaccard_similarity(pairs, *PAIR_COLUMNS).select(
        both_directions, "n_both", "similarity"
    )


def _with_jaccard_similarity(pairs: DataFrame, *item_cols: str) -> DataFrame:
    union_size = col("n_a") + col("n_b") - col("n_both")
    return pairs.select(
        *item_cols, "n_both", (col("n_both") / union_size).alias("similarity")
    )


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(candidates, ["item"], [desc("similarity"), "other"], k)


def _link_to_hubs(large_memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return the ``item``-to-``hub`` edges that can be found without enumerating pairs.

    A group's hub is its member with the most oversized groups. If ``min_shared`` of an item's
    groups have the same hub, the item and that hub share those groups.
    """
    hubs = large_memberships.groupBy("group").agg(
        F.max(struct("n_large", "item")).alias("hub")
    )
    hub_counts = (
        join_dimension(large_memberships, hubs, "group").groupBy("item", "hub").count()
    )
    frequent_hubs = hub_counts.filter(col("count") >= min_shared)
    return frequent_hubs.groupBy("item").agg(F.max("hub")["item"].alias("hub"))


def _flag_hub_connected(
    large_memberships: DataFrame, hub_edges: DataFrame
) -> DataFrame:
    """Flag as ``settled`` the members linked to their group's most common hub."""
    with_hubs = join_dimension(large_memberships, hub_edges, "item", "left")
    hub_counts = with_hubs.dropna(subset="hub").groupBy("group", "hub").count()
    top_hubs = hub_counts.groupBy("group").agg(
        F.max(struct("count", "hub"))["hub"].alias("main")
    )
    is_connected = coalesce(col("hub") == col("main"), lit(False)).alias("settled")
    return join_dimension(with_hubs, top_hubs, "group", "left").select(
        "group", "item", is_connected
    )
