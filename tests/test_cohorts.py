"""Test nearest neighbours and spanning edges against a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import permutations
from random import Random

import pytest

from reelcart.operators.cohorts import find_spanning_edges, nearest_items
from tests.support import make_df, rows_of, sorted_rows

MEMBERSHIPS_SCHEMA = "basket int, product int"


def generate_item_groups(seed: int) -> dict[int, set[int]]:
    """Map each item to its groups: a shared, sometimes perturbed set of large groups plus small ones."""
    rng = Random(seed)
    patterns = [set(rng.sample(range(12), size)) for size in (0, 1, 2, 2, 3, 4, 6)]
    return {
        item: rng.choice(patterns)
        ^ set(rng.sample(range(12), rng.choice([0, 0, 0, 1])))
        | set(
            rng.sample(
                range(100 + item % 12 * 9, 109 + item % 12 * 9), rng.randint(0, 4)
            )
        )
        for item in range(140)
    }


def make_memberships_df(spark, groups: dict[int, set[int]]):
    rows = [
        (group, item) for item, item_groups in groups.items() for group in item_groups
    ]
    return make_df(spark, [*rows, *rows[:40], (None, 1), (1, None)], MEMBERSHIPS_SCHEMA)


def to_component_sets(edges) -> set[frozenset]:
    components: dict[int, frozenset] = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.mark.parametrize(
    ("min_shared", "k", "block_size"), [(1, 2, 3), (3, 4, 8), (2, 3, 500)]
)
def test_nearest_items_match_brute_force_jaccard_ranking(
    spark, min_shared, k, block_size
):
    groups = generate_item_groups(min_shared)
    expected = []
    for item, item_groups in groups.items():
        ranked = sorted(
            (
                -len(item_groups & other_groups) / len(item_groups | other_groups),
                other,
                len(item_groups & other_groups),
            )
            for other, other_groups in groups.items()
            if other != item and len(item_groups & other_groups) >= min_shared
        )
        expected += [
            (item, other, n, -neg_jaccard, rank)
            for rank, (neg_jaccard, other, n) in enumerate(ranked[:k], 1)
        ]
    nearest_df = nearest_items(
        make_memberships_df(spark, groups),
        "basket",
        "product",
        min_shared,
        k,
        block_size,
    )
    assert sorted_rows(nearest_df) == sorted(expected)


@pytest.mark.parametrize(("min_shared", "block_size"), [(2, 8), (3, 3), (5, 8)])
def test_spanning_edges_are_valid_and_preserve_connected_components(
    spark, min_shared, block_size
):
    groups = generate_item_groups(min_shared)
    shared_counts = {
        (a, b): len(groups[a] & groups[b]) for a, b in permutations(groups, 2)
    }
    frequent_pairs = {pair for pair, n in shared_counts.items() if n >= min_shared}
    memberships_df = make_memberships_df(spark, groups)
    edges = rows_of(
        find_spanning_edges(memberships_df, "basket", "product", min_shared, block_size)
    )
    assert set(edges) <= frequent_pairs
    assert to_component_sets(edges) == to_component_sets(frequent_pairs)


def test_nearest_items_avoid_pair_explosion_on_near_identical_user_sets(spark):
    memberships_df = spark.range(7 * 50_000).selectExpr(
        "if(id % 7 < 6, id % 7, id) AS user", "id DIV 7 AS n"
    )
    nearest_df = nearest_items(memberships_df, "user", "n", 5, 2).filter(
        "item IN (1, 49999)"
    )
    expected = [(1, 0, 1), (1, 2, 2), (49_999, 0, 1), (49_999, 1, 2)]
    assert sorted_rows(nearest_df) == [
        (item, other, 6, 0.75, rank) for item, other, rank in expected
    ]


def test_spanning_edges_avoid_pair_explosion_on_large_groups(spark):
    dense_df = spark.range(30 * 20_000).selectExpr(
        "id % 30 AS basket", "id DIV 30 AS product"
    )
    sampled_df = dense_df.filter("pmod(xxhash64(basket, product), 4) > 0")
    assert find_spanning_edges(sampled_df, "basket", "product", 2).count() == 20_000 - 1
