from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from reelcart.llm import gnat, hard_negatives, jobs
from reelcart.llm.hard_negatives import mine_hard_negatives
from reelcart.llm.tables import SCHEMAS
from tests.llm.support import read_table_rows
from tests.support import make_df, sorted_rows


def reference_triplets(rows: list[tuple], anchor_step: int) -> list[tuple]:
    points = [
        (n, [math.floor(256 * x) for x in vector], label) for n, vector, label in rows
    ]
    triplets = []
    for anchor, anchor_vector, anchor_label in (
        point for point in points if point[0] % anchor_step == 0
    ):
        scored = [
            (sum(x * y for x, y in zip(anchor_vector, vector)), n, label)
            for n, vector, label in points
        ]
        ranking = sorted(scored, key=lambda row: (-row[0], row[1]))
        positives = [
            (s, n) for s, n, label in ranking if label == anchor_label and n != anchor
        ]
        for score, positive in positives[:5]:
            negatives = ((s, n) for s, n, label in ranking if label != anchor_label)
            hard = [(s, n) for s, n in negatives if 50 * score <= 100 * s <= 95 * score]
            triplets += [
                (anchor, positive, r, n, score, s)
                for r, (s, n) in enumerate(hard[:3], 1)
            ]
    return sorted(triplets)


def everything(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.ones((len(queries), len(rows)), bool)


@settings(deadline=None)
@given(
    st.integers(0, 999),
    st.integers(0, 150),
    st.integers(1, 5),
    st.sampled_from([1, 40, 2**29]),
)
def test_tree_search_matches_linear_scan(seed, n_rows, n_dims, max_abs):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        rng.integers(-max_abs, max_abs + 1, (n, n_dims)) for n in (n_rows, 4)
    )
    bounds = np.sort(rng.integers(-(max_abs**2), max_abs**2 + 1, (2, 12)), axis=0)
    ranges = gnat.RangeQueries(np.arange(12) % 4, *bounds)
    tree = gnat.GnatTree(vectors, degree=3, leaf_size=4)
    result = tree.search(
        queries, ranges, 3, lambda query_ids, rows: (query_ids[:, None] + rows) % 5 > 0
    )
    expected = []
    for range_id, (query, min_score, max_score) in enumerate(zip(*ranges)):
        scores = enumerate((vectors @ queries[query]).tolist())
        in_range = [
            (-s, row)
            for row, s in scores
            if min_score <= s <= max_score and (query + row) % 5
        ]
        expected += [
            (range_id, row, -neg_score) for neg_score, row in sorted(in_range)[:3]
        ]
    assert list(zip(*result)) == expected


def test_search_prunes_subtrees_on_both_sides_of_annulus():
    angles = np.random.default_rng(0).random(20_000) * 2 * np.pi
    circle = np.rint(10_000 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        np.int64
    )
    visited_scores = []

    def record_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        visited_scores.extend(circle[rows] @ circle[0])
        return everything(queries, rows)

    range_query = gnat.RangeQueries(*np.array([[0], [0], [5 * 10**7]]))
    *_, scores = gnat.GnatTree(circle, leaf_size=50).search(
        circle[:1], range_query, 3, record_scores
    )
    assert (
        list(scores) == sorted(s for s in circle @ circle[0] if s <= 5 * 10**7)[:-4:-1]
    )
    assert (
        len(visited_scores) < len(circle) / 10
        and -(10**7) < min(visited_scores) < max(visited_scores) < 7 * 10**7
    )


@pytest.mark.parametrize(
    "vectors", [np.ones((5000, 2), np.int64), np.eye(1500, dtype=np.int64)]
)
def test_tree_stays_shallow_for_duplicate_and_equidistant_vectors(vectors):
    range_query = gnat.RangeQueries(*np.array([[0], [0], [2]]))
    tree = gnat.GnatTree(vectors, degree=2, leaf_size=2)
    _, rows, _ = tree.search(vectors[:1], range_query, 3, everything)
    assert list(rows) == [0, 1, 2]


@pytest.mark.parametrize("block_values", [1 << 22, 900])
def test_triplets_match_brute_force_with_skewed_vectors_and_labels(
    spark, like_a_cluster, block_values
):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-8, 9, (1500, 4)) / 8
    vectors[::3] = vectors[0]
    labels = np.maximum(rng.integers(-4, 6, len(vectors)), 0)
    rows = [
        (n - 100, vectors[n].tolist(), int(labels[n])) for n in reversed(range(1500))
    ]
    df = make_df(spark, rows, SCHEMAS["embeddings"])
    is_anchor = col("vec_id") % 20 == 0
    result = mine_hard_negatives(df, is_anchor, block_values=block_values)
    assert sorted_rows(result) == reference_triplets(rows, 20)


def test_high_dimensional_outliers_do_not_inflate_replication(spark, monkeypatch):
    rng = np.random.default_rng(2)
    dims = [20_000, 30_000, *[4] * 1998]
    rows = [
        (n, (rng.integers(-8, 9, dim) / 8).tolist(), n % 3)
        for n, dim in enumerate(dims)
    ]
    n_shuffled_points = spark.sparkContext.accumulator(0)
    search_cell = hard_negatives._search_cell

    def count_points(points, anchors, k, same_label):
        n_shuffled_points.add(0 if same_label else len(points))
        return search_cell(points, anchors, k, same_label)

    monkeypatch.setattr(hard_negatives, "_search_cell", count_points)
    df = make_df(spark, rows, SCHEMAS["embeddings"])
    result = mine_hard_negatives(df, col("vec_id") % 20 == 0, block_values=1 << 20)
    assert sorted_rows(result) == reference_triplets(rows, 20)
    assert len(rows) <= n_shuffled_points.value < 1.1 * len(rows)


def test_sample_embeddings_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = reference_triplets(
        [tuple(row.values()) for row in read_table_rows(data_dir, "embeddings")], 50
    )
    assert sorted_rows(jobs.find_hard_negatives(spark, data_dir)) == expected != []


def test_handles_edge_case_rows(spark):
    valid_rows = [(0, [1.0, 1.0], 0), (1, [1.0], 0), (2, [], 0), (3, [-1.0], 0)]
    valid_rows += [
        (4, [0.5, 0.0, 9.0], 1),
        (5, [0.0] * 50_000, 1),
        (6, [2.0**22, 2.0**-8], 2),
    ]
    valid_rows += [(7, [2.0**22, 2.0**-8], 2), (8, [2.0**21, 2.0**-8], 3)]
    invalid_vectors = [[None, 0.75], [0.75, math.nan], [-math.inf], [3e38], None]
    ignored_rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    ignored_rows += [
        (None, [0.75], 1),
        (20, [0.75], None),
        valid_rows[4],
        (4, [0.75], 2),
    ]
    schema = f"{SCHEMAS['embeddings']}, id string, windows int, score int"
    df = make_df(
        spark, [(*row, "x", 1, 2) for row in valid_rows + ignored_rows], schema
    )
    assert sorted_rows(mine_hard_negatives(df, lit(True))) == reference_triplets(
        valid_rows, 1
    )
    assert mine_hard_negatives(df, lit(None).cast("boolean")).collect() == []
    assert mine_hard_negatives(df.limit(0), lit(True)).collect() == []
