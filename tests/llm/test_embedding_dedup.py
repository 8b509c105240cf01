from __future__ import annotations

import math

import numpy as np
import pytest

from reelcart.llm import jobs
from reelcart.llm.embedding_dedup import StableHashFamily, find_near_duplicate_vectors
from reelcart.llm.tables import SCHEMAS
from tests.llm.support import write_corpus_dir, reference_component_labels
from tests.support import make_df, sorted_rows


def test_lsh_collision_rate_at_threshold_matches_target_recall():
    rng = np.random.default_rng(0)
    planes = np.linalg.qr(rng.normal(size=(5000, 32, 2))).Q
    vectors = planes @ [1, 0]
    neighbors = planes @ [0.98, math.sqrt(1 - 0.98**2)]
    family = StableHashFamily.for_cosine(0.98, miss_rate=0.05)
    assert (
        0.93
        < (family.codes(vectors) == family.codes(neighbors)).any(axis=1).mean()
        < 0.98
    )
    assert (family.codes(vectors) == family.codes(planes @ [0, 1])).mean() < 1e-3


def test_job_finds_synthetic_pairs_just_above_threshold(spark, tmp_path):
    planes = np.linalg.qr(np.random.default_rng(2).normal(size=(3000, 64, 2))).Q
    vectors = np.concatenate(
        [planes @ [1, 0], planes @ [0.9801, math.sqrt(1 - 0.9801**2)]]
    )
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    result = jobs.group_similar_embeddings(
        spark, write_corpus_dir(tmp_path, embeddings=rows)
    )
    n_links = np.count_nonzero(vectors @ vectors.T >= 0.98) - len(vectors)
    assert 0.999 <= result.groupBy().sum("n_links").first()[0] / n_links <= 1


@pytest.mark.parametrize("postings_per_pass", [20_000, 1 << 26])
def test_links_and_components_match_brute_force(
    spark, like_a_cluster, postings_per_pass
):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 16))[np.minimum(rng.integers(60, size=400), 39)]
    vectors = (centroids + rng.normal(0, 0.14, centroids.shape)) * rng.uniform(
        0.1, 9, (400, 1)
    )
    vectors = (
        np.concatenate([vectors, vectors[:30], vectors[:10]])
        .astype(np.float32)
        .astype(float)
    )
    labels = rng.integers(2, size=440)
    ids = rng.permutation(440).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = reference_component_labels(ids, adjacency.tolist())
    expected = [
        (i, n - 1, c, i == c) for i, n, c in zip(ids, adjacency.sum(axis=1), components)
    ]

    df = make_df(spark, list(zip(ids, vectors.tolist(), labels)), SCHEMAS["embeddings"])
    family = StableHashFamily.for_cosine(0.98, miss_rate=1e-7)
    options = {"block_size": 8, "postings_per_pass": postings_per_pass}
    result = find_near_duplicate_vectors(df, within="label", family=family, **options)
    assert adjacency.sum() > 2000
    assert sorted_rows(result) == sorted(expected)


def test_invalid_vectors_are_singletons_and_duplicates_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 2.0], None), (13, [1.0, 2.0], None), (14, [1.0, 2.0, 0.0], 1)]
    singletons = [(n, 0, n, True) for n in range(len(rows))]
    rows += [(20, [1.0, 2.0], 1), (20, [1.0, 2.0], 1), (None, [1e300, 2e300], 1)]
    df = make_df(
        spark, rows, "vec_id bigint, embedding array<double>, scope int, node string"
    )
    duplicates = [(None, 2, 20, False), (20, 2, 20, True), (20, 2, 20, True)]
    assert sorted_rows(find_near_duplicate_vectors(df, within="scope")) == sorted_rows(
        singletons + duplicates
    )


def test_empty_table_has_no_components(spark, tmp_path):
    result = jobs.group_similar_embeddings(spark, write_corpus_dir(tmp_path))
    assert (
        result.columns == ["vec_id", "n_links", "component_id", "kept"]
        and result.isEmpty()
    )
