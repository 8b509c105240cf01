from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from reelcart.llm import jobs
from reelcart.llm.features import SparseRows
from reelcart.llm.ordinal import fit_ordinal
from reelcart.llm.quality import grade_quality, text_features, train_quality_model
from reelcart.llm.tables import SCHEMAS, read_table
from tests.llm.support import DOCS_SCHEMA, generate_text
from tests.support import make_df, rows_of

RATINGS_SCHEMA = "doc_id bigint, grade int"


def generate_low_quality_text(seed: int) -> str:
    """Generate spam-like text: all uppercase, with exclamation marks between words."""
    return generate_text(seed, 40).upper().replace(" ", "!! ")


def reference_features(text: str) -> dict[tuple, float]:
    """Return the features of an ASCII text keyed by name, without feature hashing."""
    words = re.findall("[a-z0-9]+", text.lower())
    shapes = re.sub(
        "[0-9]+", "0", re.sub("[A-Z]+", "A", re.sub("[a-z]+", "a", text))
    ).split()
    counts = Counter(("word", word) for word in words)
    counts.update(("stem", word[:n]) for word in words for n in (5, 7) if len(word) > n)
    counts.update(
        ("repeat",) for word, next_word in pairwise(words) if word == next_word
    )
    counts.update(("shape", shape) for shape in shapes)
    return {name: math.sqrt(n / counts.total()) for name, n in counts.items()}


def test_feature_hashing_preserves_dot_products():
    texts = [
        "Wonderful wonders, WONDERFULLY 42!",
        "so so so: wonderful",
        generate_low_quality_text(1),
        generate_text(1, 60),
    ]
    reference = [reference_features(text) for text in texts]
    hashed = text_features(texts)
    for row, features in enumerate(reference):
        dot_products = [
            sum(x * other.get(name, 0) for name, x in features.items())
            for other in reference
        ]
        dense = hashed.combine(np.arange(len(texts)) == row, hashed.columns.max() + 1)
        assert hashed.dot(dense) == pytest.approx(dot_products, abs=1e-6)


def test_fit_ordinal_loss_matches_grid_search():
    rng = np.random.default_rng(1)
    n = 60
    prior_std = 2.0
    values = rng.normal(size=n)
    levels = np.searchsorted([-1, 1], 1.5 * values + rng.logistic(size=n))

    def compute_loss(weight, low, high):
        total = weight**2 / (2 * prior_std**2)
        for value, level in zip(values, levels):
            tail_probs = [
                1,
                *(
                    1 / (1 + np.exp(threshold - weight * value))
                    for threshold in (low, high)
                ),
                0,
            ]
            total = total - np.log(tail_probs[level] - tail_probs[level + 1])
        return total

    grid = np.arange(0.05, 3, 0.05)
    min_loss = compute_loss(*np.meshgrid(grid, -grid, grid, sparse=True)).min()
    features = SparseRows(np.arange(n + 1), np.zeros(n, int), values)
    weights, thresholds = fit_ordinal(features, levels, np.array([prior_std]))
    assert compute_loss(*weights, *thresholds) == pytest.approx(min_loss, abs=0.02)


def test_grades_match_cumulative_link_formula(spark):
    texts = [
        [
            generate_low_quality_text(n),
            f"{generate_low_quality_text(n)} {generate_text(n, 40)}",
            generate_text(n, 40),
        ][n % 3]
        for n in range(45)
    ]
    docs_df = make_df(spark, [*enumerate(texts)], DOCS_SCHEMA)
    grades = [1, 2, 5]
    model = train_quality_model(
        docs_df, make_df(spark, [*enumerate(grades * 10)], RATINGS_SCHEMA)
    )
    for row in grade_quality(docs_df, model, 2).collect():
        features = text_features([row.text])
        score = sum(
            model.weights[index] * x
            for index, x in zip(features.columns, features.values)
        )
        tail_probs = [
            1,
            *(1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds),
            0,
        ]
        expected_grade = sum(
            grade * (p - q) for grade, (p, q) in zip(grades, pairwise(tail_probs))
        )
        assert row[2:4] == pytest.approx((expected_grade, tail_probs[1]), abs=1e-4)
        assert row.kept == (tail_probs[1] >= 0.5)


def test_fit_ordinal_recovers_known_weights_and_thresholds():
    rng, n = np.random.default_rng(0), 20_000
    values = rng.normal(size=(n, 3))
    weights = [2, -1, 0]
    thresholds = [-2, 0, 0.5, 3]
    levels = np.searchsorted(thresholds, values @ weights + rng.logistic(size=n))
    features = SparseRows(np.arange(n + 1) * 3, np.tile([0, 1, 2], n), values.ravel())
    fitted = fit_ordinal(features, levels, np.full(3, 3.0))
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.12)


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["Same same, SAME!", "", "same 日本 İx", " \n", "?", generate_text(1, 500)]
    batch_features = text_features(texts)
    for row, text in enumerate(texts):
        row_slice = slice(*batch_features.offsets[row : row + 2])
        single_features = text_features([text])
        assert list(batch_features.columns[row_slice]) == list(single_features.columns)
        assert list(batch_features.values[row_slice]) == list(single_features.values)


def test_drops_junk_and_toxic_and_keeps_clean_held_out_documents(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), t) for t in ("documents", "labels")
    )
    ratings_df = jobs.grade_from_labels(labels_df)
    model = train_quality_model(docs_df, ratings_df.where("doc_id % 4 > 0"))
    graded_df = grade_quality(
        docs_df.join(ratings_df.where("doc_id % 4 = 0"), "doc_id"), model, jobs.CLEAN
    )
    by_grade = (
        graded_df.selectExpr("grade", "int(kept)", "expected_grade")
        .toPandas()
        .groupby("grade")
    )
    toxic, junk, clean = by_grade.mean().itertuples()
    assert toxic.kept < 0.02 and junk.kept < 0.03 and clean.kept > 0.98
    assert [round(row.expected_grade) for row in (toxic, junk, clean)] == [0, 1, 2]


def test_most_severe_label_determines_grade(spark):
    flags = [(1, 1), (0, 1), (None, 1), (0, 0), (0, None), (1, 0), (1, None), (None, 0)]
    labels_df = make_df(
        spark, [(n, *pair) for n, pair in enumerate(flags)], SCHEMAS["labels"]
    )
    grades = [row.grade for row in jobs.grade_from_labels(labels_df).collect()]
    assert grades == [jobs.TOXIC] * 3 + [jobs.JUNK] * 2 + [jobs.CLEAN, None, None]


def test_handles_edge_case_rows_with_capped_training_sample(spark):
    rated_rows = [
        (n, generate_low_quality_text(n) if n % 2 else generate_text(n, 40))
        for n in range(200)
    ]
    docs_df = make_df(
        spark, [*rated_rows, *rated_rows[:9], (None, "a"), (200, None)], DOCS_SCHEMA
    )
    grades = [(n, 1 if n % 2 else 5) for n in range(200)]
    ratings_df = make_df(
        spark,
        [*grades, (1, 5), (None, 3), (2, None), (200, 1), (999, 3)],
        RATINGS_SCHEMA,
    )
    model = train_quality_model(docs_df, ratings_df, max_documents=60)
    assert list(model.grades) == [1, 5]

    texts = [
        None,
        "",
        " ",
        generate_low_quality_text(300),
        generate_text(301, 40),
        generate_text(301, 40),
        generate_text(302, 200_000),
    ]
    unseen_df = make_df(
        spark, [(None, text, "old") for text in texts], f"{DOCS_SCHEMA}, kept string"
    )
    graded_rows = grade_quality(unseen_df, model, 4).collect()
    assert [row.kept for row in graded_rows] == [False] * 4 + [True] * 3
    assert (graded_rows[0].expected_grade, graded_rows[0].tail_probability) == (1, 0)
    assert graded_rows[4] == graded_rows[5]
    assert grade_quality(unseen_df.limit(0), model, 4).collect() == []


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [([], (None, 1, True)), ([(1, 2)], (2, 1, True)), ([(1, 0)], (0, 0, False))],
)
def test_training_with_fewer_than_two_distinct_grades(spark, ratings, expected):
    docs_df = make_df(spark, [(1, "some text")], DOCS_SCHEMA)
    model = train_quality_model(docs_df, make_df(spark, ratings, RATINGS_SCHEMA))
    assert rows_of(grade_quality(docs_df, model, 2)) == [(1, "some text", *expected)]
