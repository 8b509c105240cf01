"""Test the ML models for accuracy on held-out data and for data leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from reelcart.plans import ratings as rating_jobs
from reelcart.plans import shop as shop_jobs
from reelcart.ratings import prediction
from reelcart.ratings.prediction import TRAIN_BEFORE
from reelcart.ratings.recommendations import GENRE_PREFERENCE_SMOOTHING, Recommender
from reelcart.shop import clusters, predictions
from reelcart.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    figures,
    make_df,
    sorted_rows,
    query_duckdb,
    table,
)


def area_under_roc(labels, scores):
    positive_ranks = scores.rank()[labels]
    n_positive = labels.sum()
    return (positive_ranks.sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def assert_close_scores(actual_df, expected_df):
    for actual_row, expected_row in zip(
        sorted_rows(actual_df), sorted_rows(expected_df), strict=True
    ):
        assert actual_row == pytest.approx(expected_row, abs=1e-6)


def test_rating_prediction_beats_movie_mean_baseline(spark, sample_dir, tmp_path):
    predictions_pdf = rating_jobs.rating_prediction(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    ratings_pdf = pd.read_parquet(f"{sample_dir}/ratings.parquet")
    train_pdf = ratings_pdf[ratings_pdf.rated_at < TRAIN_BEFORE]
    test_pdf = ratings_pdf[ratings_pdf.rated_at >= TRAIN_BEFORE].merge(
        predictions_pdf, how="left"
    )
    movie_means = train_pdf.groupby("movie_id").rating.mean()
    baseline = test_pdf.movie_id.map(movie_means).fillna(train_pdf.rating.mean())
    rmses = [
        ((test_pdf.rating - y_pred) ** 2).mean() ** 0.5
        for y_pred in (test_pdf.predicted, baseline)
    ]
    assert test_pdf.predicted.between(
        0.5, 5
    ).all() and predictions_pdf.n_test.sum() == len(test_pdf)
    assert rmses[0] < 0.95 * rmses[1]
    assert list(
        figures(tmp_path, "rating_prediction_quality").values()
    ) == pytest.approx(rmses)


def test_rating_prediction_has_no_label_leakage(spark, awkward_dir, tmp_path):
    ratings_df, users_df, movies_df = read_tables(
        spark, awkward_dir, "ratings", "users", "movies"
    )
    is_training = col("rated_at") < TRAIN_BEFORE
    altered_df = ratings_df.withColumn(
        "rating", when(is_training, col("rating")).otherwise(0.5)
    )
    results = [
        prediction.predict_later_ratings(
            df, users_df, movies_df, str(tmp_path / name)
        ).drop("actual")
        for name, df in [("true", ratings_df), ("altered", altered_df)]
    ]
    assert_close_scores(*results)


def test_recommendations_match_brute_force_scoring(spark, like_a_cluster):
    rng = random.Random(5)
    genre_by_movie = {
        movie: rng.choice(["War", "Drama", "Comedy", ""]) for movie in range(25)
    }
    rated_by_user = {
        user: set(rng.choices(range(27), range(27, 0, -1), k=6)) for user in range(40)
    }
    rated_by_user.update({40: set(range(23)), 41: set(range(25)), 42: {99}})
    rater_counts = Counter(
        movie
        for movies in rated_by_user.values()
        for movie in movies
        if movie in genre_by_movie
    )
    genre_counts = Counter(genre_by_movie[movie] for movie in rater_counts.elements())

    def score_movie(user, movie):
        genre_repeats = max(
            sum(
                genre_by_movie.get(other) == genre_by_movie[movie]
                for other in rated_by_user[user]
            )
            - 1,
            0,
        )
        weight = (
            genre_repeats / genre_counts[genre_by_movie[movie]]
            + GENRE_PREFERENCE_SMOOTHING / rater_counts.total()
        )
        return rater_counts[movie] * weight

    def get_top_unrated(score_fn):
        for user in rated_by_user:
            candidates = sorted(
                set(rater_counts) - rated_by_user[user],
                key=lambda m: (-score_fn(user, m), m),
            )
            yield from (
                (user, rank, m, float(score_fn(user, m)))
                for rank, m in enumerate(candidates[:4], 1)
            )

    rating_rows = [
        (user, movie, 3.0) for user in rated_by_user for movie in rated_by_user[user]
    ]
    recommender = Recommender.fit(
        table(spark, "ratings", [*rating_rows, *rating_rows[:30], (None, 24, 3.0)]),
        table(
            spark,
            "movies",
            [*((movie, None, genre) for movie, genre in genre_by_movie.items()), (50,)],
        ),
    )
    assert_same_rows(
        sorted_rows(recommender.recommend(4)), list(get_top_unrated(score_movie))
    )
    assert sorted_rows(recommender.most_popular(4)) == list(
        get_top_unrated(lambda user, movie: rater_counts[movie])
    )


def test_recommendations_beat_popularity_baseline(spark, sample_dir, tmp_path):
    recommendations = rating_jobs.movie_recommendations(
        spark, sample_dir, str(tmp_path)
    ).collect()
    query_prefix = "SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND rated_at"
    train_pairs = set(query_duckdb(sample_dir, f"{query_prefix} < {TRAIN_BEFORE}"))
    test_pairs = set(query_duckdb(sample_dir, f"{query_prefix} >= {TRAIN_BEFORE}"))
    known_movies = {
        movie for (movie,) in query_duckdb(sample_dir, "SELECT movie_id FROM movies")
    }
    rater_counts = Counter(movie for _, movie in train_pairs if movie in known_movies)
    popular_movies = sorted(
        rater_counts, key=lambda movie: (-rater_counts[movie], movie)
    )
    users = {user for user, _ in train_pairs}
    baseline_recs = [
        [(user, m) for m in popular_movies if (user, m) not in train_pairs][:10]
        for user in users
    ]
    hits = sum((row.user_id, row.movie_id) in test_pairs for row in recommendations)
    baseline_hits = sum(
        pair in test_pairs for user_recs in baseline_recs for pair in user_recs
    )

    assert Counter(row.user_id for row in recommendations) == dict.fromkeys(users, 10)
    assert not train_pairs & {(row.user_id, row.movie_id) for row in recommendations}
    assert hits > 1.2 * baseline_hits
    metrics = figures(tmp_path, "movie_recommendations_quality")
    assert metrics == {"hits": hits, "baseline_hits": baseline_hits}


def test_customer_clusters_have_low_inertia_and_converge(spark, sample_dir, tmp_path):
    result_pdf = shop_jobs.customer_clusters(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    metrics = result_pdf[["n_orders", "avg_order_value", "frequency"]].to_numpy(float)
    features = np.sign(metrics) * np.log1p(np.abs(metrics))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = result_pdf.cluster_id.to_numpy()
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((features[:, np.newaxis] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(features)), labels].sum()
        <= 0.3 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    centroids_pdf = pd.read_parquet(tmp_path / "cluster_centres").sort_values(
        "cluster_id"
    )
    assert list(centroids_pdf.n_customers) == list(np.bincount(labels))
    assert np.allclose(np.stack(centroids_pdf.centre), centroids)


def test_identical_customers_share_cluster_in_small_dataset(spark, tmp_path):
    rows = [(n, 1, [-5.0, 80.0][n % 2], 0.1) for n in range(12)] + [
        (None, 1, 1.0, 1.0),
        (99, 1),
    ]
    schema = "customer_id int, n_orders int, avg_order_value double, frequency double"
    metrics_df = make_df(spark, rows, schema)
    customers_by_cluster = defaultdict(set)
    for row in clusters.cluster_customers(metrics_df, str(tmp_path)).collect():
        customers_by_cluster[row.cluster_id].add(row.customer_id)
    assert sorted(map(sorted, customers_by_cluster.values())) == [
        list(range(0, 12, 2)),
        list(range(1, 12, 2)),
    ]


@pytest.mark.parametrize("name", ["late_shipment", "low_review"])
def test_shop_classifiers_have_high_auc_and_beat_constant_baseline(
    spark, sample_dir, tmp_path, name
):
    job = getattr(shop_jobs, f"{name}_prediction")
    result_pdf = job(spark, sample_dir, str(tmp_path)).toPandas()
    label_col, probability_col = result_pdf.columns[-2:]
    assert result_pdf[probability_col].between(0, 1).all()
    labelled_pdf = result_pdf.dropna(subset=label_col)
    labels = labelled_pdf[label_col].astype(bool)
    auc = area_under_roc(labels, labelled_pdf[probability_col])
    mse = ((labelled_pdf[probability_col] - labels) ** 2).mean()
    metrics = figures(tmp_path, f"{name}_quality")
    assert auc >= 0.78 and metrics["area_under_roc"] == pytest.approx(auc, abs=1e-3)
    assert mse < labels.var(ddof=0) <= metrics["baseline_mean_squared_error"]
    assert metrics["mean_squared_error"] == pytest.approx(mse)


def test_late_shipment_prediction_has_no_label_leakage(spark, awkward_dir, tmp_path):
    items_df, orders_df = read_tables(spark, awkward_dir, "order_items", "shop_orders")
    is_training = col("purchased_at") < predictions.TRAIN_CUTOFF_DATE
    masked_orders_df = orders_df.withColumn(
        "carrier_at", when(is_training, col("carrier_at"))
    )
    results = [
        predictions.predict_late_shipments(items_df, df, str(tmp_path / name)).drop(
            "is_late"
        )
        for name, df in [("true", orders_df), ("blinded", masked_orders_df)]
    ]
    assert (
        results[0].count()
        == items_df.join(orders_df.where(~is_training), "order_id").count()
    )
    assert_close_scores(*results)


def test_low_review_prediction_has_no_label_leakage(spark, awkward_dir, tmp_path):
    table_names = ("shop_orders", "order_items", "order_reviews")
    orders_df, items_df, reviews_df = read_tables(spark, awkward_dir, *table_names)
    is_training = col("purchased_at") < predictions.TRAIN_CUTOFF_DATE
    train_reviews_df = reviews_df.join(orders_df.where(is_training), "order_id", "semi")
    results = [
        predictions.predict_low_reviews(
            orders_df, items_df, df, str(tmp_path / name)
        ).drop("is_low")
        for name, df in [("true", reviews_df), ("blinded", train_reviews_df)]
    ]
    assert results[0].count() == orders_df.where(~is_training).count()
    assert_close_scores(*results)
