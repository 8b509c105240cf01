"""Mean ratings adjusted for user bias and regularized for small sample sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelcart.operators.aggregates import (
    merge_means,
    merge_sums,
    sum_and_count,
    with_mean,
)
from reelcart.operators.joins import join_dimension
from reelcart.workspace import materialize

# Iterations in one query plan reuse the two shuffles of the user-movie sums (by user and by movie).
_PASSES_PER_PLAN = 5


def compute_adjusted_ratings(
    ratings: DataFrame, n_iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Return each movie's raw mean and its ``adjusted_rating`` (global mean plus movie bias).

    Movie and user biases are fitted alternately, starting with the movies. Each bias is the sum
    of residuals (rating minus the global mean and the other bias) divided by the rating count
    plus ``damping``, which shrinks biases based on few ratings towards zero. Ratings with a null
    ``user_id`` are excluded.
    """
    user_ratings = ratings.filter(col("user_id").isNotNull())
    user_movie_sums = materialize(
        sum_and_count(user_ratings, ["user_id", "movie_id"], "rating")
    )
    movie_sums = merge_sums(user_movie_sums, ["movie_id"], "rating")
    global_mean = merge_means(user_movie_sums, [], "rating").first().avg_rating or 0.0
    count = col("n_ratings")

    def fit_bias(group_key: str, join_key: str, fixed_bias: DataFrame) -> DataFrame:
        residual_sum = F.sum(col("rating_sum") - count * (col("bias") + global_mean))
        bias = (residual_sum / (F.sum(count) + damping)).alias("bias")
        return (
            join_dimension(user_movie_sums, fixed_bias, join_key)
            .groupBy(group_key)
            .agg(bias)
        )

    initial_bias = (col("rating_sum") - count * global_mean) / (count + damping)
    movie_bias = movie_sums.select("movie_id", initial_bias.alias("bias"))
    for iteration in range(1, n_iterations):
        if iteration % _PASSES_PER_PLAN == 0:
            movie_bias = materialize(movie_bias)
        user_bias = fit_bias("user_id", "movie_id", movie_bias)
        movie_bias = fit_bias("movie_id", "user_id", user_bias)

    adjusted_rating = (col("bias") + global_mean).alias("adjusted_rating")
    means = with_mean(movie_sums, "rating").join(movie_bias, "movie_id")
    return means.select("movie_id", "n_ratings", "avg_rating", adjusted_rating)
