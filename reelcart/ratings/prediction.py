"""Rating prediction using the global mean plus additive effects (bias terms).

Each effect is the damped mean of the residuals from the preceding effects, stored as a table.
Most users rate too few movies to estimate latent factors, and cold-start users have no ratings
at all; gender, age and occupation effects still provide signal for both groups.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    sqrt,
    var_pop,
    zeroifnull,
)

from reelcart import storage
from reelcart.operators.aggregates import merge_means, merge_sums, sum_and_count
from reelcart.operators.joins import join_dimension
from reelcart.ratings.dimensions import (
    STAR_RANGE,
    age_band,
    get_primary_genres,
    normalize_gender,
)
from reelcart.sinks.results import write_metrics, write_table
from reelcart.workspace import materialize

# Train/test cutoff in epoch seconds (2024-01-01 UTC). Earlier ratings form the training set.
TRAIN_BEFORE = 1_704_067_200


class Effect(NamedTuple):
    """A bias term grouped by ``keys`` and shrunk toward zero by the pseudo-count ``damping``."""

    name: str
    keys: list[str]
    damping: float


MOVIE_EFFECT = Effect("movie_effect", ["movie_id"], 5)
RATER_EFFECTS = (
    Effect("audience_effect", ["gender", "lead_genre"], 50),
    Effect("background_effect", ["occupation_id", "age_band"], 100),
    Effect("user_effect", ["user_id"], 3),
    Effect("taste_effect", ["user_id", "lead_genre"], 5),
)


def _with_features(
    df: DataFrame, users: DataFrame, movies: DataFrame, movie_effects: DataFrame
) -> DataFrame:
    user_features = users.select(
        "user_id",
        normalize_gender(col("gender")).alias("gender"),
        age_band(col("age")).alias("age_band"),
        "occupation_id",
    )
    movie_features = get_primary_genres(movies).join(movie_effects, "movie_id", "full")
    return join_dimension(
        join_dimension(df, movie_features, "movie_id", "left"),
        user_features,
        "user_id",
        "left",
    )


def train(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, model_dir: str
) -> None:
    """Fit the effects sequentially and save them to ``model_dir``."""
    _train_on_sums(_sum_by_user_movie(ratings), users, movies, model_dir)


def _sum_by_user_movie(ratings: DataFrame) -> DataFrame:
    return materialize(sum_and_count(ratings, ["user_id", "movie_id"], "rating"))


def _train_on_sums(
    sums: DataFrame, users: DataFrame, movies: DataFrame, model_dir: str
) -> float:
    """Fit and save the effects, and return the global mean."""
    mean = merge_means(sums, [], "rating").first().avg_rating
    global_mean = sum(STAR_RANGE) / 2 if mean is None else mean
    write_metrics(sums.sparkSession, {"mean": global_mean}, model_dir, "overall")

    def fit_effect(effect: Effect, df: DataFrame) -> DataFrame:
        bias = F.sum("error_sum") / (F.sum("n_errors") + effect.damping)
        fitted = df.groupBy(*effect.keys).agg(bias.alias(effect.name)).dropna()
        return write_table(fitted, model_dir, effect.name)

    def subtract_effect(effect: Effect, df: DataFrame) -> DataFrame:
        contribution = col("n_errors") * coalesce(effect.name, lit(0.0))
        return df.withColumn("error_sum", col("error_sum") - contribution)

    count = col("n_ratings")
    residuals = sums.withColumn("error_sum", col("rating_sum") - count * global_mean)
    residuals = residuals.withColumn("n_errors", count)
    residuals = subtract_effect(
        MOVIE_EFFECT,
        _with_features(residuals, users, movies, fit_effect(MOVIE_EFFECT, residuals)),
    )
    # The remaining effects depend on a movie only through its genre, so aggregate by user and genre.
    group_keys = list(
        dict.fromkeys(key for effect in RATER_EFFECTS for key in effect.keys)
    )
    residuals = materialize(merge_sums(residuals, group_keys, "error"))
    for effect in RATER_EFFECTS:
        residuals = subtract_effect(
            effect,
            join_dimension(
                residuals, fit_effect(effect, residuals), effect.keys, "left"
            ),
        )
    return global_mean


def predict(
    pairs: DataFrame, users: DataFrame, movies: DataFrame, model_dir: str
) -> DataFrame:
    """Add a ``predicted`` rating to each ``user_id``/``movie_id`` pair, including unseen ids."""
    spark = pairs.sparkSession
    global_stats = json.loads(
        storage.read_bytes(spark, storage.join_path(model_dir, "overall.json"))
    )

    def load_effect(effect: Effect, keys_df: DataFrame) -> DataFrame:
        schema = keys_df.select(*effect.keys).schema.add(effect.name, "double")
        return spark.read.schema(schema).parquet(
            storage.join_path(model_dir, effect.name)
        )

    features = _with_features(pairs, users, movies, load_effect(MOVIE_EFFECT, pairs))
    for effect in RATER_EFFECTS:
        features = join_dimension(
            features, load_effect(effect, features), effect.keys, "left"
        )
    biases = (zeroifnull(effect.name) for effect in (MOVIE_EFFECT, *RATER_EFFECTS))
    prediction = sum(biases, lit(global_stats["mean"]))
    lower_bound, upper_bound = map(lit, STAR_RANGE)
    clipped = least(greatest(prediction, lower_bound), upper_bound)
    return features.select(*pairs.columns, clipped.alias("predicted"))


def predict_later_ratings(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    output_dir: str,
    train_before: int = TRAIN_BEFORE,
) -> DataFrame:
    """Train on ratings before ``train_before`` and predict each user-movie pair in the test set.

    Also writes the RMSE of the model and of a baseline that predicts each movie's training mean.
    """
    model_dir = storage.join_path(output_dir, "rating_model")
    train_sums = _sum_by_user_movie(ratings.filter(col("rated_at") < train_before))
    global_mean = _train_on_sums(train_sums, users, movies, model_dir)
    test_pairs = (
        ratings.filter(col("rated_at") >= train_before)
        .groupBy("user_id", "movie_id")
        .agg(
            F.count("*").alias("n_test"),
            avg("rating").alias("actual"),
            var_pop("rating").alias("variance"),
        )
    )
    predictions = write_table(
        predict(test_pairs, users, movies, model_dir), output_dir, "rating_prediction"
    )
    metrics = _compute_error_metrics(predictions, train_sums, global_mean)
    write_metrics(
        ratings.sparkSession, metrics, output_dir, "rating_prediction_quality"
    )
    return predictions.drop("variance")


def _compute_error_metrics(
    predictions: DataFrame, train_sums: DataFrame, global_mean: float
) -> dict[str, float | None]:
    movie_means = merge_means(train_sums, ["movie_id"], "rating")
    baseline = coalesce("avg_rating", lit(global_mean))

    def rmse(prediction_col: str) -> Column:
        pair_mse = (col("actual") - col(prediction_col)) ** 2 + col("variance")
        return sqrt(F.sum(col("n_test") * pair_mse) / F.sum("n_test"))

    with_baseline = join_dimension(
        predictions, movie_means, "movie_id", "left"
    ).withColumn("baseline", baseline)
    metrics = with_baseline.agg(
        rmse("predicted").alias("rmse"), rmse("baseline").alias("baseline_rmse")
    )
    return metrics.first().asDict()
