"""Mean ratings by user demographics (gender, age band, occupation) and by individual user."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least, try_divide, when

from reelcart.operators.aggregates import (
    merge_means,
    merge_sums,
    pivot_mean,
    sum_and_count,
)
from reelcart.operators.joins import join_dimension
from reelcart.operators.portions import SkewAwarePartitioner
from reelcart.operators.ranking import top_k_per_group
from reelcart.ratings.dimensions import (
    AGE_EDGES,
    GENDER_COLUMNS,
    age_band,
    age_band_columns,
    normalize_gender,
    with_genre,
    with_title,
)
from reelcart.ratings.stats import MIN_RATINGS
from reelcart.workspace import materialize

UNKNOWN = "unknown"

_RATER_AND_MOVIE = ("user_id", "movie_id")


def _partial_sums(ratings: DataFrame) -> DataFrame:
    """Pre-aggregate ratings by user and movie so that duplicate rows do not skew later joins."""
    return SkewAwarePartitioner.of(ratings, _RATER_AND_MOVIE).aggregate(
        ratings, lambda df: sum_and_count(df, _RATER_AND_MOVIE, "rating")
    )


def _with_gender(
    ratings: DataFrame, users: DataFrame, others_female: bool = False
) -> DataFrame:
    code = col("gender")
    gender = (
        when(code == "M", "M").otherwise("F")
        if others_female
        else normalize_gender(code)
    )
    return join_dimension(
        ratings, users.select("user_id", gender.alias("gender")).dropna(), "user_id"
    )


def movie_by_gender(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    *,
    others_female: bool = False,
    keep_unknown: bool = True,
) -> DataFrame:
    """Return each movie's ``male_avg`` and ``female_avg``, null for a gender with no ratings.

    Users whose gender code starts with neither M nor F are excluded. With ``others_female``, only
    the exact code ``M`` is male and everyone else in ``users`` counts as female.
    """
    with_gender = _with_gender(_partial_sums(ratings), users, others_female)
    means = pivot_mean(with_gender, ["movie_id"], "gender", GENDER_COLUMNS, "rating")
    return with_title(means, movies, keep_unknown=keep_unknown)


def movie_by_age(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    *,
    edges: Sequence[int] = AGE_EDGES,
    keep_unknown: bool = True,
) -> DataFrame:
    """Return each movie's mean rating per age band, null for a band with no ratings."""
    user_bands = users.select(
        "user_id", age_band(col("age"), edges).alias("age_band")
    ).dropna()
    with_age_band = join_dimension(_partial_sums(ratings), user_bands, "user_id")
    means = pivot_mean(
        with_age_band, ["movie_id"], "age_band", age_band_columns(edges), "rating"
    )
    return with_title(means, movies, keep_unknown=keep_unknown)


def occupation_stats(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Return the mean rating and rating count per user occupation listed in ``occupations``."""
    user_sums = sum_and_count(ratings, ["user_id"], "rating").join(users, "user_id")
    means = merge_means(user_sums, ["occupation_id"], "rating")
    with_occupation = means.join(occupations, "occupation_id")
    return with_occupation.select(
        "occupation_id", "occupation", "avg_rating", "n_ratings"
    )


def gender_gap_movies(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return each movie's female minus male mean rating, largest absolute gap first.

    Only movies with at least ``min_ratings`` ratings from each gender are included.
    """

    def sum_for(col_name: str, gender: str) -> Column:
        return F.sum(when(col("gender") == gender, col(col_name)).otherwise(0))

    gaps = (
        _with_gender(_partial_sums(ratings), users)
        .groupBy("movie_id")
        .agg(
            sum_for("n_ratings", "M").alias("n_male"),
            sum_for("n_ratings", "F").alias("n_female"),
            try_divide(sum_for("rating_sum", "M"), sum_for("n_ratings", "M")).alias(
                "male_avg"
            ),
            try_divide(sum_for("rating_sum", "F"), sum_for("n_ratings", "F")).alias(
                "female_avg"
            ),
        )
        .filter(least("n_male", "n_female") >= min_ratings)
        .withColumn("gap", col("female_avg") - col("male_avg"))
    )
    return with_title(gaps, movies).orderBy(F.abs("gap").desc(), "movie_id")


def genre_by_audience(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the rating count, mean and distinct user count per genre, gender and age band."""
    demographics = users.select(
        "user_id",
        normalize_gender(col("gender")).alias("gender"),
        age_band(col("age")).alias("age_band"),
    )
    genre_ratings = with_genre(_partial_sums(ratings), movies)
    user_genre_sums = SkewAwarePartitioner.of(ratings, ["user_id"]).aggregate(
        genre_ratings, lambda df: merge_sums(df, ["user_id", "genre"], "rating")
    )
    # With one row per user and genre there are no hot keys, so the join can reuse the partitioning.
    return (
        user_genre_sums.join(demographics, "user_id", "left")
        .fillna(UNKNOWN, ["gender", "age_band"])
        .groupBy("genre", "gender", "age_band")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            (F.sum("rating_sum") / F.sum("n_ratings")).alias("avg_rating"),
            count("user_id").alias("n_users"),
        )
    )


def occupation_favourite_genres(
    ratings: DataFrame,
    users: DataFrame,
    occupations: DataFrame,
    movies: DataFrame,
    k: int = 3,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return each occupation's ``k`` top-rated genres with at least ``min_ratings`` ratings."""
    with_user = join_dimension(_partial_sums(ratings), users, "user_id")
    genre_sums = with_genre(
        merge_sums(with_user, ["occupation_id", "movie_id"], "rating"), movies
    )
    means = merge_means(genre_sums, ["occupation_id", "genre"], "rating")
    eligible = means.filter(col("n_ratings") >= min_ratings)
    top_genres = top_k_per_group(
        eligible, ["occupation_id"], [desc("avg_rating"), "genre"], k
    )
    return top_genres.join(occupations, "occupation_id").select(
        "occupation_id", "place", "occupation", "genre", "avg_rating", "n_ratings"
    )


def user_rating_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's activity, mean rating, first and last timestamps, and most-rated genre."""
    user_ratings = ratings.filter(col("user_id").isNotNull())

    def summarize(df: DataFrame) -> DataFrame:
        return df.groupBy(*_RATER_AND_MOVIE).agg(
            count("*").alias("n"),
            F.sum("rating").alias("total"),
            F.min("rated_at").alias("first"),
            F.max("rated_at").alias("last"),
        )

    user_movie_stats = materialize(
        SkewAwarePartitioner.of(user_ratings, _RATER_AND_MOVIE).aggregate(
            user_ratings, summarize
        )
    )
    activity = user_movie_stats.groupBy("user_id").agg(
        F.sum("n").alias("n_ratings"),
        count("movie_id").alias("n_movies"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"),
        F.min("first").alias("first_rated_at"),
        F.max("last").alias("last_rated_at"),
    )
    by_genre = with_genre(user_movie_stats, movies).groupBy("user_id", "genre")
    genre_counts = by_genre.agg(F.sum("n").alias("count"))
    most_rated = top_k_per_group(genre_counts, ["user_id"], [desc("count"), "genre"], 1)
    top_genres = most_rated.select("user_id", col("genre").alias("top_genre"))
    return activity.join(top_genres, "user_id", "left")
