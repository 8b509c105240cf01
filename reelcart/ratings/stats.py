"""Mean ratings by movie, genre and year.

Ratings are pre-aggregated by movie before they are joined to the catalogue, so popular movies do
not skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, asc, col, desc, explode

from reelcart.functions.dates import is_valid_epoch_seconds, utc_year
from reelcart.operators.aggregates import mean_and_count, merge_means, sum_and_count
from reelcart.operators.ranking import top_k, top_k_per_group
from reelcart.ratings.dimensions import (
    display_title,
    genres_as_array,
    explode_movie_genres,
    with_genre,
    with_title,
)

# Minimum number of ratings a movie needs to be ranked.
MIN_RATINGS = 5


def _ranking_order() -> list[Column]:
    return [desc("avg_rating"), asc("movie_id")]


def with_year(ratings: DataFrame) -> DataFrame:
    """Add the UTC ``year`` of each rating, dropping rows without a valid timestamp."""
    rated_at = col("rated_at")
    return ratings.filter(is_valid_epoch_seconds(rated_at)).withColumn(
        "year", utc_year(rated_at)
    )


def movie_stats(
    ratings: DataFrame, movies: DataFrame, *, keep_unknown: bool = True
) -> DataFrame:
    """Return each rated movie's ``title``, ``avg_rating`` and ``n_ratings``."""
    per_movie = mean_and_count(ratings, ["movie_id"], "rating")
    return with_title(per_movie, movies, keep_unknown=keep_unknown)


def get_best_movie(stats: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Return the top-rated row of :func:`movie_stats` with at least ``min_ratings`` ratings.

    Ties are broken by lowest id. The result is empty if no movie qualifies.
    """
    return top_k(stats.filter(col("n_ratings") >= min_ratings), _ranking_order(), 1)


def top_movie(
    ratings: DataFrame,
    movies: DataFrame,
    min_ratings: int = MIN_RATINGS,
    *,
    keep_unknown: bool = True,
) -> DataFrame:
    """Return the top-rated movie among those with at least ``min_ratings`` ratings."""
    return get_best_movie(
        movie_stats(ratings, movies, keep_unknown=keep_unknown), min_ratings
    )


def genre_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the mean rating and rating count per genre.

    A rating is counted once for each entry in its movie's genre list.
    """
    return genre_means(sum_and_count(ratings, ["movie_id"], "rating"), movies)


def genre_means(movie_sums: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute :func:`genre_stats` from each movie's ``rating_sum`` and ``n_ratings``."""
    return merge_means(
        movie_sums.join(explode_movie_genres(movies), "movie_id"), ["genre"], "rating"
    )


def yearly_stats(ratings: DataFrame) -> DataFrame:
    """Return the rating count and mean rating per UTC year, sorted by year."""
    per_year = mean_and_count(with_year(ratings), ["year"], "rating")
    return per_year.select("year", "n_ratings", "avg_rating").orderBy("year")


def top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, k: int = 10, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return each genre's ``k`` top-rated movies with at least ``min_ratings`` ratings."""
    candidates = (
        mean_and_count(ratings, ["movie_id"], "rating")
        .filter(col("n_ratings") >= min_ratings)
        .join(movies, "movie_id")
        .withColumn("title", display_title())
        .withColumn("genre", explode(array_distinct(genres_as_array(movies))))
    )
    top_movies = top_k_per_group(candidates, ["genre"], _ranking_order(), k)
    return top_movies.select(
        "genre", "place", "movie_id", "title", "avg_rating", "n_ratings"
    )


def genre_yearly_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the count, mean, share of the yearly total and prior-year mean per genre and year."""
    per_movie = sum_and_count(with_year(ratings), ["movie_id", "year"], "rating")
    per_genre = merge_means(with_genre(per_movie, movies), ["genre", "year"], "rating")
    year_total = F.sum("n_ratings").over(Window.partitionBy("year"))
    prev_year_window = Window.partitionBy("genre").orderBy("year").rangeBetween(-1, -1)
    return per_genre.select(
        "genre",
        "year",
        "n_ratings",
        "avg_rating",
        (col("n_ratings") / year_total).alias("year_share"),
        F.max("avg_rating").over(prev_year_window).alias("prev_avg_rating"),
    )
