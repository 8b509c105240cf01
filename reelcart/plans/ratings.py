"""Jobs that process the typed ``ratings``, ``movies``, ``users`` and ``occupations`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcart.ratings import (
    audience,
    audit,
    bias,
    dimensions,
    facts,
    prediction,
    recommendations,
    similarity,
    sketches,
    stats,
    summaries,
)
from reelcart.ratings.stats import MIN_RATINGS
from reelcart.sinks.results import write_report, write_table
from reelcart.sources.tables import read_table, read_tables
from reelcart.workspace import materialize, resolve_output_dir


def movie_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the mean rating and rating count of every rated movie in the catalogue."""
    summary_df = summaries.movie_summary(
        *read_tables(spark, data_dir, "ratings", "movies")
    )
    return summaries.write_summary_report(
        summary_df, resolve_output_dir(spark, output_dir), "movie_stats"
    )


def top_movie(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Report the highest-rated catalogue movie with at least ``min_ratings`` ratings."""
    ratings_df, movies_df = read_tables(spark, data_dir, "ratings", "movies")
    top_movie_df = materialize(
        summaries.top_movie_summary(ratings_df, movies_df, min_ratings)
    )
    write_report(
        summaries.top_movie_line_or_default(top_movie_df),
        resolve_output_dir(spark, output_dir),
        "top_movie",
    )
    return top_movie_df


def genre_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the mean rating and rating count of every genre."""
    summary_df = summaries.genre_summary(
        *read_tables(spark, data_dir, "ratings", "movies")
    )
    return summaries.write_summary_report(
        summary_df, resolve_output_dir(spark, output_dir), "genre_stats"
    )


def movie_by_gender(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each catalogue movie's mean rating by gender, treating any non-M code as female."""
    summary_df = summaries.gender_summary(
        *read_tables(spark, data_dir, "ratings", "users", "movies")
    )
    return summaries.write_summary_report(
        summary_df, resolve_output_dir(spark, output_dir), "movie_by_gender"
    )


def movie_by_age(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each catalogue movie's mean rating in four age bands."""
    summary_df = summaries.age_summary(
        *read_tables(spark, data_dir, "ratings", "users", "movies")
    )
    return summaries.write_summary_report(
        summary_df, resolve_output_dir(spark, output_dir), "movie_by_age"
    )


def occupation_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the mean rating and rating count by user occupation."""
    tables = read_tables(spark, data_dir, "ratings", "users", "occupations")
    summary_df = summaries.occupation_summary(*tables)
    return summaries.write_summary_report(
        summary_df, resolve_output_dir(spark, output_dir), "occupation_stats"
    )


def yearly_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the rating count and mean rating per year."""
    summary_df = summaries.year_summary(read_table(spark, data_dir, "ratings"))
    return summaries.write_summary_report(
        summary_df, resolve_output_dir(spark, output_dir), "yearly_stats"
    ).orderBy("year")


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each movie's genre list into one row per genre."""
    return dimensions.explode_movie_genres(read_table(spark, data_dir, "movies"))


def rating_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ratings enriched with the movie title and user gender, age band and occupation."""
    tables = read_tables(spark, data_dir, "ratings", "users", "movies", "occupations")
    facts_df = facts.rating_facts(*tables)
    return write_table(facts_df, resolve_output_dir(spark, output_dir), "rating_facts")


def unmatched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings with no matching genre, gender or age, flagging which is missing."""
    return facts.unmatched_ratings(
        *read_tables(spark, data_dir, "ratings", "users", "movies")
    )


def rating_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings that fail range, duplicate, timestamp or referential integrity checks."""
    return audit.run_integrity_audit(
        *read_tables(spark, data_dir, "ratings", "users", "movies")
    )


def genre_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by genre, gender and age band."""
    return audience.genre_by_audience(
        *read_tables(spark, data_dir, "ratings", "users", "movies")
    )


def genre_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's rating count, share of ratings and mean rating per year."""
    return stats.genre_yearly_trend(*read_tables(spark, data_dir, "ratings", "movies"))


def top_movies_per_genre(
    spark: SparkSession, data_dir: str, *, k: int = 10, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the ``k`` highest-rated movies per genre with at least ``min_ratings`` ratings."""
    tables = read_tables(spark, data_dir, "ratings", "movies")
    return stats.top_movies_per_genre(*tables, k, min_ratings)


def gender_gap_movies(
    spark: SparkSession, data_dir: str, *, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Compute the mean rating gap for movies with at least ``min_ratings`` ratings per gender."""
    tables = read_tables(spark, data_dir, "ratings", "users", "movies")
    return audience.gender_gap_movies(*tables, min_ratings)


def occupation_favourite_genres(
    spark: SparkSession, data_dir: str, *, k: int = 3, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the ``k`` highest-rated genres per occupation."""
    tables = read_tables(spark, data_dir, "ratings", "users", "occupations", "movies")
    return audience.occupation_favourite_genres(*tables, k, min_ratings)


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity, mean rating, first/last timestamps and most-rated genre."""
    return audience.user_rating_profiles(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def similar_movies(
    spark: SparkSession, data_dir: str, *, k: int = 10, min_common: int = 5
) -> DataFrame:
    """Return each movie's top ``k`` matches by Jaccard similarity of the users who rated them."""
    return similarity.find_similar_movies(
        read_table(spark, data_dir, "ratings"), k, min_common
    )


def approx_genre_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write user sketches per genre and year, and estimate distinct user counts from them."""
    yearly_sketches_df = sketches.genre_reach_sketches(
        *read_tables(spark, data_dir, "ratings", "movies")
    )
    stored_sketches_df = write_table(
        yearly_sketches_df,
        resolve_output_dir(spark, output_dir),
        "genre_reach_sketches",
    )
    return sketches.estimate_genre_reach(stored_sketches_df)


def approx_most_rated_movies(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find the movies with a large share of all ratings (heavy hitters), with estimated counts."""
    return sketches.estimate_most_rated_movies(
        read_table(spark, data_dir, "ratings"), share
    )


def rating_bias_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each movie's mean rating for user bias, with regularization for small samples."""
    return bias.compute_adjusted_ratings(read_table(spark, data_dir, "ratings"))


def rating_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_before: int = prediction.TRAIN_BEFORE,
) -> DataFrame:
    """Train a rating model on a time-based split, save it and report its test error."""
    tables = read_tables(spark, data_dir, "ratings", "users", "movies")
    return prediction.predict_later_ratings(
        *tables, resolve_output_dir(spark, output_dir), train_before
    )


def movie_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 10,
    train_before: int = prediction.TRAIN_BEFORE,
) -> DataFrame:
    """Recommend catalogue movies that each user has not rated, and report the hits."""
    ratings_df, movies_df = read_tables(spark, data_dir, "ratings", "movies")
    output_path = resolve_output_dir(spark, output_dir)
    return recommendations.recommend_and_report(
        ratings_df, movies_df, output_path, k, train_before
    )
