"""The seven rating summaries, as DataFrames with a ``line`` column and as text reports.

Movie-level summaries exclude movies that are missing from the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from reelcart.operators.rows import union_all
from reelcart.ratings import audience, layouts, stats
from reelcart.ratings.ingest import ingest_movies, ingest_occupations, ingest_users
from reelcart.ratings.layouts import format_report_lines
from reelcart.ratings.strict import load_accepted_files
from reelcart.session import map_concurrently
from reelcart.sinks.results import write_report
from reelcart.workspace import materialize


def movie_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Summarize each movie's mean rating and count."""
    df = stats.movie_stats(ratings, movies, keep_unknown=False)
    return format_report_lines(df, layouts.MOVIE_SUMMARY)


def top_movie_summary(
    ratings: DataFrame, movies: DataFrame, min_ratings: int = stats.MIN_RATINGS
) -> DataFrame:
    """Summarize the top-rated movie. The result is empty if no movie has enough ratings."""
    df = stats.top_movie(ratings, movies, min_ratings, keep_unknown=False)
    return format_report_lines(df, layouts.best_movie_format(min_ratings))


def top_movie_line_or_default(top_movie: DataFrame) -> DataFrame:
    """Return the line from :func:`top_movie_summary`, or a fallback line if it is empty."""
    return top_movie.agg(
        coalesce(F.min("line"), lit(layouts.NO_BEST_MOVIE)).alias("line")
    )


def genre_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Summarize each genre's mean rating and count."""
    return format_report_lines(
        stats.genre_stats(ratings, movies), layouts.GENRE_SUMMARY
    )


def gender_summary(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Summarize each movie's mean rating by gender, treating every code except ``M`` as female."""
    df = audience.movie_by_gender(
        ratings, users, movies, others_female=True, keep_unknown=False
    )
    return format_report_lines(df, layouts.GENDER_SUMMARY)


def age_summary(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Summarize each movie's mean rating in four age bands."""
    df = audience.movie_by_age(ratings, users, movies, keep_unknown=False)
    return format_report_lines(df, layouts.AGE_SUMMARY)


def occupation_summary(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Summarize the mean rating and count by user occupation."""
    df = audience.occupation_stats(ratings, users, occupations)
    return format_report_lines(df, layouts.OCCUPATION_SUMMARY)


def year_summary(ratings: DataFrame) -> DataFrame:
    """Summarize the count and mean of each year's ratings."""
    return format_report_lines(stats.yearly_stats(ratings), layouts.YEAR_SUMMARY)


def write_summary_report(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` as the text report ``name``, sorted by its first column, and return it.

    The DataFrame is materialized so that the caller can reuse it without recomputation.
    """
    materialized = materialize(df)
    write_report(materialized, output_dir, name, order=materialized.columns[:1])
    return materialized


def run_analysis(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    user_lines: DataFrame,
    occupation_lines: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Load CSV rating files in strict mode, write all seven summaries and return ``report, line``.

    Each summary is written to the partition ``rating_summaries/report=<name>``. A rejected file
    contributes no ratings and is recorded, with its first malformed line, in ``rating_files``.
    """
    loaders = [
        lambda: load_accepted_files(rating_lines, output_dir).ratings,
        lambda: materialize(ingest_movies(movie_lines)),
        lambda: materialize(ingest_users(user_lines)),
    ]
    ratings, movies, users = map_concurrently(
        rating_lines.sparkSession, lambda loader: loader(), loaders
    )
    occupations = ingest_occupations(occupation_lines)
    summaries = {
        "movie_stats": movie_summary(ratings, movies),
        "top_movie": top_movie_line_or_default(top_movie_summary(ratings, movies)),
        "genre_stats": genre_summary(ratings, movies),
        "movie_by_gender": gender_summary(ratings, users, movies),
        "movie_by_age": age_summary(ratings, users, movies),
        "occupation_stats": occupation_summary(ratings, users, occupations),
        "yearly_stats": year_summary(ratings),
    }
    sort_keys = ["movie_id", "genre", "occupation_id", "year"]
    combined = union_all(
        df.withColumn("report", lit(name)) for name, df in summaries.items()
    )
    lines = materialize(combined.select("report", *sort_keys, "line"))
    write_report(
        lines, output_dir, "rating_summaries", order=sort_keys, partition_by="report"
    )
    return lines.select("report", "line")
