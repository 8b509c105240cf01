"""End-to-end jobs that turn raw rating lines into a text report and data quality counters.

Each job scans the rating lines once and aggregates them by movie. The report and the counters of
valid and invalid lines both derive from that aggregate, so the counters stay exact when tasks are
retried. Movies missing from the catalogue remain in the movie reports, with a placeholder title
derived from the id.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, greatest, isnull, length, lit, rpad

from reelcart.operators.aggregates import merge_sums, pivot_mean, sum_where, with_mean
from reelcart.operators.joins import join_dimension
from reelcart.ratings import layouts, stats
from reelcart.ratings.dimensions import (
    GENDER_COLUMNS,
    age_band,
    age_band_columns,
    with_title,
)
from reelcart.ratings.ingest import (
    OK,
    STATUSES,
    ingest_movies,
    ingest_ratings,
    ingest_users,
)
from reelcart.ratings.layouts import LineFormat, format_report_lines
from reelcart.ratings.summaries import write_summary_report
from reelcart.session import map_concurrently
from reelcart.sinks.results import write_metrics, write_report
from reelcart.workspace import materialize


def movie_report(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    output_dir: str,
    min_ratings: int = stats.MIN_RATINGS,
) -> DataFrame:
    """Write each movie's mean rating and count, sorted by id, followed by the top-rated movie."""
    name = "movie_rating_report"
    sums = materialize(_aggregate_ratings(ingest_ratings(rating_lines)))
    _write_counters(sums, output_dir, name)
    per_movie = with_title(
        with_mean(_filter_valid(sums), "rating"), ingest_movies(movie_lines)
    )
    movies = materialize(format_report_lines(per_movie, layouts.MOVIE_REPORT))
    best_format = layouts.best_movie_format(min_ratings, layouts.MOVIE_REPORT.places)
    best_movie = format_report_lines(
        stats.get_best_movie(movies, min_ratings), best_format
    )
    report = movies.withColumn("kind", lit("movie")).union(
        best_movie.withColumn("kind", lit("best"))
    )
    write_report(report, output_dir, name, order=[col("kind") == "best", "movie_id"])
    return report.select("kind", "movie_id", "line")


def genre_report(
    rating_lines: DataFrame, movie_lines: DataFrame, output_dir: str
) -> DataFrame:
    """Write each genre's mean rating and count, sorted by genre."""
    name = "genre_rating_report"
    inputs = [
        _aggregate_ratings(ingest_ratings(rating_lines)),
        ingest_movies(movie_lines).drop("title"),
    ]
    sums, movies = map_concurrently(rating_lines.sparkSession, materialize, inputs)
    no_genre = get("genres", 0).isNull()
    _write_counters(
        sums.join(movies, "movie_id", "left"), output_dir, name, no_genre=no_genre
    )
    padded_genre = rpad(
        "genre", greatest(length("genre"), lit(layouts.GENRE_WIDTH)), " "
    )
    means = stats.genre_means(_filter_valid(sums), movies).withColumn(
        "padded_genre", padded_genre
    )
    return write_summary_report(
        format_report_lines(means, layouts.GENRE_REPORT).drop("padded_genre"),
        output_dir,
        name,
    )


def gender_report(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    user_lines: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write each movie's mean rating by gender, sorted by movie id."""
    name = "gender_rating_report"
    sums = _aggregate_by_segment(rating_lines, user_lines, col("gender"))
    _write_counters(sums, output_dir, name, no_gender=isnull("segment"))
    report = _format_segment_report(
        sums, movie_lines, GENDER_COLUMNS, layouts.GENDER_REPORT
    )
    return write_summary_report(report, output_dir, name)


def age_report(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    user_lines: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write each movie's mean rating in four age bands, sorted by movie id."""
    name = "age_rating_report"
    sums = _aggregate_by_segment(rating_lines, user_lines, age_band(col("age")))
    _write_counters(sums, output_dir, name, no_age=isnull("segment"))
    report = _format_segment_report(
        sums, movie_lines, age_band_columns(), layouts.AGE_REPORT
    )
    return write_summary_report(report, output_dir, name)


def _aggregate_ratings(ratings: DataFrame, *keys: str) -> DataFrame:
    return ratings.groupBy("status", "movie_id", *keys).agg(
        F.sum("rating").alias("rating_sum"), count("*").alias("n_ratings")
    )


def _aggregate_by_segment(
    rating_lines: DataFrame, user_lines: DataFrame, segment: Column
) -> DataFrame:
    segments = ingest_users(user_lines).select("user_id", segment.alias("segment"))
    # Pre-aggregate so that a heavily duplicated line contributes only one row to the join.
    sums = join_dimension(
        _aggregate_ratings(ingest_ratings(rating_lines), "user_id"),
        segments,
        "user_id",
        "left",
    )
    return materialize(merge_sums(sums, ["status", "movie_id", "segment"], "rating"))


def _filter_valid(sums: DataFrame) -> DataFrame:
    return sums.filter(col("status") == OK).drop("status")


def _format_segment_report(
    sums: DataFrame,
    movie_lines: DataFrame,
    columns: Mapping[str, str],
    line_format: LineFormat,
) -> DataFrame:
    valid_sums = _filter_valid(sums).filter(col("segment").isNotNull())
    means = pivot_mean(valid_sums, ["movie_id"], "segment", columns, "rating")
    return format_report_lines(
        with_title(means, ingest_movies(movie_lines)), line_format
    ).drop("title")


def _write_counters(
    sums: DataFrame, output_dir: str, name: str, **missing_flags: Column
) -> None:
    """Write line counts by status, and counts of valid lines matching each of ``missing_flags``."""
    conditions = {status: col("status") == status for status in STATUSES}
    conditions.update(
        {
            flag: conditions[OK] & is_missing
            for flag, is_missing in missing_flags.items()
        }
    )
    counters = sums.agg(
        *(
            sum_where(condition, "n_ratings").alias(key)
            for key, condition in conditions.items()
        )
    )
    write_metrics(
        sums.sparkSession, counters.first().asDict(), output_dir, f"{name}_counters"
    )
