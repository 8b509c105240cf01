"""Jobs over raw text in the folders ``ratings``, ``movies``, ``users`` and ``occupations``.

Text is read from the ``text_lines`` landing table if it exists, otherwise directly from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcart.ratings import ingest, reports, strict, summaries
from reelcart.sinks.results import write_table
from reelcart.sources.text import profile_files, read_landing_lines
from reelcart.workspace import resolve_output_dir


def _read_lines(spark: SparkSession, data_dir: str, *folders: str) -> list[DataFrame]:
    return [read_landing_lines(spark, data_dir, folder) for folder in folders]


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, blank lines and characters in each landed text file."""
    return profile_files(read_landing_lines(spark, data_dir))


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw rating lines with mixed delimiters into typed rows, each with a status."""
    return ingest.ingest_ratings(
        read_landing_lines(spark, data_dir, "ratings").select("line_id", "line")
    )


def rejected_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected rating lines, which the reports only count, so that they can be fixed."""
    return ingest.get_rejected_lines(
        read_landing_lines(spark, data_dir, "ratings").drop("folder")
    )


def ingest_ratings_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each comma-delimited rating file all-or-nothing and return its validation result."""
    lines = read_landing_lines(spark, data_dir, "ratings")
    load_result = strict.load_accepted_files(
        lines, resolve_output_dir(spark, output_dir)
    )
    return load_result.verdicts.drop("folder", "error")


def ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw movie lines into one row per movie, with its title and genres."""
    return ingest.ingest_movies(read_landing_lines(spark, data_dir, "movies"))


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw user lines into one row per user, keeping each attribute's last valid value."""
    return ingest.ingest_users(read_landing_lines(spark, data_dir, "users"))


def ingest_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw occupation lines into one row per occupation."""
    return ingest.ingest_occupations(read_landing_lines(spark, data_dir, "occupations"))


def ingest_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-file counts of valid and invalid lines and ratings missing genre, gender or age."""
    rating_lines, user_lines, movie_lines = _read_lines(
        spark, data_dir, "ratings", "users", "movies"
    )
    audit = ingest.ingest_audit(
        rating_lines, ingest.ingest_users(user_lines), ingest.ingest_movies(movie_lines)
    )
    return write_table(audit, resolve_output_dir(spark, output_dir), "ingest_audit")


def movie_rating_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of mean rating and count per movie from raw text, naming the top movie."""
    lines = _read_lines(spark, data_dir, "ratings", "movies")
    return reports.movie_report(*lines, resolve_output_dir(spark, output_dir))


def genre_rating_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of mean rating and count per genre from raw text."""
    lines = _read_lines(spark, data_dir, "ratings", "movies")
    return reports.genre_report(*lines, resolve_output_dir(spark, output_dir))


def gender_rating_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of each movie's mean rating by gender from raw text."""
    lines = _read_lines(spark, data_dir, "ratings", "movies", "users")
    return reports.gender_report(*lines, resolve_output_dir(spark, output_dir))


def age_rating_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of each movie's mean rating by age band from raw text."""
    lines = _read_lines(spark, data_dir, "ratings", "movies", "users")
    return reports.age_report(*lines, resolve_output_dir(spark, output_dir))


def rating_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load comma-delimited rating files in strict mode and write all seven rating summaries."""
    lines = _read_lines(spark, data_dir, "ratings", "movies", "users", "occupations")
    return summaries.run_analysis(*lines, resolve_output_dir(spark, output_dir))
