"""Ingestion jobs that parse raw text lines into ratings, movies, users and occupations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    size,
    substring,
    when,
)

from reelcart.functions.parsing import (
    clean_line,
    field,
    middle_field,
    empty_to_null,
    split_fields,
    to_integer,
    to_number,
)
from reelcart.operators.aggregates import latest_per_key, sum_where
from reelcart.operators.rows import evaluate_once
from reelcart.ratings.dimensions import normalize_gender, split_genres
from reelcart.ratings.facts import MISSING_DIMENSION_FLAGS, flag_missing_dimensions

OK, BAD_NUMBER, TOO_FEW_FIELDS = STATUSES = ("ok", "bad_number", "too_few_fields")
USER_ATTRIBUTES = ("gender", "age", "occupation_id", "zip")


def _with_cleaned_line(lines: DataFrame) -> DataFrame:
    return evaluate_once(lines, line=clean_line(col("line")))


def _with_fields(cleaned_lines: DataFrame) -> DataFrame:
    return evaluate_once(cleaned_lines, fields=split_fields(col("line")))


def _get_field(index: int) -> Column:
    return field(col("fields"), index)


def _is_record() -> Column:
    first_char = substring("line", 1, 1)
    return first_char.between("0", "9") | (first_char == "-")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Clean lines and keep those starting with a digit or ``-``, dropping headers and comments."""
    return _with_cleaned_line(lines).filter(_is_record())


def _classify_ratings(lines: DataFrame) -> DataFrame:
    parsed = evaluate_once(
        _with_fields(lines),
        movie_id=to_integer(_get_field(1)),
        rating=to_number(_get_field(2)),
    )
    is_valid = col("movie_id").isNotNull() & col("rating").isNotNull()
    status = (
        when(is_valid, OK)
        .when(size("fields") < 3, TOO_FEW_FIELDS)
        .otherwise(BAD_NUMBER)
    )
    values = {
        "user_id": to_integer(_get_field(0)),
        "movie_id": col("movie_id"),
        "rating": col("rating"),
        "rated_at": to_integer(_get_field(3)),
    }
    return parsed.select(
        *lines.columns,
        status.alias("status"),
        *(when(is_valid, value).alias(name) for name, value in values.items()),
    )


def ingest_ratings(lines: DataFrame) -> DataFrame:
    """Parse ``user, movie, rating, time`` lines into typed rows, each with a ``status``.

    A row is ``ok`` if its movie and rating can be read; a bad user or time is then just null.
    Other rows are ``too_few_fields`` or ``bad_number`` and have no values. No line fails the job.
    """
    return _classify_ratings(clean_lines(lines)).drop("line")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the cleaned lines that fail to parse, with the rejection reason in ``status``."""
    classified = _classify_ratings(clean_lines(lines))
    return classified.filter(col("status") != OK).select(*lines.columns, "status")


def ingest_movies(lines: DataFrame) -> DataFrame:
    """Parse ``id, title, genres`` lines into one row per movie; later lines win.

    The genres are the last field and the title is everything before it, so a title may hold
    separators. A line of two fields has a title and no genres.
    """
    n_fields = size("fields")
    title = when(n_fields <= 3, _get_field(1)).otherwise(middle_field(col("line")))
    parsed = evaluate_once(
        _with_fields(_with_cleaned_line(lines)).filter(n_fields >= 2),
        movie_id=to_integer(_get_field(0)),
        title=empty_to_null(title),
        genres=split_genres(when(n_fields > 2, element_at("fields", -1))),
    )
    versions = parsed.filter(col("movie_id").isNotNull()).withColumn(
        "genres", when(size("genres") > 0, col("genres"))
    )
    latest = latest_per_key(versions, "movie_id", "line_id", ["title", "genres"])
    return latest.withColumn("genres", coalesce("genres", array()))


def parse_users(lines: DataFrame) -> DataFrame:
    """Parse ``id, gender, age, occupation, zip`` lines, keeping duplicates.

    Invalid attributes become null.
    """
    return (
        _with_fields(_with_cleaned_line(lines))
        .filter(size("fields") >= 2)
        .select(
            "line_id",
            to_integer(_get_field(0)).alias("user_id"),
            normalize_gender(_get_field(1)).alias("gender"),
            to_integer(_get_field(2), "int").alias("age"),
            to_integer(_get_field(3)).alias("occupation_id"),
            empty_to_null(_get_field(4)).alias("zip"),
        )
        .filter(col("user_id").isNotNull())
    )


def ingest_users(lines: DataFrame) -> DataFrame:
    """Return one row per user with the latest valid value of each attribute."""
    return latest_per_key(parse_users(lines), "user_id", "line_id", USER_ATTRIBUTES)


def ingest_occupations(lines: DataFrame) -> DataFrame:
    """Parse ``id, name`` lines and deduplicate by occupation id, keeping the latest name."""
    versions = _with_fields(_with_cleaned_line(lines)).select(
        "line_id",
        to_integer(_get_field(0)).alias("occupation_id"),
        empty_to_null(_get_field(1)).alias("occupation"),
    )
    return latest_per_key(versions.dropna(), "occupation_id", "line_id", ["occupation"])


def ingest_audit(lines: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Count each rating file's lines by status, and its ratings missing a genre, gender or age.

    The three missing-dimension counts are independent of each other. A file containing only
    ignored lines gets a row of zeros.
    """
    classified = _classify_ratings(
        _with_cleaned_line(lines).withColumn("is_record", _is_record())
    )
    status = col("status")
    line_counts = (
        classified.withColumn("status", when(col("is_record"), status))
        .groupBy("file_name", "status", "user_id", "movie_id")
        .count()
    )
    conditions = {name: status == name for name in STATUSES}
    conditions.update(
        {flag: conditions[OK] & col(flag) for flag in MISSING_DIMENSION_FLAGS}
    )
    counters = (
        sum_where(condition, "count").alias(f"n_{name}")
        for name, condition in conditions.items()
    )
    return (
        flag_missing_dimensions(line_counts, users, movies)
        .groupBy("file_name")
        .agg(*counters)
    )
