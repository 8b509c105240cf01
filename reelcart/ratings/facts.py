"""Rating fact tables enriched with movie and user dimensions, plus missing-dimension checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, size

from reelcart.operators.joins import join_dimension, disable_broadcast_if_large
from reelcart.operators.rows import transform_distinct_rows
from reelcart.ratings.dimensions import (
    age_band,
    display_title,
    genres_as_array,
    normalize_gender,
)

MISSING_DIMENSION_FLAGS = ("no_genre", "no_gender", "no_age")


def rating_facts(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Add ``title``, ``gender``, ``age_band`` and ``occupation`` to the ratings of known users."""
    user_dim = join_dimension(users, occupations, "occupation_id", "left").select(
        "user_id",
        normalize_gender(col("gender")).alias("gender"),
        age_band(col("age")).alias("age_band"),
        "occupation",
    )
    titles = movies.select("movie_id", "title")
    facts = transform_distinct_rows(
        ratings,
        lambda df: join_dimension(
            join_dimension(df, user_dim, "user_id"), titles, "movie_id", "left"
        ),
    )
    title = display_title().alias("title")
    return facts.select(*ratings.columns, title, "gender", "age_band", "occupation")


def flag_missing_dimensions(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add the non-null boolean flags ``no_genre``, ``no_gender`` and ``no_age``."""
    movie_flags = movies.select(
        "movie_id", (size(genres_as_array(movies)) == 0).alias("no_genre")
    )
    user_flags = users.select(
        "user_id",
        normalize_gender(col("gender")).isNull().alias("no_gender"),
        col("age").isNull().alias("no_age"),
    )
    flagged = join_dimension(
        join_dimension(ratings, movie_flags, "movie_id", "left"),
        user_flags,
        "user_id",
        "left",
    )
    return flagged.fillna(True, list(MISSING_DIMENSION_FLAGS))


def unmatched_ratings(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the ratings with a missing genre, gender or age, with a flag for each."""
    users, movies = disable_broadcast_if_large(users), disable_broadcast_if_large(
        movies
    )
    return transform_distinct_rows(
        ratings,
        lambda df: flag_missing_dimensions(df, users, movies).filter(
            greatest(*MISSING_DIMENSION_FLAGS)
        ),
    )
