"""Helpers for the movie and user dimensions: titles, genres, genders and age bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    posexplode,
    split,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import ArrayType

from reelcart.functions.labels import bucketize
from reelcart.operators.joins import join_dimension

# The source data's placeholder for an empty genre list, and the prefix for fallback titles.
NO_GENRES = "(no genres listed)"
UNTITLED_PREFIX = "MovieID "

# Inclusive lower bounds of the second, third and fourth age bands.
AGE_EDGES = (18, 35, 50)

# Minimum and maximum valid rating.
STAR_RANGE = (0.5, 5.0)

GENDER_COLUMNS = {"M": "male_avg", "F": "female_avg"}


def split_genres(genres: Column) -> Column:
    """Split a ``|``-separated genre list into trimmed names, keeping order, case and duplicates."""
    names = transform(split(coalesce(genres, lit("")), r"\|"), lambda name: trim(name))
    placeholder_pattern = rf"(?i)\A\Q{NO_GENRES}\E\z"
    return F.filter(names, lambda name: (name != "") & ~name.rlike(placeholder_pattern))


def genres_as_array(movies: DataFrame) -> Column:
    """Return the ``genres`` column as an array, whether it is stored as an array or a string."""
    if isinstance(movies.schema["genres"].dataType, ArrayType):
        return coalesce("genres", array())
    return split_genres(col("genres"))


def explode_movie_genres(movies: DataFrame) -> DataFrame:
    """Explode each movie's genre list into one row per entry, with a 1-based ``genre_no``."""
    exploded = movies.select(
        "movie_id", posexplode(genres_as_array(movies)).alias("genre_no", "genre")
    )
    return exploded.withColumn("genre_no", col("genre_no") + 1)


def get_primary_genres(movies: DataFrame) -> DataFrame:
    """Return each movie's first genre as ``lead_genre``, or an empty string if it has none."""
    first_genre = coalesce(get(genres_as_array(movies), 0), lit(""))
    return movies.select("movie_id", first_genre.alias("lead_genre"))


def with_genre(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Join ``df`` to ``movies`` and explode the genre list into a ``genre`` column.

    Rows whose movie is missing from ``movies`` or has no genres are dropped.
    """
    movie_genres = movies.select("movie_id", genres_as_array(movies).alias("genres"))
    return (
        join_dimension(df, movie_genres, "movie_id")
        .withColumn("genre", explode("genres"))
        .drop("genres")
    )


def display_title() -> Column:
    """Return the ``title`` column, falling back to a label built from ``movie_id`` when null."""
    return coalesce(
        "title", concat(lit(UNTITLED_PREFIX), col("movie_id").cast("string"))
    )


def with_title(
    movie_stats: DataFrame, movies: DataFrame, *, keep_unknown: bool = True
) -> DataFrame:
    """Add ``title`` to a DataFrame with one row per movie, keeping or dropping unmatched movies."""
    measure_cols = [name for name in movie_stats.columns if name != "movie_id"]
    join_type = "left" if keep_unknown else "inner"
    joined = movie_stats.join(movies.select("movie_id", "title"), "movie_id", join_type)
    return joined.select("movie_id", display_title().alias("title"), *measure_cols)


def normalize_gender(gender: Column) -> Column:
    """Normalize a gender code to ``M`` or ``F`` by its first letter, ignoring case; else null."""
    first_letter = substring(trim(gender), 1, 1)
    return when(first_letter.isin("M", "m"), "M").when(first_letter.isin("F", "f"), "F")


def age_band_columns(edges: Sequence[int] = AGE_EDGES) -> dict[str, str]:
    """Map each age band label to its column name, e.g. ``18-35`` to ``avg_18_35``."""
    bounded_bands = {
        f"{low}-{high}": f"avg_{low}_{high}" for low, high in zip((0, *edges), edges)
    }
    return {**bounded_bands, f"{edges[-1]}+": f"avg_{edges[-1]}_plus"}


def age_band(age: Column, edges: Sequence[int] = AGE_EDGES) -> Column:
    """Return the band label for an age. Each edge is the inclusive lower bound of a band."""
    return bucketize(age, edges, list(age_band_columns(edges)))
