"""Line formats for the rating reports, applied as a final step to the analyses' typed columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string

from reelcart.functions.numbers import fixed_point
from reelcart.ratings.dimensions import age_band_columns


@dataclass(frozen=True)
class LineFormat:
    """A report line template with one ``%s`` placeholder per column.

    Means are rounded half up to ``places`` decimals; null means are rendered as ``missing``.
    """

    template: str
    columns: Sequence[str]
    places: int = 2
    missing: str = "NA"


_MOVIE_FIELDS = ("title", "avg_rating", "n_ratings")
_GENRE_FIELDS = ("genre", "avg_rating", "n_ratings")
_GENDER_FIELDS = ("title", "male_avg", "female_avg")
_AGE_FIELDS = ("title", *age_band_columns().values())
_OCCUPATION_FIELDS = ("occupation", "avg_rating", "n_ratings")
_YEAR_FIELDS = ("year", "n_ratings", "avg_rating")

# Formats for the summaries, which are built from typed tables.
MOVIE_SUMMARY = LineFormat("%s AverageRating: %s (TotalRatings: %s)", _MOVIE_FIELDS)
GENRE_SUMMARY = LineFormat("%s - AverageRating: %s (TotalRatings: %s)", _GENRE_FIELDS)
GENDER_SUMMARY = LineFormat("%s - Male_Avg: %s, Female_Avg: %s", _GENDER_FIELDS)
AGE_SUMMARY = LineFormat("%s [0-18: %s, 18-35: %s, 35-50: %s, 50+: %s]", _AGE_FIELDS)
OCCUPATION_SUMMARY = LineFormat(
    "%s - AverageRating: %s (TotalRatings: %s)", _OCCUPATION_FIELDS
)
YEAR_SUMMARY = LineFormat("%s - TotalRatings: %s, AverageRating: %s", _YEAR_FIELDS)

# Formats for the reports, which are built directly from raw text.
MOVIE_REPORT = LineFormat(
    "%s\tAverage rating: %s (Total ratings: %s)", _MOVIE_FIELDS, places=1
)
GENRE_REPORT = LineFormat(
    "%s Avg: %s, Count: %s", ("padded_genre", "avg_rating", "n_ratings")
)
GENRE_WIDTH = 12
GENDER_REPORT = LineFormat("%s\tMale: %s, Female: %s", _GENDER_FIELDS, missing="0.00")
AGE_REPORT = LineFormat("%s\t0-18: %s  18-35: %s  35-50: %s  50+: %s", _AGE_FIELDS)

# Template for the highest-rated movie, and the summary's fallback when no movie qualifies.
BEST_MOVIE_TEMPLATE = (
    "%s is the highest rated movie with an average rating of %s "
    "among movies with at least {min_ratings} ratings."
)
NO_BEST_MOVIE = "Not Found"


def best_movie_format(min_ratings: int, places: int = 2) -> LineFormat:
    """Return the line format for the highest-rated movie."""
    return LineFormat(
        BEST_MOVIE_TEMPLATE.format(min_ratings=min_ratings),
        ("title", "avg_rating"),
        places,
    )


def format_report_lines(df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Add a ``line`` column containing each row rendered with ``line_format``."""
    dtypes = dict(df.dtypes)
    format_args = [
        (
            fixed_point(col(name), line_format.places, line_format.missing)
            if dtypes[name] == "double"
            else name
        )
        for name in line_format.columns
    ]
    return df.withColumn("line", format_string(line_format.template, *format_args))
