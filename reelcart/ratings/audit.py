"""Data quality checks that count suspect ratings, which the analyses still use as is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rint

from reelcart.functions.dates import MAX_EPOCH_SECONDS
from reelcart.operators.checks import (
    Check,
    count_key_occurrences,
    run_checks,
    foreign_key_check,
)
from reelcart.operators.rows import union_all
from reelcart.ratings.dimensions import STAR_RANGE


def run_integrity_audit(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return ``check_name``, ``n_checked`` and ``n_failed`` for seven checks on the ratings."""
    rating = col("rating")
    rated_at = col("rated_at")
    results = [
        run_checks(
            ratings,
            rating_out_of_range=Check(~rating.between(*STAR_RANGE)),
            rating_not_in_half_stars=Check(rint(rating * 2) != rating * 2),
            time_missing=Check(rated_at.isNull()),
            time_implausible=Check(~rated_at.between(1, MAX_EPOCH_SECONDS)),
        ),
        run_checks(
            ratings.groupBy(*ratings.columns).count(),
            rating_repeated=Check(col("count") > 1, weight="count"),
        ),
        run_checks(
            count_key_occurrences("user_id", ratings=ratings, users=users),
            rating_without_user=foreign_key_check("ratings", "users"),
        ),
        run_checks(
            count_key_occurrences("movie_id", ratings=ratings, movies=movies),
            rating_without_movie=foreign_key_check("ratings", "movies"),
        ),
    ]
    return union_all(results)
