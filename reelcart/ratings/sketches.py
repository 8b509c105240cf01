"""Approximate rating aggregates using fixed-size sketches that merge without shuffling raw ids."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from reelcart.operators.sketches import distinct_sketch
from reelcart.ratings.dimensions import with_genre
from reelcart.ratings.stats import with_year

# Maximum error of an estimated count, as a fraction of the requested count threshold.
_TOLERANCE = 0.1
# The error of a frequent-items sketch is bounded by this factor times rows / counters.
_SKETCH_ERROR_FACTOR = 7
# Number of merge tasks. A single task cannot merge the sketches of a million scan tasks.
_MERGE_BRANCHES = 1024


def genre_reach_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build an HLL sketch, ``raters``, of the distinct users per genre and year."""
    valid_ratings = with_year(ratings).filter(col("user_id").isNotNull())
    return (
        with_genre(
            valid_ratings.select("movie_id", "year", "user_id").distinct(), movies
        )
        .groupBy("genre", "year")
        .agg(distinct_sketch("user_id").alias("raters"))
    )


def estimate_genre_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct raters per genre and year, with an all-years rollup under a null year.

    ``sketches`` may contain the output of several runs of :func:`genre_reach_sketches`.
    """
    return sketches.groupingSets([["genre", "year"], ["genre"]], "genre", "year").agg(
        hll_sketch_estimate(hll_union_agg("raters")).alias("approx_users")
    )


def estimate_most_rated_movies(
    ratings: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Estimate the rating counts of movies with at least ``min_share`` of all ratings.

    There are no false negatives, and any false positive has at least 80% of ``min_share``.
    """
    n_counters = lit(math.ceil(_SKETCH_ERROR_FACTOR / (min_share * _TOLERANCE)))
    frequent_items = call_function("approx_top_k", "movie_id", n_counters, n_counters)
    return (
        ratings.withColumn("branch", spark_partition_id() % _MERGE_BRANCHES)
        .groupBy("branch")
        .agg(frequent_items.alias("frequent"))
        .select(inline("frequent").alias("movie_id", "count"))
        .groupBy("movie_id")
        .agg(F.sum("count").alias("approx_ratings"))
        .withColumn("n_total", ratings.groupBy().count().scalar())
        .filter(
            col("approx_ratings") >= col("n_total") * (min_share * (1 - _TOLERANCE))
        )
    )
