"""Item-item movie similarity based on shared raters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelcart.operators.cohorts import nearest_items


def find_similar_movies(
    ratings: DataFrame, k: int = 10, min_common: int = 5
) -> DataFrame:
    """Return each movie's ``k`` most similar movies with at least ``min_common`` shared raters.

    ``similarity`` is the Jaccard index of the two sets of raters, with ties broken by lowest id.
    The result is exact: every user is included, however many movies they rated.
    """
    neighbors = nearest_items(ratings, "user_id", "movie_id", min_common, k)
    column_mapping = {
        "item": "movie_id",
        "other": "other_movie_id",
        "n_both": "n_common",
    }
    selected = neighbors.select("item", "place", "other", "n_both", "similarity")
    return selected.withColumnsRenamed(column_mapping)
