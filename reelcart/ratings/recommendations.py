"""Top-k recommendations of the movies each user is most likely to rate next.

The model assumes a user first picks a genre, weighted by their repeat ratings in it and smoothed
with the global genre distribution, and then a movie with that primary genre, weighted by its
number of raters. For a given user, ``score`` is proportional to the resulting probability.

A cross join of users and movies is infeasible and unnecessary. The ranking within a genre is the
same for all users, so for a user who has rated ``n`` of its movies, the top ``k`` unrated movies
are among its top ``n + k``. Genres in which a user has no repeat ratings share one weight and are
covered in the same way by the global ranking. The candidate set therefore scales with the number
of ratings, and the result is identical to exhaustive scoring.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, lit, when

from reelcart.operators.joins import join_dimension
from reelcart.operators.ordered import with_row_number
from reelcart.operators.ranking import top_k_per_group
from reelcart.operators.rows import repeat_rows, union_all
from reelcart.ratings.dimensions import get_primary_genres
from reelcart.ratings.prediction import TRAIN_BEFORE
from reelcart.sinks.results import write_metrics, write_table
from reelcart.workspace import materialize

# Weight of the global genre prior, as a pseudo-count of movies rated by the user.
GENRE_PREFERENCE_SMOOTHING = 5.0

# Sentinel key for the global ranking. "|" is the genre delimiter, so it cannot be a genre name.
_ALL_GENRES_KEY = "|"


@dataclass(frozen=True)
class Recommender:
    """A recommender built on user-movie interactions and genre and global popularity rankings."""

    seen: DataFrame
    charts: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, movies: DataFrame) -> Recommender:
        """Fit on ratings with a non-null user id. Only movies in the catalogue are ranked."""
        pairs = ratings.select("user_id", "movie_id").dropna().distinct()
        seen = materialize(
            join_dimension(pairs, get_primary_genres(movies), "movie_id", "left")
        )
        matched = seen.filter(col("lead_genre").isNotNull())
        rater_counts = matched.groupBy("movie_id", "lead_genre").agg(
            count("*").alias("n_raters")
        )
        exploded = rater_counts.withColumn(
            "chart", explode(array("lead_genre", lit(_ALL_GENRES_KEY)))
        )
        ranked = with_row_number(
            exploded, "rank", [desc("n_raters"), "movie_id"], ["chart"]
        )
        return cls(seen, materialize(ranked.drop("lead_genre")))

    def recommend(
        self, k: int = 10, smoothing: float = GENRE_PREFERENCE_SMOOTHING
    ) -> DataFrame:
        """Return up to ``k`` highest-scoring unrated movies per user."""
        ranking_totals = self.charts.groupBy("chart").agg(
            F.sum("n_raters").alias("chart_size")
        )
        global_total = (
            ranking_totals.filter(col("chart") == _ALL_GENRES_KEY)
            .select("chart_size")
            .scalar()
        )
        n_repeats = when(col("chart") != _ALL_GENRES_KEY, col("n_seen") - 1).otherwise(
            0
        )
        weight = n_repeats / col("chart_size") + smoothing / global_total
        seen_counts = self._progress(by_genre=True).filter(
            (n_repeats > 0) | (col("chart") == _ALL_GENRES_KEY)
        )
        return self._best_unseen(
            join_dimension(seen_counts, ranking_totals, "chart"), weight, k
        )

    def most_popular(self, k: int = 10) -> DataFrame:
        """Return the popularity baseline: each user's ``k`` unrated movies with the most raters."""
        return self._best_unseen(self._progress(by_genre=False), lit(1.0), k)

    def _progress(self, by_genre: bool) -> DataFrame:
        """Count the movies each user has rated in each popularity ranking."""
        global_key = lit(_ALL_GENRES_KEY)
        ranking_key = (
            explode(array("lead_genre", global_key)) if by_genre else global_key
        )
        return (
            self.seen.withColumn("chart", ranking_key)
            .groupBy("user_id", "chart")
            .agg(count("lead_genre").alias("n_seen"))
        )

    def _best_unseen(self, seen_counts: DataFrame, weight: Column, k: int) -> DataFrame:
        user_weights = seen_counts.select(
            "user_id", "chart", "n_seen", weight.alias("weight")
        )
        candidate_ranks = repeat_rows(user_weights, col("n_seen") + k, "rank")
        candidates = (
            join_dimension(candidate_ranks, self.charts, ["chart", "rank"])
            .groupBy("user_id", "movie_id")
            .agg(F.max(col("n_raters") * col("weight")).alias("score"))
            .join(self.seen, ["user_id", "movie_id"], "anti")
        )
        top_candidates = top_k_per_group(
            candidates, ["user_id"], [desc("score"), "movie_id"], k
        )
        return top_candidates.select("user_id", "place", "movie_id", "score")


def recommend_and_report(
    ratings: DataFrame,
    movies: DataFrame,
    output_dir: str,
    k: int = 10,
    train_before: int = TRAIN_BEFORE,
) -> DataFrame:
    """Write recommendations fitted on ratings before ``train_before``, and their hit count.

    A hit is a recommended movie that the user rated in the test period. The hit count of the
    popularity baseline is written for comparison.
    """
    recommender = Recommender.fit(
        ratings.filter(col("rated_at") < train_before), movies
    )
    recommendations = write_table(
        recommender.recommend(k), output_dir, "movie_recommendations"
    )
    join_keys = ["user_id", "movie_id"]
    test_pairs = (
        ratings.filter(col("rated_at") >= train_before).select(*join_keys).distinct()
    )
    # Only users in the test set can have a hit, so compute the baseline for those users only.
    test_user_history = join_dimension(
        recommender.seen, test_pairs.select("user_id").distinct(), "user_id", "semi"
    )
    recs_by_metric = {
        "hits": recommendations,
        "baseline_hits": replace(recommender, seen=test_user_history).most_popular(k),
    }
    all_recs = union_all(
        df.select(*join_keys, lit(1).alias(name)) for name, df in recs_by_metric.items()
    )
    hits = (
        all_recs.join(test_pairs, join_keys)
        .agg(*(count(name).alias(name) for name in recs_by_metric))
        .first()
    )
    write_metrics(
        ratings.sparkSession, hits.asDict(), output_dir, "movie_recommendations_quality"
    )
    return recommendations
