"""Streaming jobs that maintain tables from ratings or raw user lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from reelcart.functions.dates import is_valid_epoch_seconds, utc_date
from reelcart.operators.aggregates import last_non_null, mean_and_count, sum_and_count
from reelcart.ratings.dimensions import with_genre, with_title
from reelcart.ratings.ingest import USER_ATTRIBUTES, parse_users
from reelcart.sinks.merge_table import upsert_by_key
from reelcart.sources.streams import assign_batch_line_ids
from reelcart.streaming.runner import Destination, StreamJob, merge_into_table

SESSION_GAP_SECONDS = 1800


def _merge_rating_aggregates() -> list[Column]:
    total = F.sum("rating_sum")
    count = F.sum("n_ratings")
    mean = total / count
    return [
        count.alias("n_ratings"),
        mean.alias("avg_rating"),
        total.alias("rating_sum"),
    ]


def _drop_rating_sum(stored: DataFrame) -> DataFrame:
    return stored.drop("rating_sum")


def movie_stats(ratings: DataFrame, movies: DataFrame, to: Destination) -> StreamJob:
    """Maintain each rated movie's title, mean rating and rating count by upserting changed movies.

    The state store keeps one sum and count per movie.
    """
    return merge_into_table(
        mean_and_count(ratings, ["movie_id"], "rating"),
        to,
        "movie_stats",
        summarize=lambda updates: with_title(updates, movies),
        combine=upsert_by_key("movie_id"),
        output_mode="update",
    )


def genre_daily(ratings: DataFrame, movies: DataFrame, to: Destination) -> StreamJob:
    """Maintain the rating count and mean rating per genre and UTC day."""
    dated_ratings = ratings.filter(is_valid_epoch_seconds(col("rated_at"))).select(
        utc_date(col("rated_at")).alias("rating_date"), "movie_id", "rating"
    )
    group_keys = ["rating_date", "genre"]

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        movie_totals = sum_and_count(batch, ["rating_date", "movie_id"], "rating")
        return with_genre(movie_totals, movies).drop("movie_id")

    return merge_into_table(
        dated_ratings,
        to,
        "genre_daily",
        summarize=aggregate_batch,
        combine=lambda df: df.groupBy(*group_keys).agg(*_merge_rating_aggregates()),
        present=_drop_rating_sum,
    )


def rating_sessions(
    ratings: DataFrame, to: Destination, gap_seconds: int = SESSION_GAP_SECONDS
) -> StreamJob:
    """Sessionize each user's ratings, starting a new session after a gap over ``gap_seconds``.

    Late ratings are assigned by event time and may merge two existing sessions.
    """
    valid_ratings = ratings.filter(
        col("user_id").isNotNull() & is_valid_epoch_seconds(col("rated_at"))
    )
    return merge_into_table(
        valid_ratings.select("user_id", "rating", "rated_at"),
        to,
        "rating_sessions",
        summarize=lambda batch: _aggregate_time_buckets(batch, gap_seconds),
        combine=lambda spans: _merge_spans_into_sessions(spans, gap_seconds),
        present=_drop_rating_sum,
    )


def _aggregate_time_buckets(ratings: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate ratings into one span per user and gap-sized time bucket.

    A user's ratings in one bucket always belong to the same session. This limits skew in
    :func:`_merge_spans_into_sessions`: the size of each user's window partition is bounded by the
    time range rather than by the number of ratings.
    """
    time_bucket = floor(col("rated_at") / (gap_seconds + 1)).alias("slot")
    return (
        ratings.groupBy("user_id", time_bucket)
        .agg(
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
            F.count("rating").alias("n_ratings"),
            F.sum("rating").alias("rating_sum"),
        )
        .drop("slot")
    )


def _merge_spans_into_sessions(spans: DataFrame, gap_seconds: int) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("first_rated_at")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_seconds = col("first_rated_at") - F.max("last_rated_at").over(preceding_window)
    session_start = when(
        idle_seconds.isNull() | (idle_seconds > gap_seconds), col("first_rated_at")
    )
    return (
        spans.withColumn("start", session_start)
        .withColumn("first_rated_at", F.max("start").over(user_window))
        .groupBy("user_id", "first_rated_at")
        .agg(F.max("last_rated_at").alias("last_rated_at"), *_merge_rating_aggregates())
    )


def users(lines: DataFrame, to: Destination) -> StreamJob:
    """Maintain the user table from raw lines, keeping the latest valid value of each attribute.

    The table stores the source line ID of each value, so a late-arriving line never overwrites a
    newer value.
    """
    line_id_cols = {name: f"{name}_line_id" for name in USER_ATTRIBUTES}

    def parse_batch(batch: DataFrame) -> DataFrame:
        line_id_exprs = {
            line_id_col: when(col(name).isNotNull(), col("line_id"))
            for name, line_id_col in line_id_cols.items()
        }
        parsed = parse_users(assign_batch_line_ids(batch))
        return parsed.withColumns({**line_id_exprs, "n_lines": lit(1)}).drop("line_id")

    def merge_versions(versions: DataFrame) -> DataFrame:
        return versions.groupBy("user_id").agg(
            *(
                last_non_null(name, line_id_col).alias(name)
                for name, line_id_col in line_id_cols.items()
            ),
            F.sum("n_lines").alias("n_lines"),
            *(
                F.max(line_id_col).alias(line_id_col)
                for line_id_col in line_id_cols.values()
            ),
        )

    def drop_line_ids(stored: DataFrame) -> DataFrame:
        return stored.drop(*line_id_cols.values())

    return merge_into_table(
        lines, to, "current_users", parse_batch, merge_versions, drop_line_ids
    )
