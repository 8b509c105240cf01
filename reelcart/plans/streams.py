"""Structured Streaming jobs over the tables in a data directory.

By default, a job processes all available files, stops and returns its output table. Rerunning with
the same ``output_dir`` processes only new files. With an ``interval``, the job runs until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcart.frames.background import Remover
from reelcart.frames.codecs import CODECS
from reelcart.frames.models import choose_model
from reelcart.sources.streams import (
    stream_landing_lines,
    stream_landing_messages,
    stream_table,
)
from reelcart.sources.tables import read_table, read_tables
from reelcart.streaming import frames, ratings, shop
from reelcart.streaming.runner import Destination
from reelcart.workspace import resolve_output_dir


def _make_destination(
    spark: SparkSession, output_dir: str | None, interval: str | None
) -> Destination:
    return Destination(resolve_output_dir(spark, output_dir), interval)


def stream_movie_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each movie's mean rating and rating count from the ratings stream."""
    stream = stream_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return ratings.movie_stats(
        stream, movies, _make_destination(spark, output_dir, interval)
    ).result()


def stream_genre_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update daily rating counts and means per genre from the ratings stream."""
    stream = stream_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return ratings.genre_daily(
        stream, movies, _make_destination(spark, output_dir, interval)
    ).result()


def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each user's streaming ratings, splitting on inactivity gaps over 30 minutes."""
    stream = stream_table(spark, data_dir, "ratings")
    return ratings.rating_sessions(
        stream, _make_destination(spark, output_dir, interval)
    ).result()


def stream_users_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert a stream of raw user lines into the user table."""
    lines = stream_landing_lines(spark, data_dir, "users")
    return ratings.users(lines, _make_destination(spark, output_dir, interval)).result()


def stream_category_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update revenue per category and purchase year from the order items stream."""
    items = stream_table(spark, data_dir, "order_items")
    lookups = read_tables(spark, data_dir, "shop_orders", "products")
    return shop.category_revenue(
        items, *lookups, _make_destination(spark, output_dir, interval)
    ).result()


def stream_late_shipments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join the order and item streams and emit an alert for each item shipped late."""
    orders, items = (
        stream_table(spark, data_dir, name) for name in ("shop_orders", "order_items")
    )
    return shop.late_shipments(
        orders, items, _make_destination(spark, output_dir, interval)
    ).result()


def stream_parse_frames(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Parse the camera's stream of JSON lines into typed fields, flagging malformed lines."""
    messages = stream_landing_messages(spark, data_dir)
    return frames.parsed_frames(
        messages, _make_destination(spark, output_dir, interval)
    ).result()


def stream_remove_backgrounds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    *,
    model: str | None = None,
    codec: str = "builtin",
) -> DataFrame:
    """Replace streaming frames' backgrounds with grey and write the images and a status table."""
    messages = stream_landing_messages(spark, data_dir)
    remover = Remover(choose_model(spark, model), CODECS[codec])
    job = frames.remove_backgrounds(
        messages, _make_destination(spark, output_dir, interval), remover
    )
    id_cols = ["message_id", "connection_id", "frame_id", "filename"]
    result_cols = ["status", "out_name", "kept_pixels", "pixel_sum", "detail"]
    return job.result().select(*id_cols, *result_cols)


def stream_photo_backgrounds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Replace the backgrounds of JPEG and PNG camera frames with grey and write the images."""
    messages = stream_landing_messages(spark, data_dir, "photo_lines")
    remover = Remover(choose_model(spark, model))
    job = frames.remove_backgrounds(
        messages, _make_destination(spark, output_dir, interval), remover
    )
    id_cols = ["message_id", "connection_id", "frame_id"]
    return job.result().select(
        *id_cols, "status", "out_name", "width", "height", "kept_pixels"
    )


def stream_frame_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count the frames handled by the background remover by status, per batch and in total."""
    messages = stream_landing_messages(spark, data_dir)
    return frames.frame_summary(
        messages, _make_destination(spark, output_dir, interval)
    ).result()


def stream_frame_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute each camera's frame rate and payload volume over 10-second tumbling windows."""
    messages = stream_landing_messages(spark, data_dir)
    return frames.frame_rate(
        messages, _make_destination(spark, output_dir, interval)
    ).result()


def stream_frame_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the camera stream so that resent frames are emitted only once."""
    messages = stream_landing_messages(spark, data_dir)
    return frames.unique_frames(
        messages, _make_destination(spark, output_dir, interval)
    ).result()
