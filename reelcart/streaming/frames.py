"""Streaming jobs that process camera messages."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    floor,
    length,
    lit,
    shiftright,
    zeroifnull,
)

from reelcart.frames import background
from reelcart.frames.background import Remover
from reelcart.frames.messages import parse_frames
from reelcart.functions.dates import MAX_EPOCH_SECONDS
from reelcart.sinks.batch_table import BatchTable
from reelcart.streaming.progress import BatchMetricsLog
from reelcart.streaming.runner import (
    Destination,
    StreamJob,
    append_to_table,
    merge_into_table,
    run_stream,
)
from reelcart.workspace import distribute_package

WINDOW_SECONDS = 10

_FRAME_KEY = ["connection_id", "frame_id"]
_WINDOW_KEY = ["connection_id", "window_start"]


def parsed_frames(messages: DataFrame, to: Destination) -> StreamJob:
    """Append each message's parsed fields to a table, flagging invalid ones as ``malformed``."""
    frames = parse_frames(messages).select(
        "message_id",
        "malformed",
        col("timestamp").alias("frame_time"),
        "frame_id",
        "filename",
        length("data").alias("data_chars"),
    )
    return append_to_table(frames, to, "parsed_frames")


def remove_backgrounds(
    messages: DataFrame, to: Destination, remover: Remover = Remover()
) -> StreamJob:
    """Remove frame backgrounds, writing images to ``pictures`` and statuses to ``frame_status``.

    Frame counts are observed during the write and logged with the batch duration in
    ``frame_batches``. Replaying a batch after a restart is idempotent: it rewrites the same files
    and overwrites its own status rows and metrics record.
    """
    results = background.remove_backgrounds(messages, remover)
    template_df = results.drop("picture").withColumn("picture_path", lit(""))
    table = BatchTable.like(template_df, to.path("frame_status"))
    count_exprs = [count("*").alias("n_frames"), *background.status_count_columns()]
    metrics_ddl = results.agg(*count_exprs).schema.toNullable().toDDL()
    log = BatchMetricsLog(messages.sparkSession, to.path("frame_batches"), metrics_ddl)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        observation = Observation()

        def write_statuses(statuses: DataFrame) -> DataFrame:
            return table.write(statuses.observe(observation, *count_exprs), batch_id)

        background.remove_and_write(batch, remover, to.path("pictures"), write_statuses)
        log.note(batch_id, observation.get)

    return StreamJob(
        run_stream(messages, process_batch, to, "frame_status", log=log),
        table.read,
        log,
    )


def frame_summary(
    messages: DataFrame, to: Destination, remover: Remover = Remover()
) -> StreamJob:
    """Write background removal counts per batch and connection; sum them per connection on read.

    Each batch's totals are logged with its duration in ``frame_summary_batches``.
    """
    template_df = background.frame_summary(
        background.remove_backgrounds(messages), "connection_id"
    )
    table = BatchTable.like(template_df, to.path("frame_summary"))
    sum_exprs = [
        zeroifnull(F.sum(name)).alias(name) for name in template_df.columns[1:]
    ]
    n_frames = zeroifnull(F.sum(col("n_processed") + col("n_skipped"))).alias(
        "n_frames"
    )
    metrics_ddl = template_df.agg(n_frames, *sum_exprs).schema.toNullable().toDDL()
    log = BatchMetricsLog(
        messages.sparkSession, to.path("frame_summary_batches"), metrics_ddl
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        statuses = background.remove_backgrounds(batch, remover)
        observation = Observation()
        summary = background.frame_summary(statuses, "connection_id")
        table.write(summary.observe(observation, n_frames, *sum_exprs), batch_id)
        log.note(batch_id, observation.get)

    def read_totals() -> DataFrame:
        return table.read().groupBy("connection_id").agg(*sum_exprs)

    return StreamJob(
        run_stream(messages, process_batch, to, "frame_summary", log=log),
        read_totals,
        log,
    )


def unique_frames(messages: DataFrame, to: Destination) -> StreamJob:
    """Deduplicate frames by connection and frame ID and append them to a table.

    Duplicates are dropped no matter how late they arrive. The state store keeps two numbers per
    frame, on disk.
    """
    distribute_package(messages.sparkSession)
    frames_with_id = parse_frames(messages).filter(col("frame_id").isNotNull())
    frames = frames_with_id.select(*_FRAME_KEY, "message_id", "filename")
    locally_deduped = frames.mapInArrow(_drop_local_duplicates, frames.schema)
    return append_to_table(
        locally_deduped.dropDuplicates(_FRAME_KEY), to, "unique_frames"
    )


def _drop_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, to avoid skew from a frozen camera."""
    for batch in batches:
        indexed = pa.table(batch).append_column(
            "row", pa.array(range(batch.num_rows), pa.int64())
        )
        first_indices = indexed.group_by(_FRAME_KEY, use_threads=False).aggregate(
            [("row", "min")]
        )
        yield batch.take(first_indices["row_min"].combine_chunks())


def frame_rate(
    messages: DataFrame, to: Destination, window_seconds: int = WINDOW_SECONDS
) -> StreamJob:
    """Maintain message count, distinct frame count and payload size per connection and time window.

    A window's frame IDs are stored as 64-bit bitmaps, one row per block of 64 IDs. This makes the
    distinct count exact and mergeable while keeping the row size fixed.
    """
    epoch_seconds = floor("timestamp")
    windowed_frames = (
        parse_frames(messages)
        .filter(col("timestamp").between(0, MAX_EPOCH_SECONDS))
        .select(
            "connection_id",
            (epoch_seconds - epoch_seconds % window_seconds).alias("window_start"),
            shiftright("frame_id", 6).alias("frame_block"),
            expr("shiftleft(1L, int(frame_id & 63))").alias("frame_bits"),
            lit(1).alias("n_messages"),
            coalesce(length("data"), lit(0)).alias("data_chars"),
        )
    )

    def merge_bitmaps(blocks: DataFrame) -> DataFrame:
        return blocks.groupBy(*_WINDOW_KEY, "frame_block").agg(
            bit_or("frame_bits").alias("frame_bits"),
            F.sum("n_messages").alias("n_messages"),
            F.sum("data_chars").alias("data_chars"),
        )

    def aggregate_windows(blocks: DataFrame) -> DataFrame:
        return blocks.groupBy(*_WINDOW_KEY).agg(
            F.sum("n_messages").alias("n_messages"),
            coalesce(F.sum(bit_count("frame_bits")), lit(0)).alias("n_frames"),
            F.sum("data_chars").alias("data_chars"),
        )

    return merge_into_table(
        windowed_frames,
        to,
        "frame_rate",
        lambda batch: batch,
        merge_bitmaps,
        aggregate_windows,
    )
