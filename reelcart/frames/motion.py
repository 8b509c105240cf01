"""Motion detection between consecutive camera frames.

Frames are shuffled once into sorted range partitions of similar size, which spreads a high-volume
camera across many tasks. Each task scans its partition with two images in memory at a time. A task
cannot see the end of the previous partition, so it marks its first frames as unresolved. A second
pass resolves them, reading at most three images per partition.

Images too large to buffer are only paired by these passes. They are then split into pixel chunks,
and a shuffle co-locates the corresponding chunks of each pair for comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, isnull

from reelcart.frames import formats
from reelcart.frames.codecs import BuiltinCodec, Codec, CodecFactory
from reelcart.frames.messages import unpack_frames
from reelcart.frames.strips import (
    StripImage,
    split_into_strips,
    map_images,
    iter_pixel_chunks,
    reassemble_payloads,
)
from reelcart.operators.joins import join_dimension
from reelcart.operators.resources import map_rows
from reelcart.operators.rows import get_shuffle_partitions
from reelcart.workspace import materialize

# Maximum channel difference treated as noise, and maximum percentage of changed pixels in a
# frame without motion.
TOLERANCE = 25
STILL_PERCENT = 1

# Largest image buffered in memory, in pixels: about twice the size of a 4K video frame.
MAX_BUFFERED_PIXELS = 1 << 24

_FRAME_KEY = ("connection_id", "frame_id")
_SORT_COLUMNS = (*_FRAME_KEY, "message_id")
_COMPARISON_COLUMNS = (
    "previous_frame_id",
    "previous_message_id",
    "n_pixels",
    "changed_pixels",
)
_COMPARISON_SCHEMA = """connection_id bigint, frame_id bigint, message_id bigint, payload binary,
    unheld_size array<int>, previous_frame_id bigint, previous_message_id bigint, n_pixels bigint,
    changed_pixels bigint, open boolean, at_end boolean"""
# A partition's first frame may be a duplicate, so its second may also have the wrong predecessor.
_BOUNDARY_FRAMES = 2


class _Frame(NamedTuple):
    """A message row with its image ``size`` and ``pixels``, which are None if it is oversized."""

    row: dict
    size: tuple[int, int]
    pixels: np.ndarray | None


def detect_motion(
    messages: DataFrame,
    codec: CodecFactory = BuiltinCodec,
    tolerance: int = TOLERANCE,
    still_percent: float = STILL_PERCENT,
    held_pixels: int = MAX_BUFFERED_PIXELS,
) -> DataFrame:
    """Compare each frame with its connection's next lower-numbered frame, ``previous_frame_id``.

    ``changed_pixels`` counts the pixels in which any channel differs by more than ``tolerance``.
    ``moved`` is true if they exceed ``still_percent`` of all pixels. Both are null for a
    connection's first frame and when the two images differ in size.

    Messages without a frame ID or a valid image are dropped. The rest are deduplicated by
    connection and frame ID, keeping the lowest ``message_id``. ``held_pixels`` limits the size of
    JPEG and PNG images that the built-in codec buffers in full; it does not affect the result.
    """
    compare_frames = partial(
        _compare_consecutive_frames, codec=codec, tolerance=tolerance
    )

    def compare_partition(rows: Iterator[dict]) -> Iterator[dict]:
        return _mark_boundary_frames(
            compare_frames(reassemble_payloads(rows, held_pixels))
        )

    valid_df = unpack_frames(messages).dropna(subset=["frame_id", "payload"])
    frames = valid_df.select(*_SORT_COLUMNS, "payload")
    sorted_df = frames.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
        *_SORT_COLUMNS
    )
    first_pass_df = materialize(
        map_rows(
            split_into_strips(sorted_df, codec, _SORT_COLUMNS),
            compare_partition,
            _COMPARISON_SCHEMA,
        )
    )

    boundary_df = first_pass_df.filter("at_end").repartition("connection_id")
    resolved_df = map_rows(
        boundary_df.sortWithinPartitions(*_SORT_COLUMNS),
        compare_frames,
        _COMPARISON_SCHEMA,
    ).filter("open")
    compared_df = (
        first_pass_df.filter(~col("open"))
        .union(resolved_df)
        .select(*_SORT_COLUMNS, *_COMPARISON_COLUMNS)
    )
    if not first_pass_df.filter(isnotnull("unheld_size")).isEmpty():
        compared_df = _compare_oversized_frames(
            materialize(compared_df), frames, tolerance
        )
    has_motion = 100 * col("changed_pixels") > still_percent * col("n_pixels")
    return compared_df.select(
        *_FRAME_KEY, "previous_frame_id", "changed_pixels", has_motion.alias("moved")
    )


def _deduplicate_frames(rows: Iterator[dict], decoder: Codec) -> Iterator[_Frame]:
    for _, frame_rows in groupby(rows, itemgetter(*_FRAME_KEY)):
        for row in frame_rows:
            pixels = decoder.decode(row["payload"]) if row["payload"] else None
            if size := row["unheld_size"] if pixels is None else pixels.shape[:2]:
                yield _Frame(row, tuple(size), pixels)
                break


def _compare_consecutive_frames(
    rows: Iterator[dict], codec: CodecFactory, tolerance: int
) -> Iterator[dict]:
    """Add the comparison columns to each frame.

    Oversized images of equal size get ``n_pixels``, but ``changed_pixels`` stays null.
    """
    for previous, (row, size, pixels) in pairwise(
        chain([None], _deduplicate_frames(rows, codec()))
    ):
        comparison = dict.fromkeys(_COMPARISON_COLUMNS)
        if previous and previous.row["connection_id"] == row["connection_id"]:
            comparison["previous_frame_id"] = previous.row["frame_id"]
            comparison["previous_message_id"] = previous.row["message_id"]
            if previous.size == size:
                comparison["n_pixels"] = size[0] * size[1]
                if previous.pixels is not None and pixels is not None:
                    comparison["changed_pixels"] = _count_changed_pixels(
                        previous.pixels, pixels, tolerance
                    )
        yield row | comparison


def _count_changed_pixels(before: np.ndarray, after: np.ndarray, tolerance: int) -> int:
    before, after, count = before.reshape(-1, 3), after.reshape(-1, 3), 0
    for start in range(0, len(before), formats.STRIP_PIXELS):
        old, new = (
            pixels[start : start + formats.STRIP_PIXELS] for pixels in (before, after)
        )
        red, green, blue = (np.maximum(old, new) - np.minimum(old, new) > tolerance).T
        count += int(np.count_nonzero(red | green | blue))
    return count


def _mark_boundary_frames(frames: Iterator[dict]) -> Iterator[dict]:
    """Flag a partition's first frames as unresolved (``open``).

    Only those frames and the partition's last frame keep their payloads.
    """
    for index, (frame, next_frame) in enumerate(pairwise(chain(frames, [None]))):
        is_unresolved = index < _BOUNDARY_FRAMES
        is_boundary = is_unresolved or next_frame is None
        payload = frame["payload"] if is_boundary else None
        yield frame | {"open": is_unresolved, "at_end": is_boundary, "payload": payload}


def _compare_oversized_frames(
    compared_df: DataFrame, frames: DataFrame, tolerance: int
) -> DataFrame:
    """Fill in ``changed_pixels`` for frame pairs that were too large to compare in memory."""
    chunk_pixels = formats.STRIP_PIXELS
    chunk_key = (*_FRAME_KEY, "run")

    def split_into_chunks(image: StripImage) -> Iterator[dict]:
        for index, pixels in enumerate(iter_pixel_chunks(image, chunk_pixels)):
            yield {"run": index, "pixels": pixels}

    def compare_chunks(chunks: Iterator[dict]) -> Iterator[tuple]:
        for (*frame_key, _), chunk_pair in groupby(chunks, itemgetter(*chunk_key)):
            before, after = (
                np.frombuffer(chunk["pixels"], np.uint8) for chunk in chunk_pair
            )
            yield *frame_key, _count_changed_pixels(before, after, tolerance)

    pairs_df = compared_df.filter(isnotnull("n_pixels") & isnull("changed_pixels"))
    message_id = explode(array("previous_message_id", "message_id")).alias("message_id")
    pair_messages_df = pairs_df.select(*_FRAME_KEY, message_id)
    payloads_df = join_dimension(
        frames.drop("frame_id"), pair_messages_df, ["connection_id", "message_id"]
    )
    n_partitions = get_shuffle_partitions(frames.sparkSession)
    payloads_df = payloads_df.repartition(n_partitions, *_SORT_COLUMNS).dropDuplicates(
        _SORT_COLUMNS
    )
    chunks_df = map_images(
        payloads_df,
        split_into_chunks,
        keep=_FRAME_KEY,
        outputs="run int, pixels binary",
    )
    colocated_df = chunks_df.repartition(n_partitions, *chunk_key).sortWithinPartitions(
        *chunk_key
    )
    counts_df = map_rows(
        colocated_df,
        compare_chunks,
        "connection_id bigint, frame_id bigint, counted bigint",
    )
    totals_df = counts_df.groupBy(*_FRAME_KEY).agg(F.sum("counted").alias("counted"))
    changed_pixels = coalesce("changed_pixels", "counted")
    return compared_df.join(totals_df, [*_FRAME_KEY], "left").withColumn(
        "changed_pixels", changed_pixels
    )
