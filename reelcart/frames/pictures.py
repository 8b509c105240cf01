"""Decode and segment the images in camera messages, and quarantine invalid messages."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, countDistinct, count_if, when

from reelcart.frames.codecs import BuiltinCodec, CodecFactory
from reelcart.frames.messages import NOT_IMAGE, unpack_frames
from reelcart.frames.models import FOREGROUND_THRESHOLD, ModelFactory, brightness_model
from reelcart.frames.strips import StripImage, map_images, drain_strips

# An image counts as dark if its mean channel value is below this threshold.
DARK_LEVEL = 32


def channel_sums(pixels: np.ndarray) -> np.ndarray:
    """Return the per-channel sums in BGR order."""
    return pixels.sum(axis=0, dtype=np.int64).sum(axis=0)[::-1]


def decode_frames(
    messages: DataFrame, codec: CodecFactory = BuiltinCodec, *, with_pixels: bool = True
) -> DataFrame:
    """Return each image's dimensions, channel sums and pixels (``bgr``, in BGR order).

    If ``with_pixels`` is false, the task emits the digest ``bgr_sha256`` instead of the pixels.
    Messages without a valid image are dropped.
    """

    def decode(image: StripImage) -> Iterator[dict[str, Any]]:
        sums = np.zeros(3, np.int64)
        digest = hashlib.sha256()
        chunks = []
        add_chunk = chunks.append if with_pixels else digest.update
        for pixels, _ in image.strips:
            sums += channel_sums(pixels)
            add_chunk(pixels[..., ::-1].tobytes())
        content = (
            {"bgr": b"".join(chunks)}
            if with_pixels
            else {"bgr_sha256": digest.hexdigest()}
        )
        yield image.size | dict(
            zip(("sum_blue", "sum_green", "sum_red"), sums)
        ) | content

    sums_schema = "sum_blue bigint, sum_green bigint, sum_red bigint"
    content_schema = "bgr binary" if with_pixels else "bgr_sha256 string"
    decoded_df = map_images(
        unpack_frames(messages),
        decode,
        keep=_metadata_columns(messages),
        outputs=f"width int, height int, {sums_schema}, {content_schema}",
        codec=codec,
    )
    return decoded_df.filter(col("width").isNotNull()).drop("error")


def compute_camera_health(
    messages: DataFrame,
    codec: CodecFactory = BuiltinCodec,
    dark_threshold: int = DARK_LEVEL,
) -> DataFrame:
    """Count the total, distinct and dark images per connection.

    Few distinct images indicate a frozen or looping camera; many dark ones indicate a covered lens.
    """
    brightness = col("sum_blue") + col("sum_green") + col("sum_red")
    n_values = col("width").cast("bigint") * col("height") * 3
    return (
        decode_frames(messages, codec, with_pixels=False)
        .groupBy("connection_id")
        .agg(
            count("*").alias("n_pictures"),
            countDistinct("width", "bgr_sha256").alias("n_different"),
            count_if(brightness < n_values * dark_threshold).alias("n_dark"),
        )
    )


def segment_frames(
    messages: DataFrame,
    model: ModelFactory = brightness_model,
    codec: CodecFactory = BuiltinCodec,
    threshold: float = FOREGROUND_THRESHOLD,
    *,
    with_mask: bool = True,
) -> DataFrame:
    """Segment each image and return its foreground pixel count, bounding box and ``mask``.

    ``mask`` has a ``1`` or ``0`` per pixel in row-major order, and is null unless ``with_mask`` is
    true. Messages without a valid image are dropped. If the model fails on an image, its output
    columns are null and ``error`` is set.
    """

    def segment(image: StripImage) -> Iterator[dict[str, Any]]:
        strip_row_counts = []
        column_has_foreground = np.zeros(image.width, bool)
        mask_chunks = []
        for _, mask in image.strips:
            foreground = mask > threshold
            strip_row_counts.append(foreground.sum(axis=1))
            column_has_foreground |= foreground.any(axis=0)
            if with_mask:
                mask_chunks.append((foreground.astype(np.uint8) + ord("0")).tobytes())
        row_counts = np.concatenate(strip_row_counts)
        stats = {
            "n_pixels": image.width * image.height,
            "n_foreground": row_counts.sum(),
        }
        if stats["n_foreground"]:
            rows = np.flatnonzero(row_counts)
            columns = np.flatnonzero(column_has_foreground)
            stats.update(
                min_row=rows[0],
                max_row=rows[-1],
                min_col=columns[0],
                max_col=columns[-1],
            )
        yield image.size | stats | {"mask": b"".join(mask_chunks) or None}

    segmented_df = map_images(
        unpack_frames(messages),
        segment,
        codec=codec,
        model=model,
        keep=_metadata_columns(messages),
        outputs=(
            "width int, height int, n_pixels bigint, n_foreground bigint, "
            "min_row int, max_row int, min_col int, max_col int, mask string"
        ),
    )
    return segmented_df.filter(col("width").isNotNull() | col("error").isNotNull())


def quarantine_frames(
    messages: DataFrame, codec: CodecFactory = BuiltinCodec
) -> DataFrame:
    """Return the messages that cannot be processed, each with the first ``reason`` that applies."""

    def validate_image(image: StripImage) -> Iterator[dict[str, Any]]:
        drain_strips(image)
        yield {"is_picture": True}

    validated_df = map_images(
        unpack_frames(messages),
        validate_image,
        codec=codec,
        keep=[*messages.columns, "fault"],
        outputs="is_picture boolean",
    )
    reason = coalesce("fault", when(col("is_picture"), None).otherwise(NOT_IMAGE))
    return validated_df.select(*messages.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def _metadata_columns(messages: DataFrame) -> list[str]:
    return [name for name in messages.columns if name != "line"]
