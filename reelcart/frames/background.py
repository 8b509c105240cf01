"""Background removal: decode, segment, mask and encode each frame in a single pass."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from reelcart.frames.codecs import BuiltinCodec, CodecFactory
from reelcart.frames.formats import encode_strips, format_from_extension
from reelcart.frames.messages import ERROR_DESCRIPTIONS, NOT_IMAGE, unpack_frames
from reelcart.frames.models import FOREGROUND_THRESHOLD, ModelFactory, brightness_model
from reelcart.frames.strips import StripImage, map_images
from reelcart.functions.encoding import base_name
from reelcart.operators.joins import join_dimension
from reelcart.sinks.images import write_images
from reelcart.workspace import materialize

SUCCESS = "Success"
SKIPPED = "Skipped"
ERROR = "Error"

# Default background fill colour and output file name template.
GREY = (192, 192, 192)
OUTPUT_NAME_FORMAT = "processed_%s_%s"

_METRIC_FIELDS = {
    "width": "int",
    "height": "int",
    "kept_pixels": "bigint",
    "pixel_sum": "bigint",
    "pixels_sha256": "string",
}


@dataclass(frozen=True)
class MaskRule:
    """Rule for keeping pixels whose mask is ``above`` the threshold, or at or ``below`` it."""

    threshold: float = FOREGROUND_THRESHOLD
    keep: str = "above"
    colour: tuple[int, int, int] = GREY

    def __post_init__(self) -> None:
        if self.keep not in ("above", "below"):
            raise ValueError(f"keep is 'above' or 'below', not {self.keep!r}")
        if len(self.colour) != 3 or not all(0 <= value <= 255 for value in self.colour):
            raise ValueError(
                f"a colour is three values from 0 to 255, not {self.colour!r}"
            )

    def replace_background(
        self, pixels: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return the image with its background filled and the number of foreground pixels."""
        is_foreground = (mask > self.threshold) == (self.keep == "above")
        fill_colour = np.array(self.colour, np.uint8)
        return np.where(
            is_foreground[..., np.newaxis], pixels, fill_colour
        ), np.count_nonzero(is_foreground)


# Presets for models that output a person mask and a background mask, respectively.
KEEP_MASKED = MaskRule(threshold=0.1, keep="above")
PAINT_MASKED = MaskRule(threshold=0.2, keep="below")


@dataclass(frozen=True)
class Remover:
    """Configuration for background removal."""

    model: ModelFactory = brightness_model
    codec: CodecFactory = BuiltinCodec
    rule: MaskRule = KEEP_MASKED
    # Whether to apply a JPEG's EXIF orientation first. The output has no orientation tag.
    upright: bool = True


def out_name(file_name: Column) -> Column:
    """Build the output file name from the row's ``frame_id`` and ``file_name``."""
    return format_string(OUTPUT_NAME_FORMAT, "frame_id", file_name)


def paint(frames: DataFrame, remover: Remover, keep: Sequence[str]) -> DataFrame:
    """Replace the background of each ``payload``; return ``keep``, ``picture`` and its metrics.

    With the built-in codec, JPEG and PNG inputs are encoded according to the ``filename``
    extension, and PPM stays PPM. If segmentation or encoding fails, ``error`` is set and the image
    and its metrics are null.
    """
    with_format = frames.withColumn(
        "format", coalesce(format_from_extension(col("filename")), lit(""))
    )
    metrics_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _METRIC_FIELDS.items()
    )
    strips = map_images(
        with_format,
        partial(_replace_image_background, remover.rule),
        keep=keep,
        inputs=["filename", "format"],
        outputs=f"{metrics_ddl}, format string, strip binary, goes_on boolean",
        codec=remover.codec,
        model=remover.model,
        upright=remover.upright,
    )
    passthrough = struct(*keep, *_METRIC_FIELDS).alias("rest")
    is_last = isnull("goes_on").alias("last")
    encoded_df = encode_strips(
        strips.select(
            passthrough, "width", "height", "format", "strip", is_last, "error"
        )
    )
    return encoded_df.select(
        *(col("rest")[name].alias(name) for name in keep),
        *(
            when(isnotnull("content"), col("rest")[name]).alias(name)
            for name in _METRIC_FIELDS
        ),
        col("content").alias("picture"),
        "error",
    )


def _replace_image_background(
    rule: MaskRule, picture: StripImage, name: str, to_format: str
) -> Iterator[dict[str, Any]]:
    """Yield processed strips for the JVM to encode, or the whole image encoded by the codec."""
    encode_in_jvm = picture.converted and to_format
    digest = hashlib.sha256()
    n_foreground = 0
    pixel_sum = 0
    buffer = []
    for pixels, mask in picture.strips:
        if encode_in_jvm and buffer:
            strip = buffer.pop().tobytes()
            yield picture.size | {"format": to_format, "strip": strip, "goes_on": True}
        filled, n_strip_foreground = rule.replace_background(pixels, mask)
        digest.update(filled.tobytes())
        n_foreground = n_foreground + n_strip_foreground
        pixel_sum = pixel_sum + int(filled.sum())
        buffer.append(filled)
    if encode_in_jvm:
        content = {"format": to_format, "strip": buffer.pop().tobytes()}
    else:
        content = {"strip": picture.codec.encode(np.concatenate(buffer), name)}
    metrics = {
        "kept_pixels": n_foreground,
        "pixel_sum": pixel_sum,
        "pixels_sha256": digest.hexdigest(),
    }
    yield picture.size | metrics | content


def remove_backgrounds(messages: DataFrame, remover: Remover = Remover()) -> DataFrame:
    """Return one row per message, with its ``status`` and, on success, the encoded ``picture``.

    Non-image payloads are marked ``Skipped`` and all other failures ``Error``, with the reason in
    ``detail``. A bad frame never fails the job. Runs in a single pass without a shuffle, and
    ``messages`` may be a streaming DataFrame.
    """
    valid_payload = when(isnull("fault"), col("payload"))
    frames = unpack_frames(messages).withColumn("payload", valid_payload)
    passthrough_cols = ["message_id", "connection_id", "frame_id", "filename", "fault"]
    processed_df = paint(frames, remover, passthrough_cols)
    is_success = col("width").isNotNull()
    failure_reason = coalesce("fault", "error")
    result_df = processed_df.withColumns(
        {
            "status": when(is_success, SUCCESS)
            .when(failure_reason.isNull(), SKIPPED)
            .otherwise(ERROR),
            "out_name": when(
                is_success, out_name(base_name(col("filename")))
            ).otherwise(""),
            "detail": when(~is_success, coalesce(failure_reason, lit(NOT_IMAGE))),
        }
    )
    return result_df.replace(ERROR_DESCRIPTIONS, subset="detail").drop("fault", "error")


def remove_and_write(
    messages: DataFrame,
    remover: Remover,
    picture_dir: str,
    write_statuses: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write each processed image to ``connection_<id>/<out_name>`` and return the statuses.

    ``write_statuses`` persists the statuses and returns a DataFrame that reads them back. Images
    are written in the same pass, with their location in ``picture_path``. If different images map
    to the same path, the one with the highest ``message_id`` is kept, so reruns are idempotent.
    """
    path = format_string("connection_%s/%s", "connection_id", "out_name")

    def process_and_write(df: DataFrame) -> DataFrame:
        return write_images(
            remove_backgrounds(df, remover), picture_dir, path, "picture"
        )

    statuses = write_statuses(process_and_write(messages))
    ids_to_rewrite = (
        statuses.filter(col("status") == SUCCESS)
        .groupBy("connection_id", "out_name")
        .agg(
            F.max("message_id").alias("message_id"),
            (F.min("pixels_sha256") != F.max("pixels_sha256")).alias("contested"),
        )
        .filter("contested")
        .select("message_id")
    )
    if not ids_to_rewrite.isEmpty():
        process_and_write(
            join_dimension(messages, materialize(ids_to_rewrite), "message_id", "semi")
        ).count()
    return statuses


def status_count_columns() -> list[Column]:
    """Return aggregate expressions that count frames by ``status``."""
    status = col("status")
    return [
        count_if(status == SUCCESS).alias("n_success"),
        count_if(status == SKIPPED).alias("n_skipped"),
        count_if(status == ERROR).alias("n_error"),
        count_if(status != SKIPPED).alias("n_processed"),
    ]


def frame_summary(statuses: DataFrame, *keys: str) -> DataFrame:
    """Count frames by status, grouped by ``keys``."""
    return statuses.groupBy(*keys).agg(*status_count_columns())
