"""Jobs that process a directory tree of JPEG and PNG photos, loaded as a DataFrame of files."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    substring_index,
    when,
)

from reelcart import storage
from reelcart.frames.background import ERROR, SKIPPED, SUCCESS, Remover, out_name, paint
from reelcart.frames.formats import decode_strips, encode_strips, jpeg_or_png_or_null
from reelcart.frames.messages import frame_messages
from reelcart.frames.pictures import channel_sums
from reelcart.frames.strips import StripImage, map_images
from reelcart.functions.dates import to_epoch_seconds
from reelcart.functions.encoding import to_base64
from reelcart.operators.aligned import SCAN_TASK, join_partition_aligned
from reelcart.operators.ordered import with_row_number
from reelcart.sinks.images import write_images
from reelcart.sinks.results import write_report, write_table
from reelcart.workspace import materialize

# Extensions of the files that are converted to frames.
PHOTO_EXTENSIONS = ("jpg", "jpeg", "png")


def describe_photos(files: DataFrame) -> DataFrame:
    """Return a ``readable`` flag, the image dimensions and the channel means for each file.

    The format is detected from the content, not the extension. Dimensions are reported as stored,
    ignoring orientation metadata.
    """

    def compute_stats(image: StripImage) -> Iterator[dict[str, Any]]:
        sums = sum(channel_sums(strip.pixels) for strip in image.strips)
        means = sums / (image.width * image.height)
        yield image.size | dict(zip(("mean_blue", "mean_green", "mean_red"), means))

    stats_df = map_images(
        files.withColumn("payload", jpeg_or_png_or_null(col("file_bytes"))),
        compute_stats,
        upright=False,
        keep=["file_path"],
        outputs="width int, height int, mean_blue double, mean_green double, mean_red double",
    ).drop("error")
    is_readable = col("width").isNotNull().alias("readable")
    return stats_df.select("file_path", is_readable, *stats_df.columns[1:])


def upright_jpegs(files: DataFrame) -> DataFrame:
    """Convert each photo to an auto-oriented JPEG, returned as base64 ``data`` with its dimensions.

    ``status`` is ``Skipped`` if the file is not a readable JPEG or PNG, and ``Error`` if the image
    cannot be encoded as JPEG; ``detail`` gives the reason. Pixels never leave the task or the JVM.
    """
    content = jpeg_or_png_or_null(col("file_bytes"))
    strips_df = decode_strips(
        _filter_photo_files(files), content, col("file_path"), upright=True
    )
    metadata = struct(col("rest").alias("file_path"), "width", "height")
    encoded_df = encode_strips(
        strips_df.withColumns({"rest": metadata, "format": lit("jpeg")})
    )
    is_encoded = isnotnull("content")
    status = (
        when(is_encoded, SUCCESS).when(isnull("rest.width"), SKIPPED).otherwise(ERROR)
    )
    return encoded_df.select(
        "rest.file_path",
        status.alias("status"),
        *(
            when(is_encoded, col("rest")[name]).alias(name)
            for name in ("width", "height")
        ),
        to_base64(col("content")).alias("data"),
        when(~is_encoded, coalesce("error", lit("the file is no JPEG or PNG"))).alias(
            "detail"
        ),
    )


def frames_from_images(files: DataFrame) -> DataFrame:
    """Convert readable photos to frame records, numbered from 0 in path order.

    ``data`` is the original file content in base64 and ``timestamp`` is its modification time.
    """
    return _assign_frame_ids(files).select(
        "frame_id",
        "file_path",
        "filename",
        to_base64(col("file_bytes")).alias("data"),
        to_epoch_seconds(col("modified_at")).alias("timestamp"),
        octet_length("file_bytes").cast("bigint").alias("n_bytes"),
    )


def write_messages(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the photos to ``frame_messages`` as JSON lines in the camera message format."""
    lines_df = frame_messages(frames_from_images(files)).select(
        "frame_id", "n_bytes", "line"
    )
    messages = materialize(lines_df)
    write_report(messages, output_dir, "frame_messages")
    return messages


def remove_photo_backgrounds(
    files: DataFrame, output_dir: str, remover: Remover = Remover()
) -> DataFrame:
    """Remove the background of each readable photo, numbered as in :func:`frames_from_images`.

    Images are written to ``pictures`` in the format given by their extension, with one row each in
    the ``photo_status`` table. A photo that fails processing has an ``error`` and no output file.
    """
    photos = _assign_frame_ids(files).withColumnRenamed("file_bytes", "payload")
    named_df = photos.withColumn("out_name", out_name(col("filename")))
    processed_df = paint(named_df, remover, ["frame_id", "file_path", "out_name"])
    image_dir = storage.join_path(output_dir, "pictures")
    status_df = write_images(processed_df, image_dir, col("out_name"), "picture")
    return write_table(
        status_df.drop("pixel_sum", "pixels_sha256"), output_dir, "photo_status"
    )


def _filter_photo_files(files: DataFrame) -> DataFrame:
    return files.filter(col("file_path").rlike(rf"\.({'|'.join(PHOTO_EXTENSIONS)})\z"))


def _assign_frame_ids(files: DataFrame) -> DataFrame:
    """Return the readable photos with sequential frame IDs in path order.

    An ID depends on which other photos are readable, so this needs a separate validation pass.
    Only the paths are sorted; the IDs are then joined to the file contents in their scan tasks.
    """

    def add_frame_ids(photos: DataFrame) -> DataFrame:
        content = jpeg_or_png_or_null(col("file_bytes"))
        location = struct("file_path", SCAN_TASK)
        last_strips_df = decode_strips(photos, content, location, upright=False).filter(
            "last"
        )
        validated_df = materialize(
            last_strips_df.select("rest.*", isnotnull("width").alias("readable"))
        )
        return with_row_number(validated_df, "frame_id", ["file_path"], ["readable"])

    numbered_df = join_partition_aligned(
        _filter_photo_files(files), "file_path", add_frame_ids
    ).filter("readable")
    return numbered_df.withColumn("filename", substring_index("file_path", "/", -1))
