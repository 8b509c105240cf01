"""Batch jobs over stored camera messages (``frame_lines``) and photos (``image_files``).

Photos are read from the ``image_files`` table if it exists, otherwise from the directory tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcart import storage
from reelcart.frames import (
    background,
    evaluation,
    learning,
    motion,
    photos,
    pictures,
    sequence,
)
from reelcart.frames.background import KEEP_MASKED, PAINT_MASKED, MaskRule, Remover
from reelcart.frames.codecs import CODECS
from reelcart.frames.models import ModelFactory, choose_model, model_factory_from_table
from reelcart.sinks.results import write_table
from reelcart.sources.images import read_landing_images
from reelcart.sources.tables import has_table, read_table
from reelcart.workspace import resolve_output_dir

# Training cutoff in epoch seconds (2025-03-08 00:00 UTC). Earlier labelled frames are trained on.
TRAIN_BEFORE = 1_741_392_000

# The pretrained segmentation model, and a safe upper bound on its receptive field radius in rows.
PERSON_MODEL = "person_segmenter.onnx"
PERSON_MODEL_REACH = 16


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "frame_lines").drop("person_mask")


def _load_person_model(
    spark: SparkSession, data_dir: str, path: str | None
) -> ModelFactory | None:
    if path is not None:
        return choose_model(spark, path)
    if not has_table(spark, data_dir, "model_files"):
        return None
    model_files = read_table(spark, data_dir, "model_files")
    return model_factory_from_table(model_files, PERSON_MODEL, PERSON_MODEL_REACH)


def _remove_backgrounds_and_write(
    rows: DataFrame, remover: Remover, output_path: str
) -> DataFrame:
    statuses = background.remove_and_write(
        rows,
        remover,
        storage.join_path(output_path, "pictures"),
        lambda results: write_table(results, output_path, "frame_status"),
    )
    metric_cols = ["width", "height", "kept_pixels", "pixel_sum", "pixels_sha256"]
    return statuses.select("message_id", "status", "out_name", *metric_cols)


def frames_decode(
    spark: SparkSession, data_dir: str, *, codec: str = "builtin"
) -> DataFrame:
    """Decode each frame to BGR pixels and return its channel sums and pixel hash."""
    decoded = pictures.decode_frames(
        _read_messages(spark, data_dir), CODECS[codec], with_pixels=False
    )
    return decoded.drop("connection_id")


def frames_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    codec: str = "builtin",
) -> DataFrame:
    """Apply a segmentation model to every frame and return foreground statistics."""
    messages = _read_messages(spark, data_dir)
    model_factory = choose_model(spark, model)
    masks = pictures.segment_frames(
        messages, model_factory, CODECS[codec], with_mask=False
    )
    return masks.drop("connection_id", "width", "height", "mask", "error")


def frames_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    codec: str = "builtin",
) -> DataFrame:
    """Write unprocessable frames to a quarantine table, with the raw line and failure reason."""
    quarantined = pictures.quarantine_frames(
        _read_messages(spark, data_dir), CODECS[codec]
    )
    return write_table(
        quarantined, resolve_output_dir(spark, output_dir), "frames_quarantine"
    ).drop("line")


def frame_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each camera connection for missing, resent and out-of-order frames."""
    return sequence.audit_frame_sequence(_read_messages(spark, data_dir))


def frame_motion(
    spark: SparkSession,
    data_dir: str,
    *,
    codec: str = "builtin",
    tolerance: int = motion.TOLERANCE,
    still_percent: float = motion.STILL_PERCENT,
) -> DataFrame:
    """Detect motion by comparing each camera frame with the previous one."""
    return motion.detect_motion(
        _read_messages(spark, data_dir), CODECS[codec], tolerance, still_percent
    )


def camera_health(
    spark: SparkSession, data_dir: str, *, codec: str = "builtin"
) -> DataFrame:
    """Compute per-camera image metrics that identify frozen, looping or dark cameras."""
    return pictures.compute_camera_health(
        _read_messages(spark, data_dir), CODECS[codec]
    )


def remove_backgrounds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
    codec: str = "builtin",
    threshold: float = PAINT_MASKED.threshold,
    keep: str = PAINT_MASKED.keep,
    colour: tuple[int, int, int] = PAINT_MASKED.colour,
) -> DataFrame:
    """Fill the masked pixels of stored frames with grey, and write the images and statuses."""
    mask_rule = MaskRule(threshold, keep, colour)
    remover = Remover(choose_model(spark, model), CODECS[codec], mask_rule)
    return _remove_backgrounds_and_write(
        _read_messages(spark, data_dir), remover, resolve_output_dir(spark, output_dir)
    )


def remove_backgrounds_person_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
    codec: str = "builtin",
    threshold: float = KEEP_MASKED.threshold,
    keep: str = KEEP_MASKED.keep,
) -> DataFrame:
    """Fill the background of every frame with grey, using a person segmentation model.

    Uses the ``model`` file if given, otherwise the pretrained model in the ``model_files`` table,
    otherwise a model trained on the frames with a ground-truth mask. Fails if none is available.
    """
    output_path = resolve_output_dir(spark, output_dir)
    mask_rule = MaskRule(threshold, keep)
    model_factory = _load_person_model(spark, data_dir, model)
    if model_factory is None:
        labelled_frames = read_table(spark, data_dir, "frame_lines")
        model_factory = learning.train_person_model(
            labelled_frames, output_path, codec=CODECS[codec]
        )
    remover = Remover(model_factory, CODECS[codec], mask_rule)
    return _remove_backgrounds_and_write(
        _read_messages(spark, data_dir), remover, output_path
    )


def person_model_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Evaluate a person segmentation model against ground-truth masks, per camera and threshold.

    Uses the ``model`` file if given, otherwise the pretrained model in the ``model_files`` table.
    """
    model_factory = _load_person_model(spark, data_dir, model)
    if model_factory is None:
        raise FileNotFoundError(f"name a model, or put {PERSON_MODEL} into model_files")
    # Fail fast if the model cannot be loaded, even when there are no labelled frames.
    model_factory()
    scores = evaluation.evaluate_model(
        read_table(spark, data_dir, "frame_lines"), model_factory
    )
    return evaluation.write_evaluation(scores, resolve_output_dir(spark, output_dir))


def learned_person_masks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_before: int = TRAIN_BEFORE,
    codec: str = "builtin",
) -> DataFrame:
    """Train a person segmentation model on labelled frames and predict a mask for every frame."""
    frames = read_table(spark, data_dir, "frame_lines")
    output_path = resolve_output_dir(spark, output_dir)
    model_factory = learning.train_person_model(
        frames, output_path, train_before, CODECS[codec]
    )
    return learning.predict_person_masks(frames, model_factory, CODECS[codec])


def image_files_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions and channel means of every JPEG and PNG, flagging unreadable files."""
    return photos.describe_photos(read_landing_images(spark, data_dir))


def photos_to_upright_jpeg(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the photos to upright JPEG payloads, and write them with a status for each file."""
    payloads = photos.upright_jpegs(read_landing_images(spark, data_dir))
    return write_table(
        payloads, resolve_output_dir(spark, output_dir), "upright_jpegs"
    ).drop("detail")


def frames_from_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the photos to numbered frame records, skipping unreadable files."""
    return photos.frames_from_images(read_landing_images(spark, data_dir)).drop(
        "timestamp", "n_bytes"
    )


def frame_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the photos as JSON lines in the camera message format that the streaming jobs read."""
    return photos.write_messages(
        read_landing_images(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def folder_remove_backgrounds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Remove the backgrounds of all JPEG and PNG photos and write the results as image files."""
    image_files = read_landing_images(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    remover = Remover(choose_model(spark, model))
    return photos.remove_photo_backgrounds(image_files, output_path, remover).drop(
        "error", "picture_path"
    )
