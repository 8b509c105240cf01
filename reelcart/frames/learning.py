"""Train a person segmentation model on frames with a ground-truth ``person_mask``.

Images are read once. Each task builds a fixed-size histogram of quantized pixel features, the
histograms are summed, and a logistic regression is fitted to the bins, weighted by pixel count.
After that single pass, training cost is independent of the number of labelled frames.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from reelcart import storage
from reelcart.frames.codecs import BuiltinCodec, CodecFactory
from reelcart.frames.messages import unpack_frames
from reelcart.frames.models import (
    FEATURE_LEVELS,
    PIXEL_FEATURES,
    ModelFactory,
    iter_feature_strips,
    model_factory_from_path,
)
from reelcart.frames.pictures import decode_frames, segment_frames
from reelcart.frames.strips import split_into_strips, reassemble_payloads
from reelcart.operators.aggregates import sum_where
from reelcart.operators.classification import LogisticModel, fit_logistic
from reelcart.sinks.results import write_metrics
from reelcart.workspace import materialize, distribute_package

MODEL_FILE = "person_model.json"


def train_person_model(
    messages: DataFrame,
    output_dir: str,
    train_before: float | None = None,
    codec: CodecFactory = BuiltinCodec,
) -> ModelFactory:
    """Train on the labelled frames, save ``person_model.json`` and return the model's factory.

    If ``train_before`` (epoch seconds) is set, only earlier frames are used for training. The
    model's IoU on the held-out frames is written to ``person_model_quality.json``.

    Raises ``ValueError`` if there are images but the training labels do not cover both classes,
    since such a model would erase either everything or nothing.
    """
    spark = messages.sparkSession
    is_before_cutoff = (
        lit(True) if train_before is None else col("timestamp") < train_before
    )
    frames = unpack_frames(messages.filter(col("person_mask").isNotNull()))
    labelled_df = frames.select(
        coalesce(is_before_cutoff, lit(False)).alias("is_training"),
        "payload",
        "person_mask",
    )
    histogram_df = materialize(_count_pixels(labelled_df.dropna(), codec))
    is_training = col("is_training") == 1
    if histogram_df.filter(is_training).select("is_person").distinct().count() < 2:
        if not decode_frames(messages, codec, with_pixels=False).isEmpty():
            raise ValueError(
                "a person model needs frames with labelled person and background"
            )
    model = fit_logistic(
        histogram_df.filter(is_training), PIXEL_FEATURES, "is_person", weight="n_pixels"
    )
    path = storage.join_path(output_dir, MODEL_FILE)
    model.save(spark, path)
    if train_before is not None:
        metrics = _compute_iou_metrics(histogram_df.filter(~is_training), model)
        write_metrics(spark, metrics, output_dir, "person_model_quality")
    return model_factory_from_path(spark, path)


def predict_person_masks(
    messages: DataFrame, model: ModelFactory, codec: CodecFactory = BuiltinCodec
) -> DataFrame:
    """Return each image's ``predicted_mask``: ``1`` for person and ``0`` for background."""
    masks = segment_frames(messages.select("message_id", "line"), model, codec)
    return masks.select(
        "message_id", "width", "height", col("mask").alias("predicted_mask")
    )


def _count_pixels(labelled_df: DataFrame, codec: CodecFactory) -> DataFrame:
    group_cols = ["is_training", "is_person", *PIXEL_FEATURES]

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = codec()
        histogram = np.zeros((2, 2) + (FEATURE_LEVELS,) * len(PIXEL_FEATURES), np.int64)
        for row in reassemble_payloads(
            row for batch in batches for row in batch.to_pylist()
        ):
            pixels = decoder.decode(row["payload"] or b"")
            if pixels is not None and len(row["person_mask"]) * 3 == pixels.size:
                mask = np.frombuffer(row["person_mask"], np.uint8).reshape(
                    pixels.shape[:2]
                )
                for row_slice, levels in iter_feature_strips(pixels):
                    is_person = np.minimum(mask[row_slice], 1)
                    np.add.at(
                        histogram[int(row["is_training"])], (is_person, *levels), 1
                    )
        nonzero_bins = histogram.nonzero()
        yield pa.record_batch(
            [*nonzero_bins, histogram[nonzero_bins]], [*group_cols, "n_pixels"]
        )

    distribute_package(labelled_df.sparkSession)
    schema = ", ".join(f"{name} bigint" for name in [*group_cols, "n_pixels"])
    counts_df = split_into_strips(
        labelled_df, codec, ["is_training", "person_mask"]
    ).mapInArrow(build_histogram, schema)
    return counts_df.groupBy(*group_cols).agg(F.sum("n_pixels").alias("n_pixels"))


def _compute_iou_metrics(
    histogram_df: DataFrame, model: LogisticModel
) -> dict[str, float | None]:
    predicted = model.probability() > 0.5
    actual = col("is_person") == 1
    intersection = sum_where(predicted & actual, "n_pixels")
    union = sum_where(predicted | actual, "n_pixels")
    metrics_df = histogram_df.agg(
        sum_where(lit(True), "n_pixels").alias("n_test_pixels"),
        try_divide(intersection, union).alias("intersection_over_union"),
    )
    return metrics_df.first().asDict()
