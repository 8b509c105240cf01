"""Evaluate a segmentation model against ground-truth masks, per camera and threshold.

Inference runs once per image. Pixel counts for all thresholds are computed in the task that scans
the image, so only a few values per frame are aggregated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    lit,
    posexplode,
    raise_error,
    try_divide,
    when,
)

from reelcart.frames.codecs import BuiltinCodec, CodecFactory
from reelcart.frames.messages import unpack_frames
from reelcart.frames.models import ModelFactory
from reelcart.frames.strips import StripImage, map_images
from reelcart.sinks.results import write_metrics, write_table

THRESHOLDS = tuple(Decimal(tenths) / 10 for tenths in range(1, 10))
COUNT_COLUMNS = ("n_both", "n_model_only", "n_label_only")


def evaluate_model(
    messages: DataFrame,
    model: ModelFactory,
    codec: CodecFactory = BuiltinCodec,
    thresholds: Sequence[Decimal] = THRESHOLDS,
) -> DataFrame:
    """Count true positive, false positive and false negative pixels per connection and threshold.

    A pixel is predicted as person if its mask value exceeds the threshold, and labelled as person
    if ``person_mask`` is 1. ``overlap`` is the intersection over union (IoU), or null if the union
    is empty.

    Messages without an image or a label of matching size are skipped. Resent messages are not
    deduplicated. A model failure on any image fails the job, as skipping it would inflate the score.
    """
    thresholds = sorted(thresholds)
    bin_edges = np.array(thresholds, np.float64)

    def compute_confusion_counts(
        image: StripImage, person_mask: bytes
    ) -> Iterator[dict[str, Any]]:
        if len(person_mask) != image.width * image.height:
            return
        labels = np.frombuffer(person_mask, np.uint8)
        # Pixel counts, binned by the number of thresholds exceeded and by label.
        histogram = np.zeros(2 * len(bin_edges) + 2, np.int64)
        for _, mask in image.strips:
            n_exceeded = np.searchsorted(
                bin_edges, np.nan_to_num(mask.ravel(), nan=-np.inf)
            )
            histogram += np.bincount(
                2 * n_exceeded + (labels[: mask.size] == 1), minlength=len(histogram)
            )
            labels = labels[mask.size :]
        background_counts, person_counts = (
            histogram.reshape(-1, 2)[::-1].cumsum(axis=0)[::-1].T.tolist()
        )
        predicted_positives = zip(person_counts[1:], background_counts[1:])
        yield {
            "counts": [
                (tp, fp, person_counts[0] - tp) for tp, fp in predicted_positives
            ]
        }

    counts_df = map_images(
        unpack_frames(messages.filter(col("person_mask").isNotNull())),
        compute_confusion_counts,
        keep=["connection_id"],
        inputs=["person_mask"],
        outputs=f"counts array<struct<{', '.join(f'{name}: bigint' for name in COUNT_COLUMNS)}>>",
        codec=codec,
        model=model,
    )
    counts = when(isnull("error"), col("counts")).otherwise(raise_error(col("error")))
    scale = max(-threshold.as_tuple().exponent for threshold in thresholds)
    threshold_array = array(*map(lit, thresholds)).cast(
        f"array<decimal({scale + 1},{scale})>"
    )
    threshold = threshold_array[col("pos")].alias("threshold")
    return (
        counts_df.select("connection_id", posexplode(counts))
        .groupBy("connection_id", threshold)
        .agg(
            count("*").alias("n_frames"),
            *(F.sum(f"col.{name}").alias(name) for name in COUNT_COLUMNS),
        )
        .withColumn("overlap", _iou(*map(col, COUNT_COLUMNS)))
    )


def write_evaluation(scores: DataFrame, output_dir: str) -> DataFrame:
    """Write the scores as a table, and the IoU per threshold across all cameras as metrics."""
    stored_df = write_table(scores, output_dir, "person_model_evaluation")
    iou_rows = sorted(
        stored_df.groupBy("threshold").agg(_iou(*map(F.sum, COUNT_COLUMNS))).collect()
    )
    metrics = {f"overlap_at_{threshold}": iou for threshold, iou in iou_rows}
    if iou_rows:
        metrics["best_threshold"] = float(
            max(iou_rows, key=lambda row: row[1] or 0).threshold
        )
    write_metrics(stored_df.sparkSession, metrics, output_dir, "person_model_overlap")
    return stored_df


def _iou(tp: Column, fp: Column, fn: Column) -> Column:
    return try_divide(tp, tp + fp + fn)
