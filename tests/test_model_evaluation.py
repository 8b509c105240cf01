from __future__ import annotations

import base64
import json
from collections import defaultdict
from decimal import Decimal

import numpy as np
import onnxruntime
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from reelcart.frames.codecs import PpmCodec
from reelcart.frames.evaluation import THRESHOLDS, evaluate_model
from reelcart.plans.frames import PERSON_MODEL, person_model_evaluation
from reelcart.plans.frames_sql import FRAMES_DECODE
from tests.support import (
    append_table_file,
    figures,
    make_camera_message,
    ppm,
    sorted_rows,
    query_duckdb,
    table,
)


def test_confusion_counts_match_reference_at_each_threshold(
    spark, sample_dir, tmp_path
):
    (model_bytes,) = pd.read_parquet(f"{sample_dir}/model_files.parquet").file_bytes
    onnx_session = onnxruntime.InferenceSession(model_bytes)
    counts = defaultdict(lambda: np.zeros(4, int))
    labelled_frames_sql = f"""SELECT connection_id, line, person_mask FROM frame_lines
        SEMI JOIN ({FRAMES_DECODE}) USING (message_id) WHERE person_mask IS NOT NULL"""
    for connection_id, line, person_mask in query_duckdb(
        sample_dir, labelled_frames_sql
    ):
        pixels = PpmCodec().decode(base64.b64decode(json.loads(line)["data"]))
        scores = (
            onnx_session.run(None, {"pixels": pixels[None]})[0].ravel().astype(float)
        )
        label = np.frombuffer(person_mask, np.uint8) == 1
        for threshold in THRESHOLDS:
            predicted = scores > float(threshold)
            confusion_masks = predicted & label, predicted & ~label, ~predicted & label
            counts[connection_id, threshold] += [1, *map(np.sum, confusion_masks)]
    expected = [
        (*key, *n, n[1] / sum(n[1:]) if any(n[1:]) else None)
        for key, n in counts.items()
    ]
    result_df = person_model_evaluation(spark, sample_dir, str(tmp_path))
    assert sorted_rows(result_df) == sorted(expected) != []
    assert dict(result_df.dtypes)["threshold"] == "decimal(2,1)"
    totals = sum(
        n for (_, threshold), n in counts.items() if threshold == Decimal("0.5")
    )
    assert (
        figures(tmp_path, "person_model_overlap")["overlap_at_0.5"]
        == totals[1] / totals[1:].sum()
    )


def test_score_equal_to_threshold_is_background(spark):
    line = make_camera_message(ppm([[(2, 0, 0), (3, 0, 0)]]), frame_id=None)
    rows = [(0, 1, line, b"\1\0")] * 2 + [(1, 2, line, b"\0\0"), (2, 3, line, None)]
    frames_df = table(
        spark, "frame_lines", [*rows, (3, 3, line, b"\1"), (4, 3, "torn", b"\1\1")]
    )
    low_threshold = Decimal("0.5")
    high_threshold = Decimal("0.9")
    metrics_df = evaluate_model(
        frames_df,
        lambda: lambda rgb: rgb[..., 0] / 4,
        thresholds=[high_threshold, low_threshold],
    )
    assert sorted_rows(metrics_df) == [
        (1, low_threshold, 2, 0, 2, 2, 0.0),
        (1, high_threshold, 2, 0, 0, 2, 0.0),
        (2, low_threshold, 1, 0, 1, 0, 0.0),
        (2, high_threshold, 1, 0, 0, 0, None),
    ]
    with pytest.raises(SparkRuntimeException, match="mask"):
        evaluate_model(frames_df, lambda: lambda rgb: rgb).collect()


def test_missing_or_corrupt_model_fails_job(spark, tmp_path):
    append_table_file(tmp_path, "frame_lines", [])
    with pytest.raises(FileNotFoundError):
        person_model_evaluation(spark, str(tmp_path))
    # Dummy bytes that are not a valid ONNX model.
    append_table_file(tmp_path, "model_files", [(1, PERSON_MODEL, b"broken")])
    with pytest.raises(Exception, match="(?i)protobuf"):
        person_model_evaluation(spark, str(tmp_path))
