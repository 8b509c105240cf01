"""Tests for the batch jobs on camera messages. The corrupt messages are synthetic."""

from __future__ import annotations

import base64
import hashlib
import json
import sys
from types import SimpleNamespace

import numpy as np
import onnxruntime
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import col, concat, length, lit, repeat

from reelcart.frames import background, learning, pictures
from reelcart.frames.background import (
    GREY,
    KEEP_MASKED,
    PAINT_MASKED,
    MaskRule,
    Remover,
)
from reelcart.frames.codecs import OpenCvCodec, PpmCodec
from reelcart.frames.messages import ERROR_DESCRIPTIONS, parse_frames
from reelcart.frames.models import model_factory_from_path
from reelcart.frames.sequence import audit_frame_sequence
from reelcart.plans import frames as jobs
from reelcart.workspace import materialize
from tests.support import (
    append_table_file,
    figures,
    make_camera_message,
    ppm,
    rows_of,
    settings,
    sorted_rows,
    table,
)

DARK, BRIGHT = (10, 20, 30), (250, 240, 230)
SAMPLE_IMAGE = ppm([[DARK, BRIGHT, DARK], [DARK, DARK, BRIGHT]])


def make_messages_df(spark, lines):
    rows = [(n, 1, line) for n, line in enumerate(lines)]
    return table(spark, "frame_lines", rows).drop("person_mask")


def read_files_recursively(directory):
    paths = (path for path in directory.rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.read_bytes() for path in paths}


def build_channel_mean_model(shape, channel_axis):
    """Serialize a single-node ONNX model that averages the colour channels."""

    def encode_field(field_number, value):
        if isinstance(value, int):
            return bytes([field_number << 3, value])
        return bytes([field_number << 3 | 2, len(value)]) + value

    dimensions = b"".join(
        encode_field(1, encode_field(1, n) if n else encode_field(2, b"n"))
        for n in shape
    )
    float_type = encode_field(1, 1)
    axes = (
        encode_field(1, b"axes")
        + encode_field(8, channel_axis)
        + bytes([0xA0, 0x01, 7])
    )
    node = (
        encode_field(1, b"x")
        + encode_field(2, b"y")
        + encode_field(4, b"ReduceMean")
        + encode_field(5, axes)
    )
    input_info = encode_field(1, b"x") + encode_field(
        2, encode_field(1, float_type + encode_field(2, dimensions))
    )
    output_info = encode_field(1, b"y") + encode_field(2, encode_field(1, float_type))
    graph = (
        encode_field(1, node)
        + encode_field(2, b"g")
        + encode_field(11, input_info)
        + encode_field(12, output_info)
    )
    return (
        encode_field(1, 8)
        + encode_field(7, graph)
        + encode_field(8, encode_field(2, 13))
    )


def test_message_must_be_single_complete_json_object(spark):
    valid = ["{}", ' {"frame_id": 1, "more": [{}]} ']
    invalid = [
        "",
        "null",
        "[{}]",
        "{}{}",
        "{},{}",
        "{} x",
        '{"frame_id": 1',
        "{'a': 1}",
        "{}]}",
        None,
    ]
    invalid += [
        '{"filename": "\\u00e", "frame_id": 1}',
        '{"data": "\t"}',
        '{"frame_id": "one"}',
    ]
    invalid += [
        '{}],"closed":true} junk',
        '{}],"x":[',
        '{}],"x":[{}',
        '{}],"values":[{}',
        "{},",
    ]
    parsed_rows = parse_frames(make_messages_df(spark, valid + invalid)).collect()
    assert [row.line for row in parsed_rows if not row.malformed] == valid
    assert all(row.frame_id is None for row in parsed_rows if row.malformed)


def test_large_message_is_not_truncated(spark):
    size = 25_000_000
    line = concat(lit('{"data": "'), repeat(lit("A"), col("id") + size), lit('"}'))
    parsed_df = parse_frames(spark.range(1).select(line.alias("line")))
    assert rows_of(parsed_df.select(length("data"))) == [(size,)]


def test_quarantine_records_first_error_and_raw_line(spark):
    reasons = {
        make_camera_message(SAMPLE_IMAGE)[:-1]: "not_json",
        make_camera_message(SAMPLE_IMAGE, filename=None, data="!"): "missing_field",
        make_camera_message(SAMPLE_IMAGE, data="!"): "bad_base64",
        make_camera_message(SAMPLE_IMAGE[:-1]): "not_picture",
    }
    messages_df = make_messages_df(
        spark, [make_camera_message(SAMPLE_IMAGE, timestamp=None), *reasons]
    )
    assert (
        dict(pictures.quarantine_frames(messages_df).select("line", "reason").collect())
        == reasons
    )
    status_df = background.remove_backgrounds(messages_df).select("status", "detail")
    expected_statuses = ["Success", "Error", "Error", "Error", "Skipped"]
    assert rows_of(status_df) == list(
        zip(expected_statuses, [None, *ERROR_DESCRIPTIONS.values()])
    )


def test_frames_decode_to_bgr(spark):
    messages_df = make_messages_df(
        spark,
        [
            make_camera_message(ppm([[(1, 2, 3), (4, 5, 6)]]), None),
            make_camera_message(b"no picture"),
        ],
    )
    decoded_df = pictures.decode_frames(messages_df).drop("message_id", "connection_id")
    assert rows_of(decoded_df) == [(2, 1, 9, 7, 5, bytes([3, 2, 1, 6, 5, 4]))]


def test_segmentation_returns_foreground_count_and_bounding_box(spark):
    masks_df = pictures.segment_frames(
        make_messages_df(
            spark,
            [make_camera_message(SAMPLE_IMAGE), make_camera_message(ppm([[DARK]]))],
        )
    )
    foreground_df = masks_df.select(
        "mask", "n_foreground", "min_row", "max_row", "min_col", "max_col"
    )
    assert rows_of(foreground_df) == [
        ("010001", 2, 0, 1, 1, 2),
        ("0", 0, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("rule", "kept"), [(KEEP_MASKED, [2, 3]), (PAINT_MASKED, [0, 1, 2])]
)
def test_mask_rules_keep_expected_pixels(rule, kept):
    pixels = np.array([[DARK] * 4], np.uint8)
    output_pixels, n_kept = rule.replace_background(
        pixels, np.array([[0.0, 0.1, 0.2, 0.3]])
    )
    assert n_kept == len(kept)
    assert list(map(tuple, output_pixels[0])) == [
        DARK if n in kept else GREY for n in range(4)
    ]


@pytest.mark.parametrize("options", [{"keep": "left"}, {"colour": (0, 0, 256)}])
def test_mask_rule_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        MaskRule(**options)


def test_model_codec_and_colour_are_configurable(spark):
    class OneRowCodec:
        def decode(self, payload):
            return np.frombuffer(payload, np.uint8).reshape(1, -1, 3)

        def encode(self, pixels, file_name):
            return pixels.tobytes()

    def make_two_pixel_model():
        return lambda pixels: np.array([[[0], [1]]])

    remover = Remover(
        make_two_pixel_model, OneRowCodec, MaskRule(0.5, colour=(7, 8, 9))
    )
    messages_df = make_messages_df(
        spark,
        [
            make_camera_message(bytes(range(6))),
            make_camera_message(bytes(3)),
            make_camera_message(bytes(2)),
        ],
    )
    valid, mask_mismatch, undecodable = background.remove_backgrounds(
        messages_df, remover
    ).collect()
    assert valid.picture == bytes([7, 8, 9, 3, 4, 5])
    assert (
        mask_mismatch.status == undecodable.status == "Error"
        and "mask" in mask_mismatch.detail
    )


def test_writes_images_per_connection_keeping_latest_message(spark, tmp_path):
    file_name = "../..\\a.ppm"
    append_table_file(
        tmp_path,
        "frame_lines",
        [(9, 1, make_camera_message(SAMPLE_IMAGE, 0, file_name)), (2, 1, "torn")],
    )
    older_duplicates = [
        (n, 1, make_camera_message(ppm([[(n, n, n)]]), 0, file_name))
        for n in range(3, 9)
    ]
    append_table_file(
        tmp_path,
        "frame_lines",
        [*older_duplicates, (1, 2, make_camera_message(ppm([[DARK]]), 0, file_name))],
    )
    for _ in range(2):
        jobs.remove_backgrounds(spark, str(tmp_path), str(tmp_path / "out"))
        assert read_files_recursively(tmp_path / "out" / "pictures") == {
            "connection_1/processed_0_a.ppm": ppm(
                [[DARK, GREY, DARK], [DARK, DARK, GREY]]
            ),
            "connection_2/processed_0_a.ppm": ppm([[DARK]]),
        }


def test_audit_frame_sequence(spark, like_a_cluster):
    lines = [make_camera_message(b"", frame_id) for frame_id in [0, 5, 1, 5, 2, -1]] + [
        "keep-alive"
    ]
    assert rows_of(audit_frame_sequence(make_messages_df(spark, lines))) == [
        (1, 7, 4, 1, 2, 2)
    ]


@pytest.mark.parametrize(
    ("shape", "channel_axis"), [((1, 3, 0, 0), 1), ((1, 4, 6, 3), 3)]
)
def test_segments_frames_with_onnx_model(spark, tmp_path, shape, channel_axis):
    (tmp_path / "mean.onnx").write_bytes(build_channel_mean_model(shape, channel_axis))
    model_factory = model_factory_from_path(spark, str(tmp_path / "mean.onnx"))
    masks_df = pictures.segment_frames(
        make_messages_df(spark, [make_camera_message(SAMPLE_IMAGE)]),
        model_factory,
        threshold=0.5,
    )
    assert rows_of(masks_df.select("mask", "error")) == [("010001", None)]


def test_model_load_error_fails_job(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        model_factory_from_path(spark, str(tmp_path / "broken.json"))
    (tmp_path / "broken.json").write_text("{")
    remover = Remover(model_factory_from_path(spark, str(tmp_path / "broken.json")))
    with pytest.raises(PythonException, match="JSONDecodeError"):
        background.remove_backgrounds(
            make_messages_df(spark, [make_camera_message(SAMPLE_IMAGE)]), remover
        ).collect()


def test_opencv_codec_swaps_channels_and_infers_format_from_extension(monkeypatch):
    fake_cv2 = SimpleNamespace(
        IMREAD_COLOR=1,
        imdecode=lambda data, flags: data.reshape(1, 1, 3) if len(data) == 3 else None,
        imencode=lambda extension, bgr: (
            True,
            np.frombuffer(extension.encode() + bgr.tobytes(), "u1"),
        ),
    )
    monkeypatch.setitem(sys.modules, "cv2", fake_cv2)
    codec = OpenCvCodec()
    assert codec.decode(b"") is None and codec.decode(b"?") is None
    assert codec.decode(b"bgr").tobytes() == b"rgb"
    assert codec.encode(codec.decode(b"bgr"), "a.PNG") == b".pngbgr"


def test_predicted_masks_have_high_iou_on_test_set(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.1"
    masks_pdf = jobs.learned_person_masks(
        spark, str(data_dir), str(tmp_path)
    ).toPandas()
    assert (
        masks_pdf.predicted_mask.str.len() == masks_pdf.width * masks_pdf.height
    ).all()
    labelled_pdf = masks_pdf.merge(
        pd.read_parquet(data_dir / "frame_lines.parquet").dropna()
    )
    timestamps = labelled_pdf.line.map(lambda line: json.loads(line).get("timestamp"))
    test_pdf = labelled_pdf[~(timestamps < jobs.TRAIN_BEFORE)]
    predicted = np.frombuffer(
        "".join(test_pdf.predicted_mask).encode(), np.uint8
    ) == ord("1")
    ground_truth = np.frombuffer(b"".join(test_pdf.person_mask), np.uint8) == 1
    iou = (predicted & ground_truth).sum() / (predicted | ground_truth).sum()
    assert iou >= 0.9
    metrics = figures(tmp_path, "person_model_quality")
    assert metrics["n_test_pixels"] == ground_truth.size
    assert metrics["intersection_over_union"] == pytest.approx(iou)


def test_remover_loads_trained_model_without_test_label_leakage(spark, tmp_path):
    orange, blue = (200, 120, 60), (30, 90, 160)
    image = ppm([[blue, orange], [blue, orange]])
    rows = [(0, 1, make_camera_message(image, timestamp=1), bytes([0, 1, 0, 1]))]
    rows += [
        (n, 1, make_camera_message(image, timestamp=9), bytes([1, 0, 1, 0]))
        for n in range(1, 9)
    ]
    learning.train_person_model(
        table(spark, "frame_lines", rows), str(tmp_path), train_before=5
    )
    append_table_file(tmp_path, "frame_lines", rows[:1])
    model_path = str(tmp_path / learning.MODEL_FILE)
    jobs.remove_backgrounds_person_model(
        spark, str(tmp_path), str(tmp_path / "out"), model=model_path
    )
    (content,) = read_files_recursively(tmp_path / "out" / "pictures").values()
    assert content == ppm([[GREY, orange], [GREY, orange]])


def test_raises_without_model_or_person_labels(spark, tmp_path):
    unlabelled = (0, 1, make_camera_message(SAMPLE_IMAGE))
    background_only = (1, 1, make_camera_message(SAMPLE_IMAGE), bytes(6))
    append_table_file(tmp_path, "frame_lines", [unlabelled, background_only])
    with pytest.raises(ValueError, match="labelled person and background"):
        jobs.remove_backgrounds_person_model(spark, str(tmp_path))


def test_pretrained_model_uses_given_mask_rule(spark, data_root):
    data_dir = data_root / "sf0.001"
    (model_bytes,) = pd.read_parquet(data_dir / "model_files.parquet").file_bytes
    onnx_session = onnxruntime.InferenceSession(model_bytes)
    result_df = jobs.remove_backgrounds_person_model(
        spark, str(data_dir), threshold=0.5, keep="below"
    )
    succeeded_pdf = result_df.where("status = 'Success'").toPandas()
    assert len(succeeded_pdf) > 0
    for row in succeeded_pdf.merge(
        pd.read_parquet(data_dir / "frame_lines.parquet")
    ).itertuples():
        pixels = PpmCodec().decode(base64.b64decode(json.loads(row.line)["data"]))
        assert (
            row.kept_pixels
            == (onnx_session.run(None, {"pixels": pixels[None]})[0] <= 0.5).sum()
        )


def test_status_path_matches_output_file_for_long_file_name(spark, tmp_path):
    append_table_file(
        tmp_path,
        "frame_lines",
        [(0, 1, make_camera_message(ppm([[DARK]]), 0, "n" * 300))],
    )
    jobs.remove_backgrounds(spark, str(tmp_path), str(tmp_path / "out"))
    (status,) = spark.read.parquet(str(tmp_path / "out" / "frame_status")).collect()
    assert read_files_recursively(tmp_path / "out" / "pictures") == {
        status.picture_path: ppm([[DARK]])
    }


def test_trained_person_model_has_high_pixel_accuracy(spark, sample_dir, tmp_path):
    append_table_file(
        tmp_path, "frame_lines", pq.read_table(f"{sample_dir}/frame_lines.parquet")
    )
    status_pdf = jobs.remove_backgrounds_person_model(
        spark, str(tmp_path), str(tmp_path)
    ).toPandas()
    labelled_pdf = status_pdf.merge(
        pd.read_parquet(f"{sample_dir}/frame_lines.parquet").dropna()
    )
    pixel_matches = []
    for row in labelled_pdf[labelled_pdf.status == "Success"].itertuples():
        path = tmp_path / "pictures" / f"connection_{row.connection_id}" / row.out_name
        output_pixels = PpmCodec().decode(path.read_bytes())
        input_pixels = PpmCodec().decode(base64.b64decode(json.loads(row.line)["data"]))
        assert hashlib.sha256(output_pixels.tobytes()).hexdigest() == row.pixels_sha256
        pixel_matches.extend(
            (output_pixels == input_pixels).all(axis=2).ravel() == list(row.person_mask)
        )
    assert np.mean(pixel_matches) >= 0.98


def test_every_message_is_processed_or_quarantined_exactly_once(spark, awkward_dir):
    status_df = jobs.remove_backgrounds(spark, awkward_dir)
    succeeded_df = status_df.where("status = 'Success'").select("message_id")
    quarantined_df = jobs.frames_quarantine(spark, awkward_dir).select("message_id")
    assert sorted_rows(succeeded_df.union(quarantined_df)) == sorted_rows(
        status_df.select("message_id")
    )


def test_task_retry_yields_each_image_and_status_exactly_once(spark, tmp_path):
    def make_flaky_model():
        seen_frames = []

        def segment(pixels):
            seen_frames.append(pixels)
            if len(seen_frames) > 150 and TaskContext.get().attemptNumber() == 0:
                (tmp_path / "died").touch()
                raise MemoryError
            return np.ones(pixels.shape[:2])

        return segment

    messages_df = make_messages_df(
        spark, [make_camera_message(SAMPLE_IMAGE, n) for n in range(200)]
    ).coalesce(1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        status_df = background.remove_and_write(
            messages_df,
            Remover(make_flaky_model),
            str(tmp_path / "pictures"),
            materialize,
        )
    assert (tmp_path / "died").exists()
    assert rows_of(status_df.groupBy("status").count()) == [("Success", 200)]
    assert (
        list(read_files_recursively(tmp_path / "pictures").values())
        == [SAMPLE_IMAGE] * 200
    )
