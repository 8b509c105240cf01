"""Tests for large, rotated, malformed and unencodable images. All files built here are synthetic."""

from __future__ import annotations

import base64
import json
import struct
import subprocess
import sys
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from reelcart.frames import formats, photos, pictures
from reelcart.frames.background import GREY, MaskRule, Remover, remove_backgrounds
from reelcart.frames.models import (
    Segmenter,
    iter_feature_strips,
    model_factory_from_path,
    model_factory_from_table,
)
from reelcart.operators.aligned import SCAN_TASK, join_partition_aligned
from reelcart.plans import frames as jobs
from reelcart.plans.streams import stream_photo_backgrounds
from reelcart.sources.tables import read_table
from tests.support import (
    append_table_file,
    make_camera_message,
    png,
    ppm,
    rows_of,
    sorted_rows,
)
from tests.test_frames import make_messages_df
from tests.test_photos import NOON, PIXELS, make_photos_df, decode_png

NOISE_PIXELS = np.random.default_rng(0).integers(0, 256, (150, 37, 3), np.uint8)
TOO_WIDE_PNG = png(np.zeros((1, 70_000)))
# Transform from stored pixels to the displayed image for each EXIF orientation.
ORIENTATION_TRANSFORMS = {
    1: lambda pixels: pixels,
    2: np.fliplr,
    3: lambda pixels: np.rot90(pixels, 2),
    4: np.flipud,
    5: lambda pixels: np.fliplr(np.rot90(pixels, -1)),
    6: lambda pixels: np.rot90(pixels, -1),
    7: lambda pixels: np.fliplr(np.rot90(pixels)),
    8: np.rot90,
}


@pytest.fixture
def small_strips(monkeypatch):
    monkeypatch.setattr(formats, "STRIP_PIXELS", 120)


def encode_jpeg(spark, pixels) -> bytes:
    image_io = spark._jvm.javax.imageio.ImageIO
    java_io = spark._jvm.java.io
    buffer = java_io.ByteArrayOutputStream()
    image_io.write(
        image_io.read(java_io.ByteArrayInputStream(png(pixels))), "jpg", buffer
    )
    return bytes(buffer.toByteArray())


def decode_jpeg(spark, jpeg: bytes) -> np.ndarray:
    image_io = spark._jvm.javax.imageio.ImageIO
    java_io = spark._jvm.java.io
    buffer = java_io.ByteArrayOutputStream()
    image_io.write(image_io.read(java_io.ByteArrayInputStream(jpeg)), "png", buffer)
    return decode_png(bytes(buffer.toByteArray()))


def with_exif_orientation(
    jpeg: bytes, orientation: int, byte_order: str = ">", directory: int = 8
) -> bytes:
    tiff = (b"MM" if byte_order == ">" else b"II") + struct.pack(
        f"{byte_order}HIH", 42, directory, 2
    )
    for tag, value in ((0x0100, 8), (0x0112, orientation)):
        tiff += struct.pack(f"{byte_order}2HI2H", tag, 3, 1, value, 0)
    segment = b"Exif\0\0" + tiff + bytes(4)
    return (
        jpeg[:2]
        + b"\xff\xe1"
        + struct.pack(">H", len(segment) + 2)
        + segment
        + jpeg[2:]
    )


def build_png(width: int, height: int, compressed: bytes) -> bytes:
    header = b"IHDR" + struct.pack(">2I5B", width, height, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in (header, b"IDAT" + compressed, b"IEND")
    )


def assert_images_close(actual: np.ndarray, expected: np.ndarray) -> None:
    difference = actual.astype(float) - expected
    assert np.abs(difference @ [0.299, 0.587, 0.114]).mean() <= 3
    assert np.abs(difference.mean(axis=(0, 1))).max() <= 2


def test_encoding_error_is_isolated_and_stream_continues(spark, tmp_path):
    frames = [(png(PIXELS), "a.jpg"), (TOO_WIDE_PNG, "b.jpg"), (TOO_WIDE_PNG, "c.png")]
    for start_id in (0, 3):
        rows = [
            (n, 1, make_camera_message(data, n, name))
            for n, (data, name) in enumerate(frames, start_id)
        ]
        append_table_file(tmp_path, "photo_lines", rows)
        status_df = stream_photo_backgrounds(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    expected = [("Success", 2, 1), ("Error", None, None), ("Success", 70_000, 0)]
    actual_df = status_df.orderBy("message_id").select("status", "width", "kept_pixels")
    assert rows_of(actual_df) == expected * 2
    assert sorted(path.name[10] for path in tmp_path.glob("out/pictures/*/*")) == [
        *"0235"
    ]
    (failed,) = remove_backgrounds(make_messages_df(spark, [rows[1][2]])).collect()
    assert failed.picture is None and failed.out_name == "" and "65500" in failed.detail


def test_spoofed_headers_and_truncated_files_affect_only_their_own_rows(
    spark, small_strips
):
    jpeg = encode_jpeg(spark, NOISE_PIXELS[:8, :8])
    size_offset = jpeg.index(b"\xff\xc0") + 5
    corrupt_files = [
        build_png(40_000, 40_000, zlib.compress(bytes(99))),
        build_png(2**31 - 1, 1, b""),
    ]
    corrupt_files += [
        jpeg[:size_offset] + b"\x9c\x40" * 2 + jpeg[size_offset + 4 :],
        png(NOISE_PIXELS)[:9000],
    ]
    contents = [
        content for corrupt in corrupt_files for content in (corrupt, png(NOISE_PIXELS))
    ]
    files_df = make_photos_df(
        spark, {f"{n}.png": content for n, content in enumerate(contents)}
    )
    expected_statuses = [("Skipped",), ("Success",)] * len(corrupt_files)
    messages_df = make_messages_df(
        spark, [make_camera_message(content, 0, "a.jpg") for content in contents]
    )
    assert (
        rows_of(remove_backgrounds(messages_df.coalesce(1)).select("status"))
        == expected_statuses
    )
    assert (
        rows_of(photos.upright_jpegs(files_df.coalesce(1)).select("status"))
        == expected_statuses
    )
    readable_df = (
        photos.describe_photos(files_df.coalesce(1))
        .where("readable")
        .select("file_path")
    )
    frames_df = (
        photos.frames_from_images(files_df).orderBy("frame_id").select("file_path")
    )
    assert (
        rows_of(readable_df)
        == rows_of(frames_df)
        == [(f"{n}.png",) for n in (1, 3, 5, 7)]
    )


def test_background_removal_handles_image_larger_than_heap(tmp_path):
    width = 16_320
    height = 12_240
    compressor = zlib.compressobj(1)
    scanline = b"\0" + bytes([250] * 3 * 320 + [9] * 3 * (width - 320))
    compressed = (
        b"".join(compressor.compress(scanline) for _ in range(height))
        + compressor.flush()
    )
    (tmp_path / "photos").mkdir()
    (tmp_path / "photos/large.jpg").write_bytes(build_png(width, height, compressed))
    script = f"""
from reelcart import cli, session
small = {{"spark.driver.memory": "550m", "spark.checkpoint.dir": "{tmp_path}/shared"}}
session.build_session("small", "local[1]", small)
assert cli.main(["photo-backgrounds", "{tmp_path}/photos", "{tmp_path}/out"]) == 0
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], check=True
    )
    (status,) = pd.read_parquet(tmp_path / "out/photo_status").itertuples()
    assert (status.width, status.height, status.kept_pixels) == (
        width,
        height,
        320 * height,
    )
    assert (
        (tmp_path / "out/pictures" / status.picture_path)
        .read_bytes()
        .endswith(b"\xff\xd9")
    )


@pytest.mark.parametrize("reach", [jobs.PERSON_MODEL_REACH, None])
def test_strip_processing_matches_full_image_result(
    spark, sample_dir, small_strips, reach
):
    model_factory = model_factory_from_table(
        read_table(spark, sample_dir, "model_files"), jobs.PERSON_MODEL, reach
    )
    mask = model_factory()(NOISE_PIXELS)
    rule = MaskRule(float(np.median(mask)))
    messages_df = make_messages_df(
        spark,
        [
            make_camera_message(encode(NOISE_PIXELS), 0, "a.png")
            for encode in (png, ppm)
        ],
    )
    png_row, ppm_row = remove_backgrounds(
        messages_df, Remover(model_factory, rule=rule)
    ).collect()
    expected_pixels, n_kept = rule.replace_background(NOISE_PIXELS, mask)
    assert np.array_equal(
        decode_png(png_row.picture), expected_pixels
    ) and ppm_row.picture == ppm(expected_pixels)
    assert (
        0 < n_kept == png_row.kept_pixels and png_row.pixel_sum == expected_pixels.sum()
    )
    expected_mask = "".join(map(str, (mask > rule.threshold).ravel().astype(int)))
    segmented_df = pictures.segment_frames(
        messages_df, model_factory, threshold=rule.threshold
    )
    assert (
        rows_of(segmented_df.select("mask", "n_foreground"))
        == [(expected_mask, n_kept)] * 2
    )
    decoded_df = pictures.decode_frames(messages_df).select("bgr", "sum_red")
    assert (
        rows_of(decoded_df)
        == [(NOISE_PIXELS[..., ::-1].tobytes(), NOISE_PIXELS[..., 0].sum())] * 2
    )


@pytest.mark.parametrize(
    ("format_name", "kind"),
    [
        ("png", "TYPE_BYTE_INDEXED"),
        ("png", "TYPE_4BYTE_ABGR"),
        ("jpeg", "TYPE_3BYTE_BGR"),
    ],
)
def test_interlaced_and_progressive_files_are_decoded_in_strips(
    spark, small_strips, format_name, kind
):
    image_io = spark._jvm.javax.imageio
    java = spark._jvm.java

    def transcode(
        content: bytes, image_type: str, format_name: str, progressive: bool
    ) -> bytes:
        source = image_io.ImageIO.read(java.io.ByteArrayInputStream(content))
        target = java.awt.image.BufferedImage(
            37, 150, getattr(java.awt.image.BufferedImage, image_type)
        )
        target.setRGB(0, 0, 37, 150, source.getRGB(0, 0, 37, 150, None, 0, 37), 0, 37)
        writer = image_io.ImageIO.getImageWritersByFormatName(format_name).next()
        options = writer.getDefaultWriteParam()
        buffer = java.io.ByteArrayOutputStream()
        options.setProgressiveMode(int(progressive))
        writer.setOutput(output := image_io.stream.MemoryCacheImageOutputStream(buffer))
        writer.write(None, image_io.IIOImage(target, None, None), options)
        output.close()
        return bytes(buffer.toByteArray())

    content = transcode(png(NOISE_PIXELS), kind, format_name, progressive=True)
    expected = decode_png(
        transcode(content, "TYPE_3BYTE_BGR", "png", progressive=False)
    )
    (decoded,) = pictures.decode_frames(
        make_messages_df(spark, [make_camera_message(content)])
    ).collect()
    assert decoded.bgr == expected[..., ::-1].tobytes()


@pytest.mark.parametrize("strip_pixels", [1, 300])
def test_strip_features_match_full_image_features(strip_pixels):
    gradient_image = (
        NOISE_PIXELS * np.linspace(0.9, 0.1, len(NOISE_PIXELS))[:, None, None]
    ).astype(np.uint8)
    ((_, expected),) = iter_feature_strips(gradient_image, gradient_image.size)
    stitched = np.full_like(expected, 255)
    for rows, features in iter_feature_strips(gradient_image, strip_pixels):
        stitched[:, rows] = features
    assert np.array_equal(stitched, expected)


def test_learned_model_peak_memory_is_below_image_size(spark, tmp_path):
    (tmp_path / "red.json").write_text(
        json.dumps({"weights": {"red": 1.0}, "intercept": -7.5})
    )
    model = model_factory_from_path(spark, str(tmp_path / "red.json"))()
    image = np.tile(NOISE_PIXELS, (20, 80, 1))
    tracemalloc.start()
    try:
        mask = model(image)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < image.nbytes and np.array_equal(mask, image[..., 0] > 127)


def test_model_failure_mid_image_leaves_no_partial_output(spark, small_strips):
    def make_failing_remover(error_type):
        def segment(pixels):
            if (pixels == NOISE_PIXELS[100]).all(axis=(1, 2)).any():
                raise error_type
            return np.zeros(pixels.shape[:2])

        return Remover(lambda: Segmenter(segment, reach=0))

    messages_df = make_messages_df(
        spark,
        [
            make_camera_message(png(image), 0, "a.png")
            for image in (NOISE_PIXELS, NOISE_PIXELS[:99])
        ],
    )
    failed, succeeded = remove_backgrounds(
        messages_df.coalesce(1), make_failing_remover(KeyError)
    ).collect()
    assert (failed.status, failed.picture, failed.detail) == (
        "Error",
        None,
        "KeyError: ",
    )
    assert (decode_png(succeeded.picture) == GREY).all()
    with pytest.raises(PythonException, match="MemoryError"):
        remove_backgrounds(messages_df, make_failing_remover(MemoryError)).collect()


def test_segmentation_batches_frames_by_size_and_isolates_failures(spark, tmp_path):
    def segment(batch):
        with open(tmp_path / "calls", "a") as call_log:
            call_log.write(f"{len(batch)} ")
        if (batch == 13).any():
            raise ValueError("unlucky")
        return batch[..., 0] % 2

    shapes = [(2, 3 + n % 3, 3) for n in range(30)]
    messages_df = make_messages_df(
        spark,
        [make_camera_message(ppm(np.full(shape, n))) for n, shape in enumerate(shapes)],
    )
    masks_df = pictures.segment_frames(
        messages_df.coalesce(1), lambda: Segmenter(segment, True)
    )
    expected = [
        (n % 2 * height * width, None) for n, (height, width, _) in enumerate(shapes)
    ]
    expected[13] = None, "ValueError: unlucky"
    assert rows_of(masks_df.select("n_foreground", "error")) == expected
    assert (tmp_path / "calls").read_text().split() == ["10"] * 3 + ["1"] * 10


def test_all_exif_orientations_are_normalized(spark, small_strips):
    jpeg = encode_jpeg(spark, NOISE_PIXELS[:60])
    stored_pixels = decode_jpeg(spark, jpeg)
    files = {f"{n}.jpg": with_exif_orientation(jpeg, n, "<>"[n % 2]) for n in range(10)}
    files["1, as it is damaged.jpg"] = with_exif_orientation(jpeg, 6, directory=5000)
    files_df = make_photos_df(spark, files)
    for path, status, width, height, data, _ in photos.upright_jpegs(
        files_df
    ).collect():
        expected = ORIENTATION_TRANSFORMS.get(int(path[0]), ORIENTATION_TRANSFORMS[1])(
            stored_pixels
        )
        assert (status, height, width) == ("Success", *expected.shape[:2])
        assert_images_close(decode_jpeg(spark, base64.b64decode(data)), expected)

    messages_df = make_messages_df(
        spark, [make_camera_message(files["6.jpg"], 0, "a.png")]
    )
    keep_all_rule = MaskRule(-1)
    for upright, orientation in ((True, 6), (False, 1)):
        (result,) = remove_backgrounds(
            messages_df, Remover(rule=keep_all_rule, upright=upright)
        ).collect()
        assert np.array_equal(
            decode_png(result.picture),
            ORIENTATION_TRANSFORMS[orientation](stored_pixels),
        )
    assert {row.width for row in photos.describe_photos(files_df).collect()} == {37}


def test_jpeg_conversion_reports_payload_or_failure_detail_per_photo(spark, tmp_path):
    files = {
        "_a.jpeg": png(PIXELS),
        "b.png": TOO_WIDE_PNG,
        "c.jpg": b"",
        "d.png": ppm(PIXELS),
    }
    ignored_files = {"e.PNG": png(PIXELS), "f.txt": png(PIXELS)}
    append_table_file(
        tmp_path,
        "image_files",
        [(k, NOON, v) for k, v in (files | ignored_files).items()],
    )
    result_df = jobs.photos_to_upright_jpeg(spark, str(tmp_path), str(tmp_path))
    converted, *unconverted = sorted_rows(result_df)
    assert converted[:4] == ("_a.jpeg", "Success", 2, 1)
    assert [r[1:] for r in unconverted] == [("Error", *[None] * 3)] + [
        ("Skipped", *[None] * 3)
    ] * 2
    assert pd.read_parquet(tmp_path / "upright_jpegs").detail.count() == 3


def test_converted_sample_photos_match_source_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    files_df = read_table(spark, data_dir, "image_files")
    converted_df = jobs.photos_to_upright_jpeg(spark, data_dir).where(
        "status = 'Success'"
    )
    pairs = rows_of(
        converted_df.join(files_df, "file_path").select("data", "file_bytes")
    )
    assert len(pairs) == photos.frames_from_images(files_df).count() > 0
    for data, content in pairs:
        source = (
            decode_png(content)
            if content.startswith(b"\x89")
            else decode_jpeg(spark, content)
        )
        assert_images_close(decode_jpeg(spark, base64.b64decode(data)), source)


def test_frames_from_images_does_not_shuffle_file_bytes(
    spark, sample_dir, like_a_cluster, capsys
):
    jobs.frames_from_images(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "file_bytes" in plan and "Exchange" not in plan


@pytest.mark.parametrize("displacement", [0, 1])
def test_aligned_join_matches_rows_regardless_of_partition_assignment(
    spark, displacement
):
    def compute_squares(df):
        task_col = (col(SCAN_TASK) + displacement).alias(SCAN_TASK)
        return df.where("id != 7").select(
            "id", task_col, (col("id") * col("id")).alias("square")
        )

    joined_df = join_partition_aligned(
        spark.range(50, numPartitions=4), "id", compute_squares
    )
    assert rows_of(joined_df) == [(n, None if n == 7 else n * n) for n in range(50)]
