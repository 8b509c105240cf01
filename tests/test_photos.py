"""Tests for jobs that process photo directories. The corrupt files are synthetic."""

from __future__ import annotations

import base64
import json
import os
import struct
import zlib
from datetime import UTC, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelcart.frames import photos
from reelcart.frames.background import GREY, Remover, remove_backgrounds
from reelcart.plans import frames as jobs
from reelcart.plans.streams import stream_frame_summary, stream_photo_backgrounds
from reelcart.sources.images import read_binary_files
from reelcart.sources.tables import read_table
from tests.support import (
    append_table_file,
    make_camera_message,
    png,
    ppm,
    read_report_lines,
    rows_of,
    sorted_rows,
    table,
)

PIXELS = np.array([[(10, 20, 30), (250, 240, 230)]], np.uint8)
NOON = datetime(2025, 3, 5, 12, 0, 0, 250_000)


def decode_png(content):
    """Decode an 8-bit PNG independently of the library, returning ``None`` if it is truncated."""
    if not content.endswith(b"IEND\xaeB`\x82"):
        return None
    width, height, _, colour_type = struct.unpack_from(">2I2B", content, 16)
    channels = {0: 1, 2: 3, 6: 4}[colour_type]
    compressed = b""
    offset = 8
    while offset < len(content):
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        compressed += (
            content[offset + 8 : offset + 8 + size] if chunk_type == b"IDAT" else b""
        )
        offset += size + 12
    stream = iter(zlib.decompress(compressed))
    rows = [[0] * ((width + 1) * channels)]
    for _ in range(height):
        filter_type, row = next(stream), [0] * channels
        for i in range(width * channels):
            left, above, upper_left = row[i], rows[-1][i + channels], rows[-1][i]
            paeth = min(
                left,
                above,
                upper_left,
                key=lambda v: abs(left + above - upper_left - v),
            )
            predictor = [0, left, above, (left + above) // 2, paeth][filter_type]
            row.append((next(stream) + predictor) % 256)
        rows.append(row)
    pixels = np.array(rows, np.uint8)[1:, channels:].reshape(height, width, channels)
    return pixels[..., [0, 0, 0] if channels == 1 else [0, 1, 2]]


def make_solid_jpeg(spark, colour):
    jvm = spark._jvm
    png_bytes = png(np.full((8, 16, 3), colour, np.uint8))
    image = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(png_bytes))
    buffer = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(image, "jpg", buffer)
    return bytes(buffer.toByteArray())


def make_photos_df(spark, files):
    return table(
        spark, "image_files", [(path, NOON, content) for path, content in files.items()]
    )


@pytest.fixture(scope="module")
def sample_files(sample_dir):
    rows = pq.read_table(f"{sample_dir}/image_files.parquet").to_pylist()
    return {row["file_path"]: row["file_bytes"] for row in rows}


@pytest.fixture(scope="module")
def sample_pngs(sample_files):
    decoded = {path: decode_png(content) for path, content in sample_files.items()}
    return {path: pixels for path, pixels in decoded.items() if pixels is not None}


@pytest.fixture(scope="module")
def sample_pictures(sample_files, sample_pngs):
    markers = b"\xff\xd8\xff\xd9"
    complete_jpegs = {
        path for path, data in sample_files.items() if data[:2] + data[-2:] == markers
    }
    return complete_jpegs | set(sample_pngs)


def test_read_binary_files_recurses_and_skips_empty_and_hidden_files(
    spark, like_a_cluster, tmp_path
):
    files = {"top.png": b"1", "a b/k=v/\N{CAMERA}+2%20.jpg": b"22"}
    for path, content in {**files, "_DSC0001.jpg": b"3", "empty.jpg": b""}.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
        os.utime(tmp_path / path, (0, NOON.replace(tzinfo=UTC).timestamp()))
    (tmp_path / "nothing").mkdir()
    assert sorted_rows(read_binary_files(spark, str(tmp_path))) == sorted_rows(
        make_photos_df(spark, files)
    )


def test_describe_photos_decodes_arbitrary_paths_without_shuffle(spark, capsys):
    paths = [f"{n}.png" for n in range(9)] + [
        "_a/.b c+%41:[*].png",
        "\N{CAMERA}" * 60,
        "x" * 100,
    ]
    stats_df = photos.describe_photos(
        make_photos_df(spark, dict.fromkeys(paths, png(PIXELS)))
    )
    assert sorted_rows(stats_df) == [
        (path, True, 2, 1, 130, 130, 130) for path in sorted(paths)
    ]
    stats_df.explain()
    assert "Exchange" not in capsys.readouterr().out and not stats_df.inputFiles()


def test_16_bit_greyscale_and_colour_are_scaled_identically(spark):
    files = {"grey": png([[0xF001]], bits=16), "colour": png([[[0xF001] * 3]], bits=16)}
    stats_df = photos.describe_photos(make_photos_df(spark, files))
    assert [row[-3:] for row in stats_df.collect()] == [(239, 239, 239)] * 2


def test_readability_depends_on_content_not_extension(spark):
    jpeg = make_solid_jpeg(spark, (200, 100, 50))
    corrupt_files = {
        "cut.jpg": jpeg[:14],
        "cut.png": png(PIXELS)[:45],
        "empty.png": b"",
    }
    files_df = make_photos_df(spark, {"jpeg.txt": jpeg, **corrupt_files})
    stats_by_path = {
        row[0]: row[1:] for row in photos.describe_photos(files_df).collect()
    }
    assert stats_by_path.pop("jpeg.txt")[1:] == pytest.approx(
        (16, 8, 50, 100, 200), abs=2
    )
    assert stats_by_path == dict.fromkeys(corrupt_files, (False, *[None] * 5))


def test_decoded_means_match_an_independent_decoder(
    spark, sample_dir, sample_files, sample_pngs, sample_pictures
):
    stats_by_path = {
        row[0]: row[1:] for row in jobs.image_files_decode(spark, sample_dir).collect()
    }
    assert set(stats_by_path) == set(sample_files)
    assert {path for path, row in stats_by_path.items() if row[0]} == sample_pictures
    for path, pixels in sample_pngs.items():
        expected = (pixels.shape[1], pixels.shape[0], *pixels.mean(axis=(0, 1))[::-1])
        assert stats_by_path[path][1:] == pytest.approx(expected, abs=1e-9)


def test_frames_are_numbered_by_path_without_gaps(
    spark, sample_dir, like_a_cluster, sample_files, sample_pictures
):
    expected_paths = sorted(
        path for path in sample_pictures if path.endswith((".jpg", ".jpeg", ".png"))
    )
    assert sorted_rows(jobs.frames_from_images(spark, sample_dir)) == [
        (
            frame_id,
            path,
            path.split("/")[-1],
            base64.b64encode(sample_files[path]).decode(),
        )
        for frame_id, path in enumerate(expected_paths)
    ]


def test_written_messages_round_trip_file_name_and_content(
    spark, like_a_cluster, tmp_path
):
    name = 'a"b\\c\n\N{LINE SEPARATOR}\N{CAMERA}.png'
    content = png(np.random.default_rng(1).integers(0, 256, (9, 9, 3), np.uint8))
    files_df = make_photos_df(
        spark, {f"album/{name}": content, "album/UPPER.PNG": content}
    )
    (message,) = photos.write_messages(files_df, str(tmp_path)).collect()
    assert read_report_lines(tmp_path / "frame_messages") == message.line.splitlines()
    assert message[:2] == (0, len(content))
    assert list(json.loads(message.line).items()) == [
        ("timestamp", NOON.replace(tzinfo=UTC).timestamp()),
        ("frame_id", 0),
        ("filename", name),
        ("data", base64.b64encode(content).decode()),
    ]


def test_written_photos_have_dark_pixels_replaced_with_grey(
    spark, sample_dir, sample_pngs, tmp_path
):
    result_df = jobs.folder_remove_backgrounds(spark, sample_dir, str(tmp_path))
    frame_ids_df = jobs.frames_from_images(spark, sample_dir).select(
        "frame_id", "file_path"
    )
    assert sorted_rows(result_df.select("frame_id", "file_path")) == sorted_rows(
        frame_ids_df
    )
    rows = result_df.collect()
    assert {path.name for path in (tmp_path / "pictures").iterdir()} == {
        r.out_name for r in rows
    }
    for row in rows:
        assert (
            row.out_name == f"processed_{row.frame_id}_{row.file_path.split('/')[-1]}"
        )
        content = (tmp_path / "pictures" / row.out_name).read_bytes()
        assert content.startswith(
            b"\x89PNG" if row.out_name.endswith(".png") else b"\xff\xd8\xff"
        )
        if row.file_path in sample_pngs:
            pixels = sample_pngs[row.file_path]
            bright_mask = pixels.sum(axis=2, keepdims=True) >= 461
            if row.out_name.endswith(".png"):
                assert np.array_equal(
                    decode_png(content), np.where(bright_mask, pixels, GREY)
                )
            assert row.kept_pixels == bright_mask.sum()


def test_background_removal_supports_custom_codec(spark, tmp_path):
    class PngToPpm:
        def decode(self, payload):
            return decode_png(payload)

        def encode(self, pixels, file_name):
            return ppm(pixels)

    files_df = make_photos_df(spark, {"a.png": png(PIXELS)})
    status_df = photos.remove_photo_backgrounds(
        files_df, str(tmp_path), Remover(codec=PngToPpm)
    )
    name = "processed_0_a.png"
    assert rows_of(status_df) == [(0, "a.png", name, 2, 1, 1, None, name)]
    assert (tmp_path / "pictures" / name).read_bytes() == ppm([[GREY, PIXELS[0, 1]]])


def test_stream_output_format_matches_file_extension(spark, tmp_path):
    dark_jpeg_message = make_camera_message(
        make_solid_jpeg(spark, (9, 9, 9)), 0, "a.JPG"
    )
    mixed_png_message = make_camera_message(png(PIXELS), 1, "a.png")
    (tmp_path / "photo_lines").mkdir()
    lines = [
        dark_jpeg_message,
        mixed_png_message,
        mixed_png_message,
        make_camera_message(b"?", 2),
        "{",
    ]
    (tmp_path / "photo_lines/camera").write_text("\n".join(lines))
    status_df = stream_photo_backgrounds(spark, str(tmp_path), str(tmp_path))
    assert sorted_rows(status_df.select("frame_id", "status", "kept_pixels")) == [
        (None, "Error", None),
        (0, "Success", 0),
        (1, "Success", 1),
        (1, "Success", 1),
        (2, "Skipped", None),
    ]
    output_files = {
        path.name: path.read_bytes() for path in tmp_path.glob("pictures/*/*")
    }
    assert np.array_equal(
        decode_png(output_files.pop("processed_1_a.png")), [[GREY, PIXELS[0, 1]]]
    )
    assert output_files["processed_0_a.JPG"].startswith(b"\xff\xd8\xff")
    (stats,) = photos.describe_photos(make_photos_df(spark, output_files)).collect()
    assert stats[2:] == pytest.approx((16, 8, *GREY), abs=1)


@pytest.mark.parametrize(
    "job",
    [
        jobs.frames_decode,
        jobs.frames_segment,
        jobs.frames_quarantine,
        jobs.camera_health,
        jobs.learned_person_masks,
        stream_frame_summary,
    ],
)
def test_frame_jobs_return_same_results_for_png_and_ppm(spark, tmp_path, job):
    for encode in (png, ppm):
        row = 1, 1, make_camera_message(encode(PIXELS)), bytes([0, 1])
        append_table_file(tmp_path / encode.__name__, "frame_lines", [row])
    assert rows_of(job(spark, str(tmp_path / "png"))) == rows_of(
        job(spark, str(tmp_path / "ppm"))
    )


def test_complete_sample_frames_are_processed_without_shuffle(
    spark, sample_dir, capsys
):
    messages_df = read_table(spark, sample_dir, "photo_lines")
    result_df = remove_backgrounds(messages_df)
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    for row in (
        result_df.join(messages_df, "message_id").filter("status != 'Error'").collect()
    ):
        content = base64.b64decode(json.loads(row.line)["data"])
        assert (row.status == "Success") == content.endswith(
            (b"\xff\xd9", b"IEND\xaeB`\x82")
        )
