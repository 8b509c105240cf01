"""Tests for motion detection between camera frames. The corrupted messages are synthetic."""

from __future__ import annotations

import base64
import json
from random import Random

import numpy as np
import pytest

from reelcart.frames import formats
from reelcart.frames.motion import detect_motion
from reelcart.plans import frames as jobs
from reelcart.plans.frames_sql import FRAME_MOTION
from tests.support import (
    append_table_file,
    assert_matches_sql,
    png,
    ppm,
    settings,
    sorted_rows,
    table,
)

GREY = (100, 100, 100)


def line(frame_id, payload):
    return json.dumps(
        {"frame_id": frame_id, "data": base64.b64encode(payload).decode()}
    )


def strip(*first_pixels):
    return ppm([[*first_pixels, *[GREY] * (100 - len(first_pixels))]])


def test_detect_motion_handles_thresholds_gaps_size_changes_and_duplicates(spark):
    camera_lines = [
        (1, line(7, strip((126, 100, 100), (100, 100, 74)))),
        (1, line(-3, strip()[:-1])),
        (1, line(-3, strip((125, 75, 100)))),
        (1, line(0, strip())),
        (1, line(0, strip((0, 0, 0)))),
        (1, line(8, strip((126, 100, 100)))),
        (1, line(9, ppm([[GREY]] * 100))),
        (1, line(None, strip())),
        (1, line(5, strip()) + "}"),
        (2, line(10, strip())),
    ]
    messages_df = table(
        spark, "frame_lines", [(n, *row) for n, row in enumerate(camera_lines)]
    )
    assert sorted_rows(detect_motion(messages_df)) == [
        (1, -3, None, None, None),
        (1, 0, -3, 0, False),
        (1, 7, 0, 2, True),
        (1, 8, 7, 1, False),
        (1, 9, 8, None, None),
        (2, 10, None, None, None),
    ]


@pytest.mark.parametrize("n_slices", [5, 40])
def test_motion_matches_sql_when_cameras_and_duplicates_span_partitions(
    spark, tmp_path, n_slices
):
    rng = Random(n_slices)
    rows = []
    for message_id in rng.sample(range(1000), 240):
        is_hot_key = rng.random() < 1 / 3
        camera_id, frame_id = (
            (0, 9) if is_hot_key else (rng.randrange(3), rng.randrange(25))
        )
        image = ppm([[tuple(rng.choices(range(50), k=3)) for _ in range(40)]])
        rows.append(
            (message_id, camera_id, line(frame_id, rng.choice([image, image, b"P6"])))
        )
    append_table_file(tmp_path, "frame_lines", rows)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": n_slices,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        assert_matches_sql(
            jobs.frame_motion(spark, str(tmp_path)), str(tmp_path), FRAME_MOTION
        )


@pytest.mark.parametrize("held_pixels", [1 << 24, 1000])
def test_changed_pixel_counts_are_independent_of_buffer_limit(
    spark, like_a_cluster, monkeypatch, held_pixels
):
    monkeypatch.setattr(formats, "STRIP_PIXELS", 120)
    a, b, c = np.random.default_rng(0).integers(0, 40, (3, 150, 37, 3))
    camera_lines = [
        (1, line(0, png(a))),
        (1, line(1, png(c)[:-2000])),
        (1, line(1, png(b))),
        (1, line(1, png(c))),
        (1, line(2, ppm(c))),
        (1, line(3, png(c))),
        (1, line(4, png(c.transpose(1, 0, 2)))),
        (1, line(5, png(a[:2]))),
        (1, line(6, png(b[:2]))),
        (2, line(1, png(a))),
        (2, line(2, png(c))),
    ]
    rows = [(n, *row) for n, row in enumerate(camera_lines)]
    messages_df = table(spark, "frame_lines", rows + rows[:1])

    def count_changed_pixels(before, after):
        return int((abs(before - after) > 25).any(axis=2).sum())

    assert sorted_rows(detect_motion(messages_df, held_pixels=held_pixels)) == [
        (1, 0, None, None, None),
        (1, 1, 0, count_changed_pixels(a, b), True),
        (1, 2, 1, count_changed_pixels(b, c), True),
        (1, 3, 2, 0, False),
        (1, 4, 3, None, None),
        (1, 5, 4, None, None),
        (1, 6, 5, count_changed_pixels(a[:2], b[:2]), True),
        (2, 1, None, None, None),
        (2, 2, 1, count_changed_pixels(a, c), True),
    ]
