"""Tests for the CLI commands, using files on disk with synthetic contents."""

from __future__ import annotations

import json
import subprocess
import sys
from decimal import Decimal
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

import reelcart
from reelcart.cli import main
from reelcart.ratings.deliveries import LatestRatings, MovieTotals
from reelcart.shop.exports import EXPORTS
from tests.support import (
    append_table_file,
    figures,
    make_camera_message,
    png,
    ppm,
    read_report_lines,
    rows_of,
)
from tests.test_photos import decode_png


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands each ``@name`` argument to a path under ``tmp_path``."""

    def run_command(command_line):
        return main(
            [
                str(tmp_path / arg[1:]) if arg[0] == "@" else arg
                for arg in command_line.split()
            ]
        )

    return run_command


def write(directory, files):
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


@pytest.fixture
def rating_files(tmp_path):
    files = {
        "ratings/1.txt": "1, 7, 4.0, 0\r\n2, 7, 5.0, 0",
        "ratings/2.txt": "user,movie,rating,time\n1,8,3,0\n",
        "movies.txt": "7, Red, Blue (2001), Drama",
        "users.txt": "1, M, 20, 1, 0\n2, F, 60, 1, 0",
        "jobs.txt": "1,Baker",
    }
    write(tmp_path, files)


def test_missing_arguments_exit_with_code_2():
    command = [sys.executable, "-m", "reelcart", "movie-report", "ratings"]
    root = Path(reelcart.__file__).parents[1]
    result = subprocess.run(
        command, cwd=root, capture_output=True, text=True, timeout=60
    )
    assert result.returncode == 2 and "--movies" in result.stderr


def test_failed_job_exits_with_code_1(run, rating_files, caplog):
    assert run("movie-report @nowhere @out --movies @movies.txt") == 1
    assert "nowhere" in caplog.text


def test_rerun_overwrites_report(run, rating_files, tmp_path):
    assert run("movie-report @ratings @out --movies @movies.txt") == 0
    assert len(read_report_lines(tmp_path / "out/movie_rating_report")) == 2
    assert run("movie-report @ratings/1.txt @out --movies @movies.txt") == 0
    expected_line = "Red, Blue (2001)\tAverage rating: 4.5 (Total ratings: 2)"
    assert read_report_lines(tmp_path / "out/movie_rating_report") == [expected_line]


@pytest.mark.parametrize(
    ("name", "users", "line"),
    [
        ("genre", "", "Drama        Avg: 4.50, Count: 2"),
        ("gender", "--users @users.txt", "MovieID 8\tMale: 3.00, Female: 0.00"),
        (
            "age",
            "--users @users.txt",
            "MovieID 8\t0-18: NA  18-35: 3.00  35-50: NA  50+: NA",
        ),
    ],
)
def test_genre_gender_and_age_reports(run, rating_files, tmp_path, name, users, line):
    assert run(f"{name}-report @ratings @out --movies @movies.txt {users}") == 0
    assert read_report_lines(tmp_path / f"out/{name}_rating_report")[-1] == line
    assert figures(tmp_path / "out", f"{name}_rating_report_counters")["ok"] == 3


def test_rating_analysis_logs_rejected_files_and_continues(
    run, rating_files, tmp_path, caplog
):
    lookup_args = "--movies @movies.txt --users @users.txt --occupations @jobs.txt"
    assert run(f"rating-analysis @ratings/1.txt @ratings/2.txt @out {lookup_args}") == 0
    assert "2.txt is rejected for the line 'user,movie,rating,time'" in caplog.text
    report_lines = read_report_lines(
        tmp_path / "out/rating_summaries/report=occupation_stats"
    )
    assert report_lines == ["Baker - AverageRating: 4.50 (TotalRatings: 2)"]


def test_strict_load_fails_on_rejected_file_but_writes_valid_files(
    run, rating_files, tmp_path
):
    assert run("load-ratings @ratings/1.txt @out") == 0
    assert run("load-ratings @ratings @out") == 1
    assert list(pd.read_parquet(tmp_path / "out/accepted_ratings").movie_id) == [7, 7]


def test_merge_and_upsert_are_idempotent(spark, run, rating_files, tmp_path):
    append_table_file(tmp_path, "ratings", [(1, 7, 4.0, 0)])
    for _ in range(2):
        assert run("merge-rating-files @ratings/1.txt @out") == 0
        assert run("upsert-ratings @ratings.parquet @out") == 0
    totals = MovieTotals(spark, str(tmp_path / "out/movie_totals"))
    assert rows_of(totals.read()) == [(7, 9.0, 2, 4.5, 1)]
    latest = LatestRatings(spark, str(tmp_path / "out/latest_ratings"))
    assert rows_of(latest.read()) == [(1, 7, 4.0, 0, 1)]


def test_shop_analysis_accepts_extra_columns_and_string_ids(run, tmp_path):
    files = {
        "people.csv": "Customer_Country;Age;Customer_Trx_ID\nAtlantis;40;c1",
        "orders_csv/1.csv": f"{EXPORTS['orders_csv'].header}\no1;c1;2023-05-01 10:00:00;",
        "items_csv/1.csv": f"{EXPORTS['items_csv'].header}\no1;p1;s1;10.10;0.20;",
        "products_csv/1.csv": 'id;name\np1;"toys; games"',
        "reviews_csv/1.csv": "Order_ID;Review_Score",
    }
    write(tmp_path / "csv", files)
    assert (
        run("shop-analysis @csv @out --year 2023 --text-ids --customers people.csv")
        == 0
    )
    outputs = {
        path.name: pd.read_parquet(path).values.tolist()
        for path in tmp_path.glob("out/*/")
    }
    assert len(outputs.pop("shop_export_audit")) == 5 and len(outputs) == 10
    assert outputs["orders_by_country"] == [["Atlantis", 1]]
    assert outputs["category_revenue"] == [["toys; games", Decimal("10.30")]]


def test_photo_commands_write_messages_and_processed_images(run, tmp_path):
    black_png = png(np.zeros((1, 1, 3), np.uint8))
    write(tmp_path / "photos", {"b/1.png": black_png, "a/broken.png": black_png[:20]})
    assert run("photo-messages @photos @out") == 0
    (line,) = read_report_lines(tmp_path / "out/frame_messages")
    assert json.loads(line)["filename"] == "1.png"
    assert run("photo-backgrounds @photos @out --colour 1 2 3") == 0
    output_pixels = decode_png(
        (tmp_path / "out/pictures/processed_0_1.png").read_bytes()
    )
    assert output_pixels.tolist() == [[[1, 2, 3]]]


def test_stream_command_accepts_source_mask_rule_and_checkpoint(run, tmp_path):
    image = ppm([[(0, 0, 0)]])
    write(tmp_path, {"lines/camera.txt": make_camera_message(image)})
    assert (
        run("stream-backgrounds @lines @out --checkpoint @progress --keep below") == 0
    )
    assert [path.read_bytes() for path in tmp_path.glob("out/pictures/*/*")] == [image]
    assert (tmp_path / "progress/commits/0").exists()
    assert run("stream-backgrounds @lines @out --model @missing.onnx") == 1


def test_runs_job_by_name_with_options(run, sample_dir, tmp_path):
    assert run(f"run top_sellers {sample_dir} @out --k 3") == 0
    assert len(pd.read_parquet(tmp_path / "out/top_sellers_result")) == 3


def test_jobs_fall_back_to_raw_files_without_landing_table(run, tmp_path):
    files = {"ratings/1.txt": "1,7,4\n1,x,4", "movies/1.txt": "", "users/1.txt": "1,M"}
    write(tmp_path / "data", files)
    assert run("run ingest_audit @data @out") == 0
    audit_pdf = pd.read_parquet(tmp_path / "out/ingest_audit")
    assert audit_pdf.values.tolist() == [["1.txt", 1, 1, 0, 1, 0, 1]]
