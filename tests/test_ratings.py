"""Tests for rating ingestion, statistics and reports. The malformed lines are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from reelcart.functions.parsing import BYTE_ORDER_MARK as BOM
from reelcart.plans import ratings as jobs
from reelcart.ratings import audience, ingest, reports, stats, strict, summaries
from reelcart.ratings.deliveries import LatestRatings, MovieTotals
from reelcart.sinks.merge_table import MergeTable
from tests.support import (
    figures,
    read_report_lines,
    rows_of,
    sorted_rows,
    table,
    text_lines,
)

MOVIES = ["10,Ten,Drama|A Very Long Genre", "2,Two,Drama", "3,Three,(no genres listed)"]
USERS = ["1,M,17,1", "2,F,50,1", "3,X,old,2"]
RATINGS = [
    *["1,10,4,0"] * 3,
    "1,10,5,0",
    "2,10,1,0",
    "2,2,3.625,0",
    "3,3,2,0",
    "1,99,1,0",
]


@pytest.fixture
def inputs(spark):
    raw_ratings = ["user,movie,rating", *RATINGS, "1,10", "1,x,4", "1,10,"]
    return [text_lines(spark, lines) for lines in (raw_ratings, MOVIES, USERS)]


def test_all_delimiters_parse_to_same_rating(spark):
    lines = [
        "1::10::4.0::0",
        "1, 10, 4.0, 0",
        "1;10;4.0;0",
        "1\t10\t4.0\t0",
        f"{BOM}1,10,4,0,x",
    ]
    parsed = ingest.ingest_ratings(text_lines(spark, lines).select("line"))
    assert rows_of(parsed) == [("ok", 1, 10, 4.0, 0)] * len(lines)


def test_malformed_rating_lines_are_classified_or_skipped(spark):
    lines = ["", "user,movie", BOM, "1,10", "1,x,4", "1,10,", "1,10,NaN", "1x,10,4.0"]
    assert rows_of(ingest.ingest_ratings(text_lines(spark, lines).select("line"))) == [
        ("too_few_fields", None, None, None, None),
        *[("bad_number", None, None, None, None)] * 3,
        ("ok", None, 10, 4.0, None),
    ]


def test_movie_ingest_preserves_delimiters_in_titles_and_keeps_latest_values(spark):
    lines = [
        "11,Red, Blue (2001),Drama",
        "10,Old,War",
        "10,New",
        "10,,(no genres listed)",
        "12,",
    ]
    expected = [
        (10, "New", ["War"]),
        (11, "Red, Blue (2001)", ["Drama"]),
        (12, None, []),
    ]
    assert sorted_rows(ingest.ingest_movies(text_lines(spark, lines))) == expected


def test_invalid_user_field_does_not_affect_other_fields(spark):
    lines = text_lines(spark, ["1,m,30,4,007", "1,X,31,none", "2,F,2147483648", "3"])
    expected = [(1, "M", 31, 4, "007"), (2, "F", None, None, None)]
    assert sorted_rows(ingest.ingest_users(lines)) == expected


def test_strict_ingest_fails_even_when_all_columns_are_pruned(spark):
    ratings = strict.ingest_ratings_or_fail(
        text_lines(spark, ["1,2,3,4", "1,2,three,4"])
    )
    with pytest.raises(
        PySparkException, match="a.txt is rejected for the line '1,2,three,4'"
    ):
        ratings.count()


def test_rejected_file_adds_no_rows(spark, tmp_path):
    files = {"good.txt": ["1,2,3,4"] * 2, "bad.txt": ["5,6,1,7", "5;6;1;7", ""]}
    load_result = strict.load_accepted_files(text_lines(spark, files), str(tmp_path))
    assert (
        rows_of(spark.read.parquet(str(tmp_path / "accepted_ratings")))
        == [(1, 2, 3.0, 4)] * 2
    )
    with pytest.raises(strict.RejectedFileError, match="bad.txt .* '5;6;1;7'"):
        load_result.raise_if_rejected()


def test_unknown_movies_get_placeholder_title_or_are_dropped(spark):
    ratings = table(spark, "ratings", [(1, 1, 4.0), (1, 99, 2.0)])
    movies = table(spark, "movies", [(1, "One")])
    known_row = (1, "One", 4.0, 1)
    unknown_row = (99, "MovieID 99", 2.0, 1)
    assert sorted_rows(stats.movie_stats(ratings, movies)) == [known_row, unknown_row]
    assert rows_of(stats.movie_stats(ratings, movies, keep_unknown=False)) == [
        known_row
    ]


def test_top_movie_requires_min_ratings_and_breaks_ties_by_lowest_id(spark):
    ratings = table(
        spark, "ratings", [(1, 1, 5.0)] * 4 + [(1, 3, 4.0), (1, 2, 4.0)] * 5
    )
    movies = table(spark, "movies", [])
    top_by_threshold = {
        n: rows_of(stats.top_movie(ratings, movies, n).select("movie_id"))
        for n in (4, 5, 6)
    }
    assert top_by_threshold == {4: [(1,)], 5: [(2,)], 6: []}


def test_unrecognized_gender_codes_are_dropped_or_counted_as_female(spark):
    ratings = table(
        spark, "ratings", [(1, 1, 1.0), (2, 1, 2.0), (3, 1, 5.0), (4, 1, 5.0)]
    )
    users = table(spark, "users", [(1, "M"), (2, "male"), (3, "X")])
    movies = table(spark, "movies", [(1, "One")])
    assert rows_of(audience.movie_by_gender(ratings, users, movies)) == [
        (1, "One", 1.5, None)
    ]
    others_as_female = audience.movie_by_gender(
        ratings, users, movies, others_female=True
    )
    assert rows_of(others_as_female) == [(1, "One", 1.0, 3.5)]


def test_movie_report_ends_with_top_movie(inputs, like_a_cluster, tmp_path):
    reports.movie_report(*inputs[:2], str(tmp_path))
    assert read_report_lines(tmp_path / "movie_rating_report") == [
        "Two\tAverage rating: 3.6 (Total ratings: 1)",
        "Three\tAverage rating: 2.0 (Total ratings: 1)",
        "Ten\tAverage rating: 3.6 (Total ratings: 5)",
        "MovieID 99\tAverage rating: 1.0 (Total ratings: 1)",
        "Ten is the highest rated movie with an average rating of 3.6 "
        "among movies with at least 5 ratings.",
    ]
    counters = figures(tmp_path, "movie_rating_report_counters")
    assert counters == {"ok": 8, "bad_number": 2, "too_few_fields": 1}


def test_genre_report_pads_names_without_truncating(inputs, tmp_path):
    reports.genre_report(*inputs[:2], str(tmp_path))
    assert read_report_lines(tmp_path / "genre_rating_report") == [
        "A Very Long Genre Avg: 3.60, Count: 5",
        "Drama        Avg: 3.60, Count: 6",
    ]
    assert figures(tmp_path, "genre_rating_report_counters")["no_genre"] == 2


def test_gender_report_formats_missing_average_as_zero(inputs, tmp_path):
    reports.gender_report(*inputs, str(tmp_path))
    assert read_report_lines(tmp_path / "gender_rating_report") == [
        "Two\tMale: 0.00, Female: 3.63",
        "Ten\tMale: 4.25, Female: 1.00",
        "MovieID 99\tMale: 1.00, Female: 0.00",
    ]
    assert figures(tmp_path, "gender_rating_report_counters")["no_gender"] == 1


def test_age_report_formats_empty_age_band_as_na(inputs, tmp_path):
    reports.age_report(*inputs, str(tmp_path))
    lines = read_report_lines(tmp_path / "age_rating_report")
    assert lines[1] == "Ten\t0-18: 4.25  18-35: NA  35-50: NA  50+: 1.00"
    assert figures(tmp_path, "age_rating_report_counters")["no_age"] == 1


def test_run_analysis_writes_and_returns_same_lines(spark, tmp_path):
    files = {"good.txt": ["1,10,4,31536000", "2,2,3,0"], "bad.txt": [*RATINGS, ""]}
    input_dfs = [
        text_lines(spark, rows) for rows in (files, MOVIES, USERS, ["1,Baker"])
    ]
    returned = summaries.run_analysis(*input_dfs, str(tmp_path))
    written = {
        partition_dir.name.removeprefix("report="): read_report_lines(partition_dir)
        for partition_dir in tmp_path.glob("rating_summaries/report=*")
    }
    assert sorted_rows(returned) == sorted(
        (name, line) for name in written for line in written[name]
    )
    assert written["top_movie"] == ["Not Found"]
    assert written["occupation_stats"] == [
        "Baker - AverageRating: 3.50 (TotalRatings: 2)"
    ]
    assert written["movie_by_gender"][0] == "Two - Male_Avg: NA, Female_Avg: 3.00"
    assert (
        written["movie_by_age"][1] == "Ten [0-18: 4.00, 18-35: NA, 35-50: NA, 50+: NA]"
    )
    assert written["yearly_stats"] == [
        "1970 - TotalRatings: 1, AverageRating: 3.00",
        "1971 - TotalRatings: 1, AverageRating: 4.00",
    ]


def test_summary_is_written_in_key_order(spark, sample_dir, tmp_path):
    rows = jobs.movie_stats(spark, sample_dir, str(tmp_path)).collect()
    assert read_report_lines(tmp_path / "movie_stats") == [
        row.line for row in sorted(rows)
    ]


def test_top_movie_reports_not_found_for_empty_input(spark, empty_dir, tmp_path):
    assert jobs.top_movie(spark, empty_dir, str(tmp_path)).count() == 0
    assert read_report_lines(tmp_path / "top_movie") == ["Not Found"]


@pytest.mark.parametrize("order", ["abab", "ba"])
def test_upsert_keeps_latest_rating_regardless_of_batch_order(spark, tmp_path, order):
    batches = {
        "a": [(1, 1, 2.0, 20), (1, 2, 5.0, None), (2, 1, 3.0, 7), (None, 1, 1.0, 1)],
        "b": [
            (1, 1, 5.0, 10),
            (1, 2, 1.0, -5),
            (2, 1, 4.0, 7),
            (2, 1, 4.0, 7),
            (3, 1, 1.0, None),
        ],
    }
    for batch_id in order:
        LatestRatings(spark, str(tmp_path)).upsert(
            table(spark, "ratings", batches[batch_id]), batch_id
        )
    expected = [
        (1, 1, 2.0, 20, 2),
        (1, 2, 1.0, -5, 2),
        (2, 1, 4.0, 7, 3),
        (3, 1, 1.0, None, 1),
    ]
    assert sorted_rows(LatestRatings(spark, str(tmp_path)).read()) == expected


def test_files_are_merged_exactly_once_across_reruns_and_failure(
    spark, tmp_path, monkeypatch
):
    initial_files = {"a.txt": ["1,1,5", "1,1,5", "1,2"]}
    all_lines = text_lines(spark, {**initial_files, "b.txt": ["1,1,2", "1,2,4"]})
    MovieTotals(spark, str(tmp_path)).merge(text_lines(spark, initial_files))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(MergeTable, "merge", lambda *_: 1 / 0)
        MovieTotals(spark, str(tmp_path)).merge(all_lines)
    totals = MovieTotals(spark, str(tmp_path))
    assert rows_of(totals.merged_files()) == [("in", "a.txt")]
    totals.merge(all_lines)
    totals.merge(all_lines)
    assert sorted_rows(totals.read()) == [(1, 12.0, 3, 4.0, 2), (2, 4.0, 1, 4.0, 1)]
