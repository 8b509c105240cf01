"""Tests for streaming jobs across micro-batch boundaries, late data, restarts and replays.

The camera messages, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import logging
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelcart.frames.background import GREY, Remover
from reelcart.operators.rows import restore_duplicates
from reelcart.plans import streams, streams_sql
from reelcart.sinks.batch_table import BatchTable
from reelcart.sinks.merge_table import MergeTable
from reelcart.sources import streams as stream_sources
from reelcart.sources.streams import read_line_stream, stream_table
from reelcart.sources.tables import SCHEMAS
from reelcart.streaming import frames, ratings, shop
from reelcart.streaming.runner import Destination
from tests.support import (
    append_table_file,
    assert_matches_sql,
    make_camera_message,
    ppm,
    rows_of,
    settings,
    sorted_rows,
    query_duckdb,
    table,
)

STREAMED_TABLES = {
    "stream_movie_stats": ["ratings"],
    "stream_genre_daily": ["ratings"],
    "stream_rating_sessions": ["ratings"],
    "stream_users_upsert": ["text_lines"],
    "stream_category_revenue": ["order_items"],
    "stream_late_shipments": ["shop_orders", "order_items"],
    "stream_remove_backgrounds": ["frame_lines"],
    "stream_frame_summary": ["frame_lines"],
    "stream_frame_rate": ["frame_lines"],
}


def copy_in_increments(source_dir, data_dir, streamed_tables):
    """Copy a data directory, yielding after each third of the rows in ``streamed_tables``."""
    tables = {name: pq.read_table(f"{source_dir}/{name}.parquet") for name in SCHEMAS}
    for name in set(tables) - set(streamed_tables):
        append_table_file(data_dir, name, tables[name])
    for increment in range(3):
        for name in streamed_tables:
            reversed_indices = list(reversed(range(len(tables[name]))))
            append_table_file(
                data_dir, name, tables[name].take(reversed_indices[increment::3])
            )
        yield increment


def inject_failure_after_next_call(monkeypatch, cls, method_name):
    """Make the job fail after writing a batch but before Spark commits it to the checkpoint."""
    original = getattr(cls, method_name)

    def write_then_fail(*args):
        original(*args)
        raise InterruptedError("stopped")

    monkeypatch.setattr(cls, method_name, write_then_fail)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_results_are_unchanged_by_restarts_and_replays(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    def run_job():
        return getattr(streams, name)(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )

    for increment in copy_in_increments(
        awkward_dir, tmp_path / "in", STREAMED_TABLES[name]
    ):
        if increment != 1:
            result = run_job()
            continue
        with monkeypatch.context() as patch:
            inject_failure_after_next_call(patch, MergeTable, "merge")
            inject_failure_after_next_call(patch, BatchTable, "write")
            with pytest.raises(StreamingQueryException, match="stopped"):
                run_job()
    assert_matches_sql(result, awkward_dir, getattr(streams_sql, name.upper()))


def test_replaying_completed_batch_does_not_duplicate_alerts(
    spark, awkward_dir, tmp_path
):
    commits_dir = tmp_path / "out" / "_checkpoints" / "late_shipments" / "commits"
    for batch_id in copy_in_increments(
        awkward_dir, tmp_path / "in", ["shop_orders", "order_items"]
    ):
        alerts = streams.stream_late_shipments(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        for commit_file in (f"{batch_id}", f".{batch_id}.crc"):
            (commits_dir / commit_file).unlink()
    assert_matches_sql(alerts, awkward_dir, streams_sql.STREAM_LATE_SHIPMENTS)


def test_append_sinks_write_rows_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path
):
    for _ in copy_in_increments(awkward_dir, tmp_path / "in", ["frame_lines"]):
        parsed = streams.stream_parse_frames(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        deduplicated = streams.stream_frame_dedup(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    assert_matches_sql(parsed, awkward_dir, streams_sql.STREAM_PARSE_FRAMES)
    candidate_rows = query_duckdb(awkward_dir, streams_sql.FRAME_COPIES)
    output_rows = rows_of(deduplicated)
    assert set(output_rows) <= set(candidate_rows)
    assert sorted(row[:2] for row in output_rows) == sorted(
        {row[:2] for row in candidate_rows}
    )


def test_backlog_is_processed_in_multiple_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_sources, "BATCH_BYTES_PER_CORE", 1)
    totals = streams.stream_frame_summary(spark, awkward_dir, str(tmp_path))
    assert len(list(tmp_path.glob("frame_summary/batch_id=*"))) == 2
    assert_matches_sql(totals, awkward_dir, streams_sql.STREAM_FRAME_SUMMARY)


def test_late_rating_merges_two_sessions_in_running_query(spark, tmp_path):
    append_table_file(
        tmp_path, "ratings", [(1, 1, 1.0, 0), (1, 1, 3.0, 3600), (1, 1, 5.0, 5401)]
    )
    sink_config = Destination(str(tmp_path / "out"), interval="100 milliseconds")
    job = ratings.rating_sessions(
        stream_table(spark, str(tmp_path), "ratings"), sink_config
    )
    try:
        job.query.processAllAvailable()
        assert job.read().count() == 3
        append_table_file(tmp_path / "staging", "ratings", [(1, 1, 2.0, 1800)])
        (late_file,) = tmp_path.glob("staging/*/*.parquet")
        (tmp_path / "ratings.parquet" / "late.parquet").hardlink_to(late_file)
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert sorted_rows(job.read()) == [(1, 0, 3600, 3, 2.0), (1, 5401, 5401, 1, 5.0)]


def test_late_user_file_does_not_overwrite_newer_values(spark, tmp_path):
    (tmp_path / "users").mkdir()
    for name, text in [("2.txt", "1,M,30\n1,F,old"), ("1.txt", "1,M,20,7\n2,F")]:
        (tmp_path / "users" / name).write_text(text)
        users = streams.stream_users_upsert(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted_rows(users) == [
        (1, "F", 30, 7, None, 3),
        (2, "F", None, None, None, 1),
    ]


def test_each_text_file_maps_to_one_connection_and_batches_are_logged(
    spark, tmp_path, caplog
):
    (tmp_path / "frame_lines").mkdir()
    for camera in ("door", "hall"):
        (tmp_path / "frame_lines" / camera).write_text(
            f"torn\n{make_camera_message(ppm([[(0, 0, 0)]]))}\n"
        )
    with caplog.at_level(logging.INFO, "reelcart"):
        statuses = streams.stream_remove_backgrounds(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert sorted_rows(statuses.groupBy("status").count()) == [
        ("Error", 2),
        ("Success", 2),
    ]
    image_paths = tmp_path.glob("out/pictures/connection_*/processed_0_a.ppm")
    assert [path.read_bytes() for path in image_paths] == [ppm([[GREY]])] * 2
    assert re.search(r'batch_0: .*"n_processed": 4', caplog.text)


def test_raw_lines_get_unique_ascending_ids_and_latest_image_is_kept(spark, tmp_path):
    shades = [200, *range(200, 230)]
    (tmp_path / "frame_lines").mkdir()
    lines = (make_camera_message(ppm([[(shade,) * 3]])) for shade in shades)
    (tmp_path / "frame_lines" / "camera").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        runs = [
            sorted_rows(
                streams.stream_remove_backgrounds(
                    spark, str(tmp_path), str(tmp_path / out_dir)
                )
            )
            for out_dir in ("out", "again")
        ]
    assert runs[0] == runs[1] and len({row[0] for row in runs[0]}) == len(shades)
    assert [pixel_sum // 3 for *_, pixel_sum, _ in runs[0]] == shades
    (image_path,) = tmp_path.glob("out/pictures/*/*")
    assert image_path.read_bytes() == ppm([[(shades[-1],) * 3]])


def test_pending_items_are_removed_once_their_order_arrives(
    spark, awkward_dir, tmp_path
):
    for _ in copy_in_increments(
        awkward_dir, tmp_path / "in", ["shop_orders", "order_items"]
    ):
        streams.stream_late_shipments(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    schema = f"{SCHEMAS['order_items']}, n_copies bigint"
    pending_items = MergeTable(
        spark, str(tmp_path / "out/early_items"), schema, shop.still_waiting
    )
    unmatched_sql = """SELECT order_id FROM order_items ANTI JOIN shop_orders USING (order_id)
        WHERE ship_limit_at IS NOT NULL"""
    assert_matches_sql(
        restore_duplicates(pending_items.read()).select("order_id"),
        awkward_dir,
        unmatched_sql,
    )


def test_pending_items_are_updated_incrementally(spark, tmp_path):
    deadline = datetime(2024, 1, 1)
    shipped_at = datetime(2024, 1, 3)
    items = [(n // 2, 1, "s", None, None, deadline) for n in range(20_000)]
    append_table_file(tmp_path, "order_items", items)
    for order_id in (-1, 5, 6):
        append_table_file(
            tmp_path, "shop_orders", [(order_id, 1, deadline, shipped_at)]
        )
        alerts = streams.stream_late_shipments(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert sorted_rows(alerts) == [(5, 1, "s", 2)] * 2 + [(6, 1, "s", 2)] * 2
    versions = sorted(tmp_path.glob("out/early_items/v*"))
    assert [len(pq.read_table(version)) for version in versions] == [10_000, 1, 1]


@pytest.mark.parametrize(
    ("start", "name"),
    [
        (frames.remove_backgrounds, "frame_status"),
        (frames.frame_summary, "frame_summary"),
    ],
)
def test_frame_counts_and_duration_are_recorded_once_per_batch(
    spark, tmp_path, start, name
):
    valid_message = make_camera_message(ppm([[(0, 0, 0)]]))
    for lines in (
        [valid_message, valid_message, "torn"],
        [make_camera_message(b"?")],
        None,
    ):
        if lines:
            append_table_file(
                tmp_path, "frame_lines", [(n, 1, line) for n, line in enumerate(lines)]
            )
        else:
            for commit_file in ("1", ".1.crc"):
                (tmp_path / f"out/_checkpoints/{name}/commits" / commit_file).unlink()
        messages = read_line_stream(spark, f"{tmp_path}/frame_lines.parquet")
        job = start(messages, Destination(str(tmp_path / "out")))
        job.result()
    batch_metrics = sorted_rows(job.batches.read())
    assert [row[:6] for row in batch_metrics] == [
        (0, 3, 2, 0, 1, 3),
        (1, 1, 0, 1, 0, 0),
    ]
    assert all(
        started_at and duration > 0 for *_, started_at, duration in batch_metrics
    )
    assert batch_metrics[1][-1] == job.query.recentProgress[0].batchDuration


def test_model_load_error_fails_stream(spark, awkward_dir, tmp_path):
    messages = read_line_stream(spark, f"{awkward_dir}/frame_lines.parquet")
    job = frames.remove_backgrounds(
        messages, Destination(str(tmp_path)), Remover(lambda: 1 / 0)
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        job.result()


def test_socket_source_schema_matches_frame_lines_table(spark):
    stream_df = read_line_stream(spark, "socket://camera.invalid:9999")
    assert stream_df.isStreaming
    assert (
        stream_df.dtypes == table(spark, "frame_lines", []).drop("person_mask").dtypes
    )


def test_starting_stream_leaves_session_config_unchanged(spark, awkward_dir):
    original_conf = spark.conf.getAll
    streams.stream_frame_dedup(spark, awkward_dir)
    assert spark.conf.getAll == original_conf


def test_resuming_table_with_different_checkpoint_is_rejected(
    spark, awkward_dir, tmp_path
):
    messages = read_line_stream(spark, f"{awkward_dir}/frame_lines.parquet")
    frames.frame_rate(messages, Destination(str(tmp_path))).result()
    with pytest.raises(FileExistsError, match="checkpoint"):
        frames.frame_rate(
            messages, Destination(str(tmp_path), checkpoint=str(tmp_path / "new"))
        )
