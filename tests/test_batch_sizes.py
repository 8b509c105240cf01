"""Tests that Python workers hold a bounded amount of input in memory at a time."""

from __future__ import annotations

import tracemalloc
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, rpad

from reelcart.operators.resources import map_rows
from reelcart.sinks.images import write_images
from tests.support import rows_of, settings

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
N_ROWS, ROW_BYTES = 400, 50_000


def wide_rows(spark):
    content = rpad(col("id").cast("string"), ROW_BYTES, "x").cast("binary")
    return spark.range(N_ROWS, numPartitions=1).withColumn("content", content)


@pytest.fixture
def large_batches(spark):
    with settings(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        yield
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "64m"


def test_map_rows_deserializes_in_small_batches(spark, large_batches):
    def measure_allocated_bytes(rows):
        tracemalloc.start()
        try:
            ids = [next(rows)["id"]]
            snapshot = tracemalloc.take_snapshot()
        finally:
            tracemalloc.stop()
        package_snapshot = snapshot.filter_traces(
            [tracemalloc.Filter(True, "*reelcart*")]
        )
        yield ids + [row["id"] for row in rows], sum(
            trace.size for trace in package_snapshot.traces
        )

    ((ids, allocated_bytes),) = rows_of(
        map_rows(
            wide_rows(spark), measure_allocated_bytes, "ids array<long>, held long"
        )
    )
    assert ids == list(range(N_ROWS))
    assert ROW_BYTES < allocated_bytes < 2 << 20


def test_write_images_writes_in_small_batches(
    spark, large_batches, tmp_path, monkeypatch
):
    class SizeCheckingExecutor(ThreadPoolExecutor):
        def map(self, write_fn, names, contents):
            assert sum(map(len, contents)) < 2 << 20
            return super().map(write_fn, names, contents)

    monkeypatch.setattr(
        "reelcart.sinks.images.ThreadPoolExecutor", SizeCheckingExecutor
    )
    written_df = write_images(
        wide_rows(spark), str(tmp_path), col("id").cast("string"), "content"
    )
    assert rows_of(written_df) == [(n, str(n)) for n in range(N_ROWS)]
    files = {path.name: path.read_text() for path in tmp_path.iterdir()}
    assert files == {str(n): str(n).ljust(ROW_BYTES, "x") for n in range(N_ROWS)}
