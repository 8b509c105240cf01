"""Streaming sources: append-only Parquet tables, text file directories and sockets."""

from __future__ import annotations

import posixpath
import time
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64
from pyspark.sql.streaming import DataStreamReader

from reelcart import storage
from reelcart.sources.tables import SCHEMAS, has_table, table_path
from reelcart.sources.text import assign_line_ids, with_file_metadata
from reelcart.workspace import distribute_package

SOCKET_PREFIX = "socket://"

# Cap micro-batch input per core, so a restart during a backlog reprocesses little data.
BATCH_BYTES_PER_CORE = 512 * 2**20


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)


def _stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if storage.is_file(spark, path):
        # The file source requires a directory or glob, so convert a single file path to a glob.
        folder, name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{name}}}")
    return _create_stream_reader(spark).schema(schema).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's existing and new files, using its declared schema."""
    return _stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_landing_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Stream one landing zone folder. Pass its micro-batches to :func:`assign_batch_line_ids`."""
    if has_table(spark, data_dir, "text_lines"):
        lines_df = stream_table(spark, data_dir, "text_lines").filter(
            col("folder") == folder
        )
        return lines_df.select("line_id", "line")
    return with_file_metadata(
        _create_stream_reader(spark).text(storage.join_path(data_dir, folder))
    )


def assign_batch_line_ids(batch_df: DataFrame) -> DataFrame:
    """Add ``line_id`` to a micro-batch if missing, since a file stream cannot generate it."""
    return batch_df if "line_id" in batch_df.columns else assign_line_ids(batch_df)


def read_line_stream(spark: SparkSession, source: str) -> DataFrame:
    """Read newline-delimited messages as ``message_id``, ``connection_id`` and ``line``.

    ``source`` is a ``.parquet`` table with these columns, a directory in which each text file is
    one connection, or ``socket://host:port``, where each run is one connection. Sockets are not
    replayable, so use files if data loss is unacceptable.

    Raw lines get IDs that increase within each connection, so a resent line gets a new ID. For
    files, IDs derive from the path and position, so a replay with the same settings reproduces them.
    """
    if source.rstrip("/").endswith(".parquet"):
        return _stream_parquet(spark, source, SCHEMAS["frame_lines"]).drop(
            "person_mask"
        )
    if source.startswith(SOCKET_PREFIX):
        address = urlsplit(source)
        socket_options = {
            "host": address.hostname,
            "port": address.port,
            "numPartitions": 1,
        }
        raw_df = spark.readStream.load(format="socket", **socket_options)
        connection_id = lit(time.time_ns() // 1_000_000)
        block_start = lit(None).cast("bigint")
    else:
        raw_df = _create_stream_reader(spark).text(source)
        connection_id = shiftrightunsigned(xxhash64("_metadata.file_path"), 1)
        block_start = col("_metadata.file_block_start")
    distribute_package(spark)
    lines_df = raw_df.select(block_start, connection_id, "value").toDF(
        "block", "connection_id", "line"
    )
    return lines_df.mapInArrow(
        _assign_line_numbers, "message_id bigint, connection_id bigint, line string"
    )


def _assign_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each block's lines from its byte offset, so IDs never overlap with earlier blocks."""
    current_key, next_id = None, 0
    for batch in batches:
        message_ids: list[int] = []
        block_keys = zip(batch["connection_id"].to_pylist(), batch["block"].to_pylist())
        for block_key, lines in groupby(block_keys):
            if block_key != current_key:
                connection_id, block_start = current_key = block_key
                next_id = (
                    time.time_ns()
                    if block_start is None
                    else connection_id // 2 + block_start
                )
            message_ids += (next_id + position for position, _ in enumerate(lines))
            next_id = message_ids[-1] + 1
        yield batch.set_column(0, "message_id", pa.array(message_ids, pa.int64()))


def stream_landing_messages(
    spark: SparkSession, data_dir: str, name: str = "frame_lines"
) -> DataFrame:
    """Stream the message table ``name`` if it exists, otherwise the text directory of that name."""
    if has_table(spark, data_dir, name):
        return read_line_stream(spark, table_path(data_dir, name))
    return read_line_stream(spark, storage.join_path(data_dir, name))
