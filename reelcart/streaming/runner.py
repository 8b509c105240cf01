"""Helpers for starting streaming queries that neither lose nor duplicate rows on restart."""

from __future__ import annotations

import threading
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelcart import storage
from reelcart.operators.rows import empty_table
from reelcart.session import set_if_unset
from reelcart.sinks.merge_table import CombineFn, MergeTable
from reelcart.streaming.progress import BatchMetricsLog
from reelcart.workspace import scratch_scope

# State grows with the data, so keep it on disk in RocksDB. Session settings take precedence.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Destination:
    """Output directory, trigger interval and checkpoint location of a streaming job.

    Without an ``interval`` such as ``"10 seconds"``, the job processes all available input and
    stops. The checkpoint is stored under the output directory by default, because neither is
    valid without the other.
    """

    output_dir: str
    interval: str | None = None
    checkpoint: str | None = None

    def path(self, name: str) -> str:
        """Return the path of one of the job's outputs."""
        return storage.join_path(self.output_dir, name)


@dataclass(frozen=True)
class StreamJob:
    """A started query, a function to ``read`` its output so far, and optional batch metrics."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    batches: BatchMetricsLog | None = None

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table. Raises if the query fails."""
        self.query.awaitTermination()
        if self.batches:
            self.batches.catch_up(self.query)
        return self.read()


def run_stream(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], object],
    to: Destination,
    name: str,
    output_mode: str = "append",
    log: BatchMetricsLog | None = None,
) -> StreamingQuery:
    """Start a query that calls ``on_batch(batch, batch_id)`` for each micro-batch.

    The last batch may be replayed after a restart.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            on_batch(batch, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    with ExitStack() as cleanup_on_failure:
        if log:
            writer = writer.queryName(log.query_name)
            stream.sparkSession.streams.addListener(log)
            cleanup_on_failure.callback(stream.sparkSession.streams.removeListener, log)
        query = _start_query(stream, writer, to, name)
        cleanup_on_failure.pop_all()
    return query


def append_to_table(stream: DataFrame, to: Destination, name: str) -> StreamJob:
    """Append a stream to the Parquet table ``name`` with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option("path", to.path(name))
    reader = stream.sparkSession.read.schema(stream.schema)
    return StreamJob(
        _start_query(stream, writer, to, name), lambda: reader.parquet(to.path(name))
    )


def merge_into_table(
    stream: DataFrame,
    to: Destination,
    name: str,
    summarize: Callable[[DataFrame], DataFrame],
    combine: CombineFn,
    present: Callable[[DataFrame], DataFrame] = lambda df: df,
    output_mode: str = "append",
) -> StreamJob:
    """Merge ``summarize(batch)`` into the table ``name``, and apply ``present`` on read.

    The table holds the job's state, so rows are included no matter how late they arrive. Each
    summary runs as a batch job, which lets adaptive query execution split skewed join keys. That
    is not possible in a stateful streaming query.
    """
    empty_df = empty_table(stream.sparkSession, stream.schema)
    table = MergeTable.like(summarize(empty_df), to.path(name), combine)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.merge(summarize(batch), f"batch {batch_id}"):
            # Force evaluation: a stateful query only commits state for batches that are computed.
            batch.write.format("noop").mode("append").save()

    query = run_stream(stream, merge_batch, to, name, output_mode)
    return StreamJob(query, lambda: present(table.read()))


def _start_query(
    stream: DataFrame, writer: DataStreamWriter, to: Destination, name: str
) -> StreamingQuery:
    spark = stream.sparkSession
    checkpoint = to.checkpoint or to.path(f"_checkpoints/{name}")
    if storage.exists(spark, to.path(name)) and not storage.exists(spark, checkpoint):
        raise FileExistsError(
            f"{to.path(name)} cannot be continued without its checkpoint"
        )
    trigger = {"processingTime": to.interval} if to.interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    # A query copies the session config on start, so the config can be restored right afterwards.
    with _query_start_lock:
        applied_keys = set_if_unset(spark, _STATE_STORE_CONFIG)
        try:
            return writer.start()
        finally:
            for key in applied_keys:
                spark.conf.unset(key)
