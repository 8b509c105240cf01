"""Micro-batch metrics, recorded without triggering an extra Spark job."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from reelcart import storage
from reelcart.operators.rows import empty_table
from reelcart.sinks.results import write_metrics


class BatchMetricsLog(StreamingQueryListener):
    """Listener that writes one small metrics file per batch of the query ``query_name``.

    ``counts`` is the DDL schema of the observed metrics. The job records them before the batch is
    committed, so they survive a restart. ``started_at`` and ``duration_ms`` are added later from
    Spark's progress event. A replayed batch overwrites its file.
    """

    def __init__(self, spark: SparkSession, path: str, counts: str) -> None:
        self.query_name = f"batches-{uuid.uuid4().hex}"
        self._session, self._path = spark, path
        self._layout = (
            f"batch_id bigint, {counts}, started_at timestamp, duration_ms bigint"
        )
        self._untimed: dict[int, dict] = {}
        self._run_id = None
        self._lock = threading.Lock()

    def note(self, batch_id: int, counts: Mapping[str, int]) -> None:
        """Record a batch's counts."""
        with self._lock:
            self._untimed[batch_id] = {"batch_id": batch_id, **counts}
            self._write(self._untimed[batch_id])

    def catch_up(self, query: StreamingQuery) -> None:
        """Record timings for batches whose progress events have not been delivered yet."""
        for progress in query.recentProgress:
            self._add_times(progress)

    def read(self) -> DataFrame:
        """Return one row of metrics per batch."""
        if not storage.exists(self._session, self._path):
            return empty_table(self._session, self._layout)
        return self._session.read.json(self._path, self._layout)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if event.progress.name == self.query_name:
            self._add_times(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._session.streams.removeListener(self)

    def _add_times(self, progress: StreamingQueryProgress) -> None:
        timings = {
            "started_at": progress.timestamp,
            "duration_ms": progress.batchDuration,
        }
        with self._lock:
            if record := self._untimed.pop(progress.batchId, None):
                self._write(record | timings)

    def _write(self, record: dict) -> None:
        write_metrics(self._session, record, self._path, f"batch_{record['batch_id']}")
