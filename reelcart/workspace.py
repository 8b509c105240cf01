"""Scratch space on shared storage for intermediate results that must survive executor loss.

Each Spark application uses its own directory under ``spark.checkpoint.dir``. The directory is
deleted when the application exits.
"""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from reelcart import storage
from reelcart.session import set_if_unset

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_lock = threading.RLock()
_run_folders: dict[tuple[str, str], str] = {}
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_apps_with_package: set[str] = set()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It may be unset only in local mode, where all tasks run on one machine and the system temp
    directory is used instead.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch space, without creating it."""
    return storage.join_path(
        _scratch_scope.get() or _get_run_folder(spark),
        f"{prefix}-{uuid.uuid4().hex[:12]}",
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written inside the ``with`` block on exit.

    This keeps a long-running application from filling up shared storage. DataFrames created
    inside the block must not be used after it exits.
    """
    folder = storage.ManagedFolder(spark, _get_run_folder(spark), "scope")
    token = _scratch_scope.set(folder.path)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.remove()


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a job's shuffle files when it ends, without waiting for garbage collection."""
    applied_keys = set_if_unset(spark, _SHUFFLE_CLEANUP_CONFIG)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _get_run_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    run_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if run_key not in _run_folders:
            folder = storage.ManagedFolder(
                spark, storage.qualify_path(spark, checkpoint_dir), "reelcart"
            )
            folder.remove_at_exit()
            _run_folders[run_key] = folder.path
        return _run_folders[run_key]


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a scratch path if it is None because only the rows are needed."""
    return new_scratch_path(spark, "output") if output_dir is None else str(output_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage and, unlike caching, survives executor loss. Downstream plans
    benefit from column pruning and choose join strategies based on the table's actual size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so that Python tasks can import it."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _apps_with_package:
            modules = _iter_module_sources(resources.files(__package__), __package__)
            sc.addPyFile(write_archive(spark, modules, ".zip"))
            _apps_with_package.add(sc.applicationId)


def write_archive(
    spark: SparkSession, files: Iterable[tuple[str, bytes]], suffix: str
) -> str:
    """Zip code files for the executors and return the archive's path on shared storage.

    The archive is kept until the application exits.
    """
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in files:
            archive.writestr(name, data)
    path = storage.join_path(
        _get_run_folder(spark), f"{__package__}-{uuid.uuid4().hex[:12]}{suffix}"
    )
    storage.write_bytes(spark, path, buffer.getvalue())
    return path


def _iter_module_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
