"""Shared storage utilities for operations that DataFrame readers and writers don't support.

The functions use the session's Hadoop file systems, so paths resolve the same way as in
``spark.read``. Tasks have no session and use :class:`TaskFolder` instead.
"""

from __future__ import annotations

import posixpath
import uuid
from urllib.parse import quote

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORES = {"s3", "gcs", "abfs"}


def join_path(folder: str, *names: str) -> str:
    """Join ``names`` onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, *, replace: bool = False
) -> None:
    """Write a small file. Fails if the file already exists, unless ``replace`` is set."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, replace)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


class ManagedFolder:
    """A directory with a unique, random name. It is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex[:16]}"
        self.path = join_path(parent, self.name)
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the Spark application exits."""
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)


class TaskFolder:
    """A directory on shared storage, opened inside a task from its :func:`qualify_path` URI."""

    def __init__(self, uri: str) -> None:
        scheme, _, location = uri.partition(":")
        if scheme == "file":
            self._store = arrow_fs.LocalFileSystem()
            self._root = "/" + location.lstrip("/")
        else:
            arrow_uri = (
                f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
            )
            self._store, self._root = arrow_fs.FileSystem.from_uri(arrow_uri)
        self._known_folders: set[str] = set()

    def read(self, name: str) -> bytes:
        """Return the contents of the file ``name``."""
        with self._store.open_input_stream(
            join_path(self._root, name), compression=None
        ) as stream:
            return stream.read()

    def read_table(
        self, name: str, schema: pa.Schema, predicate: ds.Expression | None = None
    ) -> pa.Table:
        """Read the rows of the Parquet dataset ``name`` that match ``predicate``.

        Return an empty table if the dataset does not exist.
        """
        path = posixpath.normpath(join_path(self._root, name))
        if self._store.get_file_info(path).type == arrow_fs.FileType.NotFound:
            return schema.empty_table()
        dataset = ds.dataset(path, schema, "parquet", self._store)
        return dataset.to_table(filter=predicate, use_threads=False)

    def map(self, name: str) -> pa.Buffer:
        """Memory-map the file ``name``, or read it into a buffer if it is on remote storage."""
        if self._store.type_name != "local":
            return pa.py_buffer(self.read(name))
        with pa.memory_map(join_path(self._root, name)) as mapped_file:
            return mapped_file.read_buffer()

    def write(self, name: str, content: bytes) -> None:
        """Write the file ``name`` atomically, so a failed or retried task never truncates it."""
        target_path = join_path(self._root, name)
        if self._store.type_name in _OBJECT_STORES:
            self._upload(target_path, content)
            return
        parent_dir = posixpath.dirname(target_path)
        if parent_dir not in self._known_folders:
            self._store.create_dir(parent_dir)
            self._known_folders.add(parent_dir)
        temp_path = join_path(parent_dir, f".{uuid.uuid4().hex}.tmp")
        self._upload(temp_path, content)
        self._store.move(temp_path, target_path)

    def _upload(self, path: str, content: bytes) -> None:
        with self._store.open_output_stream(path, compression=None) as stream:
            stream.write(content)
