"""Write one file per row, directly from the executors."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from reelcart import storage
from reelcart.operators.resources import map_batches

_MAX_NAME_BYTES = 255

# Small writes to shared storage are I/O-bound, so each task runs several concurrently.
_MAX_CONCURRENT_WRITES = 8


def write_images(
    df: DataFrame, output_dir: str, path_col: Column, content_col: str
) -> DataFrame:
    """Write each row's binary ``content_col`` to the relative ``path_col`` and drop the content.

    Adds ``picture_path``, the file's actual path relative to ``output_dir``. It differs from
    ``path_col`` only if a path component is not a valid file name and had to be sanitized.

    Files are written lazily as the result is evaluated, so save or count it once. Rows with null
    content pass through. Each file is written atomically, so tasks are safe to retry.
    """
    output_uri = storage.qualify_path(df.sparkSession, output_dir)
    metadata_df = df.drop(content_col)
    metadata_cols = metadata_df.columns

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_folder = storage.TaskFolder(output_uri)

        def write_file(name: str, data: bytes | None) -> str | None:
            if data is None:
                return None
            sanitized_path = "/".join(map(storable_name, name.split("/")))
            output_folder.write(sanitized_path, data)
            return sanitized_path

        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            for batch in batches:
                paths = pool.map(
                    write_file,
                    batch["_path"].to_pylist(),
                    batch[content_col].to_pylist(),
                )
                yield batch.select(metadata_cols).append_column(
                    "picture_path", pa.array(paths, pa.string())
                )

    schema = metadata_df.withColumn("picture_path", lit(None).cast("string")).schema
    return map_batches(df.withColumn("_path", path_col), write_batches, schema)


def storable_name(name: str) -> str:
    """Return ``name`` if it is a valid file name, otherwise a sanitized name with a hash."""
    encoded = name.encode()
    if (
        len(encoded) <= _MAX_NAME_BYTES
        and "\0" not in name
        and name not in ("", ".", "..")
    ):
        return name
    cleaned_name = name.replace("\0", "")
    return f"{cleaned_name[:32]}~{hashlib.sha256(encoded).hexdigest()[:32]}~{cleaned_name[-16:]}"
