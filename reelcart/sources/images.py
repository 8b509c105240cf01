"""Read image directories as a DataFrame with one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, timestamp_add, unix_micros

from reelcart import storage
from reelcart.sources.tables import has_table, read_table


def read_landing_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``image_files`` table if it exists, otherwise the directory of the same name."""
    if has_table(spark, data_dir, "image_files"):
        return read_table(spark, data_dir, "image_files")
    return read_binary_files(spark, storage.join_path(data_dir, "image_files"))


def read_binary_files(spark: SparkSession, root: str) -> DataFrame:
    """Read files under ``root`` as a relative ``file_path``, ``modified_at`` and ``file_bytes``.

    Like all Spark file sources, this skips empty files, as well as files and directories
    whose names start with ``_`` or ``.``, such as ``_DSC0001.jpg``.
    """
    root_prefix = storage.join_path(storage.qualify_path(spark, root), "")
    epoch_micros = unix_micros("modificationTime")
    modified_at_utc = timestamp_add(
        "MICROSECOND", epoch_micros, lit("1970-01-01").cast("timestamp_ntz")
    )
    return spark.read.load(str(root), "binaryFile", recursiveFileLookup=True).select(
        substr("path", lit(len(root_prefix) + 1)).alias("file_path"),
        modified_at_utc.alias("modified_at"),
        col("content").alias("file_bytes"),
    )
