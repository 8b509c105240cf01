"""Write named results to an output directory. A rerun overwrites only its own result."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from reelcart import storage

logger = logging.getLogger(__name__)


def _reserve_output_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the output path for ``name``, raising if it already contains unrelated data.

    A hidden marker file next to the result tells reruns that the library can safely overwrite it.
    """
    path = storage.join_path(output_dir, name)
    marker_path = storage.join_path(output_dir, f".{name}.result")
    if not storage.exists(spark, marker_path):
        if storage.list_names(spark, path):
            raise FileExistsError(
                f"{path} is not an earlier result, so it is left alone"
            )
        storage.write_bytes(spark, marker_path, b"")
    return path


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` and return a scan of the written data."""
    spark = df.sparkSession
    path = _reserve_output_path(spark, output_dir, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_report(
    df: DataFrame,
    output_dir: str,
    name: str,
    order: Sequence[str | Column] = (),
    partition_by: str | None = None,
) -> None:
    """Write the ``line`` column as the UTF-8 text report ``name``.

    The report is written in parallel; reading its part files in name order yields the lines sorted
    by ``order``. With ``partition_by``, each value of that column gets its own report subdirectory.
    """
    path = _reserve_output_path(df.sparkSession, output_dir, name)
    partition_cols = [partition_by] if partition_by else []
    sorted_df = df.orderBy(*partition_cols, *order) if order else df
    sorted_df.select(*partition_cols, "line").write.mode("overwrite").partitionBy(
        partition_cols
    ).text(path)


def write_metrics(
    spark: SparkSession, metrics: Mapping[str, float | None], output_dir: str, name: str
) -> None:
    """Log a job's counters or quality metrics and write them to ``<name>.json``."""
    metrics_json = json.dumps(dict(metrics))
    logger.info("%s: %s", name, metrics_json)
    path = storage.join_path(output_dir, f"{name}.json")
    storage.write_bytes(spark, path, f"{metrics_json}\n".encode(), replace=True)
