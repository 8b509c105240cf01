"""Partition-aligned join of derived columns to wide rows, such as photos.

A shuffle join would move the wide rows, and a broadcast of the results grows with the data.
Instead, the results are written with the same partitioning as the scan: one directory per scan
task. When the rows are scanned again, each task reads its own directory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from reelcart import storage
from reelcart.workspace import new_scratch_path, distribute_package

SCAN_TASK = "scan_task"


def join_partition_aligned(
    wide_df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join the columns computed by ``transform`` to ``wide_df`` on the unique ``key``.

    ``transform`` receives the rows with an added :data:`SCAN_TASK` column. It may shuffle freely,
    and must return the key, the scan task and the new columns for every row.

    If the second scan partitions the rows differently, a task searches all directories for its
    missing keys. This is slower but gives the same result. Unmatched keys get nulls.
    """
    spark = wide_df.sparkSession
    distribute_package(spark)
    tagged_df = wide_df.withColumn(SCAN_TASK, spark_partition_id())
    results = transform(tagged_df)
    path = new_scratch_path(spark, "aligned")
    results.repartition(SCAN_TASK).write.partitionBy(SCAN_TASK).parquet(path)
    arrow_schema = to_arrow_schema(results.drop(SCAN_TASK).schema.toNullable())
    added_schema = results.drop(SCAN_TASK, key).schema

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = storage.TaskFolder(path)
        read_partition = lru_cache(1)(
            lambda task: folder.read_table(f"{SCAN_TASK}={task}", arrow_schema)
        )
        for batch in filter(len, batches):
            lookup = read_partition(batch[SCAN_TASK][0].as_py())
            missing_keys = batch[key].filter(
                pc.invert(pc.is_in(batch[key], lookup[key]))
            )
            if len(missing_keys):
                fallback_rows = folder.read_table(
                    "", arrow_schema, pc.field(key).isin(missing_keys)
                )
                lookup = pa.concat_tables([lookup, fallback_rows])
            matches = lookup.take(pc.index_in(batch[key], lookup[key]))
            output_batch = batch.drop_columns(SCAN_TASK)
            for name in added_schema.names:
                output_batch = output_batch.append_column(
                    name, matches[name].combine_chunks()
                )
            yield output_batch

    return tagged_df.mapInArrow(
        join_batches, StructType([*wide_df.schema, *added_schema]).toNullable()
    )
