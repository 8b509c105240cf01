"""Stream rows through Python code, such as a model, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from reelcart.session import set_if_unset
from reelcart.workspace import distribute_package

# Output rows can be far larger than their input, so they are emitted in small chunks.
_ROWS_PER_CHUNK = 64
_BYTES_PER_CHUNK = 1 << 22

# A Python worker holds several copies of its input, and Spark's default batches can reach 64 MB.
_ROWS_PER_BATCH = 1024
_BYTES_PER_BATCH = 1 << 20

Values = Mapping[str, Any]


def map_with_resource(
    df: DataFrame,
    load_resource: Callable[[], Any],
    func: Callable[..., Values | Iterator[Values] | None],
    *,
    inputs: Sequence[str],
    keep: Sequence[str] | StructType,
    outputs: str,
    gather: Callable[[Any, Iterator[dict]], Iterator[dict]] | None = None,
) -> DataFrame:
    """Apply ``func`` to each row and return the ``keep``, ``outputs`` and ``error`` columns.

    Each task calls ``load_resource()`` once, then ``func(resource, *inputs)`` for each row whose
    inputs are all non-null. ``func`` returns values for the DDL schema ``outputs``, returns
    ``None`` for all nulls, or yields multiple output rows. An exception in ``load_resource`` fails
    the job, whereas one in ``func`` is recorded in that row's ``error`` column.

    The optional ``gather(resource, rows)`` regroups a task's rows first. ``inputs`` then refers to
    columns of the rows it yields, and ``keep`` must be a schema of such columns.
    """
    if gather is None:
        df, keep = df.select(*dict.fromkeys([*keep, *inputs])), df.select(*keep).schema

    def try_apply(resource: Any, values: Sequence[Any]) -> Iterator[Values]:
        try:
            has_all_inputs = all(value is not None for value in values)
            result = func(resource, *values) if has_all_inputs else None
            yield from result if isinstance(result, Iterator) else [result or {}]
        except MemoryError:
            raise
        except Exception as error:
            yield {"error": f"{type(error).__name__}: {error}"}

    def process_partition(rows: Iterator[dict]) -> Iterator[dict]:
        resource = load_resource()
        for row in gather(resource, rows) if gather else rows:
            for result in try_apply(resource, [row[name] for name in inputs]):
                yield {**{name: row[name] for name in keep.names}, **result}

    schema = StructType([*keep, *StructType.fromDDL(f"{outputs}, error string")])
    return map_rows(df, process_partition, schema.toNullable())


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterator[tuple | dict]],
    outputs: str | StructType,
) -> DataFrame:
    """Stream each partition's rows through ``func`` in order. ``outputs`` is the result schema."""
    schema = StructType.fromDDL(outputs) if isinstance(outputs, str) else outputs
    row_type = pa.struct(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_rows(
            func(row for batch in batches for row in batch.to_pylist())
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return map_batches(df, process_batches, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition through ``func`` in batches of up to 1 MB, or one row if it is larger.

    Spark's Arrow batch size limit is set to match. If the session already sets a different limit,
    oversized batches are split here.
    """
    spark = df.sparkSession
    distribute_package(spark)
    set_if_unset(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BYTES_PER_BATCH)}
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(sub_batch for batch in batches for sub_batch in _split_batch(batch))

    return df.mapInArrow(process_batches, schema)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    midpoint = batch.num_rows // 2
    if midpoint and (
        batch.num_rows > _ROWS_PER_BATCH or batch.nbytes > _BYTES_PER_BATCH
    ):
        yield from _split_batch(batch.slice(0, midpoint))
        yield from _split_batch(batch.slice(midpoint))
    else:
        yield batch


def _chunk_rows(rows: Iterator[tuple | dict]) -> Iterator[list]:
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        values = row.values() if isinstance(row, dict) else row
        chunk_bytes += sum(
            len(value) for value in values if isinstance(value, bytes | str)
        )
        if len(chunk) == _ROWS_PER_CHUNK or chunk_bytes >= _BYTES_PER_CHUNK:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk
