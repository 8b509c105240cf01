"""Helpers for computing columns with NumPy or Python in size-bounded chunks.

Only the input column is transferred out of the JVM. Task memory is proportional to the chunk size
or to the largest single value, whichever is greater.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from reelcart.session import set_if_unset
from reelcart.workspace import distribute_package

CHUNK_SIZE = 1 << 18
# Fixed cost added to each row's size, which also caps the number of rows per chunk.
_ROW_OVERHEAD = 64


def configure_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size if none is configured."""
    distribute_package(spark)
    set_if_unset(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def clean_text(col_name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col_name), lit(""))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in count() if (name := f"_{prefix}_{n}") not in existing_names
    )


def iter_chunks(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield chunks of about ``size`` bytes or list items, never splitting a string or list."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_fn(values).fill_null(0).to_numpy() + _ROW_OVERHEAD
    )
    boundaries = np.flatnonzero(np.diff(cumulative_sizes // size)) + 1
    for start, stop in pairwise([0, *boundaries, len(values)]):
        yield values[start:stop]


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], tuple],
    output_ddl: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``compute_fn`` to chunks of ``input_col``."""
    configure_executors(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    def compute_struct(chunk: pa.Array) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(compute_fn(chunk), fields)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    @arrow_udf(schema)
    def compute_udf(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([*map(compute_struct, iter_chunks(values, chunk_size))])

    # The optimizer would duplicate a deterministic UDF into every downstream filter on its result.
    result_col = unique_column_name(df, "result")
    result_df = df.withColumn(result_col, compute_udf.asNondeterministic()(input_col))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and their ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
