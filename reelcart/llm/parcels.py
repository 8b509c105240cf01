"""Pack many small integers into few rows to reduce shuffle overhead.

With one row per n-gram, row headers would dominate the shuffle size. Instead, a task packs all of
its data for one ``target`` into a single row whose binary columns hold varints (variable-length
integers with seven payload bits per byte).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod

from reelcart.llm.batches import lengths_to_offsets
from reelcart.operators.rows import get_shuffle_partitions

_CONTINUATION_BIT = 0x80

Batches = Iterator[pa.RecordBatch]


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def pack_varints(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Varint-encode 64-bit integers, one binary value per pair of consecutive ``bounds``."""
    remaining = values.astype(np.uint64, copy=False)
    byte_lengths = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        byte_lengths += remaining >= 1 << bits
    offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        data[positions] = remaining.astype(np.uint8) | _CONTINUATION_BIT
        pending = np.flatnonzero(remaining >= _CONTINUATION_BIT)
        positions = positions.take(pending) + 1
        remaining = remaining.take(pending) >> 7
    data[offsets[1:] - 1] -= _CONTINUATION_BIT
    buffers = [None, pa.py_buffer(offsets[bounds].astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_varints` into a flat integer array and its row bounds."""
    byte_offsets = lengths_to_offsets(pc.binary_length(packed).to_numpy())
    data = np.frombuffer(
        pa.concat_arrays([packed]).buffers()[2], np.uint8, byte_offsets[-1]
    )
    positions = np.flatnonzero(data < _CONTINUATION_BIT)
    bounds = np.searchsorted(positions, byte_offsets)
    values = data.take(positions).astype(np.int64)
    # Decode backwards. Index -1 wraps to the final byte, a terminator, which stops the first varint.
    pending = np.flatnonzero(data.take(positions - 1) >= _CONTINUATION_BIT)
    positions = positions.take(pending) - 1
    while len(pending):
        values[pending] = (
            values.take(pending) << 7 | data.take(positions) - _CONTINUATION_BIT
        )
        still_pending = np.flatnonzero(data.take(positions - 1) >= _CONTINUATION_BIT)
        pending = pending.take(still_pending)
        positions = positions.take(still_pending) - 1
    return values, bounds


def pack_deltas(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Delta-encode non-empty segments of ascending integers as varints to reduce their size."""
    deltas = np.diff(values, prepend=0)
    deltas[bounds[:-1]] = values[bounds[:-1]]
    return pack_varints(deltas, bounds)


def unpack_deltas(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_deltas`."""
    deltas, bounds = unpack_varints(packed)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds)),
        bounds,
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of 64-bit integers.

    If the keys have enough spare bits, each key and its index are packed into one integer, which
    NumPy sorts several times faster.
    """
    index_bits = len(keys).bit_length()
    if max(int(keys.max(initial=0)), -int(keys.min(initial=0))) >> 63 - index_bits:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1


def groups(batches: Batches, column: str) -> Iterator[tuple[int, Batches]]:
    """Group consecutive rows by ``column``, yielding each value with an iterator of its batches."""
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(run_bounds(batch[column].to_numpy()))
    )
    return groupby(runs, lambda run: run[column][0].as_py())


def repartition_round_robin(
    df: DataFrame, partition_key: Column | str = "target"
) -> DataFrame:
    """Repartition by key modulo the partition count, which balances load better than hashing."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartitionById(
        n_partitions, pmod(partition_key, lit(n_partitions)).cast("int")
    )


def map_target_groups(
    df: DataFrame,
    func: Callable[[int, Batches], Batches],
    schema: str,
    *sort_columns: str,
) -> DataFrame:
    """Stream each target's packed rows through ``func``. The caller must partition ``df`` first."""

    def process_partition(batches: Batches) -> Batches:
        for target, group in groups(batches, "target"):
            yield from func(target, group)

    return df.sortWithinPartitions("target", *sort_columns).mapInArrow(
        process_partition, schema
    )
