"""Cluster near duplicates from index buckets without materializing all candidate pairs.

Each bucket is split into blocks of bounded size, and each pair of blocks forms a *cell*. Cells are
distributed across all tasks, so every pair in a bucket is compared exactly once regardless of
bucket size. Each task compares rows within its cells and emits only a spanning forest of the
matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from reelcart.llm.batches import configure_executors
from reelcart.operators.components import connected_components, label_local_components
from reelcart.operators.joins import (
    join_dimension,
    join_dimension_salted,
    bloom_prefilter,
)
from reelcart.operators.rows import get_shuffle_partitions
from reelcart.workspace import materialize

_CELL_KEY = ("bucket", "low_block", "high_block")


class CellBatch(NamedTuple):
    """A batch of complete cells. ``middle`` is the second block's start, or ``stop`` if none."""

    rows: pa.RecordBatch
    start: np.ndarray
    middle: np.ndarray
    stop: np.ndarray


class SpanningForest:
    """Connectivity between the nodes of a record batch, reduced to one edge per node."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.nodes, self.node_of_row = np.unique(
            rows["node"].to_numpy(), return_inverse=True
        )
        self._roots = np.arange(len(self.nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of row indices in ``left`` and ``right``."""
        left = self._roots[self.node_of_row[left]]
        right = self._roots[self.node_of_row[right]]
        if (left != right).any():
            self._roots = label_local_components(len(self.nodes), left, right)[
                self._roots
            ]

    def roots(self) -> np.ndarray:
        """Return the smallest node in the connected component of each of ``nodes``."""
        return self.nodes[self._roots]


def drop_singleton_buckets(postings: DataFrame) -> DataFrame:
    """Drop postings (``bucket``, ``node``, ...) in singleton buckets; add the bucket ``count``."""
    counts = materialize(postings.groupBy("bucket").count().filter(col("count") > 1))
    return join_dimension_salted(
        bloom_prefilter(postings, counts, "bucket"), counts, "bucket", counts=counts
    )


def compare_in_cells(
    members: DataFrame,
    compare_fn: Callable[[CellBatch], pa.RecordBatch],
    schema: str,
    block_size: int,
) -> DataFrame:
    """Apply ``compare_fn`` to the cells of ``members`` (``node``, ``bucket``, ``count``).

    ``count`` is the bucket size. It only determines the number of blocks, and must be constant
    within a bucket.
    """
    configure_executors(members.sparkSession)
    n_blocks = ceil(col("count") / block_size).cast("int")
    cells = (
        members.withColumn("block", pmod(F.hash("node"), n_blocks))
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("partner", "count")
        .repartition(get_shuffle_partitions(members.sparkSession), *_CELL_KEY)
        .sortWithinPartitions(*_CELL_KEY, "block")
    )
    return cells.mapInArrow(
        lambda batches: map(compare_fn, _iter_complete_cells(batches)), schema
    )


def _iter_complete_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[CellBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_start = _cell_starts(rows)[-1]
        pending = [rows[last_start:]]
        if last_start:
            yield find_cells(rows[:last_start])
    yield from map(find_cells, pending)


def _cell_starts(rows: pa.RecordBatch) -> np.ndarray:
    key_changed = np.logical_or.reduce(
        [np.diff(rows[name].to_numpy()) != 0 for name in _CELL_KEY]
    )
    return np.flatnonzero(np.append(True, key_changed))


def find_cells(rows: pa.RecordBatch) -> CellBatch:
    """Find the cell boundaries in rows sorted by bucket, cell and block."""
    start = _cell_starts(rows)
    stop = np.append(start[1:], len(rows))
    block, low, high = (
        rows[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    middle = start + np.add.reduceat(block == low, start)
    # A two-block cell has no pairs to compare if either block is empty.
    has_pairs = (low == high)[start] | (start < middle) & (middle < stop)
    return CellBatch(rows, start[has_pairs], middle[has_pairs], stop[has_pairs])


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each ``node``'s ``lowest_id`` with ``component_id``, the minimum in its component.

    ``edges`` holds the spanning forest edges in the columns ``node`` and ``root``.
    """
    components = connected_components(edges, "node", "root").select(
        "node", "lowest_node"
    )
    min_ids = (
        components.join(nodes, "node").groupBy("lowest_node").agg(F.min("lowest_id"))
    )
    labels = join_dimension(
        components, min_ids.toDF("lowest_node", "component_id"), "lowest_node"
    )
    return (
        nodes.join(labels, "node", "left")
        .withColumn("component_id", coalesce("component_id", "lowest_id"))
        .drop("lowest_node", "lowest_id")
    )
