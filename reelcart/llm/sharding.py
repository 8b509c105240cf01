"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponential arrival time from a hash of the row's key, with its
weight as the rate, and the row goes to the earliest (CRUSH straw buckets, Weil et al., 2006). No
placement table is needed, and a row moves only into or out of a subtree whose weight has changed.

A shard may be *vacant*: planned, or out of service. It keeps its weight in the tree. If it would
have won a subtree's draw, that subtree is delayed until the arrival time of its first open shard.
The exponential distribution is memoryless, so shard sizes stay proportional to weights, and
opening a shard moves rows only into that shard.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    from_json,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from reelcart.llm.batches import unique_column_name
from reelcart.operators.rows import get_shuffle_partitions

_CHILDREN_SCHEMA = "array<array<struct<id: int, path: string, weight: double, open: boolean, vacancy: boolean>>>"
_TREE_DEPTH = 3
_RANGES_PER_TASK = 8


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. The weight of a rack or region is the sum of its shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    vacant: bool = False


def build_uniform_layout(
    n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 2
) -> list[Shard]:
    """Lay out equally weighted shards rack by rack, padding the last region with vacant shards.

    Increasing ``n_shards`` by one always moves rows only into the new shard.
    """
    shards_per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            n,
            str(n // shards_per_region),
            str(n // shards_per_rack),
            vacant=n >= n_shards,
        )
        for n in range(n_shards + -n_shards % shards_per_region)
    ]


def choose_shard(key: str, layout: Sequence[Shard]) -> Column:
    """Return the shard number for each value of the column ``key``, including null."""
    children = from_json(lit(json.dumps(_children_by_node(layout))), _CHILDREN_SCHEMA)

    def draw_arrival_time(child: Column) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(col(key).cast("string"), child["path"]), 11
        )
        return -log((hash_bits + 1) / 2.0**53) / child["weight"]

    def select_child(node: Column, levels: int) -> Column:
        def score_child(child: Column) -> Column:
            time = draw_arrival_time(child)
            if levels > 1:
                earliest = array_min(
                    transform(children[child["id"]], draw_arrival_time)
                )
                earliest_open = select_child(child["id"], levels - 1)["time"]
                time += when(child["vacancy"], earliest_open - earliest).otherwise(0.0)
            return struct(time.alias("time"), child["id"].alias("id"))

        return array_min(
            transform(
                F.filter(children[node], lambda child: child["open"]), score_child
            )
        )

    node = lit(0)
    for levels in range(_TREE_DEPTH, 0, -1):
        node = select_child(node, levels)["id"]
    return node


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], *, key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based, contiguous position within its shard.

    Slots are ordered by a hash of the key, so a shard is read in a pseudo-random order that does
    not depend on the partitioning. Rows with the same key, including null, share a shard and get
    consecutive slots. No other column affects the result.

    Each shard is numbered in parallel: a task handles some hash ranges, and offsets each by the row
    count of the preceding ranges. Those counts, a few per shuffle partition, need only the keys.
    """
    range_col = unique_column_name(df, "range")
    offset_col = unique_column_name(df, "before")
    n_ranges = (
        _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession) // len(layout) + 1
    )
    key_hash = xxhash64(col(key).cast("string"))
    top_bits = shiftright(key_hash, 64 - n_ranges.bit_length())
    ranged_df = df.withColumn(
        range_col, struct(choose_shard(key, layout).alias("shard"), top_bits)
    )

    shard = col(range_col)["shard"]
    count = col("count")
    running_total = F.sum(count).over(Window.partitionBy(shard).orderBy(range_col))
    offsets_df = (
        ranged_df.groupBy(range_col)
        .count()
        .select(range_col, (running_total - count).alias(offset_col))
    )
    index_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(key_hash, key)) - 1
    )
    return (
        ranged_df.join(broadcast(offsets_df), range_col)
        .withColumns({"shard": shard, "slot": col(offset_col) + index_in_range})
        .drop(range_col, offset_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the result of :func:`assign_shards` as ``path/shard=<n>`` Parquet partitions.

    ``path`` must not exist yet. Returns each shard's ``n_rows``, counted from the written files.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return written_df.groupBy("shard").agg(F.count("*").alias("n_rows"))


def _children_by_node(layout: Sequence[Shard]) -> list[list[dict]]:
    """Return the tree as an adjacency list. An internal node's id is its index in that list."""
    if (
        all(shard.vacant for shard in layout)
        or min(shard.weight for shard in layout) <= 0
    ):
        raise ValueError("a layout needs an open shard, and positive weights")
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must be unique")
    nodes: list[dict[str, dict]] = [{}]
    for shard in layout:
        parent, path = 0, ""
        for level, name in enumerate((shard.region, shard.rack, shard.number), 1):
            path = f"{path}/{name}"
            if path not in nodes[parent]:
                node_id = shard.number if level == _TREE_DEPTH else len(nodes)
                nodes[parent][path] = {"id": node_id, "path": path, "weight": 0.0}
                nodes.append({})
            child = nodes[parent][path]
            child["weight"] += shard.weight
            child["vacancy" if shard.vacant else "open"] = True
            parent = child["id"]
    return [list(children.values()) for children in nodes]
