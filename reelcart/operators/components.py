"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node is merged into the lowest-hashed node it is known to reach,
considering at least all its neighbours. This shrinks the graph by a constant factor regardless of
its shape, so even a long chain takes a logarithmic number of iterations. Tasks also follow paths
within their own chunk of edges, which saves the many final iterations once the graph is small.
Each iteration is one aggregation and two joins, and the neighbours of a high-degree node never
have to be collected in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from reelcart.operators.joins import join_dimension
from reelcart.workspace import materialize, distribute_package

# Number of Arrow batches a task processes together: two million edges by default.
_BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Return each ``node`` that has an edge, with its component's ``lowest_node`` and ``size``."""
    remaining_edges = materialize(
        edges.select(source, target).toDF("node", "neighbour").dropna()
    )
    leader_history = []
    while True:
        leaders = materialize(
            _choose_leaders(remaining_edges, seed=len(leader_history))
        )
        leader_history.append(leaders)
        remaining_edges = materialize(_contract_edges(remaining_edges, leaders))
        if remaining_edges.isEmpty():
            break

    roots = leader_history.pop()
    for leaders in reversed(leader_history):
        with_roots = join_dimension(
            leaders, roots.toDF("leader", "root"), "leader", "left"
        )
        roots = with_roots.select("node", coalesce("root", "leader").alias("leader"))
    roots = materialize(roots)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("lowest_node"), count("*").alias("size")
    )
    return join_dimension(roots, components, "leader").drop("leader")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    distribute_package(edges.sparkSession)
    hashes = {
        f"{endpoint}_hash": xxhash64(endpoint, lit(seed)) for endpoint in edges.columns
    }
    candidate_schema = edges.toDF("node", "offer").schema
    candidates = edges.withColumns(hashes).mapInArrow(
        _propose_local_leaders, candidate_schema
    )
    min_hash_candidate = min_by("offer", xxhash64("offer", lit(seed)))
    return candidates.groupBy("node").agg(min_hash_candidate.alias("leader"))


def _propose_local_leaders(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pair each node with the lowest-hashed node reachable within one chunk of edges."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = pa.concat_arrays(
            [batch[column] for column in (0, 1) for batch in chunk]
        )
        hashes = np.concatenate([batch[column] for column in (2, 3) for batch in chunk])
        hash_order = np.argsort(hashes)
        nodes = endpoints.take(hash_order).dictionary_encode()
        node_indices = np.empty(len(endpoints), np.int32)
        node_indices[hash_order] = nodes.indices
        labels = label_local_components(
            len(nodes.dictionary), *node_indices.reshape(2, -1)
        )
        yield pa.record_batch(
            [nodes.dictionary, nodes.dictionary.take(labels)], ["node", "offer"]
        )


def label_local_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the lowest 0-based node index in its component."""
    labels = np.arange(n_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    with_leaders = join_dimension(edges, leaders.toDF("node", "one"), "node")
    with_leaders = join_dimension(
        with_leaders, leaders.toDF("neighbour", "other"), "neighbour"
    )
    return (
        with_leaders.filter(col("one") != col("other"))
        .select(least("one", "other"), greatest("one", "other"))
        .toDF("node", "neighbour")
        .distinct()
    )
