"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte
positions. An inverted index on positional bytes generates candidate pairs. Pairs with at least that
many matching bytes are then verified by their exact Hamming distance.

A single-byte posting list holds 1/256 of the corpus, too much to compare pairwise on any cluster.
The index therefore stores intersections of ``key_bytes`` such lists, for just enough position sets
that any ``8 - d`` matching bytes contain one. This prunes only pairs with too few matching bytes.

The posting lists themselves are never shuffled. They are grouped by *route*, a pair of byte
positions they have in common. A fingerprint is shuffled once per route, to the bucket given by its
two bytes at those positions, and the receiving task builds that bucket's posting lists. At a
distance of 4 this shuffles eight rows per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    isnull,
    shiftright,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from reelcart.llm import buckets
from reelcart.llm.batches import with_computed_columns
from reelcart.operators.joins import join_dimension_salted
from reelcart.operators.ranking import top_k_per_group
from reelcart.workspace import materialize

_FINGERPRINT_BYTES = 8
_ROUTE_BYTES = 2
_BUCKETS_PER_ROUTE = 256**_ROUTE_BYTES
_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15

Positions = tuple[int, ...]


def with_fingerprint(
    docs: DataFrame, *, text: str = "text", shingle_words: int = 4
) -> DataFrame:
    """Add the SimHash ``fingerprint``: a bit is set if it is set in over half the shingle hashes.

    Only ASCII letters are lower-cased, and words are split on ASCII whitespace. Every occurrence of
    a shingle counts, and a text of fewer than ``shingle_words`` words is a single shingle. Null and
    blank texts get 0.
    """

    def fingerprint_batch(texts: pa.Array) -> tuple:
        digests = [
            _compute_simhash(content or b"", shingle_words)
            for content in texts.to_pylist()
        ]
        return (np.frombuffer(b"".join(digests), "<i8"),)

    return with_computed_columns(
        docs, col(text).cast("binary"), fingerprint_batch, "fingerprint bigint"
    )


def find_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    key_bytes: int = 3,
) -> DataFrame:
    """Return the ``key``, ``fingerprint`` and ``component_id`` of each row.

    ``component_id`` is the lowest key in the row's connected component, where edges join
    fingerprints within Hamming distance ``max_distance``. Null and blank texts are matched like any
    others. Duplicate rows are preserved. A row with a null key gets its component's id, or null if
    the component has no other key. Other columns are ignored.

    The number of candidate pairs per text grows with the corpus, to about 750 at a billion texts.
    Beyond that, set ``key_bytes`` to 4, which cuts candidates a hundredfold with the same result.
    """
    texts = docs.select(col(key).alias("id"), col(text).alias("text"))
    fingerprints = materialize(
        with_fingerprint(texts, shingle_words=shingle_words).drop("text")
    )
    clustered = cluster_fingerprints(fingerprints, max_distance, key_bytes=key_bytes)
    return clustered.withColumnRenamed("id", key)


def drop_near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options: int
) -> DataFrame:
    """Keep the row with the lowest key in each component from :func:`find_near_duplicates`.

    Null keys sort last. Ties are broken by a hash of the row, and identical rows are deduplicated.
    """
    row_hash = xxhash64(to_json(struct("*")))
    row_id = struct(isnull(key), col(key).alias("key"), row_hash).alias("id")
    rows = docs.select(row_id, struct("*").alias("row"))
    texts = rows.select("id", col("row")[text].alias("text"))
    components = find_near_duplicates(texts, key="id", **options)
    canonical_ids = materialize(
        components.filter("id = component_id").select("id").distinct()
    )
    # Exact duplicates are pruned before the only shuffle of the full rows, which the join reuses.
    cast_rows = rows.withColumn(
        "id", col("id").cast(canonical_ids.schema["id"].dataType)
    )
    distinct_rows = top_k_per_group(cast_rows, ["id"], ["id"], 1)
    return distinct_rows.join(canonical_ids, "id", "semi").select("row.*")


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    *,
    key_bytes: int = 3,
    block_size: int = 1024,
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of ``id`` and ``fingerprint``.

    Fingerprints are deduplicated before the search. ``key_bytes`` and ``block_size`` only trade
    index size against the number of candidate pairs; they do not affect the result. A bucket is
    split into blocks if it exceeds both ``block_size`` and twice the average bucket size.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"a shared byte is guaranteed only at distances from 0 to {_FINGERPRINT_BYTES - 1}"
        )
    nodes = materialize(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min("id").alias("lowest_id"), count("*").alias("count")
        )
    )
    route_by_key = choose_index_positions(_FINGERPRINT_BYTES - max_distance, key_bytes)
    routes = sorted(set(route_by_key.values()))
    masks = [
        [_byte_mask(key) for key in route_by_key if route_by_key[key] == route]
        for route in routes
    ]
    block_size = max(block_size, 2 * nodes.count() // _BUCKETS_PER_ROUTE)
    bucketed_nodes = _assign_buckets(nodes, routes, block_size)
    link_fn = partial(_link, masks=masks, max_distance=max_distance)
    forests = buckets.compare_in_cells(
        bucketed_nodes, link_fn, "node bigint, root bigint", block_size
    )

    components = buckets.with_component_ids(nodes.drop("count"), forests)
    rows = fingerprints.withColumn("node", col("fingerprint"))
    return join_dimension_salted(rows, components, "node", counts=nodes).drop("node")


def choose_index_positions(
    min_shared: int, key_bytes: int
) -> dict[Positions, Positions]:
    """Choose a small number of byte position sets so that any ``min_shared`` positions contain one.

    Each set is mapped to its route, the subset that determines which task builds its posting lists.
    """
    key_bytes = min(key_bytes, min_shared)
    position_sets = [
        set(shared) for shared in combinations(range(_FINGERPRINT_BYTES), min_shared)
    ]
    return {
        key: route
        for route, covered in _greedy_set_cover(
            position_sets, min(_ROUTE_BYTES, key_bytes)
        )
        for key, _ in _greedy_set_cover(covered, key_bytes, route)
    }


def _greedy_set_cover(
    uncovered: list[set[int]], size: int, required: Positions = ()
) -> Iterator[tuple[Positions, list[set[int]]]]:
    """Greedily yield tuples of ``size`` positions, each with the sets that it newly covers."""
    candidates = [
        key
        for key in combinations(range(_FINGERPRINT_BYTES), size)
        if set(key).issuperset(required)
    ]
    while uncovered:
        best = max(
            candidates,
            key=lambda key: sum(shared.issuperset(key) for shared in uncovered),
        )
        yield best, [shared for shared in uncovered if shared.issuperset(best)]
        uncovered = [shared for shared in uncovered if not shared.issuperset(best)]


def _assign_buckets(
    nodes: DataFrame, routes: list[Positions], block_size: int
) -> DataFrame:
    """Emit each ``node`` once per route, with its ``bucket`` and ``count``.

    ``count`` is the bucket size for buckets larger than ``block_size``, and 1 for all others.
    """

    def compute_bucket_id(route_id: int, route: Positions) -> Column:
        byte_values = (
            shiftright("node", 8 * position).bitwiseAND(255) for position in route
        )
        return route_id * _BUCKETS_PER_ROUTE + sum(
            value * 256**n for n, value in enumerate(byte_values)
        )

    bucket_ids = array(
        *(compute_bucket_id(route_id, route) for route_id, route in enumerate(routes))
    )
    postings = nodes.select(explode(bucket_ids).alias("bucket"), "node")
    # A route has 65,536 buckets regardless of corpus size, which bounds the broadcast.
    skewed_buckets = (
        postings.groupBy("bucket").count().filter(col("count") > block_size)
    )
    return postings.join(broadcast(skewed_buckets), "bucket", "left").fillna(
        {"count": 1}
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _byte_mask(positions: Positions) -> int:
    return sum(255 << 8 * position for position in positions)


def _link(
    cells: buckets.CellBatch, masks: list[list[int]], max_distance: int
) -> pa.RecordBatch:
    fingerprints = cells.rows["node"].to_numpy().view(np.uint64)
    forest = buckets.SpanningForest(cells.rows)
    for left, right in _iter_candidate_pairs(cells.rows, fingerprints, masks):
        same_bytes = fingerprints[left].view(np.uint8) == fingerprints[right].view(
            np.uint8
        )
        has_min_shared = (
            np.bitwise_count(same_bytes.view(np.uint64))
            >= _FINGERPRINT_BYTES - max_distance
        )
        left = left[has_min_shared]
        right = right[has_min_shared]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        forest.link(left[is_match], right[is_match])
    edges = pa.record_batch({"node": forest.nodes, "root": forest.roots()})
    return edges.filter(forest.nodes != forest.roots())


def _iter_candidate_pairs(
    rows: pa.RecordBatch, fingerprints: np.ndarray, masks: list[list[int]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build the posting lists for each route's ``masks`` and yield the row index pairs in them."""
    routes = rows["bucket"].to_numpy() // _BUCKETS_PER_ROUTE
    for route in np.unique(routes):
        indices = np.flatnonzero(routes == route)
        for mask in map(np.uint64, masks[route]):
            sorted_indices = indices[
                np.argsort(fingerprints[indices] & mask, kind="stable")
            ]
            entries = rows.take(sorted_indices).drop_columns("bucket")
            postings = entries.append_column(
                "bucket", pa.array(fingerprints[sorted_indices] & mask)
            )
            for left, right in _iter_pair_batches(buckets.find_cells(postings)):
                yield sorted_indices[left], sorted_indices[right]


def _iter_pair_batches(
    cells: buckets.CellBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs of all cells in batches, with at most one pair per left row."""
    sizes = cells.middle - cells.start
    cell_ids = np.repeat(np.arange(len(sizes)), sizes)
    left = np.arange(len(cell_ids)) + (cells.middle - np.cumsum(sizes))[cell_ids]
    middle = cells.middle[cell_ids]
    stop = cells.stop[cell_ids]
    right = np.where(middle < stop, middle, left + 1)
    while (in_bounds := right < stop).any():
        left = left[in_bounds]
        right = right[in_bounds]
        stop = stop[in_bounds]
        yield left, right
        right = right + 1
