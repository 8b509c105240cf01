"""Near-duplicate vector detection with Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, high cosine similarity is equivalent to small Euclidean distance. Each hash table
projects the normalised vectors onto a few Gaussian directions and quantises the projections into
bins; vectors that match in every bin share a bucket. Cosine similarity is computed exactly within
each bucket, so there are no false positives.

Exact duplicates are collapsed first. The hash tables store no vectors, which are joined in only for
buckets with multiple members. A pair is counted in the first table in which it collides. Each
vector is hashed once, and large tables are searched a few per pass, so that only one pass's shuffle
files are on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelcart.llm import buckets
from reelcart.llm.batches import to_list_array, with_computed_columns
from reelcart.operators.joins import join_dimension, join_dimension_salted
from reelcart.operators.rows import union_all
from reelcart.workspace import materialize, shuffle_files_freed

# Capped because every pass rescans all vectors.
_MAX_PASSES = 6


@dataclass(frozen=True)
class StableHashFamily:
    """An LSH family of ``tables`` hashes, each with ``projections`` projections binned by ``width``."""

    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def for_cosine(
        cls, threshold: float, *, miss_rate: float = 1e-4, projections: int = 10
    ) -> StableHashFamily:
        """Size a family so a pair at ``threshold`` is missed with probability at most ``miss_rate``.

        More similar pairs are missed less often. At 0.98, each extra projection cuts random
        collisions between unrelated vectors to about a quarter and requires 20% more tables.
        """
        width_ratio = 5
        collision_prob = math.erf(width_ratio / math.sqrt(2))
        collision_prob -= (
            math.sqrt(2 / math.pi) / width_ratio * (1 - math.exp(-(width_ratio**2) / 2))
        )
        tables = math.ceil(
            math.log(miss_rate) / math.log1p(-(collision_prob**projections))
        )
        return cls(tables, projections, width_ratio * math.sqrt(2 - 2 * threshold))

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hash code of each row of ``vectors`` in each table."""
        directions, offsets, multipliers = _sample_hash_params(self, vectors.shape[1])
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        bins = np.floor(unit_vectors @ directions + offsets).astype(np.int64)
        return (
            bins.reshape(-1, self.tables, self.projections) @ multipliers >> 32
        ).astype(np.int32)


@lru_cache(maxsize=4)
def _sample_hash_params(
    family: StableHashFamily, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng([family.seed, dimensions])
    n_directions = family.tables * family.projections
    directions = rng.standard_normal((dimensions, n_directions)) / family.width
    return (
        directions,
        rng.random(n_directions),
        rng.integers(1 << 63, size=family.projections),
    )


def find_near_duplicate_vectors(
    rows: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    threshold: float = 0.98,
    family: StableHashFamily | None = None,
    block_size: int = 512,
    postings_per_pass: int = 1 << 26,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row with its ``key``, ``n_links`` (the number of other rows directly
    linked to it), ``component_id`` (the minimum key in its connected component) and ``kept``
    (whether that is its own key).

    Only vectors of the same dimension are compared. If ``within`` is set, rows must also have the
    same non-null value in that column. Vectors that are null, empty or zero, or contain a null or
    non-finite element, are never linked. Duplicate rows link to each other and are all returned.
    A row with a null key gets its component's id, or null if the component has no other key.
    Other columns are ignored.

    ``block_size`` bounds memory per task. Each pass searches as many hash tables as fit in
    ``postings_per_pass``, but at least a sixth of them. Neither setting affects the result.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    family = family or StableHashFamily.for_cosine(threshold)
    vectors = _with_digest(rows, key, vector, within)
    distinct_vectors = (
        vectors.filter(col("digest").isNotNull())
        .groupBy("digest", "scope", "vector")
        .agg(F.min("id").alias("lowest_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    with shuffle_files_freed(rows.sparkSession):
        hashed = materialize(_with_hash_codes(distinct_vectors, family))
        tables_in_budget = min(
            postings_per_pass // max(hashed.count(), 1), family.tables
        )
        tables_per_pass = max(tables_in_budget, math.ceil(family.tables / _MAX_PASSES))
        edges = union_all(
            _search_tables(
                hashed, first_table, tables_per_pass, family, threshold, block_size
            )
            for first_table in range(0, family.tables, tables_per_pass)
        )

    nodes = hashed.drop("vector", "space", "codes")
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = buckets.with_component_ids(nodes, edges).join(
        link_counts, "node", "left"
    )
    digest_counts = nodes.select("digest", col("copies").alias("count"))
    result = join_dimension_salted(
        vectors.select("id", "digest"),
        components,
        "digest",
        "left",
        counts=digest_counts,
    )
    component_id = coalesce("component_id", "id")
    return result.select(
        col("id").alias(key),
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _with_digest(
    rows: DataFrame, key: str, vector: str, within: str | None
) -> DataFrame:
    """Add a 128-bit ``digest`` to each valid vector, shared by exact duplicates in the same scope."""
    vectors = rows.select(key, vector, within or lit(0)).toDF("id", "vector", "scope")
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = col("scope").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    hashes = (xxhash64(lit(seed), "scope", "vector") for seed in range(2))
    return vectors.withColumn("digest", when(is_valid, struct(*hashes)))


def _with_hash_codes(nodes: DataFrame, family: StableHashFamily) -> DataFrame:
    """Add ``codes`` (one per hash table) and ``space``, a blocking key of scope and dimension."""

    def compute_codes(vectors: pa.ListArray) -> tuple:
        lengths = pc.list_value_length(vectors).to_numpy()
        codes = np.empty((len(vectors), family.tables), np.int32)
        for length in np.unique(lengths):
            codes[lengths == length] = family.codes(
                _to_scaled_matrix(vectors.filter(lengths == length))
            )
        return (
            to_list_array(codes.ravel(), np.arange(len(vectors) + 1) * family.tables),
        )

    hashed = with_computed_columns(
        nodes, col("vector"), compute_codes, "codes array<int>"
    )
    return hashed.withColumn("space", xxhash64("scope", F.size("vector")))


def _search_tables(
    hashed: DataFrame,
    first_table: int,
    n_tables: int,
    family: StableHashFamily,
    threshold: float,
    block_size: int,
) -> DataFrame:
    """Materialize the links that first collide in the ``n_tables`` tables from ``first_table`` on."""
    codes = posexplode(F.slice("codes", first_table + 1, n_tables)).alias(
        "table", "code"
    )
    exploded = hashed.select("node", "space", codes).withColumn(
        "table", col("table") + first_table
    )
    postings = exploded.select(
        xxhash64("space", "table", "code").alias("bucket"), "node", "table"
    )
    members = buckets.drop_singleton_buckets(postings)
    members = join_dimension(members, hashed.select("node", "vector", "copies"), "node")
    link_fn = partial(_link, family=family, threshold=threshold)
    schema = "node bigint, root bigint, links bigint"
    return materialize(buckets.compare_in_cells(members, link_fn, schema, block_size))


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors of equal dimension, scaled by powers of two so that squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _link(
    cells: buckets.CellBatch, family: StableHashFamily, threshold: float
) -> pa.RecordBatch:
    table_ids, copies = (cells.rows[name].to_numpy() for name in ("table", "copies"))
    forest = buckets.SpanningForest(cells.rows)
    link_counts = np.zeros(len(forest.nodes), np.int64)
    for cell_rows, split in _group_cells_by_shape(cells):
        row_indices = cell_rows.ravel()
        matrix = _to_scaled_matrix(cells.rows["vector"].take(row_indices))
        left, right = _find_similar_pairs(
            matrix.reshape(*cell_rows.shape, -1), split, threshold
        )
        if len(left):
            new_pairs = _drop_seen_pairs(
                left, right, matrix, table_ids[row_indices], family
            )
            left, right = (row_indices[side] for side in new_pairs)
            np.add.at(link_counts, forest.node_of_row[left], copies[right])
            np.add.at(link_counts, forest.node_of_row[right], copies[left])
            forest.link(left, right)
    edges = pa.record_batch(
        {"node": forest.nodes, "root": forest.roots(), "links": link_counts}
    )
    return edges.filter(link_counts > 0)


def _group_cells_by_shape(cells: buckets.CellBatch) -> Iterator[tuple[np.ndarray, int]]:
    """For each cell shape, yield a matrix of row indices (one row per cell) and the split offset."""
    dimensions = pc.list_value_length(cells.rows["vector"]).to_numpy()[cells.start]
    shapes = np.column_stack(
        [cells.stop - cells.start, cells.middle - cells.start, dimensions]
    )
    unique_shapes, shape_ids = np.unique(shapes, axis=0, return_inverse=True)
    for shape_id, (size, split, _) in enumerate(unique_shapes):
        yield cells.start[shape_ids.ravel() == shape_id, None] + np.arange(size), split


def _find_similar_pairs(
    cell_vectors: np.ndarray, split: int, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the row pairs in each cell whose cosine similarity is at least ``threshold``.

    Rows before ``split`` are compared with the remaining rows, or with each other if none remain.
    The returned indices refer to the rows of ``cell_vectors`` flattened across all cells.
    """
    size = cell_vectors.shape[1]
    right_start = split % size
    norms = np.linalg.norm(cell_vectors, axis=2)
    products = cell_vectors[:, :split] @ cell_vectors[:, right_start:].swapaxes(1, 2)
    is_similar = (
        products / (norms[:, :split, None] * norms[:, None, right_start:]) >= threshold
    )
    cell, left, right = np.nonzero(
        is_similar if right_start else np.triu(is_similar, 1)
    )
    return cell * size + left, cell * size + right_start + right


def _drop_seen_pairs(
    left: np.ndarray,
    right: np.ndarray,
    matrix: np.ndarray,
    table_ids: np.ndarray,
    family: StableHashFamily,
) -> tuple[np.ndarray, ...]:
    """Drop row pairs that already collided in an earlier hash table."""
    is_paired = np.zeros(len(matrix), bool)
    is_paired[left] = is_paired[right] = True
    codes = np.zeros((family.tables, len(matrix)), np.int32)
    codes[:, is_paired] = family.codes(matrix[is_paired]).T
    for table_id, table_codes in enumerate(codes[: table_ids.max()]):
        earlier_codes = np.where(
            table_id < table_ids, table_codes, np.arange(len(matrix))
        )
        is_unseen = earlier_codes[left] != earlier_codes[right]
        left, right = left[is_unseen], right[is_unseen]
        if not len(left):
            break
    return left, right
