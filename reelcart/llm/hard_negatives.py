"""Hard negative mining: (anchor, positive, negative) triplets for training an embedding model.

A hard negative scores nearly as high against the anchor as the positive does, but not so high that
it is likely to be mislabelled. The search is exact and covers all rows. Rows are hash-partitioned
by key into blocks of bounded size, so frequent labels and duplicate vectors cause no skew. Each
task builds a tree for one block (see ``gnat``), queries it with one block of anchors and emits only
the top-k results of each query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    log,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from reelcart.llm import gnat
from reelcart.llm.batches import configure_executors
from reelcart.operators.ranking import top_k_per_group
from reelcart.operators.rows import get_shuffle_partitions, union_all
from reelcart.workspace import materialize

# Below this squared norm, every inner product fits in a 64-bit integer.
_LONGEST_SQUARE = 2.0**63 * (1 - 1e-9)
# Per-row overhead added to the number of vector elements when sizing a block.
_ROW_VALUES = 16
_ROWS_WORTH_A_TASK = 1024
_ANCHORS_PER_SEARCH = 1024
_CELL = ("row_block", "anchor_block")


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    n_positives: int = 5,
    n_negatives: int = 3,
    window: tuple[float, float] = (0.5, 0.95),
    block_values: int = 1 << 22,
) -> DataFrame:
    """Return the hardest negatives, with their ``rank``, for each (anchor, positive) pair.

    Each vector element ``x`` is quantized to ``floor(scale * x)``, and a row's score is its exact
    inner product with the anchor. The positives are the top ``n_positives`` other rows with the
    anchor's label. A positive's negatives are the top ``n_negatives`` rows with a different label
    whose score lies within ``window`` times the positive's score, inclusive. Ties are broken by
    the lower integer key.

    Rows are excluded if their key, label, vector or any element is null, if an element is not
    finite, or if their scores could overflow 64 bits. Shorter and empty vectors are zero-padded.
    Rows are deduplicated by key, keeping the one with the lowest label and vector. Other columns
    are ignored, and input without anchors returns no rows. ``block_values`` bounds the number of
    vector elements per task and does not affect the result.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= window[0] <= window[1] <= 1:
        raise ValueError(
            "the counts must be positive, and the window lie between 0 and 1"
        )
    configure_executors(rows.sparkSession)
    renamed = rows.select(key, label, vector, is_anchor).toDF(
        "id", "label", "vector", "is_anchor"
    )
    points = materialize(_quantize_vectors(renamed, scale))
    plans = _plan_blocks_by_width(points, block_values)
    anchors = points.filter("is_anchor")

    unbounded_window = _window_struct(
        lit(0), lit(0), lit(gnat.LOWEST_SCORE), lit(gnat.HIGHEST_SCORE)
    )
    positives = _search_top_k(
        plans, anchors.withColumn("windows", array(unbounded_window)), n_positives, True
    )
    min_score, max_score = (col("score") * lit(Decimal(str(ratio))) for ratio in window)
    negative_window = _window_struct(
        col("found_id"), col("score"), ceil(min_score), floor(max_score)
    )
    windows = positives.groupBy("id").agg(
        collect_list(negative_window).alias("windows")
    )

    return _search_top_k(plans, anchors.join(windows, "id"), n_negatives, False).select(
        col("id").alias("anchor_id"),
        "positive_id",
        col("place").alias("rank"),
        col("found_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _quantize_vectors(rows: DataFrame, scale: int) -> DataFrame:
    scaled = transform("vector", lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    quantized = transform(scaled, lambda x: floor(x))
    point = struct("label", quantized.alias("vector"), "is_anchor")
    return (
        rows.filter(
            isnotnull("id")
            & isnotnull("label")
            & (squared_norm_bound < _LONGEST_SQUARE)
        )
        .groupBy(col("id").cast("bigint").alias("id"))
        .agg(F.min(point).alias("point"))
        .select("id", "point.*")
        .withColumn("label", col("label").cast("string"))
    )


def _window_struct(*fields: Column) -> Column:
    schema = "positive_id bigint, positive_score bigint, lowest bigint, highest bigint"
    return struct(*fields).cast(f"struct<{schema}>")


def _search_top_k(
    plans: list[_BlockPlan], anchors: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` points in each of the anchors' ``windows``, ranked in ``place``."""
    candidates = union_all(plan.search(anchors, k, same_label) for plan in plans)
    return top_k_per_group(
        candidates, ["id", "positive_id"], [desc("score"), "found_id"], k
    )


def _plan_blocks_by_width(points: DataFrame, block_values: int) -> list[_BlockPlan]:
    """Plan blocks per vector width bucket, so a few very wide vectors don't shrink other blocks."""
    # One bucket per power of four, so there are at most sixteen.
    width_bucket = ceil(log(4.0, size("vector") + _ROW_VALUES))
    aggregates = F.count("*"), F.max(size("vector")), count_if("is_anchor")
    bucket_stats = points.groupBy(width_bucket).agg(*aggregates).collect() or [
        (0, 0, 0, 0)
    ]
    n_anchors = sum(count for *_, count in bucket_stats)
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    plans = []
    for bucket_id, n_rows, width, _ in bucket_stats:
        rows_per_block = max(block_values // (width + _ROW_VALUES), 1)
        n_row_blocks = max(
            math.ceil(n_rows / rows_per_block),
            min(parallelism, n_rows // _ROWS_WORTH_A_TASK),
            1,
        )
        block_counts = dict(
            zip(_CELL, (n_row_blocks, max(math.ceil(n_anchors / rows_per_block), 1)))
        )
        plans.append(
            _BlockPlan(points.filter(width_bucket == bucket_id), width, block_counts)
        )
    return plans


@dataclass(frozen=True)
class _BlockPlan:
    """Points with up to ``width`` dimensions, and the number of row blocks and anchor blocks."""

    points: DataFrame
    width: int
    counts: dict[str, int]

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` points per block in each of the anchors' ``windows``."""
        anchors = anchors.withColumn("vector", F.slice("vector", 1, self.width))
        cells = self._cells(self.points, *_CELL).cogroup(
            self._cells(anchors, *reversed(_CELL))
        )
        return cells.applyInArrow(
            lambda points, cell_anchors: _search_cell(
                points, cell_anchors, k, same_label
            ),
            "id bigint, positive_id bigint, positive_score bigint, found_id bigint, score bigint",
        )

    def _cells(self, rows: DataFrame, block_col: str, other: str) -> GroupedData:
        """Hash each row to one ``block_col`` block and replicate it across all ``other`` blocks."""
        # Both sides of the cogroup derive from one DataFrame, so alias the columns to give them
        # distinct expression IDs.
        replicated = rows.select(
            *(col(name).alias(name) for name in rows.columns if name != "is_anchor"),
            pmod(xxhash64("id"), lit(self.counts[block_col]))
            .cast("int")
            .alias(block_col),
            explode(sequence(lit(0), lit(self.counts[other] - 1))).alias(other),
        )
        return replicated.repartition(
            get_shuffle_partitions(rows.sparkSession), *_CELL
        ).groupBy(*_CELL)


def _search_cell(
    points: pa.Table, anchors: pa.Table, k: int, same_label: bool
) -> pa.Table:
    points = points.sort_by("id")
    point_ids = points["id"].to_numpy()
    labels = points["label"].combine_chunks().dictionary_encode()
    point_labels = labels.indices.to_numpy()
    tree = gnat.GnatTree(_to_padded_matrix(points["vector"]))

    def search_batch(anchor_batch: pa.Table) -> pa.Table:
        anchor_ids = anchor_batch["id"].to_numpy()
        anchor_labels = (
            pc.index_in(anchor_batch["label"], labels.dictionary)
            .fill_null(-1)
            .to_numpy()
        )

        def is_eligible(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
            labels_match = anchor_labels[queries, None] == point_labels[rows]
            return (
                labels_match & (anchor_ids[queries, None] != point_ids[rows])
                if same_label
                else ~labels_match
            )

        windows = anchor_batch["windows"].combine_chunks()
        anchor_indices = np.repeat(
            np.arange(len(windows)), windows.value_lengths().to_numpy()
        )
        positive_ids, positive_scores, *bounds = (
            f.to_numpy() for f in windows.flatten().flatten()
        )
        queries = _to_padded_matrix(anchor_batch["vector"], tree.vectors.shape[1])
        window, row, score = tree.search(
            queries, gnat.RangeQueries(anchor_indices, *bounds), k, is_eligible
        )
        return pa.table(
            {
                "id": anchor_ids[anchor_indices[window]],
                "positive_id": positive_ids[window],
                "positive_score": positive_scores[window],
                "found_id": point_ids[row],
                "score": score,
            }
        )

    starts = range(0, max(len(anchors), 1), _ANCHORS_PER_SEARCH)
    return pa.concat_tables(
        search_batch(anchors.slice(start, _ANCHORS_PER_SEARCH)) for start in starts
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``width`` (by default, the longest vector's)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    mask = np.arange(max(lengths.max(initial=0), width or 0)) < lengths[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return matrix[:, :width]
