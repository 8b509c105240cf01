"""Score texts with an unpruned n-gram language model trained on a full corpus.

The model is a directory of size-bounded Elias-Fano trie shards (see ``ngram_trie``), whose number
scales with the corpus. Neither the driver nor any task loads the whole model. For scoring, each
token is routed with its context to the shard that holds its n-grams (see ``ngram_model``), and the
per-shard partial sums are aggregated by document.

A token is either a word or the end-of-text marker. Words are split on ASCII whitespace, and only
A to Z are lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, nullif

from reelcart import storage
from reelcart.llm import ngram_trie, parcels
from reelcart.llm.batches import configure_executors
from reelcart.llm.ngram_model import (
    BOUNDARY_ID,
    STEPS_PER_DECADE,
    NgramModel,
    Prior,
    hash_columns,
    hash_words,
)
from reelcart.llm.parcels import Batches, repartition_round_robin
from reelcart.llm.words import rebatch_by_size, split_words
from reelcart.operators.rows import get_shuffle_partitions
from reelcart.workspace import (
    materialize,
    new_scratch_path,
    scratch_scope,
    shuffle_files_freed,
)

BASE_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

_HEADER_FILE = "model.npz"
_COUNTED = "target bigint, grams binary, counts binary"
_ASKED = "target bigint, slice bigint, grams binary, keys binary, sizes binary"
_ANSWERED = "target bigint, keys binary, figures binary"
_SUMS = "key bigint, n_tokens bigint, n_known bigint, base_score double, steps bigint"
_NULL_KEY = -(2**63)
# Per batch, a slice is capped at twice the mean tokens per shard, or at this value if larger.
_FEW_TOKENS = 64
# Number of partial sums a task buffers before aggregating and emitting them.
_HELD_SUMS = 1 << 20


class _PartialSums(NamedTuple):
    """Partial aggregates over a subset of the tokens of each ``key``."""

    key: np.ndarray
    n_tokens: np.ndarray
    n_known: np.ndarray
    base_score: np.ndarray
    steps: np.ndarray


def train_ngram_model(
    docs: DataFrame,
    *,
    text: str = "text",
    order: int = 3,
    prior: Prior = Prior(),
    common_words: int = 1 << 20,
    tokens_per_shard: int = 1 << 20,
    model_dir: str | None = None,
) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens and write the trie shards to ``model_dir``.

    Use :func:`load_ngram_model` to reload the model. Without ``model_dir``, it only lasts for the
    lifetime of the application. Only the ``common_words`` most frequent words are broadcast, at
    20 bytes each; words tied on count are all included or all excluded. ``tokens_per_shard`` bounds
    task memory and does not affect scores.

    Null text is treated as empty and yields only the end-of-text token. Rows are not deduplicated
    and texts are never truncated. Empty input produces a model that scores every text as 0.
    """
    if order < 2 or tokens_per_shard < 1:
        raise ValueError("order must be at least 2, and tokens_per_shard positive")
    spark = docs.sparkSession
    configure_executors(spark)
    model_path = storage.qualify_path(
        spark, model_dir or new_scratch_path(spark, "ngrams")
    )
    if storage.list_names(spark, model_path):
        raise FileExistsError(f"{model_path} is not empty")
    texts = docs.select(_text_as_binary(text))
    with shuffle_files_freed(spark):
        n_tokens, *vocabulary = _build_vocabulary(texts, common_words)
        parallelism = spark.sparkContext.defaultParallelism
        n_shards = max(math.ceil(n_tokens / tokens_per_shard), parallelism)
        model = NgramModel(model_path, order, n_shards, prior, n_tokens, *vocabulary)
        shared = spark.sparkContext.broadcast(model)
        # Pre-aggregate by full n-gram so a shard receives each only once, even for hot suffixes.
        partial_counts = texts.mapInArrow(partial(_count_ngrams, shared), _COUNTED)
        merged_counts = parcels.map_target_groups(
            repartition_round_robin(partial_counts),
            partial(_merge_counts, shared),
            _COUNTED,
        )
        # Add an empty row per shard so that shards without n-grams are still written.
        placeholders = spark.range(n_shards, numPartitions=1).select(
            "id", lit(b""), lit(b"")
        )
        partitioned = repartition_round_robin(merged_counts.union(placeholders))
        shard_sizes = parcels.map_target_groups(
            partitioned, partial(_write_shard, shared), "n_bytes bigint"
        )
        shard_sizes.write.format("noop").mode("append").save()
    if model_dir:
        storage.write_bytes(
            spark, storage.join_path(model_path, _HEADER_FILE), model.header()
        )
    return model


def load_ngram_model(spark: SparkSession, model_dir: str) -> NgramModel:
    """Load a model that was trained in or copied to ``model_dir``.

    The header is written last, so an interrupted training run results in ``FileNotFoundError``.
    """
    model_path = storage.qualify_path(spark, model_dir)
    header_path = storage.join_path(model_path, _HEADER_FILE)
    if not storage.is_file(spark, header_path):
        raise FileNotFoundError(f"there is no finished n-gram model in {model_dir}")
    return NgramModel.from_header(model_path, storage.read_bytes(spark, header_path))


def score_texts(
    docs: DataFrame, model: NgramModel, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the log10 probability of the text for each integer ``key``, as ``score``.

    ``base_score`` is the unigram log10 probability. ``n_tokens`` is the token count, and
    ``n_known`` the number of those tokens seen in training. Quantisation error is at most 1/32 per
    token, and scores never exceed 0.

    Rows with the same key, including null, are parts of one document and their metrics are summed.
    Null text is treated as empty, texts are never truncated, and other columns are ignored.
    """
    spark = docs.sparkSession
    configure_executors(spark)
    shared = spark.sparkContext.broadcast(model)
    key_col = coalesce(col(key).cast("bigint"), lit(_NULL_KEY)).alias("key")
    requests = docs.select(key_col, _text_as_binary(text)).mapInArrow(
        partial(_build_lookup_requests, shared), _ASKED
    )
    partitioned = repartition_round_robin(
        requests, col("target") + col("slice")
    ).sortWithinPartitions("target")
    responses = partitioned.mapInArrow(
        partial(_answer, shared, get_shuffle_partitions(spark)), _ANSWERED
    )
    partial_sums = repartition_round_robin(responses).mapInArrow(
        _unpack_lookup_responses, _SUMS
    )
    return partial_sums.groupBy(nullif("key", lit(_NULL_KEY)).alias(key)).agg(
        *(F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score")),
        (least(F.sum("steps"), lit(0)) / STEPS_PER_DECADE).alias("score"),
    )


def _text_as_binary(text: str) -> Column:
    return coalesce(col(text), lit("")).cast("binary").alias("text")


def _build_vocabulary(texts: DataFrame, common_words: int) -> tuple:
    """Return total and distinct token counts, then the common words' hashes, ids and counts."""
    with scratch_scope(texts.sparkSession):
        partial_counts = texts.mapInArrow(_count_words, "hash bigint, n bigint")
        word_counts = materialize(
            partial_counts.groupBy("hash").agg(F.sum("n").alias("n"))
        )
        # Safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
        histogram = (
            word_counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
        )
        counts, n_words = (column.to_numpy() for column in histogram.columns)
        count_cutoff = int(counts[np.cumsum(n_words) > common_words].max(initial=0))
        common = word_counts.filter(
            (col("n") > count_cutoff) | (col("hash") == BOUNDARY_ID)
        ).toArrow()
    totals = int(counts @ n_words), int(n_words.sum())
    common = (
        common.sort_by("hash")
        if len(common)
        else pa.table({"hash": [BOUNDARY_ID], "n": [0]})
    )
    hashes, counts = (column.to_numpy() for column in common.columns)
    rank_order = np.lexsort((-counts, hashes != BOUNDARY_ID))
    return *totals, hashes, np.argsort(rank_order).astype(np.int32), counts[rank_order]


def _count_words(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches):
        words = split_words(batch["text"])
        counts = np.append(len(batch), np.bincount(words.numbers))
        yield pa.record_batch(
            {"hash": np.append(BOUNDARY_ID, hash_words(words)), "n": counts}
        )


def _count_ngrams(shared: Broadcast, batches: Batches) -> Batches:
    model = shared.value
    for batch in rebatch_by_size(batches):
        grams = model.grams(split_words(batch["text"]))
        grams, counts = _merge_duplicate_ngrams(
            grams, np.ones(grams.shape[1], np.int64)
        )
        yield _pack_counts(
            (hash_columns(grams) % model.n_shards).view(np.int64), grams, counts
        )


def _merge_counts(shared: Broadcast, _: int, batches: Batches) -> Batches:
    model = shared.value
    grams, counts = _merge_duplicate_ngrams(*_unpack_counts(batches, model.order))
    yield _pack_counts(model.shards(grams), grams, counts)


def _write_shard(shared: Broadcast, shard: int, batches: Batches) -> Batches:
    model = shared.value
    vocabulary, levels = ngram_trie.build_levels(*_unpack_counts(batches, model.order))
    content = ngram_trie.serialize(
        vocabulary, levels, [*model.node_steps(vocabulary, levels)]
    )
    storage.TaskFolder(model.folder).write(f"{shard}.trie", content)
    yield pa.record_batch({"n_bytes": [len(content)]})


def _merge_duplicate_ngrams(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum the counts of duplicate n-grams by sorting on a hash. Collisions stay unmerged."""
    order = parcels.stable_argsort((hash_columns(grams) >> 24).view(np.int64))
    grams = grams.take(order, axis=1)
    run_starts = parcels.run_bounds(*grams)[:-1]
    return grams.take(run_starts, axis=1), np.add.reduceat(counts[order], run_starts)


def _pack_counts(
    targets: np.ndarray, grams: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    order = parcels.stable_argsort(targets)
    targets = targets[order]
    grams = grams.take(order, axis=1)
    counts = counts[order]
    bounds = parcels.run_bounds(targets)
    packed = {
        "grams": _pack_matrix(grams, bounds),
        "counts": parcels.pack_varints(counts, bounds),
    }
    return pa.record_batch({"target": targets[bounds[:-1]], **packed})


def _unpack_counts(batches: Batches, order: int) -> tuple[np.ndarray, np.ndarray]:
    rows = pa.concat_batches(list(batches))
    return (
        _unpack_matrix(rows["grams"], order),
        parcels.unpack_varints(rows["counts"])[0],
    )


def _pack_matrix(matrix: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return parcels.pack_varints(matrix.T.ravel(), bounds * len(matrix))


def _unpack_matrix(packed: pa.Array, height: int) -> np.ndarray:
    return np.ascontiguousarray(parcels.unpack_varints(packed)[0].reshape(-1, height).T)


def _build_lookup_requests(shared: Broadcast, batches: Batches) -> Batches:
    """Route each token to its shard, splitting requests for hot shards into slices to limit skew."""
    model = shared.value
    for batch in rebatch_by_size(batches):
        words = split_words(batch["text"])
        grams = model.grams(words)
        shards = model.shards(grams)
        order = parcels.stable_argsort(shards)
        keys = np.repeat(batch["key"].to_numpy(), np.diff(words.bounds) + 1)
        grams = grams.take(order, axis=1)
        shards = shards[order]
        keys = keys[order]

        shard_bounds = parcels.run_bounds(shards)
        index_in_shard = np.arange(len(shards)) - np.repeat(
            shard_bounds[:-1], np.diff(shard_bounds)
        )
        slices = index_in_shard // max(2 * len(shards) // model.n_shards, _FEW_TOKENS)
        slice_bounds = parcels.run_bounds(shards, slices)
        doc_bounds = parcels.run_bounds(shards, slices, keys)
        slice_doc_bounds = np.searchsorted(doc_bounds, slice_bounds)
        yield pa.record_batch(
            {
                "target": shards[slice_bounds[:-1]],
                "slice": slices[slice_bounds[:-1]],
                "grams": _pack_matrix(grams, slice_bounds),
                "keys": parcels.pack_varints(keys[doc_bounds[:-1]], slice_doc_bounds),
                "sizes": parcels.pack_varints(np.diff(doc_bounds), slice_doc_bounds),
            }
        )


def _answer(shared: Broadcast, n_targets: int, batches: Batches) -> Batches:
    """Look up the requested tokens and hash-partition the partial sums by document key."""
    shard_sums = (
        _score_in_shard(shared.value, *group)
        for group in parcels.groups(batches, "target")
    )
    for sums in _sum_by_key(chain.from_iterable(shard_sums)):
        targets = (hash_columns([sums.key]) % n_targets).view(np.int64)
        order = parcels.stable_argsort(targets)
        keys, n_tokens, n_known, base_score, steps = (column[order] for column in sums)
        metrics = np.stack([n_tokens, n_known, (-base_score).view(np.int64), -steps])
        bounds = parcels.run_bounds(targets[order])
        packed = {
            "keys": parcels.pack_deltas(keys, bounds),
            "figures": _pack_matrix(metrics, bounds),
        }
        yield pa.record_batch({"target": targets[order[bounds[:-1]]], **packed})


def _unpack_lookup_responses(batches: Batches) -> Batches:
    def unpack_batch(batch: pa.RecordBatch) -> _PartialSums:
        keys, _ = parcels.unpack_deltas(batch["keys"])
        n_tokens, n_known, base_bits, steps = _unpack_matrix(batch["figures"], 4)
        return _PartialSums(
            keys, n_tokens, n_known, -base_bits.view(np.float64), -steps
        )

    return (
        pa.record_batch(sums._asdict())
        for sums in _sum_by_key(map(unpack_batch, batches))
    )


def _score_in_shard(
    model: NgramModel, shard: int, batches: Batches
) -> Iterator[_PartialSums]:
    trie = ngram_trie.Trie(storage.TaskFolder(model.folder).map(f"{shard}.trie"))
    for batch in batches:
        grams = _unpack_matrix(batch["grams"], model.order)
        matches = trie.match(grams)
        counts = model.word_counts(grams[0], matches.counts)
        base_scores = np.log10(model.base_probabilities(counts))
        token_metrics = (
            np.minimum(counts, 1),
            base_scores,
            model.token_steps(grams[0], matches),
        )
        keys, sizes = (
            parcels.unpack_varints(batch[name])[0] for name in ("keys", "sizes")
        )
        doc_starts = np.cumsum(sizes) - sizes
        yield _PartialSums(
            keys,
            sizes,
            *(np.add.reduceat(values, doc_starts) for values in token_metrics),
        )


def _sum_by_key(parts: Iterator[_PartialSums]) -> Iterator[_PartialSums]:
    for first in parts:
        buffered = [first]
        while sum(len(part.key) for part in buffered) < _HELD_SUMS and (
            next_part := next(parts, None)
        ):
            buffered.append(next_part)
        keys, *metrics = map(np.concatenate, zip(*buffered))
        order = parcels.stable_argsort(keys)
        run_starts = parcels.run_bounds(keys[order])[:-1]
        yield _PartialSums(
            keys[order[run_starts]],
            *(np.add.reduceat(x[order], run_starts) for x in metrics),
        )
