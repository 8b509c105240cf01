"""Language identification with a nearest-centroid classifier and several centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Each
language's texts are clustered with spherical k-means, so that different scripts and registers get
their own centroids. The centroid with the highest cosine similarity determines the language. A text
is marked as rejected if its distance exceeds that of nearly all the language's training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    size,
    xxhash64,
)

from reelcart.llm.batches import (
    clean_text,
    to_list_array,
    lengths_to_offsets,
    iter_chunks,
    configure_executors,
    with_computed_columns,
)
from reelcart.llm.features import LOWER, CodePointBuffer, SparseRows
from reelcart.operators.rows import get_shuffle_partitions

UNDETERMINED = "und"
_HASH_BITS = 16
_NUM_FEATURES = 1 << _HASH_BITS
_MAX_NGRAM_LENGTH = 3
# Fibonacci hashing constant: 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CLUSTERING_ITERATIONS = 8
# A chunk's n-grams take many times more memory than its text. Small chunks keep them in the CPU
# cache and let the allocator reuse memory instead of requesting it from the OS each time.
_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Column ``i`` of ``centroids`` has label ``languages[i]`` and max distance ``radii[i]``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: list[float]

    def classify(self, texts: list[str]) -> Iterator[tuple[str, float, bool]]:
        """Yield each text's predicted language, cosine similarity and rejection flag."""
        vectors = _tf_idf(_count_ngrams(texts), self.idf)
        for start, stop in pairwise(vectors.offsets):
            if start == stop or not self.languages:
                yield UNDETERMINED, 0.0, True
                continue
            centroid_weights = self.centroids.take(vectors.columns[start:stop], axis=0)
            similarities = vectors.values[start:stop] @ centroid_weights
            nearest_idx = similarities.argmax()
            score = min(float(similarities[nearest_idx]), 1.0)
            yield self.languages[nearest_idx], score, 1 - score > self.radii[
                nearest_idx
            ]


def train_language_model(
    labelled_df: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    centroids_per_language: int = 4,
    texts_per_language: int = 1000,
    accepted_share: float = 0.99,
    max_languages: int = 512,
) -> LanguageModel:
    """Train a language identification model on labelled texts.

    Document frequencies are computed over all rows. Each language's centroids are fitted in a
    separate task, on at most ``texts_per_language`` distinct, untruncated texts sampled by hash.
    The language's radius is the ``accepted_share`` quantile of their cosine distances.

    The model is broadcast and takes 256 KiB per centroid, so more than ``max_languages`` distinct
    labels raise a ``ValueError``. Increase the limit as far as executor memory allows.

    Rows with a null label or no letters are ignored, and duplicate rows count once towards the
    centroids. If no usable rows remain, the model classifies every text as undetermined.
    """
    train_df = labelled_df.filter(col(label).isNotNull()).select(
        label, clean_text(text)
    )
    train_df = train_df.toDF("lang", "text")
    distinct_counts = (
        train_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(max_languages + 1)
    )
    if len(distinct_counts) > max_languages:
        raise ValueError(
            f"the column {label} names more than {max_languages} languages"
        )
    idf = _inverse_document_frequencies(train_df)

    def vectorise(texts: pa.Array) -> tuple:
        vectors = _tf_idf(_count_ngrams(texts.to_pylist()), idf)
        return tuple(
            to_list_array(array, vectors.offsets)
            for array in (vectors.columns, vectors.values)
        )

    def fit_centroids(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("draw")[:texts_per_language]
        offsets = lengths_to_offsets(pc.list_value_length(sample["grams"]).to_numpy())
        flat_arrays = (
            pc.list_flatten(sample[name]).to_numpy() for name in ("grams", "weights")
        )
        centroids, similarities = _cluster(
            SparseRows(offsets, *flat_arrays), centroids_per_language
        )
        radius = np.quantile(1 - similarities, accepted_share)
        lang = sample["lang"][0].as_py()
        centroid_rows = [
            {"lang": lang, "radius": radius, "centroid": centroid}
            for centroid in centroids
        ]
        return pa.Table.from_pylist(centroid_rows)

    sample_df = _sample_per_language(
        train_df, dict(distinct_counts), texts_per_language
    )
    output_schema = "grams array<int>, weights array<float>"
    centroid_table = (
        with_computed_columns(
            sample_df, col("text"), vectorise, output_schema, _CHUNK_SIZE
        )
        .filter(size("grams") > 0)
        .drop("text")
        .repartition(max(len(distinct_counts), 1), "lang")
        .groupBy("lang")
        .applyInArrow(
            fit_centroids, "lang string, radius double, centroid array<float>"
        )
        .toArrow()
        .sort_by("lang")
    )
    centroids = (
        pc.list_flatten(centroid_table["centroid"])
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
        .T.copy()
    )
    return LanguageModel(
        idf,
        centroids,
        centroid_table["lang"].to_pylist(),
        centroid_table["radius"].to_pylist(),
    )


def identify_language(
    docs_df: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Classify the full text and add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A rejected text is still assigned its nearest language. A text that is null or has no letters
    is rejected as ``und`` with score 0. Ties resolve to the language that sorts first.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def classify_chunk(texts: pa.Array) -> tuple:
        return tuple(zip(*broadcast_model.value.classify(texts.to_pylist())))

    output_schema = "lang_pred string, score double, rejected boolean"
    return with_computed_columns(
        docs_df, clean_text(text), classify_chunk, output_schema, _CHUNK_SIZE
    )


def _count_ngrams(texts: list[str]) -> SparseRows:
    """Count hashed character n-grams of lowercased words. A word boundary counts as a character."""
    characters = CodePointBuffer([text.lower() for text in texts])
    is_letter = characters.kinds >= LOWER
    codes = characters.codes * is_letter
    positions = np.flatnonzero(is_letter)
    prev_codes = codes.take(positions - 1)
    letter_codes = codes.take(positions)
    next_codes = codes[1:].take(positions)
    ngram_ids = np.empty((_MAX_NGRAM_LENGTH, len(positions)), np.uint32)
    hashes = np.zeros(len(positions), np.uint32)
    for ids_for_length, added_codes in zip(
        ngram_ids, (letter_codes, next_codes, prev_codes)
    ):
        hashes ^= hashes >> 15
        hashes ^= added_codes
        hashes *= _HASH_MULTIPLIER
        np.right_shift(hashes, 32 - _HASH_BITS, out=ids_for_length)
    return SparseRows.tally(
        characters.rows_of(positions), ngram_ids, len(texts), _HASH_BITS
    )


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return normalised TF-IDF vectors. Square-root TF, unlike log TF, is length-invariant."""
    weighted = counts.with_values(
        np.sqrt(counts.values) * idf.take(counts.columns)
    ).normalised()
    return weighted.with_values(weighted.values.astype(np.float32))


def _inverse_document_frequencies(df: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the document count.
        doc_counts = np.zeros(_NUM_FEATURES + 1, np.int64)
        for texts in (
            chunk
            for batch in batches
            for chunk in iter_chunks(batch["text"], _CHUNK_SIZE)
        ):
            ngram_counts = _count_ngrams(texts.to_pylist())
            np.add.at(doc_counts, ngram_counts.columns, 1)
            doc_counts[_NUM_FEATURES] += np.count_nonzero(np.diff(ngram_counts.offsets))
        yield pa.record_batch(
            {"gram": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    configure_executors(df.sparkSession)
    partial_counts_df = df.select("text").mapInArrow(
        count_partition, "gram bigint, texts bigint"
    )
    totals = (
        partial_counts_df.groupBy("gram").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(_NUM_FEATURES + 1)
    frequencies[totals["gram"].to_numpy()] = totals["texts"].to_numpy()
    return (
        1 + np.log((1 + frequencies[_NUM_FEATURES]) / (1 + frequencies[:_NUM_FEATURES]))
    ).astype(np.float32)


def _sample_per_language(
    df: DataFrame, distinct_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample each language's distinct texts with the lowest hash ``draw``, oversampling by 25%."""
    fractions = [1.25 * sample_size / max(n, 1) for n in distinct_counts.values()]
    fraction_by_lang = map_from_arrays(
        lit(list(distinct_counts)).cast("array<string>"), lit(fractions)
    )
    hashed_df = df.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    )
    sample_df = hashed_df.filter(col("draw") < fraction_by_lang[col("lang")]).distinct()
    return sample_df.repartition(get_shuffle_partitions(df.sparkSession), "draw")


def _cluster(vectors: SparseRows, n_clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``n_clusters`` centroids and each vector's cosine similarity to the nearest."""
    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(_CLUSTERING_ITERATIONS):
        sums = np.array(
            [
                vectors.combine(assignments == cluster_id, _NUM_FEATURES)
                for cluster_id in np.unique(assignments)
            ]
        )
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        similarities = np.array([vectors.dot(centroid) for centroid in centroids])
        assignments = similarities.argmax(axis=0)
    return centroids, similarities.max(axis=0)
