"""Text quality scoring by ordinal regression on hashed features, and filtering by tail probability.

The features of a text are its words and their stems, its token shapes (``Aa,`` or ``A!!``) and the
number of consecutive repeated words. Each feature is weighted by the square root of its relative
frequency in the text, so that scores are comparable between long and short texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from reelcart.llm.batches import (
    clean_text,
    to_list_array,
    lengths_to_offsets,
    with_computed_columns,
)
from reelcart.llm.features import (
    SPACE,
    SYMBOL,
    CodePointBuffer,
    SparseRows,
    hash_spans,
    find_spans,
)
from reelcart.llm.ordinal import fit_ordinal, tail_probabilities

_HASH_BITS = 20
_NUM_FEATURES = 1 << _HASH_BITS
_STEM_LENGTHS = (5, 7)

# A feature must occur in this many rated texts to get a weight. The prior on that weight starts
# narrow and widens with the lower confidence bound of the feature's log odds ratio between grades.
_MIN_DOC_FREQUENCY = 3
_BASE_PRIOR_STD = 4.0
_PRIOR_STD_PER_LOG_ODDS = 12.0
_STANDARD_ERRORS = 1.5


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features, the ascending ``grades``, and the thresholds between them."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    grade: str = "grade",
    max_documents: int = 5_000,
) -> QualityModel:
    """Fit a model on the full text of at most ``max_documents`` rated documents.

    Documents are sampled by a hash of their key. Grades are numeric, and higher is better. Ratings
    with a null key or grade, or with no matching document, are ignored. Duplicate keys resolve to
    the lowest grade and to the first text in sort order. Null text is treated as empty. If all
    grades are equal, the model predicts that grade for every text.
    """
    texts = docs.select(col(key).alias("id"), clean_text(text).alias("text"))
    sampled_ratings = (
        ratings.select(col(key).alias("id"), col(grade).cast("double").alias("grade"))
        .dropna()
        .groupBy("id")
        .agg(F.min("grade").alias("grade"))
        .join(texts.select("id").distinct(), "id")
        .orderBy(xxhash64("id"), "id")
        .limit(max_documents)
    )
    rated_docs = (
        texts.join(broadcast(sampled_ratings), "id")
        .groupBy("id", "grade")
        .agg(F.min("text").alias("text"))
    )

    def vectorise(batch: pa.Array) -> tuple:
        rows = text_features(batch.to_pylist())
        return to_list_array(rows.columns, rows.offsets), to_list_array(
            rows.values, rows.offsets
        )

    output_schema = "features array<int>, shares array<float>"
    sample = (
        with_computed_columns(rated_docs, col("text"), vectorise, output_schema)
        .drop("text")
        .toArrow()
    )
    sample = sample.sort_by("id")
    offsets = lengths_to_offsets(pc.list_value_length(sample["features"]).to_numpy())
    flat_arrays = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("features", "shares")
    )
    return fit_quality_model(
        SparseRows(offsets, *flat_arrays), sample["grade"].to_numpy()
    )


def fit_quality_model(features: SparseRows, ratings: np.ndarray) -> QualityModel:
    """Fit a model on the output of :func:`text_features` and one grade per text."""
    grades, levels = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return QualityModel(np.zeros(_NUM_FEATURES, np.float32), np.zeros(0), grades)
    weights, thresholds = fit_ordinal(
        features, levels, _feature_prior_scales(features, levels)
    )
    return QualityModel(weights.astype(np.float32), thresholds, grades)


def grade_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float,
    *,
    text: str = "text",
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (P(grade >= ``min_grade``)) and ``kept``.

    ``kept`` is true if that probability is at least ``min_probability``. Null and blank texts get
    the lowest grade and are never kept. A model trained on no ratings keeps all other texts, with a
    null grade and probability 1. Rows are scored independently, so duplicates get the same result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> tuple:
        fitted_model = broadcast_model.value
        features = text_features(texts.to_pylist())
        has_text = np.diff(features.offsets) > 0
        if not len(fitted_model.grades):
            return [None] * len(texts), has_text.astype(float), has_text
        tail_probs = tail_probabilities(
            features.dot(fitted_model.weights), fitted_model.thresholds
        )
        tail_probs[~has_text, 1:] = 0
        expected_grade = tail_probs @ np.diff(fitted_model.grades, prepend=0)
        pass_prob = (
            tail_probs[:, fitted_model.grades >= min_grade].max(axis=1, initial=0)
            * has_text
        )
        return expected_grade, pass_prob, has_text & (pass_prob >= min_probability)

    output_schema = "expected_grade double, tail_probability double, kept boolean"
    return with_computed_columns(docs, clean_text(text), score_batch, output_schema)


def text_features(texts: list[str]) -> SparseRows:
    """Return an L2-normalised row of hashed features per text. Blank texts get an empty row."""
    rows, hashes = map(
        np.concatenate, zip(*_word_features(texts), _shape_features(texts))
    )
    counts = SparseRows.tally(rows, hashes >> 64 - _HASH_BITS, len(texts), _HASH_BITS)
    frequencies = counts.values / counts.spread(counts.row_sums(counts.values))
    return counts.with_values(np.sqrt(frequencies, dtype=np.float32))


def _word_features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    characters = CodePointBuffer([text.lower() for text in texts])
    starts, ends = characters.words()
    rows = characters.rows_of(starts)
    word_hashes = hash_spans(characters.codes, starts, ends)
    yield rows, word_hashes
    for length in _STEM_LENGTHS:
        is_longer = ends - starts > length
        yield rows[is_longer], ~hash_spans(
            characters.codes, starts[is_longer], starts[is_longer] + length
        )
    repeated_word_rows = rows[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (rows[1:] == rows[:-1])
    ]
    yield repeated_word_rows, np.zeros(len(repeated_word_rows), np.uint64)


def _shape_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash each token's shape, keeping symbols and collapsing runs of other character classes."""
    characters = CodePointBuffer(texts)
    is_symbol = characters.kinds == SYMBOL
    run_starts = np.flatnonzero(
        is_symbol | (np.diff(characters.kinds, prepend=np.uint8(SYMBOL)) != 0)
    )
    kinds = characters.kinds[run_starts]
    starts, ends = find_spans(kinds != SPACE)
    shapes = np.where(is_symbol[run_starts], characters.codes[run_starts], kinds)
    return characters.rows_of(run_starts[starts]), hash_spans(shapes, starts, ends)


def _feature_prior_scales(features: SparseRows, levels: np.ndarray) -> np.ndarray:
    """Return each feature's prior standard deviation, which is larger for discriminative features.

    This lets a few informative words outweigh the hundreds of other words in a text.
    """
    presence = features.with_values(np.ones(len(features.columns), np.float32))
    doc_freq = np.bincount(features.columns, minlength=_NUM_FEATURES)
    evidence = np.zeros(_NUM_FEATURES)
    for level in range(levels.max()):
        base_rate = np.mean(levels <= level)
        n_below = presence.combine(levels <= level, _NUM_FEATURES) + base_rate
        n_above = doc_freq + 1 - n_below
        log_odds = np.abs(np.log(n_below / n_above * (1 - base_rate) / base_rate))
        margin_of_error = _STANDARD_ERRORS * np.sqrt(1 / n_below + 1 / n_above)
        evidence = np.maximum(evidence, log_odds - margin_of_error)
    return (_BASE_PRIOR_STD + _PRIOR_STD_PER_LOG_ODDS * evidence) * (
        doc_freq >= _MIN_DOC_FREQUENCY
    )
