"""The broadcast part of an n-gram language model: its common-word vocabulary and smoothing.

A word ``w`` has the base probability ``P(w) = (c(w) + 1) / (N + V + 1)``, where ``c`` is the count
over the ``N`` training tokens and ``V`` is the vocabulary size. Each suffix ``h`` of the context
contributes its weighted counts:

    P(w | context) = (P(w) + sum of weight(h) c(h w)) / (1 + sum of weight(h) c(h))

This is a hierarchical Dirichlet model (MacKay and Peto, 1995). Each prior's pseudo-count is the
expected number of distinct successors of its context, which by Heaps' law is a power of the
context's expected count.

The numerator depends only on n-grams ending in ``w``, and the denominator only on those ending in
the previous word. Each trie node therefore stores a single value, its own numerator divided by the
next word's denominator (Heafield et al., 2012). The product of these values over a text is the
text's probability.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reelcart.llm.features import HASH_MULTIPLIER
from reelcart.llm.ngram_trie import Level, Matches
from reelcart.llm.words import TokenizedTexts

# Id of the end-of-text token, also used to pad the context before the start of a text.
BOUNDARY_ID = 0
# Quantisation steps per unit of log10, so one byte covers 16 orders of magnitude.
STEPS_PER_DECADE = 16

_WORD_HASH_FLAG = 1 << 62


class Prior(NamedTuple):
    """Smoothing parameters: expected count ``e`` gives a prior of ``strength * (1 + e) ** growth``."""

    strength: float = 8.0
    growth: float = 0.7


def hash_words(words: TokenizedTexts) -> np.ndarray:
    """Return the hashes that identify words. They are always greater than any common-word id."""
    return (words.hashes() >> 2).view(np.int64) | _WORD_HASH_FLAG


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model stored as ``n_shards`` trie files in ``folder``.

    Common words use their frequency rank as their id, which keeps shuffles and tries small.
    ``counts`` is indexed by id, and ``ids`` is aligned with the sorted ``hashes``. Any other word
    uses its hash as its id, and its count is stored in its shard.
    """

    folder: str
    order: int
    n_shards: int
    prior: Prior
    n_tokens: int
    n_different: int
    hashes: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    def header(self) -> bytes:
        """Serialise the model metadata, excluding the tries, as a NumPy archive."""
        buffer = io.BytesIO()
        np.savez(
            buffer,
            **{name: value for name, value in vars(self).items() if name != "folder"},
        )
        return buffer.getvalue()

    @classmethod
    def from_header(cls, folder: str, header: bytes) -> NgramModel:
        """Restore a model from its serialised :meth:`header`, with its tries in ``folder``."""
        with np.load(io.BytesIO(header)) as archive:
            fields = {
                name: value if value.ndim else value.item()
                for name, value in archive.items()
            }
        return cls(folder, **fields | {"prior": Prior(*fields["prior"].tolist())})

    def grams(self, words: TokenizedTexts) -> np.ndarray:
        """Return an id matrix with one column per token; row ``i`` is the token ``i`` places back."""
        hashes = hash_words(words)
        positions = np.searchsorted(self.hashes, hashes, "right") - 1
        ids = np.where(self.hashes[positions] == hashes, self.ids[positions], hashes)
        tokens = np.insert(ids[words.numbers], words.bounds[1:], BOUNDARY_ID)
        grams = np.empty((self.order, len(tokens)), np.int64)
        grams[0], grams[1] = tokens, np.roll(tokens, 1)
        for row in range(2, self.order):
            grams[row] = np.where(
                grams[row - 1] == BOUNDARY_ID, BOUNDARY_ID, np.roll(tokens, row)
            )
        return grams

    def shards(self, grams: np.ndarray) -> np.ndarray:
        """Assign each n-gram a shard by hashing its last word, or last two if the last is common."""
        previous_ids = np.where(grams[0] < len(self.counts), grams[1], 0)
        return (hash_columns([grams[0], previous_ids]) % self.n_shards).view(np.int64)

    def base_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed unigram probabilities for the given word counts."""
        return (counts + 1) / (self.n_tokens + self.n_different + 1)

    def word_counts(self, ids: np.ndarray, default: np.ndarray | int = 0) -> np.ndarray:
        """Return the count of each common word in ``ids``, and ``default`` for other words."""
        return np.where(
            ids < len(self.counts), self.counts.take(ids, mode="clip"), default
        )

    def node_steps(
        self, vocabulary: np.ndarray, levels: Sequence[Level]
    ) -> Iterator[np.ndarray]:
        """Yield the quantised log scores for each of a shard's trie levels after the first."""
        counts = self.word_counts(vocabulary, levels[0].counts)
        numerators = self.base_probabilities(counts)
        path = [vocabulary]
        denominators = 1 + self._weights(path) * counts
        for level in levels[1:]:
            path = [*(ids[level.parents] for ids in path), vocabulary[level.words]]
            numerators = (
                numerators[level.parents] + self._weights(path[1:]) * level.counts
            )
            denominators = denominators[level.parents]
            if len(path) < self.order:
                denominators += self._weights(path) * level.counts
            yield self._steps(path[0], numerators, denominators)

    def token_steps(self, tokens: np.ndarray, matches: Matches) -> np.ndarray:
        """Return each token's quantised log score from its trie node, falling back to the unigram."""
        is_unigram = matches.lengths == 1
        ids = tokens[is_unigram]
        counts = self.word_counts(ids, matches.counts[is_unigram])
        steps = matches.values.copy()
        denominators = 1 + self._weights([ids]) * counts
        steps[is_unigram] = self._steps(
            ids, self.base_probabilities(counts), denominators
        )
        return steps

    def _weights(self, context: Sequence[np.ndarray]) -> np.ndarray:
        """Compute weights for contexts, given last word first, using only common-word counts."""
        expected, denominator = float(self.n_tokens), 1.0
        for ids in context:
            expected = expected * self.word_counts(ids) / max(self.n_tokens, 1)
            weights = denominator / (
                self.prior.strength * (1 + expected) ** self.prior.growth
            )
            denominator = denominator + weights * expected
        return weights

    def _steps(
        self, ids: np.ndarray, numerators: np.ndarray, next_denominators: np.ndarray
    ) -> np.ndarray:
        """Quantise the log ratios. End-of-text has no next word, so it uses the first's denominator."""
        start_contexts = (
            np.full((length, 1), BOUNDARY_ID) for length in range(1, self.order)
        )
        start_denominator = (
            1 + sum(map(self._weights, start_contexts)) * self.counts[BOUNDARY_ID]
        )
        ratios = numerators / np.where(
            ids == BOUNDARY_ID, start_denominator, next_denominators
        )
        return np.rint(np.log10(ratios) * STEPS_PER_DECADE).astype(np.int64)


def hash_columns(rows: Sequence[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each column of ids."""
    hashes = np.zeros(len(rows[0]), np.uint64)
    for ids in rows:
        hashes = (hashes + ids.view(np.uint64)) * HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes
