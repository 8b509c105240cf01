"""An n-gram trie stored as Elias-Fano sequences in a single file (Pibiri and Venturini, 2017).

N-grams are stored in reverse order, last word first. Each level lists its nodes in parent order,
so the child pointers are monotone. Word ids are sorted only among siblings, so each sibling group
is offset by the last value of the previous group to make the whole level monotone. A child is
found by a successor search for its word id plus that base offset.

Lookups run directly on the serialised bytes, so the file can be memory-mapped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from reelcart.llm import elias_fano
from reelcart.llm.batches import lengths_to_offsets
from reelcart.llm.parcels import run_bounds, stable_argsort

_ALIGNMENT = 8
# Small and large word ids are encoded separately so that large gaps do not inflate the small ids.
_LARGE_ID = 1 << 32


class Level(NamedTuple):
    """The nodes of one trie level, sorted by ``parents`` and then by ``words``."""

    parents: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def build_levels(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, list[Level]]:
    """Return the sorted vocabulary of the n-grams and the trie levels, which index into it.

    Row ``i`` of ``grams`` holds the word ``i`` positions before the last. The first level has a
    node for every vocabulary word, so it can be indexed directly without a search.
    """
    vocabulary, words = _build_vocabulary(grams)
    nodes, vocab_size = words[0], len(vocabulary)
    levels = [
        Level(
            np.zeros(vocab_size, np.int64),
            np.arange(vocab_size),
            np.bincount(nodes, counts, vocab_size),
        )
    ]
    for context_words in words[1:]:
        keys, nodes = _unique_with_inverse(nodes * vocab_size + context_words)
        levels.append(Level(*np.divmod(keys, vocab_size), np.bincount(nodes, counts)))
    return vocabulary, levels


def serialize(
    vocabulary: np.ndarray, levels: Sequence[Level], values: Sequence[np.ndarray]
) -> bytes:
    """Serialise a trie, storing the first level's counts and one integer per deeper node."""
    cumulative_counts = lengths_to_offsets(levels[0].counts.astype(np.int64))
    sections = [
        *map(elias_fano.encode, [*_split_ids_by_size(vocabulary), cumulative_counts])
    ]
    for (parent_level, level), level_values in zip(
        pairwise(levels), values, strict=True
    ):
        pointers = lengths_to_offsets(
            np.bincount(level.parents, minlength=len(parent_level.words))
        )
        sibling_bounds = run_bounds(level.parents)
        bases = lengths_to_offsets(level.words[sibling_bounds[1:] - 1] + 1)[:-1]
        monotone_words = np.append(
            0, np.repeat(bases, np.diff(sibling_bounds)) + level.words + 1
        )
        sections += [
            elias_fano.encode(pointers),
            elias_fano.encode(monotone_words),
            *_encode_frame_of_reference(level_values),
        ]
    sizes = np.array([len(sections), *map(len, sections)], "<i8")
    return b"".join(
        [sizes, *(section + bytes(-len(section) % _ALIGNMENT) for section in sections)]
    )


class Matches(NamedTuple):
    """Per n-gram: its last word's count, and the length and value of its longest matching suffix.

    The length is at least 1. Unigram matches have no stored value.
    """

    counts: np.ndarray
    lengths: np.ndarray
    values: np.ndarray


class Trie:
    """A read-only view over the output of :func:`serialize`."""

    def __init__(self, content: memoryview | bytes) -> None:
        small_ids, large_ids, cumulative_counts, *level_sections = _iter_sections(
            memoryview(content)
        )
        self._small, self._large, self._totals = map(
            elias_fano.EliasFanoSequence, (small_ids, large_ids, cumulative_counts)
        )
        self._levels = []
        for pointers, words, codes_header, codes in zip(*[iter(level_sections)] * 4):
            min_value, width = np.frombuffer(codes_header, "<i8")
            sequences = map(elias_fano.EliasFanoSequence, (pointers, words))
            self._levels.append(
                (*sequences, min_value, np.frombuffer(codes, f"<u{width}"))
            )

    def match(self, grams: np.ndarray) -> Matches:
        """Find the longest match in the trie for each column of ``grams``, starting at row 0."""
        unique_ids, inverse = _build_vocabulary(grams)
        small_ids, large_ids = _split_ids_by_size(unique_ids)
        lookups = self._small.successor(small_ids), self._large.successor(large_ids)
        positions, is_known = map(np.concatenate, zip(*lookups))
        positions[len(small_ids) :] += len(self._small)
        counts = np.zeros(len(unique_ids), np.int64)
        counts[is_known] = (
            self._totals[positions[is_known] + 1] - self._totals[positions[is_known]]
        )
        words = np.where(is_known, positions, -1)[inverse]

        lengths = np.ones(grams.shape[1], np.int8)
        values = np.zeros(grams.shape[1], np.int64)
        active = np.flatnonzero(words[0] >= 0)
        nodes = words[0, active]
        stride = len(self._totals)
        for context_words, (pointers, monotone_words, min_value, codes) in zip(
            words[1:], self._levels
        ):
            has_word = context_words[active] >= 0
            active, nodes = active[has_word], nodes[has_word]
            # Deduplicate and sort the queries so that each runs once, in file order.
            queries, query_indices = _unique_with_inverse(
                nodes * stride + context_words[active]
            )
            nodes = _find_children(
                pointers, monotone_words, *np.divmod(queries, stride)
            )[query_indices]
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
            lengths[active] += 1
            values[active] = min_value + codes[nodes]
        return Matches(counts[inverse[0]], lengths, values)


def _find_children(
    pointers: elias_fano.EliasFanoSequence,
    monotone_words: elias_fano.EliasFanoSequence,
    parents: np.ndarray,
    words: np.ndarray,
) -> np.ndarray:
    """Return the child for each (parent, word), or -1. ``monotone_words`` has a leading sentinel."""
    bounds = run_bounds(parents)
    unique_parents = parents[bounds[:-1]]
    run_lengths = np.diff(bounds)
    bases = monotone_words[pointers[unique_parents]]
    ends = pointers[unique_parents + 1]
    positions, is_exact = monotone_words.successor(
        np.repeat(bases, run_lengths) + words + 1
    )
    return np.where(
        is_exact & (positions <= np.repeat(ends, run_lengths)), positions - 1, -1
    )


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the index of each input key among them."""
    order = stable_argsort(keys)
    bounds = run_bounds(keys[order])
    inverse = np.empty_like(order)
    inverse[order] = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return keys[order[bounds[:-1]]], inverse


def _build_vocabulary(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inverse, unique_ids = pd.factorize(grams.ravel(), sort=True)
    return unique_ids, inverse.reshape(grams.shape)


def _split_ids_by_size(ids: np.ndarray) -> list[np.ndarray]:
    return np.split(ids, [np.searchsorted(ids, _LARGE_ID)])


def _encode_frame_of_reference(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode integers as offsets from their minimum, using the narrowest dtype that fits."""
    min_value = values.min() if len(values) else 0
    codes = values - min_value
    codes = codes.astype(np.min_scalar_type(codes.max(initial=0)))
    return np.array([min_value, codes.itemsize], "<i8").tobytes(), codes.tobytes()


def _iter_sections(content: memoryview) -> Iterator[memoryview]:
    (n_sections,) = np.frombuffer(content, "<i8", 1)
    start = 8 * (n_sections + 1)
    for size in np.frombuffer(content, "<i8", n_sections, 8):
        yield content[start : start + size]
        start += size + -size % _ALIGNMENT
