"""NumPy helpers for character classes, tokenization and hashed feature counts over text batches."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np

from reelcart.llm.batches import lengths_to_offsets

SPACE, SYMBOL, DIGIT, LOWER, UPPER, IDEOGRAPH = range(6)
# Kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_RANGES = ((0x3040, 0x3100), (0x3400, 0xA000), (0x20000, 0x40000))
# 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@cache
def _build_char_class_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_letter = np.strings.isalpha(characters)
    char_classes = np.full(len(characters), SYMBOL, np.uint8)
    char_classes[np.strings.isspace(characters)] = SPACE
    char_classes[np.strings.isdigit(characters)] = DIGIT
    char_classes[is_letter] = LOWER
    char_classes[is_letter & np.strings.isupper(characters)] = UPPER
    for start, stop in _UNSPACED_RANGES:
        char_classes[start:stop][is_letter[start:stop]] = IDEOGRAPH
    return char_classes


class CodePointBuffer:
    """Texts concatenated into one code point array, separated and surrounded by single spaces."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.codes = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.kinds = _build_char_class_table().take(self.codes)
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each run of letters and digits."""
        return find_spans(self.kinds >= DIGIT, alone=self.kinds == IDEOGRAPH)

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. ``positions`` must be sorted."""
        counts = np.diff(np.searchsorted(positions, self.offsets))
        return np.repeat(np.arange(len(counts), dtype=np.uint32), counts)


def find_spans(
    mask: np.ndarray, alone: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of the runs in ``mask``. ``alone`` marks single-element spans."""
    is_mergeable = mask if alone is None else mask & ~alone
    is_boundary = ~(is_mergeable[:-1] & is_mergeable[1:])
    return (
        np.flatnonzero(mask[1:] & is_boundary) + 1,
        np.flatnonzero(mask[:-1] & is_boundary) + 1,
    )


def hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit polynomial hash of each span that depends only on its content."""
    powers = np.cumprod(np.full(len(codes), HASH_MULTIPLIER))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(powers * codes)])
    inverse_power = np.uint64(pow(int(HASH_MULTIPLIER), -len(codes), 1 << 64))
    hashes = (
        (prefix_sums[ends] - prefix_sums[starts]) * powers[::-1][starts] * inverse_power
    )
    return (hashes ^ hashes >> np.uint64(32)) * HASH_MULTIPLIER


@dataclass(frozen=True)
class SparseRows:
    """A CSR sparse matrix: row ``i`` holds the entries from ``offsets[i]`` up to ``offsets[i + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def tally(
        cls, rows: np.ndarray, columns: np.ndarray, n_rows: int, bits: int
    ) -> SparseRows:
        """Count the occurrences of each (row, column) pair in a matrix with ``2 ** bits`` columns.

        ``columns`` is either an array of the same length as ``rows`` or a stack of such arrays.
        """
        key_dtype = np.uint32 if n_rows << bits < 1 << 32 else np.uint64
        rows, columns = (
            indices.astype(key_dtype, copy=False) for indices in (rows, columns)
        )
        keys = (rows << bits | columns).ravel()
        # Sort in place: ``np.unique`` would copy the keys and make an extra pass to deduplicate them.
        keys.sort()
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        boundaries = np.flatnonzero(is_boundary)
        keys = keys.take(boundaries[:-1])
        counts = np.diff(boundaries)
        offsets = np.searchsorted(keys, np.arange(n_rows + 1, dtype=key_dtype) << bits)
        return cls(offsets, (keys & (1 << bits) - 1).astype(np.int32), counts)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def with_values(self, values: np.ndarray) -> SparseRows:
        """Return a matrix with the same sparsity pattern and the given values."""
        return replace(self, values=values)

    def narrowed(self, column_mask: np.ndarray) -> SparseRows:
        """Select the columns in ``column_mask`` and reindex them consecutively."""
        entry_mask = column_mask[self.columns]
        columns = lengths_to_offsets(column_mask)[self.columns[entry_mask]]
        return SparseRows(
            lengths_to_offsets(entry_mask)[self.offsets],
            columns,
            self.values[entry_mask],
        )

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum ``entries``, which has one value per stored entry, within each row."""
        sums = np.zeros(len(self))
        is_nonempty = np.diff(self.offsets) > 0
        sums[is_nonempty] = np.add.reduceat(entries, self.offsets[:-1][is_nonempty])
        return sums

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def normalised(self) -> SparseRows:
        """Scale each row to unit L2 norm. Empty rows stay empty."""
        return self.with_values(
            self.values / self.spread(np.sqrt(self.row_sums(self.values**2)))
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's inner product with a dense vector."""
        return self.row_sums(self.values * weights.take(self.columns))

    def combine(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector."""
        return np.bincount(
            self.columns, self.values * self.spread(row_weights), n_columns
        ).astype(float)
