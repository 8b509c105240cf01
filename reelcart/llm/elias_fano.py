"""Elias-Fano encoding of sorted integers (Elias, 1974; Vigna, 2013).

Each value takes about ``2 + log2(mean gap)`` bits. The low bits are bit-packed. The high bits are
stored in unary: value ``i`` sets bit ``i + high`` of a bit vector, so ones represent values and
zeros terminate buckets of equal high bits. Lookups are vectorized and run directly on the encoded
buffer.
"""

from __future__ import annotations

import numpy as np

# A field of this many bits fits in eight bytes at any bit offset.
_MAX_LOW_BITS = 56
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# Lookup table for the position of the k-th set bit in each byte value.
_SET_BIT_POSITIONS = np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable").astype(
    np.uint8
)


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of non-negative 64-bit integers."""
    values = np.ascontiguousarray(values, "<i8")
    max_value = int(values.max(initial=0))
    low_bits = min(
        max((max_value // max(len(values), 1)).bit_length() - 1, 0), _MAX_LOW_BITS
    )
    # An empty sentinel bucket at the end handles searches past the last value.
    n_buckets = (max_value >> low_bits) + 2
    unary = np.zeros(-(-(len(values) + n_buckets) // 64) * 64, np.uint8)
    unary[(values >> low_bits) + np.arange(len(values))] = 1
    low = np.unpackbits(values.view(np.uint8).reshape(-1, 8), 1, low_bits, "little")
    header = np.array([len(values), low_bits, n_buckets], "<i8")
    packed = (np.packbits(bits, bitorder="little") for bits in (unary, low))
    return b"".join([header, *packed, bytes(8)])


class EliasFanoSequence:
    """A zero-copy view of :func:`encode` output. Only rank counts per 64-bit word are allocated."""

    def __init__(self, buffer: memoryview | bytes) -> None:
        header = np.frombuffer(buffer, "<i8", 3)
        self._length, self._low_bits, self._n_buckets = header.tolist()
        n_words = -(-(self._length + self._n_buckets) // 64)
        self._unary = np.frombuffer(buffer, "<u8", n_words, header.nbytes)
        low = np.frombuffer(buffer, np.uint8, offset=header.nbytes + self._unary.nbytes)
        self._low_from_byte = np.ndarray(len(low) - 7, "<i8", low, strides=(1,))
        popcounts = np.bitwise_count(self._unary)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self._zeros_before = 64 * np.arange(n_words) - self._ones_before

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        high = self._select(positions, ones=True) - positions
        return high << self._low_bits | self._low(positions)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        bucket = np.minimum(values >> self._low_bits, self._n_buckets - 1)
        target_low = values & (1 << self._low_bits) - 1
        end = self._select(bucket, ones=False) - bucket
        prev_bucket = np.maximum(bucket - 1, 0)
        first = (self._select(prev_bucket, ones=False) - prev_bucket) * (bucket > 0)

        active = np.flatnonzero(first < end)
        low, high = first[active], end[active]
        while len(active):
            middle = low + high >> 1
            is_below = self._low(middle) < target_low[active]
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
            first[active] = low
            unresolved = np.flatnonzero(low < high)
            active = active[unresolved]
            low = low[unresolved]
            high = high[unresolved]
        return first, (first < end) & (self._low(first) == target_low)

    def _low(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._low_bits
        return (
            self._low_from_byte[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._low_bits) - 1
        )

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions of the ones (or zeros) with the given ranks in the unary vector."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self._unary[word_indices] if ones else ~self._unary[word_indices]
        local_ranks = (ranks - prefix_counts[word_indices]).astype(np.uint8)
        bit_offsets = np.zeros_like(local_ranks)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_count = np.bitwise_count(words.astype(half_dtype))
            in_upper = local_ranks >= lower_count
            shift = in_upper * np.uint8(np.iinfo(half_dtype).bits)
            words = (words >> shift).astype(half_dtype)
            local_ranks = local_ranks - lower_count * in_upper
            bit_offsets += shift
        return (word_indices << 6) + (
            bit_offsets + _SET_BIT_POSITIONS[words, local_ranks]
        )
