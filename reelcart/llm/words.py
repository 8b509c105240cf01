"""Vectorized tokenization of a few megabytes of text, without a Python object per token."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from reelcart.llm.batches import CHUNK_SIZE, lengths_to_offsets, iter_chunks

WHITE_SPACE = b" \t\n\v\f\r"
# Bytes of text a task processes at a time. Larger batches merge more duplicates before a shuffle.
TEXT_BATCH_BYTES = 6 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens, grouped into segments.

    ``numbers`` holds each token's index into ``vocabulary``. Segment ``i`` starts at token
    ``bounds[i]`` and belongs to text ``text_of_stretch[i]``.
    """

    numbers: np.ndarray
    vocabulary: pa.LargeBinaryArray
    bounds: np.ndarray
    text_of_stretch: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        return hash_values(self.vocabulary)

    def spread(self, segment_values: np.ndarray) -> np.ndarray:
        """Repeat each segment's value once per token in that segment."""
        return np.repeat(segment_values, np.diff(self.bounds))


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or byte string."""
    objects = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, objects), np.uint64, len(objects))


def split_words(
    texts: pa.ChunkedArray, segment_delimiters: bytes = b""
) -> TokenizedTexts:
    """Lowercase ASCII letters and tokenize on whitespace.

    A segment ends at any byte in ``segment_delimiters`` and at the end of each text.
    """
    translation_table = bytes(
        (
            ord("\n")
            if byte in segment_delimiters
            else ord(" ") if byte in WHITE_SPACE else byte
        )
        for byte in bytes(range(256)).lower()
    )
    normalized = [
        text.translate(translation_table)
        for text in texts.cast(pa.large_binary()).to_numpy()
    ]
    text_starts = lengths_to_offsets([len(text) + 1 for text in normalized])
    joined = b"\n".join([b"", *normalized, b""])
    byte_values = np.frombuffer(joined, np.uint8)
    is_boundary = byte_values == ord("\n")
    is_separator = is_boundary | (byte_values == ord(" "))
    starts, ends = (
        np.flatnonzero(is_separator[1:] != is_separator[:-1]).reshape(-1, 2).T
    )

    token_bytes = joined.translate(None, b" \n")
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(token_bytes),
    ]
    tokens = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    boundary_offsets = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(text_starts, boundary_offsets[:-1], "right") - 1
    bounds = np.searchsorted(starts, boundary_offsets)
    return TokenizedTexts(
        tokens.indices.to_numpy(), tokens.dictionary, bounds, text_indices
    )


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], size: int = TEXT_BATCH_BYTES
) -> Iterator[pa.Table]:
    """Rebatch rows into tables of about ``size`` bytes of ``text``, without splitting any row."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        offset = 0
        for chunk in iter_chunks(batch["text"], min(size, CHUNK_SIZE)):
            buffered.append(batch.slice(offset, len(chunk)))
            offset = offset + len(chunk)
            buffered_bytes = buffered_bytes + chunk.nbytes
            if buffered_bytes >= size:
                yield pa.Table.from_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)
