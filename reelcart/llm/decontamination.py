"""Detect benchmark items in documents using approximate string matching.

By the pigeonhole principle, if an item is split into ``k + 1`` pieces, any occurrence with at most
``k`` edits contains one piece unchanged. Pieces are therefore looked up by exact match, and only a
window around each hit is verified with Myers' bit-parallel edit distance algorithm (1999). There
are no false negatives within the edit budget.

An edit inserts, deletes or substitutes one word. Words are case-insensitive runs of letters and
digits, so differences in whitespace, punctuation and markup characters do not count as edits.

A benchmark whose measured size fits in one block is broadcast. A larger one is partitioned into
blocks on shared storage, which the tasks read directly. For every block except the last, only the
matches are materialized.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from reelcart import storage
from reelcart.llm.batches import (
    clean_text,
    lengths_to_offsets,
    unique_column_name,
    with_computed_columns,
)
from reelcart.llm.features import HASH_MULTIPLIER, CodePointBuffer, hash_spans
from reelcart.operators.joins import join_dimension
from reelcart.operators.rows import union_all
from reelcart.workspace import materialize, new_scratch_path

_ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
_LEAKS_TYPE = "array<struct<item_id: bigint, edits: int, start: int, end: int>>"
# Per-item overhead, in characters, added to the text length when sizing blocks.
_ITEM_CHARS = 64


class Leak(NamedTuple):
    """The best match of a benchmark item in a text, at code point offsets ``start:end``."""

    item_id: int | None
    edits: int
    start: int
    end: int


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    output: str = "leaks",
    error_rate: float = 0.2,
    min_words: int = 1,
    block_chars: int = 1 << 23,
) -> DataFrame:
    """Add an ``output`` column with one :class:`Leak` per matching item (``item_id``, ``text``).

    An item of ``n`` words matches with up to ``floor(error_rate * n)`` edits. If several matches
    are equally close, the first is reported. Each block of ``block_chars`` benchmark characters
    requires one pass over the documents.

    Null and empty texts never match. Items with fewer than ``min_words`` words are skipped.
    Duplicate items are reported once, while duplicate documents are each marked. An empty benchmark
    produces an empty list for every document.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must be at least 0 and below 1, and min_words positive"
        )
    leaks_col, prior_col, digest_col = (
        unique_column_name(docs, prefix) for prefix in ("found", "earlier", "digest")
    )
    hashed_df = docs.withColumn(digest_col, sha2(clean_text(text), 256))
    *prior_passes, marked_df = [
        with_computed_columns(
            hashed_df,
            clean_text(text),
            partial(_search, loader),
            f"{leaks_col} {_LEAKS_TYPE}",
        )
        for loader in _build_index_loaders(
            benchmark, block_chars, error_rate, min_words
        )
    ] or [hashed_df.withColumn(leaks_col, array().cast(_LEAKS_TYPE))]
    match_dfs = [
        materialize(df.select(digest_col, explode(leaks_col).alias(leaks_col)))
        for df in prior_passes
    ]
    if match_dfs:
        leaks_by_digest = (
            union_all(match_dfs)
            .groupBy(digest_col)
            .agg(collect_set(leaks_col).alias(prior_col))
        )
        marked_df = join_dimension(marked_df, leaks_by_digest, digest_col, "left")
        marked_df = marked_df.withColumn(
            leaks_col, coalesce(concat(leaks_col, prior_col), leaks_col)
        )
    return marked_df.withColumn(output, sort_array(leaks_col)).drop(
        leaks_col, prior_col, digest_col
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, **options: object
) -> DataFrame:
    """Drop rows in which :func:`mark_leaks` finds a benchmark item, leaving the rest unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    marked_df = mark_leaks(docs, benchmark, output=leaks_col, **options)
    return marked_df.where(size(leaks_col) == 0).drop(leaks_col)


def _build_index_loaders(
    benchmark: DataFrame, block_chars: int, error_rate: float, min_words: int
) -> list[Callable[[], PieceIndex]]:
    """Return one callable per block of items that loads the block's index inside a task."""
    spark = benchmark.sparkSession
    cleaned_df = benchmark.select(col("item_id").cast("bigint"), clean_text("text"))
    items = materialize(cleaned_df.toDF(*_ITEM_SCHEMA.names).distinct())
    (n_chars,) = items.agg(F.sum(F.length("text") + _ITEM_CHARS)).first()
    if not n_chars:
        return []
    if n_chars <= block_chars:
        broadcast_index = spark.sparkContext.broadcast(
            PieceIndex(items.collect(), error_rate, min_words)
        )
        return [lambda: broadcast_index.value]
    folder = storage.qualify_path(spark, new_scratch_path(spark, "benchmark"))
    block = pmod(xxhash64(*_ITEM_SCHEMA.names), lit(math.ceil(n_chars / block_chars)))
    items.withColumn("block", block).repartition("block").write.parquet(
        folder, partitionBy="block"
    )
    partition_dirs = (
        name for name in storage.list_names(spark, folder) if name.startswith("block=")
    )
    return [
        partial(_load_index, folder, name, error_rate, min_words)
        for name in partition_dirs
    ]


@lru_cache(maxsize=1)
def _load_index(
    folder: str, name: str, error_rate: float, min_words: int
) -> PieceIndex:
    items = storage.TaskFolder(folder).read_table(name, _ITEM_SCHEMA).to_pydict()
    return PieceIndex([*zip(items["item_id"], items["text"])], error_rate, min_words)


def _search(index: Callable[[], PieceIndex], texts: pa.Array) -> tuple:
    return (index().search(texts.to_pylist()),)


class _HashedWords:
    """Word hashes for a batch of texts. The words of text ``i`` start at index ``bounds[i]``."""

    def __init__(self, texts: Sequence[str]) -> None:
        code_points = CodePointBuffer([text.casefold() for text in texts])
        self._texts = texts
        self._text_starts = code_points.offsets
        self._starts, self._ends = code_points.words()
        self.hashes = hash_spans(code_points.codes, self._starts, self._ends)
        self.bounds = np.searchsorted(self._starts, code_points.offsets)

    def span(self, row: int, start: int, stop: int) -> list[int]:
        """Return the code point offsets of words ``start:stop`` in the original text at ``row``."""
        folded_span = (
            np.array([self._starts[start], self._ends[stop - 1]])
            - self._text_starts[row]
        )
        folded_lengths = [
            len(char.casefold()) for char in self._texts[row][: folded_span[1]]
        ]
        return np.searchsorted(lengths_to_offsets(folded_lengths), folded_span).tolist()


class PieceIndex:
    """An index over a block of items, each split into ``k + 1`` pieces for an edit budget ``k``."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], error_rate: float, min_words: int
    ) -> None:
        self._item_ids, texts = zip(*items)
        words = _HashedWords(texts)
        self._items = np.split(words.hashes, words.bounds[1:-1])
        self._budgets = [int(error_rate * len(item)) for item in self._items]
        pieces_by_length = defaultdict(list)
        for item, (n_words, max_edits) in enumerate(
            zip(map(len, self._items), self._budgets)
        ):
            if n_words >= min_words:
                boundaries = (
                    n_words * piece // (max_edits + 1) for piece in range(max_edits + 2)
                )
                for offset, stop in pairwise(boundaries):
                    pieces_by_length[stop - offset].append((item, offset))
        # Maps piece length to the piece hashes and, for each hash, its (item, offset) postings.
        self._pieces = {}
        for length, ngrams in _ngram_hashes(words.hashes, pieces_by_length):
            postings = defaultdict(list)
            for item, offset in pieces_by_length[length]:
                postings[int(ngrams[words.bounds[item] + offset])].append(
                    (item, offset)
                )
            self._pieces[length] = pd.Index(list(postings), np.uint64), list(
                postings.values()
            )

    def search(self, texts: Sequence[str]) -> list[list[Leak]]:
        """Return the benchmark items found in each text."""
        words = _HashedWords(texts)
        leaks: list[list[Leak]] = [[] for _ in texts]
        for (row, item), starts in self._candidates(words).items():
            pattern, max_edits = self._items[item].tolist(), self._budgets[item]
            text_start, text_stop = words.bounds[row : row + 2]
            windows = _merge_windows(
                (
                    max(text_start, start - max_edits),
                    min(text_stop, start + len(pattern) + max_edits),
                )
                for start in sorted(starts)
            )
            matches = [
                (edits, low + end, low)
                for low, high in windows
                for edits, end in [
                    find_best_match_end(pattern, words.hashes[low:high].tolist())
                ]
            ]
            edits, end, low = min(matches)
            if edits <= max_edits:
                _, length = find_best_match_end(
                    pattern[::-1], words.hashes[low:end][::-1].tolist()
                )
                span = words.span(row, end - length, end)
                leaks[row].append(Leak(self._item_ids[item], edits, *span))
        return leaks

    def _candidates(self, words: _HashedWords) -> dict[tuple[int, int], set[int]]:
        """Return the candidate start positions per (row, item), based on exact piece matches."""
        starts = defaultdict(set)
        for length, ngrams in _ngram_hashes(words.hashes, self._pieces):
            hashes, postings = self._pieces[length]
            piece_indices = hashes.get_indexer(ngrams)
            hits = np.flatnonzero(piece_indices >= 0)
            rows = np.searchsorted(words.bounds, hits, "right") - 1
            for hit, row in zip(hits.tolist(), rows.tolist()):
                for item, offset in postings[piece_indices[hit]]:
                    starts[row, item].add(hit - offset)
        return starts


def find_best_match_end(
    pattern: Sequence[int], symbols: Iterable[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the best match of ``pattern`` in ``symbols``.

    One column of the dynamic programming matrix is stored as two bit vectors, marking the cells
    that are one greater (``v_pos``) or one less (``v_neg``) than the cell above.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos, v_neg, edits = full_mask, 0, len(pattern)
    best = edits, 0
    for end, symbol in enumerate(symbols, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = (v_neg | ~(diag_zero | v_pos)) & full_mask
        h_neg = v_pos & diag_zero
        edits += (h_pos >> last_bit) - (h_neg >> last_bit)
        if edits < best[0]:
            best = edits, end
            if not edits:
                break
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return best


def _ngram_hashes(
    words: np.ndarray, lengths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length in ``lengths`` with the hash of the n-gram at every position."""
    target_lengths, ngrams = set(lengths), words
    for length in range(1, max(target_lengths, default=0) + 1):
        if length in target_lengths:
            yield length, ngrams
        ngrams = ngrams[:-1] * HASH_MULTIPLIER + words[length:]


def _merge_windows(windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for low, high in windows:
        if merged and low <= merged[-1][1]:
            merged[-1][1] = high
        else:
            merged.append([low, high])
    return merged
