"""Deduplicate repeated runs of lines using winnowing (Schleimer et al., 2003).

A *window* extends forwards or backwards from a line until it has enough lines or words to count as
a run. The minimum line hash in each window is selected as its fingerprint, so two occurrences of a
run always select the same line. Positions are joined on fingerprint, and each matching position is
extended in both directions to the windows that selected it. An extension is compared only with the
earliest one with the same content, so even a line shared by a third of all documents causes no
pairwise join. Overlapping extensions together cover the whole repeated run.

Each line is also a single-line window, which counts as a duplicate only if it occurs many times.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from reelcart.llm.batches import unique_column_name, with_computed_columns
from reelcart.operators.joins import join_dimension, join_dimension_salted
from reelcart.workspace import materialize

# Each position holds a fingerprint, the surrounding line hashes, and the windows in which it is the
# minimum. A window is a slice of those hashes and covers lines `first_line` to `last_line`.
# It counts as a duplicate if it occurs at least `needed` times.
_POSITIONS_SCHEMA = """positions array<struct<
    fingerprint: bigint,
    around: array<bigint>,
    windows: array<struct<skip: int, size: int, first_line: int, last_line: int, needed: int>>>>"""


def remove_repeated_lines(
    docs_df: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    min_lines: int = 3,
    min_words: int = 50,
    min_copies: int | None = 5,
) -> DataFrame:
    """Remove from ``text`` each run of lines that occurs earlier, and add ``n_removed_lines``.

    A run qualifies if it has at least ``min_lines`` lines or ``min_words`` words, so one long
    paragraph is enough. Any line that occurs at least ``min_copies`` times, such as a footer, also
    qualifies; pass ``None`` for source code. Occurrences are ordered by key, then by starting line.
    Lines are compared by 64-bit hash after trimming whitespace. Blank lines are not counted and do
    not interrupt a run; they are removed together with the preceding line.

    The first occurrence of every line is kept, and no rows are dropped, even if their text becomes
    empty. Null text stays null. Null keys sort last, and ties on key are broken by text hash. Rows
    with the same key and text are treated as one document and get the same result.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be positive")
    doc_col = unique_column_name(docs_df, "doc")
    removed_col = unique_column_name(docs_df, "removed")
    doc_key = struct(isnull(key), col(key).alias("key"), xxhash64(text))
    keyed_df = docs_df.withColumn(doc_col, doc_key)
    select_fingerprints = partial(
        _select, min_lines=min_lines, min_words=min_words, min_copies=min_copies
    )
    positions_df = _winnow(
        keyed_df.select(doc_col, text).toDF("doc", "text"), select_fingerprints
    )
    duplicates_df = materialize(
        _find_duplicate_lines(
            _extend_matches(_filter_repeated_fingerprints(positions_df))
        ).toDF(doc_col, removed_col)
    )

    lines = split(text, "\n")
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), removed_col)
    # Bind the array to a lambda variable so the text is split once, not once per retained line.
    retained_lines = transform(
        array(lines),
        lambda all_lines: transform(retained_indices, lambda idx: all_lines[idx]),
    )[0]
    output_columns = {
        text: when(isnull(removed_col), col(text)).otherwise(
            array_join(retained_lines, "\n")
        ),
        "n_removed_lines": zeroifnull(array_size(removed_col)),
    }
    # A shuffle hash join built on the small line-number arrays avoids sorting the texts.
    joined_df = join_dimension(
        keyed_df, duplicates_df.hint("shuffle_hash"), doc_col, "left"
    )
    return joined_df.withColumns(output_columns).drop(doc_col, removed_col)


def _winnow(
    docs_df: DataFrame, select_fingerprints: Callable[[bytes], Iterator[tuple]]
) -> DataFrame:
    def fingerprint_chunk(texts: pa.Array) -> tuple:
        return ([[*select_fingerprints(text or b"")] for text in texts.to_pylist()],)

    fingerprinted_df = with_computed_columns(
        docs_df, col("text").cast("binary"), fingerprint_chunk, _POSITIONS_SCHEMA
    )
    return materialize(fingerprinted_df.select("doc", inline("positions")))


def _select(
    text: bytes, min_lines: int, min_words: int, min_copies: int | None
) -> Iterator[tuple]:
    stripped_lines = [line.strip() for line in text.split(b"\n")]
    non_blank_lines = {
        line_number: line for line_number, line in enumerate(stripped_lines) if line
    }
    line_numbers = [*non_blank_lines, len(stripped_lines)]
    hashes = [xxh3_64_intdigest(line) - (1 << 63) for line in non_blank_lines.values()]
    word_counts = [
        len(line.split(None, min_words)) for line in non_blank_lines.values()
    ]

    min_copies_by_window = (
        dict.fromkeys(pairwise(range(len(line_numbers))), min_copies)
        if min_copies
        else {}
    )
    min_copies_by_window |= dict.fromkeys(
        _windows(word_counts, min_lines, min_words), 2
    )
    windows_by_min_idx = defaultdict(list)
    for start, stop in min_copies_by_window:
        windows_by_min_idx[hashes.index(min(hashes[start:stop]), start)].append(
            (start, stop)
        )
    for min_idx, windows in windows_by_min_idx.items():
        span_start, span_stop = min(start for start, _ in windows), max(
            stop for _, stop in windows
        )
        slices = [
            (
                a - span_start,
                b - a,
                line_numbers[a],
                line_numbers[b] - 1,
                min_copies_by_window[a, b],
            )
            for a, b in windows
        ]
        yield hashes[min_idx], hashes[span_start:span_stop], slices


def _windows(
    word_counts: list[int], min_lines: int, min_words: int
) -> set[tuple[int, int]]:
    """Return the ``(start, stop)`` bounds of the shortest runs that start or end at each line."""
    prefix_sums = [0, *accumulate(word_counts)]
    windows = set()
    for boundary, prefix_sum in enumerate(prefix_sums):
        if (
            stop := min(
                boundary + min_lines, bisect_left(prefix_sums, prefix_sum + min_words)
            )
        ) < len(prefix_sums):
            windows.add((boundary, stop))
        if (
            start := max(
                boundary - min_lines,
                bisect_right(prefix_sums, prefix_sum - min_words) - 1,
            )
        ) >= 0:
            windows.add((start, boundary))
    return windows


def _filter_repeated_fingerprints(positions_df: DataFrame) -> DataFrame:
    """Keep the positions whose fingerprint occurs more than once."""
    counts_df = materialize(
        positions_df.groupBy("fingerprint").count().filter(col("count") > 1)
    )
    return join_dimension_salted(
        positions_df, counts_df, "fingerprint", "semi", counts=counts_df
    )


def _extend_matches(positions_df: DataFrame) -> DataFrame:
    """Explode positions into windows, each with a content hash ``run`` and a location ``place``."""
    return positions_df.select("doc", "around", inline("windows")).select(
        xxhash64(F.slice("around", col("skip") + 1, "size")).alias("run"),
        struct("doc", "first_line", "last_line").alias("place"),
        "needed",
    )


def _find_duplicate_lines(extensions_df: DataFrame) -> DataFrame:
    """Return, for each document, the line numbers covered by runs with an earlier occurrence."""
    extensions_df = materialize(extensions_df)
    first_occurrences_df = materialize(
        extensions_df.groupBy("run")
        .agg(F.min("place").alias("earliest"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    return (
        join_dimension_salted(
            extensions_df, first_occurrences_df, "run", counts=first_occurrences_df
        )
        .filter((col("place") > col("earliest")) & (col("count") >= col("needed")))
        .select("place.doc", explode(sequence("place.first_line", "place.last_line")))
        .groupBy("doc")
        .agg(collect_set("col"))
    )
