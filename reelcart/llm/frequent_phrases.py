"""Frequent phrase mining with mergeable Misra-Gries summaries (Agarwal et al., 2012).

The first pass hashes every n-gram to a short key in one of many hash partitions. Keys are
pre-aggregated per bundle (a size-bounded batch of texts), and each partition merges the bundles'
summaries using more counters than its total count divided by the threshold. Every frequent n-gram
therefore remains a candidate; a hash collision can only inflate a count.

The second pass counts the candidates exactly, comparing words rather than hashes. The candidate set
grows with the corpus, so it is not broadcast: each partition sends each bundle only the candidate
keys that occur in that bundle.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    when,
)

from reelcart.llm import parcels
from reelcart.llm.batches import clean_text, to_list_array, configure_executors
from reelcart.llm.features import HASH_MULTIPLIER
from reelcart.llm.parcels import Batches
from reelcart.llm.words import (
    TEXT_BATCH_BYTES,
    rebatch_by_size,
    hash_values,
    split_words,
)
from reelcart.operators.rows import get_shuffle_partitions
from reelcart.workspace import materialize

# Punctuation and line breaks that a phrase cannot span.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
UNKNOWN_GROUP = "und"

_KEY_BITS = 32
_BYTES_PER_PARTITION = 8 << 20


class FrequencySummary(NamedTuple):
    """Misra-Gries counters for sorted ``keys``. Each key is undercounted by at most ``error``."""

    keys: np.ndarray = np.zeros(0, np.int64)
    counts: np.ndarray = np.zeros(0, np.int64)
    error: int = 0

    def merge(self, other: FrequencySummary, capacity: int) -> FrequencySummary:
        """Sum the counters by key, then decrement them all until at most ``capacity`` remain."""
        keys = np.append(self.keys, other.keys)
        counts = np.append(self.counts, other.counts)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        run_starts = parcels.run_bounds(keys)[:-1]
        keys = keys[run_starts]
        counts = np.add.reduceat(counts[order], run_starts)
        cutoff = (
            np.partition(counts, -capacity - 1)[-capacity - 1]
            if len(keys) > capacity
            else 0
        )
        is_retained = counts > cutoff
        return FrequencySummary(
            keys[is_retained],
            counts[is_retained] - cutoff,
            self.error + other.error + cutoff,
        )

    def candidates(self, threshold: int) -> np.ndarray:
        """Return the keys whose true count may reach ``threshold``, which must exceed ``error``."""
        return self.keys[self.counts + self.error >= threshold]


def frequent_phrases(
    docs: DataFrame,
    *,
    text: str = "text",
    group: str = "lang",
    min_count: int = 100,
    max_words: int = 5,
    headroom: int = 8,
    bundle_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Return ``group``, ``phrase``, ``n_words`` and the exact ``count`` of each frequent phrase.

    ASCII letters are lowercased, words are split on spaces and tabs, and phrases end at
    :data:`PHRASE_DELIMITERS`. Overlapping occurrences are counted. The empty phrase occurs once per
    word, so its count is the group's total word count.

    Each summary has ``headroom`` times the counters required by the Misra-Gries guarantee, which
    prunes more candidates. Neither ``headroom`` nor ``bundle_bytes`` affects the result.

    Null text is treated as empty and a null group as ``und``. Duplicate rows are each counted, texts
    are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if min(min_count, max_words, headroom) < 1:
        raise ValueError("min_count, max_words and headroom must be positive")
    spark = docs.sparkSession
    configure_executors(spark)
    group_name = coalesce(
        make_valid_utf8(col(group).cast("string")), lit(UNKNOWN_GROUP)
    )
    cleaned = docs.select(group_name.alias("group"), clean_text(text).alias("text"))
    # Materialize so that both passes see the same bundles, even if tasks are retried in between.
    assign_ids = partial(_assign_bundle_ids, size=bundle_bytes)
    texts = materialize(
        cleaned.mapInArrow(assign_ids, "group string, text string, bundle bigint")
    )
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_tasks = get_shuffle_partitions(spark)
    n_partitions = n_tasks * (n_bytes // (n_tasks * _BYTES_PER_PARTITION) + 1)
    ngram_kwargs = {"max_words": max_words, "n_partitions": n_partitions}

    summaries = texts.mapInArrow(
        partial(_summarize, **ngram_kwargs),
        "target bigint, bundle bigint, mass bigint, keys binary, counts binary",
    )
    # Each partition streams its summaries three times: to total the counts, to merge the summaries,
    # and to emit each bundle's candidate keys.
    payload_columns = {
        name: when(col("sweep") > 0, col(name)) for name in ("keys", "counts")
    }
    sweeps = parcels.repartition_round_robin(summaries).withColumn(
        "sweep", explode(lit([0, 1, 2]))
    )
    sweeps = sweeps.withColumns(payload_columns)
    select_candidates = partial(
        _select_candidates, min_count=min_count, headroom=headroom
    )
    candidates = parcels.map_target_groups(
        sweeps, select_candidates, "bundle bigint, keys binary", "sweep"
    )

    left, right = (
        side.repartition(n_tasks, "bundle").groupBy("bundle")
        for side in (texts, candidates)
    )
    counts = left.cogroup(right).applyInArrow(
        lambda bundle, bundle_candidates: _count_candidates(
            bundle, bundle_candidates, **ngram_kwargs
        ),
        "target bigint, group string, phrases string, counts binary",
    )
    sum_counts = partial(_sum_frequent_counts, min_count=min_count)
    schema = "group string, phrase string, n_words int, count bigint"
    return parcels.map_target_groups(
        parcels.repartition_round_robin(counts), sum_counts, schema
    )


class _NgramCursor:
    """A bundle's n-grams starting at the word positions in ``at``, extended one word at a time."""

    def __init__(self, bundle: pa.Table, n_partitions: int) -> None:
        self.words = words = split_words(bundle["text"], PHRASE_DELIMITERS)
        groups = bundle["group"].combine_chunks().dictionary_encode()
        self.group_names = groups.dictionary
        self.groups = words.spread(groups.indices.to_numpy()[words.text_of_stretch])
        self.at = np.arange(len(words.numbers))
        self.n_words = 0
        self._room = words.spread(words.bounds[1:]) - self.at
        self._hashes = hash_values(self.group_names)[self.groups] * HASH_MULTIPLIER
        self._word_hashes = words.hashes()
        self._n_keys = n_partitions << _KEY_BITS

    def grow(self) -> np.ndarray:
        """Extend each n-gram by one word, dropping those with no next word, and return the keys."""
        self.keep(self._room[self.at] > self.n_words)
        combined = self._hashes + self._word_hashes[self.word(self.n_words)]
        self._hashes = (combined ^ combined >> 32) * HASH_MULTIPLIER
        self.n_words += 1
        return self._keys(self._hashes)

    def keep(self, mask: np.ndarray) -> None:
        """Retain only the n-grams selected by ``mask``."""
        self.at, self._hashes = self.at[mask], self._hashes[mask]

    def word(self, position: int) -> np.ndarray:
        """Return the vocabulary id of each n-gram's word at ``position``."""
        return self.words.numbers[self.at + position]

    def spell(self, indices: np.ndarray) -> pa.Table:
        """Return the target partition, group id and phrase text of the n-grams at ``indices``."""
        starts = self.at[indices]
        vocabulary = self.words.vocabulary.cast(pa.string())
        words = [
            vocabulary.take(self.words.numbers[starts + n]) for n in range(self.n_words)
        ]
        phrases = (
            pc.binary_join_element_wise(*words, " ")
            if words
            else pa.repeat("", len(starts))
        )
        targets = self._keys(self._hashes[indices]) >> _KEY_BITS
        return pa.table(
            {"target": targets, "group": self.groups[starts], "phrase": phrases}
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self._n_keys).view(np.int64)


def _assign_bundle_ids(batches: Batches, size: int) -> Batches:
    first_id = TaskContext.get().partitionId() << 32
    for bundle_id, bundle in enumerate(rebatch_by_size(batches, size), first_id):
        yield from bundle.append_column(
            "bundle", pa.repeat(bundle_id, len(bundle))
        ).to_batches()


def _summarize(batches: Batches, max_words: int, n_partitions: int) -> Batches:
    """Count n-gram keys per bundle and partition. Bundles are small enough to count exactly."""
    for bundle_id, bundle_batches in parcels.groups(batches, "bundle"):
        ngrams = _NgramCursor(pa.Table.from_batches(bundle_batches), n_partitions)
        all_keys = np.concatenate([ngrams.grow() for _ in range(max_words)])
        keys, counts = np.unique(all_keys, return_counts=True)
        partition_bounds = parcels.run_bounds(keys >> _KEY_BITS)
        # Encode the partitions in chunks to keep the temporary arrays small.
        step = len(partition_bounds) // max_words + 1
        for bounds in (
            partition_bounds[start : start + step + 1]
            for start in range(0, len(partition_bounds), step)
        ):
            chunk = slice(bounds[0], bounds[-1])
            chunk_offsets = bounds - bounds[0]
            yield pa.record_batch(
                {
                    "target": keys[bounds[:-1]] >> _KEY_BITS,
                    "bundle": np.full(len(bounds) - 1, bundle_id),
                    "mass": np.add.reduceat(counts[chunk], chunk_offsets[:-1]),
                    "keys": parcels.pack_deltas(keys[chunk], chunk_offsets),
                    "counts": parcels.pack_varints(counts[chunk], chunk_offsets),
                }
            )


def _select_candidates(
    _: int, batches: Batches, min_count: int, headroom: int
) -> Batches:
    """Merge one partition's summaries, then emit the candidate keys that occur in each bundle."""
    sweeps = (sweep for _, sweep in parcels.groups(batches, "sweep"))
    total_count = sum(pc.sum(batch["mass"]).as_py() for batch in next(sweeps))
    capacity = headroom * total_count // min_count + 1
    merged = FrequencySummary()
    for batch in next(sweeps):
        keys = parcels.unpack_deltas(batch["keys"])
        counts = parcels.unpack_varints(batch["counts"])
        merged = merged.merge(FrequencySummary(keys[0], counts[0]), capacity)
    candidates = pd.Index(merged.candidates(min_count))
    for batch in next(sweeps):
        keys, bounds = parcels.unpack_deltas(batch["keys"])
        hits = np.flatnonzero(candidates.get_indexer(keys) >= 0)
        rows = np.searchsorted(bounds, hits, "right") - 1
        bounds = parcels.run_bounds(rows)
        packed_keys = parcels.pack_deltas(keys[hits], bounds)
        yield pa.record_batch(
            {"bundle": batch["bundle"].take(rows[bounds[:-1]]), "keys": packed_keys}
        )


def _count_candidates(
    bundle: pa.Table, candidates: pa.Table, max_words: int, n_partitions: int
) -> pa.Table:
    """Count the candidate phrases in one bundle exactly.

    Every prefix of a frequent phrase is also frequent, so only candidates are extended.
    """
    candidate_keys = pd.Index(
        parcels.unpack_deltas(candidates["keys"].combine_chunks())[0]
    ).unique()
    ngrams = _NgramCursor(bundle, n_partitions)
    # For each word position, an id for the (group, n-gram) pair that starts there.
    ngram_ids = ngrams.groups.astype(np.int64)
    tables = []
    for position in range(-1, max_words):
        extended_ids = ngram_ids
        if position >= 0:
            ngrams.keep(candidate_keys.get_indexer(ngrams.grow()) >= 0)
            extended_ids = ngram_ids[ngrams.at] << 32 | ngrams.word(position)
        codes, uniques = pd.factorize(extended_ids)
        ngram_ids[ngrams.at] = codes
        representatives = np.zeros(len(uniques), np.int64)
        representatives[codes] = np.arange(len(codes))
        tables.append(
            ngrams.spell(representatives).append_column("count", [np.bincount(codes)])
        )

    phrase_counts = pa.concat_tables(tables).sort_by(
        [("target", "ascending"), ("group", "ascending")]
    )
    targets, groups, counts = (
        phrase_counts[name].to_numpy() for name in ("target", "group", "count")
    )
    bounds = parcels.run_bounds(targets, groups)
    return pa.table(
        {
            "target": targets[bounds[:-1]],
            "group": ngrams.group_names.take(groups[bounds[:-1]]).cast(pa.string()),
            "phrases": pc.binary_join(
                to_list_array(phrase_counts["phrase"].combine_chunks(), bounds), "\n"
            ),
            "counts": parcels.pack_varints(counts, bounds),
        }
    )


def _sum_frequent_counts(_: int, batches: Batches, min_count: int) -> Batches:
    """Sum the exact counts of one partition's candidates and keep those reaching ``min_count``."""
    running_totals = []
    for batch in batches:
        phrases = pc.split_pattern(batch["phrases"], "\n")
        groups = batch["group"].take(phrases.value_parent_indices())
        columns = [
            groups,
            phrases.flatten(),
            parcels.unpack_varints(batch["counts"])[0],
        ]
        rows = pa.concat_tables(
            [*running_totals, pa.table(columns, ["group", "phrase", "count"])]
        )
        sums = rows.group_by(["group", "phrase"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        running_totals = [sums.rename_columns(rows.column_names)]
    frequent = running_totals[0].filter(pc.field("count") >= min_count)
    n_words = pc.count_substring_regex(frequent["phrase"], "[^ ]+").cast(pa.int32())
    yield from frequent.add_column(2, "n_words", n_words).to_batches()
