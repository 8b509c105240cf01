from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from reelcart.llm import parcels
from reelcart.llm.batches import lengths_to_offsets
from reelcart.llm.words import rebatch_by_size, split_words

INTEGER_STRATEGY = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)


def flatten_with_offsets(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(rows, []), np.int64), lengths_to_offsets(
        [len(row) for row in rows]
    )


@given(st.lists(st.lists(INTEGER_STRATEGY), min_size=1))
def test_varints_round_trip_from_sliced_array(rows):
    values, offsets = parcels.unpack_varints(
        parcels.pack_varints(*flatten_with_offsets(rows))[1:]
    )
    assert all(map(np.array_equal, (values, offsets), flatten_with_offsets(rows[1:])))


@given(st.lists(st.lists(st.integers(0, 2**63 - 1), min_size=1).map(sorted)))
def test_delta_encoding_round_trips_sorted_integers(rows):
    unpacked = parcels.unpack_deltas(parcels.pack_deltas(*flatten_with_offsets(rows)))
    assert all(map(np.array_equal, unpacked, flatten_with_offsets(rows)))


@given(st.lists(st.text("aB É.\n\t\x1c\xa0\0"), max_size=5))
def test_split_words_matches_regex(texts):
    words = split_words(pa.chunked_array([texts], pa.string()), b".\n")
    tokens = words.vocabulary.take(words.numbers).to_pylist()
    segments = [
        tokens[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert list(zip(words.text_of_stretch, segments)) == [
        (row, re.findall(rb"[^ \t]+", segment))
        for row, text in enumerate(texts)
        for segment in re.split(rb"[.\n]", text.encode().lower())
    ]


def test_rebatch_preserves_rows_and_stays_near_target_size():
    batches = [
        pa.record_batch({"text": [f"{n:0100}" for n in range(m)]}) for m in (3, 500, 1)
    ]
    tables = list(rebatch_by_size(iter(batches), 5000))
    assert pa.concat_tables(tables) == pa.Table.from_batches(batches)
    assert (
        all(5000 <= table.nbytes < 10_000 for table in tables[:-1]) and len(tables) > 5
    )
