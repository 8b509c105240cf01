from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from reelcart.llm import jobs, simhash
from tests.llm.support import (
    DOCS_SCHEMA,
    reference_component_labels,
    generate_text,
    read_table_rows,
)
from tests.support import make_df, settings, sorted_rows


def fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(
    ids: list[int], fingerprints: list[int], max_distance: int
) -> list[int]:
    adjacency = [
        [(a ^ b).bit_count() <= max_distance for b in fingerprints]
        for a in fingerprints
    ]
    return reference_component_labels(ids, adjacency)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize("min_shared", range(1, 9))
@pytest.mark.parametrize("key_bytes", [1, 3, 4])
def test_index_keys_cover_every_combination_of_shared_bytes(min_shared, key_bytes):
    keys = simhash.choose_index_positions(min_shared, key_bytes)
    for shared_positions in combinations(range(8), min_shared):
        assert any(set(key) <= set(shared_positions) for key in keys)


@pytest.mark.parametrize("key_bytes", [2, 3, 4])
def test_longer_keys_do_not_increase_shuffled_rows(key_bytes):
    shuffle_keys = simhash.choose_index_positions(4, key_bytes)
    assert len(set(shuffle_keys.values())) == 8
    assert all(
        len(key) == key_bytes and set(shuffle_key) <= set(key)
        for key, shuffle_key in shuffle_keys.items()
    )


def test_clusters_hamming_distance_four_at_any_byte_positions(spark):
    rng = Random(0)
    fingerprints, expected = [], []
    for positions in [*combinations(range(8), 4), *combinations(range(8), 5)]:
        bits = rng.getrandbits(64)
        first_id = len(fingerprints)
        fingerprints += [
            bits,
            bits ^ sum(1 << 8 * n + rng.randrange(8) for n in positions),
        ]
        expected += [first_id, first_id + (len(positions) > 4)]
    fingerprints_df = make_df(
        spark,
        list(enumerate(map(signed, fingerprints))),
        "id bigint, fingerprint bigint",
    )
    clustered_df = simhash.cluster_fingerprints(fingerprints_df).select(
        "id", "component_id"
    )
    assert sorted_rows(clustered_df) == list(enumerate(expected))


def test_sample_documents_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = read_table_rows(data_dir, "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [fingerprint(doc["text"]) for doc in docs]
    expected = zip(
        ids,
        (f"{bits:016x}" for bits in fingerprints),
        reference_components(ids, fingerprints, 4),
    )
    assert sorted_rows(jobs.group_near_duplicates(spark, data_dir)) == sorted(expected)


@pytest.mark.parametrize(("distance", "key_bytes"), [(4, 3), (4, 4), (6, 1)])
def test_splitting_large_buckets_into_blocks_preserves_clusters(
    spark, like_a_cluster, distance, key_bytes
):
    rng = Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(0, distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    ids = rng.sample(range(10_000), len(fingerprints))
    fingerprints_df = make_df(
        spark,
        list(zip(ids, map(signed, fingerprints))),
        "id bigint, fingerprint bigint",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        clustered_df = simhash.cluster_fingerprints(
            fingerprints_df, distance, key_bytes=key_bytes, block_size=4
        )
        actual = sorted_rows(clustered_df.select("id", "component_id"))
    assert actual == sorted(zip(ids, reference_components(ids, fingerprints, distance)))


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one TWO\vthree",
        "É é x\x1cy a b c",
        generate_text(1, 70_000),
    ]
    docs_df = make_df(
        spark,
        [(1, text, "old") for text in texts],
        f"{DOCS_SCHEMA}, fingerprint string",
    )
    actual = [row.fingerprint for row in simhash.with_fingerprint(docs_df).collect()]
    assert actual == [signed(fingerprint(text)) for text in texts]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    long_text = generate_text(1, 3000)
    second_text = generate_text(2, 50)
    third_text = generate_text(3, 50)
    expected_rows = [
        (None, third_text, 0, "a"),
        (1, None, 0, "b"),
        (3, long_text, 0, "c"),
        (3, second_text, None, "d"),
    ]
    duplicate_rows = [
        (2, " ", 0, "e"),
        (4, f"{long_text} more", 0, "f"),
        (None, long_text, 0, "g"),
        expected_rows[3],
    ]
    docs_df = make_df(
        spark, duplicate_rows + expected_rows, f"{DOCS_SCHEMA}, id int, row string"
    )
    assert sorted_rows(simhash.drop_near_duplicates(docs_df)) == sorted_rows(
        expected_rows
    )
    assert simhash.drop_near_duplicates(docs_df.limit(0)).collect() == []
