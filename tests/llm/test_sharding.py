from __future__ import annotations

import math
import zlib
from dataclasses import replace

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reelcart.llm import jobs
from reelcart.llm.sharding import (
    Shard,
    assign_shards,
    choose_shard,
    build_uniform_layout,
    write_shards,
)
from tests.llm.support import DOCS_SCHEMA, write_corpus_dir
from tests.support import make_df, settings, sorted_rows


def compute_placements(spark, *layouts: list[Shard]) -> list[np.ndarray]:
    columns = (
        choose_shard("id", layout).alias(str(n)) for n, layout in enumerate(layouts)
    )
    return [
        column.to_numpy() for column in spark.range(40_000).select(*columns).toArrow()
    ]


def shares(shards: np.ndarray) -> np.ndarray:
    return np.bincount(shards) / len(shards)


def reference_placement(key: int, layout: list[Shard]) -> int:
    """Pick a shard by weighted rendezvous hashing at each tree level. Assumes no vacant shards."""
    seed = xxh64_intdigest(str(key).encode(), 42)
    path = ""
    for level in ("region", "rack", "number"):
        scores = {}
        for name in {getattr(shard, level) for shard in layout}:
            weight = sum(
                shard.weight for shard in layout if getattr(shard, level) == name
            )
            hash_bits = xxh64_intdigest(f"{path}/{name}".encode(), seed) >> 11
            scores[name] = -math.log((hash_bits + 1) / 2**53) / weight
        selected = min(scores, key=scores.get)
        layout = [shard for shard in layout if getattr(shard, level) == selected]
        path = f"{path}/{selected}"
    return selected


def test_shards_and_slots_match_reference_placement(spark):
    layout = [
        replace(shard, weight=1 + shard.number % 5 / 2)
        for shard in build_uniform_layout(12)
    ]
    # Flip the sign bit so that unsigned hashes sort in signed order.
    keys = sorted(
        range(2000), key=lambda key: xxh64_intdigest(str(key).encode(), 42) ^ 1 << 63
    )
    shards = [reference_placement(key, layout) for key in keys]
    expected = [
        (key, shards[n], shards[:n].count(shards[n])) for n, key in enumerate(keys)
    ]
    assert sorted_rows(assign_shards(spark.range(2000), layout, key="id")) == sorted(
        expected
    )


def test_adding_shard_rebalances_evenly_and_moves_rows_only_to_new_shard(spark):
    placements = compute_placements(
        spark, *(build_uniform_layout(n) for n in range(1, 12))
    )
    for new_shard, (before, after) in enumerate(zip(placements, placements[1:]), 1):
        assert set(after[before != after]) == {new_shard}
        assert shares(after) == pytest.approx(1 / (new_shard + 1), abs=0.01)


def test_layout_change_only_moves_rows_to_or_from_affected_subtree(spark):
    layout = build_uniform_layout(12)
    reweighted_layout = [replace(layout[0], weight=3.0), *layout[1:]]
    failed_layout = [replace(layout[0], vacant=True), *layout[1:]]
    before, after_reweight, after_failure = compute_placements(
        spark, layout, reweighted_layout, failed_layout
    )
    assert shares(after_reweight) == pytest.approx(
        np.array([3, *[1] * 11]) / 14, abs=0.01
    )
    assert set(after_reweight[before != after_reweight]) <= {0, 1, 2, 3}
    assert set(after_reweight[(before != after_reweight) & (before < 4)]) <= {0, 1}
    assert set(before[before != after_failure]) == {0} and 0 not in after_failure


def test_slots_are_contiguous_and_independent_of_partitioning(spark, tmp_path):
    docs_df = spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text")
    sharded_df = assign_shards(docs_df, build_uniform_layout(3))
    expected = sorted_rows(sharded_df)
    with settings(spark, {"spark.sql.shuffle.partitions": 37}):
        assert (
            sorted_rows(assign_shards(docs_df.repartition(5), build_uniform_layout(3)))
            == expected
        )
    for shard, n_rows in write_shards(sharded_df, str(tmp_path / "out")).collect():
        written_df = spark.read.parquet(str(tmp_path / "out" / f"shard={shard}"))
        assert sorted(row.slot for row in written_df.collect()) == list(range(n_rows))


def test_handles_null_keys_duplicate_keys_and_column_name_collisions(spark):
    rows = [
        (None, "a", "x", 7),
        (None, None, "x", 7),
        (1, "b", "x", 7),
        (1, "b", "x", 7),
    ]
    docs_df = make_df(spark, rows, f"{DOCS_SCHEMA}, shard string, _range_0 int")
    sharded_df = assign_shards(docs_df, build_uniform_layout(1))
    assert sorted_rows(sharded_df.select("shard", "slot", "_range_0")) == [
        (0, n, 7) for n in range(4)
    ]
    assert assign_shards(docs_df.limit(0), build_uniform_layout(8)).collect() == []


def test_manifest_size_and_checksum_cover_full_text(spark, tmp_path):
    texts = [None, "", "é😀", "long " * 500_000]
    manifest_df = jobs.shard_documents(
        spark, write_corpus_dir(tmp_path, documents=[*enumerate(texts)])
    )
    for (
        doc_id,
        size,
        crc,
        strategy,
        shard,
        _,
        shard_after_scale_out,
    ) in manifest_df.collect():
        content = (texts[doc_id] or "").encode()
        assert (size, crc, strategy) == (len(content) + 1, zlib.crc32(content), "key")
        assert shard in range(8) and shard_after_scale_out in (shard, 8)


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "a", "b", 0)], [Shard(0, "a", "b")] * 2]
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        choose_shard("id", layout)
