from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelcart.llm import jobs
from reelcart.llm.collocations import (
    TOP_COLLOCATIONS_SQL,
    mine_collocations,
    score_phrases,
)
from reelcart.llm.frequent_phrases import FrequencySummary, frequent_phrases
from tests.support import assert_matches_sql, make_df, rows_of, sorted_rows

TEXTS_SCHEMA = "lang string, text string"
COUNTS_SCHEMA = "group string, phrase string, n_words int, count bigint"


def count_phrases(docs: list[tuple]) -> Counter:
    counts = Counter()
    for lang, text in docs:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                stops = range(start, min(start + 5, len(words)) + 1)
                counts.update((lang or "und", *words[start:stop]) for stop in stops)
    return counts


def reference_collocations(
    docs: list[tuple], min_count: int, top: int, nested_percent: int
) -> list[tuple]:
    counts = count_phrases(docs)
    candidates = [
        (key[0], " ".join(key[1:]), count)
        for key, count in counts.items()
        if count >= min_count
    ]
    scored = {}
    for lang, phrase, count in candidates:
        words, total_words = phrase.split(" "), counts[lang,]
        enclosing_counts = (
            n
            for group, other, n in candidates
            if group == lang and f" {phrase} " in f" {other} "
        )
        if (
            len(words) > 1
            and sum(100 * n >= nested_percent * count for n in enclosing_counts) == 1
        ):
            split_counts = [
                (counts[lang, *words[:k]], counts[lang, *words[k:]])
                for k in range(1, len(words))
            ]
            scores = [
                1000 * count * total_words // (left * right)
                for left, right in split_counts
            ]
            row = (
                phrase,
                count,
                *split_counts[scores.index(min(scores))],
                total_words,
                min(scores),
            )
            scored.setdefault(lang, []).append(row)
    return sorted(
        (lang, rank, *row)
        for lang, rows in scored.items()
        for rank, row in enumerate(
            sorted(rows, key=lambda r: (-r[5], -r[1], r[0].encode())), 1
        )
        if rank <= top
    )


def generate_random_docs(seed: int) -> list[tuple]:
    rng = Random(seed)
    tokens = [
        *"a B c É é ￿ 😀 x\xa0y . , ! \n \t".split(" "),
        "new york",
        "one two Three four 5 6",
    ]
    tokens += [f"rare{n}" for n in range(400)]
    weights = [40] * 15 + [1] * 400
    texts = (
        " ".join(rng.choices(tokens, weights, k=rng.randint(0, 60))) for _ in range(300)
    )
    return [(rng.choice(["en", "de", "und", None]), text) for text in texts]


@given(st.lists(st.lists(st.integers(0, 30) | st.integers(0, 2))), st.integers(1, 12))
def test_merged_summaries_keep_every_frequent_key(streams, threshold):
    exact = Counter(key for stream in streams for key in stream)
    capacity = exact.total() // threshold + 1
    summaries = [
        FrequencySummary(*np.unique(np.array(keys, int), return_counts=True))
        for keys in streams
    ]
    partial_merges = (
        reduce(
            lambda acc, summary: acc.merge(summary, capacity), half, FrequencySummary()
        )
        for half in (summaries[::2], summaries[1::2])
    )
    merged = FrequencySummary.merge(*partial_merges, capacity)
    counters = dict(zip(merged.keys, merged.counts))
    assert len(counters) <= capacity and merged.error < threshold
    assert all(
        0 <= count - counters.get(key, 0) <= merged.error
        for key, count in exact.items()
    )
    assert {key for key in exact if exact[key] >= threshold} <= set(
        merged.candidates(threshold)
    )


@pytest.mark.parametrize(("min_count", "headroom"), [(1, 1), (7, 1), (7, 8)])
def test_counts_are_exact_at_any_capacity(spark, like_a_cluster, min_count, headroom):
    docs = generate_random_docs(min_count)
    options = {"min_count": min_count, "headroom": headroom, "bundle_bytes": 2000}
    counts = (
        (key[0], " ".join(key[1:]), len(key) - 1, n)
        for key, n in count_phrases(docs).items()
    )
    expected = sorted(row for row in counts if row[-1] >= min_count)
    assert (
        sorted_rows(frequent_phrases(make_df(spark, docs, TEXTS_SCHEMA), **options))
        == expected
    )


@pytest.mark.parametrize(("top", "nested_percent"), [(2000, 100), (15, 60)])
def test_rankings_match_brute_force(spark, like_a_cluster, top, nested_percent):
    docs = generate_random_docs(top)
    options = {"min_count": 4, "top": top, "nested_percent": nested_percent}
    result = mine_collocations(make_df(spark, docs, TEXTS_SCHEMA), **options)
    assert sorted_rows(result) == reference_collocations(docs, **options)


def test_sample_documents_match_reference_sql(spark, sample_dir):
    result = jobs.find_collocations(spark, sample_dir)
    assert not result.isEmpty()
    assert_matches_sql(result, sample_dir, TOP_COLLOCATIONS_SQL)


def test_plan_shuffles_summaries_once_without_broadcast(spark, capsys):
    frequent_phrases(make_df(spark, [("en", "a b")], TEXTS_SCHEMA)).explain()
    plan = capsys.readouterr().out
    # One shuffle each for the summaries, the candidates, the texts and the exact counts.
    assert plan.count("Exchange") == 4 and "Broadcast" not in plan


def test_scores_are_exact_beyond_64_bits(spark):
    total_words = 10**15 - 1
    left = 10**13
    right = 10**14
    count = 10**12
    rows = [
        ("en", "", 0, total_words),
        ("en", "a", 1, left),
        ("en", "b", 1, right),
        ("en", "a b", 2, count),
    ]
    scored = score_phrases(make_df(spark, rows, COUNTS_SCHEMA))
    assert rows_of(scored) == [("en", "a b", count, left, right, total_words, 999)]


def test_handles_edge_case_rows(spark):
    docs = [
        ("en", None),
        ("en", ""),
        (None, "x y"),
        (None, "x y"),
        ("fr", "la " * 300_000),
    ]
    extra_columns = "group int, bundle string, phrase int, count int"
    df = make_df(
        spark,
        [(*doc, 1, "b", 2, 3) for doc in docs],
        f"{TEXTS_SCHEMA}, {extra_columns}",
    )
    result = sorted_rows(mine_collocations(df, min_count=2, bundle_bytes=100))
    assert result == reference_collocations(docs, 2, 2000, 100) and len(result) == 5
    for no_text_df in (df.limit(0), df.filter("lang = 'en'")):
        assert mine_collocations(no_text_df).collect() == []
