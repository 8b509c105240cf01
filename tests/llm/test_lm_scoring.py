from __future__ import annotations

import math
import shutil
import zlib
from collections import Counter
from random import Random
from statistics import median

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from reelcart.llm import elias_fano, jobs, lm_scoring, ngram_trie, parcels
from reelcart.llm.lm_scoring import (
    BASE_SCORES,
    load_ngram_model,
    score_texts,
    train_ngram_model,
)
from reelcart.llm.ngram_model import Prior
from tests.llm.support import DOCS_SCHEMA, generate_text, read_table_rows
from tests.support import assert_matches_sql, assert_same_rows, make_df, sorted_rows

END = b" "
VALUES_STRATEGY = st.lists(st.integers(0, 2**63 - 1)) | st.lists(
    st.integers(0, 700), max_size=400
)


class ReferenceModel:
    """Reference n-gram model that keeps counts in hash tables and computes each prior directly."""

    def __init__(self, texts: list[str], order: int) -> None:
        self.order = order
        self.followers = Counter()
        self.contexts = Counter()
        for *context, word in (ngram for text in texts for ngram in self.grams(text)):
            suffixes = [tuple(context[start:]) for start in range(order)]
            self.contexts.update(suffixes)
            self.followers.update((*suffix, word) for suffix in suffixes)
        self.words = [ngram[0] for ngram in self.followers if len(ngram) == 1]

    def grams(self, text: str | None) -> list[list[bytes]]:
        tokens = (
            [END] * (self.order - 1) + (text or "").encode().lower().split() + [END]
        )
        return [tokens[n : n + self.order] for n in range(len(tokens) - self.order + 1)]

    def probability(self, *ngram: bytes) -> float:
        n, context = self.contexts[()], ngram[:-1]
        if not context:
            return (self.followers[ngram] + 1) / (n + len(self.words) + 1)
        expected_count = n * math.prod(self.followers[word,] / n for word in context)
        prior = Prior().strength * (1 + expected_count) ** Prior().growth
        smoothed_count = self.followers[ngram] + prior * self.probability(*ngram[1:])
        return smoothed_count / (self.contexts[context] + prior)

    def figures(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        n_known = sum(self.followers[ngram[-1],] > 0 for ngram in ngrams)
        base_score = sum(math.log10(self.probability(ngram[-1])) for ngram in ngrams)
        return (
            len(ngrams),
            n_known,
            base_score,
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def generate_markov_texts(seed: int, count: int) -> list[str]:
    """Generate second-order Markov texts: a bigram mostly predicts the next word, a unigram does not."""
    rng, texts = Random(seed), []
    for _ in range(count):
        words = [rng.randrange(12), rng.randrange(12)]
        for _ in range(rng.randint(0, 30)):
            likely_word = (3 * words[-2] + words[-1] ** 2 + words[-2] // 4) % 12
            words.append(likely_word if rng.random() < 0.9 else rng.randrange(400))
        texts.append(" ".join(f"W{word}" for word in words[rng.randint(0, 2) :]))
    return texts


def make_docs_df(spark, texts: list[str]):
    return make_df(spark, list(enumerate(texts)), DOCS_SCHEMA)


@given(VALUES_STRATEGY, VALUES_STRATEGY)
def test_elias_fano_indexing_and_search_match_sorted_array(values, queries):
    values, queries = np.array(sorted(values), np.int64), np.array(
        queries + values, np.int64
    )
    sequence = elias_fano.EliasFanoSequence(elias_fano.encode(values))
    assert np.array_equal(sequence[np.arange(len(sequence))], values)
    positions, found = sequence.successor(queries)
    assert np.array_equal(positions, np.searchsorted(values, queries))
    assert np.array_equal(found, np.isin(queries, values))


def test_elias_fano_overhead_is_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(1000 << 10, size=1000))
    assert len(elias_fano.encode(values)) * 8 <= 1000 * (10 + 2) + 400


@given(*[st.lists(st.tuples(*[st.integers(0, 3) | st.just(2**62)] * 3))] * 2)
def test_trie_finds_longest_match(stored_ngrams, query_ngrams):
    ngrams, queries = (
        np.array(rows, np.int64).reshape(-1, 3).T
        for rows in (stored_ngrams, query_ngrams)
    )
    vocabulary, levels = ngram_trie.build_levels(ngrams, np.ones(len(stored_ngrams)))
    values = [-300 * level.counts.astype(np.int64) for level in levels[1:]]
    matches = ngram_trie.Trie(ngram_trie.serialize(vocabulary, levels, values)).match(
        queries
    )
    counts = Counter(ngram[:length] for ngram in stored_ngrams for length in (1, 2, 3))
    for ngram, count, length, value in zip(query_ngrams, *matches, strict=True):
        assert count == counts[ngram[:1]]
        assert length == max([1, *(n for n in (2, 3) if ngram[:n] in counts)])
        assert length == 1 or value == -300 * counts[ngram[:length]]


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_within_quantization_error(spark, like_a_cluster, order):
    train_texts = generate_markov_texts(1, 200)
    texts = [*generate_markov_texts(2, 60), "never seen", None]
    reference = ReferenceModel(train_texts, order)
    for *context, _ in reference.grams("w1 w2 never w3"):
        total = sum(
            reference.probability(*context, word)
            for word in [*reference.words, b"unknown"]
        )
        assert total == pytest.approx(1)
    model = train_ngram_model(
        make_docs_df(spark, train_texts), order=order, tokens_per_shard=100
    )
    for doc_id, *metrics, score in sorted_rows(
        score_texts(make_docs_df(spark, texts), model)
    ):
        *expected, exact_score = reference.figures(texts[doc_id])
        assert metrics == pytest.approx(expected, rel=1e-12)
        assert abs(score - exact_score) <= metrics[0] / 32 + 1e-9


@pytest.mark.parametrize(("order", "common_words"), [(3, 0), (4, 2), (4, 100)])
def test_text_probabilities_sum_to_one(spark, order, common_words):
    train_texts = ["", "a", "a", "b", "a b", "a a b"] * 20 + [""] * 300
    texts = longest_texts = [""]
    for _ in range(7):
        longest_texts = [
            f"{text} {word}" for text in longest_texts for word in ("a", "b", "unknown")
        ]
        texts = texts + longest_texts
    model = train_ngram_model(
        make_docs_df(spark, train_texts), order=order, common_words=common_words
    )
    total = (
        score_texts(make_docs_df(spark, texts), model)
        .agg(F.sum(F.pow(10.0, "score")))
        .first()[0]
    )
    assert total == pytest.approx(1, abs=0.08)


def test_counts_stay_exact_with_sharding_and_rare_words(
    spark, like_a_cluster, tmp_path
):
    train_texts = generate_markov_texts(1, 200)
    texts = generate_markov_texts(2, 60)
    reference = ReferenceModel(train_texts, 3)
    results = []
    for shard_size in (20, 10**6):
        options = {
            "common_words": 5,
            "tokens_per_shard": shard_size,
            "model_dir": f"{tmp_path}/{shard_size}",
        }
        model = train_ngram_model(make_docs_df(spark, train_texts), **options)
        assert (
            len(model.counts) <= 6
            and len([*tmp_path.glob(f"{shard_size}/*.trie")]) == model.n_shards
        )
        results.append(sorted_rows(score_texts(make_docs_df(spark, texts), model)))
    assert_same_rows(*results)
    assert_same_rows(
        [row[1:4] for row in results[0]], [reference.figures(t)[:3] for t in texts]
    )
    with pytest.raises(FileExistsError):
        train_ngram_model(make_docs_df(spark, train_texts), model_dir=str(tmp_path))


@pytest.mark.parametrize("n_training", [0, 200])
def test_model_loaded_from_copied_directory_gives_same_scores(
    spark, tmp_path, n_training
):
    train_df = make_docs_df(spark, generate_markov_texts(1, 200)).limit(n_training)
    docs_df = make_docs_df(spark, [*generate_markov_texts(2, 60), None])
    options = {"order": 4, "prior": Prior(3.0, 0.5), "common_words": 5}
    model = train_ngram_model(train_df, model_dir=str(tmp_path / "trained"), **options)
    loaded_model = load_ngram_model(
        spark, str(shutil.copytree(tmp_path / "trained", tmp_path / "copy"))
    )
    assert loaded_model.folder.endswith("/copy") and loaded_model.prior == model.prior
    assert_same_rows(
        sorted_rows(score_texts(docs_df, loaded_model)),
        sorted_rows(score_texts(docs_df, model)),
    )


def test_load_rejects_incomplete_model(spark, tmp_path):
    (tmp_path / "0.trie").touch()
    with pytest.raises(FileNotFoundError, match="no finished"):
        load_ngram_model(spark, str(tmp_path))


def test_higher_order_improves_held_out_score(spark):
    train_df = make_docs_df(spark, generate_markov_texts(1, 2000))
    held_out_df = make_docs_df(spark, generate_markov_texts(2, 200))
    (base_score, bigram_score), (_, trigram_score) = (
        score_texts(held_out_df, train_ngram_model(train_df, order=order))
        .agg(F.sum("base_score"), F.sum("score"))
        .first()
        for order in (2, 3)
    )
    assert trigram_score > 0.7 * max(base_score, bigram_score)


def test_sample_scores_match_sql_and_beat_unigram_baseline(spark, sample_dir, tmp_path):
    docs = read_table_rows(sample_dir, "documents")
    docs_with_split = [
        doc | {"held_out": zlib.crc32(b"%d" % doc["doc_id"]) % 7 == 2} for doc in docs
    ]
    pq.write_table(
        pa.Table.from_pylist(docs_with_split), tmp_path / "documents.parquet"
    )
    scores_df = jobs.score_documents(spark, sample_dir)
    assert_matches_sql(scores_df.drop("score"), tmp_path, BASE_SCORES)
    base_score, score = (
        scores_df.filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    )
    assert base_score < score < 0


def test_skewed_bigram_is_balanced_across_tasks(
    spark, like_a_cluster, monkeypatch, tmp_path
):
    docs_df = make_docs_df(
        spark, [f"{generate_text(n, 100)} {'ha ' * 100}" for n in range(200)]
    )
    model = train_ngram_model(docs_df, tokens_per_shard=1000)
    score_in_shard = lm_scoring._score_in_shard

    def record_task_load(broadcast, n_targets, batches):
        shard_results = (
            score_in_shard(broadcast.value, *group)
            for group in parcels.groups(batches, "target")
        )
        task_load = sum(
            sums.n_tokens.sum() for result in shard_results for sums in result
        )
        (tmp_path / str(TaskContext.get().partitionId())).write_text(str(task_load))
        return iter([])

    monkeypatch.setattr(lm_scoring, "_answer", record_task_load)
    score_texts(docs_df, model).collect()
    task_loads = [int(path.read_text()) for path in tmp_path.iterdir()]
    assert sum(task_loads) == model.n_tokens and max(task_loads) < 2 * median(
        task_loads
    )


def test_scoring_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (None, "a"),
        (None, "b"),
        (-5, None),
        (2, ""),
        (3, "A\tb"),
        (3, "A\tb"),
        (2**62, long_text),
    ]
    docs_df = make_df(
        spark, [(*row, "k", 1) for row in rows], f"{DOCS_SCHEMA}, key string, score int"
    )
    reference = ReferenceModel([text for _, text in rows], 3)
    result = sorted_rows(score_texts(docs_df, model := train_ngram_model(docs_df)))
    assert [row[0] for row in result] == [None, -5, 2, 3, 2**62]
    for key, *metrics, score in result:
        *expected, exact_score = np.sum(
            [reference.figures(text) for k, text in rows if k == key], axis=0
        )
        assert (
            metrics == pytest.approx(expected)
            and abs(score - exact_score) <= metrics[0] / 32
        )
    assert score_texts(docs_df.limit(0), model).collect() == []
    untrained_scores_df = score_texts(
        docs_df.filter("doc_id = 3"), train_ngram_model(docs_df.limit(0))
    )
    assert sorted_rows(untrained_scores_df) == [(3, 6, 0, 0.0, 0.0)]
