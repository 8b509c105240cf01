from __future__ import annotations

from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkContext

from reelcart.llm import jobs
from reelcart.llm.decontamination import (
    PieceIndex,
    find_best_match_end,
    decontaminate,
    mark_leaks,
)
from reelcart.llm.tables import SCHEMAS
from tests.llm.support import DOCS_SCHEMA, generate_text, read_table_rows
from tests.support import make_df, rows_of, sorted_rows

WORDS_STRATEGY = st.lists(st.sampled_from("abc"), max_size=25)


def edit_distances_by_end_position(pattern: list, symbols: list) -> list[int]:
    row = [0] * (len(symbols) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, symbol in enumerate(symbols):
            row.append(
                min(
                    prev_row[j] + (symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, symbols):
    distances = edit_distances_by_end_position(pattern, symbols)
    assert find_best_match_end(pattern, symbols) == (
        min(distances),
        distances.index(min(distances)),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(WORDS_STRATEGY, min_size=1, max_size=4),
    st.lists(WORDS_STRATEGY, max_size=4),
    st.floats(0, 0.6),
)
def test_index_search_matches_brute_force(items, texts, error_rate):
    index = PieceIndex(
        [(n, " ".join(item)) for n, item in enumerate(items)], error_rate, 1
    )
    for text, leaks in zip(
        texts, index.search([" ".join(text) for text in texts]), strict=True
    ):
        distances = {
            n: min(edit_distances_by_end_position(item, text))
            for n, item in enumerate(items)
            if item
        }
        expected = {
            n: d for n, d in distances.items() if d <= int(error_rate * len(items[n]))
        }
        assert {leak.item_id: leak.edits for leak in leaks} == expected


def test_span_offsets_refer_to_original_text():
    item = "Die Straße führt zum großen Fluss"
    variant = "DIE STRASSE,  führt zum\ngroßen – Fluß"
    text = f"Süßes Maß 😀 {variant}. Ende"
    index = PieceIndex([(1, item), (2, "今日は天気がいいですね")], 0.2, 5)
    (leak,), (cjk_leak,) = index.search([text, "はい今日は天気がよいですね"])
    assert (leak.edits, text[leak.start : leak.end]) == (0, variant)
    assert tuple(cjk_leak) == (2, 1, 2, 13)


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [row["text"].casefold() for row in read_table_rows(sample_dir, "benchmark")]
    docs = read_table_rows(sample_dir, "documents")
    exact_match_ids = {
        doc["doc_id"] for doc in docs if any(i in doc["text"].casefold() for i in items)
    }
    result = jobs.find_benchmark_leaks(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert len(result) == len(docs)
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(exact_match_ids)
    )


def test_handles_edge_case_rows_and_multiple_blocks(spark):
    first_item = generate_text(1, 20)
    second_item = generate_text(2, 20)
    at_edit_limit = " ".join(
        "x" if n % 5 == 2 else word for n, word in enumerate(first_item.split())
    )
    over_edit_limit = " ".join(
        "x" if n % 4 == 2 else word for n, word in enumerate(first_item.split())
    )
    items = [
        (1, first_item),
        (1, first_item),
        (None, second_item),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    benchmark = make_df(spark, items, SCHEMAS["benchmark"])
    clean = [
        (1, None, "a"),
        (2, "", "b"),
        (3, over_edit_limit, "c"),
        (3, over_edit_limit, "c"),
    ]
    contaminated = [
        (None, at_edit_limit, "d"),
        (5, f"{generate_text(3, 200_000)} {second_item} {first_item}", "e"),
    ]
    docs = make_df(spark, clean + contaminated, f"{DOCS_SCHEMA}, leaks string")

    marked = mark_leaks(docs, benchmark, block_chars=300).filter("size(leaks) > 0")
    matches = marked.select("doc_id", "leaks.item_id", "leaks.edits")
    assert sorted_rows(matches) == [(None, [1], [4]), (5, [None, 1], [0, 0])]
    assert rows_of(decontaminate(docs, benchmark)) == clean
    assert decontaminate(docs, benchmark.limit(0)).count() == 6
    assert decontaminate(docs.limit(0), benchmark).collect() == []


def test_short_items_require_exact_match(spark):
    # The canary string is synthetic test data.
    items = [(1, "canary 26b5c67b86e14d1a9f3e"), (2, "Zyzzyva")]
    benchmark = make_df(spark, items, SCHEMAS["benchmark"])
    docs = make_df(
        spark, [(1, items[0][1]), (2, "a zyzzyva!"), (3, "a canary sings")], DOCS_SCHEMA
    )
    assert rows_of(decontaminate(docs, benchmark)) == [(3, "a canary sings")]
    assert decontaminate(docs, benchmark, min_words=2).count() == 2


def test_leaks_match_brute_force_at_any_block_size(spark, like_a_cluster):
    rng = Random(0)
    items = [rng.choices("abcd", k=rng.randint(3, 12)) for _ in range(12)]
    texts = [rng.choices("abcd", k=rng.randint(0, 40)) for _ in range(60)] * 2
    benchmark = make_df(spark, [*enumerate(map(" ".join, items))], SCHEMAS["benchmark"])
    docs = make_df(spark, [*enumerate(map(" ".join, texts))], DOCS_SCHEMA)
    expected = [
        [
            n
            for n, item in enumerate(items)
            if min(edit_distances_by_end_position(item, text)) <= len(item) // 5
        ]
        for text in texts
    ]
    for block_chars in (300, 10_000):
        marked = mark_leaks(docs, benchmark, block_chars=block_chars)
        assert sorted_rows(marked.select("doc_id", "leaks.item_id")) == [
            *enumerate(expected)
        ]


def test_multi_block_benchmark_is_not_broadcast(spark, monkeypatch):
    monkeypatch.delattr(SparkContext, "broadcast")
    items = [(n, generate_text(n, 20)) for n in range(30)]
    benchmark = make_df(spark, items, SCHEMAS["benchmark"])
    marked = mark_leaks(make_df(spark, items, DOCS_SCHEMA), benchmark, block_chars=2500)
    assert sorted_rows(marked.select("doc_id", "leaks.item_id")) == [
        (n, [n]) for n in range(30)
    ]
