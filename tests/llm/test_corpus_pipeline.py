from __future__ import annotations

import pytest

import corpus_pipeline
from reelcart.llm.tables import SCHEMAS
from tests.llm.support import write_corpus_dir, generate_text
from tests.support import make_df, sorted_rows


def make_document(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, "en", "web", None if text is None else len(text)


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = generate_text(100, 60)
    benchmark_item = generate_text(101, 20)
    short_text = generate_text(102, 30)
    clean = [(n, generate_text(n, 80)) for n in range(20)]
    # These texts are deliberately corrupted.
    low_quality = [
        (n, generate_text(n, 80).replace(" ", "### ")) for n in range(20, 40)
    ]
    injected = [
        (40, passage),
        (41, f"{generate_text(41, 30)}\n{passage}"),
        (42, passage),
    ]
    injected += [
        (43, short_text),
        (44, short_text),
        (45, f"{generate_text(45, 40)} {benchmark_item}"),
        (46, None),
    ]
    data_dir = write_corpus_dir(
        tmp_path,
        documents=[make_document(*row) for row in clean + low_quality + injected],
        labels=[(n, int(n < 20), 0) for n in range(5, 35)],
        benchmark=[(1, benchmark_item)],
    )
    expected = [*clean, (40, passage), (41, generate_text(41, 30)), (43, short_text)]
    result = sorted_rows(corpus_pipeline.run(spark, data_dir))
    assert [row[:5] for row in result] == [make_document(*row) for row in expected]
    assert all(
        len(token_ids) == n_tokens > 0 and round_trip
        for *_, token_ids, n_tokens, round_trip in result
    )


def test_empty_tables_produce_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus_dir(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("stage", "ids_left"),
    [
        (corpus_pipeline.keep_clean_documents, [None, 3, 3]),
        (corpus_pipeline.remove_repeated_lines, [None, 1, 2, 3, 3]),
        (corpus_pipeline.drop_near_duplicates, [None, 1, 3]),
        (corpus_pipeline.drop_benchmark_leaks, [None, 1, 2, 3, 3]),
        (corpus_pipeline.tokenize, [None, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, tmp_path, stage, ids_left
):
    texts = {None: generate_text(1, 100_000), 1: None, 2: "", 3: generate_text(2, 60)}
    extra_columns = (
        "kept string, row string, n_removed_lines string, leaks string, count string"
    )
    extra_columns += ", decoded_text string"
    rows = {n: (*make_document(n, text), *"abcdef") for n, text in texts.items()}
    docs = make_df(
        spark, [*rows.values(), rows[3]], f"{SCHEMAS['documents']}, {extra_columns}"
    )
    result = stage(spark, docs, write_corpus_dir(tmp_path)).drop(
        "token_ids", "n_tokens", "round_trip"
    )
    assert result.dtypes == docs.dtypes
    assert sorted_rows(result) == [rows[n] for n in ids_left]
