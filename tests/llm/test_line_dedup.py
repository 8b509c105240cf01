from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from reelcart.llm import jobs
from reelcart.llm.line_dedup import remove_repeated_lines
from tests.llm.support import DOCS_SCHEMA, generate_text, read_table_rows
from tests.support import make_df, sorted_rows


def reference_line_dedup(
    docs: list[tuple], min_lines: int, min_words: int, min_copies: int | None
) -> list:
    """Track every run of lines by brute force and remove duplicates that meet a length or frequency threshold."""
    seen, result = set(), []
    line_counts = Counter(line.strip() for _, text in docs for line in text.split("\n"))
    frequent = {
        (line,)
        for line, count in line_counts.items()
        if min_copies and count >= min_copies
    }
    for doc_id, text in sorted(docs):
        lines = text.split("\n")
        non_blank_indices = [n for n, line in enumerate(lines) if line.strip()]
        removed = set()
        for start in range(len(non_blank_indices)):
            run, n_words = (), 0
            for index, next_index in pairwise([*non_blank_indices[start:], len(lines)]):
                run = (*run, lines[index].strip())
                n_words = n_words + len(lines[index].split())
                meets_threshold = (
                    len(run) >= min_lines or n_words >= min_words or run in frequent
                )
                if run in seen and meets_threshold:
                    removed.update(range(non_blank_indices[start], next_index))
                seen.add(run)
        deduplicated_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        result.append((doc_id, deduplicated_text, len(removed)))
    return result


@pytest.mark.parametrize(
    "least", [(3, 50, None), (5, 6, None), (1, 50, None), (3, 6, 130)]
)
def test_winnowing_finds_all_duplicate_runs(spark, like_a_cluster, least):
    options = dict(zip(("min_lines", "min_words", "min_copies"), least))
    rng = Random(options["min_lines"])
    line_pool = [
        "",
        " ",
        "hot",
        "hot",
        " hot\r",
        *(generate_text(n, n % 7 + 1) for n in range(12)),
    ]
    docs = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(0, 14)))) for n in range(300)
    ]
    df = make_df(spark, rng.sample(docs, len(docs)), DOCS_SCHEMA)
    result = remove_repeated_lines(df, **options)
    assert sorted_rows(result) == reference_line_dedup(docs, **options)


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    expected = reference_line_dedup(docs, 3, 50, 5)
    remaining_counts = Counter(
        line.strip() for _, text, _ in expected for line in text.split("\n")
    )
    assert max(count for line, count in remaining_counts.items() if line) < 5
    assert any(n_removed for *_, n_removed in expected)
    assert sorted_rows(jobs.remove_repeated_lines(spark, sample_dir)) == expected


def test_handles_edge_case_rows(spark):
    paragraph = generate_text(1, 50)
    long_text = "\n".join(f"line {n}" for n in range(60_000))
    unique_text = "\n".join(f"own {n}" for n in range(60_000))
    cases = [
        (None, f"{paragraph}\nlast", "last", 1),
        (1, None, None, 0),
        (2, "", "", 0),
        (3, paragraph, paragraph, 0),
        (3, paragraph, paragraph, 0),
        (4, long_text, long_text, 0),
        (5, f"first\n{long_text}\n{unique_text}", f"first\n{unique_text}", 60_000),
        (6, paragraph, "", 1),
    ]
    rows = [(doc_id, text, "old", "mine") for doc_id, text, *_ in cases]
    docs = make_df(spark, rows, f"{DOCS_SCHEMA}, n_removed_lines string, _doc_0 string")
    expected = [
        (doc_id, expected_text, n_removed, "mine")
        for doc_id, _, expected_text, n_removed in cases
    ]
    assert sorted_rows(remove_repeated_lines(docs)) == expected
    assert remove_repeated_lines(docs.limit(0)).collect() == []
