"""All conversations in this module are synthetic test data."""

from __future__ import annotations

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelcart.llm import chat, jobs
from reelcart.llm.chat_templates import Turn, parse_tagged, render, tagged, unescape
from reelcart.llm.tables import SCHEMAS
from tests.llm.support import read_table_rows
from tests.support import make_df, sorted_rows

CONTROL = [
    "</turn>",
    '<turn role="user">',
    "&lt;",
    "&amp;",
    "&",
    "<",
    "/turn",
    "lt;",
    '"',
    "\n",
]
TEXT_STRATEGY = st.text() | st.lists(st.sampled_from(CONTROL)).map("".join)
TURNS_STRATEGY = st.lists(
    st.builds(Turn, st.just("assistant") | TEXT_STRATEGY, TEXT_STRATEGY), max_size=6
)
CONVERSATION = [*map(Turn, ["user", "assistant"] * 2, ["a?", "[hm] b", "", "[so] a"])]


def expected_digests(conv_id: int | None, turns: list[Turn]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_hash, loss_hash = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return (
        conv_id,
        len(turns),
        transcript_hash,
        len(loss_text),
        loss_hash,
        len(tagged(turns)),
        False,
    )


def extract_span_texts(template) -> tuple[list[str], int | None]:
    formatted, spans, rewritten_at = render(template, CONVERSATION, ["assistant"])
    return [formatted[span.text_start : span.text_end] for span in spans], rewritten_at


@given(TURNS_STRATEGY)
def test_render_round_trips_with_exact_spans(turns):
    formatted, spans, rewritten_at = render(tagged, turns, ["assistant"])
    assert parse_tagged(formatted) == turns and rewritten_at is None
    for turn, span in zip(turns, spans, strict=True):
        assert formatted[span.start : span.end] == tagged([turn])
        assert unescape(formatted[span.text_start : span.text_end]) == turn.text
        assert span.loss == (turn.role == "assistant")


def test_finds_spans_in_custom_template_with_preamble_and_turn_numbers():
    def numbered_template(turns):
        return "Hello.\n" + "".join(
            f"{n} {t.role}: {t.text.upper()}a" for n, t in enumerate(turns)
        )

    assert extract_span_texts(numbered_template) == (
        [turn.text.upper() for turn in CONVERSATION],
        None,
    )


def test_detects_templates_that_rewrite_history():
    def strip_prior_reasoning(turns):
        history = [Turn(role, text.split("] ")[-1]) for role, text in turns[:-1]]
        return tagged([*history, turns[-1]])

    assert extract_span_texts(strip_prior_reasoning) == (["a?", "b", "", "[so] a"], 2)
    assert extract_span_texts(lambda turns: tagged(turns[-3:])) == (
        ["", "[hm] b", "", "[so] a"],
        3,
    )


def test_sample_conversations_match_expected_digests(spark, sample_dir):
    expected: dict[int, list[Turn]] = {}
    for row in sorted(
        read_table_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        expected.setdefault(row["conv_id"], []).append(Turn(row["role"], row["text"]))
    result = chat.digest_examples(jobs.format_conversations(spark, sample_dir))
    assert sorted_rows(result) == sorted(
        expected_digests(*item) for item in expected.items()
    )


def test_handles_edge_case_rows(spark):
    long_text = "é</turn>" * 200_000
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(None, 0, "assistant", long_text)] * 2
    turns_df = make_df(
        spark, rows, f"{SCHEMAS['conversations']}, stretch string, formatted int"
    )
    ordered = [Turn("user", "a"), Turn("user", "b"), Turn("", ""), Turn("user", "z")]
    expected = [
        expected_digests(None, [Turn("assistant", long_text)] * 2),
        expected_digests(1, ordered),
    ]
    assert (
        sorted_rows(chat.digest_examples(chat.format_conversations(turns_df)))
        == expected
    )
    assert (
        chat.digest_examples(chat.format_conversations(turns_df.limit(0))).collect()
        == []
    )


def test_large_conversation_is_split_across_tasks_without_losing_turns(
    spark, like_a_cluster
):
    turns = [Turn("assistant", f"{n:04}") for n in range(1000)]
    rows = [(1, 7 * min(n // 3, 300), *turn) for n, turn in enumerate(turns)]
    df = make_df(spark, rows[::-1], SCHEMAS["conversations"])
    unsplit_df = chat.format_conversations(df, turns_per_task=100)
    assert sorted_rows(chat.digest_examples(unsplit_df)) == [expected_digests(1, turns)]
    examples = chat.format_conversations(
        chat.split_conversations(df, 16), by=["conv_id", "part"]
    )
    parts = examples.selectExpr("part", "formatted", "spark_partition_id()").collect()
    _, texts, partition_ids = zip(*sorted(parts))
    assert list(texts) == [
        tagged(turns[start : start + 16]) for start in range(0, 1000, 16)
    ]
    assert len(set(partition_ids)) > 4


@pytest.mark.parametrize("turns_per_task", [30, 512])
def test_detects_late_history_rewrite_regardless_of_task_size(spark, turns_per_task):
    def truncating_template(turns):
        return "".join(f"[{role}] {text}\n" for role, text in turns[-150:])

    turns = [Turn(("user", "assistant")[n % 2], f"text {n}") for n in range(201)]
    df = make_df(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], SCHEMAS["conversations"]
    )
    examples = chat.format_conversations(
        df, truncating_template, turns_per_task=turns_per_task
    )
    (example,) = examples.collect()
    assert (example.formatted, example.rewritten_at) == (
        truncating_template(turns),
        150,
    )
    texts = [
        example.formatted[span.text_start : span.text_end] for span in example.spans
    ]
    assert texts == [""] * 51 + [turn.text for turn in turns[51:]]
    assert {span.start for span in example.spans} == {None}
