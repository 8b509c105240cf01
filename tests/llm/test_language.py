from __future__ import annotations

import math
import tracemalloc
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from reelcart.llm import jobs
from reelcart.llm.features import SparseRows
from reelcart.llm.language import _count_ngrams, identify_language, train_language_model
from tests.llm.support import write_corpus_dir, generate_text, read_table_rows
from tests.support import make_df, rows_of, sorted_rows

LABELLED_SCHEMA = "text string, lang string, score string"
# Synthetic languages: the same syllables transliterated into other scripts.
LATIN_TO_GREEK = str.maketrans("kalominepurstvw", "καλομινεπυρστβω")
LATIN_TO_CYRILLIC = str.maketrans("kalominepurstvw", "каломинепурствш")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def reference_char_ngrams(text: str) -> Counter:
    """Count the hashed unigram, forward bigram and centered trigram at each letter."""
    codes = [
        ord(character) if character.isalpha() else 0
        for character in f" {text.lower()} "
    ]
    counts: Counter = Counter()
    for before, letter, after in zip(codes, codes[1:], codes[2:]):
        state = 0
        for code in (letter, after, before) if letter else ():
            state = (state ^ state >> 15 ^ code) * 0x9E3779B1 % 2**32
            counts[state >> 16] += 1
    return counts


def l2_normalize(vector: dict[int, float]) -> Counter:
    norm = math.hypot(*vector.values())
    return Counter({ngram: value / norm for ngram, value in vector.items()})


@pytest.mark.parametrize(
    "texts",
    [
        [],
        ["", "12 ?"],
        [
            "a",
            "",
            "ΟΔΟΣ İstanbul ẞ",
            "漢字 かな 𠀀\0b",
            "aaaa aaaa",
            "aaaa aaaa",
            generate_text(1, 500),
            "",
        ],
    ],
)
def test_ngram_counts_match_reference(texts):
    counts = _count_ngrams(texts)
    entries = list(zip(counts.columns.tolist(), counts.values.tolist()))
    actual = [entries[start:stop] for start, stop in pairwise(counts.offsets)]
    assert actual == [sorted(reference_char_ngrams(text).items()) for text in texts]


@pytest.mark.parametrize("bits", [4, 31])
def test_tally_accepts_stacked_columns_without_mutating_inputs(bits):
    rows = np.uint32([2, 0, 2])
    columns = np.uint32([[7, 5, 7], [1, 5, 7]])
    counts = SparseRows.tally(rows, columns, 4, bits)
    assert counts.offsets.tolist() == [0, 1, 1, 3, 3]
    assert list(zip(counts.columns, counts.values)) == [(5, 2), (1, 1), (7, 3)]
    assert (rows.tolist(), columns.tolist()) == ([2, 0, 2], [[7, 5, 7], [1, 5, 7]])


def test_ngram_counting_has_bounded_peak_memory():
    text = "abcdefghi " * 20_000
    # Warm up first, because the initial call also builds the character class lookup table.
    _count_ngrams([text])
    tracemalloc.start()
    try:
        _count_ngrams([text])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 72 * len(text)


def test_document_frequencies_include_duplicates_and_exclude_blank_rows(spark):
    texts = [generate_text(n % 20, 600) for n in range(60)]
    rows = [(text, "aa") for text in [None, *texts, "", "12 ?"]] + [
        ("unlabelled", None)
    ]
    doc_freq = np.bincount(
        [ngram for text in texts for ngram in reference_char_ngrams(text)],
        minlength=2**16,
    )
    model = train_language_model(make_df(spark, rows, LABELLED_SCHEMA).coalesce(1))
    assert np.array_equal(
        model.idf, np.float32(1 + np.log((1 + len(texts)) / (1 + doc_freq)))
    )


def test_predictions_match_reference_centroid_cosine_similarity(spark):
    alphabets = {"aa": {}, "bb": str.maketrans("aeiou", "eioua"), "cc": LATIN_TO_GREEK}
    rows = [
        (generate_text(n, 9).translate(mapping), lang)
        for lang, mapping in alphabets.items()
        for n in range(9)
    ]
    train_rows, test_rows = rows[::2], rows[1::2]
    doc_freq = Counter(
        ngram for text, _ in train_rows for ngram in reference_char_ngrams(text)
    )

    def compute_tfidf(text: str) -> Counter:
        counts = reference_char_ngrams(text)
        idf = {
            ngram: 1 + math.log((1 + len(train_rows)) / (1 + doc_freq[ngram]))
            for ngram in counts
        }
        return l2_normalize(
            {ngram: math.sqrt(n) * idf[ngram] for ngram, n in counts.items()}
        )

    sums = {lang: Counter() for lang in alphabets}
    for text, lang in train_rows:
        sums[lang].update(compute_tfidf(text))
    model = train_language_model(
        make_df(spark, train_rows, LABELLED_SCHEMA), centroids_per_language=1
    )
    for row in identify_language(
        make_df(spark, test_rows, LABELLED_SCHEMA), model
    ).collect():
        vector = compute_tfidf(row.text)
        cosines = {
            lang: sum(x * vector[g] for g, x in l2_normalize(sums[lang]).items())
            for lang in sums
        }
        assert row.lang_pred == max(cosines, key=cosines.get)
        assert row.score == pytest.approx(max(cosines.values()), abs=1e-5)


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    docs = make_df(
        spark, [("one text", lang) for lang in ("zz", "aa", "mm")], LABELLED_SCHEMA
    )
    model = train_language_model(docs, max_languages=3)
    assert [row.lang_pred for row in identify_language(docs, model).collect()] == [
        "aa"
    ] * 3
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(docs, max_languages=2)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = {doc["doc_id"]: doc for doc in read_table_rows(sample_dir, "documents")}
    result = sorted_rows(jobs.identify_languages(spark, sample_dir))
    assert [row[:2] for row in result] == [(n, is_held_out(n)) for n in sorted(docs)]
    is_correct = [
        lang == docs[n]["lang"] for n, held_out, lang, *_ in result if held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98
    assert all(0 <= score <= 1 for *_, score, _ in result)

    relabelled = [
        (n, d["text"], "xx" if is_held_out(n) else d["lang"]) for n, d in docs.items()
    ]
    data_dir = write_corpus_dir(tmp_path, documents=relabelled[::-1])
    assert sorted_rows(jobs.identify_languages(spark, data_dir)) == result


def test_handles_multi_script_language_edge_case_rows_and_rejection(spark):
    rows = [
        (generate_text(n, 150).translate(LATIN_TO_CYRILLIC if n % 2 else {}), "aa")
        for n in range(300)
    ]
    rows += [(generate_text(0, 150).translate(LATIN_TO_GREEK), "bb")] * 500
    rows += [(None, "cc"), ("12 !", "cc"), ("unlabelled", None)]
    model = train_language_model(
        make_df(spark, rows, LABELLED_SCHEMA), texts_per_language=80
    )
    assert set(model.languages) == {"aa", "bb"}

    long_text = generate_text(999, 200_000)
    texts = [
        long_text,
        long_text[:9000].translate(LATIN_TO_CYRILLIC),
        "qqq zzz kalo",
        None,
        "",
        "12 ?",
    ]
    docs = make_df(spark, [(text,) for text in texts], LABELLED_SCHEMA)
    latin, cyrillic, unknown, *blank_rows = (
        identify_language(docs, model).drop("text", "lang").collect()
    )
    for row in (latin, cyrillic):
        assert row.lang_pred == "aa" and row.score > 0.9 and not row.rejected
    assert unknown.lang_pred == "aa" and unknown.rejected
    assert [tuple(row) for row in blank_rows] == [(0, "und", True)] * 3
    assert identify_language(docs.limit(0), model).collect() == []


def test_predicts_undetermined_without_training_rows(spark):
    docs = make_df(spark, [("some text",)], LABELLED_SCHEMA)
    result = identify_language(docs, train_language_model(docs))
    assert rows_of(result.select("lang_pred", "score", "rejected")) == [
        ("und", 0, True)
    ]
