from __future__ import annotations

import os
import struct
from pathlib import Path
from random import Random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from reelcart.llm import jobs, tokenization, transducer
from reelcart.llm.piece_model import PieceType, parse_model
from reelcart.llm.transducer import Encoder
from tests.llm.support import DOCS_SCHEMA, generate_text, read_table_rows
from tests.support import make_df, rows_of

EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.text() | st.text("ab ▁\n\t=-.theéﬁ日😀é", max_size=80), max_size=8
)


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    size, length_prefix = len(payload), b""
    while size > 127:
        length_prefix = length_prefix + bytes([size & 127 | 128])
        size = size >> 7
    return bytes([field_number << 3 | 2]) + length_prefix + bytes([size]) + payload


def piece(text: str, score: float, kind: PieceType = PieceType.NORMAL) -> bytes:
    return encode_protobuf_field(
        1,
        encode_protobuf_field(1, text.encode())
        + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, kind),
    )


def build_unigram_model(*extra_pieces: bytes) -> bytes:
    """Build a synthetic unigram model with SentencePiece's NFKC normalizer and no byte pieces."""
    texts = "▁ a b e f h i t é ▁a ▁t ab ba he the ▁the aab fi".split()
    scores = [-2 - (n * 7 % 11) / 4 - 2.0 ** -(n % 7 + 3) for n in range(len(texts))]
    pieces = [piece("<unk>", 0, PieceType.UNKNOWN), *map(piece, texts, scores)]
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    return b"".join([*pieces, *extra_pieces, normalizer.serialized_model_proto()])


@pytest.fixture(scope="module")
def bpe_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], jobs.DEFAULT_TOKENIZER).read_bytes()


@pytest.fixture(scope="module")
def library(bpe_model):
    return sentencepiece.SentencePieceProcessor(model_proto=bpe_model)


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def encoders(request, bpe_model):
    model_proto = bpe_model if request.param == "bpe" else build_unigram_model()
    return Encoder(parse_model(model_proto)), sentencepiece.SentencePieceProcessor(
        model_proto=model_proto
    )


@settings(deadline=None, max_examples=150, derandomize=True)
@given(EDGE_CASE_TEXTS_STRATEGY)
def test_shortest_path_encoding_matches_sentencepiece(encoders, texts):
    encoder, reference = encoders
    assert encoder.encode(
        [text.encode() for text in texts]
    ).to_pylist() == reference.encode(texts)


def test_long_texts_without_whitespace_match_sentencepiece(encoders, monkeypatch):
    encoder, reference = encoders
    rng = Random(0)
    texts = [
        "".join(rng.choices(alphabet, k=4000))
        for alphabet in ("=", "a", "ACGT", "abthe")
    ]
    assert encoder.encode(
        [text.encode() for text in texts]
    ).to_pylist() == reference.encode(texts)
    monkeypatch.setattr(transducer, "_SHALLOW_BYTES", 1)
    texts = ["".join(rng.choices("abthe 日", k=30)) for _ in range(40)]
    assert [
        encoder.encode([text.encode()])[0].as_py() for text in texts
    ] == reference.encode(texts)


@pytest.mark.parametrize("algorithm", ["bpe", "unigram"])
def test_user_defined_pieces_match_sentencepiece(bpe_model, algorithm):
    symbols = ["<turn>", "<turn>>", "n><t", "ﬁx", "▁<b", "thea", "\n\n"]
    user_pieces = [piece(text, 0, PieceType.USER_DEFINED) for text in symbols]
    model_proto = (
        b"".join([bpe_model, *user_pieces])
        if algorithm == "bpe"
        else build_unigram_model(*user_pieces)
    )
    rng = Random(0)
    fragments = [*symbols, "the", "<b", *" <>abﬁx\n"]
    texts = ["".join(rng.choices(fragments, k=n % 12)) for n in range(2000)]
    ids = (
        Encoder(parse_model(model_proto))
        .encode([text.encode() for text in texts])
        .to_pylist()
    )
    assert ids == sentencepiece.SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )


def test_sample_documents_match_sentencepiece_and_round_trip(
    spark, sample_dir, library
):
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    result = jobs.tokenize_documents(spark, sample_dir).toArrow().to_pydict()
    expected = [texts_by_id.pop(doc_id) for doc_id in result["doc_id"]]
    assert not texts_by_id
    assert result["token_ids"] == library.encode(expected)
    assert result["decoded_text"] == expected and all(result["round_trip"])


def test_encodes_edge_case_rows_without_truncation(spark, bpe_model, library):
    texts = [
        None,
        "",
        " ",
        "<s>",
        "a▁b",
        "x" * 3000,
        generate_text(1, 300_000),
        "same",
        "same",
    ]
    docs_df = make_df(
        spark,
        [(None, text, "old") for text in texts],
        f"{DOCS_SCHEMA}, token_ids string",
    )
    model = parse_model(bpe_model)
    encoded_df = tokenization.encode(
        docs_df.withColumn("_result_0", docs_df.text), model, verify=True
    )
    columns = encoded_df.toArrow().to_pydict()
    assert columns["token_ids"] == library.encode([text or "" for text in texts])
    assert columns["n_tokens"] == [len(ids) for ids in columns["token_ids"]]
    assert columns["round_trip"] == [text != "a▁b" for text in texts]
    assert columns["_result_0"] == texts
    assert tokenization.decode(encoded_df.limit(0), model).collect() == []


def test_decode_matches_sentencepiece_for_edge_case_ids(spark, bpe_model, library):
    word_ids = library.encode("hello")
    truncated_char_ids = library.encode("😀\U00010437")[:-1]
    id_lists = [
        [],
        [1, *word_ids, 2],
        [0, *word_ids],
        truncated_char_ids,
        [library.piece_to_id("<0x20>"), *word_ids],
    ]
    ids_df = make_df(
        spark,
        [(ids,) for ids in [*id_lists, None, [None, -5, 10**6]]],
        "ids array<int>",
    )
    decoded_df = tokenization.decode(ids_df, parse_model(bpe_model), token_ids="ids")
    expected = [*map(library.decode, id_lists), "", library.decode([0, 0, 0])]
    assert [text for _, text in rows_of(decoded_df)] == expected


@pytest.mark.parametrize(
    "content",
    [b"", b"\x0a\xff", build_unigram_model(piece("<x>", 0, PieceType.UNUSED))],
    ids=len,
)
def test_rejects_malformed_or_unsupported_models(content):
    with pytest.raises(ValueError):
        parse_model(content)
