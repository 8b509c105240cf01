"""SentencePiece encoding and decoding of a text column, without a shuffle.

The model is compiled once into a weighted transducer (see ``transducer``) and broadcast. The
broadcast takes about 300 bytes per vocabulary piece, regardless of corpus size.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelcart import storage
from reelcart.llm.batches import clean_text, lengths_to_offsets, with_computed_columns
from reelcart.llm.piece_model import PieceType, Piece, PieceModel, parse_model
from reelcart.llm.transducer import Encoder

# Each distinct word is encoded once per chunk, so larger chunks avoid more repeated work.
_CHUNK_BYTES = 1 << 21
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def load_model(spark: SparkSession, path: str) -> PieceModel:
    """Read a unigram or BPE ``.model`` file from any storage that Spark can read."""
    return parse_model(storage.read_bytes(spark, path))


def encode(
    docs: DataFrame, model: PieceModel, *, text: str = "text", verify: bool = False
) -> DataFrame:
    """Add ``token_ids``, the shortest-path segmentation of the full text, and ``n_tokens``.

    With ``verify``, the ids are decoded in the same pass, which adds ``decoded_text`` and
    ``round_trip``: whether the decoded text equals the input. The round trip fails where
    normalisation is lossy; for example, every model treats U+2581 as a space.

    Null or empty text has no tokens and decodes to the empty string. Strings such as ``<s>`` are
    treated as plain text. Rows are encoded independently, so duplicates get the same result.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_tokenizer = sc.broadcast((Encoder(model), _Decoder(model)))

    def encode_batch(texts: pa.Array) -> tuple:
        encoder, decoder = broadcast_tokenizer.value
        ids = encoder.encode(texts.cast(pa.binary()).to_pylist())
        if not verify:
            return ids, pc.list_value_length(ids)
        decoded = pa.array(decoder.decode(ids), texts.type)
        return ids, pc.list_value_length(ids), decoded, pc.equal(decoded, texts)

    output_schema = "token_ids array<int>, n_tokens int"
    if verify:
        output_schema += ", decoded_text string, round_trip boolean"
    return with_computed_columns(
        docs, clean_text(text), encode_batch, output_schema, _CHUNK_BYTES
    )


def decode(
    df: DataFrame, model: PieceModel, *, token_ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded_text`` by detokenising the ``token_ids`` column.

    A null or empty list decodes to the empty string. Control pieces are skipped, null and
    out-of-vocabulary ids become the model's unknown surface, and each invalid byte becomes U+FFFD.
    """
    broadcast_decoder = df.sparkSession.sparkContext.broadcast(_Decoder(model))
    return with_computed_columns(
        df,
        col(token_ids),
        lambda ids: (broadcast_decoder.value.decode(ids),),
        "decoded_text string",
    )


class _Decoder:
    """The inverse transducer. Each id has exactly one arc, so decoding is a lookup."""

    def __init__(self, model: PieceModel) -> None:
        def get_surface(piece: Piece) -> bytes:
            if piece.kind == PieceType.BYTE:
                return bytes([int(piece.text.strip("<>"), 16)])
            special_surfaces = {
                PieceType.CONTROL: "",
                PieceType.UNKNOWN: model.unknown_surface,
            }
            return special_surfaces.get(piece.kind, piece.text).encode()

        strip_prefix = model.dummy_prefix or model.squeeze_spaces
        self._surfaces = pa.array(map(get_surface, model.pieces), pa.large_binary())
        self._unknown = [piece.kind for piece in model.pieces].index(PieceType.UNKNOWN)
        self._holds_prefix = [
            strip_prefix and piece.text[:1] == " " for piece in model.pieces
        ]

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        surfaces = self._surfaces.take(ids)
        data = surfaces.buffers()[2].to_pybytes()
        token_offsets = lengths_to_offsets(pc.binary_length(surfaces).to_numpy())
        text_offsets = token_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        texts = []
        for start, stop in pairwise(text_offsets):
            if start < stop:
                start += self._holds_prefix[
                    ids[token_offsets.searchsorted(start, "right") - 1]
                ]
            texts.append(_decode_utf8(data[start:stop]))
        return texts


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
