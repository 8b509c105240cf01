"""Camera message format: one JSON object per line, with a base64-encoded image."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from reelcart.functions.encoding import from_base64
from reelcart.operators.rows import evaluate_once

# Message fields, in serialization order.
FRAME_FIELDS = {
    "timestamp": "double",
    "frame_id": "bigint",
    "filename": "string",
    "data": "string",
}

# Error codes for invalid messages, in validation order.
NOT_JSON = "not_json"
MISSING_FIELD = "missing_field"
BAD_BASE64 = "bad_base64"
NOT_IMAGE = "not_picture"

ERROR_DESCRIPTIONS = {
    NOT_JSON: "the line is not one complete JSON object",
    MISSING_FIELD: "frame_id, filename or data is missing",
    BAD_BASE64: "data is not standard padded base64",
    NOT_IMAGE: "the bytes are no complete picture",
}

_FRAME_DDL = ", ".join(
    f"{name}: {data_type}" for name, data_type in FRAME_FIELDS.items()
)
# The key is random so that a sender cannot inject JSON that closes or spoofs the envelope.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"
_ENVELOPE_SCHEMA = f"{_SENTINEL_FIELD} array<struct<{_FRAME_DDL}, {_SENTINEL_FIELD}: boolean>>, corrupt string"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
# Escape non-ASCII characters so that Unicode line separators cannot split a message.
_ASCII_JSON_OPTIONS = {"writeNonAsciiCharacterAsCodePoint": "true"}


def parse_frames(messages: DataFrame) -> DataFrame:
    """Parse ``line`` into the four frame fields and a ``malformed`` flag, in batch or streaming.

    A line is malformed unless it is exactly one complete JSON object whose frame fields have
    their declared types. A malformed line's fields are null.
    """
    # Spark's JSON parser stops after the first value in a line. Wrapping the line in an envelope
    # forces it to read up to the sentinel, which detects trailing text and concatenated messages.
    wrapped_line = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        "line",
        lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    parsed_df = evaluate_once(
        messages,
        envelope=from_json(wrapped_line, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    frame, next_element = (
        get(f"envelope.{_SENTINEL_FIELD}", position) for position in range(2)
    )
    is_valid = (
        isnull("envelope.corrupt") & frame.isNotNull() & next_element[_SENTINEL_FIELD]
    )
    return parsed_df.select(
        *messages.columns,
        coalesce(~is_valid, lit(True)).alias("malformed"),
        *(when(is_valid, frame[name]).alias(name) for name in FRAME_FIELDS),
    )


def unpack_frames(messages: DataFrame) -> DataFrame:
    """Parse messages, adding the decoded ``payload`` and any first validation error as ``fault``.

    Checking that the payload is a valid image is left to the codec.
    """
    frames = evaluate_once(parse_frames(messages), payload=from_base64(col("data")))
    has_missing_field = isnull("frame_id") | isnull("filename") | isnull("data")
    error_code = (
        when(col("malformed"), NOT_JSON)
        .when(has_missing_field, MISSING_FIELD)
        .when(isnull("payload"), BAD_BASE64)
    )
    return frames.withColumn("fault", error_code)


def frame_messages(frames: DataFrame) -> DataFrame:
    """Serialize the four frame fields to a JSON message in the ``line`` column."""
    fields = [
        col(name).cast(data_type).alias(name)
        for name, data_type in FRAME_FIELDS.items()
    ]
    return frames.withColumn("line", to_json(struct(*fields), _ASCII_JSON_OPTIONS))
