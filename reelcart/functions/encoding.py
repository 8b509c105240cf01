"""Column expressions for base64 payloads, file names and URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    lit,
    octet_length,
    replace,
    substring_index,
    try_to_binary,
    url_decode,
    when,
)


def to_base64(content: Column) -> Column:
    """Encode bytes as standard padded base64 on a single line."""
    return replace(base64(content), lit("\r\n"), lit(""))


def from_base64(text: Column) -> Column:
    """Decode standard padded base64; null for any other text."""
    # Spark's decoder accepts whitespace and missing padding; the length check rejects both.
    content = try_to_binary(text, lit("base64"))
    padding = text.endswith("=").cast("int") + text.endswith("==").cast("int")
    return when(octet_length(content) + padding == octet_length(text) * 0.75, content)


def base_name(path: Column) -> Column:
    """Return the part after the last slash or backslash, to prevent path traversal."""
    return substring_index(substring_index(path, "/", -1), "\\", -1)


def unescape_uri(uri: Column) -> Column:
    """Percent-decode a file URI. Unlike form decoding, this preserves plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))
