"""Parse raw text into fields and typed values.

Spark's casts accept values that should be invalid in a data file: padding, ``NaN``, ``1d``, a bare
year. Each converter here validates the format first and returns null for malformed input. None of
them raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    element_at,
    get,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Fields are separated by "::", a tab, or a comma or semicolon plus any following spaces or tabs.
FIELD_SEPARATOR = r"::|\t|[,;][ \t]*"

# Accepted formats for typed values.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return btrim(text, lit(" \t"))


def clean_line(line: Column) -> Column:
    """Trim spaces and tabs from a raw line, then remove one leading byte-order mark."""
    stripped = strip_blanks(line)
    has_bom = stripped.startswith(BYTE_ORDER_MARK)
    return when(has_bom, substr(stripped, lit(2))).otherwise(stripped)


def split_fields(line: Column) -> Column:
    """Split on :data:`FIELD_SEPARATOR` for use with :func:`field`. Quoting is not supported."""
    # Spark recompiles a split pattern for every row unless it is a single character, so normalize
    # all separators to commas first. Only lines with tabs need the regex, because a tab can be
    # either a separator or padding.
    comma = lit(",")
    literal_normalized = replace(replace(line, lit("::"), comma), lit(";"), comma)
    regex_normalized = regexp_replace(line, FIELD_SEPARATOR, ",")
    return split(
        when(line.contains("\t"), regex_normalized).otherwise(literal_normalized), ","
    )


def field(fields: Column, index: int) -> Column:
    """Return the field at zero-based ``index`` with spaces trimmed; null if out of range."""
    return trim(get(fields, index))


def middle_field(line: Column) -> Column:
    """Return the text between a line's first and last separator, trimmed of spaces and tabs."""
    after_first = get(split(line, FIELD_SEPARATOR, 2), 1)
    last_field = element_at(split(line, FIELD_SEPARATOR), -1)
    before_last = left(after_first, length(after_first) - length(last_field))
    return strip_blanks(regexp_replace(before_last, rf"(?:{FIELD_SEPARATOR})\z", ""))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def to_integer(text: Column, data_type: str | DataType = "bigint") -> Column:
    """Parse an optional sign and ASCII digits; null if the value overflows ``data_type``."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def to_number(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent as a double."""
    number = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def to_timestamp(text: Column, data_type: str | DataType = "timestamp_ntz") -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast(data_type))


def to_type(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type`` using the matching converter."""
    if isinstance(data_type, IntegralType):
        return to_integer(text, data_type)
    if isinstance(data_type, DoubleType):
        return to_number(text)
    if isinstance(data_type, DecimalType):
        return when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return to_timestamp(text, data_type)
    return text.try_cast(data_type)
