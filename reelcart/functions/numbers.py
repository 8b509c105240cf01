"""Exact decimal division and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, log1p, signum, try_divide, when


def rounded_ratio(amount: Column, count: Column, scale: int) -> Column:
    """Divide a monetary amount or count by a count, to ``scale`` decimals, half away from zero.

    Division at maximum decimal precision keeps only six decimal places, which can round 0.00499999
    up to 0.005. Casting to 24 integer digits leaves the quotient fourteen places, so the result is
    exact for any ``count`` below ``10 ** (14 - scale)``. Division by zero returns null.
    """
    return F.round(
        try_divide(amount.cast("decimal(26,2)"), count.cast("bigint")), scale
    )


def fixed_point(value: Column, scale: int, null_value: str = "NA") -> Column:
    """Format a number with ``scale`` decimals, rounding half up, and null as ``null_value``."""
    return when(value.isNull(), null_value).otherwise(
        format_string(f"%.{scale}f", value)
    )


def signed_log(value: Column) -> Column:
    """Return ``sign(x) * ln(1 + |x|)``, which compresses long tails on both sides of zero."""
    return signum(value) * log1p(F.abs(value))
