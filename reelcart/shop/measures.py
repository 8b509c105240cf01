"""Measures shared by the shop analyses: revenue, shipping delay and review score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, month, trim, when, year

from reelcart.functions.parsing import to_integer
from reelcart.operators.facts import FactTable
from reelcart.operators.rows import COPY_COUNT_COLUMN

# Order items, either as a plain DataFrame or as a fact table bucketed by order.
Items = DataFrame | FactTable

MONEY_TYPE = "decimal(38,2)"
SCORE_LEVELS = (1, 2, 3, 4, 5)

# Labels for a carrier handover before, on and after the deadline date.
EARLY, ON_TIME, LATE = "Good", "On time", "Late"


def to_order_facts(items: Items) -> FactTable:
    """Return the items as a fact table keyed by ``order_id``. Multiple units are duplicate rows."""
    return FactTable.of(items, "order_id")


def weighted_revenue() -> Column:
    """Return an item's revenue multiplied by its duplicate count."""
    return item_revenue() * col(COPY_COUNT_COLUMN)


def item_revenue() -> Column:
    """Return an item's ``price`` plus ``freight``; null if either is missing."""
    return col("price") + col("freight")


def with_revenue(items: DataFrame) -> DataFrame:
    """Add each item's ``revenue``."""
    return items.withColumn("revenue", item_revenue().cast(MONEY_TYPE))


def sum_money(amount: str | Column) -> Column:
    """Return the exact sum of the non-null amounts; null if there are none."""
    return F.sum(amount).cast(MONEY_TYPE)


def delay_days() -> Column:
    """Return the calendar days from ``ship_limit_at`` to ``carrier_at``: 23:59 to 00:01 is 1."""
    return datediff("carrier_at", "ship_limit_at")


def performance(delay: Column) -> Column:
    """Map a delay in days to its performance label, preserving nulls."""
    return when(delay < 0, EARLY).when(delay == 0, ON_TIME).when(delay > 0, LATE)


def review_score() -> Column:
    """Parse ``review_score`` as a 32-bit integer, without checking the scale; null if invalid."""
    return to_integer(trim(col("review_score").cast("string")), "int")


def purchase_year_month() -> list[Column]:
    """Return the ``year`` and ``month`` of ``purchased_at``."""
    return [year("purchased_at").alias("year"), month("purchased_at").alias("month")]
