"""Top-down forecasting of weekly unit sales per category.

A single category's weekly sales are too noisy to show a trend, so a linear trend is fitted to the
shop-wide totals and allocated to categories by their recent share. Recent weeks are weighted more
heavily, and promotion weeks and other outliers are down-weighted. Only the shop-wide weekly totals
are collected to the driver for fitting.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    datediff,
    floor,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reelcart.operators.aggregates import sum_where
from reelcart.operators.rows import COPY_COUNT_COLUMN
from reelcart.shop.measures import Items
from reelcart.shop.sales import build_weighted_item_facts, filter_dated_orders
from reelcart.sinks.results import write_metrics, write_table
from reelcart.workspace import materialize

# Default forecast start date (must be a Monday) and horizon.
FORECAST_START_DATE = "2025-01-06"
FORECAST_HORIZON_WEEKS = 12

_HALF_LIFE_WEEKS = 26
# Fraction of the trend carried over from one week to the next.
_DAMPING = 0.95
# Down-weight weeks whose absolute residual exceeds this multiple of the median absolute residual.
_HUBER_THRESHOLD = 2.0
_FIT_ITERATIONS = 10


def forecast_category_sales(
    items: Items,
    orders: DataFrame,
    products: DataFrame,
    output_dir: str,
    start: str = FORECAST_START_DATE,
    n_weeks: int = FORECAST_HORIZON_WEEKS,
) -> DataFrame:
    """Write each category's ``predicted_units`` and ``actual_units`` for the weeks from ``start``.

    Only purchases before ``start`` are used for training, and only their categories are forecast,
    including null. RMSE is reported alongside a baseline that predicts each category's weekly mean.
    """
    start_date = date.fromisoformat(start)
    if start_date.weekday() or n_weeks < 1:
        raise ValueError("a forecast starts on a Monday and covers at least one week")
    week = floor(datediff("purchased_at", lit(start_date)) / 7).alias("week")
    weekly_units = materialize(
        build_weighted_item_facts(
            items, filter_dated_orders(orders).select("order_id", week), products
        )
        .groupBy("category", "week")
        .agg(F.sum(COPY_COUNT_COLUMN).alias("units"))
    )
    is_past = col("week") < 0
    totals = dict(
        weekly_units.filter(is_past).groupBy("week").agg(F.sum("units")).collect()
    )
    history = np.array(
        [totals.get(n, 0) for n in range(min(totals, default=-1), 0)], float
    )

    weighted_units = F.sum(when(is_past, col("units") * _recency_weight(col("week"))))
    share = zeroifnull(
        try_divide(
            weighted_units,
            lit(float(history @ _recency_weight(_week_offsets(history)))),
        )
    )
    forecast_weeks = (
        struct(
            date_add(lit(start_date), 7 * offset).alias("week_start"),
            sum_where(col("week") == offset, "units").alias("actual_units"),
            (share * total).alias("predicted_units"),
        )
        for offset, total in enumerate(forecast_damped_trend(history, n_weeks).tolist())
    )
    forecast = (
        weekly_units.groupBy("category")
        .agg(
            array(*forecast_weeks).alias("weeks"),
            sum_where(is_past, "units").alias("n_past"),
        )
        .filter(col("n_past") > 0)
        .select(
            "category",
            inline("weeks"),
            (col("n_past") / len(history)).alias("mean_week"),
        )
    )
    errors = forecast.agg(
        _rmse("predicted_units").alias("rmse"),
        _rmse("mean_week").alias("baseline_rmse"),
    )
    write_metrics(
        orders.sparkSession, errors.first().asDict(), output_dir, "forecast_quality"
    )
    return write_table(
        forecast.drop("mean_week"), output_dir, "category_sales_forecast"
    )


def forecast_damped_trend(history: np.ndarray, n_weeks: int) -> np.ndarray:
    """Extrapolate a weekly series with a damped linear trend, fitted using Huber weights."""
    weeks = _week_offsets(history)
    design_matrix = np.column_stack([np.ones(len(weeks)), weeks + 1])
    huber_weights = np.ones(len(weeks))
    for _ in range(_FIT_ITERATIONS):
        sqrt_weights = np.sqrt(huber_weights * _recency_weight(weeks))
        (level, slope), *_ = np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None], history * sqrt_weights
        )
        residuals = np.abs(history - design_matrix @ [level, slope])
        threshold = max(
            _HUBER_THRESHOLD * np.median(residuals[-2 * _HALF_LIFE_WEEKS :]), 1
        )
        huber_weights = threshold / np.maximum(residuals, threshold)
    return np.maximum(
        level + slope * np.cumsum(_DAMPING ** np.arange(1, n_weeks + 1)), 0
    )


def _week_offsets(history: np.ndarray) -> np.ndarray:
    return np.arange(-len(history), 0)


def _recency_weight(week: Column | np.ndarray) -> Column | np.ndarray:
    return 2.0 ** (week / _HALF_LIFE_WEEKS)


def _rmse(prediction_column: str) -> Column:
    return sqrt(avg((col(prediction_column) - col("actual_units")) ** 2))
