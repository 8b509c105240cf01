"""Classifiers that predict late shipments and low reviews.

Each model is a logistic regression plus a target encoding table, saved in the same directory.
Scoring loads the model from that directory, so it can run independently of training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    to_date,
    weekday,
    when,
)

from reelcart import storage
from reelcart.functions.dates import SECONDS_PER_DAY
from reelcart.operators.classification import (
    TARGET_ENCODING_FEATURES,
    LogisticModel,
    fit_logistic,
    forecast_quality,
    track_record,
    with_target_encoding,
)
from reelcart.operators.joins import join_dimension
from reelcart.operators.rows import COPY_COUNT_COLUMN, restore_duplicates
from reelcart.shop.measures import to_order_facts, delay_days, review_score
from reelcart.shop.sales import filter_dated_orders
from reelcart.sinks.results import write_metrics, write_table
from reelcart.workspace import materialize

# Orders placed before this date are used for training; those placed on or after it are scored.
TRAIN_CUTOFF_DATE = "2024-07-01"

# The highest review score that counts as low.
LOW_SCORE_THRESHOLD = 2

# Durations are clipped to this range so that a mistyped date cannot distort a model.
_CLIP_RANGE_DAYS = (0.25, 30.0)

_WEIGHTS, _RECORD = "weights.json", "track_record"


def _load_model(spark: SparkSession, model_dir: str) -> tuple[LogisticModel, DataFrame]:
    model = LogisticModel.load(spark, storage.join_path(model_dir, _WEIGHTS))
    return model, spark.read.parquet(storage.join_path(model_dir, _RECORD))


def _log_days_after_purchase(timestamp: Column) -> Column:
    days = (timestamp - col("purchased_at")).cast("bigint") / SECONDS_PER_DAY
    min_days, max_days = _CLIP_RANGE_DAYS
    return log(
        when(days < min_days, min_days).when(days > max_days, max_days).otherwise(days)
    )


def _deadline_features() -> dict[str, Column]:
    end_of_deadline_day = date_add(to_date("ship_limit_at"), 1).cast("timestamp_ntz")
    log_days_allowed = _log_days_after_purchase(end_of_deadline_day)
    return {
        "log_days_allowed": coalesce(log_days_allowed, log(lit(_CLIP_RANGE_DAYS[1]))),
        **{f"weekday_{day}": weekday("purchased_at") == day for day in range(1, 7)},
    }


def train_late_shipments(
    items: DataFrame, orders: DataFrame, model_dir: str
) -> LogisticModel:
    """Train the late shipment model on time to deadline, weekday and past seller handling time.

    A seller's items in the same order ship together, so they form a single training example.
    """
    deadline = F.min("ship_limit_at").alias("ship_limit_at")
    shipments = items.groupBy("order_id", "seller_id").agg(deadline)
    examples = materialize(
        join_dimension(shipments, filter_dated_orders(orders), "order_id")
        .filter(delay_days().isNotNull())
        .select(
            "seller_id",
            (delay_days() > 0).alias("is_late"),
            _log_days_after_purchase(col("carrier_at")).alias("pace"),
            *(feature.alias(name) for name, feature in _deadline_features().items()),
        )
    )
    encodings = write_table(
        track_record(examples, "seller_id", "pace"), model_dir, _RECORD
    )
    train_df = with_target_encoding(
        examples, encodings, "seller_id", own_outcome="pace"
    )
    model = fit_logistic(
        train_df, [*_deadline_features(), *TARGET_ENCODING_FEATURES], "is_late"
    )
    model.save(items.sparkSession, storage.join_path(model_dir, _WEIGHTS))
    return model


def score_late_shipments(
    items: DataFrame, orders: DataFrame, model_dir: str
) -> DataFrame:
    """Return each item's ``late_probability``, using only features available at purchase time.

    ``is_late`` holds the ground-truth label, where known.
    """
    model, encodings = _load_model(items.sparkSession, model_dir)
    columns = "product_id", "seller_id", "ship_limit_at"
    features_df = (
        to_order_facts(items)
        .join(filter_dated_orders(orders), columns)
        .withColumns(_deadline_features())
    )
    scores = with_target_encoding(features_df, encodings, "seller_id").select(
        "order_id",
        "product_id",
        "seller_id",
        (delay_days() > 0).alias("is_late"),
        model.probability().alias("late_probability"),
        COPY_COUNT_COLUMN,
    )
    return restore_duplicates(scores)


def predict_late_shipments(
    items: DataFrame,
    orders: DataFrame,
    output_dir: str,
    train_before: str = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Train on orders before ``train_before``, score later items and write evaluation metrics."""
    name = "late_shipment"
    model_dir = storage.join_path(output_dir, f"{name}_model")
    is_train = col("purchased_at") < train_before
    model = train_late_shipments(items, orders.filter(is_train), model_dir)
    scores = score_late_shipments(items, orders.filter(~is_train), model_dir)
    return _write_scores_and_metrics(scores, model, output_dir, name)


def _shipping_features() -> dict[str, Column]:
    days_late = least(greatest(delay_days(), lit(0)), lit(_CLIP_RANGE_DAYS[1]))
    return {
        "is_unshipped": isnull("carrier_at"),
        "is_late": days_late > 0,
        "log_days_late": log1p(days_late),
    }


def _build_order_examples(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    deadlines = items.groupBy("order_id").agg(
        F.min("ship_limit_at").alias("ship_limit_at")
    )
    labels = reviews.groupBy("order_id").agg(
        (F.min(review_score()) <= LOW_SCORE_THRESHOLD).alias("is_low")
    )
    joined = orders.join(deadlines, "order_id", "left").join(labels, "order_id", "left")
    features = (feature.alias(name) for name, feature in _shipping_features().items())
    return joined.select("order_id", "is_low", *features)


def _with_product_history_features(
    examples: DataFrame,
    order_products: DataFrame,
    encodings: DataFrame,
    own_outcome: str | None = None,
) -> DataFrame:
    order_features = (
        with_target_encoding(order_products, encodings, "product_id", own_outcome)
        .groupBy("order_id")
        .agg(*(avg(name).alias(name) for name in TARGET_ENCODING_FEATURES))
    )
    return examples.join(order_features, "order_id", "left").fillna(
        0.0, list(TARGET_ENCODING_FEATURES)
    )


def train_low_reviews(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, model_dir: str
) -> LogisticModel:
    """Train the low review model on shipping features and each product's review history.

    Product target encodings use only orders shipped on time, so delays do not confound them.
    """
    examples = materialize(
        _build_order_examples(orders, items, reviews).dropna(subset="is_low")
    )
    is_on_time = ~col("is_unshipped") & ~col("is_late")
    target = when(is_on_time, col("is_low").cast("double")).alias("complaint")
    order_products = items.select("order_id", "product_id").distinct()
    labeled_products = join_dimension(
        order_products, examples.select("order_id", target), "order_id"
    )
    encodings = write_table(
        track_record(labeled_products, "product_id", "complaint"), model_dir, _RECORD
    )
    train_df = _with_product_history_features(
        examples, labeled_products, encodings, own_outcome="complaint"
    )
    model = fit_logistic(
        train_df, [*_shipping_features(), *TARGET_ENCODING_FEATURES], "is_low"
    )
    model.save(orders.sparkSession, storage.join_path(model_dir, _WEIGHTS))
    return model


def score_low_reviews(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, model_dir: str
) -> DataFrame:
    """Return each order's ``low_probability``. ``reviews`` only supplies the ``is_low`` label."""
    model, encodings = _load_model(orders.sparkSession, model_dir)
    order_products = join_dimension(
        items.select("order_id", "product_id").distinct(), orders, "order_id", "semi"
    )
    features_df = _with_product_history_features(
        _build_order_examples(orders, items, reviews), order_products, encodings
    )
    return features_df.select(
        "order_id", "is_low", model.probability().alias("low_probability")
    )


def predict_low_reviews(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    output_dir: str,
    train_before: str = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Train on orders before ``train_before``, score later orders and write evaluation metrics."""
    name = "low_review"
    model_dir = storage.join_path(output_dir, f"{name}_model")
    is_train = col("purchased_at") < train_before
    model = train_low_reviews(orders.filter(is_train), items, reviews, model_dir)
    scores = score_low_reviews(orders.filter(~is_train), items, reviews, model_dir)
    return _write_scores_and_metrics(scores, model, output_dir, name)


def _write_scores_and_metrics(
    scores: DataFrame, model: LogisticModel, output_dir: str, name: str
) -> DataFrame:
    """Write scores and evaluation metrics. The last two columns must be label and probability."""
    predictions = write_table(scores, output_dir, f"{name}_prediction")
    label_column, probability_column = predictions.columns[-2:]
    metrics = forecast_quality(
        predictions, label_column, probability_column, model.base_rate
    )
    write_metrics(predictions.sparkSession, metrics, output_dir, f"{name}_quality")
    return predictions
