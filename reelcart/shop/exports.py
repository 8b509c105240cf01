"""Load and audit the shop's five CSV exports, and build the business reports from them."""

from __future__ import annotations

import logging
import operator
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    countDistinct,
    get,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from reelcart.operators.facts import (
    BucketedFactTable,
    choose_bucket_count,
    store_bucketed,
)
from reelcart.operators.rows import empty_table, union_all
from reelcart.session import map_concurrently
from reelcart.shop import customers, delivery, reviews, sales, sellers
from reelcart.shop.measures import sum_money
from reelcart.sinks.results import write_table
from reelcart.sources.csv import PROFILE_SCHEMA, RawCsv, infer_schemas, profile_columns
from reelcart.sources.tables import SCHEMAS
from reelcart.workspace import materialize

logger = logging.getLogger(__name__)

_AUDIT_SCHEMA = """folder string, n_records bigint, n_missing_values bigint, n_misfit_values bigint,
    n_no_id bigint, n_replaced bigint, n_loaded bigint"""
_DATA_LOSS_MESSAGE = "%s: %d values do not fit their type; %d of %d records have no id"


class ExportSpec(NamedTuple):
    """An export's target table and the CSV header names that map to that table's columns.

    ``needs_id`` and ``unique_id`` mark the id in the first column as required and as unique.
    """

    table: str
    header: str
    needs_id: bool = False
    unique_id: bool = False


EXPORTS = {
    "customers_csv": ExportSpec("shop_customers", "Customer_Trx_ID;Customer_Country"),
    "orders_csv": ExportSpec(
        "shop_orders",
        "Order_ID;Customer_Trx_ID;Order_Purchase_Timestamp;Order_Delivered_Carrier_Date",
        needs_id=True,
        unique_id=True,
    ),
    "items_csv": ExportSpec(
        "order_items",
        "Order_ID;Product_ID;Seller_ID;Price;Freight_Value;Shipping_Limit_Date",
        needs_id=True,
    ),
    "products_csv": ExportSpec(
        "products", "Product_ID;Product_Category_Name", needs_id=True, unique_id=True
    ),
    "reviews_csv": ExportSpec("order_reviews", "Order_ID;Review_Score"),
}


class ShopTables(NamedTuple):
    """The shop's tables. ``orders``, ``items`` and ``review_totals`` are co-bucketed."""

    customers: DataFrame
    orders: DataFrame
    items: BucketedFactTable
    products: DataFrame
    reviews: DataFrame
    review_totals: DataFrame


def load_tables(
    exports: Mapping[str, RawCsv], output_dir: str, *, declared: bool = False
) -> DataFrame:
    """Write each export as the table ``<folder>_typed`` and return a profile of all columns.

    Schemas are inferred from the data unless ``declared`` selects the shop's declared schemas.
    """
    spark = next(iter(exports.values())).records.sparkSession
    if declared:
        tables = {
            name: cast_to_declared_schema(name, exports[name]).drop("line_id")
            for name in exports
        }
    else:
        schemas = infer_schemas(exports)
        tables = {
            name: raw.table(schemas[name])
            for name, raw in exports.items()
            if raw.header
        }

    def write_and_profile(folder: str) -> DataFrame:
        profile = profile_columns(
            write_table(tables[folder], output_dir, f"{folder}_typed")
        )
        return profile.withColumn("folder", lit(folder))

    empty_profile = empty_table(spark, f"folder string, {PROFILE_SCHEMA}")
    return union_all(
        [empty_profile, *map_concurrently(spark, write_and_profile, tables)]
    )


def cast_to_declared_schema(
    folder: str, raw: RawCsv, *, text_ids: bool = False
) -> DataFrame:
    """Cast an export's records to the schema of its target table, keeping ``line_id``.

    Columns are resolved by name if the header has all the expected names, which allows extra
    columns; otherwise they are resolved by position. With ``text_ids``, ids remain strings.
    """
    return raw.records.select("line_id", *raw.columns(*_layout(folder, raw, text_ids)))


def _layout(
    folder: str, raw: RawCsv, text_ids: bool
) -> tuple[StructType, Sequence[int]]:
    spec = EXPORTS[folder]
    ddl = SCHEMAS[spec.table]
    schema = StructType.fromDDL(
        ddl.replace("_id bigint", "_id string") if text_ids else ddl
    )
    names = spec.header.split(";")
    by_name = all(name in raw.header for name in names)
    return schema, (
        [raw.header.index(name) for name in names] if by_name else range(len(names))
    )


def write_audit(
    exports: Mapping[str, RawCsv], output_dir: str, *, text_ids: bool = False
) -> DataFrame:
    """Audit the records that :func:`load_shop` would read, without loading them.

    Writes one row per export to ``shop_export_audit``. Empty fields count as missing values, and
    failed casts as ``n_misfit_values``. Each record is either dropped for a missing id, replaced
    by a later record with the same id, or loaded. Data loss is logged as a warning.
    """

    def audit_export(folder: str) -> dict[str, int]:
        records, metrics = _parse_with_audit_metrics(folder, exports[folder], text_ids)
        if EXPORTS[folder].unique_id:
            metrics.append(countDistinct(records.columns[1]).alias("n_loaded"))
        return records.agg(*metrics).first().asDict()

    spark = exports["orders_csv"].records.sparkSession
    return _report(spark, map_concurrently(spark, audit_export, EXPORTS), output_dir)


def load_shop(
    exports: Mapping[str, RawCsv], output_dir: str, *, text_ids: bool = False
) -> ShopTables:
    """Parse the exports once and store them, keeping the latest record per order and product.

    The :func:`write_audit` metrics are observed in the same pass. They are collected in the stage
    that stores the records, where Spark counts each task once even if it is retried.
    """

    def parse_export(folder: str) -> tuple[DataFrame, dict[str, int]]:
        records, metrics = _parse_with_audit_metrics(folder, exports[folder], text_ids)
        observation = Observation()
        records = materialize(records.observe(observation, *metrics).drop("missing"))
        _, key, *value_columns = records.columns
        if EXPORTS[folder].needs_id:
            records = records.filter(col(key).isNotNull())
        if EXPORTS[folder].unique_id:
            latest = max_by(struct(*value_columns), "line_id").alias("last")
            records = records.groupBy(key).agg(latest).select(key, "last.*")
        return records.drop("line_id"), observation.get

    spark = exports["orders_csv"].records.sparkSession
    tables, audit_counts = zip(*map_concurrently(spark, parse_export, EXPORTS))
    shop = write_bucketed_tables(*tables)
    for spec, table, counts in zip(EXPORTS.values(), shop, audit_counts):
        if spec.unique_id:
            counts["n_loaded"] = table.count()
    _report(spark, audit_counts, output_dir)
    return shop


def write_bucketed_tables(
    customers_df: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    reviews_df: DataFrame,
) -> ShopTables:
    """Bucket orders, items and review totals by ``order_id`` so that joins avoid a shuffle."""
    bucket_spec = {"key": "order_id", "n_buckets": choose_bucket_count(items)}
    tasks = [
        lambda: store_bucketed(orders, **bucket_spec),
        lambda: BucketedFactTable.store(items, **bucket_spec),
        lambda: materialize(products),
        lambda: store_bucketed(reviews.review_totals(reviews_df), **bucket_spec),
    ]
    *tables, review_totals = map_concurrently(items.sparkSession, operator.call, tasks)
    return ShopTables(customers_df, *tables, reviews_df, review_totals)


def _parse_with_audit_metrics(
    folder: str, raw: RawCsv, text_ids: bool
) -> tuple[DataFrame, list[Column]]:
    """Return an export's typed records and the aggregate expressions for its audit metrics."""
    schema, positions = _layout(folder, raw, text_ids)
    n_missing = sum(
        isnull(get("cells", position)).cast("int") for position in positions
    )
    typed_columns = raw.columns(schema, positions)
    n_nulls = sum(isnull(name).cast("int") for name in schema.names)
    is_missing_id = isnull(schema.names[0]) & lit(EXPORTS[folder].needs_id)
    return raw.records.select("line_id", *typed_columns, n_missing.alias("missing")), [
        count("*").alias("n_records"),
        coalesce(F.sum("missing"), lit(0)).alias("n_missing_values"),
        coalesce(F.sum(n_nulls - col("missing")), lit(0)).alias("n_misfit_values"),
        count(when(is_missing_id, 1)).alias("n_no_id"),
    ]


def _report(
    spark: SparkSession, audit_counts: Sequence[dict[str, int]], output_dir: str
) -> DataFrame:
    rows = []
    for folder, counts in zip(EXPORTS, audit_counts):
        n_records, n_missing, n_invalid, n_no_id, *n_distinct = counts.values()
        (n_loaded,) = n_distinct or [n_records - n_no_id]
        n_replaced = n_records - n_no_id - n_loaded
        row = folder, n_records, n_missing, n_invalid, n_no_id, n_replaced, n_loaded
        rows.append(struct(*map(lit, row)).cast(f"struct<{_AUDIT_SCHEMA}>"))
        if n_invalid or n_no_id:
            logger.warning(_DATA_LOSS_MESSAGE, folder, n_invalid, n_no_id, n_records)
    audit_df = spark.range(1, numPartitions=1).select(inline(array(*rows)))
    return write_table(audit_df, output_dir, "shop_export_audit")


def run_analysis(
    shop: ShopTables, output_dir: str, year: int = sales.REVENUE_YEAR
) -> DataFrame:
    """Write the ten business reports as tables and return their control totals.

    The result has one row per table, with its ``n_rows`` and the ``total`` of its main measure.
    """
    spark = shop.orders.sparkSession
    revenue = sales.category_revenue(shop.items, shop.orders, shop.products, year)
    best_category = reviews.rank_best_sellers(
        shop.items, shop.review_totals, shop.products
    )
    delays = delivery.delivery_performance(shop.items, shop.orders)
    reports = {
        "shop_totals": (sales.shop_totals(shop.customers, shop.items), "n_items"),
        "orders_by_country": (
            sales.orders_by_country(shop.orders, shop.customers),
            "n_orders",
        ),
        "orders_by_month": (sales.orders_by_month(shop.orders), "n_orders"),
        "review_summary": (reviews.review_summary(shop.reviews), "level_5"),
        "category_revenue": (revenue, "revenue"),
        "best_selling_category": (best_category, "n_sold"),
        "delivery_performance": (delays, "delay_days"),
        "seller_ranking": (sellers.seller_ranking(shop.items), "revenue"),
    }

    def write_report(report: tuple[str, tuple[DataFrame, str]]) -> DataFrame:
        name, (df, measure) = report
        return write_table(df, output_dir, name).agg(
            lit(name).alias("result"),
            count("*").alias("n_rows"),
            sum_money(measure).alias("total"),
        )

    def write_reports(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
        return union_all(map_concurrently(spark, write_report, tables.items()))

    tasks = [
        lambda: write_reports(reports),
        lambda: write_reports(_build_segment_reports(shop)),
    ]
    return union_all(map_concurrently(spark, operator.call, tasks))


def _build_segment_reports(shop: ShopTables) -> dict[str, tuple[DataFrame, str]]:
    """Build the segment reports separately, so their quantile jobs do not block other reports."""
    metrics = customers.compute_customer_metrics(shop.orders, shop.items)
    segments = customers.segment_customers(metrics, exact=True)
    return {
        "customer_segments_exact": (
            customers.sort_segmented_customers(segments),
            "avg_order_value",
        ),
        "segment_sizes": (customers.segment_sizes(segments), "n_customers"),
    }
