"""DuckDB reference queries for the expected output of the shop jobs."""

from __future__ import annotations

from reelcart.plans.rating_files_sql import integer, number

_REVENUE = "sum(price::DECIMAL(38, 2) + freight)"
_DELAY = "date_diff('day', ship_limit_at::DATE, carrier_at::DATE)::INTEGER"
_MONTH = "year(purchased_at)::INTEGER AS year, month(purchased_at)::INTEGER AS month"
_SALES = (
    "order_items JOIN shop_orders USING (order_id) JOIN products USING (product_id)"
)
_SCORE = integer("trim(review_score, ' ')", "INTEGER")
_SCORES = f"(SELECT order_id, {_SCORE} AS score FROM order_reviews)"
_COUNTRIES = (
    "(SELECT customer_id, min(country) AS country FROM shop_customers GROUP BY ALL)"
)


def _parse_timestamp_sql(text: str) -> str:
    matches_format = rf"regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d')"
    return (
        f"CASE WHEN {matches_format} THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"
    )


SHOP_TOTALS = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM shop_customers)) AS n_customers,
       (SELECT count(*) FROM order_items) AS n_items,
       (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_items)) AS n_orders,
       (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM order_items)) AS n_sellers
"""

ORDERS_BY_COUNTRY = """
SELECT country, count(*) AS n_orders
FROM shop_orders JOIN shop_customers USING (customer_id)
GROUP BY ALL
ORDER BY n_orders DESC, country
"""

ORDERS_BY_MONTH = f"""
SELECT {_MONTH}, count(*) AS n_orders
FROM shop_orders
GROUP BY ALL
ORDER BY year NULLS FIRST, month DESC
"""

ITEM_FACTS = f"""
SELECT order_id, product_id, seller_id, customer_id, purchased_at, category,
       price::DECIMAL(38, 2) + freight AS revenue
FROM {_SALES}
"""

CATEGORY_REVENUE = f"""
SELECT category, {_REVENUE} AS revenue
FROM {_SALES}
WHERE year(purchased_at) = 2024
GROUP BY ALL
ORDER BY revenue DESC, category
"""

CATEGORY_MONTHLY_REVENUE = f"""
SELECT *, sum(revenue) OVER (PARTITION BY category, year ORDER BY month) AS year_to_date
FROM (
    SELECT category, {_MONTH}, {_REVENUE} AS revenue, count(DISTINCT order_id) AS n_orders
    FROM {_SALES}
    WHERE purchased_at IS NOT NULL
    GROUP BY ALL
)
"""

TOP_CATEGORIES_PER_COUNTRY = f"""
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY revenue DESC, category)::INTEGER AS place,
       category, revenue
FROM (
    SELECT country, category, {_REVENUE} AS revenue
    FROM {_SALES} LEFT JOIN {_COUNTRIES} USING (customer_id)
    WHERE year(purchased_at) = 2024 AND category IS NOT NULL
      AND price IS NOT NULL AND freight IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 3
"""

REVIEW_LEVEL_FLAGS = f"""
SELECT *, score = 1 AS level_1, score = 2 AS level_2, score = 3 AS level_3,
       score = 4 AS level_4, score = 5 AS level_5
FROM {_SCORES}
"""

REVIEW_SUMMARY = f"""
SELECT avg(score) AS avg_score,
       count(*) FILTER (score = 1) AS level_1, count(*) FILTER (score = 2) AS level_2,
       count(*) FILTER (score = 3) AS level_3, count(*) FILTER (score = 4) AS level_4,
       count(*) FILTER (score = 5) AS level_5
FROM {_SCORES}
"""

_BEST_SELLING = f"""
count(*) AS n_sold, avg(score) AS avg_score
FROM order_items JOIN {_SCORES} USING (order_id) JOIN products USING (product_id)
GROUP BY 1
ORDER BY n_sold DESC, 1
LIMIT 1
"""

BEST_SELLING_CATEGORY = f"SELECT category, {_BEST_SELLING}"

BEST_SELLING_PRODUCT = f"SELECT product_id, {_BEST_SELLING}"

PRODUCT_SALES_REVIEWS = f"""
WITH sold AS (
    SELECT product_id, category, count(*) AS n_sold
    FROM order_items JOIN products USING (product_id) GROUP BY ALL
), reviewed AS (
    SELECT product_id, count(*) AS n_pairs, avg(score) AS avg_score
    FROM order_items JOIN {_SCORES} USING (order_id) GROUP BY ALL
)
SELECT sold.*, coalesce(n_pairs, 0) AS n_reviewed, avg_score,
       row_number() OVER (ORDER BY n_sold DESC, product_id) = 1 AS is_best_seller
FROM sold LEFT JOIN reviewed USING (product_id)
"""

DELIVERY_PERFORMANCE = f"""
SELECT order_id, product_id, seller_id, {_DELAY} AS delay_days,
       ['Good', 'On time', 'Late'][sign(delay_days) + 2] AS performance
FROM order_items JOIN shop_orders USING (order_id)
"""

SHIPPING_DELAY = f"SELECT order_id, delay_days FROM ({DELIVERY_PERFORMANCE})"

REVIEWS_BY_DELIVERY = f"""
SELECT performance, count(DISTINCT order_id) AS n_orders, count(score) AS n_scores,
       avg(score) AS avg_score
FROM (
    SELECT order_id,
           coalesce(['Good', 'On time', 'Late'][sign(max({_DELAY})) + 2], 'Unknown') AS performance
    FROM shop_orders LEFT JOIN order_items USING (order_id)
    GROUP BY order_id
) LEFT JOIN {_SCORES} USING (order_id)
GROUP BY ALL
"""

CARRIER_BACKLOG_DAILY = """
WITH spans AS (
    SELECT purchased_at::DATE AS opened,
           CASE WHEN carrier_at < purchased_at THEN opened ELSE carrier_at::DATE END AS closed
    FROM shop_orders WHERE purchased_at IS NOT NULL
), days AS (
    SELECT opened AS backlog_date FROM spans UNION SELECT closed FROM spans
)
SELECT backlog_date,
       count(*) FILTER (opened = backlog_date) AS n_opened,
       count(*) FILTER (closed = backlog_date) AS n_closed,
       count(*) FILTER (closed IS NULL OR closed > backlog_date) AS n_waiting
FROM days JOIN spans ON opened <= backlog_date
GROUP BY ALL
"""

ORDER_VALUES = f"""
SELECT order_id, customer_id, purchased_at, count(*) AS n_items, {_REVENUE} AS order_value
FROM shop_orders JOIN order_items USING (order_id)
GROUP BY ALL
"""

# Compute ratios with integer arithmetic, because DuckDB divides decimals as doubles.
CUSTOMER_METRICS = f"""
SELECT customer_id, n_orders,
       (sign(cents) * ((2 * abs(cents) + n_valued) // (2 * n_valued)) * 0.01)::DECIMAL(38, 2)
           AS avg_order_value,
       first_purchase, last_purchase, active_days,
       ((2000000 * n_orders + active_days) // (2 * active_days) * 0.000001)::DECIMAL(18, 6)
           AS frequency
FROM (
    SELECT customer_id, count(*) AS n_orders, nullif(count(order_value), 0) AS n_valued,
           sum((order_value * 100)::HUGEINT) AS cents,
           min(purchased_at) AS first_purchase, max(purchased_at) AS last_purchase,
           (last_purchase::DATE - first_purchase::DATE + 1)::INTEGER AS active_days
    FROM ({ORDER_VALUES})
    GROUP BY customer_id
)
"""


def _exact_tier_sql(metric: str) -> str:
    """Build SQL that buckets ``metric`` into tiers at its exact 33rd and 66th percentiles.

    Comparing ranks is sufficient: a value is <= the k-th smallest value if and only if its
    rank is <= k.
    """
    rank = f"rank() OVER (ORDER BY {metric})"
    n = f"count({metric}) OVER ()"
    return f"""CASE WHEN {metric} IS NULL THEN NULL
                    WHEN {rank} <= (33 * {n} + 99) // 100 THEN 'Low'
                    WHEN {rank} <= (66 * {n} + 99) // 100 THEN 'Mid' ELSE 'High' END"""


CUSTOMER_SEGMENTS_EXACT = f"""
SELECT *, orders_tier || '-' || value_tier || '-' || frequency_tier AS customer_group
FROM (
    SELECT customer_id, n_orders, avg_order_value, frequency,
           CASE WHEN n_orders = 1 THEN 'Low' WHEN n_orders <= 3 THEN 'Mid' ELSE 'High' END
               AS orders_tier,
           {_exact_tier_sql("avg_order_value")} AS value_tier,
           {_exact_tier_sql("frequency")} AS frequency_tier
    FROM ({CUSTOMER_METRICS})
)
ORDER BY n_orders DESC, avg_order_value DESC, customer_id
"""

SEGMENT_SIZES = f"""
SELECT customer_group, count(*) AS n_customers
FROM ({CUSTOMER_SEGMENTS_EXACT})
GROUP BY ALL
ORDER BY n_customers DESC, customer_group
"""

SEGMENT_REVENUE_BY_COUNTRY = f"""
SELECT country, customer_group, count(*) AS n_customers, sum(n_orders)::BIGINT AS n_orders,
       sum(spent) AS revenue
FROM ({CUSTOMER_SEGMENTS_EXACT})
LEFT JOIN {_COUNTRIES} USING (customer_id)
JOIN (SELECT customer_id AS buyer, sum(order_value) AS spent FROM ({ORDER_VALUES}) GROUP BY ALL)
  ON buyer IS NOT DISTINCT FROM customer_id
GROUP BY ALL
"""

CUSTOMER_COHORT_RETENTION = """
SELECT *, n_customers / first(n_customers) OVER (PARTITION BY cohort_month ORDER BY months_since)
          AS retention
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, purchased_at)::INTEGER AS months_since,
           count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers
    FROM (
        SELECT *, date_trunc('month', min(purchased_at) OVER (PARTITION BY customer_id))::DATE
                  AS cohort_month
        FROM shop_orders
        WHERE customer_id IS NOT NULL AND purchased_at IS NOT NULL
    )
    GROUP BY ALL
)
"""

SELLER_RANKING = f"""
SELECT seller_id, {_REVENUE} AS revenue, count(DISTINCT order_id) AS n_orders
FROM order_items
GROUP BY ALL
ORDER BY revenue DESC, n_orders DESC, seller_id
"""

TOP_SELLERS = f"{SELLER_RANKING} LIMIT 10"

SELLER_SCORECARD = f"""
SELECT * FROM (
    SELECT seller_id, {_REVENUE} AS revenue, count(DISTINCT order_id) AS n_orders,
           count({_DELAY}) AS n_timed, avg(({_DELAY} > 0)::INTEGER) AS late_share
    FROM order_items LEFT JOIN shop_orders USING (order_id)
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
) LEFT JOIN (
    SELECT seller_id, avg(score) AS avg_score
    FROM (SELECT DISTINCT seller_id, order_id FROM order_items) JOIN {_SCORES} USING (order_id)
    GROUP BY ALL
) USING (seller_id)
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both,
       a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING count(*) >= 2
"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour
    FROM ({PRODUCTS_BOUGHT_TOGETHER})
), reached AS (
    SELECT product_id, product_id AS origin FROM order_items WHERE product_id IS NOT NULL
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (product_id) WHERE origin < neighbour
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY product_id
"""


def _check_sql(check_name: str, table: str, fail_condition: str) -> str:
    counts = f"count(*) AS n_checked, count(*) FILTER ({fail_condition}) AS n_failed"
    return f"SELECT '{check_name}' AS check_name, {counts} FROM {table} checked"


def _foreign_key_check_sql(check_name: str, table: str, other: str, key: str) -> str:
    return _check_sql(
        check_name, table, f"NOT EXISTS (FROM {other} WHERE {key} = checked.{key})"
    )


_REPEATED_CUSTOMERS = (
    "SELECT customer_id FROM shop_customers GROUP BY ALL HAVING count(*) > 1"
)

SHOP_INTEGRITY_AUDIT = "\nUNION ALL ".join(
    [
        _check_sql(
            "customer_id_repeated",
            "shop_customers",
            f"customer_id IN ({_REPEATED_CUSTOMERS})",
        ),
        _foreign_key_check_sql(
            "order_without_customer", "shop_orders", "shop_customers", "customer_id"
        ),
        _foreign_key_check_sql(
            "order_without_items", "shop_orders", "order_items", "order_id"
        ),
        _foreign_key_check_sql(
            "order_without_review", "shop_orders", "order_reviews", "order_id"
        ),
        _check_sql(
            "carrier_before_purchase", "shop_orders", "carrier_at < purchased_at"
        ),
        _foreign_key_check_sql(
            "item_without_order", "order_items", "shop_orders", "order_id"
        ),
        _foreign_key_check_sql(
            "item_without_product", "order_items", "products", "product_id"
        ),
        _check_sql(
            "item_without_amount", "order_items", "price IS NULL OR freight IS NULL"
        ),
        _foreign_key_check_sql(
            "review_without_order", "order_reviews", "shop_orders", "order_id"
        ),
        _check_sql(
            "review_bad_score",
            "order_reviews",
            f"coalesce({_SCORE}, 0) NOT BETWEEN 1 AND 5",
        ),
    ]
)

PRICE_OUTLIERS = """
SELECT order_id, product_id, seller_id, price, usual_price,
       if(price < 0, 'negative', 'too_high') AS reason
FROM order_items LEFT JOIN (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price
    FROM order_items WHERE price > 0 GROUP BY product_id
) USING (product_id)
WHERE price < 0 OR price > 10 * usual_price::DECIMAL(38, 2)
"""

_CSV_LINES = """
SELECT folder, line_id,
       line_id = min(line_id) OVER (PARTITION BY folder, file_name) AS is_header,
       line <> '' AND NOT is_header AS is_record,
       list_transform(
           regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
           lambda cell: nullif(
               CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
       ) AS f
FROM text_lines
WHERE ends_with(folder, '_csv')
"""

SHOP_CSV_LOAD = f"""
WITH lines AS ({_CSV_LINES}), headers AS (
    SELECT DISTINCT folder, unnest(f) AS column_name, generate_subscripts(f, 1) AS column_no
    FROM lines WHERE is_header
), cells AS (
    SELECT headers.*, line_id, f[column_no] AS cell, {integer("cell")} AS as_integer,
           {number("cell")} AS as_number, {_parse_timestamp_sql("cell")} AS as_timestamp
    FROM headers LEFT JOIN lines ON lines.folder = headers.folder AND is_record
)
SELECT folder, column_name, column_no::INTEGER AS column_no,
       CASE count(cell) WHEN 0 THEN 'string'
                        WHEN count(as_integer) THEN 'integer'
                        WHEN count(as_number) THEN 'number'
                        WHEN count(as_timestamp) THEN 'timestamp'
                        ELSE 'string' END AS inferred_type,
       count(line_id) AS n_rows, count(line_id) - count(cell) AS n_null,
       CASE inferred_type WHEN 'integer' THEN count(DISTINCT as_integer)
                          WHEN 'number' THEN count(DISTINCT as_number)
                          ELSE count(DISTINCT cell) END AS n_distinct
FROM cells
GROUP BY folder, column_name, column_no
"""

_ORDER_RECORDS = f"""
SELECT line_id, {integer("f[1]")} AS order_id, {integer("f[2]")} AS customer_id,
       {_parse_timestamp_sql("f[3]")} AS purchased_at, {_parse_timestamp_sql("f[4]")} AS carrier_at
FROM ({_CSV_LINES})
WHERE folder = 'orders_csv' AND is_record AND order_id IS NOT NULL
"""

ORDERS_CSV_UPSERT = f"""
WITH changes AS (
    SELECT order_id, arg_max(customer_id, line_id) AS customer_id,
           arg_max(purchased_at, line_id) AS purchased_at,
           arg_max(carrier_at, line_id) AS carrier_at
    FROM ({_ORDER_RECORDS}) GROUP BY order_id
), merged AS (
    SELECT order_id, coalesce(c.customer_id, o.customer_id) AS customer_id,
           coalesce(c.purchased_at, o.purchased_at) AS purchased_at,
           coalesce(c.carrier_at, o.carrier_at) AS carrier_at
    FROM changes c FULL JOIN shop_orders o USING (order_id)
), differing AS (
    FROM merged EXCEPT FROM shop_orders
)
SELECT *, CASE WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'inserted'
               WHEN order_id IN (SELECT order_id FROM differing) THEN 'updated'
               ELSE 'unchanged' END AS outcome
FROM merged
"""


def _load_audit_sql(
    folder: str, *values: str, needs_id: bool = False, unique_id: bool = False
) -> str:
    missing_count = " + ".join(
        f"count(*) - count(f[{n}])" for n in range(1, len(values) + 1)
    )
    null_count = " + ".join(f"count(*) - count({value})" for value in values)
    valid_count = f"count({values[0] if needs_id else '*'})"
    loaded_count = f"count(DISTINCT {values[0]})" if unique_id else valid_count
    return f"""
SELECT '{folder}' AS folder, count(*) AS n_records, {missing_count} AS n_missing_values,
       {null_count} - n_missing_values AS n_misfit_values, count(*) - {valid_count} AS n_no_id,
       {valid_count} - {loaded_count} AS n_replaced, {loaded_count} AS n_loaded
FROM ({_CSV_LINES}) lines WHERE is_record AND lines.folder = '{folder}'
"""


_IDS = integer("f[1]"), integer("f[2]")
_AMOUNTS = number("f[4]", "DECIMAL(18, 2)"), number("f[5]", "DECIMAL(18, 2)")

SHOP_EXPORT_AUDIT = "UNION ALL".join(
    [
        _load_audit_sql("customers_csv", _IDS[0], "f[2]"),
        _load_audit_sql(
            "orders_csv",
            *_IDS,
            _parse_timestamp_sql("f[3]"),
            _parse_timestamp_sql("f[4]"),
            needs_id=True,
            unique_id=True,
        ),
        _load_audit_sql(
            "items_csv",
            *_IDS,
            "f[3]",
            *_AMOUNTS,
            _parse_timestamp_sql("f[6]"),
            needs_id=True,
        ),
        _load_audit_sql("products_csv", _IDS[0], "f[2]", needs_id=True, unique_id=True),
        _load_audit_sql("reviews_csv", _IDS[0], "f[2]"),
    ]
)


def _control_totals_sql(result_name: str, query: str, measure: str) -> str:
    total = f"sum({measure})::DECIMAL(38, 2) AS total"
    return (
        f"SELECT '{result_name}' AS result, count(*) AS n_rows, {total} FROM ({query})"
    )


SHOP_ANALYSIS_RUN = f"""
WITH records AS (
    FROM ({_CSV_LINES}) WHERE is_record
), shop_customers AS (
    SELECT {integer("f[1]")} AS customer_id, f[2] AS country
    FROM records WHERE folder = 'customers_csv'
), shop_orders AS (
    FROM ({_ORDER_RECORDS}) QUALIFY line_id = max(line_id) OVER (PARTITION BY order_id)
), order_items AS (
    SELECT {integer("f[1]")} AS order_id, {integer("f[2]")} AS product_id, f[3] AS seller_id,
           {number("f[4]", "DECIMAL(18, 2)")} AS price,
           {number("f[5]", "DECIMAL(18, 2)")} AS freight, {_parse_timestamp_sql("f[6]")} AS ship_limit_at
    FROM records WHERE folder = 'items_csv' AND order_id IS NOT NULL
), products AS (
    SELECT {integer("f[1]")} AS product_id, arg_max_null(f[2], line_id) AS category
    FROM records WHERE folder = 'products_csv' AND product_id IS NOT NULL GROUP BY product_id
), order_reviews AS (
    SELECT {integer("f[1]")} AS order_id, f[2] AS review_score
    FROM records WHERE folder = 'reviews_csv'
)
{_control_totals_sql("shop_totals", SHOP_TOTALS, "n_items")}
UNION ALL {_control_totals_sql("orders_by_country", ORDERS_BY_COUNTRY, "n_orders")}
UNION ALL {_control_totals_sql("orders_by_month", ORDERS_BY_MONTH, "n_orders")}
UNION ALL {_control_totals_sql("review_summary", REVIEW_SUMMARY, "level_5")}
UNION ALL {_control_totals_sql("category_revenue", CATEGORY_REVENUE, "revenue")}
UNION ALL {_control_totals_sql("best_selling_category", BEST_SELLING_CATEGORY, "n_sold")}
UNION ALL {_control_totals_sql("delivery_performance", DELIVERY_PERFORMANCE, "delay_days")}
UNION ALL {_control_totals_sql("customer_segments_exact", CUSTOMER_SEGMENTS_EXACT, "avg_order_value")}
UNION ALL {_control_totals_sql("segment_sizes", SEGMENT_SIZES, "n_customers")}
UNION ALL {_control_totals_sql("seller_ranking", SELLER_RANKING, "revenue")}
"""

# Exact counts used as the reference for the approximate monthly activity counts.
EXACT_MONTHLY_ACTIVITY = f"""
SELECT {_MONTH}, count(*) AS n_items, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT seller_id) AS n_sellers, count(DISTINCT product_id) AS n_products
FROM order_items JOIN shop_orders USING (order_id)
WHERE purchased_at IS NOT NULL
GROUP BY ALL
"""

# All delays per category in ascending order, used as the reference for approximate percentiles.
SORTED_CATEGORY_DELAYS = f"""
SELECT category, list({_DELAY} ORDER BY {_DELAY}) AS delays
FROM {_SALES}
WHERE {_DELAY} IS NOT NULL
GROUP BY ALL
"""
