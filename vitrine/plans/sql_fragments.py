"""Shared pieces of the reference SQL (DuckDB dialect) that the tests run
over the same source tables to check each query independently.

The SQL restates each table's rules in plain relational form (window
functions, joins, GROUP BY) without the package's Spark-specific choices,
so a mistake in one is unlikely to be repeated in the other. Processing-time
columns are left out: they differ on every run.
"""

from __future__ import annotations


def initcap(x: str) -> str:
    """Lower-case, then capitalise each space-separated word."""
    return (
        f"array_to_string(list_transform(string_split(lower(trim({x})), ' '), "
        f"lambda w: upper(w[1]) || w[2:]), ' ')"
    )


def zip5(x: str) -> str:
    return f"lpad({x}, 5, '0')"


def state(x: str) -> str:
    return f"upper(trim({x}))"


def seconds(a: str, b: str) -> str:
    """Signed whole seconds from a to b."""
    return f"date_diff('second', {a}, {b})"


CUSTOMER_KEYS = f"""
customer_keys AS (
  SELECT customer_id, customer_unique_id,
         {zip5('customer_zip_code_prefix')} AS customer_zip_code_prefix,
         {initcap('customer_city')} AS customer_city,
         {state('customer_state')} AS customer_state
  FROM customers
)"""

DIM_CUSTOMERS = f"""
{CUSTOMER_KEYS},
dim_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
         customer_unique_id IS NOT NULL
           AND count(*) OVER (PARTITION BY customer_unique_id) > 1 AS is_repeat_customer
  FROM customer_keys
  QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id DESC) = 1
)"""

DIM_SELLERS = f"""
seller_norm AS (
  SELECT seller_id,
         {zip5('seller_zip_code_prefix')} AS seller_zip_code_prefix,
         {initcap('seller_city')} AS seller_city,
         {state('seller_state')} AS seller_state
  FROM sellers
),
dim_sellers AS (
  SELECT * FROM seller_norm
  QUALIFY row_number() OVER (
    PARTITION BY seller_id
    ORDER BY seller_zip_code_prefix NULLS FIRST, seller_city NULLS FIRST, seller_state NULLS FIRST) = 1
)"""

PRODUCT_CATEGORIES = """
products_once AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY product_category_name NULLS FIRST, product_name_lenght NULLS FIRST,
             product_description_lenght NULLS FIRST, product_photos_qty NULLS FIRST,
             product_weight_g NULLS FIRST, product_length_cm NULLS FIRST,
             product_height_cm NULLS FIRST, product_width_cm NULLS FIRST) = 1
),
product_categories AS (
  SELECT p.*, coalesce(t.product_category_name_english, p.product_category_name)
           AS product_category_name_english
  FROM products_once p
  LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
)"""

DIM_GEOLOCATION = f"""
geo_norm AS (
  SELECT {zip5('geolocation_zip_code_prefix')} AS zip, geolocation_lat AS lat, geolocation_lng AS lng,
         {initcap('geolocation_city')} AS city, {state('geolocation_state')} AS st
  FROM geolocation
),
geo_mean AS (
  SELECT zip, avg(lat) AS lat, avg(lng) AS lng FROM geo_norm GROUP BY zip
),
geo_city AS (
  SELECT zip, city FROM (
    SELECT zip, city, row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, city) AS rn
    FROM geo_norm WHERE city IS NOT NULL GROUP BY zip, city) WHERE rn = 1
),
geo_state AS (
  SELECT zip, st FROM (
    SELECT zip, st, row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, st) AS rn
    FROM geo_norm WHERE st IS NOT NULL GROUP BY zip, st) WHERE rn = 1
),
dim_geolocation AS (
  SELECT m.zip AS geolocation_zip_code_prefix, m.lat AS geolocation_lat, m.lng AS geolocation_lng,
         c.city AS geolocation_city, s.st AS geolocation_state
  FROM geo_mean m
  LEFT JOIN geo_city c ON c.zip IS NOT DISTINCT FROM m.zip
  LEFT JOIN geo_state s ON s.zip IS NOT DISTINCT FROM m.zip
)"""

DIM_GEOLOCATION_AS_WRITTEN = f"""
geo_raw_groups AS (
  SELECT geolocation_zip_code_prefix, geolocation_state,
         avg(geolocation_lat) AS geolocation_lat, avg(geolocation_lng) AS geolocation_lng,
         min(geolocation_city) AS geolocation_city
  FROM geolocation GROUP BY geolocation_zip_code_prefix, geolocation_state
),
dim_geolocation_as_written AS (
  SELECT {zip5('geolocation_zip_code_prefix')} AS geolocation_zip_code_prefix,
         geolocation_lat, geolocation_lng,
         {initcap('geolocation_city')} AS geolocation_city,
         {state('geolocation_state')} AS geolocation_state
  FROM geo_raw_groups
)"""

ORDER_MEASURES = f"""
order_measures AS (
  SELECT order_id, customer_id, lower(trim(order_status)) AS order_status,
         order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date,
         {seconds('order_purchase_timestamp', 'order_approved_at')} / 3600.0 AS approval_time_hours,
         {seconds('order_purchase_timestamp', 'order_delivered_customer_date')} / 86400.0 AS delivery_time_days,
         {seconds('order_purchase_timestamp', 'order_estimated_delivery_date')} / 86400.0 AS estimated_delivery_days,
         {seconds('order_estimated_delivery_date', 'order_delivered_customer_date')} / 86400.0 AS delay_days,
         strftime(order_purchase_timestamp, '%Y-%m') AS order_year_month
  FROM order_headers
)"""

ITEM_ROLLUP = """
item_rollup AS (
  SELECT order_id, count(*) AS total_items, sum(price) AS total_price,
         sum(freight_value) AS total_freight,
         count(DISTINCT seller_id) AS total_sellers, count(DISTINCT product_id) AS total_products
  FROM order_items GROUP BY order_id
)"""

PAYMENT_ROLLUP = """
payment_rollup AS (
  SELECT order_id, sum(payment_value) AS total_payment_value,
         max(payment_installments) AS max_installments,
         coalesce(string_agg(DISTINCT payment_type, ',' ORDER BY payment_type), '') AS payment_types
  FROM order_payments GROUP BY order_id
)"""

REVIEW_ROLLUP = """
review_rollup AS (
  SELECT order_id, avg(review_score) AS avg_review_score, min(review_score) AS min_review_score
  FROM order_reviews GROUP BY order_id
)"""

MAIN_ITEM = """
main_item AS (
  SELECT order_id, arg_min_null(seller_id, order_item_id) AS main_seller_id,
         arg_min_null(product_id, order_item_id) AS main_product_id
  FROM order_items GROUP BY order_id
)"""

FACT_ORDERS = f"""
{ORDER_MEASURES},
{ITEM_ROLLUP},
{PAYMENT_ROLLUP},
{REVIEW_ROLLUP},
fact_orders AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
         o.order_delivered_carrier_date, o.order_delivered_customer_date,
         o.order_estimated_delivery_date,
         i.total_items, i.total_price, i.total_freight, i.total_sellers, i.total_products,
         p.total_payment_value, p.max_installments, p.payment_types,
         r.avg_review_score, r.min_review_score,
         o.approval_time_hours, o.delivery_time_days, o.estimated_delivery_days, o.delay_days,
         o.delay_days <= 0 AS is_on_time, o.delivery_time_days < 0 AS has_invalid_dates,
         o.order_year_month
  FROM order_measures o
  LEFT JOIN item_rollup i ON i.order_id = o.order_id
  LEFT JOIN payment_rollup p ON p.order_id = o.order_id
  LEFT JOIN review_rollup r ON r.order_id = o.order_id
)"""

FACT_REVIEWS = """
fact_reviews AS (
  SELECT *,
         CASE WHEN review_score >= 4 THEN 'positive' WHEN review_score = 3 THEN 'neutral'
              ELSE 'negative' END AS review_sentiment,
         coalesce(review_comment_message IS NOT NULL AND trim(review_comment_message) <> '', false)
           AS has_comment,
         date_diff('second', review_creation_date, review_answer_timestamp) / 3600.0
           AS response_time_hours
  FROM order_reviews
  QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, order_id NULLS LAST,
             review_score NULLS FIRST, review_comment_title NULLS FIRST,
             review_comment_message NULLS FIRST, review_creation_date NULLS FIRST) = 1
)"""


def delay_bucket(x: str) -> str:
    return (
        f"CASE WHEN {x} <= -7 THEN '7+ dias adiantado' WHEN {x} <= 0 THEN 'no prazo' "
        f"WHEN {x} <= 3 THEN 'até 3 dias de atraso' WHEN {x} <= 7 THEN '4 a 7 dias de atraso' "
        f"ELSE 'mais de 7 dias de atraso' END"
    )


def nps_category(x: str) -> str:
    return f"CASE WHEN {x} >= 5 THEN 'promoter' WHEN {x} >= 4 THEN 'passive' ELSE 'detractor' END"


def seller_tier(score: str, rate: str) -> str:
    return (
        f"CASE WHEN coalesce({score} >= 4.5 AND {rate} >= 0.9, false) THEN 'Excelente' "
        f"WHEN coalesce({score} >= 4.0 AND {rate} >= 0.75, false) THEN 'Bom' "
        f"WHEN coalesce({score} >= 3.0, false) THEN 'Regular' ELSE 'Crítico' END"
    )


def route(seller_state: str, customer_state: str) -> str:
    return f"concat_ws(' → ', {seller_state}, {customer_state})"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)
