"""Reference SQL (DuckDB) for the sales lines and the marts, one constant per
table. Fan-outs that the Spark builders express as weights are written here
as the plain joins they stand for."""

from __future__ import annotations

from vitrine.plans.sql_fragments import (
    CUSTOMER_KEYS,
    DIM_CUSTOMERS,
    DIM_GEOLOCATION,
    DIM_GEOLOCATION_AS_WRITTEN,
    DIM_SELLERS,
    FACT_ORDERS,
    FACT_REVIEWS,
    ITEM_ROLLUP,
    MAIN_ITEM,
    ORDER_MEASURES,
    PRODUCT_CATEGORIES,
    REVIEW_ROLLUP,
    delay_bucket,
    nps_category,
    route,
    seller_tier,
    with_ctes,
)

SALES_LINES = f"""
{ORDER_MEASURES},
{CUSTOMER_KEYS},
{PRODUCT_CATEGORIES},
installments AS (
  SELECT order_id, max(payment_installments) AS max_installments
  FROM order_payments GROUP BY order_id
),
sales_lines AS (
  SELECT o.order_id, i.order_item_id, o.order_status, o.order_year_month,
         o.order_purchase_timestamp, k.customer_unique_id, k.customer_state, k.customer_city,
         c.product_category_name_english, i.price, i.freight_value,
         i.price + i.freight_value AS gmv, p.max_installments
  FROM order_measures o
  LEFT JOIN customer_keys k ON k.customer_id = o.customer_id
  LEFT JOIN order_items i ON i.order_id = o.order_id
  LEFT JOIN product_categories c ON c.product_id = i.product_id
  LEFT JOIN installments p ON p.order_id = o.order_id
  WHERE o.order_status IN ('delivered', 'shipped', 'invoiced', 'approved')
)"""

SALES_LINES_SQL = with_ctes(SALES_LINES) + "\nSELECT * FROM sales_lines"

MART_SALES_SQL = with_ctes(SALES_LINES) + """,
numbered AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_year_month, customer_state, customer_city,
                 product_category_name_english, order_status, order_id) AS nth_line
  FROM sales_lines
)
SELECT order_year_month, customer_state, customer_city, product_category_name_english, order_status,
       count(DISTINCT order_id) AS total_orders,
       count(order_item_id) AS total_items_sold,
       sum(price) AS total_revenue,
       sum(freight_value) AS total_freight_revenue,
       sum(gmv) AS total_gmv,
       CAST(sum(price) AS DOUBLE) / count(DISTINCT order_id) AS avg_ticket,
       CAST(count(order_item_id) AS DOUBLE) / count(DISTINCT order_id) AS avg_items_per_order,
       avg(CASE WHEN nth_line = 1 THEN max_installments END) AS avg_installments,
       count(DISTINCT customer_unique_id) AS unique_customers,
       CAST(sum(price) AS DOUBLE) / count(DISTINCT order_id) AS revenue_per_order,
       CASE WHEN sum(gmv) > 0 THEN CAST(sum(freight_value) AS DOUBLE) / CAST(sum(gmv) AS DOUBLE)
            ELSE 0.0 END AS freight_pct_revenue
FROM numbered
GROUP BY order_year_month, customer_state, customer_city, product_category_name_english, order_status"""

MART_SALES_AS_WRITTEN_SQL = with_ctes(FACT_ORDERS, DIM_CUSTOMERS, PRODUCT_CATEGORIES) + """,
item_rows AS (
  SELECT f.*, d.customer_state, d.customer_city, c.product_category_name_english
  FROM fact_orders f
  LEFT JOIN dim_customers d ON d.customer_id = f.customer_id
  LEFT JOIN order_items i ON i.order_id = f.order_id
  LEFT JOIN product_categories c ON c.product_id = i.product_id
  WHERE f.order_status IN ('delivered', 'shipped', 'invoiced', 'approved')
)
SELECT order_year_month, customer_state, customer_city, product_category_name_english, order_status,
       count(DISTINCT order_id) AS total_orders,
       sum(total_items) AS total_items_sold,
       sum(total_price) AS total_revenue,
       sum(total_freight) AS total_freight_revenue,
       sum(total_payment_value) AS total_gmv,
       avg(CAST(total_price AS DOUBLE)) AS avg_ticket,
       avg(total_items) AS avg_items_per_order,
       avg(max_installments) AS avg_installments,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(total_price) AS DOUBLE) / count(DISTINCT order_id) AS revenue_per_order,
       CASE WHEN sum(total_payment_value) > 0
            THEN CAST(sum(total_freight) AS DOUBLE) / CAST(sum(total_payment_value) AS DOUBLE)
            ELSE 0.0 END AS freight_pct_revenue
FROM item_rows
GROUP BY order_year_month, customer_state, customer_city, product_category_name_english, order_status"""

MART_DELIVERY = f"""
{ORDER_MEASURES},
{ITEM_ROLLUP},
{MAIN_ITEM},
{CUSTOMER_KEYS},
{DIM_SELLERS},
{DIM_GEOLOCATION},
mart_delivery AS (
  SELECT o.order_id, o.order_year_month, o.order_purchase_timestamp,
         o.order_delivered_customer_date, o.order_estimated_delivery_date,
         o.delivery_time_days, o.estimated_delivery_days, o.delay_days,
         o.delay_days <= 0 AS is_on_time,
         k.customer_state, k.customer_city,
         gc.geolocation_lat AS customer_lat, gc.geolocation_lng AS customer_lng,
         s.seller_state, s.seller_city,
         gs.geolocation_lat AS seller_lat, gs.geolocation_lng AS seller_lng,
         r.total_items, r.total_freight,
         {delay_bucket('o.delay_days')} AS delay_bucket,
         {route('s.seller_state', 'k.customer_state')} AS delivery_route
  FROM order_measures o
  LEFT JOIN customer_keys k ON k.customer_id = o.customer_id
  LEFT JOIN main_item m ON m.order_id = o.order_id
  LEFT JOIN dim_sellers s ON s.seller_id = m.main_seller_id
  LEFT JOIN dim_geolocation gc ON gc.geolocation_zip_code_prefix = k.customer_zip_code_prefix
  LEFT JOIN dim_geolocation gs ON gs.geolocation_zip_code_prefix = s.seller_zip_code_prefix
  LEFT JOIN item_rollup r ON r.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.delivery_time_days >= 0
)"""

MART_DELIVERY_SQL = with_ctes(MART_DELIVERY) + "\nSELECT * FROM mart_delivery"

MART_DELIVERY_AS_WRITTEN_SQL = with_ctes(
    ORDER_MEASURES, ITEM_ROLLUP, MAIN_ITEM, DIM_CUSTOMERS, DIM_SELLERS, DIM_GEOLOCATION_AS_WRITTEN
) + f"""
SELECT o.order_id, o.order_year_month, o.order_purchase_timestamp,
       o.order_delivered_customer_date, o.order_estimated_delivery_date,
       o.delivery_time_days, o.estimated_delivery_days, o.delay_days,
       o.delay_days <= 0 AS is_on_time,
       d.customer_state, d.customer_city,
       gc.geolocation_lat AS customer_lat, gc.geolocation_lng AS customer_lng,
       s.seller_state, s.seller_city,
       gs.geolocation_lat AS seller_lat, gs.geolocation_lng AS seller_lng,
       r.total_items, r.total_freight,
       {delay_bucket('o.delay_days')} AS delay_bucket,
       {route('s.seller_state', 'd.customer_state')} AS delivery_route
FROM order_measures o
LEFT JOIN dim_customers d ON d.customer_id = o.customer_id
LEFT JOIN main_item m ON m.order_id = o.order_id
LEFT JOIN dim_sellers s ON s.seller_id = m.main_seller_id
LEFT JOIN dim_geolocation_as_written gc ON gc.geolocation_zip_code_prefix = d.customer_zip_code_prefix
LEFT JOIN dim_geolocation_as_written gs ON gs.geolocation_zip_code_prefix = s.seller_zip_code_prefix
LEFT JOIN item_rollup r ON r.order_id = o.order_id
WHERE o.order_status = 'delivered' AND o.delivery_time_days >= 0"""

MART_SATISFACTION = f"""
{FACT_REVIEWS},
{ORDER_MEASURES},
{ITEM_ROLLUP},
{MAIN_ITEM},
{CUSTOMER_KEYS},
{PRODUCT_CATEGORIES},
mart_satisfaction AS (
  SELECT r.review_id, r.order_id, o.order_year_month, k.customer_state,
         c.product_category_name_english AS main_category, m.main_seller_id,
         r.review_score, r.review_sentiment, r.has_comment, r.response_time_hours,
         o.delay_days, o.delay_days <= 0 AS is_on_time, o.delivery_time_days,
         CASE WHEN o.order_id IS NOT NULL THEN ir.total_price END AS total_price,
         {nps_category('r.review_score')} AS nps_category,
         CASE WHEN r.review_score >= 5 THEN 100 WHEN r.review_score >= 4 THEN 0 ELSE -100 END
           AS nps_score_contribution
  FROM fact_reviews r
  LEFT JOIN order_measures o ON o.order_id = r.order_id
  LEFT JOIN customer_keys k ON k.customer_id = o.customer_id
  LEFT JOIN main_item m ON m.order_id = r.order_id
  LEFT JOIN product_categories c ON c.product_id = m.main_product_id
  LEFT JOIN item_rollup ir ON ir.order_id = r.order_id
)"""

MART_SATISFACTION_SQL = with_ctes(MART_SATISFACTION) + "\nSELECT * FROM mart_satisfaction"

MART_SELLER_PERFORMANCE = f"""
{ORDER_MEASURES},
{REVIEW_ROLLUP},
{DIM_SELLERS},
seller_months AS (
  SELECT i.seller_id, s.seller_state, s.seller_city, o.order_year_month,
         count(DISTINCT i.order_id) AS total_orders,
         sum(i.price) AS total_revenue, sum(i.freight_value) AS total_freight,
         avg(r.avg_review_score) AS avg_review_score,
         avg(CAST(o.delay_days <= 0 AS INTEGER)) AS on_time_rate,
         avg(o.delay_days) AS avg_delay_days,
         count(DISTINCT i.product_id) AS unique_products_sold
  FROM order_items i
  JOIN order_measures o ON o.order_id = i.order_id
  LEFT JOIN review_rollup r ON r.order_id = i.order_id
  LEFT JOIN dim_sellers s ON s.seller_id = i.seller_id
  WHERE o.order_status IN ('delivered', 'shipped')
  GROUP BY i.seller_id, s.seller_state, s.seller_city, o.order_year_month
),
mart_seller_performance AS (
  SELECT *, {seller_tier('avg_review_score', 'on_time_rate')} AS seller_tier FROM seller_months
)"""

MART_SELLER_PERFORMANCE_SQL = (
    with_ctes(MART_SELLER_PERFORMANCE) + "\nSELECT * FROM mart_seller_performance"
)

MART_SELLER_PERFORMANCE_AS_WRITTEN_SQL = with_ctes(ORDER_MEASURES, DIM_SELLERS) + f""",
seller_months AS (
  SELECT i.seller_id, s.seller_state, s.seller_city, o.order_year_month,
         count(DISTINCT i.order_id) AS total_orders,
         sum(i.price) AS total_revenue, sum(i.freight_value) AS total_freight,
         avg(r.review_score) AS avg_review_score,
         avg(CAST(o.delay_days <= 0 AS INTEGER)) AS on_time_rate,
         avg(o.delay_days) AS avg_delay_days,
         count(DISTINCT i.product_id) AS unique_products_sold
  FROM order_items i
  LEFT JOIN order_measures o ON o.order_id = i.order_id
  LEFT JOIN dim_sellers s ON s.seller_id = i.seller_id
  LEFT JOIN order_reviews r ON r.order_id = i.order_id
  WHERE o.order_status IN ('delivered', 'shipped')
  GROUP BY i.seller_id, s.seller_state, s.seller_city, o.order_year_month
)
SELECT *, {seller_tier('avg_review_score', 'on_time_rate')} AS seller_tier FROM seller_months"""
