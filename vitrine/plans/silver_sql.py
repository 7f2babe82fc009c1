"""Reference SQL (DuckDB) for the cleaned-layer tables and order rollups,
one constant per table, over views named after the source tables."""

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
    PAYMENT_ROLLUP,
    PRODUCT_CATEGORIES,
    REVIEW_ROLLUP,
    with_ctes,
)

CUSTOMER_KEYS_SQL = with_ctes(CUSTOMER_KEYS) + "\nSELECT * FROM customer_keys"

DIM_CUSTOMERS_SQL = with_ctes(DIM_CUSTOMERS) + "\nSELECT * FROM dim_customers"

DIM_SELLERS_SQL = with_ctes(DIM_SELLERS) + "\nSELECT * FROM dim_sellers"

DIM_PRODUCTS_SQL = with_ctes(PRODUCT_CATEGORIES) + """
SELECT product_id, product_category_name,
       product_name_lenght AS product_name_length,
       product_description_lenght AS product_description_length,
       product_photos_qty,
       coalesce(product_weight_g, 0.0) AS product_weight_g,
       coalesce(product_length_cm, 0.0) AS product_length_cm,
       coalesce(product_height_cm, 0.0) AS product_height_cm,
       coalesce(product_width_cm, 0.0) AS product_width_cm,
       product_category_name_english,
       coalesce(product_length_cm, 0.0) * coalesce(product_height_cm, 0.0)
         * coalesce(product_width_cm, 0.0) AS product_volume_cm3,
       coalesce(product_weight_g, 0.0) > 0
         AND coalesce(product_length_cm, 0.0) * coalesce(product_height_cm, 0.0)
             * coalesce(product_width_cm, 0.0) > 0 AS has_physical_info
FROM product_categories"""

DIM_GEOLOCATION_SQL = with_ctes(DIM_GEOLOCATION) + "\nSELECT * FROM dim_geolocation"

DIM_GEOLOCATION_AS_WRITTEN_SQL = (
    with_ctes(DIM_GEOLOCATION_AS_WRITTEN) + "\nSELECT * FROM dim_geolocation_as_written"
)

FACT_ORDERS_SQL = with_ctes(FACT_ORDERS) + "\nSELECT * FROM fact_orders"

FACT_ORDER_ITEMS_SQL = """
SELECT *, price + freight_value AS gmv, freight_value = 0 AS is_free_shipping,
       CASE WHEN price + freight_value > 0
            THEN CAST(freight_value AS DOUBLE) / CAST(price + freight_value AS DOUBLE)
            ELSE 0.0 END AS freight_pct
FROM order_items"""

FACT_REVIEWS_SQL = with_ctes(FACT_REVIEWS) + "\nSELECT * FROM fact_reviews"

ORDER_ITEM_ROLLUP_SQL = with_ctes(ITEM_ROLLUP) + "\nSELECT * FROM item_rollup"

ORDER_PAYMENT_ROLLUP_SQL = with_ctes(PAYMENT_ROLLUP) + "\nSELECT * FROM payment_rollup"

ORDER_REVIEW_ROLLUP_SQL = with_ctes(REVIEW_ROLLUP) + "\nSELECT * FROM review_rollup"

ORDER_MAIN_ITEM_SQL = with_ctes(MAIN_ITEM, PRODUCT_CATEGORIES) + """
SELECT m.order_id, m.main_seller_id, m.main_product_id,
       c.product_category_name_english AS main_category
FROM main_item m LEFT JOIN product_categories c ON c.product_id = m.main_product_id"""
