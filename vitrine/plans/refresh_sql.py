"""Reference SQL (DuckDB) for the reports of the layered jobs: the rows each
stored table must hold, counted from the reference SQL of its contents."""

from __future__ import annotations

from vitrine import schemas
from vitrine.plans import gold_sql, silver_sql

_SILVER_SQL = {
    "dim_customers": (silver_sql.DIM_CUSTOMERS_SQL, 7),
    "customer_keys": (silver_sql.CUSTOMER_KEYS_SQL, 5),
    "dim_sellers": (silver_sql.DIM_SELLERS_SQL, 5),
    "dim_products": (silver_sql.DIM_PRODUCTS_SQL, 13),
    "dim_geolocation": (silver_sql.DIM_GEOLOCATION_SQL, 6),
    "fact_orders": (silver_sql.FACT_ORDERS_SQL, 26),
    "fact_order_items": (silver_sql.FACT_ORDER_ITEMS_SQL, 11),
    "fact_reviews": (silver_sql.FACT_REVIEWS_SQL, 11),
}
_GOLD_SQL = {
    "mart_sales": (gold_sql.MART_SALES_SQL, 17),
    "mart_delivery": (gold_sql.MART_DELIVERY_SQL, 22),
    "mart_satisfaction": (gold_sql.MART_SATISFACTION_SQL, 17),
    "mart_seller_performance": (gold_sql.MART_SELLER_PERFORMANCE_SQL, 13),
}


def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


BRONZE_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, 'ok' AS status, count(*) AS rows_written FROM {t.name}"
    for t in schemas.SOURCE_TABLES
)

SILVER_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT 'silver_{name}' AS table_name, {_count(sql)} AS row_count, "
    f"CAST({cols} AS INTEGER) AS column_count"
    for name, (sql, cols) in _SILVER_SQL.items()
)

GOLD_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT 'gold_{name}' AS table_name, {_count(sql)} AS row_count, "
    f"CAST({cols} AS INTEGER) AS column_count"
    for name, (sql, cols) in _GOLD_SQL.items()
)

REFRESH_ALL_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'bronze' AS layer, '{t.name}' AS table_name, count(*) AS rows_written FROM {t.name}"
        for t in schemas.SOURCE_TABLES
    ]
    + [
        f"SELECT 'silver', '{name}', {_count(sql)}" for name, (sql, _) in _SILVER_SQL.items()
    ]
    + [f"SELECT 'gold', '{name}', {_count(sql)}" for name, (sql, _) in _GOLD_SQL.items()]
)

REGISTER_LAYER_TABLES_SQL = """
SELECT 'bronze_order_headers' AS registered_name, count(*) AS row_count FROM order_headers
UNION ALL
SELECT 'bronze_order_items', count(*) FROM order_items"""

PUBLISH_MARTS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'consumer.{name}' AS view_name, {_count(sql)} AS row_count"
    for name, (sql, _) in _GOLD_SQL.items()
)

BRONZE_INCREMENTAL_INGEST_SQL = """
SELECT *, CAST(order_purchase_timestamp AS DATE) AS ingest_day
FROM order_headers WHERE order_purchase_timestamp IS NOT NULL"""
