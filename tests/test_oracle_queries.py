"""Each query against its reference SQL, on a clean small scale and on the
dirty copy of the tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from vitrine import jobs
from vitrine.operators import quality_sql
from vitrine.plans import dashboard_sql, gold_sql, insights_sql, refresh_sql, silver_sql

CASES = {
    "customer_keys": (jobs.customer_keys, silver_sql.CUSTOMER_KEYS_SQL),
    "dim_customers": (jobs.dim_customers, silver_sql.DIM_CUSTOMERS_SQL),
    "dim_sellers": (jobs.dim_sellers, silver_sql.DIM_SELLERS_SQL),
    "dim_products": (jobs.dim_products, silver_sql.DIM_PRODUCTS_SQL),
    "dim_geolocation": (jobs.dim_geolocation, silver_sql.DIM_GEOLOCATION_SQL),
    "dim_geolocation_as_written": (
        jobs.dim_geolocation_as_written,
        silver_sql.DIM_GEOLOCATION_AS_WRITTEN_SQL,
    ),
    "fact_orders": (jobs.fact_orders, silver_sql.FACT_ORDERS_SQL),
    "fact_order_items": (jobs.fact_order_items, silver_sql.FACT_ORDER_ITEMS_SQL),
    "fact_reviews": (jobs.fact_reviews, silver_sql.FACT_REVIEWS_SQL),
    "order_item_rollup": (jobs.order_item_rollup, silver_sql.ORDER_ITEM_ROLLUP_SQL),
    "order_payment_rollup": (jobs.order_payment_rollup, silver_sql.ORDER_PAYMENT_ROLLUP_SQL),
    "order_review_rollup": (jobs.order_review_rollup, silver_sql.ORDER_REVIEW_ROLLUP_SQL),
    "order_main_item": (jobs.order_main_item, silver_sql.ORDER_MAIN_ITEM_SQL),
    "sales_lines": (jobs.sales_lines, gold_sql.SALES_LINES_SQL),
    "mart_sales": (jobs.mart_sales, gold_sql.MART_SALES_SQL),
    "mart_sales_as_written": (jobs.mart_sales_as_written, gold_sql.MART_SALES_AS_WRITTEN_SQL),
    "mart_delivery": (jobs.mart_delivery, gold_sql.MART_DELIVERY_SQL),
    "mart_delivery_as_written": (
        jobs.mart_delivery_as_written,
        gold_sql.MART_DELIVERY_AS_WRITTEN_SQL,
    ),
    "mart_satisfaction": (jobs.mart_satisfaction, gold_sql.MART_SATISFACTION_SQL),
    "mart_seller_performance": (
        jobs.mart_seller_performance,
        gold_sql.MART_SELLER_PERFORMANCE_SQL,
    ),
    "mart_seller_performance_as_written": (
        jobs.mart_seller_performance_as_written,
        gold_sql.MART_SELLER_PERFORMANCE_AS_WRITTEN_SQL,
    ),
}

DASHBOARD = [
    "logistics_kpis",
    "logistics_by_state",
    "delay_distribution",
    "worst_routes",
    "nps_summary",
    "nps_by_month",
    "score_by_category",
    "score_by_seller",
    "score_by_sentiment",
    "score_by_delay_bucket",
    "delay_score_correlation",
    "executive_kpis",
    "gmv_trend",
    "sales_by_state",
    "sales_by_category",
    "top_categories_by_gmv",
    "top_states_by_gmv",
    "tier_summary",
    "seller_ranking",
    "repeat_customers_by_state",
    "dim_calendar",
    "daily_sales_calendar",
    "sales_by_weekday",
    "payment_mix_by_month",
    "review_answer_sla",
    "freight_share_by_route",
    "customer_cohorts",
    "monthly_scorecard",
    "category_sales_trend",
    "delivery_by_distance",
    "open_orders_by_day",
]
for _name in DASHBOARD:
    CASES[_name] = (getattr(jobs, _name), getattr(dashboard_sql, _name.upper() + "_SQL"))

INSIGHTS = [
    "seller_cohorts",
    "seller_dispatch_delays",
    "payment_reconciliation",
    "customer_rfm",
    "comment_words_by_sentiment",
]
for _name in INSIGHTS:
    CASES[_name] = (getattr(jobs, _name), getattr(insights_sql, _name.upper() + "_SQL"))

QUALITY = [
    "layer_summary",
    "null_profile",
    "blank_text_profile",
    "null_key_count",
    "key_violations",
    "order_status_distribution",
    "zip_state_conflicts",
    "orphan_references",
    "invalid_date_orders",
    "review_id_reuse",
    "bronze_quality_profile",
]
for _name in QUALITY:
    CASES[_name] = (getattr(jobs, _name), getattr(quality_sql, _name.upper() + "_SQL"))

LAYERED = [
    "bronze_snapshot",
    "silver_build",
    "gold_build",
    "refresh_all",
    "register_layer_tables",
    "publish_marts",
]
for _name in LAYERED:
    CASES[_name] = (getattr(jobs, _name), getattr(refresh_sql, _name.upper() + "_SQL"))

# Too few deliveries per route at the smallest scale to pass the minimum.
MAY_BE_EMPTY = {("worst_routes", "sf0.001")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, name, folder):
    run, sql = CASES[name]
    src = data_root / folder
    n = assert_matches(run(spark, str(src)), sql, src)
    assert n > 0 or (name, folder) in MAY_BE_EMPTY
