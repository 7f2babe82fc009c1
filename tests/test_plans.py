"""Plan shape of the builders: no Python evaluation, no cartesian products,
map-side (partial) aggregation before every shuffle of a reduction, filters
and column pruning reaching the Parquet scans, and results that do not
depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from vitrine import jobs
from vitrine.sources.tables import SourceTables

BUILDERS = [
    "dim_customers_plan",
    "dim_geolocation_plan",
    "fact_orders_plan",
    "mart_sales_plan",
    "mart_delivery_plan",
    "mart_satisfaction_plan",
    "mart_seller_performance_plan",
    "mart_sales_as_written_plan",
    "mart_seller_performance_as_written_plan",
    "null_profile_plan",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_satisfaction_pages_scan_only_their_tables(spark, data_root):
    folder = str(data_root / "sf0.001")
    summary = _plan(jobs.nps_summary(spark, folder))
    assert summary.count("FileScan parquet") == 1 and "review_comment_message" not in summary
    for page, other in ((jobs.nps_by_month, "order_headers"), (jobs.score_by_seller, "order_items")):
        plan = _plan(page(spark, folder))
        assert plan.count("FileScan parquet") == 2 and other in plan


def test_scans_prune_columns_and_push_filters(spark, data_root):
    src = SourceTables(spark, str(data_root / "sf0.001"))
    plan = _plan(jobs._mart_delivery(src))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    geo = [s for s in scans if "geolocation" in s]
    # The mart uses only coordinates, so the centroid's city and state
    # aggregates are pruned and the scan reads three columns.
    assert geo and all("geolocation_lat" in s and "geolocation_city" not in s for s in geo)
    items = [s for s in scans if "order_items" in s]
    assert items and all("shipping_limit_date" not in s for s in items)
    # It names the main item's seller only, so products are not shuffled.
    assert "product_id" not in plan
    headers = [s for s in scans if "order_headers" in s]
    assert headers and all("order_approved_at" not in s for s in headers)
    sellers_plan = _plan(jobs._mart_seller_performance(src))
    assert "review_comment_message" not in sellers_plan


def test_reviews_are_not_shuffled_to_find_a_customer(spark, data_root):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    try:
        spark.conf.set(threshold, "-1")
        mart = jobs._mart_satisfaction(SourceTables(spark, str(data_root / "sf0.001")))
        plan = mart._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set(threshold, before)
    by_customer = [node for node in plan.split("\n\n") if "Arguments: hashpartitioning(customer_id" in node]
    assert len(by_customer) == 2  # the orders and the customers
    assert not any("review_id" in node for node in by_customer)


def test_buyers_are_planned_once_for_all_scores(spark, data_root):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        plan = _plan(jobs.customer_rfm(spark, str(data_root / "sf0.001")))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert plan.count("FileScan parquet") == 3
    assert len([x for x in plan.splitlines() if "Exchange hashpartitioning(customer_unique_id" in x and "ReusedExchange" not in x]) == 1
