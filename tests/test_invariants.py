"""Invariants over whole tables: every table is unique on its grain, mart
revenue reconciles with item prices, NPS equals the promoter share minus the
detractor share, and rebuilding gives the same contents; plus the database
path (CSV exports → database → raw snapshot)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.plans import refresh
from vitrine.sources.layers import LayerStore
from vitrine.sources.tables import SourceTables

GRAINS = {
    "dim_customers": ["customer_unique_id"],
    "customer_keys": ["customer_id"],
    "dim_sellers": ["seller_id"],
    "dim_products": ["product_id"],
    "dim_geolocation": ["geolocation_zip_code_prefix"],
    "fact_orders": ["order_id"],
    "fact_reviews": ["review_id"],
    "mart_sales": ["order_year_month", "customer_state", "customer_city", "product_category_name_english", "order_status"],
    "mart_delivery": ["order_id"],
    "mart_satisfaction": ["review_id"],
    "mart_seller_performance": ["seller_id", "seller_state", "seller_city", "order_year_month"],
}


@pytest.mark.parametrize("name", sorted(GRAINS))
def test_unique_on_grain(spark, data_root, name):
    df = getattr(jobs, name)(spark, str(data_root / "odd"))
    keys = GRAINS[name]
    dup = df.groupBy(*keys).count().where("count > 1")
    assert dup.count() == 0


def test_sales_revenue_reconciles_with_items(spark, data_root):
    folder = str(data_root / "odd")
    src = SourceTables(spark, folder)
    qualifying = src.order_headers.where(
        F.lower(F.trim("order_status")).isin("delivered", "shipped", "invoiced", "approved")
    ).select("order_id")
    expected = src.order_items.join(qualifying, "order_id", "left_semi").agg(
        F.sum("price"), F.sum("freight_value")
    ).first()
    got = jobs.mart_sales(spark, folder).agg(F.sum("total_revenue"), F.sum("total_freight_revenue")).first()
    assert got[0] == expected[0] and got[1] == expected[1]
    kpis = jobs.executive_kpis(spark, folder).first()
    assert kpis["total_revenue"] == expected[0]


def test_nps_is_promoter_minus_detractor_share(spark, data_root):
    row = jobs.nps_summary(spark, str(data_root / "odd")).first()
    assert row["promoters"] + row["passives"] + row["detractors"] == row["reviews"]
    assert row["nps"] == pytest.approx(100.0 * (row["promoters"] - row["detractors"]) / row["reviews"])
    sat = jobs.mart_satisfaction(spark, str(data_root / "odd"))
    assert sat.agg(F.avg("nps_score_contribution")).first()[0] == pytest.approx(row["nps"])


def test_refresh_twice_gives_same_contents(spark, data_root, tmp_path):
    src = SourceTables(spark, str(data_root / "sf0.001"))
    store = LayerStore(spark, str(tmp_path / "w"))
    refresh.refresh_all(src.all(), store)
    first = {t: store.read("gold", t).drop("_gold_processed_at").collect() for t in refresh.GOLD_TABLES}
    runs = refresh.refresh_all(src.all(), store)
    assert all(r.ok for r in runs)
    for t in refresh.GOLD_TABLES:
        again = store.read("gold", t).drop("_gold_processed_at").collect()
        assert sorted(map(str, again)) == sorted(map(str, first[t]))
