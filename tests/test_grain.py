"""Grain cases on hand-built rows: each fixed builder against the legacy
arithmetic (the ``*_as_written`` builders). All rows are made up for
the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import money, table, ts
from vitrine.operators.rollups import item_summary, main_item


@pytest.fixture()
def repeat_buyer(spark):
    customers = table(
        spark,
        "customers",
        [
            {"customer_id": "c1", "customer_unique_id": "p1", "customer_zip_code_prefix": "1037",
             "customer_city": " sao JOAO ", "customer_state": " sp"},
            {"customer_id": "c2", "customer_unique_id": "p1", "customer_zip_code_prefix": "1037",
             "customer_city": "sao joao", "customer_state": "SP"},
            {"customer_id": "c3", "customer_unique_id": None, "customer_state": "rj"},
            {"customer_id": "c4", "customer_unique_id": None, "customer_state": "mg"},
        ],
    )
    orders = table(
        spark,
        "order_headers",
        [
            {"order_id": "o1", "customer_id": "c1", "order_status": "delivered",
             "order_purchase_timestamp": ts("2022-01-05 10:00:00")},
            {"order_id": "o2", "customer_id": "c2", "order_status": " DELIVERED ",
             "order_purchase_timestamp": ts("2022-01-20 10:00:00")},
        ],
    )
    return customers, orders


def _one_order_two_items(spark):
    orders = table(
        spark,
        "order_headers",
        [{"order_id": "o1", "customer_id": "c1", "order_status": "delivered",
          "order_purchase_timestamp": ts("2022-03-01 08:00:00")}],
    )
    items = table(
        spark,
        "order_items",
        [
            {"order_id": "o1", "order_item_id": 1, "product_id": "pA", "seller_id": "s1",
             "price": money(10), "freight_value": money(1)},
            {"order_id": "o1", "order_item_id": 2, "product_id": "pA", "seller_id": "s1",
             "price": money(20), "freight_value": money(2)},
        ],
    )
    customers = table(spark, "customers", [{"customer_id": "c1", "customer_unique_id": "p1", "customer_state": "SP"}])
    products = table(spark, "products", [{"product_id": "pA", "product_category_name": "beleza"}])
    translation = table(
        spark,
        "category_translation",
        [{"product_category_name": "beleza", "product_category_name_english": "beauty"}],
    )
    payments = table(
        spark,
        "order_payments",
        [{"order_id": "o1", "payment_sequential": 1, "payment_type": "boleto",
          "payment_installments": 3, "payment_value": money(33)}],
    )
    return orders, items, customers, products, translation, payments


def test_main_item_is_lowest_number(spark):
    items = table(
        spark,
        "order_items",
        [
            {"order_id": "o1", "order_item_id": 2, "product_id": "pB", "seller_id": "s2"},
            {"order_id": "o1", "order_item_id": 1, "product_id": None, "seller_id": "s1"},
        ],
    )
    row = main_item(items).first()
    assert row["main_seller_id"] == "s1" and row["main_product_id"] is None


def test_calendar_relation_and_worst_ranking(spark):
    from vitrine.plans import dashboard

    orders = table(
        spark,
        "order_headers",
        [
            {"order_id": "o1", "order_purchase_timestamp": ts("2024-01-06 10:00:00")},
            {"order_id": "o2", "order_purchase_timestamp": ts("2024-01-08 23:59:59")},
            {"order_id": "o3", "order_purchase_timestamp": None},
        ],
    )
    cal = dashboard.dim_calendar(orders)
    assert cal.count() == 3
    dated = {r["order_id"]: r for r in dashboard.attach_calendar(orders, cal).collect()}
    assert dated["o1"]["weekday"] == 6 and dated["o1"]["is_weekend"] is True
    assert dated["o2"]["weekday"] == 1 and dated["o3"]["weekday"] is None
    monthly = spark.createDataFrame([("2024-01",), (None,)], "order_year_month string")
    ref = dashboard.attach_calendar(monthly, cal, "date_reference").collect()
    assert sorted(str(r["date_reference"]) for r in ref) == ["2024-01-01", "None"]
    perf = spark.createDataFrame(
        [("s1", "SP", "X", "2024-01", Decimal("5.00")), ("s2", "SP", "X", "2024-01", Decimal("1.00")),
         ("s3", "SP", "X", "2024-01", None)],
        "seller_id string, seller_state string, seller_city string, order_year_month string, total_revenue decimal(20,2)",
    ).withColumns({"total_orders": F.lit(1).cast("long"), "on_time_rate": F.lit(None).cast("double"),
                   "avg_review_score": F.lit(None).cast("double"), "seller_tier": F.lit("Regular")})
    best = [r["seller_id"] for r in dashboard.seller_ranking(perf, 2).orderBy("rank").collect()]
    worst = [r["seller_id"] for r in dashboard.seller_ranking(perf, 2, worst=True).orderBy("rank").collect()]
    assert best == ["s1", "s2"] and worst == ["s2", "s1"]


def test_item_summary_takes_seller_and_product_from_one_item(spark):
    rows = [("a", 2, "s2", "p2"), ("a", 1, "s1", None), ("b", 1, None, "p3"), ("b", 3, "s3", "p3"), (None, 1, "s4", "p4"), ("c", None, "s5", "p5")]
    names = ("order_id", "order_item_id", "seller_id", "product_id")
    items = table(spark, "order_items", [dict(zip(names, row, strict=True)) for row in rows])
    found = item_summary(items).select("order_id", "total_items", "main_seller_id", "main_product_id").collect()
    assert sorted(map(tuple, found), key=str) == [
        ("a", 2, "s1", None),
        ("b", 2, None, "p3"),
        ("c", 1, None, None),
        (None, 1, "s4", "p4"),
    ]
