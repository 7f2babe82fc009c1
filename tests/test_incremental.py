"""Incremental jobs: stop and restart, replayed batches, out-of-order merges
and partition-limited refresh."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.rows import empty_tables, money, table
from vitrine.plans.incremental import DailyIngest, ReviewRollup, SellerMonthMart
from vitrine.sources.layers import LayerStore
from vitrine.sources.tables import SourceTables


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_ingest_restart_neither_loses_nor_repeats(spark, tmp_path, data_root):
    orders = SourceTables(spark, str(data_root / "odd")).order_headers
    once = DailyIngest(LayerStore(spark, str(tmp_path / "a")), "orders", "order_purchase_timestamp")
    once.run(orders)
    stopped = DailyIngest(LayerStore(spark, str(tmp_path / "b")), "orders", "order_purchase_timestamp")
    assert stopped.run(orders, max_days=5) == 5
    assert stopped.run(orders, max_days=40) == 40
    stopped.run(orders)
    assert stopped.run(orders) == 0
    expected = orders.where(F.col("order_purchase_timestamp").isNotNull())
    assert _same(once.read().drop("ingest_day"), expected)
    assert _same(stopped.read(), once.read())


@pytest.mark.parametrize("committed", [0, 3])
def test_daily_ingest_after_a_crash_between_days(spark, tmp_path, data_root, monkeypatch, committed):
    """A run that wrote all its days but committed only some of them."""
    orders = SourceTables(spark, str(data_root / "sf0.001")).order_headers
    store = LayerStore(spark, str(tmp_path / "w"))
    ingest = DailyIngest(store, "orders", "order_purchase_timestamp")
    commit, left = ingest._commit, list(range(committed))

    def crash(day, run):
        left.pop()
        commit(day, run)

    monkeypatch.setattr(ingest, "_commit", crash)
    with pytest.raises(IndexError):
        ingest.run(orders, max_days=10)
    days = sorted(r[0] for r in orders.select(F.to_date("order_purchase_timestamp")).distinct().collect() if r[0])
    again = DailyIngest(store, "orders", "order_purchase_timestamp")
    assert [day for day, _ in again.commits()] == days[:committed]
    assert again.read().count() == orders.where(F.to_date("order_purchase_timestamp").isin(days[:committed])).count()
    assert again.run(orders) == len(days) - committed
    assert again.watermark() == days[-1]
    expected = orders.where(F.col("order_purchase_timestamp").isNotNull())
    assert _same(again.read().drop("ingest_day"), expected)


def test_review_merges_equal_full_recompute(spark, tmp_path, data_root):
    reviews = SourceTables(spark, str(data_root / "odd")).order_reviews
    rollup = ReviewRollup(LayerStore(spark, str(tmp_path / "w")))
    day = F.to_date("review_creation_date")
    for batch in (
        reviews.where(day >= "2022-07-01"),
        reviews.where(day.isNull()),
        reviews.where(day < "2022-07-01"),
        reviews.where(day >= "2022-07-01"),
    ):
        rollup.merge(batch)
    expected = (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.avg("review_score").alias("avg_review_score"),
            F.min("review_score").alias("min_review_score"),
            F.count(F.lit(1)).alias("review_rows"),
        )
    )
    assert _same(rollup.read(), expected)


def test_month_refresh_rewrites_only_changed_months(spark, tmp_path, data_root):
    src = SourceTables(spark, str(data_root / "sf0.01"))
    current = {t: src.get(t) for t in ("order_headers", "order_items", "order_reviews", "sellers")}
    month = F.date_format("order_purchase_timestamp", "yyyy-MM")
    late = current["order_headers"].where(month == "2023-06").select("order_id")
    previous = dict(current)
    previous["order_headers"] = current["order_headers"].join(late, "order_id", "left_anti")
    previous["order_items"] = current["order_items"].join(late, "order_id", "left_anti")
    previous["order_reviews"] = current["order_reviews"].join(late, "order_id", "left_anti")
    mart = SellerMonthMart(LayerStore(spark, str(tmp_path / "w")))
    mart.write_full(previous)
    root = tmp_path / "w" / "gold" / mart.name

    def files(month_dir: str) -> dict[str, float]:
        d = root / f"order_year_month={month_dir}"
        return {f.name: os.path.getmtime(f) for f in d.iterdir()} if d.exists() else {}

    before = files("2022-01")
    assert mart.refresh(previous, current) == ["2023-06"]
    assert files("2022-01") == before
    full = SellerMonthMart.build(current).drop("_gold_processed_at")
    assert _same(mart.read().drop("_gold_processed_at").select(*full.columns), full)
    assert mart.refresh(current, current) == []


def test_month_refresh_clears_a_month_left_without_rows(spark, tmp_path, data_root):
    src = SourceTables(spark, str(data_root / "sf0.01"))
    current = {t: src.get(t) for t in ("order_headers", "order_items", "order_reviews", "sellers")}
    month = F.date_format("order_purchase_timestamp", "yyyy-MM")
    # Made-up change: every order of one month is cancelled after the first build.
    cancelled = dict(current)
    cancelled["order_headers"] = current["order_headers"].withColumn(
        "order_status", F.when(month == "2022-03", F.lit("canceled")).otherwise(F.col("order_status"))
    )
    mart = SellerMonthMart(LayerStore(spark, str(tmp_path / "w")))
    mart.write_full(current)
    assert mart.read().where(F.col("order_year_month") == "2022-03").count() > 0
    assert mart.refresh(current, cancelled) == ["2022-03"]
    assert mart.read().where(F.col("order_year_month") == "2022-03").count() == 0
    full = SellerMonthMart.build(cancelled).drop("_gold_processed_at")
    assert _same(mart.read().drop("_gold_processed_at").select(*full.columns), full)


def test_month_refresh_covers_orders_without_a_purchase_date(spark, tmp_path):
    # Made-up change: an undated order turns from canceled to delivered and back.
    def tables(status: str) -> dict:
        order = {"order_id": "o", "order_status": status}
        item = {"order_id": "o", "order_item_id": 1, "seller_id": "s", "price": money(5), "freight_value": money(1)}
        return empty_tables(spark) | {
            "order_headers": table(spark, "order_headers", [order]),
            "order_items": table(spark, "order_items", [item]),
        }

    canceled, delivered = tables("canceled"), tables("delivered")
    mart = SellerMonthMart(LayerStore(spark, str(tmp_path / "w")))
    mart.write_full(canceled)
    assert mart.refresh(canceled, delivered) == [None]
    assert [(r.seller_id, r.order_year_month) for r in mart.read().collect()] == [("s", None)]
    assert mart.refresh(delivered, canceled) == [None]
    assert mart.read().count() == 0
