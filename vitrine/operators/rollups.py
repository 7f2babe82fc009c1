"""Roll child tables up to one row per order.

Every rollup is a single ``groupBy('order_id')`` whose partial (map-side)
aggregation collapses hot orders before the shuffle, and whose output is
already hash-partitioned by ``order_id`` so the joins that follow reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rollup_items(items: DataFrame) -> DataFrame:
    """Per order: item rows, price and freight totals, distinct sellers and
    distinct products (NULL ids not counted).

    Items are first combined per order, seller and product (map-side, so
    repeated purchases of one product collapse), and the two exact distinct
    counts then expand only those combinations rather than every item row."""
    per_pair = items.groupBy("order_id", "seller_id", "product_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum("price").alias("_price"),
        F.sum("freight_value").alias("_freight"),
    )
    return per_pair.groupBy("order_id").agg(
        F.sum("_items").alias("total_items"),
        F.sum("_price").cast("decimal(20,2)").alias("total_price"),
        F.sum("_freight").cast("decimal(20,2)").alias("total_freight"),
        F.count_distinct("seller_id").alias("total_sellers"),
        F.count_distinct("product_id").alias("total_products"),
    )


def rollup_payments(payments: DataFrame) -> DataFrame:
    """Per order: total paid, most instalments, and the distinct payment
    types sorted and joined with ',' (empty when none is known)."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.max("payment_installments").alias("max_installments"),
        F.concat_ws(",", F.array_sort(F.collect_set("payment_type"))).alias("payment_types"),
    )


def rollup_reviews(reviews: DataFrame) -> DataFrame:
    """Per order (NULL order id forming one row): mean and minimum score over
    all raw review rows, repeated rows included."""
    return reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("avg_review_score"),
        F.min("review_score").alias("min_review_score"),
    )


def main_item(items: DataFrame) -> DataFrame:
    """Per order: seller and product of the item with the lowest
    ``order_item_id``. Rows sharing that number are copies, so the pick is
    deterministic; NULL ids are kept as they are."""
    first = F.min_by(F.struct("seller_id", "product_id"), F.col("order_item_id"))
    return (
        items.groupBy("order_id")
        .agg(first.alias("_main"))
        .select(
            "order_id",
            F.col("_main.seller_id").alias("main_seller_id"),
            F.col("_main.product_id").alias("main_product_id"),
        )
    )


def item_summary(items: DataFrame) -> DataFrame:
    """Per order, in one aggregation: item count, price and freight totals and
    the main item's seller and product. Used by the marts, which need these
    but not the distinct counts of ``rollup_items``. Seller and product are
    aggregates of their own, so a mart that uses one does not shuffle both."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("total_items"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
        F.min_by("seller_id", "order_item_id").alias("main_seller_id"),
        F.min_by("product_id", "order_item_id").alias("main_product_id"),
    )
