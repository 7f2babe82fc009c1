"""Analytical layer: the four marts and the sales lines behind them.

Builders take cleaned-layer frames and select only the columns they need, so
the same code runs over stored silver tables (the layered job) or over
narrow frames derived straight from the sources (one-off queries).

Inputs, by the columns each builder reads:

* ``orders``: one row per order with ``order_id``, ``customer_id``,
  normalised ``order_status``, ``order_purchase_timestamp`` and the measures
  of ``silver.order_measures``; plus, where noted, ``total_items``,
  ``total_price``, ``total_freight``, ``max_installments`` and
  ``avg_review_score`` (as in ``silver.fact_orders``).
* ``main_items``: ``order_id`` → ``main_seller_id``, ``main_product_id``
  (``operators.rollups.main_item``).
* ``items``: order items (``order_id``, ``order_item_id``, ``product_id``,
  ``seller_id``, ``price``, ``freight_value``).
* ``keys``: ``silver.customer_keys``; ``categories``: ``product_id`` →
  ``product_category_name_english``; ``sellers``: ``silver.dim_sellers``;
  ``geo``: ``silver.dim_geolocation``; ``reviews``: ``silver.fact_reviews``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import (
    delay_bucket,
    delivery_route,
    nps_category,
    nps_contribution,
    safe_share,
    seller_tier,
)
from vitrine.functions.classify import ratio
from vitrine.plans.silver import processing_instant

SALES_STATUSES = ("delivered", "shipped", "invoiced", "approved")
DELIVERY_STATUSES = ("delivered",)
SELLER_STATUSES = ("delivered", "shipped")

SALES_CELL = (
    "order_year_month",
    "customer_state",
    "customer_city",
    "product_category_name_english",
    "order_status",
)
SELLER_CELL = ("seller_id", "seller_state", "seller_city", "order_year_month")


def _weighted_mean(value: Column, weight: Column) -> Column:
    """Mean of ``value`` over rows repeated ``weight`` times, NULLs skipped."""
    num = F.sum(value.cast("double") * weight)
    den = F.sum(F.when(value.isNotNull(), weight))
    return ratio(num, den)


# ---------------------------------------------------------------- sales lines


def sales_lines(
    orders: DataFrame,
    items: DataFrame,
    keys: DataFrame | None,
    categories: DataFrame | None,
    installments: DataFrame | None = None,
) -> DataFrame:
    """One line per item of a qualifying order (an order without items gives
    one line with NULL item columns), with person, location, category and
    order attributes. Input of every sales measure.

    Orders meet the customer lookup first (by ``customer_id``), then the
    per-order ``installments`` and the items, both by ``order_id``, so the
    orders are shuffled once per key and the lines leave the last join
    partitioned by ``order_id``: the per-order aggregations that follow need
    no further shuffle. Items meet their category before that.

    A query that needs no person or no category passes ``None`` for ``keys``
    or ``categories``; those columns are then NULL and the lookup is not
    planned. ``max_installments`` comes from ``orders`` when it has the
    column (the stored order fact), else from ``installments`` (``order_id``,
    ``max_installments``), else it is NULL.
    """
    qualifying = orders.where(F.col("order_status").isin(*SALES_STATUSES))
    has_installments = "max_installments" in orders.columns
    qualifying = qualifying.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_year_month",
        "order_purchase_timestamp",
        *(["max_installments"] if has_installments else []),
    )
    if keys is not None:
        qualifying = qualifying.join(
            keys.select("customer_id", "customer_unique_id", "customer_state", "customer_city"),
            "customer_id",
            "left",
        )
    else:
        qualifying = qualifying.withColumns(
            {c: F.lit(None).cast("string") for c in ("customer_unique_id", "customer_state", "customer_city")}
        )
    if not has_installments:
        if installments is not None:
            qualifying = qualifying.join(installments, "order_id", "left")
        else:
            qualifying = qualifying.withColumn("max_installments", F.lit(None).cast("int"))
    item_lines = items.select("order_id", "order_item_id", "product_id", "price", "freight_value")
    if categories is not None:
        item_lines = item_lines.join(categories, "product_id", "left")
    else:
        item_lines = item_lines.withColumn("product_category_name_english", F.lit(None).cast("string"))
    return qualifying.join(item_lines, "order_id", "left").select(
        "order_id",
        "order_item_id",
        "order_status",
        "order_year_month",
        "order_purchase_timestamp",
        "customer_unique_id",
        "customer_state",
        "customer_city",
        "product_category_name_english",
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).alias("gmv"),
        "max_installments",
    )


# ------------------------------------------------------------------ mart_sales


def mart_sales(lines: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Sales by purchase month, customer state and city, English category and
    status, from item-level measures.

    Lines are first reduced to one row per cell and order (so per-order
    measures such as instalments count each order once), then to the cell.
    The order's person is a grouping key of the first step (it is fixed per
    order), which keeps both steps hash aggregations, and the first step
    reuses the lines' ``order_id`` partitioning.
    """
    per_order = lines.groupBy(*SALES_CELL, "order_id", F.col("customer_unique_id").alias("_person")).agg(
        F.count("order_item_id").alias("_items"),
        F.sum("price").alias("_revenue"),
        F.sum("freight_value").alias("_freight"),
        F.sum("gmv").alias("_gmv"),
        F.max("max_installments").alias("_installments"),
    )
    cells = per_order.groupBy(*SALES_CELL).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("_items").alias("total_items_sold"),
        F.sum("_revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("_freight").cast("decimal(20,2)").alias("total_freight_revenue"),
        F.sum("_gmv").cast("decimal(21,2)").alias("total_gmv"),
        F.avg("_installments").alias("avg_installments"),
        F.count_distinct("_person").alias("unique_customers"),
    )
    per_order_revenue = ratio("total_revenue", "total_orders")
    return cells.select(
        *SALES_CELL,
        "total_orders",
        "total_items_sold",
        "total_revenue",
        "total_freight_revenue",
        "total_gmv",
        per_order_revenue.alias("avg_ticket"),
        ratio("total_items_sold", "total_orders").alias("avg_items_per_order"),
        "avg_installments",
        "unique_customers",
        per_order_revenue.alias("revenue_per_order"),
        safe_share("total_freight_revenue", "total_gmv").alias("freight_pct_revenue"),
        processing_instant(processed_at).alias("_gold_processed_at"),
    )


def mart_sales_as_written(
    orders: DataFrame, people: DataFrame, items: DataFrame, categories: DataFrame
) -> DataFrame:
    """The sales mart as the legacy computation produced it: every item row repeats
    its order's totals, and customers are located through the one-row-per-
    person dimension (``people`` = ``dim_customers``), so only each person's
    kept id finds a state.

    ``orders`` needs ``total_items``, ``total_price``, ``total_freight``,
    ``total_payment_value`` and ``max_installments`` (as in ``fact_orders``).
    Instead of materialising the item fan-out, items are counted per order
    and category and each order row carries that count as a weight.
    """
    per_category = (
        items.select("order_id", "product_id")
        .join(categories, "product_id", "left")
        .groupBy("order_id", "product_category_name_english")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    rows = (
        orders.where(F.col("order_status").isin(*SALES_STATUSES))
        .join(people.select("customer_id", "customer_state", "customer_city"), "customer_id", "left")
        .join(per_category, "order_id", "left")
        .withColumn("_w", F.coalesce(F.col("_rows"), F.lit(1)).cast("long"))
    )
    w = F.col("_w")
    cells = rows.groupBy(*SALES_CELL).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(F.col("total_items") * w).alias("total_items_sold"),
        F.sum(F.col("total_price") * w).cast("decimal(30,2)").alias("total_revenue"),
        F.sum(F.col("total_freight") * w).cast("decimal(30,2)").alias("total_freight_revenue"),
        F.sum(F.col("total_payment_value") * w).cast("decimal(30,2)").alias("total_gmv"),
        _weighted_mean(F.col("total_price"), w).alias("avg_ticket"),
        _weighted_mean(F.col("total_items"), w).alias("avg_items_per_order"),
        _weighted_mean(F.col("max_installments"), w).alias("avg_installments"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return cells.select(
        *SALES_CELL,
        "total_orders",
        "total_items_sold",
        "total_revenue",
        "total_freight_revenue",
        "total_gmv",
        "avg_ticket",
        "avg_items_per_order",
        "avg_installments",
        "unique_customers",
        ratio("total_revenue", "total_orders").alias("revenue_per_order"),
        safe_share("total_freight_revenue", "total_gmv").alias("freight_pct_revenue"),
    )


# --------------------------------------------------------------- mart_delivery

DELIVERY_COLUMNS = (
    "order_id",
    "order_year_month",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "delivery_time_days",
    "estimated_delivery_days",
    "delay_days",
    "is_on_time",
    "customer_state",
    "customer_city",
    "customer_lat",
    "customer_lng",
    "seller_state",
    "seller_city",
    "seller_lat",
    "seller_lng",
    "total_items",
    "total_freight",
)


def is_valid_delivery() -> Column:
    """Whether an order was delivered, at a date that exists and is not before
    purchase (NULL without one of the dates)."""
    return F.col("order_status").isin(*DELIVERY_STATUSES) & (F.col("has_invalid_dates") == F.lit(False))


def valid_deliveries(orders: DataFrame) -> DataFrame:
    """Delivered orders whose delivery date exists and is not before purchase
    (a NULL invalid-date flag drops the order too)."""
    return orders.where(is_valid_delivery())


def _located(side: DataFrame, geo: DataFrame, role: str) -> DataFrame:
    """Attach ``<role>_lat``/``<role>_lng`` to a customer or seller lookup by
    its zip. Done on the lookup (one narrow row per id) rather than on the
    delivery rows, so the wide fact is not shuffled by zip at all."""
    coords = geo.select(
        F.col("geolocation_zip_code_prefix").alias(f"_{role}_zip"),
        F.col("geolocation_lat").alias(f"{role}_lat"),
        F.col("geolocation_lng").alias(f"{role}_lng"),
    )
    zip_col = f"{role}_zip_code_prefix"
    return side.join(coords, side[zip_col] == coords[f"_{role}_zip"], "left").drop(f"_{role}_zip", zip_col)


def _with_main_seller(orders: DataFrame, main_items: DataFrame | None) -> DataFrame:
    if main_items is None:
        return orders
    return orders.join(main_items.select("order_id", "main_seller_id"), "order_id", "left")


def _delivery_rows(
    orders: DataFrame,
    main_items: DataFrame | None,
    customer_side: DataFrame,
    sellers: DataFrame,
    geo: DataFrame,
) -> DataFrame:
    seller_side = sellers.select(
        F.col("seller_id").alias("main_seller_id"),
        "seller_state",
        "seller_city",
        "seller_zip_code_prefix",
    )
    rows = _with_main_seller(valid_deliveries(orders), main_items)
    rows = rows.join(_located(customer_side, geo, "customer"), "customer_id", "left").join(
        _located(seller_side, geo, "seller"), "main_seller_id", "left"
    )
    return rows.select(
        *DELIVERY_COLUMNS,
        delay_bucket("delay_days").alias("delay_bucket"),
        delivery_route("seller_state", "customer_state").alias("delivery_route"),
    )


def mart_delivery(
    orders: DataFrame,
    main_items: DataFrame | None,
    keys: DataFrame,
    sellers: DataFrame,
    geo: DataFrame,
    processed_at: datetime | None = None,
) -> DataFrame:
    """One row per validly delivered order with both endpoints, coordinates,
    delay measures, delay bucket and route.

    ``orders`` needs ``total_items`` and ``total_freight``, and
    ``main_seller_id`` unless ``main_items`` supplies it. The customer is
    located through ``customer_keys`` (every customer id), the seller through
    ``dim_sellers``, both coordinates through the one-row-per-zip
    ``dim_geolocation``, so no join can multiply a delivery.
    """
    customer_side = keys.select(
        "customer_id", "customer_state", "customer_city", "customer_zip_code_prefix"
    )
    return _delivery_rows(orders, main_items, customer_side, sellers, geo).withColumn(
        "_gold_processed_at", processing_instant(processed_at)
    )


def mart_delivery_as_written(
    orders: DataFrame,
    main_items: DataFrame | None,
    people: DataFrame,
    sellers: DataFrame,
    geo_as_written: DataFrame,
) -> DataFrame:
    """The delivery mart as the legacy computation produced it: customers located
    through ``dim_customers`` (only each person's kept id matches) and
    coordinates from ``dim_geolocation_as_written`` matched on zip alone, so a
    delivery repeats once per matching centroid row on each side."""
    customer_side = people.select(
        "customer_id", "customer_state", "customer_city", "customer_zip_code_prefix"
    )
    return _delivery_rows(orders, main_items, customer_side, sellers, geo_as_written)


# ----------------------------------------------------------- mart_satisfaction


def mart_satisfaction(
    reviews: DataFrame,
    orders: DataFrame,
    item_side: DataFrame,
    keys: DataFrame,
    categories: DataFrame,
    processed_at: datetime | None = None,
) -> DataFrame:
    """One row per review (``fact_reviews``), orders of any status, with the
    order's delivery context and customer state (NULL when the order is
    unknown), the main item's category and seller (from the items of the
    review's order id), and the NPS class.

    ``item_side`` is one row per order id with ``main_seller_id`` and
    ``main_product_id``. ``total_price`` comes from ``orders`` when it has
    that column (the stored order fact); otherwise from ``item_side`` (one
    aggregation of the items serving both), kept only for known orders.
    Both joins are on the review's order id, so the reviews are shuffled
    once. Orders get their customer's state before that, while their rows
    are still narrow.
    """
    order_cols = ["order_id", "customer_id", "order_year_month", "delay_days", "is_on_time", "delivery_time_days"]
    price_from_orders = "total_price" in orders.columns
    order_side = orders.select(
        *order_cols,
        (F.col("total_price") if price_from_orders else F.lit(True)).alias("_order_price"),
    )
    order_side = order_side.join(keys.select("customer_id", "customer_state"), "customer_id", "left").drop("customer_id")
    item_cols = ["order_id", "main_seller_id", "main_product_id"]
    if not price_from_orders:
        item_cols.append("total_price")
    main_cat = categories.select(
        F.col("product_id").alias("main_product_id"),
        F.col("product_category_name_english").alias("main_category"),
    )
    rows = (
        reviews.join(order_side, "order_id", "left")
        .join(item_side.select(*item_cols), "order_id", "left")
        .join(main_cat, "main_product_id", "left")
    )
    total_price = (
        F.col("_order_price")
        if price_from_orders
        else F.when(F.col("_order_price"), F.col("total_price"))
    )
    category = nps_category("review_score")
    return rows.select(
        "review_id",
        "order_id",
        "order_year_month",
        "customer_state",
        "main_category",
        "main_seller_id",
        "review_score",
        "review_sentiment",
        "has_comment",
        "response_time_hours",
        "delay_days",
        "is_on_time",
        "delivery_time_days",
        total_price.alias("total_price"),
        category.alias("nps_category"),
        nps_contribution(category).alias("nps_score_contribution"),
        processing_instant(processed_at).alias("_gold_processed_at"),
    )


def scored_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with the satisfaction mart's NPS columns, for pages that need
    neither its texts nor its lookups."""
    category = nps_category("review_score")
    return reviews.withColumns({"nps_category": category, "nps_score_contribution": nps_contribution(category)})


# ----------------------------------------------------- mart_seller_performance


def _seller_scorecard(per_seller_month: DataFrame, sellers: DataFrame) -> DataFrame:
    located = per_seller_month.join(
        sellers.select("seller_id", "seller_state", "seller_city"), "seller_id", "left"
    )
    return located.select(
        *SELLER_CELL,
        "total_orders",
        "total_revenue",
        "total_freight",
        "avg_review_score",
        "on_time_rate",
        "avg_delay_days",
        "unique_products_sold",
        seller_tier("avg_review_score", "on_time_rate").alias("seller_tier"),
    )


def mart_seller_performance(
    items: DataFrame,
    orders: DataFrame,
    sellers: DataFrame,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Seller × purchase-month scorecard over items of delivered or shipped
    orders, with the tier.

    ``orders`` needs ``avg_review_score`` (the mean of the order's raw review
    scores), so a second review never duplicates an item. Items are
    aggregated by seller id and month before the seller's state and city are
    attached (one row per seller id), so a seller holding a large share of all
    items is combined map-side instead of being joined row by row.
    """
    order_side = orders.where(F.col("order_status").isin(*SELLER_STATUSES)).select(
        "order_id", "order_year_month", "delay_days", "is_on_time", "avg_review_score"
    )
    per_seller_month = (
        items.select("order_id", "seller_id", "product_id", "price", "freight_value")
        .join(order_side, "order_id", "inner")
        .groupBy("seller_id", "order_year_month")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("price").alias("total_revenue"),
            F.sum("freight_value").alias("total_freight"),
            F.avg("avg_review_score").alias("avg_review_score"),
            F.avg(F.col("is_on_time").cast("int")).alias("on_time_rate"),
            F.avg("delay_days").alias("avg_delay_days"),
            F.count_distinct("product_id").alias("unique_products_sold"),
        )
    )
    return _seller_scorecard(per_seller_month, sellers).withColumn(
        "_gold_processed_at", processing_instant(processed_at)
    )


def mart_seller_performance_as_written(
    items: DataFrame, orders: DataFrame, raw_reviews: DataFrame, sellers: DataFrame
) -> DataFrame:
    """The scorecard as the legacy computation produced it: each item repeats once
    per review row of its order (kept once when there is none), and means run
    over those repeated rows with raw scores.

    The repetition is applied as a per-order weight (review rows, and the sum
    and count of their scores) rather than by joining items to reviews, so an
    order with many reviews costs one row, not a product of rows.
    """
    per_order_reviews = (
        raw_reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("_review_rows"),
            F.sum("review_score").alias("_score_sum"),
            F.count("review_score").alias("_score_rows"),
        )
    )
    order_side = (
        orders.where(F.col("order_status").isin(*SELLER_STATUSES))
        .select("order_id", "order_year_month", "delay_days", "is_on_time")
        .join(per_order_reviews, "order_id", "left")
    )
    rows = (
        items.select("order_id", "seller_id", "product_id", "price", "freight_value")
        .join(order_side, "order_id", "inner")
        .withColumn("_w", F.coalesce(F.col("_review_rows"), F.lit(1)).cast("long"))
    )
    w = F.col("_w")
    per_seller_month = rows.groupBy("seller_id", "order_year_month").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(F.col("price") * w).cast("decimal(20,2)").alias("total_revenue"),
        F.sum(F.col("freight_value") * w).cast("decimal(20,2)").alias("total_freight"),
        ratio(F.sum("_score_sum"), F.sum("_score_rows")).alias("avg_review_score"),
        _weighted_mean(F.col("is_on_time").cast("int"), w).alias("on_time_rate"),
        _weighted_mean(F.col("delay_days"), w).alias("avg_delay_days"),
        F.count_distinct("product_id").alias("unique_products_sold"),
    )
    return _seller_scorecard(per_seller_month, sellers)
