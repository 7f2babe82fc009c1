"""Ready-to-run queries over a folder of source tables.

Every function here takes ``(spark, source_dir)``, reads the nine source
tables stored as Parquet under ``source_dir`` and returns a DataFrame. Jobs
that publish a layer table write it (replacing data and schema) under the
session's shared folder, register it, and return what was stored.

One-off queries feed the builders narrow frames derived straight from the
sources (only the rollups a mart needs); the layered jobs in
``vitrine.plans.refresh`` feed them the stored cleaned tables instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.operators import drift, quality, rollups
from vitrine.plans import dashboard, gold, incremental, insights, late_risk, logistics, refresh, silver
from vitrine.session import warehouse_root
from vitrine.sources.layers import LayerStore
from vitrine.sources.tables import SourceTables


def _sources(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def store_for(spark: SparkSession, source_dir: str) -> LayerStore:
    """The layer store for tables built from ``source_dir``."""
    return LayerStore(spark, warehouse_root(spark, source_dir))


def _publish(spark: SparkSession, source_dir: str, df: DataFrame, layer: str, table: str) -> DataFrame:
    store = store_for(spark, source_dir)
    store.write_and_register(df, layer, table)
    return store.read(layer, table, df.schema)


# ------------------------------------------------------------- lean inputs


def _categories(src: SourceTables) -> DataFrame:
    return silver.product_categories(src.products, src.category_translation)


def _installments(src: SourceTables) -> DataFrame:
    return src.order_payments.groupBy("order_id").agg(
        F.max("payment_installments").alias("max_installments")
    )


def _orders_with_items(src: SourceTables) -> DataFrame:
    """Order measures with item totals and main item, from one aggregation of
    the items joined once."""
    return silver.order_measures(src.order_headers).join(
        rollups.item_summary(src.order_items), "order_id", "left"
    )


def _orders_with_reviews(src: SourceTables) -> DataFrame:
    return silver.order_measures(src.order_headers).join(
        rollups.rollup_reviews(src.order_reviews), "order_id", "left"
    )


def _main_items(src: SourceTables) -> DataFrame:
    """Seller, product and English category of each order's first item."""
    main = rollups.main_item(src.order_items)
    cats = _categories(src).withColumnRenamed("product_id", "main_product_id")
    return main.join(cats, "main_product_id", "left").select(
        "order_id",
        "main_seller_id",
        "main_product_id",
        F.col("product_category_name_english").alias("main_category"),
    )


def _fact_orders(src: SourceTables) -> DataFrame:
    return silver.fact_orders(
        src.order_headers, src.order_items, src.order_payments, src.order_reviews
    )


def _sales_lines(
    src: SourceTables, persons: bool = True, categories: bool = True, installments: bool = True
) -> DataFrame:
    """Sales lines with only the lookups a query reads."""
    return gold.sales_lines(
        silver.order_measures(src.order_headers),
        src.order_items,
        silver.customer_keys(src.customers) if persons else None,
        _categories(src) if categories else None,
        _installments(src) if installments else None,
    )


def _mart_delivery(src: SourceTables) -> DataFrame:
    return gold.mart_delivery(
        _orders_with_items(src),
        None,
        silver.customer_keys(src.customers),
        silver.dim_sellers(src.sellers),
        silver.zip_coordinates(src.geolocation),
    )


def _mart_satisfaction(src: SourceTables) -> DataFrame:
    return gold.mart_satisfaction(
        silver.fact_reviews(src.order_reviews),
        silver.order_measures(src.order_headers),
        rollups.item_summary(src.order_items),
        silver.customer_keys(src.customers),
        _categories(src),
    )


def _mart_seller_performance(src: SourceTables) -> DataFrame:
    return gold.mart_seller_performance(
        src.order_items, _orders_with_reviews(src), silver.dim_sellers(src.sellers)
    )


# ------------------------------------------------------------ cleaned layer


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per person with normalised address and repeat-buyer flag;
    stored as ``silver_dim_customers``."""
    src = _sources(spark, source_dir)
    return _publish(spark, source_dir, silver.dim_customers(src.customers), "silver", "dim_customers")


def customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer id with its person and normalised address; stored as
    ``silver_customer_keys``."""
    src = _sources(spark, source_dir)
    return _publish(spark, source_dir, silver.customer_keys(src.customers), "silver", "customer_keys")


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per seller with normalised address; stored as ``silver_dim_sellers``."""
    src = _sources(spark, source_dir)
    return _publish(spark, source_dir, silver.dim_sellers(src.sellers), "silver", "dim_sellers")


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with English category, fixed names, filled sizes and
    volume; stored as ``silver_dim_products``."""
    src = _sources(spark, source_dir)
    df = silver.dim_products(src.products, src.category_translation)
    return _publish(spark, source_dir, df, "silver", "dim_products")


def dim_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One centroid per normalised zip; stored as ``silver_dim_geolocation``."""
    src = _sources(spark, source_dir)
    return _publish(spark, source_dir, silver.dim_geolocation(src.geolocation), "silver", "dim_geolocation")


def dim_geolocation_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Centroids grouped by raw zip and raw state, normalised afterwards."""
    src = _sources(spark, source_dir)
    return silver.dim_geolocation_as_written(src.geolocation)


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with rollups, durations and flags; stored as ``silver_fact_orders``."""
    src = _sources(spark, source_dir)
    return _publish(spark, source_dir, _fact_orders(src), "silver", "fact_orders")


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every item with GMV and freight share; stored as ``silver_fact_order_items``."""
    src = _sources(spark, source_dir)
    return _publish(spark, source_dir, silver.fact_order_items(src.order_items), "silver", "fact_order_items")


def fact_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per review id with sentiment, comment flag and response time;
    stored as ``silver_fact_reviews``."""
    src = _sources(spark, source_dir)
    return _publish(spark, source_dir, silver.fact_reviews(src.order_reviews), "silver", "fact_reviews")


def order_item_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: item count, price and freight totals, distinct sellers and products."""
    return rollups.rollup_items(_sources(spark, source_dir).order_items)


def order_payment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: total paid, most instalments, sorted set of payment types."""
    return rollups.rollup_payments(_sources(spark, source_dir).order_payments)


def order_review_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: mean and minimum score over its raw review rows."""
    return rollups.rollup_reviews(_sources(spark, source_dir).order_reviews)


def order_main_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: seller, product and English category of its first item."""
    return _main_items(_sources(spark, source_dir))


# ------------------------------------------------------------------- marts


def sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item-level sales lines of qualifying orders."""
    return _sales_lines(_sources(spark, source_dir))


def mart_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales mart by month, state, city, category and status; stored as
    ``gold_mart_sales``."""
    src = _sources(spark, source_dir)
    return _publish(spark, source_dir, gold.mart_sales(_sales_lines(src)), "gold", "mart_sales")


def mart_sales_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales mart with the legacy order-total repetition and
    one-id-per-person customer lookup."""
    src = _sources(spark, source_dir)
    items = rollups.item_summary(src.order_items).select(
        "order_id", "total_items", "total_price", "total_freight"
    )
    payments = rollups.rollup_payments(src.order_payments).select(
        "order_id", "total_payment_value", "max_installments"
    )
    orders = (
        silver.order_measures(src.order_headers)
        .join(items, "order_id", "left")
        .join(payments, "order_id", "left")
    )
    return gold.mart_sales_as_written(
        orders, silver.dim_customers(src.customers), src.order_items, _categories(src)
    )


def mart_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per validly delivered order; stored as ``gold_mart_delivery``."""
    src = _sources(spark, source_dir)
    return _publish(spark, source_dir, _mart_delivery(src), "gold", "mart_delivery")


def mart_delivery_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivery mart with the legacy customer and zip lookups."""
    src = _sources(spark, source_dir)
    return gold.mart_delivery_as_written(
        _orders_with_items(src),
        None,
        silver.dim_customers(src.customers),
        silver.dim_sellers(src.sellers),
        silver.dim_geolocation_as_written(src.geolocation),
    )


def mart_satisfaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per review with delivery context and NPS class; stored as
    ``gold_mart_satisfaction``."""
    src = _sources(spark, source_dir)
    return _publish(spark, source_dir, _mart_satisfaction(src), "gold", "mart_satisfaction")


def mart_seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller × month scorecard with tier; stored as ``gold_mart_seller_performance``."""
    src = _sources(spark, source_dir)
    return _publish(spark, source_dir, _mart_seller_performance(src), "gold", "mart_seller_performance")


def mart_seller_performance_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scorecard with each item repeated once per review row of its order."""
    src = _sources(spark, source_dir)
    return gold.mart_seller_performance_as_written(
        src.order_items,
        silver.order_measures(src.order_headers),
        src.order_reviews,
        silver.dim_sellers(src.sellers),
    )


# --------------------------------------------------------------- dashboards


def _delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart_delivery(_sources(spark, source_dir))


def _scores(src: SourceTables, by_order: DataFrame | None = None) -> DataFrame:
    """Scored reviews with only the order columns that a page reads."""
    scores = silver.review_scores(src.order_reviews)
    return gold.scored_reviews(scores if by_order is None else scores.join(by_order, "order_id", "left"))


def _performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart_seller_performance(_sources(spark, source_dir))


def _lines(spark: SparkSession, source_dir: str, persons: bool, categories: bool) -> DataFrame:
    return _sales_lines(_sources(spark, source_dir), persons, categories, installments=False)


def _delivered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivery mart's orders and durations, for pages that need no places."""
    return gold.valid_deliveries(silver.order_measures(_sources(spark, source_dir).order_headers))


def logistics_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overall lead time, delay and on-time rate of valid deliveries."""
    return dashboard.logistics_kpis(_delivered_orders(spark, source_dir))


def logistics_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead time, delay and on-time rate per customer state."""
    return dashboard.logistics_by_state(_delivery(spark, source_dir))


def delay_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries and share per delay bucket."""
    return dashboard.delay_distribution(_delivered_orders(spark, source_dir))


def worst_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten routes with the lowest on-time rate among routes with 30+ deliveries."""
    return dashboard.worst_routes(_delivery(spark, source_dir))


def delivery_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery time per state."""
    return dashboard.delivery_time_quantiles(_delivery(spark, source_dir))


def nps_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """NPS with class counts over all reviews."""
    return dashboard.nps_summary(_scores(_sources(spark, source_dir)))


def nps_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """NPS with class counts per purchase month."""
    src = _sources(spark, source_dir)
    return dashboard.nps_by_month(_scores(src, silver.order_measures(src.order_headers).select("order_id", "order_year_month")))


def score_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review count, mean score and NPS per main category."""
    src = _sources(spark, source_dir)
    return dashboard.score_by_category(_scores(src, _main_items(src).select("order_id", "main_category")))


def score_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review count, mean score and detractor share per main seller."""
    src = _sources(spark, source_dir)
    return dashboard.score_by_seller(_scores(src, rollups.main_item(src.order_items).select("order_id", "main_seller_id")))


def score_by_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review count, mean score, comment share and response time per sentiment."""
    src = _sources(spark, source_dir)
    return dashboard.score_by_sentiment(silver.fact_reviews(src.order_reviews))


def score_by_delay_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review count, mean score and NPS per delay bucket."""
    src = _sources(spark, source_dir)
    return dashboard.score_by_delay_bucket(_scores(src, silver.order_measures(src.order_headers).select("order_id", "delay_days")))


def delay_score_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of delivery delay with review score."""
    src = _sources(spark, source_dir)
    return dashboard.delay_score_correlation(_scores(src, silver.order_measures(src.order_headers).select("order_id", "delay_days")))


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """GMV, revenue, orders, customers and average ticket."""
    return dashboard.executive_kpis(_lines(spark, source_dir, persons=True, categories=False))


def gmv_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """GMV, revenue and orders per purchase month."""
    return dashboard.gmv_trend(_lines(spark, source_dir, persons=False, categories=False))


def sales_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """GMV, orders, customers and average ticket per customer state."""
    return dashboard.sales_by_state(_lines(spark, source_dir, persons=True, categories=False))


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """GMV, orders, items and average ticket per English category."""
    return dashboard.sales_by_category(_lines(spark, source_dir, persons=False, categories=True))


def top_categories_by_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten English categories with the highest GMV."""
    return dashboard.top_categories_by_gmv(_lines(spark, source_dir, persons=False, categories=True))


def top_states_by_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customer states with the highest GMV."""
    return dashboard.top_states_by_gmv(_lines(spark, source_dir, persons=True, categories=False))


def approx_unique_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact orders and approximate distinct persons per purchase month."""
    src = _sources(spark, source_dir)
    return dashboard.approx_unique_customers_by_month(
        silver.order_measures(src.order_headers), silver.customer_keys(src.customers)
    )


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, payments, paid value and mean instalments per month and payment type."""
    src = _sources(spark, source_dir)
    return dashboard.payment_mix_by_month(src.order_payments, src.order_headers)


def review_answer_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of reviews answered within 24, 48 and 72 hours per review month."""
    return dashboard.review_answer_sla(silver.fact_reviews(_sources(spark, source_dir).order_reviews))


def freight_share_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items, orders, revenue, freight and freight share per delivery route."""
    src = _sources(spark, source_dir)
    return dashboard.freight_share_by_route(
        silver.order_measures(src.order_headers),
        src.order_items,
        silver.customer_keys(src.customers),
        silver.dim_sellers(src.sellers),
    )


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """People by first-purchase month with their 30/90/180-day repeat shares."""
    src = _sources(spark, source_dir)
    return dashboard.customer_cohorts(silver.order_measures(src.order_headers), silver.customer_keys(src.customers))


def seller_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers by month of first sale with the shares still selling later."""
    src = _sources(spark, source_dir)
    return insights.seller_cohorts(src.order_items, silver.order_measures(src.order_headers))


def seller_dispatch_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late handovers and late deliveries per seller."""
    src = _sources(spark, source_dir)
    return insights.seller_dispatch_delays(src.order_items, silver.order_measures(src.order_headers))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments do not equal prices plus freight."""
    src = _sources(spark, source_dir)
    return insights.payment_reconciliation(
        src.order_items, src.order_payments, silver.order_measures(src.order_headers)
    )


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and spend of every buyer, each scored from 1 to 5."""
    src = _sources(spark, source_dir)
    return insights.customer_rfm(silver.order_measures(src.order_headers), src.order_items, src.customers)


def comment_words_by_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of review comments with their use by sentiment."""
    return insights.comment_words_by_sentiment(silver.fact_reviews(_sources(spark, source_dir).order_reviews))


def monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, delivery, satisfaction and seller figures of each month side by side."""
    src = _sources(spark, source_dir)
    orders = silver.order_measures(src.order_headers)
    months = orders.select("order_id", "order_year_month")
    sold = orders.where(F.col("order_status").isin(*gold.SELLER_STATUSES)).select("order_id", "order_year_month")
    return dashboard.monthly_scorecard(
        src.order_headers,
        _sales_lines(src, persons=False, categories=False, installments=False),
        gold.valid_deliveries(orders),
        _scores(src, months),
        src.order_items.select("order_id", "seller_id").join(sold, "order_id"),
    )


def category_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """GMV per category and day with its 7- and 28-day sums."""
    return dashboard.category_sales_trend(_lines(spark, source_dir, persons=False, categories=True))


def active_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers of each month and of the twelve months up to it, per state and
    country, from the monthly sketches stored as ``gold_buyer_sketches``."""
    sketches = insights.buyer_sketches(_lines(spark, source_dir, persons=True, categories=False))
    return insights.active_buyers(_publish(spark, source_dir, sketches, "gold", "buyer_sketches"))


def late_delivery_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest orders with their estimated risk of arriving late."""
    src = _sources(spark, source_dir)
    return late_risk.late_delivery_risk(
        silver.order_measures(src.order_headers),
        src.order_items,
        silver.customer_keys(src.customers),
        silver.dim_sellers(src.sellers),
    )


def delivery_by_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery time, lateness and freight per distance band."""
    return logistics.delivery_by_distance(_delivery(spark, source_dir))


def fair_late_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seller's and the route's own part in late deliveries."""
    src = _sources(spark, source_dir)
    return logistics.fair_late_shares(_mart_delivery(src), rollups.main_item(src.order_items))


def tier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller-months, sellers, on-time rate, score and revenue per tier."""
    return dashboard.tier_summary(_performance(spark, source_dir))


def seller_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten sellers by revenue in each purchase month."""
    return dashboard.seller_ranking(_performance(spark, source_dir))


def repeat_customers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """People and repeat buyers per customer state."""
    src = _sources(spark, source_dir)
    return dashboard.repeat_customers_by_state(silver.dim_customers(src.customers))


def dim_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily calendar across the purchase span."""
    return dashboard.dim_calendar(_sources(spark, source_dir).order_headers)


def open_orders_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders waiting for approval, handover or delivery at each day's end."""
    return dashboard.open_orders_by_day(_sources(spark, source_dir).order_headers)


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """GMV, revenue, orders and average ticket per purchase weekday."""
    src = _sources(spark, source_dir)
    lines = _sales_lines(src, persons=False, categories=False, installments=False)
    return dashboard.sales_by_weekday(lines, dashboard.dim_calendar(src.order_headers))


def daily_sales_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per calendar day, days without sales included."""
    src = _sources(spark, source_dir)
    return dashboard.daily_sales_calendar(src.order_headers, src.order_items)


def product_dimension_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median weight and sizes per product category."""
    return dashboard.product_dimension_medians(_sources(spark, source_dir).products)


# ------------------------------------------------------------ data quality


def layer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column count of each source table, taken as the raw layer."""
    return quality.table_summary(_sources(spark, source_dir).all())


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count, total and percentage for every column of every source table."""
    return quality.null_profile(_sources(spark, source_dir).all())


def blank_text_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL, blank, 'nan' and padded counts for every text column."""
    return quality.blank_text_profile(_sources(spark, source_dir).all())


def null_key_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in the first column of each source table."""
    return quality.null_key_count(_sources(spark, source_dir).all())


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and duplicated values of the seven declared primary keys."""
    src = _sources(spark, source_dir)
    keyed = {t.name: src.get(t.name) for t in schemas.KEYED_TABLES}
    return quality.key_violations(keyed, {t.name: t.key for t in schemas.KEYED_TABLES})


def order_status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per raw order status, most frequent first."""
    return quality.value_distribution(_sources(spark, source_dir).order_headers, "order_status")


def zip_state_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zip prefixes whose points disagree on the state."""
    return quality.zip_state_conflicts(_sources(spark, source_dir).geolocation)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows pointing at a missing parent, per implied foreign key."""
    return quality.orphan_references(_sources(spark, source_dir).all())


def invalid_date_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose dates contradict their status or each other."""
    return quality.invalid_date_orders(_sources(spark, source_dir).order_headers)


def review_id_reuse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review ids attached to more than one review row."""
    return quality.review_id_reuse(_sources(spark, source_dir).order_reviews)


def bronze_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing order dates, blank review comments and uncategorised products."""
    src = _sources(spark, source_dir)
    return quality.quality_checks(src.order_headers, src.order_reviews, src.products)


def load_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drift of prices, payments and scores between each purchase month and all
    earlier ones, from the summaries stored as ``silver_load_summaries``."""
    src = _sources(spark, source_dir)
    summaries = drift.load_summaries(src.order_headers, {name: src.get(name) for name in drift.WATCHED})
    return drift.load_drift(_publish(spark, source_dir, summaries, "silver", "load_summaries"))


# ------------------------------------------------------------ layered jobs


def bronze_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot the nine source tables into the raw layer with lineage;
    status and rows per table."""
    src = _sources(spark, source_dir)
    runs = refresh.bronze_snapshot(src.all(), store_for(spark, source_dir))
    return refresh.status_report(spark, runs, "ok", "error")


def silver_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the eight cleaned-layer tables from the raw tables
    (the source folder stands for the stored raw layer)."""
    src = _sources(spark, source_dir)
    runs = refresh.silver_build(src.all(), store_for(spark, source_dir))
    return refresh.layer_report(spark, runs)


def gold_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the four marts from the stored cleaned layer (built
    first from the source folder)."""
    src = _sources(spark, source_dir)
    store = store_for(spark, source_dir)
    refresh.silver_build(src.all(), store)
    return refresh.layer_report(spark, refresh.gold_build(store))


def refresh_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily full refresh of all three layers, gated layer by layer."""
    src = _sources(spark, source_dir)
    runs = refresh.refresh_all(src.all(), store_for(spark, source_dir))
    return refresh.refresh_report(spark, runs)


def register_layer_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store raw copies of the order headers and items, register them as
    ``bronze_<table>``, and count rows through the registered names."""
    src = _sources(spark, source_dir)
    store = store_for(spark, source_dir)
    names = ("order_headers", "order_items")
    refresh.bronze_snapshot({n: src.get(n) for n in names}, store)
    return refresh.register_tables(store, [("bronze", n) for n in names])


def publish_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the four marts, then publish them as views in the ``consumer``
    namespace; rows read through each view."""
    for build in (mart_sales, mart_delivery, mart_satisfaction, mart_seller_performance):
        build(spark, source_dir)
    return refresh.publish_marts(store_for(spark, source_dir))


# ------------------------------------------------------------- incremental


def bronze_incremental_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the order headers into the raw layer by purchase day after the
    stored watermark, then return the whole ingested table."""
    src = _sources(spark, source_dir)
    ingest = incremental.DailyIngest(store_for(spark, source_dir), "orders_daily", "order_purchase_timestamp")
    ingest.run(src.order_headers)
    return ingest.read().select(*src.order_headers.columns, "ingest_day")
