"""Dashboard queries over the marts: executive sales figures, logistics,
satisfaction and seller pages.

Sums and distinct counts do not add up across mart cells, so sales figures
are computed from the item-level sales lines (``gold.sales_lines``). Lines are
first reduced to one row per order (and grouping key), so that order and
person counts are plain counts over orders rather than distinct counts that
would expand every item row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import DELAY_BUCKETS, delay_bucket, delivery_route, elapsed_seconds, normalize_status, safe_share
from vitrine.functions.classify import ratio
from vitrine.plans.gold import SALES_STATUSES
from vitrine.session import staged

# Relative accuracy parameter of ``percentile_approx``: the returned value's
# rank is within n / QUANTILE_ACCURACY of the exact rank.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _rate(flag: str | Column) -> Column:
    """Mean of a boolean as 1/0, NULLs skipped."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.avg(c.cast("int"))


def _nps(score: str = "review_score") -> Column:
    """100 × (promoters − detractors) ÷ reviews; promoter 5, passive 4,
    detractor anything else, NULL included."""
    s = F.col(score)
    promoters = F.count_if(s == 5)
    detractors = F.count(F.lit(1)) - F.count_if(s.isin(4, 5))
    return ratio(F.lit(100.0) * (promoters - detractors), F.count(F.lit(1)))


def _nps_counts(score: str = "review_score") -> list[Column]:
    s = F.col(score)
    return [
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(s == 5).alias("promoters"),
        F.count_if(s == 4).alias("passives"),
        (F.count(F.lit(1)) - F.count_if(s.isin(4, 5))).alias("detractors"),
        _nps(score).alias("nps"),
    ]


def _ranked(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``. The limit is
    applied first (a bounded top-k), so the numbering runs over ``n`` rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


# ---------------------------------------------------------------- logistics


def _logistics_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg("delivery_time_days").alias("avg_lead_time_days"),
        F.avg("delay_days").alias("avg_delay_days"),
        _rate("is_on_time").alias("on_time_rate"),
        F.count_if(F.col("is_on_time") == F.lit(False)).alias("late_orders"),
    ]


def logistics_kpis(delivery: DataFrame) -> DataFrame:
    """One row: deliveries, mean lead time, mean delay, on-time rate, late orders."""
    return delivery.agg(*_logistics_measures())


def logistics_by_state(delivery: DataFrame) -> DataFrame:
    """The logistics figures per customer state (NULL state forms one row)."""
    return delivery.groupBy("customer_state").agg(*_logistics_measures())


def delay_distribution(delivery: DataFrame) -> DataFrame:
    """Deliveries and their share in each of the five delay buckets; every
    bucket is present, with 0 when empty."""
    spark = delivery.sparkSession
    buckets = spark.createDataFrame([(b,) for b in DELAY_BUCKETS], "delay_bucket string")
    counts = delivery.groupBy(delay_bucket("delay_days").alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    filled = buckets.join(counts, "delay_bucket", "left").select(
        "delay_bucket", F.coalesce("orders", F.lit(0)).cast("long").alias("orders")
    )
    # Five rows: the total is a window over the whole (tiny) result.
    total = F.sum("orders").over(Window.partitionBy(F.lit(1)))
    return filled.select(
        "delay_bucket", "orders", F.coalesce(ratio("orders", total), F.lit(0.0)).alias("share")
    )


def worst_routes(delivery: DataFrame, n: int = 10, min_orders: int = 30) -> DataFrame:
    """Routes (seller state → customer state, both known) with the lowest
    on-time rate among those with at least ``min_orders`` deliveries."""
    per_route = (
        delivery.where(F.col("delivery_route").contains(" → "))
        .groupBy("delivery_route")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _rate("is_on_time").alias("on_time_rate"),
            F.avg("delay_days").alias("avg_delay_days"),
        )
        .where((F.col("orders") >= min_orders) & F.col("on_time_rate").isNotNull())
    )
    ranked = _ranked(per_route, [F.col("on_time_rate").asc(), F.col("delivery_route").asc()], n)
    return ranked.select("rank", "delivery_route", "orders", "on_time_rate", "avg_delay_days")


def delivery_time_quantiles(delivery: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of delivery time per customer
    state; each returned value is one of the state's own values."""
    q = F.percentile_approx("delivery_time_days", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        delivery.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "customer_state",
            "orders",
            F.col("_q")[0].alias("p50_days"),
            F.col("_q")[1].alias("p90_days"),
        )
    )


# ------------------------------------------------------------- satisfaction


def nps_summary(satisfaction: DataFrame) -> DataFrame:
    """One row: reviews, promoters, passives, detractors and NPS."""
    return satisfaction.agg(*_nps_counts())


def nps_by_month(satisfaction: DataFrame) -> DataFrame:
    """NPS and class counts per purchase month of the reviewed order."""
    return satisfaction.groupBy("order_year_month").agg(*_nps_counts())


def score_by_category(satisfaction: DataFrame) -> DataFrame:
    """Reviews, scored reviews, mean score and NPS per main category."""
    return satisfaction.groupBy("main_category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_score").alias("scored_reviews"),
        F.avg("review_score").alias("avg_review_score"),
        _nps().alias("nps"),
    )


def score_by_seller(satisfaction: DataFrame) -> DataFrame:
    """Reviews, mean score and detractor share per main seller."""
    return satisfaction.groupBy("main_seller_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("avg_review_score"),
        _rate(F.col("nps_category") == "detractor").alias("detractor_share"),
    )


def score_by_sentiment(reviews: DataFrame) -> DataFrame:
    """Reviews, mean score, comment share and mean response time per
    sentiment, over ``fact_reviews``."""
    return reviews.groupBy("review_sentiment").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("avg_review_score"),
        _rate("has_comment").alias("comment_share"),
        F.avg("response_time_hours").alias("avg_response_hours"),
    )


def score_by_delay_bucket(satisfaction: DataFrame) -> DataFrame:
    """Reviews, mean score and NPS per delay bucket of the reviewed order."""
    return satisfaction.groupBy(delay_bucket("delay_days").alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("avg_review_score"),
        _nps().alias("nps"),
    )


def delay_score_correlation(satisfaction: DataFrame) -> DataFrame:
    """Pearson sample correlation of delay with review score over rows where
    both are known; NULL with fewer than two pairs or a constant side."""
    pairs = satisfaction.where(
        F.col("delay_days").isNotNull() & F.col("review_score").isNotNull()
    ).select(F.col("delay_days").cast("double").alias("x"), F.col("review_score").cast("double").alias("y"))
    agg = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr("x", "y").alias("_r"),
        F.var_samp("x").alias("_vx"),
        F.var_samp("y").alias("_vy"),
    )
    defined = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0) & ~F.isnan("_r")
    return agg.select("pairs", F.when(defined, F.col("_r")).alias("correlation"))


# -------------------------------------------------------------------- sales


def _per_order(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Lines reduced to one row per ``keys`` and order. The order's person
    is fixed per order, so it rides along as a grouping key (a hash
    aggregation, no string buffer)."""
    return lines.groupBy(*keys, "order_id", F.col("customer_unique_id").alias("_person")).agg(
        F.sum("gmv").alias("_gmv"),
        F.sum("price").alias("_revenue"),
        F.count("order_item_id").alias("_items"),
    )


def _sales_measures(with_customers: bool = False, with_items: bool = False) -> list[Column]:
    cols = [
        F.sum("_gmv").cast("decimal(21,2)").alias("total_gmv"),
        F.sum("_revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
    ]
    if with_customers:
        cols.append(F.count_distinct("_person").alias("total_customers"))
    if with_items:
        cols.append(F.sum("_items").alias("total_items"))
    return cols


def _avg_ticket() -> Column:
    return ratio("total_revenue", "total_orders").alias("avg_ticket")


def executive_kpis(lines: DataFrame) -> DataFrame:
    """One row: GMV, revenue, orders, distinct buying persons, average ticket."""
    return (
        _per_order(lines, [])
        .agg(*_sales_measures(with_customers=True))
        .select("total_gmv", "total_revenue", "total_orders", "total_customers", _avg_ticket())
    )


def gmv_trend(lines: DataFrame) -> DataFrame:
    """GMV, revenue, orders and average ticket per purchase month."""
    return (
        _per_order(lines, ["order_year_month"])
        .groupBy("order_year_month")
        .agg(*_sales_measures())
        .select("order_year_month", "total_gmv", "total_revenue", "total_orders", _avg_ticket())
    )


def sales_by_state(lines: DataFrame) -> DataFrame:
    """GMV, revenue, orders, persons and average ticket per customer state."""
    return (
        _per_order(lines, ["customer_state"])
        .groupBy("customer_state")
        .agg(*_sales_measures(with_customers=True))
        .select(
            "customer_state",
            "total_gmv",
            "total_revenue",
            "total_orders",
            "total_customers",
            _avg_ticket(),
        )
    )


def sales_by_category(lines: DataFrame) -> DataFrame:
    """GMV, revenue, orders, items and average ticket per English category;
    an order spanning categories counts in each."""
    return (
        _per_order(lines, ["product_category_name_english"])
        .groupBy("product_category_name_english")
        .agg(*_sales_measures(with_items=True))
        .select(
            "product_category_name_english",
            "total_gmv",
            "total_revenue",
            "total_orders",
            "total_items",
            _avg_ticket(),
        )
    )


def top_by_gmv(lines: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` non-NULL values of ``key`` with the greatest GMV (ties by
    value), ranked from 1."""
    per_key = (
        _per_order(lines.where(F.col(key).isNotNull()), [key])
        .groupBy(key)
        .agg(
            F.sum("_gmv").cast("decimal(21,2)").alias("total_gmv"),
            F.count(F.lit(1)).alias("total_orders"),
        )
    )
    ranked = _ranked(per_key, [F.col("total_gmv").desc_nulls_last(), F.col(key).asc()], n)
    return ranked.select("rank", key, "total_gmv", "total_orders")


def top_categories_by_gmv(lines: DataFrame, n: int = 10) -> DataFrame:
    return top_by_gmv(lines, "product_category_name_english", n)


def top_states_by_gmv(lines: DataFrame, n: int = 10) -> DataFrame:
    return top_by_gmv(lines, "customer_state", n)


def approx_unique_customers_by_month(
    orders: DataFrame, keys: DataFrame, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Exact orders and an estimate of distinct buying persons per purchase
    month, from a mergeable sketch (HyperLogLog++) instead of a distinct
    shuffle; ``orders`` are order measures (normalised status, month), one row
    an order, so rows are counted and each month ships one sketch a task."""
    rows = orders.where(F.col("order_status").isin(*SALES_STATUSES)).join(
        keys.select("customer_id", "customer_unique_id"), "customer_id", "left"
    )
    return rows.groupBy("order_year_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("approx_customers"),
    )


def payment_mix_by_month(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, payment rows, paid value and mean instalments per purchase
    month and payment type (NULL month when the order is unknown, NULL type
    its own row). Payments are first reduced per order, so an order paying
    twice with one type counts once among that type's orders."""
    months = orders.select("order_id", F.date_format("order_purchase_timestamp", "yyyy-MM").alias("order_year_month"))
    per_order = (
        payments.join(months, "order_id", "left")
        .groupBy("order_year_month", "payment_type", "order_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum("payment_value").alias("_value"),
            F.sum("payment_installments").alias("_inst_sum"),
            F.count("payment_installments").alias("_inst_rows"),
        )
    )
    return (
        per_order.groupBy("order_year_month", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("_rows").alias("payments"),
            F.sum("_value").cast("decimal(20,2)").alias("paid_value"),
            ratio(F.sum("_inst_sum"), F.sum("_inst_rows")).alias("avg_installments"),
        )
    )


def review_answer_sla(reviews: DataFrame, hours: Sequence[int] = (24, 48, 72)) -> DataFrame:
    """Per review month (of ``review_creation_date``; NULL one row) over
    ``fact_reviews``: reviews, answered reviews, the share of answered ones
    answered within each of ``hours``, and the mean response time."""
    answered = F.col("response_time_hours").isNotNull()
    within = [
        ratio(F.count_if(answered & (F.col("response_time_hours") <= h)), F.count_if(answered)).alias(
            f"within_{h}h"
        )
        for h in hours
    ]
    return reviews.groupBy(F.date_format("review_creation_date", "yyyy-MM").alias("review_month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(answered).alias("answered"),
        *within,
        F.avg("response_time_hours").alias("avg_response_hours"),
    )


def freight_share_by_route(
    orders: DataFrame, items: DataFrame, keys: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Items, orders, revenue, freight and freight's share of GMV per route
    (seller state → customer state) over items of qualifying orders.

    Items are first reduced per seller, customer state and order, so the
    seller lookup joins aggregated rows: a seller holding a large share of
    the items is combined map-side before it meets the seller dimension."""
    located = (
        orders.where(F.col("order_status").isin(*SALES_STATUSES))
        .select("order_id", "customer_id")
        .join(keys.select("customer_id", "customer_state"), "customer_id", "left")
    )
    per_seller = (
        items.select("order_id", "seller_id", "price", "freight_value")
        .join(located, "order_id", "inner")
        .groupBy("seller_id", "customer_state", "order_id")
        .agg(
            F.count(F.lit(1)).alias("_items"),
            F.sum("price").alias("_price"),
            F.sum("freight_value").alias("_freight"),
        )
    )
    routed = per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id", "left").withColumn(
        "delivery_route", delivery_route("seller_state", "customer_state")
    )
    per_order = routed.groupBy("delivery_route", "order_id").agg(
        F.sum("_items").alias("_items"), F.sum("_price").alias("_price"), F.sum("_freight").alias("_freight")
    )
    return per_order.groupBy("delivery_route").agg(
        F.sum("_items").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_price").cast("decimal(20,2)").alias("revenue"),
        F.sum("_freight").cast("decimal(20,2)").alias("freight"),
        safe_share(F.sum("_freight"), F.sum("_price") + F.sum("_freight")).alias("freight_share"),
    )


def customer_cohorts(orders: DataFrame, keys: DataFrame, days: Sequence[int] = (30, 90, 180)) -> DataFrame:
    """People by month of first qualifying purchase, with the share who
    bought again (a strictly later qualifying order) within each of ``days``.

    Of each person's distinct purchase times only the first two matter. Every
    task keeps two a person before rows are dealt by person, so one with very
    many orders stays small."""
    bought = (
        orders.where(F.col("order_status").isin(*SALES_STATUSES) & F.col("order_purchase_timestamp").isNotNull())
        .select("customer_id", F.col("order_purchase_timestamp").alias("ts"))
        .join(keys.where(F.col("customer_unique_id").isNotNull()), "customer_id")
        .select("customer_unique_id", "ts")
        .distinct()
    )
    by_time = Window.partitionBy("customer_unique_id").orderBy("ts")
    two = bought.withColumn("_rank", F.row_number().over(by_time)).where("_rank <= 2")
    people = two.groupBy("customer_unique_id").agg(
        F.min("ts").alias("_first"), F.max(F.when(F.col("_rank") == 2, F.col("ts"))).alias("_next")
    )
    people = people.withColumn("_gap", elapsed_seconds("_first", "_next"))
    return people.groupBy(F.date_format("_first", "yyyy-MM").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("people"),
        *[
            (F.count_if(F.col("_gap") <= d * 86400) / F.count(F.lit(1))).alias(f"repeat_{d}d")
            for d in days
        ],
    )


# ------------------------------------------------------------------ sellers


def tier_summary(performance: DataFrame) -> DataFrame:
    """Seller-months, distinct sellers, mean on-time rate, mean score and
    revenue per seller tier."""
    return performance.groupBy("seller_tier").agg(
        F.count(F.lit(1)).alias("seller_months"),
        F.count_distinct("seller_id").alias("sellers"),
        F.avg("on_time_rate").alias("avg_on_time_rate"),
        F.avg("avg_review_score").alias("avg_review_score"),
        F.sum("total_revenue").alias("total_revenue"),
    )


def seller_ranking(
    performance: DataFrame, n: int = 10, measure: str = "total_revenue", worst: bool = False
) -> DataFrame:
    """Top ``n`` seller rows by ``measure`` within each purchase month (the
    lowest ``n`` with ``worst``; NULL measures rank last either way), ties by
    seller id, state and city. The per-month limit is planned as a window
    group limit, which trims each month to ``n`` rows before the shuffle."""
    order = F.col(measure).asc_nulls_last() if worst else F.col(measure).desc_nulls_last()
    w = Window.partitionBy("order_year_month").orderBy(
        order,
        F.col("seller_id").asc(),
        F.col("seller_state").asc(),
        F.col("seller_city").asc(),
    )
    return (
        performance.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(
            "order_year_month",
            "rank",
            "seller_id",
            "total_revenue",
            "total_orders",
            "on_time_rate",
            "avg_review_score",
            "seller_tier",
        )
    )


def repeat_customers_by_state(people: DataFrame) -> DataFrame:
    """People, repeat buyers and their share per state, from ``dim_customers``."""
    return people.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if("is_repeat_customer").alias("repeat_people"),
        ratio(F.count_if("is_repeat_customer"), F.count(F.lit(1))).alias("repeat_share"),
    )


# ----------------------------------------------------------------- calendar


def dim_calendar(orders: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """One row per day from the first to the last purchase date, no gaps.

    The span comes from a two-value aggregate; the days are generated from
    it in one row, which stays small (one row per calendar day)."""
    span = orders.agg(F.min(F.to_date(ts)).alias("_lo"), F.max(F.to_date(ts)).alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias("date_day"))
    return days.select(
        "date_day",
        F.year("date_day").alias("year"),
        F.quarter("date_day").alias("quarter"),
        F.month("date_day").alias("month"),
        F.date_format("date_day", "yyyy-MM").alias("year_month"),
        (F.weekday("date_day") + 1).alias("weekday"),
        (F.weekday("date_day") >= 5).alias("is_weekend"),
    )


def open_orders_by_day(orders: DataFrame) -> DataFrame:
    """Orders open at the end of each calendar day, by what they wait for, and
    those past their estimated delivery. Left out are cancelled and unavailable
    orders and delivered ones without a delivery date.

    An order adds one to a count on the day it enters a stage and takes it away on
    the day it leaves. These changes are summed by day and then along the calendar,
    so the work doesn't depend on how long orders stay open."""
    status = F.coalesce(normalize_status("order_status"), F.lit(""))
    ended = ~status.isin("canceled", "unavailable") & ((status != "delivered") | F.col("order_delivered_customer_date").isNotNull())
    bought = F.to_date("order_purchase_timestamp")
    approved, sent, delivered, due = (
        F.coalesce(F.to_date(c), F.lit("9999-12-31").cast("date"))
        for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date")
    )
    stays = {
        "open_orders": (bought, delivered),
        "waiting_approval": (bought, F.least(approved, sent, delivered)),
        "waiting_handover": (F.greatest(bought, approved), F.least(sent, delivered)),
        "waiting_delivery": (F.greatest(bought, sent), delivered),
        "overdue_orders": (F.greatest(bought, due), delivered),
    }
    steps = [
        F.when(start < end, F.struct(F.lit(name).alias("name"), day.alias("date_day"), F.lit(step).alias("step")))
        for name, (start, end) in stays.items()
        for day, step in ((start, 1), (end, -1))
    ]
    changes = orders.where(ended & bought.isNotNull()).select(F.inline(F.array_compact(F.array(*steps))))
    changes = changes.groupBy("date_day").agg(*[F.sum(F.when(F.col("name") == name, F.col("step"))).alias(name) for name in stays])
    until = Window.orderBy("date_day")  # one row per calendar day
    days = dim_calendar(orders).select("date_day").join(changes, "date_day", "left")
    return days.select("date_day", *[F.coalesce(F.sum(name).over(until), F.lit(0)).alias(name) for name in stays])


def attach_calendar(df: DataFrame, calendar: DataFrame, by: str = "order_date") -> DataFrame:
    """Relate a mart to the calendar. ``by='order_date'`` uses the purchase
    day (``order_purchase_timestamp``); ``by='date_reference'`` the first day
    of ``order_year_month`` (for month-grain marts). Adds that date column and
    the calendar's attributes; rows without a date keep NULL attributes. The
    calendar has one row per day, so the join never multiplies rows."""
    if by == "order_date":
        key = F.to_date("order_purchase_timestamp")
    elif by == "date_reference":
        key = F.to_date(F.concat(F.col("order_year_month"), F.lit("-01")))
    else:
        raise ValueError(f"unknown calendar key {by!r}")
    cal = calendar.withColumnRenamed("date_day", by)
    return df.withColumn(by, key).join(cal, by, "left")


def monthly_scorecard(
    orders: DataFrame, lines: DataFrame, deliveries: DataFrame, reviews: DataFrame, seller_items: DataFrame
) -> DataFrame:
    """Sales, delivery, satisfaction and seller figures of each calendar month side
    by side, from the first to the last purchase without gaps; rows without a month
    share one row more, where there are any.

    The inputs need ``order_year_month`` and what the marts of that name compute from:
    sales ``lines``, valid ``deliveries``, scored ``reviews`` and the items that the
    seller scorecard counts. Each is reduced to its months first, so relating them
    costs a row a month.
    """
    month = "order_year_month"
    parts = [
        dim_calendar(orders).select(F.col("year_month").alias(month)).distinct(),
        _per_order(lines, [month]).groupBy(month).agg(F.count(F.lit(1)).alias("total_orders"), F.sum("_gmv").alias("total_gmv")),
        deliveries.groupBy(month).agg(
            F.count(F.lit(1)).alias("deliveries"), _rate("is_on_time").alias("on_time_rate"), F.avg("delay_days").alias("avg_delay_days")
        ),
        reviews.groupBy(month).agg(F.count(F.lit(1)).alias("reviews"), F.avg("nps_score_contribution").alias("nps")),
        seller_items.groupBy(month).agg(F.count_distinct("seller_id").alias("active_sellers")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    # One part at most has each figure of a month.
    counts = {c: F.coalesce(F.max(c), F.lit(0)) for c in ("total_orders", "deliveries", "reviews", "active_sellers")}
    return rows.groupBy(month).agg(
        F.to_date(F.concat(F.col(month), F.lit("-01"))).alias("date_reference"),
        F.col(month).alias("year_month"),
        counts["total_orders"].alias("total_orders"),
        F.coalesce(F.max("total_gmv"), F.lit(0)).cast("decimal(21,2)").alias("total_gmv"),
        counts["deliveries"].alias("deliveries"),
        F.max("on_time_rate").alias("on_time_rate"),
        F.max("avg_delay_days").alias("avg_delay_days"),
        counts["reviews"].alias("reviews"),
        F.max("nps").alias("nps"),
        counts["active_sellers"].alias("active_sellers"),
    ).drop(month)


def category_sales_trend(lines: DataFrame) -> DataFrame:
    """GMV of every English category and calendar day, with the sums of the last 7
    and 28 days and the change against the seven days before. A category's rows go
    from its first sale to the last sale of any; days without sales have theirs.

    Sales are reduced to one row per category and day before the moving sums, which
    then run over calendar days only."""
    category = "product_category_name_english"
    dated = lines.where(F.col("order_item_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    daily = dated.groupBy(category, F.to_date("order_purchase_timestamp").alias("date_day")).agg(F.sum("gmv").alias("_gmv"))
    daily = staged(daily, "daily-sales")
    last = daily.agg(F.max("date_day").alias("_last"))
    spans = daily.groupBy(category).agg(F.min("date_day").alias("_first")).crossJoin(F.broadcast(last))  # a single row
    days = spans.select(category, F.explode(F.sequence("_first", "_last")).alias("date_day"), F.lit(None).cast("decimal(21,2)").alias("_gmv"))
    every = daily.union(days.select(*daily.columns)).groupBy(category, "date_day")
    every = every.agg(F.coalesce(F.sum("_gmv"), F.lit(0)).cast("decimal(21,2)").alias("gmv"))
    order = Window.partitionBy(category).orderBy(F.unix_date("date_day"))

    def total(first: int, last: int = 0) -> Column:
        return F.sum("gmv").over(order.rangeBetween(-first, -last))

    rows = every.withColumns({"gmv_7_days": total(6), "gmv_28_days": total(27), "_before": total(13, 7)})
    return rows.select(
        "date_day",
        category,
        "gmv",
        F.col("gmv_7_days").cast("decimal(21,2)").alias("gmv_7_days"),
        F.col("gmv_28_days").cast("decimal(21,2)").alias("gmv_28_days"),
        F.when(F.col("_before") != 0, F.col("gmv_7_days").cast("double") / F.col("_before").cast("double") - 1).alias("change_7_days"),
    )


def sales_by_weekday(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """GMV, revenue, orders and average ticket per purchase weekday (1 Monday
    to 7 Sunday), for the weekly seasonality view of the sales page."""
    dated = attach_calendar(lines, calendar.select("date_day", "weekday", "is_weekend"), "order_date")
    return (
        _per_order(dated, ["weekday", "is_weekend"])
        .groupBy("weekday", "is_weekend")
        .agg(*_sales_measures())
        .select("weekday", "is_weekend", "total_gmv", "total_revenue", "total_orders", _avg_ticket())
    )


def daily_sales_calendar(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, GMV and items per calendar day of purchase over the whole
    span, days without sales included (0)."""
    calendar = dim_calendar(orders)
    qualifying = orders.where(normalize_status("order_status").isin(*SALES_STATUSES)).select(
        "order_id", F.to_date("order_purchase_timestamp").alias("date_day")
    )
    per_order = (
        items.select(
            "order_id",
            "order_item_id",
            (F.col("price") + F.col("freight_value")).alias("gmv"),
        )
        .groupBy("order_id")
        .agg(F.sum("gmv").alias("_gmv"), F.count("order_item_id").alias("_items"))
    )
    per_day = (
        qualifying.join(per_order, "order_id", "left")
        .groupBy("date_day")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.sum("_gmv").alias("_gmv"),
            F.sum("_items").alias("_items"),
        )
    )
    return calendar.join(per_day, "date_day", "left").select(
        "date_day",
        "year_month",
        "weekday",
        F.coalesce("_orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("_gmv"), F.lit(0)).cast("decimal(21,2)").alias("gmv"),
        F.coalesce("_items", F.lit(0)).cast("long").alias("items"),
    )


# ----------------------------------------------------------------- products


def product_dimension_medians(products: DataFrame) -> DataFrame:
    """Approximate median weight and sizes per category as stored (NULL
    category forms one row), over each column's non-NULL values."""
    cols = {
        "median_weight_g": "product_weight_g",
        "median_length_cm": "product_length_cm",
        "median_height_cm": "product_height_cm",
        "median_width_cm": "product_width_cm",
    }
    return products.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("products"),
        *[F.percentile_approx(src, 0.5, QUANTILE_ACCURACY).alias(out) for out, src in cols.items()],
    )

