"""Questions that the dashboards' pages leave open: which sellers stay, who
causes delays, which payments do not add up, who the best buyers are and what
unhappy reviewers write about."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.plans.gold import SALES_STATUSES, SELLER_STATUSES, valid_deliveries


def seller_cohorts(items: DataFrame, orders: DataFrame, after: Sequence[int] = (3, 6)) -> DataFrame:
    """Sellers by month of their first sale, and the share with a sale in the
    month exactly ``after`` months later; NULL for months not yet reached.

    ``orders`` are order measures. Sales are reduced to one row per seller and
    month, so what is gathered per seller is a list of calendar months."""
    month = F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")
    dated = orders.where(F.col("order_status").isin(*SELLER_STATUSES) & F.col("order_purchase_timestamp").isNotNull())
    sold = items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id")
    sold = sold.join(dated.select("order_id", month), "order_id").select("seller_id", "month").distinct()
    sellers = sold.groupBy("seller_id").agg(
        F.min("month").alias("_first"), F.max("month").alias("_last"), F.collect_set("month").alias("_months")
    )
    still = [F.count_if(F.array_contains("_months", F.add_months("_first", n))).alias(f"_after_{n}") for n in after]
    cohorts = sellers.groupBy("_first").agg(F.count(F.lit(1)).alias("sellers"), F.max("_last").alias("_last"), *still)
    # One row per calendar month from here on.
    latest = F.max("_last").over(Window.partitionBy())
    return cohorts.withColumn("_latest", latest).select(
        F.date_format("_first", "yyyy-MM").alias("cohort_month"),
        "sellers",
        *(
            F.when(F.add_months("_first", n) <= F.col("_latest"), F.col(f"_after_{n}") / F.col("sellers")).alias(
                f"share_after_{n}_months"
            )
            for n in after
        ),
    )


def seller_dispatch_delays(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: orders handed to the carrier, how many of them after the
    shipping limit of one of the seller's items, and late deliveries split by
    whether the handover was late. ``orders`` are order measures."""
    limits = items.where(F.col("seller_id").isNotNull() & F.col("shipping_limit_date").isNotNull())
    limits = limits.groupBy("order_id", "seller_id").agg(F.min("shipping_limit_date").alias("_limit"))
    late = valid_deliveries(orders).where(~F.col("is_on_time")).select("order_id", F.lit(True).alias("_late"))
    sent = orders.where(F.col("order_status").isin(*SELLER_STATUSES) & F.col("order_delivered_carrier_date").isNotNull())
    sent = sent.select("order_id", "order_delivered_carrier_date").join(late, "order_id", "left")
    late_dispatch = F.col("order_delivered_carrier_date") > F.col("_limit")
    counts = limits.join(sent, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(late_dispatch).alias("late_dispatches"),
        F.count_if("_late").alias("late_deliveries"),
        F.count_if(late_dispatch & F.col("_late")).alias("late_after_late_dispatch"),
    )
    return counts.select(
        "seller_id",
        "orders",
        "late_dispatches",
        (F.col("late_dispatches") / F.col("orders")).alias("late_dispatch_rate"),
        "late_deliveries",
        "late_after_late_dispatch",
        (F.col("late_deliveries") - F.col("late_after_late_dispatch")).alias("late_after_timely_dispatch"),
    )


def payment_reconciliation(items: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose payments differ from item prices plus freight, or that
    have only one of the two. NULL amounts count as zero; ``orders`` are order
    measures."""

    def amount(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0).cast("decimal(10,2)"))

    charged = items.groupBy("order_id").agg(F.sum(amount("price") + amount("freight_value")).alias("_charged"))
    paid = payments.groupBy("order_id").agg(F.sum(amount("payment_value")).alias("_paid"))
    issue = (
        F.when(F.col("_paid").isNull(), "items_without_payment")
        .when(F.col("_charged").isNull(), "payment_without_items")
        .when(F.col("_paid") < F.col("_charged"), "underpaid")
        .when(F.col("_paid") > F.col("_charged"), "overpaid")
    )
    both = charged.join(paid, "order_id", "full_outer").withColumn("issue", issue)
    return (
        both.where(F.col("order_id").isNotNull() & F.col("issue").isNotNull())
        .join(orders.select("order_id", "order_status"), "order_id", "left")
        .select(
            "order_id",
            "issue",
            "order_status",
            F.coalesce("_charged", F.lit(0)).cast("decimal(21,2)").alias("charged"),
            F.coalesce("_paid", F.lit(0)).cast("decimal(20,2)").alias("paid"),
        )
        .withColumn("difference", (F.col("paid") - F.col("charged")).cast("decimal(22,2)"))
    )


def _quintile(people: DataFrame, values: Sequence[str], step: int) -> DataFrame:
    """Per distinct value of each column named in ``values``: 1 + floor(5 × people
    with a lower value ÷ people), as ``_column``, ``_value``, ``_score``.

    People are counted per value, and values per range of ``step``. Running
    sums go over the ranges and then inside each, so no window holds more than
    the values of one range. Every value has its range; the left join only
    leaves out a NULL check that would keep Spark from counting once for both."""
    counts = people.unpivot([], list(values), "_column", "_value").groupBy("_column", "_value").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_range", F.floor(F.col("_value") / step))
    everyone = Window.partitionBy("_column")
    before = everyone.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("_column", "_range").agg(F.sum("_n").alias("_in_range"))
    ranges = ranges.select(
        "_column",
        "_range",
        F.coalesce(F.sum("_in_range").over(before), F.lit(0)).alias("_lower"),
        F.sum("_in_range").over(everyone).alias("_people"),
    )
    inside = Window.partitionBy("_column", "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.col("_lower") + F.coalesce(F.sum("_n").over(inside), F.lit(0))
    score = (1 + F.floor(5 * lower / F.col("_people"))).cast("int")
    return counts.join(ranges, ["_column", "_range"], "left").select("_column", "_value", score.alias("_score"))


def customer_rfm(orders: DataFrame, items: DataFrame, keys: DataFrame) -> DataFrame:
    """Per buyer: latest purchase, orders and revenue, each with a score from 1
    to 5 by the share of buyers who do worse; equal values score alike.
    ``orders`` are order measures.

    Scores rise with the values, so the lowest value of each score is all that
    is needed to score a buyer: one row, whatever the number of buyers. The
    latest purchase is the last aggregate because Spark then plans the buyers
    alike for the scores and the result, and joins and shuffles them once."""
    bought = orders.where(F.col("order_status").isin(*SALES_STATUSES) & F.col("order_purchase_timestamp").isNotNull())
    people = keys.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    revenue = items.groupBy("order_id").agg(F.sum("price").alias("_revenue"))
    people = (
        bought.select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("_day"))
        .join(revenue, "order_id", "left")
        .join(people, "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
            F.max("_day").alias("last_purchase"),
        )
        .withColumn("_day", F.unix_date("last_purchase"))
    )
    values = ("_day", "orders", "revenue")
    reached = {
        f"{value}_{score}": F.min(F.when((F.col("_column") == value) & (F.col("_score") >= score), F.col("_value")))
        for value in values
        for score in range(2, 6)
    }
    latest = F.max(F.when(F.col("_column") == "_day", F.col("_value"))).alias("latest")
    bounds = _quintile(people, values, 1000).agg(F.struct(latest, *(low.alias(name) for name, low in reached.items()))).scalar()

    def score(value: str) -> Column:
        return sum((F.when(F.col(value) >= F.col(f"_bounds.{value}_{n}"), 1).otherwise(0) for n in range(2, 6)), F.lit(1))

    return people.withColumn("_bounds", bounds).select(
        "customer_unique_id",
        "last_purchase",
        (F.col("_bounds.latest") - F.col("_day")).cast("int").alias("recency_days"),
        "orders",
        "revenue",
        score("_day").alias("recency_score"),
        score("orders").alias("frequency_score"),
        score("revenue").alias("monetary_score"),
    )


def comment_words_by_sentiment(reviews: DataFrame) -> DataFrame:
    """Per word of the review comments: reviews that use it, by sentiment, and
    its share of all positive and all negative comments. ``reviews`` is the
    review fact. A word starts with a letter and runs on over letters and
    combining marks, in lower case; a review counts once for each."""
    comments = reviews.where("has_comment").select("review_sentiment", "review_comment_message")
    words = F.regexp_extract_all("review_comment_message", F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))
    words = F.array_distinct(F.transform(words, F.lower))
    sentiments = ("positive", "neutral", "negative")
    by_sentiment = [F.count_if(F.col("review_sentiment") == s).alias(f"{s}_reviews") for s in sentiments]
    totals = comments.agg(F.struct(*by_sentiment)).scalar()
    used = comments.select("review_sentiment", F.explode(words).alias("word"))
    counted = used.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), *by_sentiment).withColumn("_all", totals)
    return counted.select(
        "word",
        "reviews",
        *(f"{s}_reviews" for s in sentiments),
        *(
            F.coalesce(F.try_divide(f"{s}_reviews", f"_all.{s}_reviews"), F.lit(0.0)).alias(f"{s}_share")
            for s in ("positive", "negative")
        ),
    )


#: Size of a distinct-count sketch: 2**13 registers, a standard error below 1%.
SKETCH_BITS = 13


def buyer_sketches(lines: DataFrame) -> DataFrame:
    """One sketch of the buying persons per purchase month and customer state. It
    can be merged with others, so months and states add up without counting anyone
    twice, and only a new month's sales need to be read."""
    known = lines.where(F.col("customer_unique_id").isNotNull() & F.col("order_year_month").isNotNull())
    return known.groupBy("order_year_month", "customer_state").agg(F.hll_sketch_agg("customer_unique_id", SKETCH_BITS).alias("buyers"))


def active_buyers(sketches: DataFrame, months: int = 12) -> DataFrame:
    """People who bought in each month, and in the last ``months`` up to it, per
    state and for the whole country, from ``buyer_sketches``. Every state has a row
    for every month of the whole span."""
    month = F.to_date(F.concat(F.col("order_year_month"), F.lit("-01")))
    by_state = sketches.select(month.alias("_bought"), F.lit("state").alias("scope"), "customer_state", "buyers")
    country = by_state.groupBy("_bought").agg(F.hll_union_agg("buyers").alias("buyers"))
    country = country.select("_bought", F.lit("country").alias("scope"), F.lit(None).cast("string").alias("customer_state"), "buyers")
    every = by_state.union(country)
    span = by_state.agg(F.min("_bought").alias("_first"), F.max("_bought").alias("_last"))  # a single row
    every = every.crossJoin(F.broadcast(span))

    # A month's buyers count for it and the months after it; rows without buyers fill the gaps.
    until = F.least(F.add_months("_bought", months - 1), F.col("_last"))
    counts_for = every.select("scope", "customer_state", F.explode(F.sequence("_bought", until, F.expr("interval 1 month"))).alias("_month"), "_bought", "buyers")
    grid = every.select("scope", "customer_state", "_first", "_last").distinct()
    grid = grid.select("scope", "customer_state", F.explode(F.expr("sequence(_first, _last, interval 1 month)")).alias("_month"))
    rows = counts_for.unionByName(grid, allowMissingColumns=True).groupBy("_month", "scope", "customer_state")
    own = F.max(F.when(F.col("_bought") == F.col("_month"), F.hll_sketch_estimate("buyers")))
    counted = rows.agg(F.coalesce(own, F.lit(0)).alias("_own"), F.hll_union_agg("buyers").alias("_all"))
    return counted.select(
        F.date_format("_month", "yyyy-MM").alias("year_month"),
        "scope",
        "customer_state",
        F.col("_own").cast("double").alias("month_buyers"),
        F.coalesce(F.hll_sketch_estimate("_all"), F.lit(0)).cast("double").alias("active_buyers"),
    )
