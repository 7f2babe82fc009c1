"""The risk that an order arrives late, learned from past deliveries.

Only what was known at a moment may be used for it. An order's facts are those of
its purchase: the promised date, the parcels, the route and the main seller. What
a route or a seller usually takes is measured on deliveries and handovers before
the cutoff. The model, a logistic regression, learns from orders whose promised
date lies before the cutoff, so that late and punctual ones count alike; among
newer orders only the fast ones would have arrived by then.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import delivery_route, elapsed
from vitrine.operators.rollups import item_summary
from vitrine.plans.gold import is_valid_delivery
from vitrine.session import staged

#: A route's or seller's mean counts as much as this many orders at the overall mean.
PRIOR_ORDERS = 20

FEATURES = (
    "promised_days",
    "log_promised_days",
    "route_days",
    "seller_days",
    "log_items",
    "log_freight",
    "is_weekend",
)


def risk_cutoff(orders: DataFrame) -> datetime | None:
    """Start of the calendar month before that of the latest purchase; None
    without dated purchases."""
    last = F.trunc(F.to_date(F.max("order_purchase_timestamp")), "month")
    return orders.agg(F.add_months(last, -1).cast("timestamp_ntz").alias("cutoff")).first()["cutoff"]


def _log_days(start: str, end: str) -> Column:
    """Logarithm of one plus the days between, so that a parcel lost for months weighs little."""
    return F.log1p(F.greatest(elapsed(start, end), F.lit(0.0)))


def purchase_facts(orders: DataFrame, items: DataFrame, keys: DataFrame, sellers: DataFrame) -> DataFrame:
    """What was known of every order when it was bought, and the dates and flags
    that tell what came of it. ``orders`` are order measures; ``keys`` locates
    customers, ``sellers`` sellers."""
    states = sellers.select(F.col("seller_id").alias("main_seller_id"), "seller_state")
    rows = orders.join(item_summary(items), "order_id", "left")
    rows = rows.join(keys.select("customer_id", "customer_state"), "customer_id", "left").join(states, "main_seller_id", "left")
    purchase = "order_purchase_timestamp"
    return rows.select(
        "order_id",
        purchase,
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        F.when(is_valid_delivery(), F.col("delay_days") > 0).alias("was_late"),
        F.coalesce(is_valid_delivery(), F.lit(False)).alias("is_delivered"),
        "main_seller_id",
        delivery_route("seller_state", "customer_state").alias("route"),
        elapsed(purchase, "order_estimated_delivery_date").alias("promised_days"),
        _log_days(purchase, "order_estimated_delivery_date").alias("log_promised_days"),
        F.log1p(F.coalesce("total_items", F.lit(0)).cast("double")).alias("log_items"),
        F.log1p(F.coalesce(F.col("total_freight"), F.lit(0)).cast("double")).alias("log_freight"),
        (F.weekday(purchase) >= 5).cast("double").alias("is_weekend"),
    )


def _usual(past: DataFrame, key: str, end: str, name: str) -> DataFrame:
    """Mean of the log days from purchase to ``end`` per ``key``, drawn towards the
    overall mean where there are few orders."""
    days = past.where(F.col(key).isNotNull()).select(key, _log_days("order_purchase_timestamp", end).alias("_days"))
    overall = days.agg(F.avg("_days").alias("_all"))
    per_key = days.groupBy(key).agg(F.sum("_days").alias("_sum"), F.count("_days").alias("_n"))
    mean = (F.col("_sum") + F.col("_all") * PRIOR_ORDERS) / (F.col("_n") + PRIOR_ORDERS)
    return per_key.crossJoin(F.broadcast(overall)).select(key, mean.alias(name))  # a single row


def late_delivery_risk(orders: DataFrame, items: DataFrame, keys: DataFrame, sellers: DataFrame) -> DataFrame:
    """Orders bought at or after the cutoff, with ``late_risk``, the estimated
    probability of arriving after the promised date, and ``was_late``, what came
    of it (NULL unless validly delivered).

    An order that lacks a fact gets its mean over the learning orders. Without any
    order to learn from, every order gets a risk of one half; if all of them were
    punctual, or all late, every order gets their share with one of each added.
    """
    cutoff = risk_cutoff(orders)
    if cutoff is None:
        return orders.limit(0).select("order_id", (F.col("delay_days") > 0).alias("was_late"), F.lit(0.5).alias("late_risk"))
    moment = F.lit(cutoff)
    facts = staged(purchase_facts(orders, items, keys, sellers), "purchase-facts")
    past = facts.where(F.col("order_purchase_timestamp") < moment)
    arrived = past.where(F.col("is_delivered") & (F.col("order_delivered_customer_date") < moment))
    handed_over = past.where(F.col("order_delivered_carrier_date") < moment)
    route_days = _usual(arrived, "route", "order_delivered_customer_date", "route_days")
    seller_days = _usual(handed_over, "main_seller_id", "order_delivered_carrier_date", "seller_days")

    def with_usual(rows: DataFrame) -> DataFrame:
        return rows.join(route_days, "route", "left").join(seller_days, "main_seller_id", "left")

    known = with_usual(arrived.where((F.col("order_estimated_delivery_date") < moment) & F.col("was_late").isNotNull()))
    known = known.select(*FEATURES, F.col("was_late").cast("double").alias("label"))
    means = known.agg(F.count("label").alias("n"), F.sum("label").alias("late"), *(F.avg(c).alias(c) for c in FEATURES)).first()
    filled = {c: means[c] or 0.0 for c in FEATURES}
    recent = with_usual(facts.where(F.col("order_purchase_timestamp") >= moment))
    recent = recent.select("order_id", "was_late", *FEATURES).fillna(filled)
    late = means["late"] or 0.0
    if not 0 < late < means["n"]:
        return recent.select("order_id", "was_late", F.lit((late + 1) / (means["n"] + 2)).alias("late_risk"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(vectors.transform(known.fillna(filled)))
    # The model as an expression keeps the scoring inside Spark's generated code.
    score = F.lit(float(model.intercept))
    for feature, weight in zip(FEATURES, model.coefficients.toArray().tolist(), strict=True):
        score = score + F.col(feature) * weight
    return recent.select("order_id", "was_late", (1 / (1 + F.exp(-score))).alias("late_risk"))
