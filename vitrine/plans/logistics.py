"""Why deliveries take long or come late: the distance, the seller or the route."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.classify import ratio
from vitrine.session import staged

EARTH_RADIUS_KM = 6371.0
DISTANCE_BANDS_KM = (0, 100, 300, 600, 1000, 2000)


def distance_km(lat_1: str, lng_1: str, lat_2: str, lng_2: str) -> Column:
    """Great-circle distance between two points in degrees (NULL if one is missing)."""
    a, b = F.radians(lat_1), F.radians(lat_2)
    across = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lng_2) - F.radians(lng_1)) / 2), 2)
    across = F.when(across > 1, 1.0).otherwise(across)  # rounding, at opposite points
    return F.asin(F.sqrt(across)) * (2 * EARTH_RADIUS_KM)


def delivery_by_distance(delivery: DataFrame, bands: Sequence[int] = DISTANCE_BANDS_KM) -> DataFrame:
    """Deliveries (the delivery mart) by distance between seller and customer, each
    band named by its start; those without both places have a row of their own."""
    km = distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    start = F.lit(None).cast("int")
    for band in bands:
        start = F.when(F.col("_km") >= band, F.lit(band)).otherwise(start)
    both = F.col("total_freight").isNotNull() & F.col("total_items").isNotNull()
    return (
        delivery.withColumn("_km", km)
        .groupBy(start.alias("from_km"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.avg("_km").alias("avg_distance_km"),
            F.avg("delivery_time_days").alias("avg_delivery_days"),
            F.avg("delay_days").alias("avg_delay_days"),
            F.avg(F.col("is_on_time").cast("int")).alias("on_time_rate"),
            ratio(F.sum(F.when(both, F.col("total_freight"))), F.sum(F.when(both, F.col("total_items")))).alias("freight_per_item"),
        )
    )


def fair_late_shares(delivery: DataFrame, main_items: DataFrame, ridge: float = 10.0) -> DataFrame:
    """The seller's and the route's own part in late deliveries (the delivery mart);
    ``main_items`` names each order's seller.

    A delivery's lateness (1 or 0) is taken as a mean plus an effect of its seller
    and one of its route. The effects minimise the squared error plus ``ridge`` times
    their squares, so a seller or route with few deliveries stays near the mean.

    Given the routes' effects, each seller's follows at once. Put into the other
    equations, that leaves one equation a route. Spark sums their coefficients over
    the sellers, and the driver solves them: there are at most as many routes as
    pairs of states, a few hundred whatever the number of deliveries.
    """
    known = delivery.where("delay_days IS NOT NULL AND seller_state IS NOT NULL AND customer_state IS NOT NULL")
    known = known.join(main_items.select("order_id", "main_seller_id"), "order_id")
    late = (F.col("delay_days") > 0).cast("long")
    cells = known.groupBy(F.col("main_seller_id").alias("seller"), F.col("delivery_route").alias("route"))
    cells = staged(cells.agg(F.count(F.lit(1)).alias("n"), F.sum(late).alias("late")), "seller-routes")

    # The mean is one more unknown, which every delivery has and nothing draws to zero. Its route is ''.
    every = cells.groupBy("seller").agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
    terms = cells.select("seller", "route", "n").union(every.select("seller", F.lit(""), "n"))
    terms = terms.join(every.select("seller", F.col("n").alias("_n"), F.col("late").alias("_late")), "seller")
    share = F.col("n") / (F.col("_n") + ridge)
    right = terms.groupBy("route").agg(F.sum("n").alias("n"), F.sum(share * F.col("_late")).alias("known")).collect()
    pairs = terms.select("seller", "route", share.alias("_share")).join(terms.select("seller", F.col("route").alias("other"), "n"), "seller")
    pairs = pairs.groupBy("route", "other").agg(F.sum(F.col("_share") * F.col("n")).alias("known")).collect()
    routes = {row.route: i for i, row in enumerate(sorted(right, key=lambda row: row.route))}
    per_route = cells.groupBy("route").agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
    per_route = staged(per_route, "routes")
    if not routes:
        effects = {"": 0.0}
    else:
        left, target = np.zeros((len(routes), len(routes))), np.zeros(len(routes))
        for row in pairs:
            left[routes[row.route], routes[row.other]] -= row.known
        for row in right:
            left[routes[row.route], routes[row.route]] += row.n + (ridge if row.route else 0)
            if row.route:
                left[routes[""], routes[row.route]] += row.n
                left[routes[row.route], routes[""]] += row.n
            target[routes[row.route]] -= row.known
        for row in per_route.collect():
            target[routes[row.route]] += row.late
            target[routes[""]] += row.late
        effects = dict(zip(routes, np.linalg.solve(left, target).tolist(), strict=True))
    mean = effects.pop("")
    spark = delivery.sparkSession
    by_route = spark.createDataFrame(list(effects.items()), "route string, effect double")

    sellers = cells.join(F.broadcast(by_route), "route").groupBy("seller").agg(
        F.sum("n").alias("deliveries"),
        F.sum("late").alias("late"),
        F.sum(F.col("late") - F.col("n") * (F.col("effect") + mean)).alias("_rest"),
    )
    sellers = sellers.select(F.lit("seller").alias("kind"), F.col("seller").alias("name"), "deliveries", "late", (F.col("_rest") / (F.col("deliveries") + ridge)).alias("effect"))
    by_route = per_route.join(by_route, "route").select(F.lit("route"), "route", "n", "late", "effect")
    return sellers.union(by_route).select(
        "kind", "name", "deliveries", ratio("late", "deliveries").alias("late_share"), (F.col("effect") + mean).alias("fair_late_share")
    )
