"""Whether the values of a new load look unlike those of all earlier loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Columns watched in each table that belongs to orders.
WATCHED = {
    "order_items": ("price", "freight_value"),
    "order_payments": ("payment_value", "payment_installments"),
    "order_reviews": ("review_score",),
}
#: Size of a quantile sketch: shares of values come out within about 0.1%, and
#: exactly for columns of fewer values.
SKETCH_SIZE = 4096
#: Quantiles that stand for a distribution in a comparison; they add at most
#: 1 / QUANTILES to the error.
QUANTILES = 1000


def load_summaries(
    orders: DataFrame, tables: Mapping[str, DataFrame], watched: Mapping[str, Sequence[str]] = WATCHED
) -> DataFrame:
    """One row per load (purchase month) and watched column: rows, values and a
    quantile sketch of the values. Rows belong to the month of their order; those
    without one are left out. Summaries of later loads can be added to stored ones."""
    loads = orders.select("order_id", F.date_format("order_purchase_timestamp", "yyyy-MM").alias("load_month"))
    loads = loads.where("load_month IS NOT NULL")

    def summary(table: str, columns: Sequence[str]) -> DataFrame:
        rows = tables[table].select("order_id", *[F.col(c).cast("double").alias(c) for c in columns])
        each = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(F.lit(1)).alias("total_rows"),
                F.count(c).alias("total_values"),
                F.kll_sketch_agg_double(c, SKETCH_SIZE).alias("sketch"),
            )
            for c in columns
        ]
        return rows.join(loads, "order_id").groupBy("load_month").agg(F.array(*each).alias("_each")).selectExpr("load_month", "inline(_each)")

    return reduce(DataFrame.unionByName, [summary(table, columns) for table, columns in watched.items()])


def load_drift(summaries: DataFrame) -> DataFrame:
    """Compare each load with all earlier ones by their stored summaries.

    ``drift`` is the greatest difference between the shares of values up to any
    number (the Kolmogorov-Smirnov distance), NULL if either side has no values.
    A load ``is_drifted`` if that exceeds 0.05 and what chance explains at these
    numbers of values. One window holds one column's summaries: one per month.
    """
    earlier = Window.partitionBy("column_name").orderBy("load_month").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.when(F.col("total_values") > 0, F.col("sketch"))
    both = summaries.select(
        "*",
        F.sum("total_values").over(earlier).alias("_earlier_values"),
        F.kll_merge_agg_double(filled, SKETCH_SIZE).over(earlier).alias("_earlier"),
    )
    shares = F.array(*[F.lit((i + 0.5) / QUANTILES) for i in range(QUANTILES)])

    def steps(sketch: str, step: int) -> Column:
        return F.transform(F.kll_sketch_get_quantile_double(sketch, shares), lambda x: F.struct(x.alias("value"), F.lit(step).alias("step")))

    # Along the values of both sides, the steps add up to the difference between their shares.
    comparable = (F.col("total_values") > 0) & (F.col("_earlier_values") > 0)
    points = both.withColumn("_point", F.explode_outer(F.when(comparable, F.concat(steps("sketch", 1), steps("_earlier", -1)))))
    along = Window.partitionBy("column_name", "load_month").orderBy("_point.value")  # equal values together
    load = ["load_month", "column_name", "total_rows", "total_values", "_earlier_values"]
    compared = points.select(*load, F.sum("_point.step").over(along).alias("_apart"))
    compared = compared.groupBy(*load).agg((F.max(F.abs("_apart")) / QUANTILES).alias("drift"))
    chance = F.when(comparable, 1.6 * F.sqrt(1 / F.col("total_values") + 1 / F.col("_earlier_values")))
    return compared.select(
        "load_month",
        "column_name",
        "total_rows",
        (F.col("total_rows") - F.col("total_values")).alias("null_rows"),
        "drift",
        (F.col("drift") > 0.05 + chance).alias("is_drifted"),
    )
