"""Lookups against reference tables.

Joins carry no broadcast hints: Spark broadcasts a side only when
its size is known to be under ``spark.sql.autoBroadcastJoinThreshold`` (from
file sizes when planning, from the measured shuffle output under adaptive
execution) and otherwise keeps a sort-merge join, with skewed partitions
split. That covers the small fixed tables (category translation) and the
dimensions that grow with the data (customers, sellers, products, zip
centroids) alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def translate_category(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add ``product_category_name_english``: the translation of the exact
    category name, else the original name; a NULL category stays NULL."""
    lookup = translation.select(
        F.col("product_category_name").alias("_cat"),
        F.col("product_category_name_english").alias("_cat_en"),
    )
    return (
        products.join(lookup, products["product_category_name"] == lookup["_cat"], "left")
        .withColumn(
            "product_category_name_english",
            F.coalesce(F.col("_cat_en"), F.col("product_category_name")),
        )
        .drop("_cat", "_cat_en")
    )
