"""Declared schemas, keys and file names of the nine source tables.

Nothing is inferred: every reader in the package applies these types.
``name`` is the table name used throughout the package; ``source_name`` is the
name the transactional database and its CSV exports use (the order headers are
called ``orders`` there).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)


def _fields(*spec: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in spec])


@dataclass(frozen=True)
class SourceTable:
    name: str
    source_name: str
    schema: StructType
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def first_column(self) -> str:
        return self.schema.fields[0].name

    @property
    def string_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, StringType)]


GEOLOCATION = SourceTable(
    "geolocation",
    "geolocation",
    _fields(
        ("geolocation_zip_code_prefix", StringType()),
        ("geolocation_lat", DoubleType()),
        ("geolocation_lng", DoubleType()),
        ("geolocation_city", StringType()),
        ("geolocation_state", StringType()),
    ),
    (),
)

CATEGORY_TRANSLATION = SourceTable(
    "category_translation",
    "category_translation",
    _fields(
        ("product_category_name", StringType()),
        ("product_category_name_english", StringType()),
    ),
    ("product_category_name",),
)

CUSTOMERS = SourceTable(
    "customers",
    "customers",
    _fields(
        ("customer_id", StringType()),
        ("customer_unique_id", StringType()),
        ("customer_zip_code_prefix", StringType()),
        ("customer_city", StringType()),
        ("customer_state", StringType()),
    ),
    ("customer_id",),
)

SELLERS = SourceTable(
    "sellers",
    "sellers",
    _fields(
        ("seller_id", StringType()),
        ("seller_zip_code_prefix", StringType()),
        ("seller_city", StringType()),
        ("seller_state", StringType()),
    ),
    ("seller_id",),
)

# The two *_lenght spellings are the source's own column names.
PRODUCTS = SourceTable(
    "products",
    "products",
    _fields(
        ("product_id", StringType()),
        ("product_category_name", StringType()),
        ("product_name_lenght", IntegerType()),
        ("product_description_lenght", IntegerType()),
        ("product_photos_qty", IntegerType()),
        ("product_weight_g", DoubleType()),
        ("product_length_cm", DoubleType()),
        ("product_height_cm", DoubleType()),
        ("product_width_cm", DoubleType()),
    ),
    ("product_id",),
)

ORDER_HEADERS = SourceTable(
    "order_headers",
    "orders",
    _fields(
        ("order_id", StringType()),
        ("customer_id", StringType()),
        ("order_status", StringType()),
        ("order_purchase_timestamp", TimestampNTZType()),
        ("order_approved_at", TimestampNTZType()),
        ("order_delivered_carrier_date", TimestampNTZType()),
        ("order_delivered_customer_date", TimestampNTZType()),
        ("order_estimated_delivery_date", TimestampNTZType()),
    ),
    ("order_id",),
)

ORDER_ITEMS = SourceTable(
    "order_items",
    "order_items",
    _fields(
        ("order_id", StringType()),
        ("order_item_id", IntegerType()),
        ("product_id", StringType()),
        ("seller_id", StringType()),
        ("shipping_limit_date", TimestampNTZType()),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    ("order_id", "order_item_id"),
)

ORDER_PAYMENTS = SourceTable(
    "order_payments",
    "order_payments",
    _fields(
        ("order_id", StringType()),
        ("payment_sequential", IntegerType()),
        ("payment_type", StringType()),
        ("payment_installments", IntegerType()),
        ("payment_value", MONEY),
    ),
    ("order_id", "payment_sequential"),
)

# Review comments may span several lines inside quotes, so their CSV needs
# multi-line parsing (which stops Spark from splitting that one file).
ORDER_REVIEWS = SourceTable(
    "order_reviews",
    "order_reviews",
    _fields(
        ("review_id", StringType()),
        ("order_id", StringType()),
        ("review_score", ShortType()),
        ("review_comment_title", StringType()),
        ("review_comment_message", StringType()),
        ("review_creation_date", TimestampNTZType()),
        ("review_answer_timestamp", TimestampNTZType()),
    ),
    (),
)

# Declaration order of the source database.
SOURCE_TABLES: tuple[SourceTable, ...] = (
    GEOLOCATION,
    CATEGORY_TRANSLATION,
    CUSTOMERS,
    SELLERS,
    PRODUCTS,
    ORDER_HEADERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
)

BY_NAME: dict[str, SourceTable] = {t.name: t for t in SOURCE_TABLES}
BY_SOURCE_NAME: dict[str, SourceTable] = {t.source_name: t for t in SOURCE_TABLES}

# Tables with a primary key declared by the source database.
KEYED_TABLES: tuple[SourceTable, ...] = tuple(t for t in SOURCE_TABLES if t.key)


def table(name: str) -> SourceTable:
    """Look a source table up by package name or database name."""
    if name in BY_NAME:
        return BY_NAME[name]
    return BY_SOURCE_NAME[name]
