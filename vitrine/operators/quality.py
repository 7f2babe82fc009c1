"""Data-quality profiles of the source (raw) tables.

Every profile returns a DataFrame instead of printing, and reads each table
once: all of a table's counters are aggregate expressions of one
``agg``/``groupBy`` over its scan, and per-table results (a handful of rows
each) are unioned at the end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.functions import normalize_state, normalize_status, normalize_zip, strip_whitespace
from vitrine.functions.classify import ratio


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _pct(part: str | Column, whole: str | Column) -> Column:
    """100 × part ÷ whole, NULL for an empty table."""
    p = F.col(part) if isinstance(part, str) else part
    return ratio(F.lit(100.0) * p, whole)


# --------------------------------------------------------------- summaries


def table_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count (repeated rows included) and column count per table."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    return _union(frames)


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count, total and percentage for every column of every table, one
    aggregation pass per table (empty strings and 'nan' are not NULL)."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_total"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
        )
        stacked = counts.select(
            "_total",
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                        for i, c in enumerate(df.columns)
                    ]
                )
            ).alias("_c"),
        )
        frames.append(
            stacked.select(
                F.lit(name).alias("table_name"),
                F.col("_c.column_name").alias("column_name"),
                F.col("_c.null_count").alias("null_count"),
                F.col("_total").alias("total_rows"),
                _pct("_c.null_count", "_total").alias("pct"),
            )
        )
    return _union(frames)


def blank_text_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For every string column: NULL, blank (empty after stripping any
    surrounding whitespace), 'nan' (any case, after stripping) and padded
    (non-blank with surrounding whitespace) counts, with the table total."""
    frames = []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if not text_cols:
            continue
        exprs = [F.count(F.lit(1)).alias("_total")]
        for i, c in enumerate(text_cols):
            col = F.col(c)
            stripped = strip_whitespace(col)
            exprs += [
                F.count_if(col.isNull()).alias(f"_null{i}"),
                F.count_if(col.isNotNull() & (stripped == "")).alias(f"_blank{i}"),
                F.count_if(F.lower(stripped) == "nan").alias(f"_nan{i}"),
                F.count_if((stripped != "") & (stripped != col)).alias(f"_pad{i}"),
            ]
        counts = df.agg(*exprs)
        stacked = counts.select(
            "_total",
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col(f"_null{i}").alias("null_rows"),
                            F.col(f"_blank{i}").alias("blank_rows"),
                            F.col(f"_nan{i}").alias("nan_rows"),
                            F.col(f"_pad{i}").alias("padded_rows"),
                        )
                        for i, c in enumerate(text_cols)
                    ]
                )
            ).alias("_c"),
        )
        frames.append(
            stacked.select(
                F.lit(name).alias("table_name"),
                "_c.column_name",
                "_c.null_rows",
                "_c.blank_rows",
                "_c.nan_rows",
                "_c.padded_rows",
                F.col("_total").alias("total_rows"),
            )
        )
    return _union(frames)


def null_key_count(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULLs in the first column of each table, with the table total."""
    frames = [
        df.agg(
            F.count_if(F.col(df.columns[0]).isNull()).alias("null_rows"),
            F.count(F.lit(1)).alias("total_rows"),
        ).select(
            F.lit(name).alias("table_name"),
            F.lit(df.columns[0]).alias("first_column"),
            "null_rows",
            "total_rows",
        )
        for name, df in tables.items()
    ]
    return _union(frames)


def key_violations(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """For each declared key: rows with a NULL key part, key values held by
    two or more rows, and the rows holding them (exact comparison).

    One ``groupBy(key)`` per table; its partial aggregation collapses a key
    repeated very many times before the shuffle."""
    frames = []
    for name, df in tables.items():
        cols = list(keys[name])
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
        dup = ~F.col("_null") & (F.col("_n") > 1)
        frames.append(
            per_key.agg(
                F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).alias("null_key_rows"),
                F.count_if(dup).alias("duplicate_keys"),
                F.coalesce(F.sum(F.when(dup, F.col("_n"))), F.lit(0)).alias("duplicate_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(cols)).alias("key_columns"),
                F.col("null_key_rows").cast("long"),
                "duplicate_keys",
                F.col("duplicate_rows").cast("long"),
            )
        )
    return _union(frames)


# ------------------------------------------------------------ table checks


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Rows per exact value (NULL is one value), most frequent first, then by
    value with NULL last."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col(column).asc_nulls_last())
    )


def quality_checks(
    orders: DataFrame, reviews: DataFrame, products: DataFrame
) -> DataFrame:
    """The raw layer's quality check: missing order dates, blank review
    comments and uncategorised products, as counts and percentages."""
    order_dates = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
    o = orders.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in order_dates],
    )
    o_rows = o.select(
        "_total",
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad")) for c in order_dates]
            )
        ).alias("_c"),
    ).select(
        F.lit(schemas.ORDER_HEADERS.name).alias("table_name"),
        F.col("_c.column_name").alias("column_name"),
        F.lit("null").alias("check_type"),
        F.col("_c.bad").alias("bad_rows"),
        F.col("_total").alias("total_rows"),
    )
    msg = F.col("review_comment_message")
    r_rows = reviews.agg(
        F.count_if(msg.isNull() | (F.trim(msg) == "")).alias("bad_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    ).select(
        F.lit(schemas.ORDER_REVIEWS.name).alias("table_name"),
        F.lit("review_comment_message").alias("column_name"),
        F.lit("blank").alias("check_type"),
        "bad_rows",
        "total_rows",
    )
    p_rows = products.agg(
        F.count_if(F.col("product_category_name").isNull()).alias("bad_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    ).select(
        F.lit(schemas.PRODUCTS.name).alias("table_name"),
        F.lit("product_category_name").alias("column_name"),
        F.lit("null").alias("check_type"),
        "bad_rows",
        "total_rows",
    )
    return _union([o_rows, r_rows, p_rows]).withColumn("pct", _pct("bad_rows", "total_rows"))


def zip_state_conflicts(geolocation: DataFrame) -> DataFrame:
    """Normalised zips whose points carry two or more distinct normalised
    states: the states, all points, and the points of the most frequent
    state (lowest state on a tie)."""
    # Count points per raw spelling first (map-side), then normalise only
    # the distinct spellings and merge their counts.
    raw = geolocation.groupBy("geolocation_zip_code_prefix", "geolocation_state").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_state = (
        raw.select(
            normalize_zip("geolocation_zip_code_prefix").alias("zip_code_prefix"),
            normalize_state("geolocation_state").alias("_state"),
            "_n",
        )
        .groupBy("zip_code_prefix", "_state")
        .agg(F.sum("_n").alias("_n"))
    )
    known = F.col("_state").isNotNull()
    per_zip = per_state.groupBy("zip_code_prefix").agg(
        F.array_sort(F.collect_list(F.when(known, F.col("_state")))).alias("_states"),
        F.sum("_n").alias("points"),
        F.min(F.when(known, F.struct((-F.col("_n")).alias("neg"), F.col("_state")))).alias("_top"),
    )
    return per_zip.where(F.size("_states") >= 2).select(
        "zip_code_prefix",
        F.array_join("_states", ",").alias("states"),
        "points",
        (-F.col("_top.neg")).alias("top_state_points"),
    )


# Implied foreign keys: (child table, child column, parent table, parent
# column, compare as zip).
RELATIONS: tuple[tuple[str, str, str, str, bool], ...] = (
    ("order_headers", "customer_id", "customers", "customer_id", False),
    ("order_items", "order_id", "order_headers", "order_id", False),
    ("order_items", "product_id", "products", "product_id", False),
    ("order_items", "seller_id", "sellers", "seller_id", False),
    ("order_payments", "order_id", "order_headers", "order_id", False),
    ("order_reviews", "order_id", "order_headers", "order_id", False),
    ("products", "product_category_name", "category_translation", "product_category_name", False),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix", True),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix", True),
)


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each implied foreign key: child rows, NULL references, and
    non-NULL references with no parent. Each relation is one left join of
    the child against the parent's distinct keys (zips compared padded)."""
    frames = []
    for child, ccol, parent, pcol, as_zip in RELATIONS:
        c = tables[child].select(
            (normalize_zip(ccol) if as_zip else F.col(ccol)).alias("_ref")
        )
        p = (
            tables[parent]
            .select((normalize_zip(pcol) if as_zip else F.col(pcol)).alias("_ref"))
            .where(F.col("_ref").isNotNull())
            .distinct()
            .withColumn("_hit", F.lit(True))
        )
        joined = c.join(p, "_ref", "left")
        frames.append(
            joined.agg(
                F.count(F.lit(1)).alias("child_rows"),
                F.count_if(F.col("_ref").isNull()).alias("null_refs"),
                F.count_if(F.col("_ref").isNotNull() & F.col("_hit").isNull()).alias("orphan_rows"),
            ).select(
                F.lit(f"{child}.{ccol}->{parent}.{pcol}").alias("relation"),
                "child_rows",
                "null_refs",
                "orphan_rows",
            )
        )
    return _union(frames)


INVALID_DATE_ISSUES = (
    "delivered_before_purchase",
    "delivered_without_date",
    "date_without_delivery",
    "approved_before_purchase",
)


def invalid_date_orders(orders: DataFrame) -> DataFrame:
    """One row per order and date issue, from a single scan: every issue is a
    condition, the true ones are collected into an array and exploded."""
    status = normalize_status("order_status")
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    conditions = {
        "delivered_before_purchase": delivered < purchase,
        "delivered_without_date": (status == "delivered") & delivered.isNull(),
        "date_without_delivery": delivered.isNotNull() & (status != "delivered"),
        "approved_before_purchase": F.col("order_approved_at") < purchase,
    }
    issues = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in conditions.items()])
    )
    return orders.select(
        "order_id",
        F.explode(issues).alias("issue"),
        status.alias("order_status"),
        "order_purchase_timestamp",
    )


def review_id_reuse(reviews: DataFrame) -> DataFrame:
    """Non-NULL review ids held by more than one review row: distinct orders,
    rows, and rows that exactly repeat another row with that id.

    Rows are first collapsed to distinct full rows with their counts, so the
    per-id step sees one row per distinct content, not every repeat."""
    distinct_rows = (
        reviews.where(F.col("review_id").isNotNull())
        .groupBy(*reviews.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        distinct_rows.groupBy("review_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("_n").alias("review_rows"),
            F.count(F.lit(1)).alias("_distinct"),
        )
        .where(F.col("review_rows") > 1)
        .select(
            "review_id",
            "orders",
            "review_rows",
            (F.col("review_rows") - F.col("_distinct")).alias("exact_repeats"),
        )
    )
