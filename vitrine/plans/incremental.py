"""Incremental maintenance: daily raw ingestion with a watermark, idempotent
merges of review rollups, and month-partition refresh of the seller
scorecard.

The ingestion commits each day to a log together with its watermark. Review
rollups are merged by order and day, so a repeated day replaces itself. The
scorecard is partitioned by purchase month and refreshed with *dynamic partition
overwrite*, which replaces exactly the months written and leaves every other
month's files untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vitrine.functions.classify import ratio
from vitrine.operators.rollups import rollup_reviews
from vitrine.plans import gold, silver
from vitrine.sources.keyed import KeyedTable
from vitrine.sources.layers import LayerStore


def _overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


# ------------------------------------------------------ daily raw ingestion


class DailyIngest:
    """Ingest a table into the raw layer, one batch per calendar day of
    ``ts_column``.

    A run writes its days to a folder of its own and then commits them one by
    one, in date order. A commit is a single empty file whose name holds the day
    and the run: creating it makes the day's rows visible and moves the watermark
    (the last committed day) in one step. A run that stops anywhere leaves whole
    days only; the next one goes on after the watermark, and files of days that
    were never committed are never read. One run may be active at a time.
    """

    def __init__(self, store: LayerStore, table: str, ts_column: str, day_column: str = "ingest_day"):
        self.store = store
        self.spark = store.spark
        self.table = table
        self.ts_column = ts_column
        self.day_column = day_column

    @property
    def path(self) -> str:
        return self.store.path("bronze", self.table)

    @property
    def log_path(self) -> str:
        return self.store.path("bronze", f"_commits/{self.table}")

    def commits(self) -> list[tuple[date, str]]:
        """The committed days, each with the run that wrote it."""
        names = [name.partition("@") for name in self.store.names("bronze", f"_commits/{self.table}")]
        return sorted((date.fromisoformat(day), run) for day, _, run in names)

    def watermark(self) -> date | None:
        return max((day for day, _ in self.commits()), default=None)

    def _commit(self, day: date, run: str) -> None:
        self.store.touch(f"{self.log_path}/{day}@{run}")

    def run(self, source: DataFrame, max_days: int | None = None) -> int:
        """Ingest the days of ``source`` after the watermark, at most
        ``max_days`` of them (all when None). Rows with a NULL timestamp are
        never ingested. Returns the number of days committed."""
        mark = self.watermark()
        rows = source.withColumn(self.day_column, F.to_date(self.ts_column)).where(F.col(self.day_column).isNotNull())
        if mark is not None:
            rows = rows.where(F.col(self.day_column) > F.lit(mark))
        # One row per calendar day.
        days = sorted(r[0] for r in rows.select(self.day_column).distinct().collect())[:max_days]
        if not days:
            return 0
        batch = rows.where(F.col(self.day_column) <= F.lit(days[-1]))
        # Range-partitioning by (day, row key) gives each task a run of
        # consecutive days, so a day is written as a few files rather than one
        # per input task; the second key lets the sampled bounds split a day
        # holding a large share of the rows across tasks.
        spread = [c for c in source.columns if c != self.ts_column][:1]
        batch = batch.repartitionByRange(self.day_column, *spread).sortWithinPartitions(self.day_column)
        run = f"run-{uuid.uuid4().hex}"
        batch.write.partitionBy(self.day_column).parquet(f"{self.path}/_run={run}")
        for day in days:
            self._commit(day, run)
        return len(days)

    def read(self) -> DataFrame:
        """The rows of all committed days. The list of days is as long as the
        calendar, so it is sent to every task, where it also prunes folders."""
        committed = self.spark.createDataFrame(self.commits(), f"{self.day_column} date, _run string")
        rows = self.spark.read.option("basePath", self.path).parquet(self.path)
        rows = rows.withColumn(self.day_column, F.col(self.day_column).cast("date"))
        return rows.join(F.broadcast(committed), [self.day_column, "_run"], "left_semi").drop("_run")


# ------------------------------------------------------ review rollup merge


class ReviewRollup:
    """Per-order review rollup (mean and minimum score, review rows) kept up
    to date as review batches arrive, in any order and possibly twice.

    A batch holds all review rows of one or more creation days; rows without a
    date form a day of their own. It is reduced to one row per order and day
    (score sum, score count, minimum, rows), which is merged under that key, so
    a day merged again replaces itself. A day's merge writes only that day's
    orders. An order that a repeated day no longer holds keeps its earlier row.
    """

    def __init__(self, store: LayerStore, name: str = "order_review_rollup", compact_after: int = 32):
        self.days = KeyedTable(store, "silver", f"{name}_days", ["order_id", "review_day"], compact_after=compact_after)

    def merge(self, batch: DataFrame) -> None:
        """Merge one batch of raw review rows (the complete rows of its days)."""
        self.days.merge(
            batch.where(F.col("order_id").isNotNull())
            .groupBy("order_id", F.to_date("review_creation_date").alias("review_day"))
            .agg(
                F.sum(F.col("review_score").cast("long")).alias("score_sum"),
                F.count("review_score").alias("score_rows"),
                F.min("review_score").alias("score_min"),
                F.count(F.lit(1)).alias("review_rows"),
            )
        )

    def read(self) -> DataFrame:
        return self.days.read().groupBy("order_id").agg(
            ratio(F.sum("score_sum"), F.sum("score_rows")).alias("avg_review_score"),
            F.min("score_min").cast("smallint").alias("min_review_score"),
            F.sum("review_rows").alias("review_rows"),
        )


# ------------------------------------------------ month partition refresh


def order_fingerprints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per order: its purchase month and a hash of the order's header
    row, item rows and review rows (order-independent sums of row hashes), so
    any change to an order or its children changes the fingerprint."""

    def row_hash(df: DataFrame) -> F.Column:
        # Columns in name order, so the hash does not depend on column order.
        return F.xxhash64(*[F.col(c) for c in sorted(df.columns)])

    orders = tables["order_headers"]
    items = tables["order_items"]
    reviews = tables["order_reviews"].where(F.col("order_id").isNotNull())
    item_fp = items.groupBy("order_id").agg(F.sum(row_hash(items).cast("decimal(38,0)")).alias("_i"))
    review_fp = reviews.groupBy("order_id").agg(F.sum(row_hash(reviews).cast("decimal(38,0)")).alias("_r"))
    return (
        orders.select(
            "order_id",
            row_hash(orders).alias("_h"),
            F.date_format("order_purchase_timestamp", "yyyy-MM").alias("order_year_month"),
        )
        .join(item_fp, "order_id", "left")
        .join(review_fp, "order_id", "left")
        .select(
            "order_id",
            "order_year_month",
            F.xxhash64("_h", "_i", "_r").alias("fingerprint"),
        )
    )


def changed_months(previous: Mapping[str, DataFrame], current: Mapping[str, DataFrame]) -> DataFrame:
    """Purchase months holding a new, changed or removed order (both its old
    and new month when the purchase date moved); NULL stands for orders without
    a purchase date."""
    old = order_fingerprints(previous).select(
        "order_id", F.col("order_year_month").alias("_old_month"), F.col("fingerprint").alias("_old")
    )
    new = order_fingerprints(current).select(
        "order_id", F.col("order_year_month").alias("_new_month"), F.col("fingerprint").alias("_new")
    )
    diff = old.join(new, "order_id", "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
    # An order that one side lacks has no month there.
    known = F.array_compact(F.array(F.when(F.col("_old").isNotNull(), 1), F.when(F.col("_new").isNotNull(), 2)))
    return diff.select(
        F.explode(F.transform(known, lambda k: F.when(k == 1, F.col("_old_month")).otherwise(F.col("_new_month")))).alias(
            "order_year_month"
        )
    ).distinct()


#: How the files name the partition of rows without a month.
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


class SellerMonthMart:
    """The seller scorecard stored partitioned by purchase month, so a
    refresh can replace exactly the months that changed."""

    def __init__(self, store: LayerStore, name: str = "mart_seller_performance_by_month"):
        self.store = store
        self.spark = store.spark
        self.name = name

    @property
    def path(self) -> str:
        return self.store.path("gold", self.name)

    @staticmethod
    def build(tables: Mapping[str, DataFrame], months: DataFrame | None = None) -> DataFrame:
        """The scorecard over ``tables``; with ``months``, only those purchase
        months (a seller-month depends only on orders of that month)."""
        orders = silver.order_measures(tables["order_headers"]).join(
            rollup_reviews(tables["order_reviews"]), "order_id", "left"
        )
        if months is not None:
            same = orders["order_year_month"].eqNullSafe(months["order_year_month"])
            orders = orders.join(F.broadcast(months), same, "left_semi")
        return gold.mart_seller_performance(
            tables["order_items"], orders, silver.dim_sellers(tables["sellers"])
        )

    def write_full(self, tables: Mapping[str, DataFrame]) -> None:
        self.build(tables).write.mode("overwrite").partitionBy("order_year_month").parquet(self.path)

    def refresh(self, previous: Mapping[str, DataFrame], current: Mapping[str, DataFrame]) -> list[str | None]:
        """Recompute and replace only the months containing a new or changed
        order; other months' files are not rewritten. Returns the months, NULL
        (orders without a purchase date) last.

        The changed months are a short list (one entry per calendar month),
        collected to drive the broadcast semi-join and to report."""
        months = [r[0] for r in changed_months(previous, current).collect()]
        if not months:
            return []
        month_df = self.spark.createDataFrame([(m,) for m in months], "order_year_month string")
        rebuilt = self.build(current, month_df)
        # The months actually written, observed during the write (one entry
        # per calendar month at most).
        seen = Observation("seller_months_written")
        observed = rebuilt.observe(seen, F.collect_set(F.coalesce("order_year_month", F.lit(_NO_MONTH))).alias("months"))
        _overwrite_partitions(observed, self.path, "order_year_month")
        written = set(seen.get["months"] or [])
        # A changed month with no rows left: dynamic overwrite leaves such a
        # partition alone, so replace its contents with an empty file.
        empty = rebuilt.drop("order_year_month").limit(0)
        for month in sorted({m or _NO_MONTH for m in months} - written):
            empty.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/order_year_month={month}")
        return sorted(months, key=lambda m: (m is None, m or ""))

    def read(self) -> DataFrame:
        """The stored mart, in the scorecard's column order (the partition
        column comes back last from the files)."""
        df = self.spark.read.parquet(self.path)
        order = [*gold.SELLER_CELL, *[c for c in df.columns if c not in gold.SELLER_CELL]]
        return df.select(*order)
