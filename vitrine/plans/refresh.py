"""Layered jobs: raw snapshot (bronze), cleaned layer (silver), marts (gold),
the gated daily refresh, SQL registration and publishing.

Each layer reads only the stored tables of the layer before it, so every
layer starts from files (lineage is cut at each boundary) and a failed or
stopped run is recovered by rerunning whole layers: every write replaces its
table whole, so reruns leave the same contents.

The tables of one layer do not depend on one another and are written by
concurrent Spark jobs (``parallelism`` threads submitting to the same
session), which keeps the cluster busy while small tables finish.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.rollups import main_item
from vitrine.plans import gold, silver
from vitrine.session import batch_id as make_batch_id
from vitrine.sources.layers import LayerStore, publish_views

SILVER_TABLES = (
    "dim_customers",
    "customer_keys",
    "dim_sellers",
    "dim_products",
    "dim_geolocation",
    "fact_orders",
    "fact_order_items",
    "fact_reviews",
)
GOLD_TABLES = ("mart_sales", "mart_delivery", "mart_satisfaction", "mart_seller_performance")
# Intermediate shared by two marts; stored with the gold layer, not published.
MAIN_ITEM_TABLE = "_order_main_item"


@dataclass(frozen=True)
class TableRun:
    layer: str
    table: str
    ok: bool
    rows: int
    columns: int
    error: str | None = None


class LayerFailed(RuntimeError):
    """A layer had at least one failed table; later layers were not run."""

    def __init__(self, layer: str, runs: Sequence[TableRun]):
        failed = [f"{r.table}: {r.error}" for r in runs if not r.ok]
        super().__init__(f"{layer} layer failed for {len(failed)} table(s): " + "; ".join(failed))
        self.layer = layer
        self.runs = list(runs)


def add_lineage(df: DataFrame, source: str, batch: str, at: datetime | None = None) -> DataFrame:
    """Add the raw layer's lineage: ingestion instant, ``<system>.<table>``
    source and the run's batch id."""
    return df.withColumns(
        {
            "_bronze_ingested_at": silver.processing_instant(at),
            "_bronze_source": F.lit(source),
            "_bronze_batch_id": F.lit(batch),
        }
    )


def _run_all(
    layer: str,
    builders: Mapping[str, Callable[[], DataFrame]],
    store: LayerStore,
    parallelism: int,
) -> list[TableRun]:
    """Build, write and register every table of a layer, trying all of them
    even when some fail."""

    def one(name: str) -> TableRun:
        try:
            df = builders[name]()
            rows = store.write_and_register(df, layer, name)
            return TableRun(layer, name, True, rows, len(df.columns))
        except Exception as exc:  # reported per table; the layer fails after all ran
            return TableRun(layer, name, False, 0, 0, f"{type(exc).__name__}: {exc}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(one, builders))


def bronze_snapshot(
    tables: Mapping[str, DataFrame],
    store: LayerStore,
    system: str = "source",
    batch: str | None = None,
    at: datetime | None = None,
    parallelism: int = 4,
    fail: bool = True,
) -> list[TableRun]:
    """Write each source table unchanged to ``bronze/<name>`` with lineage
    columns (one batch id for the whole run) and register it as
    ``bronze_<name>``. Every table is tried; if any failed the run raises
    ``LayerFailed`` afterwards (unless ``fail=False``)."""
    batch = batch or make_batch_id(at)
    builders = {
        name: (lambda df=df, name=name: add_lineage(df, f"{system}.{name}", batch, at))
        for name, df in tables.items()
    }
    runs = _run_all("bronze", builders, store, parallelism)
    if fail and not all(r.ok for r in runs):
        raise LayerFailed("bronze", runs)
    return runs


def silver_builders(
    raw: Mapping[str, DataFrame], processed_at: datetime | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """The cleaned-layer tables from raw tables (lineage columns dropped)."""
    r = {k: silver.drop_lineage(v) for k, v in raw.items()}
    return {
        "dim_customers": lambda: silver.dim_customers(r["customers"], processed_at),
        "customer_keys": lambda: silver.customer_keys(r["customers"]),
        "dim_sellers": lambda: silver.dim_sellers(r["sellers"], processed_at),
        "dim_products": lambda: silver.dim_products(
            r["products"], r["category_translation"], processed_at
        ),
        "dim_geolocation": lambda: silver.dim_geolocation(r["geolocation"], processed_at),
        "fact_orders": lambda: silver.fact_orders(
            r["order_headers"], r["order_items"], r["order_payments"], r["order_reviews"], processed_at
        ),
        "fact_order_items": lambda: silver.fact_order_items(r["order_items"], processed_at),
        "fact_reviews": lambda: silver.fact_reviews(r["order_reviews"], processed_at),
    }


def silver_build(
    raw: Mapping[str, DataFrame],
    store: LayerStore,
    processed_at: datetime | None = None,
    parallelism: int = 4,
    fail: bool = True,
) -> list[TableRun]:
    """Build, store and register the eight cleaned-layer tables."""
    runs = _run_all("silver", silver_builders(raw, processed_at), store, parallelism)
    if fail and not all(r.ok for r in runs):
        raise LayerFailed("silver", runs)
    return runs


def gold_builders(
    store: LayerStore, processed_at: datetime | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """The four marts, reading only stored cleaned-layer tables."""

    def s(name: str) -> DataFrame:
        return store.read("silver", name)

    def categories() -> DataFrame:
        return s("dim_products").select("product_id", "product_category_name_english")

    def main_items() -> DataFrame:
        return store.read("gold", MAIN_ITEM_TABLE)

    return {
        "mart_sales": lambda: gold.mart_sales(
            gold.sales_lines(s("fact_orders"), s("fact_order_items"), s("customer_keys"), categories()),
            processed_at,
        ),
        "mart_delivery": lambda: gold.mart_delivery(
            s("fact_orders"),
            main_items(),
            s("customer_keys"),
            s("dim_sellers"),
            s("dim_geolocation"),
            processed_at,
        ),
        "mart_satisfaction": lambda: gold.mart_satisfaction(
            s("fact_reviews"), s("fact_orders"), main_items(), s("customer_keys"), categories(), processed_at
        ),
        "mart_seller_performance": lambda: gold.mart_seller_performance(
            s("fact_order_items"), s("fact_orders"), s("dim_sellers"), processed_at
        ),
    }


def gold_build(
    store: LayerStore,
    processed_at: datetime | None = None,
    parallelism: int = 4,
    fail: bool = True,
) -> list[TableRun]:
    """Build, store and register the four marts from stored silver tables.

    The main item of each order, needed by two marts, is aggregated from the
    items fact once per run and stored next to the marts (unregistered), so
    the largest fact is not aggregated twice."""
    store.write(main_item(store.read("silver", "fact_order_items")), "gold", MAIN_ITEM_TABLE)
    runs = _run_all("gold", gold_builders(store, processed_at), store, parallelism)
    if fail and not all(r.ok for r in runs):
        raise LayerFailed("gold", runs)
    return runs


def refresh_all(
    tables: Mapping[str, DataFrame],
    store: LayerStore,
    system: str = "source",
    at: datetime | None = None,
    parallelism: int = 4,
) -> list[TableRun]:
    """Daily full refresh: bronze, then silver from stored bronze, then gold
    from stored silver. A layer runs only if every table of the previous one
    succeeded; otherwise ``LayerFailed`` is raised and later layers keep their
    previous contents."""
    at = at or datetime.now(timezone.utc)
    runs = bronze_snapshot(tables, store, system, make_batch_id(at), None, parallelism)
    raw = {name: store.read("bronze", name) for name in tables}
    runs += silver_build(raw, store, None, parallelism)
    runs += gold_build(store, None, parallelism)
    return runs


# ------------------------------------------------------------- reporting


def status_report(spark: SparkSession, runs: Sequence[TableRun], ok: str, failed: str) -> DataFrame:
    """``table_name, status, rows_written`` per table run."""
    return spark.createDataFrame(
        [(r.table, ok if r.ok else failed, r.rows) for r in runs],
        "table_name string, status string, rows_written bigint",
    )


def layer_report(spark: SparkSession, runs: Sequence[TableRun]) -> DataFrame:
    """``table_name (<layer>_<table>), row_count, column_count`` per table run."""
    return spark.createDataFrame(
        [(f"{r.layer}_{r.table}", r.rows, r.columns) for r in runs],
        "table_name string, row_count bigint, column_count int",
    )


def refresh_report(spark: SparkSession, runs: Sequence[TableRun]) -> DataFrame:
    """``layer, table_name, rows_written`` per written table."""
    return spark.createDataFrame(
        [(r.layer, r.table, r.rows) for r in runs],
        "layer string, table_name string, rows_written bigint",
    )


def register_tables(store: LayerStore, tables: Sequence[tuple[str, str]]) -> DataFrame:
    """Register each stored ``(layer, table)`` as ``<layer>_<table>`` (replacing
    a registration whose columns changed) and count its rows through the
    registered name, all counts in one job."""
    spark = store.spark
    names = [store.register(layer, table) for layer, table in tables]
    counts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("registered_name"), "row_count"
        )
        for n in names
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def publish_marts(store: LayerStore, namespace: str = "consumer", marts: Sequence[str] = GOLD_TABLES) -> DataFrame:
    """Expose each stored mart as ``<namespace>.<mart>``, a view over the
    registered gold table (no copy), and count rows through the views."""
    spark = store.spark
    for m in marts:
        store.register("gold", m)
    views = publish_views(spark, namespace, {m: store.registered_name("gold", m) for m in marts})
    counts = [
        spark.table(v).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(v).alias("view_name"), "row_count"
        )
        for v in views
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)
