"""Reading the nine source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine import schemas
from vitrine.schemas import SourceTable


def source_path(source_dir: str, table: SourceTable | str) -> str:
    t = schemas.table(table) if isinstance(table, str) else table
    return f"{source_dir.rstrip('/')}/{t.name}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: SourceTable | str) -> DataFrame:
    """Scan one source table stored as Parquet under ``source_dir``.

    The declared schema is applied at the scan, so nothing is inferred and
    Catalyst can still prune columns and push filters into the Parquet reader.
    """
    t = schemas.table(table) if isinstance(table, str) else table
    return spark.read.schema(t.schema).parquet(source_path(source_dir, t))


class SourceTables:
    """Lazy accessor for the source tables of one folder: ``src.order_items``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.BY_NAME:
            return read_source(self.spark, self.source_dir, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    def all(self) -> dict[str, DataFrame]:
        return {t.name: self.get(t.name) for t in schemas.SOURCE_TABLES}
