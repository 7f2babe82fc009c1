"""Build small source tables from hand-written rows (the rows in these tests
are made up for the tests). Unspecified columns are NULL."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from vitrine import schemas


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    t = schemas.table(name)
    unknown = {k for r in rows for k in r} - set(t.columns)
    assert not unknown, f"unknown columns for {name}: {unknown}"
    data = [tuple(r.get(c) for c in t.columns) for r in rows]
    return spark.createDataFrame(data, t.schema)


def empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {t.name: table(spark, t.name, []) for t in schemas.SOURCE_TABLES}
