"""Compare a Spark result with reference SQL run by DuckDB over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd

SOURCE_TABLES = (
    "geolocation",
    "category_translation",
    "customers",
    "sellers",
    "products",
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
)

PROCESSING_COLUMNS = ("_silver_processed_at", "_gold_processed_at")


def duckdb_frame(sql: str, folder: Path) -> pd.DataFrame:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    try:
        return con.execute(sql).fetch_df()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}" if v else "0"))
        else:
            out.append((1, str(v)))
    return out


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].astype(object).itertuples(index=False)]
    return sorted(rows, key=_sort_key)


def assert_matches(spark_df, sql: str, folder: Path, rel: float = 1e-9) -> int:
    """Assert the Spark result equals the SQL result as a multiset of rows
    (processing-time columns ignored, numbers compared with ``rel``).
    Returns the number of rows compared."""
    expected = duckdb_frame(sql, folder)
    cols = [c for c in expected.columns if c not in PROCESSING_COLUMNS]
    got_cols = [c for c in spark_df.columns if c not in PROCESSING_COLUMNS]
    assert sorted(got_cols) == sorted(cols), f"columns differ: {got_cols} vs {cols}"
    got = spark_df.toPandas()
    g, e = rows_of(got, cols), rows_of(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != expected {len(e)}"
    for i, (rg, re_) in enumerate(zip(g, e)):
        for c, a, b in zip(cols, rg, re_):
            assert _same(a, b, rel), f"row {i} column {c}: {a!r} != {b!r}\n got={rg}\n exp={re_}"
    return len(g)
