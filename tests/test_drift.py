"""Drift between loads against distances computed from all values."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.oracle import duckdb_frame
from tests.rows import empty_tables, money, table, ts
from vitrine import jobs
from vitrine.operators.drift import WATCHED, load_drift, load_summaries


def _distance(new: np.ndarray, old: np.ndarray) -> float:
    at = np.concatenate([new, old])
    share = [np.searchsorted(np.sort(side), at, "right") / len(side) for side in (new, old)]
    return float(np.abs(share[0] - share[1]).max())


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_drift_is_near_the_exact_distance(spark, data_root, folder):
    found = {(r.load_month, r.column_name): r for r in jobs.load_drift(spark, str(data_root / folder)).collect()}
    expected = 0
    for name, columns in WATCHED.items():
        for column in columns:
            rows = duckdb_frame(
                f"SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, CAST({column} AS DOUBLE) AS value "
                f"FROM {name} JOIN order_headers USING (order_id) WHERE order_purchase_timestamp IS NOT NULL",
                data_root / folder,
            )
            for month in sorted(rows.month.unique()):
                expected += 1
                load, old = rows[rows.month == month].value, rows[rows.month < month].value.dropna().to_numpy()
                row, new = found[month, column], load.dropna().to_numpy()
                assert (row.total_rows, row.null_rows) == (len(load), load.isna().sum())
                if not len(new) or not len(old):
                    assert row.drift is None and row.is_drifted is None
                    continue
                exact, limit = _distance(new, old), 0.05 + 1.6 * math.sqrt(1 / len(new) + 1 / len(old))
                assert row.drift == pytest.approx(exact, abs=0.01)
                if abs(exact - limit) > 0.01:
                    assert row.is_drifted == (exact > limit)
    assert len(found) == expected


def test_a_broken_column_is_reported(spark):
    """Made-up loads: in the third month prices arrive in cents and scores are missing."""
    orders, items, reviews = [], [], []
    for month in (1, 2, 3):
        for i in range(300):
            key = f"{month}-{i}"
            orders.append({"order_id": key, "order_purchase_timestamp": ts(f"2024-0{month}-05")})
            price = money(10 + i % 50) * (100 if month == 3 else 1)
            items.append({"order_id": key, "order_item_id": 1, "price": price, "freight_value": money(i % 7)})
            reviews.append({"order_id": key, "review_score": None if month == 3 else 1 + i % 5})
    items.append({"order_id": "unknown", "order_item_id": 1, "price": money(1)})
    tables = empty_tables(spark) | {"order_items": table(spark, "order_items", items), "order_reviews": table(spark, "order_reviews", reviews)}
    found = load_drift(load_summaries(table(spark, "order_headers", orders), tables)).collect()
    assert {(r.load_month, r.column_name) for r in found if r.is_drifted} == {("2024-03", "price")}
    assert {(r.load_month, r.column_name): (r.drift, r.null_rows) for r in found}["2024-03", "review_score"] == (None, 300)
    assert len(found) == 9
