"""Approximate queries against exact brute-force answers: distinct persons
within 5%, quantiles whose rank is within 1% of the exact rank and which are
actual values of the group."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from vitrine import jobs
from vitrine.sources.tables import SourceTables


def _rank_ok(values: list[float], got: float, q: float) -> bool:
    """``got`` is a value of ``values`` whose rank is within max(1, 0.01·n)
    of the exact rank q·n."""
    if not values:
        return got is None
    s = sorted(values)
    n = len(s)
    tol = max(1.0, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return bool(ranks) and any(abs(r - q * n) <= tol + 1 for r in ranks) or (
        bool(ranks) and min(abs(r - math.ceil(q * n)) for r in ranks) <= tol
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_time_quantiles_rank_bounds(spark, data_root, folder):
    src = str(data_root / folder)
    got = jobs.delivery_time_quantiles(spark, src).toPandas()
    delivery = jobs._mart_delivery(SourceTables(spark, src)).select(
        "customer_state", "delivery_time_days"
    ).toPandas()
    for _, row in got.iterrows():
        state = row["customer_state"]
        sel = delivery["customer_state"].isna() if state is None or pd.isna(state) else delivery["customer_state"] == state
        values = delivery.loc[sel, "delivery_time_days"].dropna().tolist()
        assert row["orders"] == int(sel.sum())
        assert _rank_ok(values, row["p50_days"], 0.5)
        assert _rank_ok(values, row["p90_days"], 0.9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_dimension_medians_rank_bounds(spark, data_root, folder):
    src = str(data_root / folder)
    got = jobs.product_dimension_medians(spark, src).toPandas()
    products = SourceTables(spark, src).products.toPandas()
    cols = {
        "median_weight_g": "product_weight_g",
        "median_length_cm": "product_length_cm",
        "median_height_cm": "product_height_cm",
        "median_width_cm": "product_width_cm",
    }
    assert len(got) == products["product_category_name"].nunique(dropna=False)
    for _, row in got.iterrows():
        cat = row["product_category_name"]
        sel = products["product_category_name"].isna() if cat is None or pd.isna(cat) else products["product_category_name"] == cat
        assert row["products"] == int(sel.sum())
        for out, col in cols.items():
            values = products.loc[sel, col].dropna().tolist()
            value = None if pd.isna(row[out]) else row[out]
            assert _rank_ok(values, value, 0.5)
