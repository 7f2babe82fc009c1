"""Distances, fair shares and active buyers on rows made up for these tests."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from vitrine import jobs
from vitrine.plans.insights import active_buyers, buyer_sketches
from vitrine.plans.logistics import delivery_by_distance, fair_late_shares
from vitrine.sources.tables import SourceTables

DELIVERY = (
    "order_id string, seller_lat double, seller_lng double, customer_lat double, customer_lng double, delivery_time_days double, "
    "delay_days double, is_on_time boolean, total_freight decimal(10,2), total_items long, seller_state string, customer_state string, delivery_route string"
)


def test_distance_bands(spark):
    places = [((0.0, 0.0), (0.0, 0.0)), ((0.0, 0.0), (0.0, 90.0)), ((90.0, 5.0), (-90.0, 70.0)), ((0.0, 1.0), (0.0, None)), ((0.0, 179.95), (0.0, -179.95))]
    rows = [(str(i), *a, *b, 1.0, 1.0, False, None, 2, "", "", "") for i, (a, b) in enumerate(places)]
    got = {r.from_km: r for r in delivery_by_distance(spark.createDataFrame(rows, DELIVERY)).collect()}
    quarter = np.pi * 6371 / 2
    assert {k: r.deliveries for k, r in got.items()} == {0: 2, 2000: 2, None: 1}
    assert got[2000].avg_distance_km == pytest.approx(1.5 * quarter)
    assert got[0].avg_distance_km == pytest.approx(quarter / 900 / 2)
    assert got[None].avg_distance_km is None and got[0].freight_per_item is None


def _least_squares(rows) -> dict[tuple[str, str], float]:
    """The same minimum from the full system with one equation a delivery."""
    names = sorted({("seller", s) for s, _, _ in rows} | {("route", r) for _, r, _ in rows})
    at = {name: i + 1 for i, name in enumerate(names)}
    system = np.zeros((len(rows) + len(names), len(names) + 1))
    right = np.zeros(len(system))
    for i, (seller, route, late) in enumerate(rows):
        system[i, [0, at["seller", seller], at["route", route]]] = 1
        right[i] = late
    for i in range(len(names)):
        system[len(rows) + i, i + 1] = np.sqrt(10)
    solved = np.linalg.lstsq(system, right, rcond=None)[0]
    return {name: solved[0] + solved[i] for name, i in at.items()}


def test_fair_shares_are_the_least_squares_solution(spark):
    chance = np.random.default_rng(2)
    made = [(f"s{chance.integers(12)}", "abc"[chance.integers(3)], "abcd"[chance.integers(4)], int(chance.random() < 0.3)) for _ in range(400)]
    rows = [(str(i), *[None] * 5, float(late) - 0.5, None, None, None, a, b, f"{a} → {b}") for i, (_, a, b, late) in enumerate(made)]
    rows.append(("unplaced", *[None] * 5, 9.0, None, None, None, "a", None, "a"))
    sellers = [(str(i), s) for i, (s, *_) in enumerate(made)] + [("unplaced", "s0")]
    got = fair_late_shares(spark.createDataFrame(rows, DELIVERY), spark.createDataFrame(sellers, "order_id string, main_seller_id string"))
    expected = _least_squares([(s, f"{a} → {b}", late) for s, a, b, late in made])
    assert {(r["kind"], r["name"]): r.fair_late_share for r in got.collect()} == pytest.approx(expected, rel=1e-9)


def test_no_deliveries(spark):
    none = spark.createDataFrame([], DELIVERY)
    assert delivery_by_distance(none).collect() == []
    assert fair_late_shares(none, spark.createDataFrame([], "order_id string, main_seller_id string")).collect() == []


def _exact_buyers(lines) -> dict:
    """People per scope and month, counted one by one."""
    bought = defaultdict(set)
    for person, state, month in lines:
        number = int(month[:4]) * 12 + int(month[5:]) - 1
        for scope in (("state", state), ("country", None)):
            bought[scope, number].add(person)
    months = [n for _, n in bought]
    return {
        (f"{n // 12}-{n % 12 + 1:02d}", *scope): (len(bought.get((scope, n), ())), len(set().union(*(bought.get((scope, n - k), set()) for k in range(12)))))
        for scope in {s for s, _ in bought}
        for n in range(min(months), max(months) + 1)
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_buyers_within_five_percent(spark, data_root, folder):
    src = str(data_root / folder)
    lines = jobs._sales_lines(SourceTables(spark, src)).select("customer_unique_id", "customer_state", "order_year_month")
    expected = _exact_buyers([r for r in lines.dropna(subset=["customer_unique_id", "order_year_month"]).collect()])
    got = {(r.year_month, r.scope, r.customer_state): (r.month_buyers, r.active_buyers) for r in jobs.active_buyers_by_month(spark, src).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(a - b) <= 0.05 * b for key in got for a, b in zip(got[key], expected[key], strict=True))


def test_active_buyers_across_a_gap(spark):
    rows = [("p", "a", "2021-01"), ("q", "a", "2021-01"), ("p", "b", "2022-01"), ("r", None, "2022-03"), (None, "a", "2022-03"), ("r", "a", None)]
    lines = spark.createDataFrame(rows, "customer_unique_id string, customer_state string, order_year_month string")
    got = {(r.year_month, r.scope, r.customer_state): (r.month_buyers, r.active_buyers) for r in active_buyers(buyer_sketches(lines)).collect()}
    assert got == _exact_buyers([r for r in rows if r[0] and r[2]])
