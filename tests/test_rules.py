"""Column rules at every threshold and NULL branch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrine.functions import (
    clean_text,
    delay_bucket,
    delivery_route,
    elapsed,
    has_comment,
    normalize_city,
    normalize_state,
    normalize_status,
    normalize_zip,
    nps_category,
    nps_contribution,
    review_sentiment,
    safe_share,
    seller_tier,
    year_month,
)


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_delay_bucket_edges(spark):
    values = [-7.0, -6.9, 0.0, 0.01, 3.0, 3.25, 7.0, 7.01, None]
    got = one_col(spark, values, "double", delay_bucket)
    assert got == [
        "7+ dias adiantado",
        "no prazo",
        "no prazo",
        "até 3 dias de atraso",
        "até 3 dias de atraso",
        "4 a 7 dias de atraso",
        "4 a 7 dias de atraso",
        "mais de 7 dias de atraso",
        "mais de 7 dias de atraso",
    ]


def test_scores_sentiment_and_nps(spark):
    values = [5, 4, 3, 2, None]
    assert one_col(spark, values, "smallint", review_sentiment) == [
        "positive",
        "positive",
        "neutral",
        "negative",
        "negative",
    ]
    cats = one_col(spark, values, "smallint", nps_category)
    assert cats == ["promoter", "passive", "detractor", "detractor", "detractor"]
    contrib = one_col(spark, values, "smallint", lambda c: nps_contribution(nps_category(c)))
    assert contrib == [100, 0, -100, -100, -100]


def test_seller_tiers(spark):
    rows = [(4.5, 0.9), (4.5, 0.89), (4.0, 0.75), (5.0, None), (3.0, 0.0), (2.99, 1.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "s double, r double")
    got = [r[0] for r in df.select(seller_tier("s", "r")).collect()]
    assert got == ["Excelente", "Bom", "Bom", "Regular", "Regular", "Crítico", "Crítico"]


def test_freight_share(spark):
    df = spark.createDataFrame(
        [(90.0, 10.0), (10.0, 0.0), (0.0, 0.0), (None, 5.0)], "p double, f double"
    )
    got = [r[0] for r in df.select(safe_share(F.col("f"), F.col("p") + F.col("f"))).collect()]
    assert got == [pytest.approx(0.1), 0.0, 0.0, 0.0]


def test_route_and_comment(spark):
    df = spark.createDataFrame([("SP", "RJ"), (None, "RJ"), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(delivery_route("a", "b")).collect()] == ["SP → RJ", "RJ", ""]
    assert one_col(spark, [None, "  ", "ok", "nan"], "string", has_comment) == [False, False, True, True]


def test_address_normalisation(spark):
    assert one_col(spark, ["123", "1234567", "01037", None], "string", normalize_zip) == [
        "00123",
        "12345",
        "01037",
        None,
    ]
    assert one_col(spark, [" sp", "rj ", None], "string", normalize_state) == ["SP", "RJ", None]
    assert one_col(spark, [" sao JOAO ", "são paulo"], "string", normalize_city) == [
        "Sao Joao",
        "São Paulo",
    ]
    assert one_col(spark, [" DELIVERED ", "Shipped"], "string", normalize_status) == [
        "delivered",
        "shipped",
    ]


def test_clean_text(spark):
    # Made-up loaded values: padded, tab-padded, placeholder, padded placeholder.
    got = one_col(spark, [" a ", "\tb\n", "nan", " nan ", "NaN", ""], "string", clean_text)
    assert got == ["a", "b", None, None, "NaN", ""]


def test_durations_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql(
            "SELECT timestamp_ntz'2021-03-14 01:00:00' AS a, timestamp_ntz'2021-03-15 04:00:00' AS b"
        )
        row = df.select(elapsed("a", "b", "hours"), elapsed("b", "a", "days"), year_month("a")).first()
        assert row[0] == 27.0
        assert row[1] == pytest.approx(-27 / 24)
        assert row[2] == "2021-03"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_queries_do_not_depend_on_session_zone(spark, data_root):
    from tests.oracle import assert_matches
    from vitrine import jobs
    from vitrine.plans import gold_sql, silver_sql

    before = spark.conf.get("spark.sql.session.timeZone")
    folder = data_root / "odd"
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert_matches(jobs.fact_orders(spark, str(folder)), silver_sql.FACT_ORDERS_SQL, folder)
        assert_matches(jobs.mart_delivery(spark, str(folder)), gold_sql.MART_DELIVERY_SQL, folder)
        assert_matches(jobs.fact_reviews(spark, str(folder)), silver_sql.FACT_REVIEWS_SQL, folder)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
