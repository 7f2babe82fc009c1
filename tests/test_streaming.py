"""Streaming jobs over files landing in a folder, with a stop and restart
between the two waves of files."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.sources.tables import SourceTables
from vitrine.streaming.delivery_on_time import daily_on_time, start_delivery_on_time
from vitrine.streaming.orders_ingest import read_ingested, read_quarantine, rejection_reason, start_orders_ingest
from vitrine.streaming.review_nps import nps_by_review_month, start_review_nps


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _two_waves(df, ts):
    early = F.coalesce(F.col(ts) < F.lit("2022-06-01"), F.lit(False))
    return df.where(early), df.where(~early)


def _run(start):
    q = start()
    q.awaitTermination()
    assert q.exception() is None


def test_orders_ingest_valid_plus_quarantine_is_input(spark, tmp_path, data_root):
    orders = SourceTables(spark, str(data_root / "odd")).order_headers
    incoming, valid, bad, cp = (str(tmp_path / n) for n in ("in", "valid", "bad", "cp"))
    for wave in _two_waves(orders, "order_purchase_timestamp"):
        wave.repartition(3).write.mode("append").parquet(incoming)
        _run(lambda: start_orders_ingest(spark, incoming, valid, bad, cp, max_files_per_trigger=2))
    got = read_ingested(spark, valid)
    quarantined = read_quarantine(spark, bad)
    assert _same(got, orders.where(rejection_reason().isNull()))
    assert _same(got.unionByName(quarantined.select(*orders.columns)), orders)
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    # Restarting with nothing new changes nothing.
    _run(lambda: start_orders_ingest(spark, incoming, valid, bad, cp))
    assert read_ingested(spark, valid).count() == got.count()


def test_review_nps_counts_repeats_once_across_waves(spark, tmp_path, data_root):
    reviews = SourceTables(spark, str(data_root / "odd")).order_reviews
    incoming, result, cp = (str(tmp_path / n) for n in ("in", "out", "cp"))
    first, second = _two_waves(reviews, "review_creation_date")
    # Every row of the first wave arrives again with the second.
    for wave in (first, second.unionByName(first)):
        wave.repartition(3).write.mode("append").parquet(incoming)
        _run(lambda: start_review_nps(spark, incoming, result, cp, max_files_per_trigger=2))
    got = spark.read.parquet(result)
    assert _same(got, nps_by_review_month(reviews).select(*got.columns))


def test_delivery_on_time_stream_matches_batch(spark, tmp_path, data_root):
    orders = SourceTables(spark, str(data_root / "odd")).order_headers
    incoming, result, cp = (str(tmp_path / n) for n in ("in", "out", "cp"))
    for wave in _two_waves(orders, "order_purchase_timestamp"):
        wave.repartition(2).write.mode("append").parquet(incoming)
        _run(lambda: start_delivery_on_time(spark, incoming, result, cp))
    got = spark.read.parquet(result)
    assert _same(got, daily_on_time(orders).select(*got.columns))
