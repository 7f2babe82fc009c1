"""Loading and registration keep values in their columns, and "latest" does
not depend on the session's time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from vitrine.operators.dedupe import micros_since_epoch
from vitrine.sources.layers import LayerStore


def test_registration_follows_a_changed_type(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    store.write_and_register(spark.range(3).select(F.col("id").cast("int").alias("v")), "bronze", "retyped")
    store.write_and_register(spark.createDataFrame([("x",)], "v string"), "bronze", "retyped")
    assert [r.v for r in spark.table("bronze_retyped").collect()] == ["x"]


def test_a_held_result_survives_the_next_version(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    store.write_and_register(spark.range(3), "bronze", "held")
    held, registered = store.read("bronze", "held"), spark.table("bronze_held")
    store.write_and_register(spark.range(5), "bronze", "held")
    assert held.count() == registered.count() == 3
    assert store.read("bronze", "held").count() == spark.table("bronze_held").count() == 5


def test_an_unfinished_version_is_not_read(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    store.write(spark.range(3), "bronze", "stopped")
    with pytest.raises(Exception):
        store.write(spark.range(3).select(F.raise_error(F.lit("stopped")).alias("id")), "bronze", "stopped")
    (tmp_path / "bronze" / "stopped" / "version-99991231").mkdir()
    assert store.read("bronze", "stopped").count() == 3


def test_delta_may_change_the_schema(spark, tmp_path, monkeypatch):
    class Saved(Exception):
        pass

    def save(writer, path):
        raise Saved(path)

    options = {}
    monkeypatch.setattr(DataFrameWriter, "option", lambda writer, key, value: options.update({key: value}) or writer)
    monkeypatch.setattr(DataFrameWriter, "save", save)
    with pytest.raises(Saved, match="bronze/things$"):
        LayerStore(spark, str(tmp_path), "delta").write(spark.range(1), "bronze", "things")
    assert options == {"overwriteSchema": "true"}


def test_latest_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = spark.sql("select explode(array(timestamp_ntz'2021-03-14 02:30:00', timestamp_ntz'2021-03-14 03:10:00.5')) t")
        early, late = (r[0] for r in rows.select(micros_since_epoch("t")).collect())
        assert late - early == 2_400_500_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
