"""CSV loading into a database, JDBC round trips, the layer store and SQL
registration. CSV contents here are made up for the tests."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tests.rows import table
from vitrine import schemas
from vitrine.plans import refresh
from vitrine.sources.layers import LayerStore

REVIEWS_CSV = (
    "review_id,order_id,review_score,review_comment_title,review_comment_message,"
    "review_creation_date,review_answer_timestamp\n"
    'r1,o1,5,nan,"linha um\nlinha ""dois""",2022-01-01 00:00:00,2022-01-02 10:00:00\n'
    "r2,o2,3, ok ,  padded  ,2022-01-03 00:00:00,\n"
)
CUSTOMERS_CSV = (
    "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
    "c1,p1,01001, sao paulo ,SP\n"
    "c2,p2,nan,nan,RJ\n"
)


def _write(folder: Path, name: str, text: str) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{name}.csv").write_text(text, encoding="utf-8")


def test_layer_store_replaces_schema_and_registration(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "warehouse"))
    one = spark.createDataFrame([(1, "a")], "k int, v string")
    assert store.write_and_register(one, "bronze", "things") == 1
    assert spark.table("bronze_things").columns == ["k", "v"]
    two = spark.createDataFrame([(1, "a", 2.0), (2, "b", 3.0)], "k int, v string, w double")
    assert store.write_and_register(two, "bronze", "things") == 2
    assert spark.table("bronze_things").columns == ["k", "v", "w"]
    assert spark.table("bronze_things").count() == 2
    report = refresh.register_tables(store, [("bronze", "things")]).collect()
    assert [(r["registered_name"], r["row_count"]) for r in report] == [("bronze_things", 2)]


def test_bronze_snapshot_continues_past_failures(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "warehouse"))
    good = table(spark, "sellers", [{"seller_id": "s1"}, {"seller_id": "s1"}])
    bad = spark.createDataFrame([(1,)], "x int").select(F.raise_error(F.lit("source unavailable")).alias("boom"))
    runs = refresh.bronze_snapshot({"sellers": good, "broken": bad}, store, fail=False)
    status = {r.table: (r.ok, r.rows) for r in runs}
    assert status == {"sellers": (True, 2), "broken": (False, 0)}
    stored = store.read("bronze", "sellers")
    assert stored.count() == 2
    assert stored.select("_bronze_source").distinct().first()[0] == "source.sellers"
    assert stored.select("_bronze_batch_id").distinct().count() == 1
    try:
        refresh.bronze_snapshot({"sellers": good, "broken": bad}, store)
    except refresh.LayerFailed as exc:
        assert exc.layer == "bronze"
    else:
        raise AssertionError("a failed table must fail the run")


def test_refresh_gates_later_layers(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "warehouse"))
    tables = {t.name: table(spark, t.name, []) for t in schemas.SOURCE_TABLES}
    tables["order_reviews"] = spark.createDataFrame([(1,)], "x int").select(
        F.raise_error(F.lit("source unavailable")).alias("review_id")
    )
    try:
        refresh.refresh_all(tables, store)
    except refresh.LayerFailed as exc:
        assert exc.layer == "bronze"
    else:
        raise AssertionError("refresh must stop at the failed layer")
    assert not store.exists("silver", "fact_orders")
