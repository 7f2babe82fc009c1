"""Keyed tables: versions out of order, deletions, repeated batches and stops."""

from __future__ import annotations

import pytest

from vitrine.sources.keyed import KeyedTable
from vitrine.sources.layers import LayerStore

SCHEMA = "id string, version int, gone boolean, value string"
#: Made-up batches: a late older version, a deletion before its rows, a key without a name.
BATCHES = [
    [("a", 1, False, "old"), ("b", 2, False, "new"), ("c", 3, True, None)],
    [("b", 1, False, "late"), ("a", 2, None, "new"), (None, 1, False, "x")],
    [("c", 1, False, "back?"), ("d", 1, False, "only")],
]
CURRENT = [(None, "x"), ("a", "new"), ("b", "new"), ("d", "only")]


def _rows(table: KeyedTable) -> list[tuple]:
    return sorted(((r.id, r.value) for r in table.read().collect()), key=lambda r: r[0] or "")


@pytest.mark.parametrize("compact_after", [1, 2, 100])
def test_the_highest_version_wins_in_any_order(spark, tmp_path, compact_after):
    for turn, order in enumerate(([0, 1, 2], [2, 1, 0, 2, 1], [1, 1, 0, 2])):
        store = LayerStore(spark, str(tmp_path / str(turn)))
        table = KeyedTable(store, "silver", "t", ["id"], "version", "gone", compact_after)
        for i in order:
            table.merge(spark.createDataFrame(BATCHES[i], SCHEMA))
        assert _rows(table) == CURRENT
        assert table.read().columns == ["id", "version", "gone", "value"]


def test_a_merge_writes_only_its_batch(spark, tmp_path):
    table = KeyedTable(LayerStore(spark, str(tmp_path)), "silver", "t", ["id"])
    with pytest.raises(ValueError, match="nothing was merged"):
        table.read()
    table.merge(spark.range(1000).selectExpr("string(id) AS id", "1 AS value"))
    first = {f: f.stat().st_mtime_ns for f in (tmp_path / "silver" / "t").rglob("*.parquet")}
    table.merge(spark.createDataFrame([("7", 2)], "id string, value int"))
    later = {f: f.stat().st_mtime_ns for f in (tmp_path / "silver" / "t").rglob("*.parquet")}
    assert first.items() <= later.items()
    assert sum(spark.read.parquet(str(f)).count() for f in later.keys() - first.keys()) == 1
    assert table.read().where("value = 2").count() == 1 and table.read().count() == 1000


def test_a_batch_without_a_commit_is_not_read(spark, tmp_path, monkeypatch):
    store = LayerStore(spark, str(tmp_path))
    table = KeyedTable(store, "silver", "t", ["id"])
    table.merge(spark.createDataFrame([("a", 1)], "id string, value int"))

    def stop(path):
        raise InterruptedError

    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(store, "touch", stop)
        table.merge(spark.createDataFrame([("a", 2)], "id string, value int"))
    assert [r.value for r in table.read().collect()] == [1]
    table.merge(spark.createDataFrame([("a", 3)], "id string, value int"))
    assert [r.value for r in table.read().collect()] == [3]
