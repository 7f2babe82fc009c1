"""Tables kept current by key from batches of changed rows."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.sources.layers import LayerStore


class KeyedTable:
    """A stored table with one current row per ``key``.

    Merging a batch writes that batch and nothing else, so a day's work depends
    on the day's rows and not on the table. Readers take for every key the row
    with the highest ``version``, among equal ones that of the last merge; batches
    may therefore come late, in any order and repeatedly. After ``compact_after``
    batches the current rows are written as a new base that replaces them.

    ``deleted`` names a boolean column: a key whose current row has it set is
    hidden, but its row is kept, so that older versions cannot bring it back.

    A base or batch counts from its commit on, an empty file made once its rows are
    written. What a stopped run leaves without a commit is never read. One run may
    merge at a time. Columns must have an order (no maps), and none may be named
    ``_merge``.
    """

    def __init__(
        self,
        store: LayerStore,
        layer: str,
        name: str,
        key: Sequence[str],
        version: str | None = None,
        deleted: str | None = None,
        compact_after: int = 32,
    ):
        self.store, self.layer, self.name = store, layer, name
        self.key, self.version, self.deleted = list(key), version, deleted
        self.compact_after = compact_after

    def commits(self) -> list[tuple[int, str, str]]:
        """Number, kind and folder of the last base and the batches after it."""
        names = [name.split("@") for name in self.store.names(self.layer, f"_commits/{self.name}")]
        every = sorted((int(number), kind, folder) for number, kind, folder in names)
        base = max((commit for commit in every if commit[1] == "base"), default=None)
        batches = [commit for commit in every if commit[1] == "merge" and (base is None or commit[0] > base[0])]
        return ([base] if base else []) + batches

    def _write(self, rows: DataFrame, number: int, kind: str) -> None:
        folder = uuid.uuid4().hex
        rows.write.parquet(f"{self.store.path(self.layer, self.name)}/{folder}")
        self.store.touch(f"{self.store.path(self.layer, f'_commits/{self.name}')}/{number:09d}@{kind}@{folder}")

    def merge(self, batch: DataFrame) -> None:
        """Add a batch of whole rows, new or changed."""
        commits = self.commits()
        number = commits[-1][0] + 1 if commits else 1
        self._write(batch.withColumn("_merge", F.lit(number)), number, "merge")
        if sum(kind == "merge" for _, kind, _ in commits) + 1 >= self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a new base."""
        self._write(self._current(), self.commits()[-1][0], "base")

    def _current(self) -> DataFrame:
        """The current row of every key, deleted ones included."""
        commits = self.commits()
        if not commits:
            raise ValueError(f"nothing was merged into {self.layer}.{self.name} yet")
        path = self.store.path(self.layer, self.name)
        rows = self.store.spark.read.parquet(*[f"{path}/{folder}" for _, _, folder in commits])
        if [kind for _, kind, _ in commits] == ["base"]:
            return rows
        first = [self.version] if self.version else []
        rest = [c for c in rows.columns if c not in (*self.key, *first, "_merge")]
        last = F.max(F.struct(*first, "_merge", *rest)).alias("_row")
        return rows.groupBy(*self.key).agg(last).select(*self.key, "_row.*").select(*rows.columns)

    def read(self) -> DataFrame:
        rows = self._current()
        if self.deleted:
            rows = rows.where(~F.coalesce(self.deleted, F.lit(False)))
        return rows.drop("_merge")
