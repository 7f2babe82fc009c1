"""The layered table store: raw (bronze), cleaned (silver) and analytical
(gold) tables kept as files under one root, and registered in the session
catalog as ``<layer>_<table>``.

Writing replaces a table's data and schema whole: the new version goes to a
folder of its own and becomes current once it is complete, so whoever reads
the table meanwhile, or still holds an earlier result, sees one whole version.
Earlier versions stay until the caller clears them. The written row count is
collected with ``DataFrame.observe`` during the write itself, so a table is
never computed a second time just to count it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold")
#: Start of the names of version folders; the time of writing follows.
VERSION = "version-"


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema.fields]


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _escape(text: str) -> str:
    """``text`` for use inside a single-quoted SQL string."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


class LayerStore:
    """Tables of every layer under ``root`` in ``fmt`` (Parquet by default)."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _hadoop(self, path: str):
        """The file system of ``path`` and the path as it takes it."""
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def names(self, layer: str, table: str) -> list[str]:
        """Names of the files and folders in a table's folder."""
        fs, folder = self._hadoop(self.path(layer, table))
        return [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []

    def touch(self, path: str) -> None:
        """Create an empty file; an existing one is an error."""
        fs, file = self._hadoop(path)
        fs.create(file, False).close()

    def location(self, layer: str, table: str) -> str:
        """The folder of the table's current version: the last one written
        completely, or the table's own folder where there are no versions."""
        for name in sorted((n for n in self.names(layer, table) if n.startswith(VERSION)), reverse=True):
            version = f"{self.path(layer, table)}/{name}"
            fs, done = self._hadoop(f"{version}/_SUCCESS")
            if fs.exists(done):
                return version
        return self.path(layer, table)

    @staticmethod
    def registered_name(layer: str, table: str) -> str:
        return f"{layer}_{table}"

    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Replace ``layer/table`` with ``df`` (data and schema); return the
        number of rows written."""
        obs = Observation(f"{layer}_{table}_rows")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer, path = observed.write.format(self.fmt), self.path(layer, table)
        if self.fmt == "delta":  # keeps versions itself, and otherwise refuses a changed schema
            writer = writer.mode("overwrite").option("overwriteSchema", "true")
        else:
            path += f"/{VERSION}{datetime.now(timezone.utc):%Y%m%d-%H%M%S-%f}-{uuid.uuid4().hex[:8]}"
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return int(obs.get["rows"])

    def read(self, layer: str, table: str, schema: StructType | None = None) -> DataFrame:
        """Scan a stored table; with ``schema`` (as written) the files'
        footers need not be read to infer it."""
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.location(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        fs, folder = self._hadoop(self.path(layer, table))
        return bool(fs.exists(folder))

    def register(self, layer: str, table: str, schema: StructType | None = None) -> str:
        """Expose the current version of ``layer/table`` in SQL as
        ``<layer>_<table>`` (no copy). A registration with the same columns is
        pointed at that version in one step; one whose columns no longer match
        is dropped and recreated. ``schema`` is the written schema, when known."""
        name = self.registered_name(layer, table)
        location = self.location(layer, table)
        schema = schema or self.read(layer, table).schema
        if self.spark.catalog.tableExists(name):
            if _columns(self.spark.table(name).schema) == _columns(schema):
                self.spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{_escape(location)}'")
                self.spark.sql(f"REFRESH TABLE {_quote(name)}")
                return name
            self.spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        self.spark.catalog.createTable(name, path=location, source=self.fmt, schema=schema)
        return name

    def write_and_register(
        self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] = ()
    ) -> int:
        rows = self.write(df, layer, table, partition_by)
        self.register(layer, table, None if partition_by else df.schema)
        return rows


def publish_views(
    spark: SparkSession, namespace: str, tables: dict[str, str]
) -> list[str]:
    """Create or replace one view per entry of ``tables`` (view name →
    registered table name) in the consumer ``namespace``; the views read the
    stored tables, nothing is copied. Returns the qualified view names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)}")
    names = []
    for view, source in tables.items():
        qualified = f"{_quote(namespace)}.{_quote(view)}"
        spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS SELECT * FROM {_quote(source)}")
        names.append(f"{namespace}.{view}")
    return names
