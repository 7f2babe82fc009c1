"""Shared pieces of the streaming jobs: file sources with a fixed schema,
state-store settings and idempotent micro-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the
    checkpoint) rather than on the JVM heap, so state that grows with the
    data (e.g. every distinct row ever seen) does not have to fit in memory.
    The provider is fixed per checkpoint, so set it before a query first
    starts."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files arriving in ``folder`` as a stream, read with the declared schema
    (a file source never infers one)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def overwrite_result(path: str):
    """A ``foreachBatch`` sink for complete-mode aggregates: each micro-batch
    holds the whole current result and replaces the stored table, so a batch
    replayed after a failure writes the same table again."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write
