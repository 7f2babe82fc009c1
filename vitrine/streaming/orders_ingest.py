"""Stream order header files into the raw layer, quarantining invalid rows.

Each micro-batch is validated once and split into valid rows (appended to
the raw table unchanged) and invalid rows (written to a quarantine table
with the reason). Both writes replace the micro-batch's own partition
(``_batch_id``), so a batch replayed after a failure overwrites what it
wrote before instead of appending it twice; the checkpoint records which
files each batch consumed, so a restart resumes without loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions import normalize_status
from vitrine.schemas import ORDER_HEADERS
from vitrine.streaming.common import file_stream

KNOWN_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)


def rejection_reason(status_col: str = "order_status") -> Column:
    """Why an order header row is invalid, or NULL when it is valid."""
    status = normalize_status(status_col)
    return (
        F.when(F.col("order_id").isNull(), "missing order_id")
        .when(F.col("order_purchase_timestamp").isNull(), "missing purchase timestamp")
        .when(status.isNull(), "missing status")
        .when(~status.isin(*KNOWN_STATUSES), "unknown status")
    )


def _write_batch(valid_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reason", rejection_reason()).withColumn(
            "_batch_id", F.lit(batch_id).cast("long")
        )
        checked.persist()
        try:
            for path, rows in (
                (valid_path, checked.where(F.col("reason").isNull()).drop("reason")),
                (quarantine_path, checked.where(F.col("reason").isNotNull())),
            ):
                (
                    rows.write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("_batch_id")
                    .parquet(path)
                )
        finally:
            checked.unpersist()

    return write


def start_orders_ingest(
    spark: SparkSession,
    input_dir: str,
    valid_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest over files in ``input_dir``. With ``available_now``
    the query processes every file present and stops; otherwise it keeps
    running and picks up new files as they land."""
    stream = file_stream(spark, input_dir, ORDER_HEADERS.schema, max_files_per_trigger=max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(_write_batch(valid_path, quarantine_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The ingested rows, source columns only."""
    return spark.read.parquet(path).select(*ORDER_HEADERS.columns)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows: source columns and the reason."""
    return spark.read.parquet(path).select(*ORDER_HEADERS.columns, "reason")
