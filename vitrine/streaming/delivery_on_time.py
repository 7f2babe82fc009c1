"""Streaming daily delivery performance over order headers as they arrive.

Per purchase day: valid deliveries, on-time deliveries, deliveries without
an estimate, and the on-time rate. Late rows are never dropped (no
watermark); the state is one row of counters per purchase day, so it grows
with the calendar, not with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions import elapsed_seconds, normalize_status
from vitrine.functions.classify import ratio
from vitrine.schemas import ORDER_HEADERS
from vitrine.streaming.common import file_stream, overwrite_result, use_disk_state


def daily_on_time(orders: DataFrame) -> DataFrame:
    """Valid deliveries (status delivered, delivery not before purchase) per
    purchase day; works on a stream or a static frame."""
    delivered = F.col("order_delivered_customer_date")
    purchase = F.col("order_purchase_timestamp")
    valid = orders.where(
        (normalize_status("order_status") == "delivered")
        & delivered.isNotNull()
        & (delivered >= purchase)
    )
    late_by = elapsed_seconds("order_estimated_delivery_date", "order_delivered_customer_date")
    counts = valid.groupBy(F.to_date(purchase).alias("purchase_day")).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(late_by <= 0).alias("on_time"),
        F.count_if(F.col("order_estimated_delivery_date").isNull()).alias("unknown"),
    )
    return counts.withColumn(
        "on_time_rate", ratio("on_time", F.col("delivered") - F.col("unknown"))
    )


def start_delivery_on_time(
    spark: SparkSession,
    input_dir: str,
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    use_disk_state(spark)
    stream = file_stream(spark, input_dir, ORDER_HEADERS.schema, max_files_per_trigger=max_files_per_trigger)
    writer = (
        daily_on_time(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(overwrite_result(result_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
