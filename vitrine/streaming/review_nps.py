"""Streaming NPS per review month over reviews as they arrive.

Exact repeated rows count once however far apart they arrive, and no row is
dropped for being late, so the de-duplication state keeps every distinct
row: there is no watermark to expire it. The state lives in RocksDB (see
``use_disk_state``) so it can outgrow executor memory, and the running
aggregate is a complete-mode result of one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.classify import ratio
from vitrine.schemas import ORDER_REVIEWS
from vitrine.streaming.common import file_stream, overwrite_result, use_disk_state


def nps_by_review_month(reviews: DataFrame) -> DataFrame:
    """Distinct review rows per review month with class counts and NPS; works
    on a stream or a static frame."""
    distinct_rows = reviews.dropDuplicates(reviews.columns)
    s = F.col("review_score")
    counts = distinct_rows.groupBy(F.date_format("review_creation_date", "yyyy-MM").alias("review_month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(s == 5).alias("promoters"),
        F.count_if(s == 4).alias("passives"),
        (F.count(F.lit(1)) - F.count_if(s.isin(4, 5))).alias("detractors"),
    )
    return counts.withColumn(
        "nps", ratio(F.lit(100.0) * (F.col("promoters") - F.col("detractors")), "reviews")
    )


def start_review_nps(
    spark: SparkSession,
    input_dir: str,
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    use_disk_state(spark)
    stream = file_stream(spark, input_dir, ORDER_REVIEWS.schema, max_files_per_trigger=max_files_per_trigger)
    writer = (
        nps_by_review_month(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(overwrite_result(result_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
