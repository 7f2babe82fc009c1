"""Intermediate tables of the text operators.

They are written under the shared folder that ``spark.checkpoint.dir`` names
and read back, which cuts the lineage: an executor lost later costs only the
reading. The folders stay for the caller to clear with the checkpoints.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import shared_dir


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name in the shared folder."""
    return f"{shared_dir(spark)}/text-runs/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a folder of its own and read it back."""
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of source tables."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
