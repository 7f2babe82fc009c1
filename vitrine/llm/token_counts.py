"""Token counts from a cache keyed by content and tokenizer.

A text's digest and the tokenizer's digest name a stored count. Only distinct
texts without one are encoded, and their counts are appended, so a corpus that
grows by a tenth costs a tenth.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.storage import documents, stored
from vitrine.llm.tokens import TokenizerFile
from vitrine.llm.words import map_texts
from vitrine.session import warehouse_root

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


def read_cache(spark: SparkSession, cache_dir: str) -> DataFrame:
    """Stored counts: content digest, tokenizer digest, number of tokens."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(cache_dir)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_bytes`` in UTF-8 and
    ``n_tokens``, without added special tokens and never truncated.

    A null text counts as an empty one: that is all a text is normalised by,
    as any other change could change its tokens. Rows that repeat an id or a
    text each get their count; other columns are ignored. Counts that
    ``cache_dir`` lacks are appended to it.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile(tokenizer_path)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content"))
    keyed = stored(texts.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")), "contents")

    def counts(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, first = tokenizer.encoder()(batch.column("text"))
        return pa.record_batch([batch.column("content"), pa.array(np.diff(first))], ["content", "n_tokens"])

    def known() -> DataFrame:
        cache = read_cache(spark, cache_dir).where(F.col("tokenizer") == tokenizer.digest)
        return cache.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    misses = texts.select("content", "text").dropDuplicates(["content"]).join(known(), "content", "left_anti")
    fresh = map_texts(misses, counts, "content binary, n_tokens long")
    fresh.select("content", F.lit(tokenizer.digest).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_dir)
    return keyed.join(known(), "content").select("doc_id", "n_bytes", "n_tokens")


def token_budget(
    spark: SparkSession, source_dir: str, tokenizer_path: str | None = None, limit: int = 1024
) -> DataFrame:
    """Tokens of every document and whether they exceed ``limit``. Counts are
    kept with the other tables built from ``source_dir``."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cache_dir = f"{warehouse_root(spark, source_dir)}/token-counts"
    counted = count_tokens(documents(spark, source_dir), tokenizer_path, cache_dir)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
