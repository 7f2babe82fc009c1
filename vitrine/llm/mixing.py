"""Mixing sources to target weights by a multivariate-hypergeometric tree.

Each source is dealt into blocks of documents by a hash of their ids. How many
of its blocks the mix takes is fixed first, then a tree splits these quotas
among the output shards: at every node a multivariate hypergeometric draw says
how many blocks of each source go left. Every quota is met exactly, yet each
shard is a fair sample of the mix. The blocks come from one random order per
source, disjoint between shards, and rows are shuffled inside their shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.storage import documents, stored
from vitrine.llm.words import Words, map_texts

#: Blocks of a source. The plan has at most so many rows for each source.
BLOCKS = 1024
#: A plan of up to so many rows, a few megabytes, is sent to every task; a longer one is joined.
SENT_ROWS = 50_000
#: Most times that a document may occur in the mix.
MAX_REPEATS = 3

Weights = Callable[[int], float]


def cycling_weights(place: int) -> float:
    """1, 2, 3, 1, 2, 3, ... for sources in order of name."""
    return place % 3 + 1


def target_sizes(sizes: list[int], weights: list[float]) -> list[float]:
    """Share the sum of ``sizes`` by weight; no target exceeds
    ``MAX_REPEATS`` times its size, and what it would have had beyond that is
    shared among the others."""
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > MAX_REPEATS * sizes[i]}
        for i in full or open_:
            targets[i] = float(MAX_REPEATS * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def draw_blocks(sizes: dict[int, int], target: float, rng: np.random.Generator) -> list[int]:
    """Blocks (with their sizes) in the random order in which the mix takes
    them, repeats included, so that their sizes add up to about ``target``."""
    total = sum(sizes.values())
    if not total:
        return []
    whole = min(MAX_REPEATS, int(target / total + 1e-9))
    drawn = [int(b) for _ in range(whole) for b in rng.permutation(sorted(sizes))]
    left = target - whole * total
    for block in rng.permutation(sorted(sizes)) if whole < MAX_REPEATS else ():
        if 0 < sizes[block] <= left:
            drawn.append(int(block))
            left -= sizes[block]
    return drawn


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many blocks of each source each shard gets (shards x sources)."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    some = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(some, left, rng), split_quotas(quotas - some, shards - left, rng)])


def _sizes(batch: pa.RecordBatch) -> pa.RecordBatch:
    counts = pa.array(Words.of(batch.column("text")).counts)
    return pa.record_batch([batch.column("doc_id"), batch.column("source"), counts], ["doc_id", "source", "size"])


def _block(seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")


def plan_mix(sizes: DataFrame, shards: int, weights: Weights = cycling_weights, seed: int = 0) -> DataFrame:
    """``sizes`` (doc_id, source, size) to one row per source and block:
    ``source_size``, ``target`` and ``shards``, the shards that take the block.

    The driver sees the size of every block, at most ``BLOCKS`` for a source
    however many documents it has.
    """
    blocks: dict[str | None, dict[int, int]] = defaultdict(dict)
    for source, block, size in sizes.groupBy("source", _block(seed).alias("block")).agg(F.sum("size")).collect():
        blocks[source][block] = size
    names = sorted(blocks, key=lambda name: (name is None, name or ""))
    totals = [sum(blocks[name].values()) for name in names]
    targets = target_sizes(totals, [weights(place) for place in range(len(names))])
    rng = np.random.default_rng(seed)
    drawn = [draw_blocks(blocks[name], target, rng) for name, target in zip(names, targets, strict=True)]
    quotas = split_quotas(np.array([len(x) for x in drawn], np.int64), shards, rng) if names else []
    taken: dict[tuple[int, int], list[int]] = defaultdict(list)
    first = np.zeros(len(names), np.int64)
    for shard, counts in enumerate(quotas):
        for source, count in enumerate(counts):
            for block in drawn[source][first[source] : first[source] + count]:
                taken[source, block].append(shard)
        first += counts
    rows = [
        (name, block, totals[source], targets[source], taken[source, block])
        for source, name in enumerate(names)
        for block in sorted(blocks[name])
    ]
    schema = "source string, block int, source_size long, target double, shards array<int>"
    plan = sizes.sparkSession.createDataFrame(rows, schema)
    return F.broadcast(plan) if len(rows) <= SENT_ROWS else plan


def _with_plan(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    plan = plan.withColumnsRenamed({"source": "plan_source", "block": "plan_block"})
    same = F.col("source").eqNullSafe(F.col("plan_source")) & (_block(seed) == F.col("plan_block"))
    return rows.join(plan, same).drop("plan_source", "plan_block")


def mix_quotas(docs: DataFrame, shards: int = 16, weights: Weights = cycling_weights, seed: int = 0) -> DataFrame:
    """Per row of ``docs`` (doc_id, source, text): ``size`` in words,
    ``source_size``, its source's ``target``, ``shards``, one entry for each
    time that the mix takes the document, and ``taken``, the words of those.

    Sources without a name are one source, the last. Null texts have no words
    and are taken only with whole passes over their source. Rows that repeat
    an id are taken together. The same rows give the same mix.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    sizes = stored(map_texts(rows, _sizes, "doc_id long, source string, size long"), "sizes")
    quotas = _with_plan(sizes, plan_mix(sizes, shards, weights, seed), seed)
    return quotas.withColumn("taken", F.size("shards") * F.col("size"))


def mix_sources(docs: DataFrame, shards: int = 16, weights: Weights = cycling_weights, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, repeated as
    often as taken, shard after shard and shuffled in each.

    A shard is a range of the output, not a task: Spark cuts the ranges into
    as many partitions as it shuffles with, so a shard may grow with the
    corpus. Accepts what ``mix_quotas`` accepts.
    """
    key = [F.col("doc_id").cast("long"), F.col("source").cast("string")]
    sizes = stored(map_texts(docs.select(*key, "text"), _sizes, "doc_id long, source string, size long"), "sizes")
    plan = plan_mix(sizes, shards, weights, seed).select("source", "block", "shards")
    # The columns travel as one, so that none can clash with the plan's.
    rows = docs.select(*key, F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"))
    taken = _with_plan(rows, plan, seed).select("doc_id", "row", F.posexplode("shards").alias("repeat", "shard"))
    order = ["shard", F.xxhash64("doc_id", "repeat", F.lit(seed + 1))]
    return taken.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the mix of all documents, and count the words that it holds of each."""
    docs = documents(spark, source_dir)
    mix = stored(mix_sources(docs), "mix")
    repeats = mix.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.count("*").alias("repeats"))
    planned = mix_quotas(docs).drop("taken").join(repeats, "doc_id", "left")
    taken = F.coalesce("repeats", F.lit(0)) * F.col("size")
    return planned.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
