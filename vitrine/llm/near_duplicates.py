"""Near-duplicate documents by circulant MinHash.

Two permutations of the 64-bit integers make the whole signature: the first
scatters a document's shingles, the second is applied again and again, each
time shifted a step further around the circle, and the smallest value of each
shift is a coordinate. Documents that agree on a band of coordinates are
candidates; the Jaccard similarity of the full shingle sets decides.

Work grows with the number of documents, not of pairs: documents with equal
shingle sets are compared once, and within a bucket every member is compared
with the bucket's hub, the member that meets the most others over all bands.
Members that a hub does not link may still resemble each other. They then
differ from the hub in a common shingle, which one of them has and the hub
lacks or the other way round, and meet again by those shingles. Members in
different groups even then are compared if they share so much of what sets them
apart from the hub that they can be linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.storage import documents, stored
from vitrine.llm.words import SHINGLE_BITS, Words, lists, map_texts, mix, shingles, signed

SHINGLE_WORDS = 5
#: A pair at the lowest similarity that counts, 0.75, shares no band with
#: probability (1 - 0.75**4)**32 = 0.000005.
BANDS, BAND_ROWS = 32, 4

_STEP = np.uint64(0x9FB21C651E98DF25)


def signatures(values: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates for each set ``values[first[i]:first[i + 1]]``;
    no set may be empty."""
    scattered = mix(values)
    out = np.empty((size, len(first) - 1), np.uint64)
    for k in range(size):
        x = scattered + np.uint64(k * int(_STEP) & (1 << 64) - 1)
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        out[k] = np.minimum.reduceat(x, first[:-1])
    return out


def _profile(batch: pa.RecordBatch) -> pa.RecordBatch:
    values, first = shingles(Words.of(batch.column("text")), SHINGLE_WORDS, lower=True)
    counts = np.diff(first)
    filled = np.flatnonzero(counts)
    digest = np.zeros((2, batch.num_rows), np.uint64)
    bands = np.zeros((0, BANDS), np.uint64)
    if len(filled):
        at = np.append(first[filled], first[-1])
        for k in range(2):
            digest[k, filled] = np.add.reduceat(mix(values + np.uint64(k + 1 << 60)), at[:-1])
        rows = signatures(values, at, BANDS * BAND_ROWS).reshape(BANDS, BAND_ROWS, -1)
        bands = np.arange(BANDS, dtype=np.uint64)[:, None]
        for row in range(BAND_ROWS):
            bands = mix(bands + rows[:, row])
        bands = bands.T
    keys = lists(signed(np.ascontiguousarray(bands).reshape(-1)), np.cumsum([0, *np.where(counts, BANDS, 0)]))
    columns = [batch.column("doc_id"), pa.array(counts), *(pa.array(signed(x)) for x in digest), keys]
    return pa.record_batch(columns, ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _sets(batch: pa.RecordBatch) -> pa.RecordBatch:
    values, first = shingles(Words.of(batch.column("text")), SHINGLE_WORDS, lower=True)
    return pa.record_batch([batch.column("doc_id"), lists(signed(values), first)], ["node", "shingles"])


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    first = column.offsets.to_numpy()
    return column.values.to_numpy()[first[0] : first[-1]].astype(np.uint64), np.diff(first)


def _compare(threshold: int):
    """Pairs with both shingle sets to whether they are linked, and the
    shingles that only one of them has (twice the shingle, plus 1 for the hub's)."""

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        (own, n_own), (hub, n_hub) = (_flat(batch.column(x)) for x in ("shingles", "hub_shingles"))
        pair = np.arange(batch.num_rows, dtype=np.uint64) << np.uint64(SHINGLE_BITS + 1)
        keys = np.concatenate(
            [np.repeat(pair, n_own) | own << np.uint64(1), np.repeat(pair, n_hub) | hub << np.uint64(1) | np.uint64(1)]
        )
        keys.sort()
        same = np.append(keys[1:] ^ keys[:-1] == 1, False)  # followed by the hub's equal shingle
        both = np.bincount((keys[same] >> np.uint64(SHINGLE_BITS + 1)).astype(np.int64), minlength=batch.num_rows)
        linked = 100 * both >= threshold * (n_own + n_hub - both)
        apart = keys[~(same | np.append(False, same[:-1]))]
        first = np.searchsorted(apart, np.append(pair, np.uint64(batch.num_rows) << np.uint64(SHINGLE_BITS + 1)))
        apart = signed(apart & np.uint64((1 << SHINGLE_BITS + 1) - 1))
        columns = [batch.column("node"), batch.column("hub"), pa.array(linked), lists(apart, first)]
        return pa.record_batch(columns, ["node", "hub", "linked", "apart"])

    def run(batches):
        for batch in batches:
            sizes = _flat(batch.column("shingles"))[1] + _flat(batch.column("hub_shingles"))[1]
            ends = np.cumsum(sizes)
            row = 0
            while row < batch.num_rows:
                stop = int(np.searchsorted(ends, (ends[row - 1] if row else 0) + (1 << 18), "right"))
                stop = min(max(stop, row + 1), row + (1 << 14))
                yield compare(batch.slice(row, stop - row))
                row = stop

    return run


def _compared(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """``pairs`` (node, hub) compared on their full shingle sets."""
    hubs = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles"))
    both = pairs.join(sets, "node").join(hubs, "hub").select("node", "hub", "shingles", "hub_shingles")
    return both.mapInArrow(_compare(threshold), "node long, hub long, linked boolean, apart array<long>")


def _differences(first: DataFrame, nodes: DataFrame, threshold: int) -> DataFrame:
    """The shingles that set the members of a hub's group apart from it, where
    other members have them too: hub, shingle, linked and the ``member``.

    What two sets have apart from each other are the shingles that set only one of
    them apart from their hub. Linked sets of a and b shingles have at most
    (a + b) / 7 apart (at a threshold of 75). Unless the hub links both, they
    therefore share some of what sets them apart from it. Ordered from the rarest of
    the group on, the first that they share comes early and has most of the others
    ``behind`` it, so later ones are left out.
    """
    unsettled = first.groupBy("hub").agg(F.bool_and("linked").alias("settled")).where("not settled").select("hub")
    rows = first.join(nodes.select("node", F.col("n_shingles").alias("size")), "node").join(unsettled, "hub")
    rows = rows.select("hub", "node", "linked", "size", F.size("apart").alias("differs"), F.explode("apart").alias("shingle"))
    rows = rows.join(rows.groupBy("hub", "shingle").count().where("count > 1"), ["hub", "shingle"])
    # Shingles that no other member has come first; they are not among these rows.
    own = Window.partitionBy("hub", "node")
    behind = F.count("*").over(own) - F.row_number().over(own.orderBy("count", "shingle")) + 1
    rows = rows.withColumn("behind", behind)
    rows = rows.where((F.col("differs") - F.col("behind")) * threshold <= F.col("size") * (100 - threshold))
    return stored(rows.select("hub", "shingle", "linked", F.struct("node", "size", "differs", "behind").alias("member")), "differences")


def _within_reach(threshold: int) -> Column:
    """Whether ``member`` and ``other`` can be linked, if a shingle that both have is their first in common."""
    apart = F.expr("member.differs + other.differs - 2 * least(member.behind, other.behind)")
    return apart * (100 + threshold) <= F.expr("member.size + other.size") * (100 - threshold)


def _unmet(differences: DataFrame, grouped: DataFrame, threshold: int) -> DataFrame:
    """Pairs (node, hub) of a hub's group that can be linked although they are in
    different components."""
    rows = differences.join(grouped.select(F.col("node").alias("member_node"), "component"), F.col("member.node") == F.col("member_node"))
    mixed = rows.groupBy("hub", "shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rows = rows.join(mixed.where("low < high"), ["hub", "shingle"]).select("hub", "shingle", "member", "component")
    others = rows.select("hub", "shingle", F.col("member").alias("other"), F.col("component").alias("other_component"))
    pairs = rows.join(others, ["hub", "shingle"]).where("component != other_component and member.node < other.node")
    return pairs.where(_within_reach(threshold)).selectExpr("member.node AS node", "other.node AS hub").distinct()


def near_duplicates(docs: DataFrame, threshold: int = 75) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_shingles``, the number of
    distinct five-word shingles, ``component_id``, the smallest id reachable
    over links, and ``kept``, true for that document.

    Two documents are linked if their shingle sets, of words with A-Z
    lower-cased, have at least ``threshold`` percent in common. A text of
    fewer than five words has its whole word sequence as its only shingle; a
    null text or one without words is linked with nothing and kept. Rows that
    repeat an id count as one document. A row without an id is kept unless it
    resembles a document that has one. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    profile = stored(map_texts(texts, _profile, schema), "profile")

    # One node for each distinct shingle set: its smallest document.
    key = ["set_a", "set_b", "n_shingles"]
    nodes = profile.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    nodes = stored(nodes.where("node is not null"), "nodes")

    rows = nodes.select("node", F.explode("bands").alias("bucket"))
    crowds = rows.groupBy("bucket").count().where("count > 1")
    rows = stored(rows.join(crowds, "bucket"), "buckets")
    meets = rows.groupBy("node").agg(F.sum("count").alias("meets"))
    hubs = rows.join(meets, "node").groupBy("bucket").agg(F.max_by("node", F.struct("meets", -F.col("node"))).alias("hub"))
    pairs = stored(rows.join(hubs, "bucket").where("node != hub").select("node", "hub").distinct(), "pairs")

    involved = rows.select(F.col("node").alias("doc_id")).distinct()
    sets = map_texts(texts.join(involved, "doc_id", "left_semi"), _sets, "node long, shingles array<long>")
    sets = stored(sets.dropDuplicates(["node"]), "sets")
    first = stored(_compared(pairs, sets, threshold), "compared")

    # Members that share a difference from the hub meet the smallest that have it.
    differences = _differences(first, nodes, threshold)
    groups = differences.groupBy("hub", "shingle").agg(
        F.array(*(f(F.when(F.col("linked"), F.col("member"))) for f in (F.min, F.max)), F.min("member")).alias("next"),
        F.bool_and("linked").alias("settled"),
    )
    again = differences.join(groups.where("not settled"), ["hub", "shingle"]).select("member", F.explode("next").alias("other"))
    again = again.where("member.node != other.node").where(_within_reach(threshold)).selectExpr("member.node AS node", "other.node AS hub")
    again = stored(again.distinct().join(pairs, ["node", "hub"], "left_anti"), "pairs")
    second = _compared(again, sets, threshold)

    links = first.union(second).where("linked").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    components = connected_components(links)
    grouped = nodes.join(components, "node", "left").select("node", *key, F.coalesce("component", "node").alias("component"))
    grouped = stored(grouped, "grouped")

    known = pairs.union(again)
    unmet = _unmet(differences, grouped, threshold).join(known.union(known.select("hub", "node")), ["node", "hub"], "left_anti")
    last = _compared(unmet, sets, threshold)
    joined = last.where("linked").select("node", "hub")
    for end, name in (("node", "a"), ("hub", "b")):
        joined = joined.join(grouped.select(F.col("node").alias(end), F.col("component").alias(name)), end)
    merged = connected_components(joined.select("a", "b")).select(F.col("node").alias("component"), F.col("component").alias("into"))
    named = grouped.join(merged, "component", "left").select(*key, F.coalesce("into", "component").alias("component_id"))
    return (
        profile.drop("bands")
        .join(named, key, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"),
        )
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(documents(spark, source_dir))
