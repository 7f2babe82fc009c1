"""The trie of conversation prefixes: what many conversations share from their start.

Every distinct sequence of first turns is a node. A turn is two 64-bit hashes of
its depth, role and text, and a prefix is their exclusive or, so prefixes come out
of Spark's windows in runs of 4,096 turns, however long a conversation is.

Sums over subtrees are built in shards. Each node's weight belongs to one of its
members, the smallest id, so conversations can be dealt out at will. A shard gives
its distinct prefixes the slots of a minimal perfect hash, scatters the weights
into flat arrays and passes them on from each slot to its parent's, deepest first.
Spark adds up what the shards say about the same prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.storage import stored
from vitrine.llm.words import mix

#: Turns of a conversation that are handled together, and turns in a shard.
RUN_BITS, SHARD_TURNS = 12, 1 << 17
#: Conversation ids that are written out in one string.
LIST_BITS = 12

_TASK_BITS = 33  # F.monotonically_increasing_id() counts within a task below these


def numbered(rows: DataFrame, group: str, order: list) -> DataFrame:
    """``rows`` with ``position``, counted from 0 within ``group`` in the given
    order. All rows are sorted across tasks, so a group may be of any size."""
    rows = stored(rows.orderBy(group, *order).withColumn("place", F.monotonically_increasing_id()), "ordered")
    task = F.shiftright("place", _TASK_BITS)
    # One row a task.
    tasks = rows.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    index = F.col("place") - F.shiftleft("task", _TASK_BITS) + F.col("before")
    rows = rows.withColumn("task", task).join(tasks, "task").withColumn("place", index).drop("task", "before")
    first = rows.groupBy(group).agg(F.min("place").alias("first"))
    return rows.join(first, group).withColumn("position", F.col("place") - F.col("first")).drop("place", "first")


def _prefixes(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row for each conversation and depth, from 0: the prefix (a, b), its
    parent (up_a, up_b), the code points of its last text and whether the
    conversation ends there."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    steps = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"),
        F.char_length(text).cast("long").alias("chars"),
    )
    steps = numbered(steps, "conv_id", [F.asc_nulls_first("turn"), "a", "b"])
    depth = F.col("position") + 1
    hashes = (F.xxhash64(depth, "a", "b").alias("a"), F.xxhash64("b", depth, "a").alias("b"))
    steps = steps.select("conv_id", depth.alias("depth"), *hashes, "chars")
    roots = members.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
    zero = F.lit(0).cast("long")
    steps = steps.union(roots.select("conv_id", *[zero] * 4)).withColumn("run", F.shiftright("depth", RUN_BITS))
    steps = stored(steps, "turn-hashes")

    # Runs after a conversation's first start from what the earlier ones left.
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    long = steps.where("run > 0").select("conv_id").distinct()
    runs = steps.join(long, "conv_id", "left_semi").groupBy("conv_id", "run").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    runs = runs.select("conv_id", "run", *(F.coalesce(F.bit_xor(x).over(earlier), zero).alias(f"from_{x}") for x in "ab"))
    last = steps.groupBy("conv_id").agg(F.max("depth").alias("length"))

    within = Window.partitionBy("conv_id", "run").orderBy("depth")
    here = {x: F.bit_xor(x).over(within).bitwiseXOR(F.coalesce(f"from_{x}", zero)) for x in "ab"}
    steps = steps.join(runs, ["conv_id", "run"], "left").withColumns({f"at_{x}": here[x] for x in "ab"})
    parent = [F.when(F.col("depth") > 0, F.col(f"at_{x}").bitwiseXOR(F.col(x))).alias(f"up_{x}") for x in "ab"]
    steps = steps.join(last, "conv_id")
    steps = steps.select("conv_id", "run", "depth", F.col("at_a").alias("a"), F.col("at_b").alias("b"), *parent, "chars", F.expr("depth = length").alias("ends"))
    return stored(steps, "prefixes")


class SlotTable:
    """Slots 0 to n - 1 for n distinct keys of two integers, without gaps.

    Each round hashes the keys that are left into twice as many places; those
    alone in theirs take the next slots. Every slot keeps its key, so a key that
    isn't in the table is told from those that are.
    """

    def __init__(self, keys: np.ndarray):
        left = keys[np.append(True, (keys[1:] != keys[:-1]).any(axis=1))[: len(keys)]] if len(keys) else keys
        self.rounds, taken, n = [], [], 0
        while len(left):
            place = self._place(left, len(self.rounds), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slots = np.where(alone, np.cumsum(alone) - 1 + n, -1)
            self.rounds.append(slots)
            mine = alone[place]
            taken.append(left[mine][np.argsort(place[mine])])
            n += int(alone.sum())
            left = left[~mine]
        self.keys = np.concatenate([np.zeros((0, 2), np.uint64), *taken])

    @staticmethod
    def _place(keys: np.ndarray, turn: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] + mix(keys[:, 1] + np.uint64(turn))) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot, -1 for keys that the table lacks."""
        found = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for turn, slots in enumerate(self.rounds):
            slot = slots[self._place(keys[left], turn, len(slots))]
            found[left] = slot
            left = left[slot < 0]
        known = found >= 0
        known[known] = (self.keys[found[known]] == keys[known]).all(axis=1)
        return np.where(known, found, -1)


def _subtree_sums(table: pa.Table) -> pa.Table:
    """Sums of the weights in and below every prefix of a shard."""
    columns = {name: table.column(name).to_numpy() for name in table.column_names}
    keys, parents = (np.stack([columns[x].astype(np.int64).view(np.uint64) for x in pair], axis=1) for pair in (("a", "b"), ("up_a", "up_b")))
    slots = SlotTable(keys[np.lexsort(keys.T)])
    slot, n = slots(keys), len(slots.keys)
    parent, depth = np.full(n, -1), np.zeros(n, np.int64)
    parent[slot] = np.where(columns["depth"] & (1 << RUN_BITS) - 1, slots(parents), -1)  # none above a run's first turn
    depth[slot] = columns["depth"]
    sums = np.zeros((n, 2), np.int64)
    np.add.at(sums, slot, np.stack([columns["leaves"], columns["saved"]], axis=1))
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(sums, parent[level], sums[level])
    a, b = slots.keys.view(np.int64).T
    return pa.table({"a": a.copy(), "b": b.copy(), "n_leaves": sums[:, 0].copy(), "saved_tokens": sums[:, 1].copy()})


def _sums(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per prefix: childless nodes and saved code points in its subtree."""
    # A node's weight belongs to its smallest member. Whoever has one has the weight of its last node.
    weights = nodes.select("conv_id", "depth", F.expr("CAST(n_ends = n_convs AS LONG)").alias("leaves"), F.expr("(n_convs - 1) * chars").alias("saved"))
    owners = steps.where("ends").select("conv_id", "depth").join(weights, ["conv_id", "depth"], "left_semi").select("conv_id")
    rows = steps.join(owners, "conv_id", "left_semi").join(weights, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"])
    rows = stored(rows.select("conv_id", "run", "depth", "a", "b", "up_a", "up_b", "leaves", "saved"), "weights")

    # The weights of later runs are added where a run ends.
    later = Window.partitionBy("conv_id").orderBy(F.desc("run")).rowsBetween(Window.unboundedPreceding, -1)
    long = rows.where("run > 0").select("conv_id").distinct()
    runs = rows.join(long, "conv_id", "left_semi").groupBy("conv_id", "run").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    runs = runs.select("conv_id", F.expr(f"((run + 1) << {RUN_BITS}) - 1").alias("depth"), *(F.sum(x).over(later).alias(f"later_{x}") for x in ("leaves", "saved")))
    rows = rows.join(runs, ["conv_id", "depth"], "left").fillna(0, ["later_leaves", "later_saved"])
    rows = rows.withColumns({x: F.col(x) + F.col(f"later_{x}") for x in ("leaves", "saved")})

    shards = rows.count() // SHARD_TURNS + 1
    shard = F.pmod(F.xxhash64("conv_id", "run"), F.lit(shards))
    rows = rows.select(shard.alias("shard"), "depth", "a", "b", *(F.coalesce(x, F.lit(0)).alias(x) for x in ("up_a", "up_b")), "leaves", "saved")
    parts = rows.groupBy("shard").applyInArrow(_subtree_sums, "a long, b long, n_leaves long, saved_tokens long")
    return parts.groupBy("a", "b").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the lists that follow each other with one key."""
    key, state = None, sha256()
    for batch in batches:
        out = []
        for a, b, ids in zip(*(batch.column(x).to_pylist() for x in ("a", "b", "ids")), strict=True):
            if (a, b) == key:
                state.update(b",")
            else:
                if key:
                    out.append((*key, state.hexdigest()))
                key, state = (a, b), sha256()
            state.update(ids.encode())
        if out:
            yield pa.record_batch([pa.array(x) for x in zip(*out, strict=True)], ["a", "b", "ends_sha256"])
    if key:
        yield pa.record_batch([[key[0]], [key[1]], [state.hexdigest()]], ["a", "b", "ends_sha256"])


def _ends(steps: DataFrame) -> DataFrame:
    """Per prefix that a conversation ends with: the digest of those conversations' ids."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    lists = steps.where("ends").groupBy("a", "b", F.shiftright("conv_id", LIST_BITS).alias("part")).agg(ids.alias("ids"))
    # A digest reads its input in order: one task gets a prefix's strings, one for up to 4,096 ids, and holds one at a time.
    lists = lists.repartition("a", "b").sortWithinPartitions("a", "b", "part").select("a", "b", "ids")
    return lists.mapInArrow(_list_digests, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of ``turns`` (conv_id, turn, role, text), one row a node.

    A conversation's turns are taken in order of ``turn``, null first and ties in
    a fixed order; a null role or text counts as an empty one. ``conversations``
    (conv_id) names conversations that may have no turns; they are members of the
    root. Rows without a conversation id, and other columns, are ignored. Without
    conversations there are no nodes.

    Columns: ``conv_id``, the smallest member; ``depth``, turns in the prefix;
    ``parent_conv_id``; ``n_convs``, members; ``n_children``; ``n_leaves``, childless
    nodes in the subtree; ``saved_tokens``, code points that a cache of the
    subtree's prefixes saves its members; ``ends_sha256``, the digest of the ids of
    the members that end here, in order and with commas between.
    """
    members = turns.select("conv_id")
    if conversations is not None:
        members = members.union(conversations.select("conv_id"))
    steps = _prefixes(turns, members)
    nodes = steps.groupBy("a", "b", "depth", "up_a", "up_b").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if("ends").alias("n_ends"),
        F.first("chars").alias("chars"),
    )
    nodes = stored(nodes, "trie-nodes")
    children = nodes.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    key = ["a", "b"]
    whole = nodes.join(_sums(steps, nodes), key).join(children, key, "left").join(_ends(steps), key, "left").join(parents, ["up_a", "up_b"], "left")
    return whole.select(
        "conv_id",
        F.col("depth").cast("long"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
