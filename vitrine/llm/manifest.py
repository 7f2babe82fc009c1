"""A Merkle manifest of a corpus: one digest that vouches for every document.

Each document is a leaf. A source's leaves, in ascending order of id, form a
tree of its own, and the sources' roots, in byte order of the source, form the
tree above them. A document and the digests beside its way up are enough to
recompute the corpus root, so a reader can check one document without the rest.

No leaf is sorted to find its place. Per source, the ids are set bits in 64-bit
words, kept only where a bit is set; tasks merge their words by bitwise or.
Popcount directories over three levels of ids tell how many ids come before a
word, and the bits below an id's own give its rank. The rank is the leaf's
coordinate: 4,096 neighbouring leaves meet in one row, each in the slot that its
rank names, and three levels of the tree are computed there at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.storage import stored

#: Neighbours that share a parent, and the tree levels that one row reduces.
RUN, LEVELS = 16, 3
BLOCK_BITS = 12  # RUN**LEVELS leaves
#: Bits of the word number that each directory level covers; the last takes the rest.
DIRECTORY_BITS = (18, 20, None)

_SIBLINGS = "array<struct<left:string,right:string>>"


def leaf_digest(text: str | Column = "text") -> Column:
    """SHA-256 of a document's fields. Each is written with its length, so no
    two different documents read the same; a null is a single ``-``."""

    def field(value: str | Column) -> Column:
        value = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, ("doc_id", "source", "lang", "n_chars", text))), 256)


def _directory(nodes: DataFrame, bits: tuple[int | None, ...] = DIRECTORY_BITS) -> DataFrame:
    """``nodes`` (tree, node, n) to how many come ``before`` each node in its
    tree, and the tree's ``size``. No window holds more than 2**20 rows."""
    if not bits:
        return nodes.select("tree", "node", F.lit(0).cast("long").alias("before"), F.col("n").alias("size"))
    parent = F.shiftright("node", bits[0]) if bits[0] else F.lit(0).cast("long")
    nodes = nodes.withColumn("parent", parent)
    above = _directory(nodes.groupBy("tree", "parent").agg(F.sum("n").alias("n")).withColumnRenamed("parent", "node"), bits[1:])
    earlier = Window.partitionBy("tree", "parent").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    within = nodes.select("tree", "parent", "node", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("within"))
    return within.join(above.withColumnRenamed("node", "parent"), ["tree", "parent"]).select(
        "tree", "node", (F.col("before") + F.col("within")).alias("before"), "size"
    )


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` (tree string, item long, ...) with ``rank``, the number of
    smaller items in the tree, and ``size``, the tree's number of distinct
    items. Rows without an item are left out."""
    rows = rows.withColumn("node", F.shiftright("item", 6))
    bit = "CAST(item & 63 AS INT)"
    words = rows.where("item is not null").groupBy("tree", "node").agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("bits"))
    words = stored(words, "id-bitmaps")
    before = _directory(words.select("tree", "node", F.bit_count("bits").cast("long").alias("n")))
    words = words.join(before, ["tree", "node"])
    rank = F.expr(f"before + bit_count(bits & ~shiftleft(-1L, {bit}))").alias("rank")
    return rows.join(words, ["tree", "node"]).select(*(c for c in rows.columns if c != "node"), rank, "size")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, item, rank, size, digest, found) with up to 4,096
    neighbours of a tree in one row, each with its slot."""
    slot = F.expr(f"CAST(rank & {(1 << BLOCK_BITS) - 1} AS INT)").alias("slot")
    blocks = nodes.groupBy("tree", F.shiftright("rank", BLOCK_BITS).alias("block"))
    blocks = blocks.agg(F.first("size").alias("size"), F.collect_list(F.struct(slot, "item", "digest", "found")).alias("nodes"))
    return stored(blocks, "tree-blocks")


def _digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _grow(slots: list[int], digests: list[str], size: int) -> list[list[str]]:
    """The block's nodes in their slots, and each level above them."""
    nodes = [""] * (max(slots) + 1)
    for slot, digest in zip(slots, digests, strict=True):
        nodes[slot] = min(nodes[slot] or digest, digest)
    levels = [nodes]
    whole = size <= 1 << BLOCK_BITS
    while len(levels[-1]) > 1 if whole else len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([_digest(below[i : i + RUN]) for i in range(0, len(below), RUN)])
    return levels


def _beside(levels: list[list[str]], slot: int) -> list[tuple[str, str]]:
    """What stands left and right of a node in its run, level by level."""
    path = []
    for level in levels[:-1]:
        start = slot - slot % RUN
        path.append(("".join(level[start:slot]), "".join(level[slot + 1 : start + RUN])))
        slot //= RUN
    return path


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, dict[str, list], list[list[str]]]]:
    """Each block's own columns, its nodes by column, and its levels."""
    for batch in batches:
        nodes = batch.column("nodes")
        rest = batch.select([c for c in batch.schema.names if c != "nodes"])
        for i in range(batch.num_rows):
            row, held = rest.slice(i, 1).to_pylist()[0], nodes[i].values
            held = {name: held.field(name).to_pylist() for name in ("slot", "item", "digest", "found")}
            yield row, held, _grow(held["slot"], held["digest"], row["size"])


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, _, levels in _rows(batches):
        above = -(-row["size"] >> BLOCK_BITS)
        yield pa.RecordBatch.from_pylist([{"tree": row["tree"], "rank": row["block"], "size": above, "digest": levels[-1][0]}])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    for row, nodes, levels in _rows(batches):
        above = [(x["left"], x["right"]) for x in row["path"]]
        paths = [[{"left": a, "right": b} for a, b in _beside(levels, slot) + above] for slot in nodes["slot"]]
        n = len(paths)
        columns = [pa.array([row["tree"]] * n), pa.array(nodes["item"]), pa.array([row["top"]] * n), pa.array(paths, kind)]
        yield pa.record_batch(columns, ["tree", "block", "top", "path"])


def _above(blocks: DataFrame) -> DataFrame:
    """Per block (tree, block): the tree's ``top`` digest and the ``path`` of
    siblings from the block's own root to it. Each round has 4,096 times fewer
    rows than the one below."""
    roots = stored(blocks.mapInArrow(_roots, "tree string, rank long, size long, digest string"), "subtree-roots")
    if roots.where("size > 1").isEmpty():
        path = F.array().cast(_SIBLINGS).alias("path")
        return roots.select("tree", F.col("rank").alias("block"), F.col("digest").alias("top"), path)
    upper = _blocks(roots.select("tree", F.col("rank").alias("item"), "rank", "size", "digest", F.lit(None).cast("string").alias("found")))
    schema = f"tree string, block long, top string, path {_SIBLINGS}"
    return stored(upper.join(_above(upper), ["tree", "block"]).mapInArrow(_paths, schema), "tree-paths")


def _corpus(subroots: DataFrame) -> DataFrame:
    """``subroots`` (tree, subroot) to the corpus ``root`` and the path to it."""
    # In byte order of the source, a row's number names its place; numbers leave gaps between tasks.
    placed = subroots.orderBy("tree").withColumn("item", F.monotonically_increasing_id())
    placed = stored(placed.withColumnRenamed("tree", "source_tree"), "sources")
    nodes = placed.select(F.lit("").alias("tree"), "item", F.col("subroot").alias("digest"), F.lit(None).cast("string").alias("found"))
    blocks = _blocks(ranked(nodes))
    schema = f"tree string, item long, root string, up {_SIBLINGS}"
    paths = blocks.join(_above(blocks), ["tree", "block"]).mapInArrow(_renamed, schema)
    return placed.join(paths.drop("tree"), "item").select(F.col("source_tree").alias("tree"), "subroot", "root", "up")


def _renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _paths(batches):
        yield batch.rename_columns(["tree", "item", "root", "up"])


def _proofs(siblings: bool):
    """Each document's proof and the root that it folds up to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, nodes, levels in _rows(batches):
            above = [(x["left"], x["right"]) for x in row["path"] + row["up"]]
            out = {"proof_sha256": [], "folded_root": []} | ({"siblings": []} if siblings else {})
            for slot, leaf, found in zip(nodes["slot"], nodes["digest"], nodes["found"], strict=True):
                path = _beside(levels, slot) + above
                beside = "".join(a + b for a, b in path)
                node = found or leaf
                for left, right in path:
                    node = _digest([left, node, right])
                out["proof_sha256"].append(sha256(beside.encode()).hexdigest())
                out["folded_root"].append(node)
                if siblings:
                    out["siblings"].append(beside)
            fixed = {"doc_id": nodes["item"], "leaf": nodes["digest"]}
            fixed |= {name: [row[name]] * len(nodes["item"]) for name in ("subroot", "root")}
            yield pa.RecordBatch.from_pydict(fixed | out)

    return run


def verify_documents(docs: DataFrame, found: str = "text", siblings: bool = False) -> DataFrame:
    """Build the manifest of ``docs`` (doc_id, source, lang, n_chars, text) and
    check every document against it with the text that a reader ``found``, the
    name of another column of ``docs``.

    Per row: ``leaf``, ``subroot`` (its source's) and ``root`` (the corpus'),
    the digest of its proof, ``folded_root``, recomputed from the found text and
    the proof alone, and ``verified``, whether that is the root. With
    ``siblings``, also the proof itself: the digests beside the way up.

    Nulls in fields count as values of their own; a null source is a source, and
    comes first. A row without an id has a leaf but no place in the manifest and
    is not verified. If rows repeat an id within a source, the smallest leaf holds
    the place, so copies of it are verified and rows with other content are not.
    Other columns are ignored. An empty table gives an empty result.
    """
    same = F.col(found).eqNullSafe(F.col("text"))
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
        F.col("doc_id").cast("long").alias("item"),
        leaf_digest().alias("digest"),
        F.when(~same, leaf_digest(found)).alias("found"),
    )
    leaves = stored(leaves, "leaves")
    blocks = _blocks(ranked(leaves))
    above = stored(_above(blocks), "paths")
    corpus = _corpus(above.where("block = 0").select("tree", F.col("top").alias("subroot")))
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    paths = above.drop("top").join(corpus, "tree")
    proofs = blocks.join(paths, ["tree", "block"]).mapInArrow(_proofs(siblings), schema + ", siblings string" * siblings)
    proofs = proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
    lost = leaves.where("item is null").select(F.col("digest").alias("leaf"), F.lit(False).alias("verified"))
    return proofs.unionByName(lost, allowMissingColumns=True)
