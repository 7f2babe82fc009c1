"""Benchmark passages in documents, by SimHash of windows.

Every window of words has a 64-bit fingerprint: each word votes on each bit.
A document's windows are looked up among those of the benchmark items by four
blocks of 16 bits. Fingerprints that differ in at most three bits agree on a
whole block, so none within that radius is missed. The exact similarity of
weighted five-word shingles between the item and the passage then decides.

An edited word changes every window that contains it, by five or six bits. The
windows are therefore sized to fit beside an edit: at most 0.45 times the
item's length (half for short items), so that an item with an edited word still
has windows without it.

Items often share an instruction or a form. Such a phrase says nothing about
which item a document holds, and its shingles weigh next to nothing. An item is
therefore found by the windows over its own words, sized by the number of those;
only an item without words of its own is found by shared ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.storage import documents
from vitrine.llm.words import Words, map_texts, mix, window_hashes

SHINGLE_WORDS = 5
#: Window sizes in words; an item uses one of them.
SIZES = (8, 11, 16, 23, 32, 45, 64, 90, 128)
RADIUS = 3
#: A shingle that more items have is a shared phrase.
SHARED_BY = 8
#: Items that go to the tasks at once; more items take more passes.
ITEMS_PER_PASS = 10_000

_BLOCK_WORDS = 1 << 12


def window_size(n_words: int) -> int:
    """Words in the windows of an item of ``n_words``."""
    fitting = [size for size in SIZES if size <= 0.45 * n_words]
    return max(fitting, default=min(n_words, SIZES[0]))


def _window_sums(rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of every ``size`` consecutive rows of bits, from sums of 1, 2, 4, ... rows."""
    n, at, width = len(rows) - size + 1, 0, 1
    total = np.zeros((n, rows.shape[1]), np.uint8)
    while True:
        if size & width:
            total += rows[at : at + n]
            at += width
        if 2 * width > size:
            return total
        rows = rows[:-width] + rows[width:]
        width *= 2


def fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every ``size`` consecutive word hashes."""
    out = []
    for at in range(0, len(hashes) - size + 1, _BLOCK_WORDS):
        part = hashes[at : at + _BLOCK_WORDS + size - 1]
        votes = _window_sums(np.unpackbits(part.view(np.uint8)).reshape(-1, 64), size)
        out.append(np.packbits(votes > size // 2, axis=1).view(np.uint64).ravel())
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _shingle_hashes(hashes: np.ndarray) -> np.ndarray:
    return window_hashes(hashes, min(SHINGLE_WORDS, len(hashes)))


def own_windows(own: np.ndarray) -> tuple[int, np.ndarray]:
    """Window size of an item and the first words of the windows that find it.
    ``own`` flags the item's shingles that are no shared phrase.

    Half of a window's shingles are the item's own, or as many as its best
    window has, so that texts which only share the phrase around it stay away.
    """
    width = SHINGLE_WORDS - 1
    n_words = len(own) + width
    size = min(window_size(int(own.sum()) + width if own.any() else n_words), n_words)
    before = np.concatenate([[0], np.cumsum(own)])
    within = size - width
    held = before[within:] - before[:-within]
    return size, np.flatnonzero(held >= min((within + 1) // 2, held.max()))


class _Windows:
    """The fingerprints of all items that use one window size, by block."""

    def __init__(self, size: int, items: list[tuple[int, np.ndarray, np.ndarray]]):
        """``items``: number, words and first words of its windows."""
        self.size = size
        self.prints = np.concatenate([fingerprints(words, size)[at] for _, words, at in items])
        self.item = np.repeat([number for number, _, _ in items], [len(at) for _, _, at in items])
        self.place = np.concatenate([at for _, _, at in items])
        blocks = self.prints.view(np.uint16).reshape(-1, 4)
        self.order = [np.argsort(blocks[:, k], kind="stable") for k in range(4)]
        self.first = [np.searchsorted(blocks[self.order[k], k], np.arange((1 << 16) + 1)) for k in range(4)]

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (place in ``prints``, item window) within the radius."""
        found = []
        for k, block in enumerate(prints.view(np.uint16).reshape(-1, 4).T):
            count = self.first[k][block.astype(np.int64) + 1] - self.first[k][block]
            hit = np.flatnonzero(count)
            count = count[hit]
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            window = self.order[k][np.repeat(self.first[k][block[hit]], count) + within]
            place = np.repeat(hit, count)
            close = np.bitwise_count(prints[place] ^ self.prints[window]) <= RADIUS
            found.append((place[close], window[close]))
        return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


class BenchmarkIndex:
    """Items (id, text) made ready for the tasks."""

    def __init__(self, items: list[tuple[int | None, str]]):
        words = Words.of(pa.array([text for _, text in items], pa.string()))
        hashes = mix(words.hashes(lower=True))
        self.ids = [item_id for item_id, _ in items]
        self.words = [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        every = [_shingle_hashes(own) if len(own) else own for own in self.words]
        shingles = [np.unique(some) for some in every]
        #: A shingle that several items share says less about each of them.
        held, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *shingles]), return_counts=True)
        self.weights = dict(zip(held.tolist(), (1 / times).tolist(), strict=True))
        self.shingles = [set(x.tolist()) for x in shingles]
        by_size: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {}
        for number, own in enumerate(self.words):
            if len(own) >= SHINGLE_WORDS:
                size, at = own_windows(times[np.searchsorted(held, every[number])] <= SHARED_BY)
            elif len(own):
                size, at = len(own), np.zeros(1, np.int64)
            else:
                continue
            by_size.setdefault(size, []).append((number, own, at))
        self.windows = [_Windows(size, some) for size, some in sorted(by_size.items())]

    def similarity(self, number: int, passage: np.ndarray) -> float:
        """Weighted Jaccard similarity of an item and a passage."""
        if not len(passage):
            return 0.0
        own, other = self.shingles[number], set(_shingle_hashes(passage).tolist())
        shared, every = (sum(self.weights.get(x, 1.0) for x in some) for some in (own & other, own | other))
        return shared / every

    def search(self, words: Words) -> Iterator[tuple[int, int, float, int, int]]:
        """Best passage for each text and item that come near each other:
        text, item, similarity, first word, number of words."""
        hashes, text_of = mix(words.hashes(lower=True)), words.text_of
        starts: set[tuple[int, int, int]] = set()
        for windows in self.windows:
            at = words.windows(windows.size)
            place, window = windows.near(fingerprints(hashes, windows.size)[at])
            place = at[place]
            found = (text_of[place], windows.item[window], place - windows.place[window])
            starts.update(zip(*(x.tolist() for x in found), strict=True))
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for text, number, start in sorted(starts):
            first, last = int(words.first[text]), int(words.first[text + 1])
            n = len(self.words[number])
            for begin, end in ((start, start + n), (start, start + n + 1), (start - 1, start + n), (start, start + n - 1)):
                begin, end = max(first, begin), min(last, end)
                score = self.similarity(number, hashes[begin:end])
                if score > best.get((text, number), (0.0,))[0]:
                    best[text, number] = (score, begin - first, end - begin)
        for (text, number), found in best.items():
            yield text, number, *found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Per document of ``docs`` (doc_id, text) and item of ``benchmark``
    (item_id, text) that it holds: ``similarity``, at least ``threshold``, and
    the passage by ``start_word`` and ``n_words``.

    Words are compared with A-Z lower-cased. Null texts and texts without
    words match nothing; an item of fewer than five words is one shingle. Rows
    that repeat an id are searched each by itself, and so are items; other
    columns are ignored. The items go to the tasks ``ITEMS_PER_PASS`` at a
    time, so a large benchmark takes more passes over the documents, not more
    memory.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, similarity double, start_word long, n_words long"
    found = spark.createDataFrame([], schema)
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    items = items.orderBy("item_id", "text").toLocalIterator()
    while some := [tuple(row) for row in islice(items, ITEMS_PER_PASS)]:
        index = spark.sparkContext.broadcast(BenchmarkIndex(some))

        def search(batch: pa.RecordBatch, index=index) -> pa.RecordBatch:
            ids = batch.column("doc_id").to_pylist()
            rows = [
                (ids[text], index.value.ids[number], score, start, n)
                for text, number, score, start, n in index.value.search(Words.of(batch.column("text")))
                if score >= threshold
            ]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            names = ["doc_id", "item_id", "similarity", "start_word", "n_words"]
            return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], names)

        found = found.union(map_texts(texts, search, schema))
    return found


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a passage of the ``benchmark`` table."""
    benchmark = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    return benchmark_leaks(documents(spark, source_dir), benchmark)
