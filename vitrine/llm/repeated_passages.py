"""Removal of passages that documents repeat word for word.

Every run of ``WINDOW`` words is a window. Its Rabin-Karp hash is counted in
Spark, and a window that also occurs in a document with a smaller id is
removed; windows that overlap or touch merge into maximal intervals.

Most windows occur once, so not all of them are worth a row. Each window has
an anchor: the smallest hash of the ``ANCHOR`` words long runs in it. Equal
windows have equal anchors, and neighbouring windows mostly share theirs.
Anchors are counted first, at about a thirteenth of the rows, and only the
windows whose anchor several documents hold are then counted themselves. No
repeated window is lost.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.storage import documents, stored
from vitrine.llm.words import Words, lists, map_texts, mix, signed, window_hashes

WINDOW = 50
ANCHOR = 25


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    n, have = len(x) - width + 1, 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x[:n]


def _anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows' first words; for each run of windows with one anchor, the
    anchor and the first of those windows (and the number of windows last)."""
    at = words.windows(WINDOW)
    if not len(at):
        return at, np.zeros(0, np.uint64), np.zeros(1, np.int64)
    anchors = _sliding_least(window_hashes(hashes, ANCHOR), WINDOW - ANCHOR + 1)[at]
    text = words.text_of[at]
    new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])]))
    return at, anchors[new], np.append(new, len(at))


def _profile(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(batch.column("text"))
    hashes = words.hashes()
    at, anchors, run = _anchors(words, hashes)
    text = words.text_of[at[run[:-1]]]
    digest = np.zeros((2, batch.num_rows), np.uint64)
    filled = np.flatnonzero(words.counts)
    if len(filled):
        place = np.arange(len(hashes)) - np.repeat(words.first[:-1], words.counts)
        for k in range(2):
            coded = mix(hashes + mix(place.astype(np.uint64) + np.uint64(k + 1 << 40)))
            digest[k, filled] = np.add.reduceat(coded, words.first[:-1][filled])
    columns = [
        batch.column("doc_id"),
        pa.array(words.counts),
        *(pa.array(signed(x)) for x in digest),
        lists(signed(anchors), np.searchsorted(text, np.arange(batch.num_rows + 1))),
    ]
    return pa.record_batch(columns, ["doc_id", "n_words", "words_a", "words_b", "anchors"])


def _windows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The windows of each text whose anchor is among its ``shared`` ones."""
    words = Words.of(batch.column("text"))
    hashes = words.hashes()
    at, anchors, run = _anchors(words, hashes)
    shared = batch.column("shared")
    known = mix(np.arange(batch.num_rows, dtype=np.uint64))
    listed = np.repeat(known, np.diff(shared.offsets.to_numpy())) + shared.flatten().to_numpy().view(np.uint64)
    wanted = np.repeat(np.isin(known[words.text_of[at[run[:-1]]]] + anchors, listed), np.diff(run))
    at = at[wanted]
    text = words.text_of[at]
    ids = batch.column("doc_id").to_numpy()
    columns = [signed(window_hashes(hashes, WINDOW)[at]), ids[text], (at - words.first[text]).astype(np.int32)]
    return pa.record_batch([pa.array(x) for x in columns], ["window", "doc_id", "start"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text) with something to remove: its
    number of words and ``starts``, the first words of its windows that a
    document with a smaller id holds too; null starts mean all windows."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    schema = "doc_id long, n_words long, words_a long, words_b long, anchors array<long>"
    profile = stored(map_texts(texts, _profile, schema).where(F.col("n_words") >= WINDOW), "passages")

    # Copies of a whole word sequence lose every window to the first of them.
    key = ["words_a", "words_b", "n_words"]
    firsts = profile.groupBy(*key).agg(F.min("doc_id").alias("first_id"))
    copies = profile.drop("anchors").join(firsts, key).where("doc_id > first_id")
    copies = stored(copies.select("doc_id").distinct(), "copies")

    anchors = profile.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    # Stored, so that the join deals both sides anew and Spark can split an anchor that very many documents hold.
    shared = anchors.join(stored(shared.where("low < high").select("anchor"), "shared-anchors"), "anchor")
    shared = shared.groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))
    windows = map_texts(texts.join(shared, "doc_id"), _windows, "window long, doc_id long, start int")
    windows = stored(windows, "windows")

    again = windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    again = stored(again.where("low < high").select("window", "low"), "repeated-windows")
    starts = windows.join(again, "window").where("doc_id > low")
    starts = starts.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    return starts.union(copies.select("doc_id", F.lit(None).cast("array<int>")))


def _kept(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts, starts = batch.column("text").to_pylist(), batch.column("starts")
    copies = batch.column("copy").to_pylist()
    counts, spans, kept = [], [], []
    for text, own, copy in zip(texts, starts, copies, strict=True):
        words = (text or "").encode().split()
        counts.append(len(words))
        if copy:
            spans.append([{"start": 0, "end": len(words)}])
            kept.append("")
            continue
        if not own.is_valid:
            spans.append([])
            kept.append(b" ".join(words).decode())
            continue
        begin = np.sort(own.values.to_numpy())
        new = np.flatnonzero(np.diff(begin) > WINDOW)
        first, last = begin[np.append(0, new + 1)], begin[np.append(new, len(begin) - 1)] + WINDOW
        spans.append([{"start": int(a), "end": int(b)} for a, b in zip(first, last, strict=True)])
        keep = np.ones(len(words), bool)
        for a, b in zip(first, last, strict=True):
            keep[a:b] = False
        kept.append(b" ".join(compress(words, keep)).decode())
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.string())]
    return pa.record_batch(columns, ["doc_id", "n_words", "removed", "text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_words``, ``removed``, the
    intervals of words (end exclusive) that go, and ``text``, the words that
    stay joined by one space.

    A window goes if a document with a smaller id holds the same 50 words in
    a row, judged on the texts as they came. Null texts and texts of fewer
    than 50 words lose nothing. Rows that repeat an id count as one document
    and lose nothing to each other; rows without an id are left as they are.
    """
    cuts = repeated_windows(docs).withColumn("copy", F.col("starts").isNull())
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(cuts, "doc_id", "left")
    schema = "doc_id long, n_words long, removed array<struct<start: int, end: int>>, text string"
    return map_texts(rows, _kept, schema)


def passage_removals(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of
    the words it keeps."""
    removed = F.aggregate("removed", F.lit(0), lambda n, x: n + x["end"] - x["start"]).cast("long")
    return remove_repeated_passages(documents(spark, source_dir)).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"), "removed"
    )
