"""Licence wording in documents, by patience alignment.

A passage and a template are anchored on the words that occur once in both;
the longest increasing run of anchors is kept and the gaps between them are
aligned in the same way. The share of the template's words that find a
partner is its coverage. Passages are the surroundings of a template's rare
words, so a notice is found wherever it stands, and as often as it occurs.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.license_texts import NOTICES
from vitrine.llm.storage import documents
from vitrine.llm.words import _LOWER_CODES, Words, map_texts, range_hashes

_WORD = np.ones(256, bool)
_WORD[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False


def patience(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of places of equal words in ``a`` and ``b``, increasing in both."""
    pairs, spans = [], [(0, len(a), 0, len(b))]
    while spans:
        a0, a1, b0, b1 = spans.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        counts, other = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {word: i for i, word in enumerate(b[b0:b1], b0) if other[word] == 1}
        anchors = [(i, place[word]) for i, word in enumerate(a[a0:a1], a0) if counts[word] == 1 and word in place]
        anchors = _longest_increasing(anchors)
        if anchors:
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            pairs += anchors
            spans += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:], strict=False)]
    return sorted(pairs)


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of ``pairs`` (sorted by first) that increases in the second."""
    ends: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for number, (_, y) in enumerate(pairs):
        at = bisect_left(ends, y)
        ends[at : at + 1] = [y]
        last[at : at + 1] = [number]
        before.append(last[at - 1] if at else -1)
    run, number = [], last[-1] if last else -1
    while number >= 0:
        run.append(pairs[number])
        number = before[number]
    return run[::-1]


def _hashes(words: Words) -> np.ndarray:
    """Hashes of words without the punctuation around them, A-Z lower-cased."""
    data, start, end = words.texts.data, words.start.copy(), words.end.copy()
    for _ in range(3):
        start += (end - start > 1) & ~_WORD[data[start]]
        end -= (end - start > 1) & ~_WORD[data[end - 1]]
    return range_hashes(data, start, end, _LOWER_CODES)


class _Templates:
    def __init__(self, notices: dict[str, tuple[str, ...]]):
        texts = [(name, re.sub(r"\s+", " ", text)) for name, some in notices.items() for text in some]
        words = Words.of(pa.array([text for _, text in texts]))
        hashes = _hashes(words)
        self.names = [name for name, _ in texts]
        self.words = [hashes[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        #: The three longest words of a template, which few other texts have.
        self.keys: dict[int, list[tuple[int, int]]] = {}
        for number, (_, text) in enumerate(texts):
            length = [len(word) for word in text.split()]
            for place in sorted(range(len(length)), key=lambda i, n=length: (-n[i], i))[:3]:
                self.keys.setdefault(self.words[number][place], []).append((number, place))
        self.lookup = np.array(sorted(self.keys), np.uint64)
        #: For each template, the places of its name and version and of the words that tell it from a similar one.
        self.telling: list[list[set[int]]] = []
        for name, text in texts:
            plain = [word.lower().strip(".,;:()\"") for word in text.split()]
            named = [word in name.lower().split("-") or before == "version" for before, word in zip(["", *plain], plain, strict=False)]
            self.telling.append([{place} for place, is_named in enumerate(named) if is_named])
        for number, own in enumerate(self.words):
            for other, rival in enumerate(self.words):
                if self.names[number] != self.names[other]:
                    rest = set(range(len(own))) - {place for _, place in patience(rival, own)}
                    if rest and len(rest) <= len(own) / 2 and rest not in self.telling[number]:
                        self.telling[number].append(rest)

    def matches(self, number: int, pairs: list[tuple[int, int]], threshold: float) -> bool:
        """Whether enough of a template is aligned, and of the words that tell it from others."""
        if len(pairs) < threshold * len(self.words[number]):
            return False
        places = {place for _, place in pairs}
        return all(len(rest & places) >= threshold * len(rest) for rest in self.telling[number])


def license_passages(
    docs: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, threshold: float = 0.8
) -> DataFrame:
    """Per licence passage in ``docs`` (doc_id, text): ``license``,
    ``coverage``, the share of the template found, at least ``threshold``, and
    where it stands (``start_word``, ``n_words``).

    Words that tell a licence from a similar one, such as its version, must be
    among those found. Of passages that overlap the one with most aligned words counts. Case and
    punctuation around words do not matter. Null texts and texts without
    words hold none; rows with a null or repeated id are searched each by
    itself; other columns are ignored.
    """
    templates = _Templates(notices)

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(batch.column("text"))
        hashes, text_of = _hashes(words), words.text_of
        ids, found = batch.column("doc_id").to_pylist(), {}
        slot = np.minimum(np.searchsorted(templates.lookup, hashes), len(templates.lookup) - 1)
        for at in np.flatnonzero(templates.lookup[slot] == hashes).tolist():
            text = int(text_of[at])
            for number, place in templates.keys[int(hashes[at])]:
                template = templates.words[number]
                slack = 2 + len(template) // 10
                low = max(int(words.first[text]), at - place - slack)
                high = min(int(words.first[text + 1]), at - place + len(template) + slack)
                pairs = patience(hashes[low:high].tolist(), template)
                if templates.matches(number, pairs, threshold):
                    start, end = low + pairs[0][0], low + pairs[-1][0] + 1
                    found[text, start, end, number] = len(pairs)
        rows, taken = [], {}
        for (text, start, end, number), n in sorted(found.items(), key=lambda x: (-x[1], x[0])):
            if all(end <= a or b <= start for a, b in taken.setdefault(text, [])):
                taken[text].append((start, end))
                coverage = n / len(templates.words[number])
                rows.append((ids[text], templates.names[number], coverage, start - int(words.first[text]), end - start))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
        names = ["doc_id", "license", "coverage", "start_word", "n_words"]
        return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], names)

    schema = "doc_id long, license string, coverage double, start_word long, n_words long"
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), search, schema)


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence passage in the documents."""
    return license_passages(documents(spark, source_dir))
