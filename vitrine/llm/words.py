"""Words, lines and hashes of many texts at once.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return (``[^\\x20\\x09-\\x0D]+``). The functions
work on the UTF-8 buffer of an Arrow string column, so splitting and hashing
cost a few nanoseconds a byte and no Python object is made per word.

Hashes are polynomial (Rabin-Karp) hashes modulo 2**64 with random byte codes,
finished by a bijective mixing step. They are the same in every process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of text handled at once, so that temporary arrays stay small.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C13  # 3 modulo 4, so that 1 - base is divisible by 2 only once
_MASK = (1 << 64) - 1

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective mixing of 64-bit integers (every bit depends on every bit)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]

_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}
_INVERSE = pow(_BASE, -1, 1 << 64)


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1), modulo 2**64."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
        _powers[base] = known
    return known[:n]


def range_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """Hash of ``data[begin[i]:end[i]]`` for ranges sorted by begin and by end."""
    low, high, back = (np.zeros(len(begin), np.uint64) for _ in range(3))
    total, power, inverse = 0, 1, 1
    for at in range(0, len(data), SLICE_BYTES):
        part = data[at : at + SLICE_BYTES]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * _power(_BASE, len(part)), out=sums[1:])
        if at:
            sums *= np.uint64(power)
            sums += np.uint64(total)
        i, j = np.searchsorted(begin, [at, at + len(part)])
        low[i:j] = sums[begin[i:j] - at]
        back[i:j] = _power(_INVERSE, len(part))[begin[i:j] - at]
        if at:
            back[i:j] *= np.uint64(inverse)
        i, j = np.searchsorted(end, [at + 1, at + len(part) + 1])
        high[i:j] = sums[end[i:j] - at]
        total = int(sums[-1])
        power = power * pow(_BASE, len(part), 1 << 64) & _MASK
        inverse = inverse * pow(_INVERSE, len(part), 1 << 64) & _MASK
    return mix(np.where(end > begin, (high - low) * back, np.uint64(0)))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every ``width`` consecutive word hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power(_BASE, len(words)), out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * _power(_INVERSE, n))


@dataclass
class Texts:
    """The UTF-8 bytes of some texts and where each text lies in them."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """``column``: strings; a null counts as an empty text."""
        if column.null_count:
            column = column.fill_null("")
        kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
        _, offsets, data = column.buffers()
        if not len(column) or data is None:
            return cls(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        return cls(np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0])

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of True bytes that stay within one text: where they
        begin and end, and the number of runs before each text."""
        begin, end = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        filled = self.offsets[:-1] < self.offsets[1:]
        first, last = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        begin[first], end[last] = inside[first], inside[last]
        start = np.flatnonzero(begin)
        return start, np.flatnonzero(end) + 1, np.searchsorted(start, self.offsets)

    def counts(self, flags: np.ndarray) -> np.ndarray:
        """Flagged bytes of each text."""
        return np.diff(np.searchsorted(np.flatnonzero(flags), self.offsets))


@dataclass
class Words:
    """The words of some texts: bytes ``start[i]:end[i]``; those of text ``t``
    are ``first[t]`` to ``first[t + 1]``."""

    texts: Texts
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Words:
        texts = Texts.of(column)
        return cls(texts, *texts.runs(~_SPACE[texts.data]))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word lies in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """``lower``: take A-Z as a-z."""
        return range_hashes(self.texts.data, self.start, self.end, _LOWER_CODES if lower else _CODES)

    def windows(self, width: int) -> np.ndarray:
        """The first word of every ``width`` words that lie in one text."""
        if len(self.start) < width:
            return np.zeros(0, np.int64)
        text = self.text_of
        return np.flatnonzero(text[width - 1 :] == text[: len(text) - width + 1])


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags per key: it equals an earlier key; it equals any other key."""
    later, some = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    ranked = np.sort(keys)
    twice = ranked[1:][ranked[1:] == ranked[:-1]]
    if len(twice):
        # Sorting positions costs ten times as much as sorting keys, so only
        # keys that share their low bits with a repeated one are looked at.
        low = np.uint64((1 << 20) - 1)
        hit = np.zeros(1 << 20, bool)
        hit[twice & low] = True
        at = np.flatnonzero(hit[keys & low])
        at = at[np.argsort(keys[at], kind="stable")]
        same = keys[at][1:] == keys[at][:-1]
        later[at[1:][same]] = True
        some[at[1:][same]] = True
        some[at[:-1][same]] = True
    return later, some


#: Bits of a shingle's hash; the others hold its text's number while sorting.
SHINGLE_BITS = 48


def shingles(words: Words, width: int, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles (``width`` consecutive words) of each text, as hashes
    in order of text, and the number of shingles before each text. A text of
    fewer words has its whole word sequence as its only shingle; one without
    words has none. At most ``MAX_ROWS`` texts."""
    hashes = words.hashes(lower)
    at = words.windows(width)
    value, text = window_hashes(hashes, width)[at], words.text_of[at]
    few = np.flatnonzero((words.counts > 0) & (words.counts < width))
    if len(few):
        whole = np.array([window_hashes(hashes[words.first[t] : words.first[t + 1]], words.counts[t])[0] for t in few])
        value, text = np.concatenate([value, whole]), np.concatenate([text, few])
    shift = np.uint64(SHINGLE_BITS)
    keys = np.sort((text.astype(np.uint64) << shift) | (value >> np.uint64(64 - SHINGLE_BITS)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    first = np.searchsorted(keys, np.arange(len(words.first), dtype=np.uint64) << shift)
    return keys & np.uint64((1 << SHINGLE_BITS) - 1), first


#: Most texts handled at once.
MAX_ROWS = 1 << 14


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``SLICE_BYTES`` of text each; a
    longer text makes a run of its own."""
    offsets = Texts.of(batch.column(column)).offsets
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        stop = min(stop, row + MAX_ROWS, batch.num_rows)
        yield batch.slice(row, stop - row)
        row = stop


def map_texts(
    df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, column: str = "text"
) -> DataFrame:
    """Apply ``fn`` to runs of rows of ``df`` inside Spark's tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield fn(part)

    return df.mapInArrow(run, schema)


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's ``long``."""
    return x.view(np.int64)


def lists(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """One array per row: ``values[first[i]:first[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))
