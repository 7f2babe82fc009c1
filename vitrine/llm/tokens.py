"""Tokenizing many texts at once with a public tokenizer's own library.

A byte-level tokenizer never forms a token across the border between a word
and the white space after it, or between a letter and the comma, full stop or
similar mark after it. Texts are therefore cut there, each distinct
piece goes through the library once per worker, and the ids of a text are
those of its pieces in order: the same ids as for the whole text. Tokenizers
for which this does not hold get every text whole.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from vitrine.llm.words import Words, range_hashes

#: Distinct pieces that a worker remembers before it starts anew; a single text
#: with more of them gets tables of its own size.
MAX_PIECES = 1 << 20
_MARKS = ",.;:!?"
_IS_MARK = np.zeros(256, bool)
_IS_MARK[list(_MARKS.encode())] = True


class TokenizerFile:
    """A tokenizer's file, read once where the job is planned and sent to the
    tasks: ``.json`` for the tokenizers library, ``.model`` for sentencepiece."""

    def __init__(self, path: str):
        self.kind = os.path.splitext(path)[1]
        with open(path, "rb") as file:
            self.content = file.read()
        #: Names the exact version of the tokenizer.
        self.digest = hashlib.sha256(self.content).hexdigest()

    def vocabulary_size(self) -> int:
        if self.kind == ".model":
            return _load_pieces(self.content).vocab_size()
        return _load(self.content).get_vocab_size()

    def encoder(self) -> Encoder:
        return _encoder(self.kind, self.digest, self)

    def __hash__(self) -> int:
        return hash(self.digest)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, TokenizerFile) and other.digest == self.digest


def _load(content: bytes):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _load_pieces(content: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=content)


def _splits_after_words(config: dict) -> bool:
    """Whether no token and no rule of the tokenizer reaches from a word into
    the white space after it, or from a letter into the mark after it."""
    split = config.get("pre_tokenizer") or {}
    return (
        split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space", True)
        and not config.get("normalizer")
        and all(
            not (t["lstrip"] or t["rstrip"] or t["single_word"]) and not any(c.isspace() or c in _MARKS for c in t["content"])
            for t in config.get("added_tokens", [])
        )
    )


@lru_cache(maxsize=1)
def _encoder(kind: str, digest: str, file: TokenizerFile) -> Encoder:
    if kind == ".model":
        pieces = _load_pieces(file.content)
        return Encoder(lambda texts: pieces.encode(texts, num_threads=1), False)
    tokenizer = _load(file.content)

    def encode(texts: list[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return Encoder(encode, _splits_after_words(json.loads(file.content)))


class Encoder:
    """Token ids of Arrow string columns, with a table of known pieces."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], by_word: bool):
        self.encode, self.by_word = encode, by_word
        self._clear()

    def _clear(self, room: int = MAX_PIECES) -> None:
        slots = 1 << room.bit_length()
        self.room, self.mask = room, np.uint64(slots - 1)
        self.keys = np.zeros(slots, np.uint64)
        self.piece = np.zeros(slots, np.int32)  # 0: free
        self.ids = np.zeros(1 << 16, np.uint32)
        self.first = np.zeros(room + 2, np.int64)
        self.known = 0

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's piece, 0 if it is unknown."""
        slot = keys & self.mask
        found = self.piece[slot]
        left = np.flatnonzero((found > 0) & (self.keys[slot] != keys))
        while len(left):
            slot[left] = slot[left] + np.uint64(1) & self.mask
            found[left] = self.piece[slot[left]]
            left = left[(found[left] > 0) & (self.keys[slot[left]] != keys[left])]
        return found

    def _learn(self, keys: np.ndarray, ids: list[list[int]]) -> None:
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        first = self.first[self.known + 1] + np.append(0, np.cumsum(counts))
        while len(self.ids) < first[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[first[0] : first[-1]] = np.fromiter((i for x in ids for i in x), np.uint32, first[-1] - first[0])
        numbers = np.arange(self.known + 1, self.known + 1 + len(keys), dtype=np.int32)
        self.first[self.known + 1 : self.known + 2 + len(keys)] = first
        self.known += len(keys)
        slot = keys & self.mask
        while len(keys):
            free = self.piece[slot] == 0
            self.piece[slot[free]] = numbers[free]
            self.keys[slot[free]] = keys[free]
            left = self.piece[slot] != numbers  # taken before, or by another of these
            keys, numbers, slot = keys[left], numbers[left], slot[left] + np.uint64(1) & self.mask

    def _cuts(self, words: Words) -> np.ndarray:
        """Where pieces end: after each word, each letter before a mark, and each text."""
        ends = words.texts.offsets[1:]
        if self.by_word:
            # No cut after white space beyond ASCII: it may form one token with what follows.
            data, at = words.texts.data, words.end
            last, second, third = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
            blank = (second == 0xC2) & ((last == 0x85) | (last == 0xA0))
            blank |= (third >= 0xE1) & (third <= 0xE3) & np.isin(second, [0x80, 0x81, 0x9A])
            blank |= last < 0x20
            mark = np.flatnonzero(_IS_MARK[data])
            before = data[np.maximum(mark - 1, 0)] | 0x20
            ends = np.concatenate([at[~blank], mark[(before >= ord("a")) & (before <= ord("z"))], ends])
        ends = np.sort(ends)
        return ends[np.diff(ends, prepend=0) > 0]

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the number of ids before each text."""
        words = Words.of(column)
        data, offsets = words.texts.data, words.texts.offsets
        ends = self._cuts(words)
        begins = np.append(0, ends[:-1]) if len(ends) else ends
        keys = range_hashes(data, begins, ends)
        found = self._find(keys)
        new = np.flatnonzero(found == 0)
        if len(new):
            fresh, at = np.unique(keys[new], return_index=True)
            if self.known + len(fresh) > self.room:
                fresh, at = np.unique(keys, return_index=True)
                self._clear(max(MAX_PIECES, 2 * len(fresh)))
                new = np.arange(len(keys))
            buffer = data.tobytes()
            texts = [buffer[a:b].decode(errors="replace") for a, b in zip(begins[new[at]], ends[new[at]], strict=True)]
            self._learn(fresh, self.encode(texts))
            found = self._find(keys)
        counts = self.first[found + 1] - self.first[found]
        total = np.append(0, np.cumsum(counts))
        ids = self.ids[np.repeat(self.first[found] - total[:-1], counts) + np.arange(total[-1])]
        return ids, total[np.searchsorted(ends, offsets, "right")]
