"""SentencePiece's byte-pair encoding and decoding with flat arrays.

The library merges one pair at a time from a queue. Here all words of many texts
merge together: in each round every word finds its best pair and merges it
wherever it occurs, from left to right, until no pair is left. That gives the same
pieces, because a piece never merges before the pieces it is made of.

Texts are first cut wherever no piece of the vocabulary holds the two characters
on either side, so no merge can reach across. Each distinct word is then encoded
once for many texts.
"""

from __future__ import annotations

import codecs
import os
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitrine.llm.storage import documents
from vitrine.llm.tokens import TokenizerFile
from vitrine.llm.words import Texts, map_texts, range_hashes

#: Stands for a space in pieces.
SPACE = "\u2581"
_NONE = np.int32((1 << 31) - 1)


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error(_each_byte.__name__, _each_byte)


def _spans(start: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions of the spans ``start[i]`` to ``start[i] + counts[i]``."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + counts, counts)


class Spelling:
    """A byte string for every id, laid out in one array."""

    def __init__(self, strings: list[bytes]):
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.counts = np.fromiter(map(len, strings), np.int64, len(strings))
        self.start = np.cumsum(self.counts) - self.counts

    def __call__(self, ids: np.ndarray, first: np.ndarray) -> list[bytes]:
        """The strings of each row's ids ``ids[first[i]:first[i + 1]]``, joined."""
        counts = self.counts[ids]
        at = np.append(0, np.cumsum(counts))[first]
        data = self.data[_spans(self.start[ids], counts)].tobytes()
        return [data[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]


class PieceModel:
    """The vocabulary of a byte-pair model with byte fallback and without
    user-defined pieces.

    A model that rewrites its input (normalisation rules, trimmed or collapsed
    spaces, no space before the text), or lacks a piece for a byte or for a
    character of its pieces, is refused.
    """

    def __init__(self, content: bytes):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        n = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(n)]
        special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        ids = {piece: i for i, piece in enumerate(pieces) if not any(f(i) for f in special)}
        alphabet = sorted({c for piece in ids for c in piece})
        odd = " \ufb01  A\u0301 "  # a ligature, a combining accent and a double space
        complete = all(c in ids for c in alphabet) and sum(map(model.is_byte, range(n))) == 256
        if not complete or model.normalize(odd) != SPACE + odd.replace(" ", SPACE):
            raise ValueError("the model rewrites its input or lacks pieces for single bytes or characters")

        # The alphabet's letters are numbered from 1; 0 is any other character.
        letter = {c: i + 1 for i, c in enumerate(alphabet)}
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        self.blank = letter[SPACE]
        self.letter[ord(" ")] = self.blank
        self.symbol = np.array([model.unk_id(), *(ids[c] for c in alphabet)], np.int32)
        #: Letters that stand side by side in some piece.
        self.beside = np.zeros((len(alphabet) + 1, len(alphabet) + 1), bool)
        for piece in ids:
            for a, b in zip(piece[:-1], piece[1:], strict=True):
                self.beside[letter[a], letter[b]] = True

        # Every way to make a piece of two others. Rank 0 is the best score.
        levels, rank = np.unique([-model.get_score(i) for i in range(n)], return_inverse=True)
        self.rank = rank.astype(np.int32)
        pairs = {
            ids[piece[:k]] << 32 | ids[piece[k:]]: i
            for piece, i in ids.items()
            for k in range(1, len(piece))
            if piece[:k] in ids and piece[k:] in ids
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.made = np.array([pairs[k] for k in self.pairs.tolist()], np.int32)
        #: Ranks of several pieces: of their pairs only the leftmost merges in a round.
        self.shared = np.bincount(self.rank[np.unique(self.made)], minlength=len(levels)) > 1

        spelled = [piece.replace(SPACE, " ").encode() if piece in ids else b"" for piece in pieces]
        self.byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        for value, i in enumerate(self.byte.tolist()):
            spelled[i] = bytes([value])
        spelled[model.unk_id()] = " \u2047 ".encode()
        self.spelling = Spelling(spelled)
        self.decimal = Spelling([f"{i},".encode() for i in range(n)])
        self.opens_blank = np.array([piece in ids and piece.startswith(SPACE) for piece in pieces])

        # A long run of spaces starts anew after each longest piece of spaces, if that piece fills up.
        longest = max(len(piece) for piece in ids if not piece.strip(SPACE))
        run = np.full(longest, ids[SPACE], np.int32)
        inside = any(SPACE in piece.lstrip(SPACE) for piece in ids)
        self.period = 0 if inside or len(self._merge(run, np.array([longest]))[0]) > 1 else longest

    def _find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that two symbols make and its rank (``_NONE`` if they make none)."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        piece = self.made[at]
        return piece, np.where(self.pairs[at] == keys, self.rank[piece], _NONE)

    def _merge(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words of ``counts`` symbols each until no pair is left. Returns the
        pieces of all words and how many each has."""
        n_words = len(counts)
        word = np.repeat(np.arange(n_words), counts)
        piece, rank = np.zeros(len(symbols), np.int32), np.full(len(symbols), _NONE, np.int32)
        inner = np.flatnonzero(word[1:] == word[:-1])
        piece[inner], rank[inner] = self._find(symbols[inner], symbols[inner + 1])
        done = []
        while len(word):
            start = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, start), np.diff(np.append(start, len(word))))
            left = best == _NONE
            if left.any():
                done.append((word[left], symbols[left]))
                word, symbols, piece, rank, best = (x[~left] for x in (word, symbols, piece, rank, best))
                continue
            hit = np.flatnonzero(rank == best)
            # Of pairs that overlap, every second one merges, counted from the left.
            opens = np.append(True, np.diff(hit) > 1)
            since = np.arange(len(hit)) - np.flatnonzero(opens)[np.cumsum(opens) - 1]
            hit = hit[since % 2 == 0]
            leftmost = np.append(True, word[hit[1:]] != word[hit[:-1]])
            hit = hit[leftmost | ~self.shared[rank[hit]]]

            symbols[hit] = piece[hit]
            stays = np.ones(len(word), bool)
            stays[hit + 1] = False
            at = np.cumsum(stays)[hit] - 1
            word, symbols, piece, rank = (x[stays] for x in (word, symbols, piece, rank))
            # The pairs on both sides of a new piece are new.
            changed = np.zeros(len(word), bool)
            changed[at] = changed[at[at > 0] - 1] = True
            at = np.flatnonzero(changed)
            rank[at] = _NONE
            at = at[at + 1 < len(word)]
            at = at[word[at] == word[at + 1]]
            piece[at], rank[at] = self._find(symbols[at], symbols[at + 1])
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=n_words)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the number of ids before each text."""
        texts = Texts.of(column)
        filled = np.diff(texts.offsets) > 0
        if not filled.any():
            return np.zeros(0, np.int32), np.zeros(len(texts.offsets), np.int64)
        # Every text that isn't empty gets a space in front.
        data = np.insert(texts.data, texts.offsets[:-1][filled], ord(" "))
        offsets = texts.offsets + np.append(0, np.cumsum(filled))

        letters = self.letter[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
        begins = np.flatnonzero(data & 0xC0 != 0x80)  # of characters
        places = np.searchsorted(begins, offsets)
        cut = np.append(True, ~self.beside[letters[:-1], letters[1:]])
        cut[places[:-1][filled]] = True
        if self.period:
            # The last spaces of a run stay together, as one may join what follows.
            run, end, _ = Texts(data, places).runs(letters == self.blank)
            periods = (end - run - 1) // self.period
            cut[np.repeat(run, periods) + self.period * _spans(np.ones_like(run), periods)] = True
        at = np.flatnonzero(cut)
        start = begins[at]
        end = np.append(start[1:], len(data))

        _, chosen, word = np.unique(range_hashes(data, start, end), return_index=True, return_inverse=True)
        counts = np.diff(np.append(at, len(letters)))[chosen]
        letters = letters[_spans(at[chosen], counts)]
        strange = np.flatnonzero(letters[np.cumsum(counts) - counts] == 0)
        symbols, counts = self._merge(self.symbol[letters], counts)
        # A character outside the alphabet is a word of its own and becomes its bytes.
        first = np.cumsum(counts) - counts
        start, counts[strange] = start[chosen[strange]], (end - start)[chosen[strange]]
        first[strange] = len(symbols) + np.cumsum(counts[strange]) - counts[strange]
        symbols = np.append(symbols, self.byte[data[_spans(start, counts[strange])]])

        ids = symbols[_spans(first[word], counts[word])]
        return ids, np.append(0, np.cumsum(counts[word]))[np.searchsorted(at, places)]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        """The text of each row's ids ``ids[first[i]:first[i + 1]]``, none of them a control
        piece. The space in front goes; each byte that is no UTF-8 becomes U+FFFD."""
        begins = np.zeros(len(first) - 1, bool)
        filled = first[:-1] < first[1:]
        begins[filled] = self.opens_blank[ids[first[:-1][filled]]]
        return [x[skip:].decode(errors=_each_byte.__name__) for x, skip in zip(self.spelling(ids, first), begins.astype(int), strict=True)]


@lru_cache(maxsize=1)
def piece_model(file: TokenizerFile) -> PieceModel:
    """The tables of a ``.model`` file, made once in each worker."""
    return PieceModel(file.content)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``ids``, as the sentencepiece library
    gives them without begin and end ids, and ``decoded``, the text they stand for.

    A null text counts as an empty one and has no ids. Other columns are ignored.
    """
    file = TokenizerFile(model_path)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = piece_model(file)
        ids, first = model.encode(batch.column("text"))
        held = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids))
        return pa.record_batch([batch.column("doc_id"), held, pa.array(model.decode(ids, first), pa.string())], ["doc_id", "ids", "decoded"])

    texts = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text")
    return map_texts(texts, run, "doc_id long, ids array<int>, decoded string")


def piece_digests(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the decoded text."""
    file = TokenizerFile(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = piece_model(file)
        ids, first = model.encode(batch.column("text"))
        columns = {
            "doc_id": batch.column("doc_id"),
            "n_tokens": pa.array(first[1:] - first[:-1]),
            "ids_sha256": pa.array([sha256(x[:-1]).hexdigest() for x in model.decimal(ids, first)]),
            "decoded_sha256": pa.array([sha256(x.encode()).hexdigest() for x in model.decode(ids, first)]),
        }
        return pa.RecordBatch.from_pydict(columns)

    texts = documents(spark, source_dir).select("doc_id", "text")
    return map_texts(texts, run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
