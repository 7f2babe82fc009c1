"""Token ids in files of independent zstandard frames.

Each document is a frame of its own with a checksum, so a reader decompresses
only the documents it asks for. A file ends with the seek table of zstandard's
seekable format (sizes and checksum of every frame) and just before it a
skippable frame lists the documents' ids and the width of a token id. Any
zstandard tool can decompress the whole file.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.storage import documents, run_folder, stored
from vitrine.llm.tokens import TokenizerFile
from vitrine.llm.words import slices

_SEEK_TABLE, _INDEX, _SEEKABLE = 0x184D2A5E, 0x184D2A50, 0x8F92EAB1


def _open(path: str, mode: str) -> BinaryIO:
    """A file of any store that Arrow reaches by URI."""
    store, name = fs.FileSystem.from_uri(path)
    return store.open_output_stream(name, compression=None) if mode == "w" else store.open_input_file(name)


class TokenFileWriter:
    """Appends documents to an open file; ``close`` writes index and seek table."""

    def __init__(self, file: BinaryIO, width: int):
        import zstandard

        self.file, self.kind = file, np.dtype(f"<u{width}")
        self.compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self.ids: list[int | None] = []
        self.table = bytearray()

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        import xxhash

        content = tokens.astype(self.kind).tobytes()
        frame = self.compressor.compress(content)
        self.file.write(frame)
        self.ids.append(doc_id)
        self.table += struct.pack("<III", len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF)

    def close(self) -> None:
        known = np.array([i is not None for i in self.ids], np.uint8)
        ids = np.array([i or 0 for i in self.ids], "<i8")
        index = struct.pack("<B", self.kind.itemsize) + known.tobytes() + ids.tobytes()
        self.file.write(struct.pack("<II", _INDEX, len(index)) + index)
        self.table += struct.pack("<III", len(index) + 8, 0, 0)
        frames = len(self.ids) + 1
        self.file.write(struct.pack("<II", _SEEK_TABLE, len(self.table) + 9) + self.table)
        self.file.write(struct.pack("<IBI", frames, 0x80, _SEEKABLE))
        self.file.close()


class TokenFile:
    """Reads single documents of a file without the others."""

    def __init__(self, file: BinaryIO):
        import zstandard

        self.file = file
        size = file.seek(0, os.SEEK_END)
        frames, _, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != _SEEKABLE:
            raise ValueError("the file has no seek table")
        table = np.frombuffer(self._read(size - 9 - 12 * frames, 12 * frames), "<u4").reshape(-1, 3)
        self.sizes, self.checksums = table[:-1, :2], table[:-1, 2]
        self.starts = np.append(0, np.cumsum(table[:, 0], dtype=np.int64))
        index = self._read(int(self.starts[-2]) + 8, int(table[-1, 0]) - 8)
        self.kind = np.dtype(f"<u{index[0]}")
        known = np.frombuffer(index, np.uint8, frames - 1, 1)
        ids = np.frombuffer(index, "<i8", frames - 1, frames)
        self.ids = [int(i) if k else None for i, k in zip(ids, known, strict=True)]
        self.decompressor = zstandard.ZstdDecompressor()

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def tokens(self, place: int) -> np.ndarray:
        """Ids of the document at ``place``; fails if its checksum does."""
        import xxhash

        packed, size = map(int, self.sizes[place])
        content = self.decompressor.decompress(self._read(int(self.starts[place]), packed), max_output_size=size)
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.checksums[place]:
            raise ValueError(f"frame {place} is damaged")
        return np.frombuffer(content, self.kind)

    def find(self, doc_id: int) -> list[np.ndarray]:
        """Ids of every copy of a document in the file."""
        return [self.tokens(place) for place, i in enumerate(self.ids) if i == doc_id]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None, by_id: bool = True
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) in ascending order of id into files in
    ``folder``, one a task, and return the list of files: ``part`` (their
    order), ``file``, ``n_docs`` and ``n_tokens``. Without ``by_id`` the rows
    keep the order they come in, as a shuffled training mix needs.

    ``end_id`` is appended to every document. A null text counts as an empty
    one. Repeated rows are written as often as they come; rows without an id
    come first. A task that runs twice writes two files, and only the one that
    it reported counts.
    """
    tokenizer = TokenizerFile(tokenizer_path)
    width = 2 if max(tokenizer.vocabulary_size(), end_id or 0) < 1 << 16 else 4
    end = np.array([] if end_id is None else [end_id], np.uint32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}.zst"
        writer, total = None, 0
        for batch in batches:
            for piece in slices(batch):
                writer = writer or TokenFileWriter(_open(f"{folder}/{name}", "w"), width)
                ids, first = tokenizer.encoder()(piece.column("text"))
                for row, doc_id in enumerate(piece.column("doc_id").to_pylist()):
                    writer.add(doc_id, np.append(ids[first[row] : first[row + 1]], end))
                total += len(ids) + len(end) * piece.num_rows
        if writer:
            writer.close()
            row = {"part": part, "file": name, "n_docs": len(writer.ids), "n_tokens": total}
            yield pa.RecordBatch.from_pylist([row])

    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    if by_id:
        rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(rows.mapInArrow(write, "part long, file string, n_docs long, n_tokens long"), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the files that ``write_token_files`` listed:
    ``doc_id``, ``start``, the number of ids of all documents before it,
    ``n_tokens``, and ``ids_crc32`` over its ids as unsigned 32-bit integers.

    The list has one row a file; it passes through the driver to number them.
    """
    listed = sorted(files.select("part", "file", "n_tokens").collect())
    starts = np.append(0, np.cumsum([row.n_tokens for row in listed], dtype=np.int64)).tolist()
    spark = files.sparkSession
    rows = [(row.file, start) for row, start in zip(listed, starts, strict=False)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with _open(f"{folder}/{row['file']}", "r") as opened:
                    file, start, out = TokenFile(opened), row["start"], []
                    for place, doc_id in enumerate(file.ids):
                        ids = file.tokens(place).astype("<u4")
                        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                    columns = [pa.array(x, pa.int64()) for x in zip(*out, strict=True)]
                    yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = spark.createDataFrame(rows, "file string, start long").repartition(max(1, len(rows)))
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_corpus(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write every document's token ids, closed by id 2, to files in a new
    folder and return what the files hold."""
    return tokenize(documents(spark, source_dir), tokenizer_path)


def tokenize(docs: DataFrame, tokenizer_path: str | None = None, by_id: bool = True) -> DataFrame:
    """Token files of ``docs`` in a new folder, read back."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = run_folder(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, folder, tokenizer_path, end_id=2, by_id=by_id), folder)
