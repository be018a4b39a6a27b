"""Token ids of documents in bit-packed files with random access.

A file holds, little-endian: the magic ``IDBITS01``; blocks of 65,536 ids,
each id in the fewest bits that the vocabulary needs; the offsets of the
blocks; for each document its first id's number, its doc_id and whether that
is null; and a tail of four 64-bit numbers: bits per id, ids, documents, and
where the block offsets start.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emotide.llm.token_ids import default_tokenizer, encoder
from emotide.session import ensure_importable, new_run_dir, stored, table_path
from emotide.sources.shared_files import create, open_file

MAGIC = b"IDBITS01"
BLOCK = 65_536
END_ID = 2


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive fields of ``bits`` bits, least bit first."""
    fields = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return fields[:, : bits // 8].tobytes()
    return np.packbits(np.unpackbits(fields, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits % 8 == 0:
        whole = np.zeros((count, 4), np.uint8)
        whole[:, : bits // 8] = np.frombuffer(data, np.uint8).reshape(count, -1)
        return whole.view("<u4").reshape(-1)
    flat = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little")
    fields = np.zeros((count, 32), np.uint8)
    fields[:, :bits] = flat.reshape(count, bits)
    return np.packbits(fields, axis=1, bitorder="little").view("<u4").reshape(-1)


class TokenFileWriter:
    """Appends documents to a new file; ``close`` writes the index."""

    def __init__(self, path: str, vocabulary: int) -> None:
        self.file, self.bits = create(path), max(1, int(vocabulary - 1).bit_length())
        self.file.write(MAGIC)
        self.at, self.total = len(MAGIC), 0
        self.blocks: list[int] = []
        self.starts: list[int] = []
        self.names: list[int | None] = []
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.names.append(doc_id)
        self.starts.append(self.total)
        self.total += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // BLOCK * BLOCK
            for start in range(0, whole, BLOCK):
                self._write_block(ids[start : start + BLOCK])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _write_block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.blocks.append(self.at)
        self.file.write(data)
        self.at += len(data)

    def close(self) -> None:
        if self.n_waiting:
            self._write_block(np.concatenate(self.waiting))
        self.file.write(np.array(self.blocks, "<i8").tobytes())
        self.file.write(np.array(self.starts, "<i8").tobytes())
        self.file.write(np.array([name or 0 for name in self.names], "<i8").tobytes())
        self.file.write(np.array([name is None for name in self.names], np.uint8).tobytes())
        self.file.write(np.array([self.bits, self.total, len(self.names), self.at], "<i8").tobytes())
        self.file.close()


class TokenFile:
    """Reads any document of a file without reading the others."""

    def __init__(self, path: str) -> None:
        self.file = open_file(path)
        size = self.file.size()
        self.bits, self.total, count, at = np.frombuffer(self.file.read_at(32, size - 32), "<i8").tolist()
        index = self.file.read_at(size - 32 - at, at)
        n_blocks = -(-self.total // BLOCK)
        numbers = np.frombuffer(index, "<i8", n_blocks + 2 * count)
        self.blocks = np.append(numbers[:n_blocks], at)
        self.starts = np.append(numbers[n_blocks : n_blocks + count], self.total)
        missing = np.frombuffer(index, np.uint8, count, 8 * len(numbers))
        self.names = [None if gone else name for name, gone in zip(numbers[n_blocks + count :].tolist(), missing)]
        self.block = lru_cache(4)(self._block)

    def _block(self, number: int) -> np.ndarray:
        start, end = int(self.blocks[number]), int(self.blocks[number + 1])
        return unpack(self.file.read_at(end - start, start), self.bits, min(BLOCK, self.total - number * BLOCK))

    def ids(self, document: int) -> np.ndarray:
        """Ids of the document at this place in the file."""
        start, end = int(self.starts[document]), int(self.starts[document + 1])
        parts = [
            self.block(n)[max(start - n * BLOCK, 0) : end - n * BLOCK]
            for n in range(start // BLOCK, -(-end // BLOCK))
        ]
        return np.concatenate(parts) if parts else np.empty(0, "<u4")


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Encode all texts and write them in ascending order of doc_id, a file per partition.

    Every document gets ``end_id`` at its end; a null text is an empty one.
    Null ids come first; rows with equal ids are ordered by their text's hash.
    Returns the files: part (their order), path, n_ids. A repeated task writes
    a new file, and only the one it reports last is listed.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    folder = new_run_dir(spark, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_path)
        part, out = TaskContext.get().partitionId(), None
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.ids"
        for batch in batches:
            if out is None:
                out = TokenFileWriter(path, max(tokens.size, end_id + 1))
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                out.add(name, np.append(tokens.encode(text.as_py()), np.uint32(end_id)))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_ids": [out.total]})

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("hash"))
    ordered = ordered.repartitionByRange("doc_id", "hash").sortWithinPartitions("doc_id", "hash")
    return stored(ordered.select("doc_id", "text").mapInArrow(write, "part long, path string, n_ids long"), "token-index")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the listed files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it, across files.
    """
    ensure_importable(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                source = TokenFile(path)
                sums = [zlib.crc32(source.ids(n).astype("<u4").tobytes()) for n in range(len(source.names))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(source.names, pa.int64()),
                        pa.array(source.starts[:-1] + before),
                        pa.array(np.diff(source.starts)),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # one row per file, so a single ordered sum is cheap
    before = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    placed = files.select("path", before.alias("before")).repartition(max(files.count(), 1))
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token ids of all documents and describe them from the files.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    docs = spark.read.parquet(table_path(folder, "documents"))
    return read_token_files(write_token_files(docs, tokenizer_path or default_tokenizer()))
