"""Packs documents into training sequences whose costs are close to each other.

The cost of a piece of n tokens in a transformer of width w is taken as
``6 * w * n + n * n``: one part for the layers that see each token alone, one for
the attention of the piece to itself.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emotide.llm.token_ids import default_tokenizer, encoder
from emotide.session import ensure_importable, table_path

MODEL_WIDTH = 768
GROUP_TOKENS = 2_000_000
#: Documents are packed in groups of about this many tokens.
PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


def rooms(tokens: int, length: int) -> list[int]:
    """Sequence lengths that hold exactly ``tokens``: whole ones, then falling powers of two."""
    rest = tokens % length
    return [length] * (tokens // length) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def assign(lengths: list[int], length: int, width: int = MODEL_WIDTH) -> Iterator[tuple[int, int, int, int, int]]:
    """Place pieces into sequences: (piece, start in it, tokens, sequence, offset there).

    The longest waiting piece goes to the sequence of least cost that has room for
    it. If none has, it fills the one with the most room, and the rest waits on.
    """
    room = np.array(rooms(sum(lengths), length), np.int64)
    size, cost = room.copy(), np.zeros(len(room), np.int64)
    waiting = [(-n, piece, 0) for piece, n in enumerate(lengths)]
    heapq.heapify(waiting)
    while waiting:
        n, piece, start = heapq.heappop(waiting)
        fits = room >= -n
        if fits.any():
            place, taken = int(np.where(fits, cost, np.iinfo(np.int64).max).argmin()), -n
        else:
            place = int(room.argmax())
            taken = int(room[place])
            heapq.heappush(waiting, (n + taken, piece, start + taken))
        yield piece, start, taken, place, int(size[place] - room[place])
        room[place] -= taken
        cost[place] += 6 * width * taken + taken * taken


def _packed(group: list[tuple[int | None, np.ndarray]], length: int, first: int) -> tuple[pa.RecordBatch, int]:
    """Pack one group of documents; also tell the number of sequences."""
    # a document gives whole sequences and one shorter piece at its end
    whole = [(doc, start) for doc, (_, ids) in enumerate(group) for start in range(0, len(ids) - length + 1, length)]
    rows = [(doc, start, length, number, 0) for number, (doc, start) in enumerate(whole)]
    ends = [(doc, len(ids) // length * length) for doc, (_, ids) in enumerate(group) if len(ids) % length]
    used = len(whole)
    for piece, start, taken, place, offset in assign([len(group[doc][1]) - at for doc, at in ends], length):
        doc, at = ends[piece]
        rows.append((doc, at + start, taken, len(whole) + place, offset))
        used = max(used, len(whole) + place + 1)
    columns = [
        [group[doc][0] for doc, *_ in rows],
        [start for _, start, *_ in rows],
        [taken for _, _, taken, *_ in rows],
        [group[doc][1][start : start + taken].tobytes() for doc, start, taken, *_ in rows],
        [len(group[doc][1]) for doc, *_ in rows],
        [first + number for *_, number, _ in rows],
        [offset for *_, offset in rows],
    ]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES), used


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Encode all texts and place every id in a sequence of at most ``length`` ids.

    Returns a row per piece of a document: doc_id, start (ids of the document
    before it), length, ids (little-endian unsigned 32-bit integers), doc_tokens,
    sequence_id and offset. ``end_id`` ends each document; a null text is an empty
    one, and repeated rows are packed one by one. Each task packs its own
    documents, in groups. No sequence needs padding: the last few of a group
    have a power of two as their length, all others are full. Sequence ids are
    unique but leave gaps.
    """
    ensure_importable(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, first = encoder(tokenizer_path), TaskContext.get().partitionId() << 36
        group, size = [], 0
        for batch in batches:
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                group.append((name, np.append(tokens.encode(text.as_py()), np.uint32(end_id))))
                size += len(group[-1][1])
                if size >= group_tokens:
                    packed, used = _packed(group, length, first)
                    yield packed
                    group, size, first = [], 0, first + used
        yield _packed(group, length, first)[0]

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """Join the pieces of each sequence: sequence_id, ids, and lengths (of its pieces, in order)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", joined.alias("ids"), F.col("parts.length").alias("lengths"))
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents and describe each piece, with a checksum in place of its ids."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    pieces = pack_documents(docs, tokenizer_path or default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
