"""Compresses vectors to a few bytes, in whole numbers only.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry of that part's codebook. Results are the same on every machine and
in every order of the rows, as no step rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from emotide.llm.vectors import matrix, with_integers
from emotide.session import broadcast_if_small, ensure_importable, stored, table_path

PARTS = 4
ENTRIES = 256
ROUNDS = 4
BLOCK_ROWS = 1024


def walsh(size: int) -> np.ndarray:
    """The Hadamard matrix of a power of two, its rows ordered by their changes of sign."""
    signs = np.ones((1, 1), np.int64)
    while len(signs) < size:
        signs = np.block([[signs, signs], [signs, -signs]])
    return signs[np.argsort((np.diff(signs, axis=1) != 0).sum(axis=1), kind="stable")]


def spectrum(parts: np.ndarray) -> np.ndarray:
    """Integer Walsh-Hadamard transform of rows, padded with zeros to a power of two.

    It keeps squared distances, but for the factor ``spectrum(x).shape[1]``.
    """
    size = 1 << max(parts.shape[1] - 1, 0).bit_length()
    return parts.astype(np.int64) @ walsh(size)[:, : parts.shape[1]].T


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; of equal ones the first.

    Distances add up coefficient by coefficient. Once an entry's sum exceeds the
    whole distance of a good guess, the entry is out.
    """
    x, c = spectrum(parts), spectrum(entries)
    size = x.shape[1]
    # the largest possible sum decides whether 32 bits hold it
    largest = size * parts.shape[1] * (int(np.abs(parts).max()) + int(np.abs(entries).max())) ** 2
    kind = np.int32 if largest < 1 << 31 else np.int64
    x, c = x.T.astype(kind), c.T.astype(kind)
    sums = np.zeros((len(parts), len(entries)), kind)
    gap = np.empty_like(sums)
    early = size - size // 4
    for k in range(early):
        np.subtract(x[k][:, None], c[k], out=gap)
        np.multiply(gap, gap, out=gap)
        np.add(sums, gap, out=sums)
    limit = ((x - c[:, sums.argmin(axis=1)]) ** 2).sum(axis=0, dtype=kind)
    row, entry = np.nonzero(sums <= limit[:, None])
    total = sums[row, entry]
    for k in range(early, size):
        total += (x[k][row] - c[k][entry]) ** 2
        left = np.flatnonzero(total <= limit[row])
        row, entry, total = row[left], entry[left], total[left]
    # rows are in order, so each one's least (distance, entry) is a minimum over its stretch
    best = np.minimum.reduceat(total.astype(np.int64) * len(entries) + entry, np.flatnonzero(np.diff(row, prepend=-1)))
    return best % len(entries), best // len(entries) // size


def _coded(column: pa.Array, books: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per part: its numbers, nearest entries and distances, for all rows of a column."""
    width = books[0].shape[1]
    rows = matrix(column, width * len(books))
    for part, book in enumerate(books):
        numbers = rows[:, part * width : (part + 1) * width]
        found = [nearest(numbers[at : at + BLOCK_ROWS], book) for at in range(0, len(numbers), BLOCK_ROWS)]
        yield numbers, np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _moved(vectors: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """One round: assign all parts, then replace each used entry by its parts' floored mean."""
    width = books[0].shape[1]
    names = [f"s{k}" for k in range(width)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(books), len(books[0]), width + 1), np.int64)
        for batch in batches:
            for part, (numbers, entry, _) in enumerate(_coded(batch.column("v"), books) if len(batch) else ()):
                order = np.argsort(entry, kind="stable")
                used, starts = np.unique(entry[order], return_index=True)
                sums[part, used, :width] += np.add.reduceat(numbers[order].astype(np.int64), starts)
                sums[part, used, width] += np.diff(starts, append=len(order))
        part, entry = np.nonzero(sums[:, :, width])
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), *map(pa.array, sums[part, entry].T)], names=["part", "entry", *names, "n"]
        )

    schema = "part long, entry long, " + ", ".join(f"{name} long" for name in [*names, "n"])
    totals = vectors.select("v").mapInArrow(add_up, schema).groupBy("part", "entry")
    moved = [book.copy() for book in books]
    for row in totals.agg(*[F.sum(name).alias(name) for name in [*names, "n"]]).collect():  # a row per entry
        moved[row["part"]][row["entry"]] = [row[name] // row["n"] for name in names]
    return moved


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """A codebook per part: the parts of the first vectors by vec_id, moved ``rounds`` times.

    ``vectors`` has vec_id and ``v``, a list of whole numbers whose length is a multiple
    of ``parts``. There are fewer entries if there are fewer vectors.
    """
    ensure_importable(vectors.sparkSession)
    first = [row["v"] for row in vectors.orderBy("vec_id", "v").select("v").limit(entries).collect()]
    if not first:
        return []
    if len({len(v) for v in first}) > 1 or len(first[0]) % parts:
        raise ValueError(f"vectors must have equal lengths, a multiple of {parts}")
    books = np.split(np.array(first, np.int64), parts, axis=1)
    for _ in range(rounds):
        books = _moved(vectors, books)
    return books


def encode_vectors(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Add ``code`` (an entry's number per part) and ``error`` (squared distance); drop ``v``."""
    ensure_importable(vectors.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                coded = list(_coded(batch.column("v"), books))
                codes = np.stack([entry for _, entry, _ in coded], axis=1)
                lists = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * len(books), codes.ravel())
                errors = pa.array(np.sum([distance for *_, distance in coded], axis=0))
                kept = [batch.column(name) for name in others]
                yield pa.RecordBatch.from_arrays([*kept, lists, errors], names=[*others, "code", "error"])

    others = [name for name in vectors.columns if name not in ("v", "code", "error")]
    schema = vectors.select(*others).schema.add("code", ArrayType(LongType())).add("error", LongType())
    return vectors.mapInArrow(encode, schema)


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' numbers in decimal, by part, entry and position."""
    numbers = ",".join(str(number) for book in books for number in book.ravel().tolist())
    return hashlib.sha256(numbers.encode()).hexdigest()


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code every sound vector of the table, with its error and the error of its whole label."""
    vectors = stored(with_integers(spark.read.parquet(table_path(folder, "embeddings")), 1024), "integer-vectors")
    books = fit_codebooks(vectors)
    coded = stored(encode_vectors(vectors, books), "vector-codes")
    labels = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    labels = broadcast_if_small(labels.withColumnRenamed("label", "of_label"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.concat_ws("", F.transform("code", lambda n: F.lpad(F.hex(n), 2, "0")))).alias("code"),
        "error",
        "label_error",
        F.lit(digest(books)).alias("codebooks_sha256"),
    )
