"""Vector codes against a plain version over all entries."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emotide.llm import vector_codes
from emotide.llm.vectors import with_integers

SCHEMA = "vec_id long, embedding array<float>, label int, code int, v string"


def _plain(vectors: list[list[int]], parts: int, entries: int, rounds: int):
    """Codebooks, codes and errors, one vector after the other."""
    width = len(vectors[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for v in vectors] for p in range(parts)]
    books = [[list(x) for x in column[:entries]] for column in cut]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), number) for number, entry in enumerate(book))

    for _ in range(rounds):
        for book, column in zip(books, cut):
            near = [nearest(x, book)[1] for x in column]
            for entry in set(near):
                members = [x for x, n in zip(column, near) if n == entry]
                book[entry] = [sum(c) // len(members) for c in zip(*members)]
    found = [[nearest(x, book) for x in column] for book, column in zip(books, cut)]
    return books, [([f[i][1] for f in found], sum(f[i][0] for f in found)) for i in range(len(vectors))]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(12)], i % 3 or None, 1, "clash") for i in range(90)]
    rows += [(200 + i, rows[0][1], 1, None, None) for i in range(20)]
    odd = [None, [], [None] * 12, [math.nan] * 12, [math.inf] * 12, [*rows[0][1][:11], -math.inf]]
    return rows + [(300 + i, vector, 1, 1, "") for i, vector in enumerate(odd)]


def test_codes_match_a_plain_version(spark, rows):
    vectors = with_integers(spark.createDataFrame(rows[::-1], SCHEMA), 1024).repartition(3).cache()
    whole = [[math.floor(float(np.float32(x)) * 1024) for x in v] for _, v, *_ in rows[:110]]
    books, codes = _plain(whole, parts=4, entries=16, rounds=4)
    fitted = vector_codes.fit_codebooks(vectors, entries=16)
    assert [book.tolist() for book in fitted] == books
    found = vector_codes.encode_vectors(vectors.withColumn("error", F.lit("clash")), fitted).orderBy("vec_id").collect()
    assert [(row["code"], row["error"]) for row in found] == codes
    assert [row["label"] for row in found] == [row[2] for row in rows[:110]]
    numbers = ",".join(str(n) for book in books for entry in book for n in entry)
    assert vector_codes.digest(fitted) == hashlib.sha256(numbers.encode()).hexdigest()


def test_nearest_entry_of_large_numbers_is_exact():
    rng = np.random.default_rng(2)
    for width, top in ((1, 5), (3, 400), (7, 2_000_000)):
        parts, entries = rng.integers(-top, top, (300, width)), rng.integers(-top, top, (40, width))
        distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        near, distance = vector_codes.nearest(parts, entries)
        assert (near == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_signs_are_ordered_by_their_changes():
    signs = vector_codes.walsh(8)
    assert (np.diff(signs, axis=1) != 0).sum(axis=1).tolist() == list(range(8))
    assert (signs @ signs.T == 8 * np.eye(8)).all()


def test_an_empty_table_has_no_codebooks(spark, rows):
    empty = with_integers(spark.createDataFrame(rows[110:], SCHEMA), 1024)
    assert vector_codes.fit_codebooks(empty) == []
    assert vector_codes.encode_vectors(empty, []).count() == 0
