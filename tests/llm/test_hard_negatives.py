"""Mined negatives against a search of all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emotide.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, cell string, rank int"


def _rows(n: int, seed: int, width: int = 7) -> list[tuple]:
    rng = random.Random(seed)
    middles = [[rng.gauss(0, 0.3) for _ in range(width)] for _ in range(4)]
    return [(i, [x + rng.gauss(0, 0.15) for x in middles[i % 4]], i % 3, "clash", 1) for i in range(n)]


def _plain(rows: list[tuple], every: int) -> set[tuple]:
    whole = [(i, [math.floor(float(np.float32(x)) * 256) for x in v], label) for i, v, label, *_ in rows]
    found = set()
    for anchor, vector, label in whole:
        if anchor % every == 0:
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in whole if i != anchor)
            for high, match in [(-s, i) for s, i, other in scored if other == label][:5]:
                near = [(-s, i) for s, i, other in scored if other != label and 80 * high <= -100 * s <= 100 * high]
                found |= {(anchor, match, rank, i, high, s) for rank, (s, i) in enumerate(near[:5], 1)}
    return found


@pytest.mark.parametrize("block_rows", [65_536, 50])
def test_mining_finds_what_a_full_search_finds(spark, monkeypatch, block_rows):
    rows = _rows(400, 1) + [(1000 + i, _rows(1, 1)[0][1], i % 2, None, None) for i in range(150)]
    odd = [None, [], [None] * 7, [math.nan] * 7, [math.inf] * 7]
    unsound = [(2000 + i * 10, vector, 1, "", 1) for i, vector in enumerate(odd)] + [(3000, rows[0][1], None, "", 1)]
    monkeypatch.setattr(mining, "SAMPLE_ROWS", 300)
    monkeypatch.setattr(mining, "ANCHOR_BYTES", 2_000)
    table = spark.createDataFrame(rows[::-1] + unsound, SCHEMA).repartition(3)
    found = [tuple(row) for row in mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain(rows, 10)


def test_search_stops_before_it_has_seen_all_rows(monkeypatch):
    rng = np.random.default_rng(1)
    rows = np.concatenate([rng.normal(200 * side, 5, (4000, 6)) for side in (1, -1)]).round()
    centres = mining.fit_centres(rows[::50], 8)
    first, second = (mining._nearest(half, middle) for half, middle in zip(mining._halves(rows), centres))
    block = mining.Block(np.arange(8000), np.arange(8000) % 2, first * len(centres[1]) + second, rows, centres)
    seen = []
    visits = block.visits
    monkeypatch.setattr(block, "visits", lambda vector: (seen.append(cell) or (b, cell) for b, cell in visits(vector)))
    [(ids, scores)] = block.search(0, rows[0], 0, True, np.array([-np.inf]), np.array([np.inf]), 5)
    every = rows @ rows[0]
    best = sorted((-every[i], i) for i in range(2, 8000, 2))[:5]
    assert list(zip(-scores, ids)) == best
    assert sum(cell.stop - cell.start for cell in seen) < 5000


def test_an_empty_table_has_no_negatives(spark):
    empty = mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0)
    assert empty.count() == 0 and empty.columns[:3] == ["anchor_id", "positive_id", "rank"]
