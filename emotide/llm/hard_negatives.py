"""Finds hard negatives: vectors of another label that score almost as high as a true match.

The search is exact. An inverted multi-index splits each vector into two halves
and groups rows by the nearest centre of each half. For a query, every centre
gives the most that a half can add to the score, so cells are visited from the
most promising one on, until no unseen row can change the result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from emotide.llm.vectors import matrix, with_integers
from emotide.session import ensure_importable, stored

CENTRES = 16
SAMPLE_ROWS = 10_000
#: The centres are fitted on this many rows, picked by a hash of their ids.
BLOCK_ROWS = 65_536
VISIT_ROWS = 2_048
ANCHOR_BYTES = 32_000_000
#: Anchors are sent to the executors in lots of at most this size.


PAIRS = "anchor_id long, positive_id long, positive_score long"
TRIPLES = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def _halves(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows.astype(float), 2, axis=1)


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def fit_centres(sample: np.ndarray, centres: int = CENTRES, rounds: int = 5) -> list[np.ndarray]:
    """Centres of the two halves of the vectors, by k-means."""
    found = []
    for half in _halves(sample):
        middle = half[:centres].copy()
        for _ in range(rounds):
            near = _nearest(half, middle)
            for number in np.unique(near):
                middle[number] = half[near == number].mean(axis=0)
        found.append(middle)
    return found


def _cells(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of centres by the sum of their bounds, from the highest down."""
    a, b = np.argsort(-first), np.argsort(-second)
    x, y, a, b = first[a].tolist(), second[b].tolist(), a.tolist(), b.tolist()
    heap = [(-x[0] - y[0], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, a[i], b[j]
        if j + 1 < len(y):
            heapq.heappush(heap, (-x[i] - y[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(x):
            heapq.heappush(heap, (-x[i + 1] - y[0], i + 1, 0))


class Block:
    """Rows grouped by cell, searched by score."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, cells: np.ndarray, rows: np.ndarray, centres: list[np.ndarray]) -> None:
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order].astype(float)
        self.ends = np.searchsorted(cells[order], np.arange(len(centres[0]) * len(centres[1]) + 1)).tolist()
        self.centres, self.radii = centres, []
        for half, middle, near in zip(_halves(rows), centres, np.divmod(cells, len(centres[1]))):
            radius = np.full(len(middle), -np.inf)  # a centre without rows is never visited
            np.maximum.at(radius, near, np.sqrt(((half - middle[near]) ** 2).sum(axis=1)))
            self.radii.append(radius)

    def visits(self, vector: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Rows of the cells in turn, with the most that these and all later rows can score."""
        bounds = []
        for half, middle, radius in zip(np.array_split(vector, 2), self.centres, self.radii):
            bounds.append(middle @ half + np.sqrt(half @ half) * radius)
        for bound, a, b in _cells(*bounds):
            if bound == -np.inf:
                break
            start, end = self.ends[a * len(self.centres[1]) + b :][:2]
            if start < end:
                yield bound + 1e-6 * (1 + abs(bound)), slice(start, end)  # centres are rounded numbers
        yield -np.inf, slice(0, 0)

    def search(
        self, anchor: int, vector: np.ndarray, label: int, same: bool, low: np.ndarray, high: np.ndarray, top: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window from ``low`` to ``high``, ids and scores of the first ``top`` rows in it.

        Higher scores come first, then smaller ids. Only rows of the same label
        count, or only rows of others; the anchor itself never does.
        """
        best = [(np.empty(0, np.int64), np.empty(0))] * len(low)
        need = np.where(low <= high, low, np.inf)  # what a row must reach to matter
        found, size = [], 0
        for bound, cell in self.visits(vector):
            # a few cells are scored together, as many small steps would take longer
            if size >= VISIT_ROWS or bound < need.min() or bound == -np.inf:
                if found:
                    self._update(best, need, high, top, found, anchor, vector, label, same)
                    found, size = [], 0
                if (need > bound).all():
                    break
            found.append(cell)
            size += cell.stop - cell.start
        return best

    def _update(self, best, need, high, top, cells: list[slice], anchor: int, vector: np.ndarray, label: int, same: bool) -> None:
        """Score the rows of some cells and keep those that are among the first of a window."""
        scores = np.concatenate([self.rows[cell] @ vector for cell in cells])
        ids = np.concatenate([self.ids[cell] for cell in cells])
        labels = np.concatenate([self.labels[cell] for cell in cells])
        kept = np.flatnonzero(((labels == label) == same) & (ids != anchor) & (scores >= need.min()))
        scores, ids = scores[kept], ids[kept]
        for window in range(len(best)):
            fits = (scores >= need[window]) & (scores <= high[window])
            if fits.any():
                names, values = np.append(best[window][0], ids[fits]), np.append(best[window][1], scores[fits])
                order = np.lexsort((names, -values))[:top]
                best[window] = names[order], values[order]
                if len(order) == top:
                    need[window] = values[order[-1]]


def _blocks(batches: Iterator[pa.RecordBatch], width: int, centres: list[np.ndarray]) -> Iterator[Block]:
    waiting, size = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            waiting.append(batch)
            size += len(batch)
        if size >= BLOCK_ROWS or (batch is None and size):
            rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            columns = [rows.column(name).to_numpy() for name in ("vec_id", "label", "cell")]
            yield Block(*columns, matrix(rows.column("v"), width), centres)
            waiting, size = [], 0


def _with_cells(vectors: DataFrame, width: int, centres: list[np.ndarray]) -> DataFrame:
    """Add each row's cell: the nearest centre of its first half and that of its second."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                first, second = map(_nearest, _halves(matrix(batch.column("v"), width)), centres)
                yield batch.append_column("cell", pa.array(first * len(centres[1]) + second))

    return vectors.mapInArrow(assign, StructType([*vectors.schema, StructField("cell", LongType())]))


def _first(found: DataFrame, keys: list[str], score: str, name: str, top: int) -> DataFrame:
    """The first rows of each key over all blocks, ranked from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _table(columns: list[list[np.ndarray]], schema: str) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    arrays = [pa.array(np.concatenate([np.empty(0), *column]).astype(np.int64)) for column in columns]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _mine(
    index: DataFrame, anchors: DataFrame, width: int, centres: list[np.ndarray], positives: int, negatives: int, low: int
) -> DataFrame:
    """Positives, then negatives, of a lot of anchors that fits in memory."""
    context = index.sparkSession.sparkContext
    rows = anchors.select("vec_id", "label", "v").toPandas()
    vectors = np.stack(rows["v"]).astype(float) if len(rows) else np.empty((0, width))
    sent = context.broadcast(list(zip(rows["vec_id"].tolist(), vectors, rows["label"].tolist())))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        everything = np.array([-np.inf]), np.array([np.inf])
        for block in _blocks(batches, width, centres):
            columns = [], [], []
            for anchor in sent.value:
                [(ids, scores)] = block.search(*anchor, True, *everything, positives)
                for column, values in zip(columns, (np.full(len(ids), anchor[0]), ids, scores)):
                    column.append(values)
            yield _table(columns, PAIRS)

    found = _first(index.mapInArrow(match, PAIRS), ["anchor_id"], "positive_score", "positive_id", positives).toPandas()
    pairs = {name: (group["positive_id"].to_numpy(), group["positive_score"].to_numpy()) for name, group in found.groupby("anchor_id")}
    windows = context.broadcast(pairs)

    def miss(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, width, centres):
            columns = [], [], [], [], []
            for anchor in sent.value:
                if anchor[0] in windows.value:
                    matched, high = windows.value[anchor[0]]
                    least = -(-low * high // 100)
                    best = block.search(*anchor, False, least.astype(float), high.astype(float), negatives)
                    sizes = [len(ids) for ids, _ in best]
                    values = (
                        np.full(sum(sizes), anchor[0]), np.repeat(matched, sizes), np.repeat(high, sizes),
                        np.concatenate([ids for ids, _ in best]), np.concatenate([scores for _, scores in best]),
                    )
                    for column, part in zip(columns, values):
                        column.append(part)
            yield _table(columns, TRIPLES)

    found = index.mapInArrow(miss, TRIPLES)
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5, low: int = 80
) -> DataFrame:
    """For each anchor and each of its best matches, the best rows of other labels.

    ``rows`` has vec_id, embedding and label (a whole number). Rows without a label or
    with an unsound vector take no part. Components are multiplied by ``scale`` and
    rounded down; a score is the inner product with the anchor. The matches of an
    anchor are its first ``positives`` other rows of the same label. Their negatives
    score from ``low`` percent of the match's score up to that score. Higher scores
    come first, then smaller ids. An id that occurs several times is one anchor, but
    each of its rows can be found.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    spark = rows.sparkSession
    ensure_importable(spark)
    labelled = rows.where("label is not null").withColumn("label", F.col("label").cast("long"))
    vectors = with_integers(labelled, scale)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("v").limit(SAMPLE_ROWS).toPandas()["v"]
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if sample.empty:
        return spark.createDataFrame([], TRIPLES + ", rank int").select(*columns)
    width, centres = len(sample[0]), fit_centres(np.stack(sample))
    # neighbours share a partition; the id splits cells that hold very many rows
    index = stored(_with_cells(vectors, width, centres).repartitionByRange("cell", "vec_id"), "vector-index")
    anchors = stored(index.where(is_anchor).dropDuplicates(["vec_id"]), "anchors")
    lots = max(1, -(-anchors.count() * width * 8 // ANCHOR_BYTES))
    lot = F.pmod(F.xxhash64("vec_id"), F.lit(lots))
    found = [
        stored(_mine(index, anchors.where(lot == number), width, centres, positives, negatives, low), "hard-negatives")
        for number in range(lots)
    ]
    return reduce(DataFrame.unionByName, found).select(*columns)
