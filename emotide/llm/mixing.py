"""Sampling documents so that sources, languages and topics meet target shares."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emotide.llm.topics import with_topic
from emotide.session import broadcast_if_small, stored, table_path

POOLED = "(other)"
TEMPER = 0.7
STEPS = 200
STILL = 1e-8
MAX_COPIES = 4
#: No document is repeated more often, as further repeats teach a model little.
LOCAL_CELLS = 200_000
#: Up to this many combinations of categories are weighted on the driver, more by Spark jobs.


def _category(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(POOLED))


def tempered_targets(docs: DataFrame, columns: Sequence[str], tokens: Column, power: float = TEMPER) -> DataFrame:
    """Target shares that lift small categories: token shares to a power below one.

    Every category has its own. With several columns the share of each value
    is divided among the values of the next column within it. Returns the
    columns and ``share``.
    """
    docs = docs.select(*[_category(name).alias(name) for name in columns], tokens.alias("n"))
    shares = None
    for depth in range(1, len(columns) + 1):
        outer, names = list(columns[: depth - 1]), list(columns[:depth])
        sums = docs.groupBy(*names).agg(F.sum("n").cast("double").alias("n")).where("n > 0")
        raised = sums.select(*names, F.pow("n", F.lit(power)).alias("part"))
        whole = raised.groupBy(*outer).agg(F.sum("part").alias("whole"))
        if shares is None:
            shares = raised.crossJoin(F.broadcast(whole)).select(*names, (F.col("part") / F.col("whole")).alias("share"))
        else:
            within = whole.join(shares, outer)
            part = F.col("share") * F.col("part") / F.col("whole")
            shares = raised.join(within, outer).select(*names, part.alias("share"))
    return shares


def _raked_here(cells: pd.DataFrame, margins: Sequence[Sequence[str]]) -> np.ndarray:
    """The weights of :func:`rake`, computed in memory."""
    mass = cells["tokens"].to_numpy(float)
    groups = [cells.groupby(list(names), sort=False).ngroup().to_numpy() for names in margins]
    for _ in range(STEPS):
        before = mass
        for number, group in enumerate(groups):
            sums = np.bincount(group, mass)[group]
            mass = np.divide(mass * cells[f"share{number}"], sums, out=np.zeros(len(mass)), where=sums > 0)
        if np.abs(mass - before).sum() < STILL:
            break
    return mass / cells["tokens"].to_numpy(float)


def _raked_apart(cells: DataFrame, margins: Sequence[Sequence[str]]) -> DataFrame:
    """The weights of :func:`rake` by Spark jobs: a stored factor per category, one margin at a time."""
    factors: dict[int, DataFrame] = {}

    def weighted(without: int | None = None) -> DataFrame:
        others = [number for number in factors if number != without]
        found = reduce(
            lambda table, i: table.join(broadcast_if_small(factors[i].drop(f"mass{i}")), list(margins[i])), others, cells
        )
        return found.withColumn("weight", reduce(lambda a, i: a * F.col(f"factor{i}"), others, F.lit(1.0)))

    for _ in range(STEPS):
        moved = 0.0
        for i, names in enumerate(margins):
            table = weighted(without=i).withColumn("mass", F.col("weight") * F.col("tokens"))
            if i in factors:
                table = table.join(broadcast_if_small(factors[i]), list(names))
            else:
                table = table.withColumns({f"factor{i}": F.lit(1.0), f"mass{i}": F.lit(0.0)})
            sums = table.groupBy(*names).agg(
                F.sum("mass").alias("sum"),
                F.sum(F.col("mass") * F.col(f"factor{i}")).alias(f"mass{i}"),
                F.max(f"mass{i}").alias("last"),
                F.max(f"share{i}").alias("share"),
            )
            factor = F.when(F.col("sum") > 0, F.col("share") / F.col("sum")).otherwise(0.0)
            factors[i] = stored(sums.select(*names, factor.alias(f"factor{i}"), f"mass{i}", "last"), "mix-factors")
            moved += factors[i].agg(F.sum(F.abs(F.col(f"mass{i}") - F.col("last")))).first()[0] or 0.0
            factors[i] = factors[i].drop("last")
        if moved < STILL:
            break
    return weighted().select(*cells.columns, "weight")


def rake(cells: DataFrame, margins: Sequence[Sequence[str]]) -> DataFrame:
    """Add ``weight`` per token to each cell by iterative proportional fitting.

    ``cells`` is a stored table with the columns of all margins, ``tokens``,
    and for margin i the target ``share<i>`` of the cell's category. Each step
    scales the weights so that one margin's shares equal its targets, in turn,
    until none moves. Where targets contradict each other, the last margin's
    are met and the others approached. However many cells there are, each
    category keeps its own target.
    """
    if cells.count() > LOCAL_CELLS:
        return stored(_raked_apart(cells, margins), "mix-weights")
    local = cells.toPandas()
    local["weight"] = _raked_here(local, margins) if len(local) else 0.0
    schema = cells.schema.add("weight", "double")
    return cells.sparkSession.createDataFrame(list(local.itertuples(index=False, name=None)), schema)


def _copies(weights: DataFrame, share: float, most: float) -> Column:
    """Expected copies in each cell: in proportion to its weight, up to ``most``, and ``share`` of all tokens in sum."""
    tokens, scale, before = F.col("tokens"), 1.0, 0.0
    while True:
        copies = F.least(F.col("weight") * scale, F.lit(float(most)))
        everything, reached = weights.agg(F.sum("tokens"), F.sum(tokens * copies)).first()
        wanted = share * (everything or 0.0)
        # it stops growing where all cells are full
        if not reached or abs(reached - wanted) <= STILL * wanted or abs(reached - before) <= STILL * wanted:
            return copies
        scale, before = scale * wanted / reached, reached


def mixed(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str, float]] | Sequence[DataFrame],
    tokens: Column,
    share: float = 0.5,
    seed: int = 0,
    counts: DataFrame | None = None,
    max_copies: float = float("inf"),
) -> DataFrame:
    """Add ``expected_copies``, ``copies``, ``sample_probability`` and ``sampled`` to every document.

    ``targets`` maps columns of ``docs`` to the wanted share of tokens per
    value; values without a target, and nulls, count as ``(other)``. Or it
    lists tables of columns and their ``share``, as made by
    :func:`tempered_targets`. The expected sample holds ``share`` times the
    tokens of the documents and meets the targets: a document whose weight asks
    for more than one copy gets the whole ones for certain and one more by
    chance. ``sampled`` tells whether it has any copy, ``sample_probability``
    how likely that was. The draw depends on a document's id and text alone, so
    equal rows share their fate. Documents without tokens are never drawn
    where their cell has none. No document has more than ``max_copies``; the others
    then make up the size of the sample, and :func:`reached_shares` tells which targets
    are left unmet. ``counts`` may hold the tokens already summed by
    the target columns; it then spares a pass over the documents.
    """
    spark, listed = docs.sparkSession, {}
    if isinstance(targets, Mapping):
        listed = {name: list(shares) for name, shares in targets.items()}
        targets = [
            spark.createDataFrame([(str(c), float(s)) for c, s in shares.items()], f"`{name}` string, share double")
            for name, shares in targets.items()
        ]
    margins = [[name for name in table.columns if name != "share"] for table in targets]
    names = list(dict.fromkeys(name for margin in margins for name in margin))
    keys = {
        f"__{name}": F.when(_category(name).isin(listed[name]), _category(name)).otherwise(POOLED)
        if name in listed
        else _category(name)
        for name in names
    }
    keyed = docs.withColumns(keys)
    counted = keyed if counts is None else counts.withColumns(keys)
    cells = counted.groupBy(*keys).agg(F.sum(tokens).cast("double").alias("tokens")).where("tokens > 0")
    for number, (table, margin) in enumerate(zip(targets, margins)):
        wanted = table.select(*[F.col(n).alias(f"__{n}") for n in margin], F.col("share").alias(f"share{number}"))
        cells = cells.join(wanted, [f"__{n}" for n in margin], "left")
    cells = stored(cells.fillna(0.0), "mix-cells")
    weights = rake(cells, [[f"__{n}" for n in margin] for margin in margins])
    copies = _copies(weights, share, max_copies)
    rates = weights.select(*keys, copies.alias("expected_copies"))
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / F.lit(float(2**53))
    whole = F.floor("expected_copies")
    return (
        keyed.drop("expected_copies", "copies", "sample_probability", "sampled")
        .join(broadcast_if_small(rates), list(keys), "left")
        .drop(*keys)
        .fillna(0.0, ["expected_copies"])
        .withColumn("copies", (whole + (drawn < F.col("expected_copies") - whole).cast("int")).cast("int"))
        .withColumn("sample_probability", F.least("expected_copies", F.lit(1.0)))
        .withColumn("sampled", F.col("copies") > 0)
    )


def reached_shares(docs: DataFrame, targets: DataFrame, tokens: Column) -> DataFrame:
    """Target share of each category beside its expected and its drawn share of the sample's tokens."""
    names = [name for name in targets.columns if name != "share"]
    sums = docs.groupBy(*[_category(name).alias(name) for name in names]).agg(
        F.sum(tokens * F.col("expected_copies")).alias("expected"), F.sum(tokens * F.col("copies")).alias("drawn")
    )
    whole = sums.agg(F.sum("expected").alias("all_expected"), F.sum("drawn").alias("all_drawn"))
    return (
        targets.join(sums, names, "left")
        .crossJoin(F.broadcast(whole))
        .select(
            *names,
            F.col("share").alias("target"),
            (F.col("expected") / F.col("all_expected")).alias("expected"),
            (F.col("drawn") / F.col("all_drawn")).alias("drawn"),
        )
    )


def mixed_by_topic(docs: DataFrame) -> DataFrame:
    """Mix documents to tempered shares of source, language and topic.

    A ``topic`` column is used as it is, and its shares are a target of their own.
    Without one, topics are learned from the texts and balanced within each
    language, since the words that tell them apart are those of one language. A token is taken as four bytes
    of text. Adds ``topic``, ``tokens`` and the columns of :func:`mixed`.
    """
    size = F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / 4)
    given = "topic" in docs.columns
    docs = docs.withColumn("tokens", size)
    docs = stored(docs, "topics") if given else with_topic(docs)
    tokens = F.col("tokens")
    counts = stored(docs.groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens")), "token-counts")
    margins = [["source"], ["lang"], ["topic"]] if given else [["source"], ["lang", "topic"]]
    targets = [tempered_targets(counts, names, tokens) for names in margins]
    return mixed(docs, targets, tokens, counts=counts, max_copies=MAX_COPIES)


def sampled_documents(docs: DataFrame) -> DataFrame:
    """The sample of :func:`mixed_by_topic`: a row per copy, with the columns of ``docs`` as they were."""
    used = ("doc_id", "text", "source", "lang", "topic")
    aside = {name: f"__kept{number}" for number, name in enumerate(docs.columns) if name not in used}
    found = mixed_by_topic(docs.withColumnsRenamed(aside)).where("sampled")
    copies = found.withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies")))
    return copies.select(*[F.col(aside.get(name, name)).alias(name) for name in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Expected and drawn copies of every document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return mixed_by_topic(docs).select(
        "doc_id", "source", "lang", "topic", "tokens", "sample_probability", "sampled", "expected_copies", "copies"
    )
