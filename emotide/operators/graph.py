"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emotide.session import broadcast_if_small, stored, work_dir


def _with_least(pairs: DataFrame) -> DataFrame:
    """Rows (u, v, m): m is the least of u and all its neighbours v.

    The minima are written first. A small table of them is broadcast; a large
    one is joined in a way that lets Spark split the rows of a hot node.
    """
    least = stored(pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "least-neighbours")
    return pairs.join(broadcast_if_small(least), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour."""
    both = edges.union(edges.select("v", "u"))
    return _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    found = _with_least(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")))
    return (
        found.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        .where("u <> v")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the least node it can reach.

    ``edges`` has two columns of one orderable type. Large-star and
    small-star steps alternate until nothing changes, which takes about
    log(n) steps; a step only moves (node, node) pairs, and grouped minima
    are taken before the shuffle, so a node with very many links is no
    burden. Every step is checkpointed, so a lost executor costs one step.

    Returns (node, component) for each node with a link to another node;
    self links and null ends are ignored.
    """
    work_dir(edges.sparkSession)  # makes sure that a checkpoint folder is set
    u, v = edges.columns
    edges = edges.select(F.col(u).alias("u"), F.col(v).alias("v")).where("u <> v").distinct().checkpoint()
    before = None
    while True:
        edges = _small_star(_large_star(edges).distinct()).checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
