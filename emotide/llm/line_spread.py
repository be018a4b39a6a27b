"""Removal of boilerplate lines: those found on many sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emotide.session import broadcast_if_small, stored, table_path

MIN_SITES = 5
SKETCH_BITS = 12
NEAR = 0.15
#: Estimates within this share of the threshold are counted exactly; it is nine standard errors.

WHITE_SPACE = " \t\n\v\f\r"


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of lines found on at least ``min_sites`` sites, from rows (line, site, doc, at).

    Lines on a single site are put aside by comparing their least and greatest
    site. The others get a HyperLogLog sketch of their sites, merged from
    partial sketches of each task; only where its estimate is near the
    threshold are the distinct sites counted. ``first`` is the least (doc, at).
    """
    first = F.min(F.struct("doc", "at")).alias("first")
    spread = lines.groupBy("line").agg(F.min("site").alias("a"), F.max("site").alias("b"), first)
    spread = broadcast_if_small(stored(spread.where("a <> b").select("line", "first"), "spread-lines"))
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites")
    found = stored(lines.join(spread, "line").groupBy("line").agg(sites, F.first("first").alias("first")), "line-sites")
    near = found.where(F.abs(F.col("sites") - min_sites) <= NEAR * min_sites + 1)
    exact = (
        lines.join(broadcast_if_small(near.select("line")), "line")
        .select("line", "site")
        .distinct()
        .groupBy("line")
        .agg(F.count("*").alias("exact"))
    )
    return (
        found.join(exact, "line", "left").where(F.coalesce("exact", "sites") >= min_sites).select("line", "first")
    )


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Remove lines that stand on many sites from all documents but the first.

    ``source`` names a document's site (null is a site of its own). Lines are
    compared without the white space around them; blank lines stay. The
    occurrence in the document with the least hash of id and text stays, so no
    content is lost for good. Returns doc_id, text (null stays null), n_lines
    and n_removed for every row; equal rows are treated alike.
    """
    keyed = docs.select("doc_id", "text", "source", F.xxhash64("doc_id", "text").alias("doc"))
    lines = (
        keyed.select("doc", F.coalesce("source", F.lit("")).alias("site"), F.posexplode(F.split("text", "\n")))
        .where(F.col("col").rlike(r"[^\x20\x09-\x0D]"))
        .select("doc", "site", F.col("pos").alias("at"), F.xxhash64(F.btrim("col", F.lit(WHITE_SPACE))).alias("line"))
    )
    boilerplate = broadcast_if_small(stored(boilerplate_lines(lines, min_sites), "boilerplate"))
    removed = (
        lines.join(boilerplate, "line")
        .where(F.struct("doc", "at") != F.col("first"))
        .groupBy("doc")
        .agg(F.collect_set("at").alias("removed"))
    )
    # a corpus has too many such documents for a broadcast; per partition their places fit in memory
    removed = stored(removed, "removed-lines").hint("shuffle_hash")
    none = F.array().cast("array<int>")
    return (
        keyed.join(removed, "doc", "left")
        .withColumns({"removed": F.coalesce("removed", none), "lines": F.split("text", "\n")})
        .select(
            "doc_id",
            F.when(F.size("removed") == 0, F.col("text"))
            .otherwise(F.array_join(F.expr("filter(lines, (line, at) -> not array_contains(removed, at))"), "\n"))
            .alias("text"),
            F.coalesce(F.when(F.col("text").isNotNull(), F.size("lines")), F.lit(0)).cast("long").alias("n_lines"),
            F.size("removed").cast("long").alias("n_removed"),
        )
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the boilerplate lines that their sources share."""
    return without_boilerplate(spark.read.parquet(table_path(folder, "documents")))
