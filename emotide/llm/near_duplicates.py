"""Near-duplicate documents by MinHash banding, checked on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emotide.llm.shingles import hash_family, shingle_hashes, signature
from emotide.operators.graph import connected_components
from emotide.session import broadcast_if_small, ensure_importable, stored, table_path, work_dir

BANDS, ROWS = 32, 6
#: A pair at a similarity of 0.85 shares no band with probability 3e-7.

BLOCK_SHINGLES = 2_000_000
#: Larger candidate groups are compared in pairs of blocks of about this size.


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set digest, band keys and signature of every text."""
    family = hash_family(BANDS * ROWS)
    mix = np.random.default_rng(7).integers(1, 2**63, (1, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    numbers = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        out: dict[str, list] = {"n_shingles": [], "digest": [], "bands": [], "signature": []}
        for text in batch.column("text"):
            found = shingle_hashes(text.as_py())
            out["n_shingles"].append(len(found))
            if not len(found):
                for name in ("digest", "bands", "signature"):
                    out[name].append(None)
                continue
            scattered = found * np.uint64(0xC2B2AE3D27D4EB4F)
            scattered ^= scattered >> np.uint64(29)
            out["digest"].append(int((scattered * (found | np.uint64(1))).sum().view(np.int64)))
            least = signature(found, family)
            keys = (least.reshape(BANDS, ROWS).astype(np.uint64) * mix).sum(axis=1) + numbers
            keys ^= keys >> np.uint64(32)
            out["bands"].append((keys * np.uint64(0xD6E8FEB86659FD93)).view(np.int64))
            out["signature"].append(least.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_hash"),
                pa.array(out["n_shingles"], pa.int64()),
                pa.array(out["digest"], pa.int64()),
                pa.array(out["bands"], pa.list_(pa.int64())),
                pa.array(out["signature"], pa.binary()),
            ],
            names=["doc_id", "text_hash", "n_shingles", "digest", "bands", "signature"],
        )


def _links(threshold: int, group: pd.DataFrame) -> pd.DataFrame:
    """A spanning forest of the similar pairs in one group of candidates.

    Walks the similarity graph breadth first. A document is compared only
    with those that no walk has reached yet: by signature first, then, where
    the estimate is within five standard errors of the threshold, on the
    full sets.
    """
    nodes = group["digest"].to_numpy()
    sets = [shingle_hashes(text) for text in group["text"]]
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(ids, np.cumsum([len(s) for s in sets])[:-1])
    marks = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(len(nodes), -1)
    share = threshold / 100
    floor = share - 5 * (share * (1 - share) / marks.shape[1]) ** 0.5
    member = np.zeros(ids.max() + 1, bool)
    links, rest = [], np.arange(len(nodes))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            close = np.flatnonzero((marks[rest] == marks[one]).mean(axis=1) >= floor)
            member[sets[one]] = True
            reached = []
            for at in close:
                other = sets[rest[at]]
                both = int(np.count_nonzero(member[other]))
                if 100 * both >= threshold * (len(other) + len(sets[one]) - both):
                    reached.append(at)
            member[sets[one]] = False
            links += [(nodes[one], nodes[rest[at]]) for at in reached]
            queue += list(rest[reached])
            rest = np.delete(rest, reached)
    return pd.DataFrame(links, columns=["u", "v"], dtype="int64")


def _candidate_links(sketches: DataFrame) -> DataFrame:
    """Tie each distinct set to the least set in each of its bands' buckets."""
    sets = sketches.where("digest is not null").groupBy("digest").agg(F.first("bands").alias("bands"))
    buckets = sets.select("digest", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("digest").alias("least"), F.max("digest").alias("most"))
    shared = stored(shared.where("least <> most").select("bucket", "least"), "shared-buckets")
    return (
        buckets.join(broadcast_if_small(shared), "bucket")
        .where("digest <> least")
        .select("digest", "least")
    )


def _confirmed_links(docs: DataFrame, sketches: DataFrame, threshold: int) -> DataFrame:
    """Pairs of set digests whose full sets are similar, enough to span each component."""
    groups = connected_components(_candidate_links(sketches))
    # one document stands for all that have the same set
    chosen = (
        sketches.join(groups, F.col("digest") == F.col("node"))
        .groupBy("component", "digest")
        .agg(F.min(F.struct("doc_id", "text_hash", "n_shingles", "signature")).alias("one"))
        .select("component", "digest", "one.*")
        .checkpoint()
    )
    sizes = chosen.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "text")
    block, other = F.expr("int(pmod(xxhash64(digest), blocks))"), F.col("other")
    compared = (
        chosen.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
        .select("component", "digest", "signature", "text")
        .dropDuplicates(["component", "digest"])
        .join(sizes, "component")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .where("blocks = 1 or other <> block")
        .withColumns({"low": F.least("block", other), "high": F.greatest("block", other)})
    )
    return (
        compared.select("component", "low", "high", "digest", "signature", "text")
        .groupBy("component", "low", "high")
        .applyInPandas(lambda group: _links(threshold, group), "u long, v long")
    )


def near_duplicates(docs: DataFrame, threshold: int = 85) -> DataFrame:
    """Group documents whose sets of 5-word shingles are similar.

    Two documents are linked when their sets share at least ``threshold``
    percent of their union; linked documents form components. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored.

    How: 192 hash minima per text in 32 bands bring candidates together;
    candidate groups come from connected components over the bands' buckets,
    so no bucket is ever expanded into pairs; in each group signatures, then
    the full sets, confirm links. Equal sets are merged beforehand, which
    keeps masses of exact copies cheap. A group of *different* near copies is
    compared in pairs of blocks, whose number grows with the square of the
    group's size over ``BLOCK_SHINGLES``.

    Returns for every row: doc_id, n_shingles (0 without words), component_id
    (least doc_id in its component; its own where it is linked with nothing),
    kept (doc_id = component_id; true for a null id only if it has no linked
    document with an id), text_hash (xxhash64 of the text) and component_key
    (names the component even without ids). Null and empty texts are linked
    with nothing. Repeated rows get equal results. Sets are
    told apart by 64-bit digests.
    """
    spark = docs.sparkSession
    work_dir(spark)
    ensure_importable(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    sketches = docs.mapInArrow(
        _sketch,
        "doc_id long, text_hash long, n_shingles long, digest long, bands array<long>, signature binary",
    ).checkpoint()
    found = connected_components(_confirmed_links(docs, sketches, threshold))
    sets = sketches.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("least_id"))
    sets = sets.join(found, F.col("digest") == F.col("node"), "left").select(
        "digest", "least_id", F.coalesce("component", "digest").alias("component")
    )
    least = sets.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = sets.join(least, "component").select(F.col("digest").alias("set"), "component_id", "component")
    return sketches.join(named, F.col("digest") == F.col("set"), "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (F.col("set").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept"),
        "text_hash",
        F.col("component").alias("component_key"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: int = 85) -> DataFrame:
    """One document of each near-duplicate component, with all its columns.

    The one with the least doc_id stays (a null id only where no other has
    one); of rows equal in id and text, one. Documents without words all
    stay, as they are linked with nothing.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    chosen = (
        near_duplicates(docs, threshold)
        .where("component_key is not null")
        .groupBy("component_key")
        .agg(first)
        .select(F.col("first.doc_id").alias("__id"), F.col("first.text_hash").alias("__hash"))
    )
    wordless = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    keyed = docs.withColumns(
        {"__text_hash": F.xxhash64("text"), "__own": F.when(wordless, F.monotonically_increasing_id())}
    )
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash"))
    return (
        keyed.join(chosen, same, "left")
        .where("__own is not null or __hash is not null")
        .dropDuplicates(["doc_id", "__text_hash", "__own"])
        .select(*docs.columns)
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the documents table."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))
