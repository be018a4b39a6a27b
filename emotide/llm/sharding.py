"""A reproducible shuffle of a table into shards of equal row counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emotide.session import table_path

SHARDS = 40
ROUNDS = 4
MAX_COPIES = 1_000_000


def _feistel(number: Column, left: Column, right: Column, seed: int) -> Column:
    """A permutation of 0 .. left * right - 1 by alternating keyed additions."""
    a, b = number % left, F.call_function("div", number, left)
    for step in range(ROUNDS):
        if step % 2:
            b = F.pmod(b + F.pmod(F.xxhash64(a, F.lit(seed), F.lit(step)), right), right)
        else:
            a = F.pmod(a + F.pmod(F.xxhash64(b, F.lit(seed), F.lit(step)), left), left)
    return a + b * left


def permuted(number: Column, total: Column, seed: int = 0) -> Column:
    """Place of row ``number`` after a keyed shuffle of 0 .. total - 1.

    The Feistel network permutes a rectangle that is at most one column
    larger than ``total``. A number that falls outside walks on along its
    cycle until it is inside. A walk meets each outside number at most once,
    so the steps provided always suffice; hardly any row takes them.
    """
    left = F.ceil(F.sqrt(total.cast("double"))).cast("long")
    right = F.ceil(total / left).cast("long")
    once = _feistel(number, left, right, seed)
    outside = F.sequence(F.lit(0).cast("long"), left * right - total)
    walked = F.aggregate(
        outside, once, lambda at, _: F.when(at < total, at).otherwise(_feistel(at, left, right, seed))
    )
    return F.when(once < total, once).otherwise(walked)


def row_numbers(rows: DataFrame) -> DataFrame:
    """Give all rows the numbers 0 .. n - 1, in an order that only their content decides.

    Returns ``row`` (a struct of all columns), ``number`` and ``total``. Rows
    are sorted by a hash of their content, in 4096 ranges of it. Equal rows
    are counted before the shuffle and take consecutive numbers, so masses of
    them burden no task. Columns must be of types that can be grouped.
    """
    content = F.xxhash64("row")
    counted = (
        rows.select(F.struct(*[F.col(f"`{name}`") for name in rows.columns]).alias("row"))
        .groupBy("row")
        .agg(F.count("*").alias("copies"))
        .withColumns({"hash": content, "part": F.shiftrightunsigned(content, 52)})
    )
    parts = counted.groupBy("part").agg(F.sum("copies").alias("rows"))
    # at most 4096 rows from here
    offsets = parts.select(
        "part",
        (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"),
        F.sum("rows").over(Window.partitionBy()).alias("total"),
    )
    within = Window.partitionBy("part").orderBy("hash", "row").rowsBetween(Window.unboundedPreceding, 0)
    chunk = F.lit(MAX_COPIES)
    return (
        counted.withColumn("upto", F.sum("copies").over(within))
        .join(F.broadcast(offsets), "part")
        .withColumn("first", F.col("before") + F.col("upto") - F.col("copies"))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(copies - 1) div {MAX_COPIES}"))))
        .withColumn(
            "copy",
            F.explode(
                F.sequence(F.col("chunk") * chunk, F.least((F.col("chunk") + 1) * chunk, F.col("copies")) - 1)
            ),
        )
        .select("row", (F.col("first") + F.col("copy")).alias("number"), "total")
    )


def shuffled_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Deal all rows into shards in a shuffled, reproducible order.

    Returns the columns of ``rows`` with ``shard`` (0 .. shards - 1) and
    ``slot`` (0, 1, ... within the shard); columns of these names are
    replaced. Shards differ by one row at most. The result depends on the
    rows and the seed alone, not on their order or partitions. Null keys and
    texts are ordinary values; equal rows get a place each; an empty table
    stays empty.
    """
    place = permuted(F.col("number"), F.col("total"), seed)
    kept = [name for name in rows.columns if name.lower() not in ("shard", "slot")]
    return (
        row_numbers(rows)
        .select("row", place.alias("place"))
        .select(
            *[F.col("row").getField(name).alias(name) for name in kept],
            (F.col("place") % shards).cast("int").alias("shard"),
            F.expr(f"place div {shards}").alias("slot"),
        )
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text.

    ``law`` names what holds for the shards: their row counts differ by one
    at most. ``grown_shard`` is null, as a change of the shard count moves
    rows between all shards.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(table_path(folder, "documents")).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shuffled_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
