"""Text quality by hashed n-gram likelihood ratios, with plain repetition rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emotide.session import broadcast_if_small, stored, table_path

SLOTS = 1 << 16
#: N-grams are counted in this many hashed slots.

MIN_SCORE = -0.15
#: Documents with a lower mean log-likelihood ratio per n-gram are dropped.

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def _from(array: str, start: int) -> Column:
    return F.slice(array, start, F.greatest(F.size(array), F.lit(1)))


def with_repetition_counts(docs: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts of whole texts; work columns start with ``__``.

    ``n_repeat_words`` counts the words inside 5-word windows that the text
    holds twice or more. Windows are compared by 64-bit hashes: sorted, equal
    neighbours are repeats, and the gaps between their starts tell how many
    words they cover, so the cost stays near linear in the text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashes = F.transform(_words(F.col("text")), lambda word: F.xxhash64(word))
    docs = docs.withColumns({"__h": hashes, "__lines": lines})
    windows = F.slice(
        F.arrays_zip("__h", *[_from("__h", i).alias(f"w{i}") for i in range(2, WINDOW + 1)]),
        1,
        F.greatest(F.size("__h") - (WINDOW - 1), F.lit(0)),
    )
    ordered = F.array_sort(F.transform(windows, lambda w, at: F.struct(F.xxhash64(w).alias("h"), at.alias("at"))))
    docs = docs.withColumn("__w", ordered)
    pairs = F.zip_with(
        "__w", _from("__w", 2), lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"]))
    )
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    docs = docs.withColumn("__s", starts)
    covered = F.aggregate(
        F.zip_with("__s", _from("__s", 2), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0).cast("long"),
        lambda total, part: total + part,
    )
    spaces, symbols = F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]")), F.regexp_count(text, F.lit("[#*$%&|<>]"))
    return docs.withColumns(
        {
            "n_words": F.size("__h").cast("long"),
            "word_chars": (F.length(text) - spaces).cast("long"),
            "n_symbols": symbols.cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "n_repeat_words": covered,
        }
    )


def _slots(hashes: Column) -> Column:
    """Hashed slots of all single words and word pairs."""
    pairs = F.zip_with(
        hashes, F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.xxhash64(a, b)
    )
    return F.transform(F.concat(hashes, pairs), lambda h: F.pmod(h, F.lit(SLOTS)).cast("int"))


def likelihood_ratios(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """For each slot in use, log P(slot | trusted) - log P(slot | corpus).

    Both multinomials are counted over all documents, with one added to each
    slot. ``trusted_ids`` holds the ``doc_id`` of trusted documents.
    """
    trusted = broadcast_if_small(
        stored(trusted_ids.select(F.col("doc_id").alias("__id"), F.lit(1).alias("__trusted")).distinct(), "trusted")
    )
    hashes = F.transform(_words(F.col("text")), lambda word: F.xxhash64(word))
    counts = (
        docs.select("doc_id", hashes.alias("h"))
        .join(trusted, F.col("doc_id") == F.col("__id"), "left")
        .select(F.explode(_slots(F.col("h"))).alias("slot"), "__trusted")
        .groupBy("slot")
        .agg(F.count("*").alias("corpus"), F.count("__trusted").alias("trusted"))
    )
    sums = counts.agg(F.sum("corpus").alias("c"), F.sum("trusted").alias("t"))
    return stored(
        counts.join(F.broadcast(sums)).select(
            "slot",
            (
                F.log((F.col("trusted") + 1) / (F.col("t") + SLOTS)) - F.log((F.col("corpus") + 1) / (F.col("c") + SLOTS))
            ).alias("ratio"),
        ),
        "ratios",
    )


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judged(docs: DataFrame, trusted_ids: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Count, score and judge every document: doc_id, the counts, base_failed, kept, quality_score.

    ``quality_score`` is the mean over the text's n-grams of how much likelier
    each is in trusted documents than in the corpus. ``base_failed`` marks
    texts with under 10 words or with over 20 percent repeated words;
    ``kept`` needs a pass there and a score of at least ``min_score``.
    Null and empty texts have no words, score 0 and fail. Each of several equal
    rows gets its own result row; other columns are ignored.
    """
    ratios = likelihood_ratios(docs, trusted_ids)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return (
        with_repetition_counts(docs.select("doc_id", "text"))
        .select("doc_id", *COUNTS, F.monotonically_increasing_id().alias("row"), _slots(F.col("__h")).alias("slots"))
        .select("doc_id", *COUNTS, "row", F.explode_outer("slots").alias("slot"))
        .join(F.broadcast(ratios), "slot", "left")  # at most SLOTS rows
        .groupBy("row", "doc_id", *COUNTS)
        .agg(F.coalesce(F.round(F.avg("ratio"), 9), F.lit(0.0)).alias("quality_score"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= min_score))
        .select("doc_id", *COUNTS, "base_failed", "kept", "quality_score")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict on every document; those labelled good and harmless are the trusted ones."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels"))
    return judged(docs, labels.where("quality = 1 and coalesce(toxic, 0) = 0"))
