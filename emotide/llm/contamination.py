"""Benchmark passages in a corpus, found with a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emotide.session import broadcast_if_small, stored, table_path

PHRASE_WORDS = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _terms(text: Column) -> Column:
    """64-bit hashes of a text's words: runs of digits, letters and non-ASCII characters."""
    words = F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def lowered(word: Column) -> Column:  # A-Z only; lower() is the fast way where no other letter can change
        return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))

    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(lowered(word)))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("doc_id", "text").alias("doc"), _terms(F.col("text")).alias("terms"))


def _search_terms(items: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The two rarest terms of every phrase: rows (item, which, term, at, pair).

    ``at`` is the term's place in the item, ``pair`` names the two places.
    Phrases with a term that the corpus lacks cannot occur and are left out.
    """
    places = items.select("item", F.posexplode("terms").alias("at", "term"))
    vocabulary = broadcast_if_small(stored(places.select("term").distinct(), "vocabulary"))
    counts = docs.select(F.explode("terms").alias("term")).join(vocabulary, "term").groupBy("term").count()
    known = (
        places.join(counts, "term", "left")
        .groupBy("item")
        .agg(F.array_sort(F.collect_list(F.struct("at", "count", "term"))).alias("all"))
        .withColumn("width", F.least(F.size("all"), F.lit(words)))
    )
    phrases = known.select(
        "item", "width", F.explode(F.expr("transform(sequence(1, size(all) - width + 1), s -> slice(all, s, width))"))
    ).where(~F.exists("col", lambda t: t["count"].isNull()))
    rare = F.slice(F.array_sort(F.transform("col", lambda t: F.struct(t["count"], t["at"], t["term"]))), 1, 2)
    return (
        phrases.select("item", rare.alias("rare"))
        .distinct()
        .select(
            "item",
            F.size("rare").alias("needed"),
            F.concat_ws(",", F.transform("rare", lambda t: t["at"].cast("string"))).alias("pair"),
            F.explode("rare").alias("one"),
        )
        .select("item", "needed", "pair", F.col("one.at").alias("at"), F.col("one.term").alias("term"))
    )


def passages(docs: DataFrame, items: DataFrame, words: int = PHRASE_WORDS) -> DataFrame:
    """Where runs of ``words`` consecutive words of an item stand in documents.

    The index lists (document, position) for each term that is among the two
    rarest of some phrase. Shifting the lists by the terms' places in the item
    and intersecting them gives the few alignments in which both fit; these
    are then compared word by word. An item with fewer words is one phrase.

    Returns distinct (doc, item_id, start, width, matched, agree): ``doc`` is the
    hash of doc_id and text. Exact phrases have ``matched`` = ``width``; where
    an alignment holds no exact phrase, there is one row with less (a proximity
    match). ``agree`` counts the words of the whole item that agree at that place.
    """
    docs = _keyed(docs)
    items = stored(
        items.select("item_id", _terms(F.col("text")).alias("terms"))
        .where("size(terms) > 0")
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "terms")),
        "items",
    )
    search = broadcast_if_small(stored(_search_terms(items, docs, words), "search-terms"))
    terms = broadcast_if_small(stored(search.select("term").distinct(), "indexed-terms"))
    places = docs.select("doc", F.posexplode("terms").alias("position", "term"))
    postings = stored(places.join(terms, "term"), "postings")
    aligned = (
        postings.join(search, "term")
        .groupBy("doc", "item", "pair", (F.col("position") - F.col("at")).alias("shift"))
        .agg(F.countDistinct("at").alias("found"), F.first("needed").alias("needed"))
        .where("found = needed")
        .select("doc", "item", "shift")
        .distinct()
    )
    aligned = broadcast_if_small(stored(aligned, "alignments"))
    pieces = (
        docs.join(aligned, "doc")
        .select("doc", "item", "shift", "terms")
        .join(broadcast_if_small(items.withColumnRenamed("terms", "wanted")), "item")
        .select(
            "doc",
            "item_id",
            "wanted",
            F.greatest("shift", F.lit(0)).alias("start"),
            F.greatest(-F.col("shift"), F.lit(0)).alias("skipped"),
            "terms",
        )
        .select(
            "doc",
            "item_id",
            "start",
            F.least(F.size("wanted"), F.lit(words)).alias("width"),
            F.expr(
                "zip_with(slice(terms, start + 1, size(wanted) - skipped),"
                " slice(wanted, skipped + 1, size(wanted)), (a, b) -> coalesce(a = b, false))"
            ).alias("same"),
        )
        .distinct()
    )
    exact = F.expr(
        "filter(sequence(0, greatest(size(same) - width, 0)),"
        " s -> size(same) >= s + width and forall(slice(same, s + 1, width), x -> x))"
    )
    agree = F.size(F.filter("same", lambda x: x))
    return (
        pieces.withColumn("exact", exact)
        .select("doc", "item_id", "start", "width", agree.alias("agree"), F.explode_outer("exact").alias("offset"))
        .select(
            "doc",
            "item_id",
            (F.col("start") + F.coalesce("offset", F.lit(0))).alias("start"),
            "width",
            F.when(F.col("offset").isNull(), F.least(F.col("agree"), F.col("width") - 1))
            .otherwise(F.col("width"))
            .alias("matched"),
            "agree",
        )
        .distinct()
    )


def contamination(docs: DataFrame, items: DataFrame, words: int = PHRASE_WORDS) -> DataFrame:
    """Benchmark words and items per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated,
    near_item and near_words.

    A word is hit if it lies inside an exact phrase of an item. ``near_item`` is the item
    that a place without an exact phrase resembles most, ``near_words`` the number of
    its words that stand there in order; both are null if there is no such place. Null and empty
    texts have no words; items without words match nothing; equal rows get
    equal results; other columns are ignored.
    """
    matches = stored(passages(docs, items, words), "phrases")
    phrases = matches.where("matched = width")
    item = F.col("item_id").cast("string")
    best = F.max_by(F.struct(item.alias("near_item"), F.col("agree").cast("long").alias("near_words")), F.struct("agree", item))
    near = matches.where("matched < width").groupBy("doc").agg(best.alias("near")).select("doc", "near.*")
    near = broadcast_if_small(stored(near, "near-phrases"))
    before = F.max(F.col("start") + F.col("width")).over(
        Window.partitionBy("doc").orderBy("start", "width").rowsBetween(Window.unboundedPreceding, -1)
    )
    end = F.col("start") + F.col("width")
    fresh = F.greatest(end - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    words_hit = (
        phrases.select("doc", "start", "width").distinct().select("doc", fresh.alias("n")).groupBy("doc")
        .agg(F.sum("n").alias("n_hit"))
    )
    names = F.array_sort(F.collect_set(F.col("item_id").cast("string")))
    found = phrases.groupBy("doc").agg(names.alias("ids")).join(words_hit, "doc")
    found = broadcast_if_small(stored(found, "contaminated"))
    counted = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), _terms(F.col("text")).alias("terms"))
    return (
        counted.select("doc_id", "doc", F.size("terms").cast("long").alias("n_words"))
        .join(found, "doc", "left")
        .join(near, "doc", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", F.coalesce("ids", F.array().cast("array<string>"))), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
            "near_item",
            "near_words",
        )
    )


def without_passages(docs: DataFrame, items: DataFrame, words: int = PHRASE_WORDS) -> DataFrame:
    """The documents that hold no exact phrase of an item."""
    found = passages(docs, items, words).where("matched = width").select("doc").distinct()
    found = broadcast_if_small(stored(found, "contaminated"))
    return docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == found["doc"], "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination(
        spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark"))
    )
