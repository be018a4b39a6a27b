"""Topics of texts, learned by clustering the words of all of them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emotide.session import ensure_importable, stored

TOPICS = 32
VOCABULARY = 10_000
#: Topics are told apart by the words that occur in most documents.
DOCS_PER_TASK = 25_000

WORDS_HELD = 500_000
#: A task hands on its counts when it has seen so many different words.

#: Thai to Tibetan, Burmese, Khmer, kana and Chinese characters: scripts without spaces.
UNSPACED = re.compile("([\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\U00020000-\U0003FFFF])")
BETWEEN = re.compile("[\u0080-\u00BF\u2000-\u206F\u3000-\u303F]")
ASCII_BETWEEN = bytes(code if code > 127 or chr(code).isalnum() else 32 for code in range(256))
NO_TOPIC = "(none)"


def words(text: str | None) -> set[bytes]:
    """Different lower-case words in UTF-8; letters of scripts without spaces between words stand alone."""
    text = (text or "").lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \1 ", BETWEEN.sub(" ", text))
    return set(text.encode().translate(ASCII_BETWEEN).split())


def _word_counts(docs: DataFrame) -> DataFrame:
    """In how many texts each word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(words(text.as_py()))
                if len(found) >= WORDS_HELD:
                    yield table(found)
                    found = Counter()
        yield table(found)

    def table(found: Counter) -> pa.RecordBatch:
        names = pa.array(found, pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([names, pa.array(found.values(), pa.int64())], ["word", "count"])

    counts = docs.select("text").mapInArrow(count, "word string, count long")
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def _word_vectors(names: list[str]):
    """A function from texts to vectors that have a one for each word of ``names`` in the text."""
    numbers = {name.encode(): number for number, name in enumerate(names)}

    @F.arrow_udf(VectorUDT())
    def vector(texts: pa.Array) -> pa.Array:
        found = [sorted([numbers[word] for word in words(text.as_py()) if word in numbers]) for text in texts]
        ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        places = pa.array(np.fromiter(chain.from_iterable(found), np.int32))
        columns = {
            "type": pa.array(np.zeros(len(found), np.int8)),
            "size": pa.array(np.full(len(found), len(names), np.int32)),
            "indices": pa.ListArray.from_arrays(ends, places),
            "values": pa.ListArray.from_arrays(ends, pa.array(np.ones(len(places)))),
        }
        return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))

    return vector


def with_topic(docs: DataFrame, topics: int = TOPICS) -> DataFrame:
    """Add ``topic``: the cluster of each text by its words, named by number and telling words.

    Words are counted, and clusters learned, over the whole texts of all documents.
    Words count once per text, weighted by rarity, so that subject words
    outweigh function words. Texts without a word of the vocabulary share the
    cluster nearest to none. The documents are stored with their words' numbers.
    """
    ensure_importable(docs.sparkSession)
    spread = _word_counts(docs).where("count > 1")
    vocabulary = spread.orderBy(F.desc("count"), "word").limit(VOCABULARY).toPandas()
    if vocabulary.empty:
        return docs.withColumn("topic", F.lit(NO_TOPIC))
    names = vocabulary["word"].tolist()
    place, counts = F.xxhash64("text", "doc_id"), _word_vectors(names)("text")
    counted = stored(docs.withColumns({"__place": place, "__counts": counts}), "topic-words")
    number = counted.count()
    weights = np.log((number + 1) / vocabulary["count"])
    vectors = PipelineModel(
        [
            ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol="__counts", outputCol="__weighted"),
            Normalizer(inputCol="__weighted", outputCol="__features"),
        ]
    )
    # in an order of their own, so that the clusters do not depend on how the documents are stored
    ordered = counted.select("__place", "__counts").repartition(8 + number // DOCS_PER_TASK, "__place")
    learned = vectors.transform(ordered.sortWithinPartitions("__place")).select("__features")
    means = KMeans(k=topics, seed=0, featuresCol="__features", predictionCol="__topic").fit(learned)
    labels = [
        f"{number}: " + " ".join(names[i] for i in center.argsort()[::-1][:3])
        for number, center in enumerate(means.clusterCenters())
    ]
    found = means.transform(vectors.transform(counted))
    return found.withColumn("topic", F.get(F.array(*map(F.lit, labels)), F.col("__topic"))).drop(
        "__place", "__counts", "__weighted", "__features", "__topic"
    )
