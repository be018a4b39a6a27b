"""Words that mark one group of texts against others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emotide.operators.annotations import ANNOTATION_MAJORITY_SQL
from emotide.operators.scored import with_scored


def words(text: Column | str) -> Column:
    """The distinct runs of ASCII letters in a text, in lower case."""
    runs = F.regexp_extract_all(text, F.lit("([A-Za-z]+)"))
    return F.array_distinct(F.transform(runs, F.lower))


def strength(a: Column, b: Column, c: Column, d: Column) -> Column:
    """How surely a word belongs to a group: its log odds ratio in standard errors.

    Of the group, ``a`` texts have the word and ``b`` don't; of the others ``c`` do and
    ``d`` don't. Half a text is added to each, so that none is zero.
    """
    a, b, c, d = (n.cast("double") + 0.5 for n in (a, b, c, d))
    return F.ln(a * d / (b * c)) / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)


def strongest_words(counts: DataFrame, group: str, a: Column, b: Column, c: Column, d: Column, top: int) -> DataFrame:
    """Add strength and rank (from 1) and keep the ``top`` words of each group, ties in code-point order."""
    order = Window.partitionBy(group).orderBy(F.desc("strength"), "word")
    ranked = counts.withColumn("strength", strength(a, b, c, d)).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top)


def emotion_lexicon(sentences: DataFrame, labels: DataFrame, top: int = 20) -> DataFrame:
    """The words that mark each label among posts that people labelled.

    ``sentences`` has post_id and sentence, ``labels`` a label per post_id. A word counts
    once per post. Returns label, rank, word, posts (of the label, with the word) and strength.
    """
    labelled = sentences.join(labels.select("post_id", "label"), "post_id")
    sizes = labelled.groupBy("label").agg(F.count_distinct("post_id").alias("size"))
    total = F.sum("size").over(Window.partitionBy())  # a row per label
    used = labelled.select("post_id", "label", F.explode(words("sentence")).alias("word")).distinct()
    counts = used.groupBy("word", "label").agg(F.count("*").alias("posts"))
    counts = counts.withColumn("everywhere", F.sum("posts").over(Window.partitionBy("word")))
    counts = counts.join(F.broadcast(sizes.withColumn("total", total)), "label")
    a, c = F.col("posts"), F.col("everywhere") - F.col("posts")
    others = F.col("total") - F.col("size")
    ranked = strongest_words(counts, "label", a, F.col("size") - a, c, others - c, top)
    return ranked.select("label", "rank", "word", "posts", "strength")


EMOTION_LEXICON_SQL = (
    with_scored("").rstrip()
    + f""",
labelled AS (SELECT post_id, m.label, sentence FROM scored JOIN ({ANNOTATION_MAJORITY_SQL}) m USING (post_id)),
sizes AS (SELECT label, count(DISTINCT post_id) AS size, sum(count(DISTINCT post_id)) OVER () AS total FROM labelled GROUP BY label),
used AS (SELECT DISTINCT post_id, label,
    unnest(list_transform(regexp_extract_all(sentence, '[A-Za-z]+'), lambda t: lower(t))) AS word FROM labelled),
counts AS (SELECT label, word, count(*) AS a, sum(count(*)) OVER (PARTITION BY word) - count(*) AS c FROM used GROUP BY 1, 2),
cells AS (SELECT label, word, a AS posts, a + 0.5 AS a, size - a + 0.5 AS b, c + 0.5 AS c, total - size - c + 0.5 AS d
  FROM counts JOIN sizes USING (label)),
strengths AS (SELECT label, word, posts, ln(a * d / (b * c)) / sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS strength FROM cells),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY strength DESC, word) AS rank FROM strengths)
SELECT label, CAST(rank AS INTEGER) AS rank, word, posts, strength FROM ranked WHERE rank <= 20
"""
)
