"""Emotions by who posts, where from and with which client, and how they spread.

The automated heavy account writes a large share of all posts. Every
per-author step therefore aggregates with a partial (map-side) hash
aggregate before shuffling, so the hot author reaches the reducer as one
partial row per task; the ranking windows then run on the aggregated
(author, label) counts, never on raw posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emotide.operators.dedup import DEDUP_ORDER_SQL
from emotide.operators.scored import SCORED_POSTS_SQL, with_scored


def emotion_by_author(scored: DataFrame) -> DataFrame:
    """Predictions per (author, label)."""
    return scored.groupBy("author_id", "label").agg(F.count(F.lit(1)).alias("frequency"))


def top_authors_by_emotion(scored: DataFrame, authors: DataFrame, k: int = 10) -> DataFrame:
    """For each label, the ``k`` authors with most predictions (ties to smaller id).

    The rank filter lets Spark apply a partial per-label limit before the
    window's shuffle, so only ``k`` rows per label and task move.
    """
    counts = emotion_by_author(scored)
    w = Window.partitionBy("label").orderBy(F.col("frequency").desc(), F.col("author_id"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = authors.select("author_id", "screen_name")
    # At most k rows per label: broadcasting them avoids shuffling the
    # whole author snapshot for the name lookup.
    return names.join(F.broadcast(top), "author_id", "right").select(
        "label", "rank", "author_id", "screen_name", "frequency"
    )


def author_totals(scored: DataFrame) -> DataFrame:
    """Per (author, label) count with the author's total beside it."""
    counts = emotion_by_author(scored)
    totals = counts.groupBy("author_id").agg(F.sum("frequency").alias("total"))
    return counts.join(totals, "author_id")


def author_dominant_emotion(scored: DataFrame) -> DataFrame:
    """Each author's most frequent label (ties to the smaller label) and its share."""
    return (
        emotion_by_author(scored)
        .groupBy("author_id")
        .agg(
            F.sum("frequency").alias("total"),
            F.min_by(F.struct("label", "frequency"), F.struct(-F.col("frequency"), F.col("label"))).alias("_b"),
        )
        .select(
            "author_id",
            F.col("_b.label").alias("label"),
            F.col("_b.frequency").alias("frequency"),
            "total",
            (F.col("_b.frequency") / F.col("total")).alias("share"),
        )
    )


def author_emotion_profile(scored: DataFrame, min_predictions: int = 20) -> DataFrame:
    """Label shares of each author with at least ``min_predictions`` predictions."""
    return (
        author_totals(scored)
        .where(F.col("total") >= min_predictions)
        .select("author_id", "label", "total", (F.col("frequency") / F.col("total")).alias("share"))
    )


def emotion_by_verified(scored: DataFrame, authors: DataFrame) -> DataFrame:
    """Label mix of verified, unverified and unknown accounts.

    Posts are aggregated per (author, label) before the join, so the join
    sees one row per author and label, not one per post.
    """
    counts = emotion_by_author(scored)
    flags = authors.select("author_id", "verified")
    status = (
        F.when(F.col("verified"), F.lit("verified"))
        .when(~F.col("verified"), F.lit("unverified"))
        .otherwise(F.lit("unknown"))
    )
    by_status = (
        counts.join(flags, "author_id", "left")
        .groupBy(status.alias("status"), "label")
        .agg(F.sum("frequency").cast("bigint").alias("frequency"))
    )
    totals = by_status.groupBy("status").agg(F.sum("frequency").alias("_t"))
    return by_status.join(totals, "status").select(
        "status", "label", "frequency", (F.col("frequency") / F.col("_t")).alias("share")
    )


def emotion_by_source(scored: DataFrame) -> DataFrame:
    """Predictions per posting client (exact string, null its own group) and label."""
    return scored.groupBy("source", "label").agg(F.count(F.lit(1)).alias("frequency"))


def emotion_by_country(scored: DataFrame) -> DataFrame:
    """Predictions per country code of geotagged posts and label."""
    code = F.col("place.country_code")
    return (
        scored.where(F.col("place").isNotNull() & code.isNotNull())
        .groupBy(code.alias("country_code"), "label")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def engagement_by_emotion(scored_unique: DataFrame) -> DataFrame:
    """Posts, mean reposts and mean likes per label (input: one row per post)."""
    return scored_unique.groupBy("label").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("retweet_count").alias("avg_retweets"),
        F.avg("favorite_count").alias("avg_favorites"),
    )


def reply_emotion_pairs(scored_unique: DataFrame) -> DataFrame:
    """Counts of (parent label, reply label) over reply links between labelled posts.

    Input has one labelled row per post id. The reply side is pre-aggregated
    to (parent id, reply label) counts, so a post with a flood of replies
    joins as a handful of rows.
    """
    replies = (
        scored_unique.where(F.col("in_reply_to_id").isNotNull())
        .groupBy(F.col("in_reply_to_id").alias("post_id"), F.col("label").alias("reply_label"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    parents = scored_unique.select("post_id", F.col("label").alias("parent_label"))
    return (
        replies.join(parents, "post_id")
        .groupBy("parent_label", "reply_label")
        .agg(F.sum("_n").cast("bigint").alias("pairs"))
    )


def prolific_authors(unique_posts: DataFrame, authors: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` authors with most posts, their share and repeated-text ratio.

    ``distinct_texts`` counts distinct (author, text) pairs with a two-step
    aggregate: first to distinct pairs (partial aggregation collapses a bot's
    recurring texts per task), then per author.
    """
    per_text = (
        unique_posts.groupBy("author_id", "tweet_text")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_author = per_text.groupBy("author_id").agg(
        F.sum("_n").cast("bigint").alias("posts"),
        F.count("tweet_text").alias("distinct_texts"),
        F.sum(F.when(F.col("tweet_text").isNotNull(), F.col("_n"))).alias("_with_text"),
    )
    total = unique_posts.agg(F.count(F.lit(1))).scalar()
    # orderBy + limit plans a top-k: each task keeps its best k authors and
    # only those are merged, so no step sorts all authors in one partition.
    # The rank is then numbered over the k survivors.
    best = per_author.orderBy(F.col("posts").desc(), F.col("author_id")).limit(k)
    top = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("posts").desc(), F.col("author_id")))
    )
    names = authors.select("author_id", "screen_name")
    # k rows: broadcast them instead of shuffling the author snapshot.
    return (
        names.join(F.broadcast(top), "author_id", "right")
        .select(
            "rank",
            "author_id",
            "screen_name",
            "posts",
            (F.col("posts") / total).alias("share"),
            "distinct_texts",
            F.when(F.col("_with_text") > 0, 1 - F.col("distinct_texts") / F.col("_with_text")).alias(
                "repeat_ratio"
            ),
        )
    )


EMOTION_BY_AUTHOR_SQL = with_scored(
    "SELECT author_id, label, count(*) AS frequency FROM scored GROUP BY 1, 2"
)

TOP_AUTHORS_BY_EMOTION_SQL = with_scored(
    """, c AS (SELECT author_id, label, count(*) AS frequency FROM scored GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY frequency DESC, author_id) AS rank
      FROM c)
SELECT r.label, CAST(r.rank AS INTEGER) AS rank, r.author_id, a.screen_name, r.frequency
FROM r LEFT JOIN authors a ON a.author_id = r.author_id WHERE r.rank <= 10"""
)

AUTHOR_DOMINANT_EMOTION_SQL = with_scored(
    """, c AS (SELECT author_id, label, count(*) AS frequency FROM scored GROUP BY 1, 2)
SELECT author_id, arg_min(label, (-frequency, label)) AS label, max(frequency) AS frequency,
  sum(frequency) AS total, max(frequency) / sum(frequency) AS share
FROM c GROUP BY author_id"""
)

AUTHOR_EMOTION_PROFILE_SQL = with_scored(
    """, c AS (SELECT author_id, label, count(*) AS frequency FROM scored GROUP BY 1, 2),
t AS (SELECT *, sum(frequency) OVER (PARTITION BY author_id) AS total FROM c)
SELECT author_id, label, total, frequency / total AS share FROM t WHERE total >= 20"""
)

EMOTION_BY_VERIFIED_SQL = with_scored(
    """, c AS (
  SELECT CASE WHEN a.verified THEN 'verified' WHEN NOT a.verified THEN 'unverified'
              ELSE 'unknown' END AS status, s.label, count(*) AS frequency
  FROM scored s LEFT JOIN authors a ON a.author_id = s.author_id GROUP BY 1, 2)
SELECT status, label, frequency, frequency / sum(frequency) OVER (PARTITION BY status) AS share
FROM c"""
)

EMOTION_BY_SOURCE_SQL = with_scored(
    "SELECT source, label, count(*) AS frequency FROM scored GROUP BY 1, 2"
)

EMOTION_BY_COUNTRY_SQL = with_scored(
    """SELECT place.country_code AS country_code, label, count(*) AS frequency
FROM scored WHERE place IS NOT NULL AND place.country_code IS NOT NULL GROUP BY 1, 2"""
)

_UNIQUE_SCORED = SCORED_POSTS_SQL.replace(
    "FROM posts\n",
    "FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id "
    f"ORDER BY {DEDUP_ORDER_SQL}) = 1) AS u\n",
)

UNIQUE_SCORED_POSTS_SQL = _UNIQUE_SCORED

ENGAGEMENT_BY_EMOTION_SQL = f"""
WITH u AS ({_UNIQUE_SCORED})
SELECT label, count(*) AS posts, avg(retweet_count) AS avg_retweets, avg(favorite_count) AS avg_favorites
FROM u GROUP BY label
"""

REPLY_EMOTION_PAIRS_SQL = f"""
WITH u AS ({_UNIQUE_SCORED})
SELECT p.label AS parent_label, r.label AS reply_label, count(*) AS pairs
FROM u r JOIN u p ON p.post_id = r.in_reply_to_id GROUP BY 1, 2
"""

PROLIFIC_AUTHORS_SQL = f"""
WITH u AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id
           ORDER BY {DEDUP_ORDER_SQL}) = 1),
a AS (SELECT author_id, count(*) AS posts, count(DISTINCT tweet_text) AS distinct_texts,
        count(tweet_text) AS with_text FROM u GROUP BY author_id),
r AS (SELECT *, row_number() OVER (ORDER BY posts DESC, author_id) AS rank FROM a)
SELECT CAST(r.rank AS INTEGER) AS rank, r.author_id, au.screen_name, r.posts,
  r.posts / (SELECT count(*) FROM u) AS share, r.distinct_texts,
  CASE WHEN r.with_text > 0 THEN 1 - r.distinct_texts / r.with_text END AS repeat_ratio
FROM r LEFT JOIN authors au ON au.author_id = r.author_id WHERE r.rank <= 100
"""
