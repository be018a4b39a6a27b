"""Emotion trends corrected by human labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emotide.operators.annotations import ANNOTATION_MAJORITY_SQL
from emotide.operators.scored import with_scored
from emotide.operators.summary import emotion_over_time
from emotide.operators.trends import with_day_share


def true_shares(scored: DataFrame, majority: DataFrame, emotion_labels: DataFrame) -> DataFrame:
    """What a predicted emotion means, by the posts that people labelled: predicted, emotion, weight.

    The weight is the share of the true emotion among labelled rows with that prediction. A
    prediction without labelled rows stands for itself.
    """
    basic = majority.join(F.broadcast(emotion_labels.select("label", "basic")), "label").select("post_id", "basic")
    counts = (
        scored.select("post_id", F.col("label").alias("predicted"))
        .join(basic, "post_id", "left")
        .groupBy("predicted", "basic")
        .agg(F.count("*").alias("n"))
    )
    by_label = Window.partitionBy("predicted")
    known = F.sum(F.when(F.col("basic").isNotNull(), F.col("n"))).over(by_label)
    return (
        counts.withColumn("known", known)
        .where("basic is not null or known is null")
        .select(
            "predicted",
            F.coalesce("basic", "predicted").alias("emotion"),
            F.coalesce(F.col("n") / F.col("known"), F.lit(1.0)).alias("weight"),
        )
    )


def corrected_emotion_trend(scored: DataFrame, majority: DataFrame, emotion_labels: DataFrame) -> DataFrame:
    """Daily shares of the basic emotions, as predicted and as corrected by human labels."""
    shares = with_day_share(emotion_over_time(scored)).select("day", F.col("label").alias("predicted"), "share")
    weights = true_shares(scored, majority, emotion_labels)
    corrected = shares.join(weights, "predicted").select(
        "day", "emotion", F.lit(0.0).alias("predicted_share"), (F.col("share") * F.col("weight")).alias("corrected_share")
    )
    plain = shares.select("day", F.col("predicted").alias("emotion"), F.col("share").alias("predicted_share"), F.lit(0.0).alias("corrected_share"))
    return (
        plain.unionByName(corrected)
        .groupBy("day", "emotion")
        .agg(F.sum("predicted_share").alias("predicted_share"), F.sum("corrected_share").alias("corrected_share"))
        .where("predicted_share > 0 or corrected_share > 0")
    )


CORRECTED_EMOTION_TREND_SQL = (
    with_scored("").rstrip()
    + f""",
known AS (SELECT s.label AS predicted, l.basic, count(*) AS n FROM scored s
  JOIN ({ANNOTATION_MAJORITY_SQL}) m USING (post_id) JOIN emotion_labels l ON l.label = m.label GROUP BY 1, 2),
weights AS (
  SELECT predicted, basic AS emotion, n / sum(n) OVER (PARTITION BY predicted) AS weight FROM known
  UNION ALL SELECT DISTINCT label, label, 1.0 FROM scored WHERE label NOT IN (SELECT predicted FROM known)),
days AS (SELECT CAST(created_at AS DATE) AS day, label, count(*) / sum(count(*)) OVER (PARTITION BY CAST(created_at AS DATE)) AS share
  FROM scored WHERE created_at IS NOT NULL GROUP BY 1, 2),
corrected AS (SELECT day, emotion, sum(share * weight) AS share FROM days JOIN weights ON label = predicted GROUP BY 1, 2)
SELECT day, coalesce(c.emotion, d.label) AS emotion, coalesce(d.share, 0) AS predicted_share,
  coalesce(c.share, 0) AS corrected_share
FROM corrected c FULL JOIN (SELECT day, label, share, label AS emotion FROM days) d USING (day, emotion)
"""
)
