"""Human emotion annotations: gold labels, annotator quality, scorer evaluation.

Annotations are cleaned (label trimmed and lower-cased, unknown labels
dropped) and reduced to the latest one per (post, annotator) with a grouped
maximum. Majorities, agreement and confusion counts are partial+final hash
aggregates; per-post label counts are bounded by the label vocabulary, so
the arrays built per post stay small however many annotators a post has.

``infer_true_labels`` fits the Dawid-Skene model by expectation-maximisation
as an iterative Spark job: each round joins annotations with the current
posteriors (M-step, aggregated to per-annotator confusion counts, a table of
annotators x labels x labels) and with the confusion rates (E-step, summed
per post and label). The posterior table is checkpointed every round so
lineage stays short and an executor loss only replays one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emotide.functions.text import trim_whitespace
from emotide.functions.text import SPACE_CHARS
from emotide.operators.authors import UNIQUE_SCORED_POSTS_SQL
from emotide.operators.dedup import latest_by_key

_SPACES_SQL = "'" + SPACE_CHARS + "'"


def effective_annotations(annotations: DataFrame, emotion_labels: DataFrame) -> DataFrame:
    """Valid, latest annotation per (post, annotator): post_id, annotator_id, label, label_id, basic."""
    labels = emotion_labels.select("label", "label_id", "basic")
    cleaned = annotations.select(
        "post_id",
        "annotator_id",
        "annotation_id",
        "annotated_at",
        F.lower(trim_whitespace("label")).alias("label"),
    ).join(labels, "label")
    latest = latest_by_key(
        cleaned,
        ["post_id", "annotator_id"],
        ("annotated_at", "annotation_id"),
        ["post_id", "annotator_id", "annotated_at", "annotation_id", "label", "label_id", "basic"],
    )
    return latest.select("post_id", "annotator_id", "label", "label_id", "basic")


def label_votes(effective: DataFrame) -> DataFrame:
    """Votes per (post, label)."""
    return effective.groupBy("post_id", "label", "label_id").agg(F.count(F.lit(1)).alias("votes"))


def annotation_majority(annotations: DataFrame, emotion_labels: DataFrame) -> DataFrame:
    """Majority label per post (ties to the smaller label id), votes and agreement."""
    votes = label_votes(effective_annotations(annotations, emotion_labels))
    best = F.min_by(F.struct("label", "votes"), F.struct(-F.col("votes"), F.col("label_id")))
    return (
        votes.groupBy("post_id")
        .agg(best.alias("_b"), F.sum("votes").alias("annotators"))
        .select(
            "post_id",
            F.col("_b.label").alias("label"),
            F.col("_b.votes").alias("votes"),
            F.col("annotators").cast("bigint"),
            (F.col("_b.votes") / F.col("annotators")).alias("agreement"),
        )
    )


def annotator_agreement(annotations: DataFrame, emotion_labels: DataFrame) -> DataFrame:
    """Per annotator: how often their label equals the majority of the other annotators."""
    effective = effective_annotations(annotations, emotion_labels)
    per_post = (
        label_votes(effective)
        .groupBy("post_id")
        .agg(
            F.collect_list(F.struct("label", "label_id", "votes")).alias("counts"),
            F.sum("votes").alias("total"),
        )
    )
    joined = effective.select("post_id", "annotator_id", F.col("label").alias("mine")).join(per_post, "post_id")
    others = F.transform(
        F.col("counts"),
        lambda c: F.struct(
            (c["votes"] - F.when(c["label"] == F.col("mine"), 1).otherwise(0)).alias("n"),
            (-c["label_id"]).alias("order"),
            c["label"].alias("label"),
        ),
    )
    compared = F.col("total") >= 2
    agreed = compared & (F.array_max(others)["label"] == F.col("mine"))
    return (
        joined.groupBy("annotator_id")
        .agg(
            F.count(F.lit(1)).alias("annotations"),
            F.count_if(compared).alias("compared"),
            F.count_if(agreed).alias("agreed"),
        )
        .withColumn("rate", F.when(F.col("compared") > 0, F.col("agreed") / F.col("compared")))
    )


def evaluated_posts(scored_unique: DataFrame, majority: DataFrame, emotion_labels: DataFrame) -> DataFrame:
    """Posts with a prediction and a majority label: post_id, gold (basic group), predicted, score."""
    basic = emotion_labels.select(F.col("label").alias("_m"), F.col("basic").alias("gold"))
    return (
        scored_unique.select("post_id", F.col("label").alias("predicted"), "score")
        .join(majority.select("post_id", F.col("label").alias("_m")), "post_id")
        .join(basic, "_m")
        .select("post_id", "gold", "predicted", "score")
    )


def confusion_matrix(evaluated: DataFrame) -> DataFrame:
    """Posts per (gold, predicted) pair."""
    return evaluated.groupBy("gold", "predicted").agg(F.count(F.lit(1)).alias("posts"))


def evaluate_scorer(evaluated: DataFrame) -> DataFrame:
    """Per class: support, predicted count, correct, precision and recall."""
    cells = confusion_matrix(evaluated)
    as_gold = cells.select(
        F.col("gold").alias("class"),
        F.col("posts").alias("support"),
        F.lit(0).cast("bigint").alias("predicted_count"),
        F.when(F.col("gold") == F.col("predicted"), F.col("posts")).otherwise(0).alias("correct"),
    )
    as_pred = cells.select(
        F.col("predicted").alias("class"),
        F.lit(0).cast("bigint").alias("support"),
        F.col("posts").alias("predicted_count"),
        F.lit(0).cast("bigint").alias("correct"),
    )
    per_class = as_gold.unionByName(as_pred).groupBy("class").agg(
        F.sum("support").cast("bigint").alias("support"),
        F.sum("predicted_count").cast("bigint").alias("predicted_count"),
        F.sum("correct").cast("bigint").alias("correct"),
    )
    return per_class.withColumn(
        "precision", F.when(F.col("predicted_count") > 0, F.col("correct") / F.col("predicted_count"))
    ).withColumn("recall", F.when(F.col("support") > 0, F.col("correct") / F.col("support")))


def label_vocabulary(emotion_labels: DataFrame, limit: int = 10_000) -> list[str]:
    """The label set as a Python list (a small dimension table; size checked)."""
    labels = [r[0] for r in emotion_labels.select("label").distinct().limit(limit + 1).collect()]
    if len(labels) > limit:
        raise ValueError(f"label vocabulary larger than {limit}")
    return sorted(labels)


def infer_true_labels(
    annotations: DataFrame,
    emotion_labels: DataFrame,
    rounds: int = 10,
    smoothing: float = 0.01,
    checkpoint: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Dawid-Skene estimates: ``(posteriors, confusion)``.

    ``posteriors``: per post, the most likely true label, its probability and
    the number of annotators. ``confusion``: per annotator, true label and
    given label, the estimated probability of giving that label.
    """
    effective = effective_annotations(annotations, emotion_labels).select(
        "post_id", "annotator_id", F.col("label").alias("given")
    )
    if checkpoint:
        # Every round reads the cleaned annotations twice; materialise them once
        # in the checkpoint folder, hash-partitioned by post for the joins.
        effective = effective.repartition("post_id").checkpoint()
    vocab = label_vocabulary(emotion_labels)
    n_labels = len(vocab)
    labels = F.array(*[F.lit(v) for v in vocab])

    # Start from smoothed vote shares over the whole vocabulary.
    votes = effective.groupBy("post_id", F.col("given").alias("label")).agg(F.count(F.lit(1)).alias("v"))
    totals = effective.groupBy("post_id").agg(F.count(F.lit(1)).alias("n"))
    grid = totals.select("post_id", "n", F.explode(labels).alias("label"))
    posterior = (
        grid.join(votes, ["post_id", "label"], "left")
        .select(
            "post_id",
            "label",
            ((F.coalesce("v", F.lit(0)) + smoothing) / (F.col("n") + smoothing * n_labels)).alias("p"),
        )
    )
    confusion = None
    for _ in range(rounds):
        if checkpoint:
            posterior = posterior.checkpoint()
        # M-step: class priors and per-annotator confusion rates.
        n_posts = posterior.agg(F.sum("p")).scalar()
        prior = posterior.groupBy("label").agg((F.sum("p") / n_posts).alias("prior"))
        counts = (
            effective.join(posterior, "post_id")
            .groupBy("annotator_id", "label", "given")
            .agg(F.sum("p").alias("c"))
        )
        row_totals = counts.groupBy("annotator_id", "label").agg(F.sum("c").alias("t"))
        confusion = counts.join(row_totals, ["annotator_id", "label"]).select(
            "annotator_id",
            "label",
            "given",
            ((F.col("c") + smoothing) / (F.col("t") + smoothing * n_labels)).alias("rate"),
        )
        # E-step: log posterior per post and label, normalised per post.
        log_like = (
            effective.join(confusion, ["annotator_id", "given"])
            .groupBy("post_id", "label")
            .agg(F.sum(F.log("rate")).alias("ll"))
            .join(prior, "label")
            .withColumn("ll", F.col("ll") + F.log("prior"))
        )
        per_post = Window.partitionBy("post_id")
        posterior = (
            log_like.withColumn("_m", F.max("ll").over(per_post))
            .withColumn("_e", F.exp(F.col("ll") - F.col("_m")))
            .withColumn("p", F.col("_e") / F.sum("_e").over(per_post))
            .select("post_id", "label", "p")
        )
    best = F.min_by(F.struct("label", "p"), F.struct(-F.col("p"), F.col("label")))
    estimates = (
        posterior.groupBy("post_id")
        .agg(best.alias("_b"))
        .join(totals, "post_id")
        .select(
            "post_id",
            F.col("_b.label").alias("label"),
            F.col("_b.p").alias("probability"),
            F.col("n").alias("annotators"),
        )
    )
    return estimates, confusion


# DuckDB statements of the same results over ``annotations`` and ``emotion_labels`` views.
_EFFECTIVE_SQL = f"""
c AS (SELECT post_id, annotator_id, annotation_id, annotated_at,
             lower(trim(label, {_SPACES_SQL})) AS label FROM annotations),
eff AS (SELECT c.*, e.label_id, e.basic FROM c JOIN emotion_labels e ON e.label = c.label
        QUALIFY row_number() OVER (PARTITION BY c.post_id, c.annotator_id
                                   ORDER BY c.annotated_at DESC, c.annotation_id DESC) = 1),
votes AS (SELECT post_id, label, label_id, count(*) AS votes FROM eff GROUP BY 1, 2, 3)"""

ANNOTATION_MAJORITY_SQL = f"""
WITH {_EFFECTIVE_SQL}
SELECT post_id, arg_min(label, (-votes, label_id)) AS label, max(votes) AS votes,
  sum(votes)::BIGINT AS annotators, max(votes) / sum(votes) AS agreement
FROM votes GROUP BY post_id
"""

ANNOTATOR_AGREEMENT_SQL = f"""
WITH {_EFFECTIVE_SQL},
totals AS (SELECT post_id, sum(votes) AS total FROM votes GROUP BY 1),
j AS (SELECT e.post_id, e.annotator_id, e.label AS mine, t.total, v.label, v.label_id,
             v.votes - CASE WHEN v.label = e.label THEN 1 ELSE 0 END AS n
      FROM eff e JOIN votes v ON v.post_id = e.post_id JOIN totals t ON t.post_id = e.post_id),
o AS (SELECT post_id, annotator_id, mine, total, arg_max(label, (n, -label_id)) AS other
      FROM j GROUP BY 1, 2, 3, 4)
SELECT annotator_id, count(*) AS annotations,
  count(*) FILTER (WHERE total >= 2) AS compared,
  count(*) FILTER (WHERE total >= 2 AND other = mine) AS agreed,
  CASE WHEN count(*) FILTER (WHERE total >= 2) > 0 THEN
    (count(*) FILTER (WHERE total >= 2 AND other = mine)) / (count(*) FILTER (WHERE total >= 2)) END AS rate
FROM o GROUP BY annotator_id
"""

_EVALUATED_SQL = f"""
WITH {_EFFECTIVE_SQL},
maj AS (SELECT post_id, arg_min(label, (-votes, label_id)) AS label FROM votes GROUP BY post_id),
u AS ({UNIQUE_SCORED_POSTS_SQL}),
ev AS (SELECT u.post_id, e.basic AS gold, u.label AS predicted
       FROM u JOIN maj m ON m.post_id = u.post_id JOIN emotion_labels e ON e.label = m.label)"""

CONFUSION_MATRIX_SQL = f"""{_EVALUATED_SQL}
SELECT gold, predicted, count(*) AS posts FROM ev GROUP BY 1, 2
"""

EVALUATE_SCORER_SQL = f"""{_EVALUATED_SQL},
classes AS (SELECT gold AS class FROM ev UNION SELECT predicted FROM ev),
per AS (
  SELECT c.class,
    count(*) FILTER (WHERE ev.gold = c.class) AS support,
    count(*) FILTER (WHERE ev.predicted = c.class) AS predicted_count,
    count(*) FILTER (WHERE ev.gold = c.class AND ev.predicted = c.class) AS correct
  FROM classes c, ev GROUP BY c.class)
SELECT class, support, predicted_count, correct,
  CASE WHEN predicted_count > 0 THEN correct / predicted_count END AS precision,
  CASE WHEN support > 0 THEN correct / support END AS recall
FROM per
"""
