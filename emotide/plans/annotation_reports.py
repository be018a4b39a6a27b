"""Reports over human annotations, ready to run on a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emotide.operators import annotations as an
from emotide.operators import corrections, keywords, models
from emotide.operators.dedup import dedup_posts
from emotide.operators.prepare import prepare_sentences
from emotide.operators.scored import scored_posts
from emotide.session import new_run_dir, read_table


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "annotations"), read_table(spark, folder, "emotion_labels")


def annotation_majority(spark: SparkSession, folder: str) -> DataFrame:
    """Gold label per annotated post by majority vote."""
    return an.annotation_majority(*_tables(spark, folder))


def annotator_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per annotator, agreement with the majority of the other annotators."""
    return an.annotator_agreement(*_tables(spark, folder))


def _evaluated(spark: SparkSession, folder: str) -> DataFrame:
    annotations, labels = _tables(spark, folder)
    scored = scored_posts(dedup_posts(read_table(spark, folder, "posts")), keep=("post_id",))
    return an.evaluated_posts(scored, an.annotation_majority(annotations, labels), labels)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per (human basic emotion, scorer prediction)."""
    return an.confusion_matrix(_evaluated(spark, folder))


def evaluate_scorer(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the scorer per basic emotion class."""
    return an.evaluate_scorer(_evaluated(spark, folder))


def infer_true_labels(spark: SparkSession, folder: str, rounds: int = 10) -> DataFrame:
    """Dawid-Skene estimate of each annotated post's true emotion.

    How often each annotator gives which label for a true one is written to the run folder.
    """
    out = new_run_dir(spark, "true_labels")
    estimates, confusion = an.infer_true_labels(*_tables(spark, folder), rounds=rounds)
    confusion.write.parquet(f"{out}/annotator_confusion")
    return estimates


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Reliability table of the scorer's confidence with isotonic calibration.

    The fitted calibration model is saved under the run folder.
    """
    evaluated = _evaluated(spark, folder).persist()
    model = models.calibrate(evaluated)
    model.write().overwrite().save(f"{new_run_dir(spark, 'calibration')}/model")
    return models.calibration_table(evaluated, model)


def labelled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicated posts with text and a majority label: post_id, text, label."""
    majority = an.annotation_majority(*_tables(spark, folder)).select("post_id", "label")
    posts = dedup_posts(read_table(spark, folder, "posts")).where(F.col("tweet_text").isNotNull())
    return posts.select("post_id", F.col("tweet_text").alias("text")).join(majority, "post_id")


def save_emotion_classifier(spark: SparkSession, folder: str, path: str) -> None:
    """Train the classifier on all labelled texts but the held-out fold, and save it at ``path``."""
    train = labelled_texts(spark, folder).where(~models.held_out())
    models.train_text_classifier(train).write().overwrite().save(path)


def train_emotion_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted labels of held-out annotated posts from a classifier trained on the rest.

    The held-out fold are the posts with an id divisible by 5. The fitted pipeline is
    saved under the run folder for scoring jobs.
    """
    path = f"{new_run_dir(spark, 'emotion_classifier')}/model"
    save_emotion_classifier(spark, folder, path)
    test = labelled_texts(spark, folder).where(models.held_out())
    return models.score_with_saved_model(path, test.drop("label"))


def score_posts_with_classifier(posts: DataFrame, path: str) -> DataFrame:
    """Label all English sentences by the classifier saved at ``path``: post_id, sentence, label.

    The classifier reads the raw text, as in its training.
    """
    rows = prepare_sentences(posts, keep=("post_id", "tweet_text")).withColumnRenamed("tweet_text", "text")
    return models.score_with_saved_model(path, rows, keep=("post_id", "sentence"))


def score_with_trained_classifier(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Label all English sentences by the classifier saved at ``path``; without a path, train and save one first."""
    if path is None:
        path = f"{new_run_dir(spark, 'emotion_classifier')}/model"
        save_emotion_classifier(spark, folder, path)
    return score_posts_with_classifier(read_table(spark, folder, "posts"), path)


def emotion_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty words that mark each human label best."""
    sentences = prepare_sentences(read_table(spark, folder, "posts"), keep=("post_id",))
    return keywords.emotion_lexicon(sentences, an.annotation_majority(*_tables(spark, folder)))


def corrected_emotion_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily shares of the basic emotions, as predicted and as corrected by human labels."""
    annotations, labels = _tables(spark, folder)
    scored = scored_posts(read_table(spark, folder, "posts"), keep=("post_id", "created_at"))
    return corrections.corrected_emotion_trend(scored, an.annotation_majority(annotations, labels), labels)
