"""Ready-to-run reports over a folder of tables (``<folder>/<name>.parquet``).

Each function takes a SparkSession and the folder, reads the tables it
needs and returns the report as a lazy DataFrame. The emotion reports use
the deterministic keyword scorer unless a scorer is passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emotide.functions import text
from emotide.functions.scorers import OnnxEmotionScorer, Scorer
from emotide.operators import authors as au
from emotide.operators import conversations, events, subjects
from emotide.operators import prepare as pr
from emotide.operators import quality as qu
from emotide.operators import summary as su
from emotide.operators import tags as tg
from emotide.operators import trends as tr
from emotide.operators.dedup import dedup_posts as _dedup
from emotide.operators import inference as inf
from emotide.operators.scored import scored_posts
from emotide.session import new_run_dir, read_table
from emotide.sources.shared_files import store_files


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def _scored(spark: SparkSession, folder: str, scorer: Scorer | None = None) -> DataFrame:
    return scored_posts(_posts(spark, folder), scorer)


def _scored_unique(spark: SparkSession, folder: str, scorer: Scorer | None = None) -> DataFrame:
    return scored_posts(_dedup(_posts(spark, folder)), scorer)


def _text_only(spark: SparkSession, folder: str, step) -> DataFrame:
    return _posts(spark, folder).select("post_id", step("tweet_text").alias("text"))


# -- cleaning ---------------------------------------------------------------

def strip_emoji(spark: SparkSession, folder: str) -> DataFrame:
    """Post text with the wide emoji class deleted."""
    return _text_only(spark, folder, text.strip_emoji)


def strip_mentions_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Post text with @mentions and #hashtags deleted."""
    return _text_only(spark, folder, text.strip_mentions_hashtags)


def strip_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Post text with links deleted."""
    return _text_only(spark, folder, text.strip_urls)


def trim_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Post text trimmed of Unicode whitespace at both ends."""
    return _text_only(spark, folder, text.trim_whitespace)


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Post text after all four cleaning steps."""
    return _text_only(spark, folder, text.clean_text)


# -- preparation ------------------------------------------------------------

def filter_language(spark: SparkSession, folder: str, lang: str = pr.DEFAULT_LANG) -> DataFrame:
    """Posts whose language tag is exactly ``lang``."""
    cols = ["post_id", "created_at", "author_id", "lang", "tweet_text", "ingested_at"]
    return pr.filter_language(_posts(spark, folder), lang).select(*cols)


def filter_text_present(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose text is neither null nor empty."""
    return pr.filter_text_present(_posts(spark, folder)).select("post_id", "lang", "tweet_text", "ingested_at")


def project_text(spark: SparkSession, folder: str) -> DataFrame:
    """Post ids with their raw text only."""
    return pr.project_text(_posts(spark, folder), keep=("post_id",))


def drop_empty_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible posts whose cleaned text is not empty (post_id, sentence)."""
    rows = pr.eligible(_posts(spark, folder)).select("post_id", text.clean_text("tweet_text").alias("sentence"))
    return pr.drop_empty_cleaned(rows)


def prepare_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Clean English sentences of posts: post_id, created_at, sentence."""
    return pr.prepare_sentences(_posts(spark, folder))


def count_rows_read(spark: SparkSession, folder: str) -> DataFrame:
    """Number of posts rows before any filter."""
    return pr.count_rows_read(_posts(spark, folder))


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read and rows left after each preparation filter."""
    return pr.stage_row_counts(_posts(spark, folder))


def dedup_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post id, the latest crawl winning."""
    return _dedup(_posts(spark, folder))


# -- inference --------------------------------------------------------------

def classify_emotion(spark: SparkSession, folder: str, scorer: Scorer | None = None) -> DataFrame:
    """One labelled row per clean sentence: post_id, sentence, label, score."""
    return _scored(spark, folder, scorer).select("post_id", "sentence", "label", "score")


def _pretrained_model(spark: SparkSession, folder: str) -> OnnxEmotionScorer:
    """The transformer of the table ``emotion_model``, whose files executors read from the work folder."""
    path = new_run_dir(spark, "pretrained-model")
    store_files(read_table(spark, folder, "emotion_model"), path)
    return OnnxEmotionScorer(path)


def classify_with_pretrained_model(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sentences with the label and probability that the stored transformer gives them.

    Repeated sentences are scored once.
    """
    sentences = pr.prepare_sentences(_posts(spark, folder), keep=("post_id",))
    return inf.classify_distinct(sentences, _pretrained_model(spark, folder))


def long_text_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the sentences that are longer than the stored transformer accepts, from their whole text."""
    sentences = pr.prepare_sentences(_posts(spark, folder), keep=("post_id",))
    return inf.long_text_emotions(sentences, _pretrained_model(spark, folder))


def score_sentences(spark: SparkSession, folder: str, scorer: Scorer | None = None) -> DataFrame:
    """Sentences paired with their analysis through the model UDF.

    Runs the scorer inside the Arrow pandas UDF, the path real models use,
    so decode failures are skipped row by row.
    """
    from emotide.functions.scorers import KeywordScorer

    sentences = pr.prepare_sentences(_posts(spark, folder), keep=("post_id",))
    return inf.score_sentences(sentences, scorer or KeywordScorer(), force_udf=True)


def flatten_predictions(spark: SparkSession, folder: str, scorer: Scorer | None = None) -> DataFrame:
    """One row per sentence and prediction from the model UDF's analyses."""
    return inf.flatten_predictions(score_sentences(spark, folder, scorer))


def format_report(spark: SparkSession, folder: str) -> DataFrame:
    """The per-sentence text report of predictions (post_id, report)."""
    return su.format_report_flat(_scored(spark, folder))


# -- label summaries ----------------------------------------------------------

def label_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions per label with the post id of its first appearance."""
    return su.label_frequencies(_scored(spark, folder))


def emotion_over_time(spark: SparkSession, folder: str, bucket: str = "1 day") -> DataFrame:
    """Daily predictions per label."""
    return su.emotion_over_time(_scored(spark, folder), bucket)


def emotion_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    return tr.emotion_share_daily(_scored(spark, folder))


def emotion_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return tr.emotion_hourly(_scored(spark, folder))


def emotion_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return tr.emotion_by_hour_of_day(_scored(spark, folder))


def rolling_emotion_7d(spark: SparkSession, folder: str) -> DataFrame:
    return tr.rolling_emotion_7d(_scored(spark, folder))


def dominant_emotion_daily(spark: SparkSession, folder: str) -> DataFrame:
    return tr.dominant_emotion_daily(_scored(spark, folder))


def emotion_shift_days(spark: SparkSession, folder: str) -> DataFrame:
    return tr.emotion_shift_days(_scored(spark, folder))


def polarity_daily(spark: SparkSession, folder: str) -> DataFrame:
    return tr.polarity_daily(_scored(spark, folder), read_table(spark, folder, "emotion_labels"))


def late_posts_daily(spark: SparkSession, folder: str) -> DataFrame:
    return tr.late_posts_daily(_posts(spark, folder))


def retweet_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    return tr.retweet_share_daily(_dedup(_posts(spark, folder)))


# -- authors, sources, places --------------------------------------------------

def emotion_by_author(spark: SparkSession, folder: str) -> DataFrame:
    return au.emotion_by_author(_scored(spark, folder))


def top_authors_by_emotion(spark: SparkSession, folder: str) -> DataFrame:
    return au.top_authors_by_emotion(_scored(spark, folder), read_table(spark, folder, "authors"))


def author_dominant_emotion(spark: SparkSession, folder: str) -> DataFrame:
    return au.author_dominant_emotion(_scored(spark, folder))


def author_emotion_profile(spark: SparkSession, folder: str, min_predictions: int = 20) -> DataFrame:
    return au.author_emotion_profile(_scored(spark, folder), min_predictions)


def emotion_by_verified(spark: SparkSession, folder: str) -> DataFrame:
    return au.emotion_by_verified(_scored(spark, folder), read_table(spark, folder, "authors"))


def emotion_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return au.emotion_by_source(_scored(spark, folder))


def emotion_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return au.emotion_by_country(_scored(spark, folder))


def engagement_by_emotion(spark: SparkSession, folder: str) -> DataFrame:
    return au.engagement_by_emotion(_scored_unique(spark, folder))


def reply_emotion_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return au.reply_emotion_pairs(_scored_unique(spark, folder))


def prolific_authors(spark: SparkSession, folder: str) -> DataFrame:
    return au.prolific_authors(_dedup(_posts(spark, folder)), read_table(spark, folder, "authors"))


# -- tags, links, emoji --------------------------------------------------------

def hashtag_emotions(spark: SparkSession, folder: str) -> DataFrame:
    return tg.hashtag_emotions(scored_posts(_posts(spark, folder), keep=("post_id", "tweet_text")))


def hashtag_daily_top(spark: SparkSession, folder: str) -> DataFrame:
    return tg.hashtag_daily_top(_posts(spark, folder))


def mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tg.mention_counts(_posts(spark, folder))


def link_host_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tg.link_host_counts(_posts(spark, folder))


def emoji_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tg.emoji_counts(_posts(spark, folder))


def heavy_hitter_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return tg.heavy_hitter_hashtags(_posts(spark, folder))


# -- quality and confidence ------------------------------------------------------

def language_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return qu.language_distribution(_posts(spark, folder))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    return qu.cleaning_audit(_posts(spark, folder))


def duplicate_sentences(spark: SparkSession, folder: str) -> DataFrame:
    sentences = pr.prepare_sentences(_posts(spark, folder), keep=("post_id", "author_id"))
    return qu.duplicate_sentences(sentences)


def label_score_stats(spark: SparkSession, folder: str) -> DataFrame:
    return qu.label_score_stats(_scored(spark, folder))


def low_confidence_predictions(spark: SparkSession, folder: str, threshold: float = 0.35) -> DataFrame:
    return qu.low_confidence_predictions(_scored(spark, folder), threshold)


def sentence_length_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return qu.sentence_length_by_label(_scored(spark, folder))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return qu.approx_score_quantiles(_scored(spark, folder))


def approx_distinct_authors_daily(spark: SparkSession, folder: str) -> DataFrame:
    return qu.approx_distinct_authors_daily(_scored(spark, folder))


def sample_posts_for_review(spark: SparkSession, folder: str, k: int = 50, seed: int | None = None) -> DataFrame:
    return qu.sample_posts_for_review(_scored(spark, folder), k, seed)


# -- events, subjects and conversations ------------------------------------------

def event_emotion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Emotion mix before, during and after each surge of posting."""
    return events.event_emotion_report(_scored(spark, folder))


def event_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The words that set each surge of posting apart from the days before it."""
    return events.event_keywords(_scored(spark, folder))


def subject_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """Emotions per day in posts about each subject of the election."""
    return subjects.subject_emotions(scored_posts(_posts(spark, folder), keep=("created_at", "tweet_text")))


def conversation_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """Size, span and prevailing emotion of whole reply conversations."""
    return conversations.conversation_emotions(_posts(spark, folder), _scored(spark, folder))
