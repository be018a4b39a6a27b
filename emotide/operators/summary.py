"""Label counts, the daily trend and the per-sentence text report.

All aggregations are hash aggregates with a partial (map-side) step, so a
label or day that holds most of the rows costs no more than any other: only
one partial row per task and key crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emotide.operators.scored import with_scored

REPORT_RULE = "-" * 80


def label_frequencies(
    scored: DataFrame, order_cols: tuple[str, ...] = ("ingested_at", "post_id"), id_col: str = "post_id"
) -> DataFrame:
    """Predictions per label, with the id of the label's first row.

    ``first_seen`` is the ``id_col`` of the row with the smallest
    ``order_cols`` tuple, i.e. the label's first appearance in file order.
    Labels without predictions are absent.
    """
    first = F.min(F.struct(*[F.col(c) for c in order_cols], F.col(id_col).alias("_id")))
    return scored.groupBy("label").agg(
        F.count(F.lit(1)).alias("frequency"), first["_id"].alias("first_seen")
    )


def label_counts(scored: DataFrame) -> DataFrame:
    """Predictions per label (``label``, ``frequency``)."""
    return scored.groupBy("label").agg(F.count(F.lit(1)).alias("frequency"))


def emotion_over_time(
    scored: DataFrame, bucket: str = "1 day", time_col: str = "created_at"
) -> DataFrame:
    """Predictions per time bucket and label; null times drop, empty buckets are absent.

    ``bucket`` is a Spark interval string; the default gives calendar days of
    the (UTC wall-clock) timestamp, returned as a DATE column ``day``.
    """
    rows = scored.where(F.col(time_col).isNotNull())
    if bucket.strip().lower() in ("1 day", "day", "1 days"):
        key = F.to_date(F.col(time_col)).alias("day")
    else:
        key = F.window(F.col(time_col), bucket).start.alias("bucket")
    return rows.groupBy(key, "label").agg(F.count(F.lit(1)).alias("frequency"))


def score_text(score: Column) -> Column:
    """A score with exactly four decimals, rounded half to even from its binary value."""
    return F.format_number(score, 4)


def prediction_line(label: Column, score: Column) -> Column:
    return F.concat(
        F.lit("Sentiment Analysis: Label - "), label, F.lit(", Score - "), score_text(score)
    )


def format_report(
    df: DataFrame, sentence_col: str = "sentence", analysis_col: str = "analysis", keep=("post_id",)
) -> DataFrame:
    """One text block per sentence: the sentence, one line per prediction, a rule.

    ``df`` carries an ``analysis`` array of ``(label, score)`` structs; a
    sentence with no prediction gets only its first and last lines.
    """
    lines = F.transform(F.col(analysis_col), lambda p: prediction_line(p["label"], p["score"]))
    report = F.concat_ws(
        "\n",
        F.concat(F.lit("Sentence: "), F.col(sentence_col)),
        F.coalesce(lines, F.array().cast("array<string>")),
        F.lit(REPORT_RULE),
    )
    return df.select(*keep, report.alias("report"))


def format_report_flat(
    scored: DataFrame, sentence_col: str = "sentence", keep=("post_id",)
) -> DataFrame:
    """The report of rows that carry exactly one prediction as ``label``/``score``."""
    report = F.concat_ws(
        "\n",
        F.concat(F.lit("Sentence: "), F.col(sentence_col)),
        prediction_line(F.col("label"), F.col("score")),
        F.lit(REPORT_RULE),
    )
    return scored.select(*keep, report.alias("report"))


# DuckDB statements of the expected results over the same tables.

LABEL_FREQUENCIES_SQL = with_scored(
    """SELECT label, count(*) AS frequency, arg_min(post_id, (ingested_at, post_id)) AS first_seen
FROM scored GROUP BY label"""
)

LABEL_COUNTS_SQL = with_scored("SELECT label, count(*) AS frequency FROM scored GROUP BY label")

EMOTION_OVER_TIME_SQL = with_scored(
    """SELECT CAST(created_at AS DATE) AS day, label, count(*) AS frequency
FROM scored WHERE created_at IS NOT NULL GROUP BY 1, 2"""
)

FORMAT_REPORT_SQL = with_scored(
    """SELECT post_id, 'Sentence: ' || sentence || chr(10) || 'Sentiment Analysis: Label - ' || label
  || ', Score - ' || printf('%.4f', score) || chr(10) || repeat('-', 80) AS report
FROM scored"""
)

CLASSIFY_EMOTION_SQL = with_scored("SELECT post_id, sentence, label, score FROM scored")

PREPARE_SENTENCES_SQL = with_scored("SELECT post_id, created_at, sentence FROM scored")

FLATTEN_PREDICTIONS_SQL = with_scored("SELECT post_id, sentence, label, score FROM scored")
