"""Feelings about the subjects that posts speak of."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emotide.functions.text import WORD_CLASS
from emotide.operators.scored import with_scored

ELECTION_SUBJECTS = {
    "mayor": ("mayor",),
    "senate": ("senate", "senator"),
    "governor": ("governor",),
    "taxes": ("tax", "taxes"),
}


def subject_emotions(scored: DataFrame, subjects: Mapping[str, Sequence[str]] = ELECTION_SUBJECTS) -> DataFrame:
    """Predictions per day, subject and label, and their share of the subject's day.

    ``scored`` has the raw ``tweet_text`` too. A post is about a subject if one of the
    subject's words occurs in that text as a whole word, in any case, hashtags, mentions
    and links included. It may be about several.
    """
    used = F.transform(F.regexp_extract_all("tweet_text", F.lit(f"([{WORD_CLASS}]+)")), F.lower)
    named = [
        F.when(F.arrays_overlap("used", F.array(*map(F.lit, names))), F.lit(subject)) for subject, names in subjects.items()
    ]
    counts = (
        scored.where("created_at is not null")
        .select(F.to_date("created_at").alias("day"), "label", used.alias("used"))
        .select("day", "label", F.explode(F.array_compact(F.array(*named))).alias("subject"))
        .groupBy("day", "subject", "label")
        .agg(F.count("*").alias("frequency"))
    )
    total = F.sum("frequency").over(Window.partitionBy("day", "subject"))
    return counts.select("day", "subject", "label", "frequency", (F.col("frequency") / total).alias("share"))


_SUBJECTS_SQL = " UNION ALL ".join(
    f"SELECT '{subject}' AS subject, [{', '.join(repr(name) for name in names)}] AS names"
    for subject, names in ELECTION_SUBJECTS.items()
)

SUBJECT_EMOTIONS_SQL = (
    with_scored("").rstrip()
    + f""", subjects AS ({_SUBJECTS_SQL}),
used AS (SELECT CAST(created_at AS DATE) AS day, label,
    list_transform(regexp_extract_all(tweet_text, '[{WORD_CLASS}]+'), lambda t: lower(t)) AS used
  FROM scored WHERE created_at IS NOT NULL)
SELECT day, subject, label, count(*) AS frequency, count(*) / sum(count(*)) OVER (PARTITION BY day, subject) AS share
FROM used, subjects WHERE list_has_any(used, names) GROUP BY day, subject, label
"""
)
