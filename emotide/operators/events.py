"""Public feeling around events: days on which posting surged, and the days beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emotide.operators.keywords import strongest_words, words
from emotide.operators.scored import with_scored
from emotide.operators.summary import emotion_over_time

WINDOW_DAYS = 7
SURGE_FACTOR = 2


def _around_days(daily: DataFrame, window: int) -> DataFrame:
    """Each row of a table with days once for every day that it lies near: event_day, and
    days from that day to its own (from ``-window`` to ``window``).
    """
    steps = F.explode(F.sequence(F.lit(-window), F.lit(window)))
    return daily.withColumn("distance", steps).withColumn("event_day", F.date_sub("day", F.col("distance")))


def event_days(daily: DataFrame, window: int = WINDOW_DAYS, factor: float = SURGE_FACTOR) -> DataFrame:
    """Days with at least ``factor`` times the mean volume of the ``window`` days before.

    ``daily`` has day and frequency. All days before must lie in the time that the table
    covers; those without rows count as zero. Returns event_day, volume, usual_volume (the
    mean) and earlier (the sum of the days before).
    """
    first = daily.agg(F.min("day").alias("first_day"))
    near = _around_days(daily, window).where("distance <= 0").groupBy("event_day")
    volumes = near.agg(
        F.coalesce(F.sum(F.when(F.col("distance") == 0, F.col("frequency"))), F.lit(0)).alias("volume"),
        F.coalesce(F.sum(F.when(F.col("distance") < 0, F.col("frequency"))), F.lit(0)).alias("earlier"),
    ).withColumn("usual_volume", F.col("earlier") / window)
    return (
        volumes.join(F.broadcast(first))  # a single row
        .where(F.date_sub("event_day", window) >= F.col("first_day"))
        .where((F.col("usual_volume") > 0) & (F.col("volume") >= factor * F.col("usual_volume")))
        .select("event_day", "volume", "usual_volume", "earlier")
    )


def event_emotion_report(scored: DataFrame, window: int = WINDOW_DAYS, factor: float = SURGE_FACTOR) -> DataFrame:
    """Share of each label before, during and after each event day.

    A share is null if its period has no predictions. All steps after the first work on
    counts per day and label.
    """
    daily = emotion_over_time(scored)
    near = _around_days(daily, window).join(event_days(daily, window, factor), "event_day")
    periods = {"before": F.col("distance") < 0, "during": F.col("distance") == 0, "after": F.col("distance") > 0}
    counts = near.groupBy("event_day", "label", "volume", "usual_volume").agg(
        *[F.sum(F.when(inside, F.col("frequency")).otherwise(0)).alias(name) for name, inside in periods.items()]
    )
    totals = counts.groupBy("event_day").agg(*[F.sum(name).alias(f"all_{name}") for name in periods])
    shares = [F.when(F.col(f"all_{name}") > 0, F.col(name) / F.col(f"all_{name}")).alias(name) for name in periods]
    return counts.join(totals, "event_day").select("event_day", "label", "volume", "usual_volume", *shares)


def event_keywords(
    scored: DataFrame, window: int = WINDOW_DAYS, factor: float = SURGE_FACTOR, top: int = 20
) -> DataFrame:
    """The words that set each event day apart from the days before it.

    Words are counted once per sentence. Returns event_day, rank, word and sentences (of
    the day, with the word).
    """
    daily = emotion_over_time(scored)
    events = event_days(daily, window, factor)
    # one row per event and day near it, so it is small
    days = events.withColumn("day", F.explode(F.sequence(F.date_sub("event_day", window), "event_day")))
    rows = scored.select(F.to_date("created_at").alias("day"), F.explode(words("sentence")).alias("word"))
    counts = (
        rows.groupBy("day", "word")
        .agg(F.count("*").alias("n"))
        .join(F.broadcast(days), "day")
        .groupBy("event_day", "word", "volume", "earlier")
        .agg(
            F.sum(F.when(F.col("day") == F.col("event_day"), F.col("n")).otherwise(0)).alias("sentences"),
            F.sum(F.when(F.col("day") < F.col("event_day"), F.col("n")).otherwise(0)).alias("c"),
        )
        .where("sentences > 0")
    )
    ranked = strongest_words(
        counts, "event_day", F.col("sentences"), F.col("volume") - F.col("sentences"), F.col("c"), F.col("earlier") - F.col("c"), top
    )
    return ranked.select("event_day", "rank", "word", "sentences", "strength")


_EVENTS_SQL = """
volumes AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS n FROM scored WHERE created_at IS NOT NULL GROUP BY 1),
axis AS (SELECT CAST(d AS DATE) AS day FROM generate_series(
  (SELECT min(day) FROM volumes), (SELECT max(day) FROM volumes), INTERVAL 1 DAY) AS s(d)),
filled AS (SELECT day, coalesce(n, 0) AS volume FROM axis LEFT JOIN volumes USING (day)),
usual AS (SELECT day, volume, sum(volume) OVER w / 7 AS usual_volume, count(*) OVER w AS days
  FROM filled WINDOW w AS (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
events AS (SELECT day AS event_day, volume, usual_volume FROM usual
  WHERE days = 7 AND usual_volume > 0 AND volume >= 2 * usual_volume)"""

EVENT_EMOTION_REPORT_SQL = (
    with_scored("").rstrip()
    + f""", {_EVENTS_SQL},
near AS (SELECT event_day, volume, usual_volume, label, CAST(created_at AS DATE) - event_day AS distance
  FROM scored, events WHERE abs(CAST(created_at AS DATE) - event_day) <= 7),
counts AS (SELECT event_day, volume, usual_volume, label, count(*) FILTER (distance < 0) AS b,
  count(*) FILTER (distance = 0) AS d, count(*) FILTER (distance > 0) AS a FROM near GROUP BY ALL)
SELECT event_day, label, CAST(volume AS BIGINT) AS volume, usual_volume, b / sum(b) OVER w AS before,
  d / sum(d) OVER w AS during, CASE WHEN sum(a) OVER w > 0 THEN a / sum(a) OVER w END AS after
FROM counts WINDOW w AS (PARTITION BY event_day)
"""
)

EVENT_KEYWORDS_SQL = (
    with_scored("").rstrip()
    + f""", {_EVENTS_SQL},
words AS (SELECT CAST(created_at AS DATE) AS day,
    unnest(list_distinct(list_transform(regexp_extract_all(sentence, '[A-Za-z]+'), lambda t: lower(t)))) AS word FROM scored),
counts AS (SELECT event_day, volume, 7 * usual_volume AS earlier, word, count(*) FILTER (day = event_day) AS sentences,
  count(*) FILTER (day < event_day) AS c
  FROM words, events WHERE event_day - day BETWEEN 0 AND 7 GROUP BY ALL HAVING sentences > 0),
strengths AS (SELECT *, ln((sentences + 0.5) * (earlier - c + 0.5) / ((volume - sentences + 0.5) * (c + 0.5)))
    / sqrt(1 / (sentences + 0.5) + 1 / (volume - sentences + 0.5) + 1 / (c + 0.5) + 1 / (earlier - c + 0.5)) AS strength
  FROM counts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_day ORDER BY strength DESC, word) AS rank FROM strengths)
SELECT event_day, CAST(rank AS INTEGER) AS rank, word, sentences, strength FROM ranked WHERE rank <= 20
"""
)
