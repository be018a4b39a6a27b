"""Emotion trends over time: shares, hourly counts, rolling sums, shifts.

Each starts with a partial+final hash aggregate down to (time bucket,
label), whose size is bounded by buckets x labels whatever the input
volume; the window functions that follow run on that small result, and are
partitioned by label (or day) so no step ever sorts raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emotide.operators.dedup import DEDUP_POSTS_SQL
from emotide.operators.scored import with_scored
from emotide.operators.summary import emotion_over_time


def _daily(scored: DataFrame) -> DataFrame:
    return emotion_over_time(scored)


def with_day_share(counts: DataFrame, day_col: str = "day") -> DataFrame:
    """Add ``share`` = frequency / all predictions of the same day.

    ``counts`` is already aggregated (one row per day and label), so the
    window partitioned by day works on a handful of rows per day.
    """
    total = F.sum("frequency").over(Window.partitionBy(day_col))
    return counts.select(*counts.columns, (F.col("frequency") / total).alias("share"))


def emotion_share_daily(scored: DataFrame) -> DataFrame:
    """Per day and label: predictions and their share of the day's predictions."""
    return with_day_share(_daily(scored))


def emotion_hourly(scored: DataFrame) -> DataFrame:
    """Predictions per clock hour (UTC wall clock) and label; empty hours absent."""
    return (
        scored.where(F.col("created_at").isNotNull())
        .groupBy(F.date_trunc("hour", F.col("created_at")).cast("timestamp_ntz").alias("hour"), "label")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def emotion_by_hour_of_day(scored: DataFrame) -> DataFrame:
    """Predictions per hour of day (0-23) and label, with the share within that hour."""
    counts = (
        scored.where(F.col("created_at").isNotNull())
        .groupBy(F.hour("created_at").alias("hour_of_day"), "label")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    return with_day_share(counts, "hour_of_day")


def rolling_emotion_7d(scored: DataFrame, days: int = 7) -> DataFrame:
    """Dense day x label grid with daily counts and trailing ``days``-day sums.

    The grid spans the first to the last day with any prediction and every
    label seen anywhere; days without data count 0. The grid is generated
    from the (tiny) daily result: one sequence of days, exploded against the
    set of labels, whose size is bounded by the label vocabulary.
    """
    daily = _daily(scored)
    bounds = daily.agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.collect_set("label").alias("labels")
    )
    grid = bounds.select(F.explode(F.sequence("first", "last")).alias("day"), "labels").select(
        "day", F.explode("labels").alias("label")
    )
    dense = grid.join(daily, ["day", "label"], "left").select(
        "day", "label", F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint").alias("frequency")
    )
    w = Window.partitionBy("label").orderBy("day").rowsBetween(-(days - 1), 0)
    return dense.withColumn("trailing_7d", F.sum("frequency").over(w).cast("bigint"))


def dominant_emotion_daily(scored: DataFrame) -> DataFrame:
    """Per day, the most predicted label (ties to the smaller label), its count and share."""
    return (
        _daily(scored)
        .groupBy("day")
        .agg(
            F.sum("frequency").alias("_total"),
            F.min_by(F.struct("label", "frequency"), F.struct(-F.col("frequency"), F.col("label"))).alias("_b"),
        )
        .select(
            "day",
            F.col("_b.label").alias("label"),
            F.col("_b.frequency").alias("frequency"),
            (F.col("_b.frequency") / F.col("_total")).alias("share"),
        )
    )


def emotion_shift_days(scored: DataFrame) -> DataFrame:
    """Day-over-day change of each label's share.

    For every day whose previous calendar day also has predictions: one row
    per label present on either day, absent shares counting 0.
    """
    shares = emotion_share_daily(scored).select("day", "label", "share")
    days = shares.select("day").distinct()
    prev = shares.select(F.date_add("day", 1).alias("day"), "label", F.col("share").alias("prev_share"))
    both_days = days.join(days.select(F.date_add("day", 1).alias("day")), "day")
    pairs = shares.join(prev, ["day", "label"], "full_outer").join(both_days, "day", "left_semi")
    return pairs.select(
        "day",
        "label",
        F.coalesce("share", F.lit(0.0)).alias("share"),
        F.coalesce("prev_share", F.lit(0.0)).alias("prev_share"),
    ).withColumn("change", F.col("share") - F.col("prev_share"))


def polarity_daily(scored: DataFrame, emotion_labels: DataFrame) -> DataFrame:
    """Predictions per day and polarity, via the label table ('unmapped' if absent).

    Labels are aggregated first, so the join touches day x label rows only.
    """
    daily = _daily(scored)
    polarity = emotion_labels.select("label", "polarity").dropDuplicates(["label"])
    return (
        daily.join(polarity, "label", "left")
        .groupBy("day", F.coalesce("polarity", F.lit("unmapped")).alias("polarity"))
        .agg(F.sum("frequency").cast("bigint").alias("frequency"))
    )


def late_posts_daily(posts: DataFrame) -> DataFrame:
    """Per day of creation: posts, late by over 1 hour / 24 hours, largest delay."""
    delay = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("ingested_at"))
    return (
        posts.where(F.col("created_at").isNotNull())
        .select(F.to_date("created_at").alias("day"), delay.alias("_d"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(F.col("_d") > 3600 * 1_000_000).alias("late_1h"),
            F.count_if(F.col("_d") > 86400 * 1_000_000).alias("late_1d"),
            F.floor(F.max("_d") / 1_000_000).cast("bigint").alias("max_delay_seconds"),
        )
    )


def retweet_share_daily(posts: DataFrame) -> DataFrame:
    """Per day of creation: posts, reposts and the repost share (input: one row per post)."""
    return (
        posts.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("posts"), F.count_if(F.col("is_retweet")).alias("retweets"))
        .withColumn("share", F.col("retweets") / F.col("posts"))
    )


_DAILY = """daily AS (
  SELECT CAST(created_at AS DATE) AS day, label, count(*) AS frequency
  FROM scored WHERE created_at IS NOT NULL GROUP BY 1, 2)"""

EMOTION_SHARE_DAILY_SQL = with_scored(
    f""", {_DAILY}
SELECT day, label, frequency, frequency / sum(frequency) OVER (PARTITION BY day) AS share FROM daily"""
)

EMOTION_HOURLY_SQL = with_scored(
    """SELECT date_trunc('hour', created_at) AS hour, label, count(*) AS frequency
FROM scored WHERE created_at IS NOT NULL GROUP BY 1, 2"""
)

EMOTION_BY_HOUR_OF_DAY_SQL = with_scored(
    """, h AS (SELECT hour(created_at) AS hour_of_day, label, count(*) AS frequency
  FROM scored WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT hour_of_day, label, frequency,
  frequency / sum(frequency) OVER (PARTITION BY hour_of_day) AS share FROM h"""
)

ROLLING_EMOTION_7D_SQL = with_scored(
    f""", {_DAILY},
grid AS (
  SELECT CAST(d AS DATE) AS day, l.label
  FROM (SELECT min(day) AS a, max(day) AS b FROM daily) AS r,
       generate_series(r.a, r.b, INTERVAL 1 DAY) AS g(d),
       (SELECT DISTINCT label FROM daily) AS l),
dense AS (
  SELECT g.day, g.label, coalesce(d.frequency, 0) AS frequency
  FROM grid g LEFT JOIN daily d ON d.day = g.day AND d.label = g.label)
SELECT day, label, frequency,
  sum(frequency) OVER (PARTITION BY label ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
    AS trailing_7d
FROM dense"""
)

DOMINANT_EMOTION_DAILY_SQL = with_scored(
    f""", {_DAILY}
SELECT day, arg_min(label, (-frequency, label)) AS label, max(frequency) AS frequency,
  max(frequency) / sum(frequency) AS share
FROM daily GROUP BY day"""
)

EMOTION_SHIFT_DAYS_SQL = with_scored(
    f""", {_DAILY},
s AS (SELECT day, label, frequency / sum(frequency) OVER (PARTITION BY day) AS share FROM daily),
days AS (SELECT DISTINCT day FROM s),
p AS (SELECT CAST(day + INTERVAL 1 DAY AS DATE) AS day, label, share AS prev_share FROM s),
j AS (SELECT coalesce(s.day, p.day) AS day, coalesce(s.label, p.label) AS label,
        coalesce(s.share, 0) AS share, coalesce(p.prev_share, 0) AS prev_share
      FROM s FULL OUTER JOIN p ON s.day = p.day AND s.label = p.label)
SELECT day, label, share, prev_share, share - prev_share AS change FROM j
WHERE day IN (SELECT day FROM days)
  AND CAST(day - INTERVAL 1 DAY AS DATE) IN (SELECT day FROM days)"""
)

POLARITY_DAILY_SQL = with_scored(
    """SELECT CAST(s.created_at AS DATE) AS day, coalesce(e.polarity, 'unmapped') AS polarity,
  count(*) AS frequency
FROM scored s LEFT JOIN emotion_labels e ON e.label = s.label
WHERE s.created_at IS NOT NULL GROUP BY 1, 2"""
)

LATE_POSTS_DAILY_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(*) AS posts,
  count(*) FILTER (WHERE ingested_at - created_at > INTERVAL 1 HOUR) AS late_1h,
  count(*) FILTER (WHERE ingested_at - created_at > INTERVAL 24 HOUR) AS late_1d,
  CAST(floor(max(epoch_us(ingested_at) - epoch_us(created_at)) / 1000000) AS BIGINT)
    AS max_delay_seconds
FROM posts WHERE created_at IS NOT NULL GROUP BY 1
"""

RETWEET_SHARE_DAILY_SQL = f"""
WITH u AS ({DEDUP_POSTS_SQL})
SELECT CAST(created_at AS DATE) AS day, count(*) AS posts, count(*) FILTER (WHERE is_retweet) AS retweets,
  count(*) FILTER (WHERE is_retweet) / count(*) AS share
FROM u WHERE created_at IS NOT NULL GROUP BY 1
"""
