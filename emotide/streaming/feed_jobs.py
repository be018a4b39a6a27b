"""Structured Streaming jobs over the post message feed.

Every job reads the feed as a file stream, keeps its progress in a
checkpoint folder and writes its sinks so that a restart neither loses nor
repeats a message:

* stateless sinks (clean sentences) use the file sink, which commits each
  micro-batch exactly once through its own log;
* ``foreachBatch`` sinks write each micro-batch to ``<sink>/batch_id=<n>``
  with overwrite, so a batch replayed after a failure replaces its own
  earlier partial output;
* per-key state (first delivery of a payload, current version of a post) is
  that of a streaming aggregation, kept in Spark's state store and versioned
  with the checkpoint. For many keys, let RocksDB hold it
  (``spark.sql.streaming.stateStore.providerClass``).

Tables such as "latest version of each post" are merge-on-read: sinks hold
change rows, and the current table is the newest change per key, computed
with a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emotide.functions.scorers import KeywordScorer, Scorer, keyword_score_sql
from emotide.functions.text import clean_text, clean_text_sql, hashtags, hashtags_sql
from emotide.operators.dedup import latest_by_key
from emotide.operators.inference import classify
from emotide.operators.prepare import eligible_condition, prepare_sentences
from emotide.session import new_run_dir
from emotide.sources import feed as fd

POST_FIELDS = [
    "post_id",
    "created_at",
    "author_id",
    "lang",
    "tweet_text",
    "retweet_count",
    "favorite_count",
    "is_retweet",
    "in_reply_to_id",
    "delivery_id",
    "arrived_at",
]


def _run(query_builder, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_path(sink: str, batch_id: int) -> str:
    return f"{sink}/batch_id={batch_id}"


def _read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """A sink folder as a table; empty when no batch has written to it yet."""
    try:
        df = spark.read.schema(schema).parquet(sink)
        df.limit(0).collect()
        return df.select(*[f.name for f in spark.createDataFrame([], schema).schema.fields])
    except AnalysisException:
        return spark.createDataFrame([], schema)


# -- ingest: quarantine + latest version of each post ---------------------------

QUARANTINE_SCHEMA = "delivery_id bigint, arrived_at timestamp_ntz, reason string, payload string"
CHANGE_SCHEMA = (
    "post_id bigint, created_at timestamp_ntz, author_id bigint, lang string, tweet_text string, "
    "retweet_count bigint, favorite_count bigint, is_retweet boolean, in_reply_to_id bigint, "
    "delivery_id bigint, arrived_at timestamp_ntz"
)


def start_ingest(stream: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Validate and parse each micro-batch; write refusals and post versions.

    Sinks: ``out/quarantine`` (one row per refused delivery with its reason)
    and ``out/changes`` (per batch, the newest valid version of each post).
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = fd.with_reason(batch).persist()
        checked.where(F.col("reason").isNotNull()).select(
            "delivery_id", "arrived_at", "reason", "payload"
        ).write.mode("overwrite").parquet(_batch_path(f"{out}/quarantine", batch_id))
        posts = fd.parse_posts(checked.where(F.col("reason").isNull()))
        latest_by_key(posts, "post_id", ("delivery_id",), POST_FIELDS).select(*POST_FIELDS).write.mode(
            "overwrite"
        ).parquet(_batch_path(f"{out}/changes", batch_id))
        checked.unpersist()

    return _run(stream.writeStream.foreachBatch(write_batch), f"{out}/checkpoint", available_now)


def current_posts(spark: SparkSession, out: str) -> DataFrame:
    """The ingested posts table: the newest version (largest delivery id) of each post."""
    changes = _read_sink(spark, f"{out}/changes", CHANGE_SCHEMA)
    return latest_by_key(changes, "post_id", ("delivery_id",), POST_FIELDS).select(*POST_FIELDS)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """Every refused delivery with its reason, as written by the ingest stream."""
    return _read_sink(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)


def run_ingest(spark: SparkSession, folder: str) -> str:
    out = new_run_dir(spark, "feed_ingest")
    _finish(start_ingest(fd.read_feed_stream(spark, folder), out))
    return out


def ingest_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid version of every post in the feed, after streaming ingest."""
    return current_posts(spark, run_ingest(spark, folder))


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine sink of the streaming ingest."""
    return quarantined(spark, run_ingest(spark, folder))


# -- clean sentences of every valid delivery -------------------------------------

def start_clean(stream: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Append the clean English sentence of every valid delivery to ``out/sentences``."""
    checked = fd.with_reason(stream).where(F.col("reason").isNull())
    rows = prepare_sentences(fd.parse_posts(checked), keep=("delivery_id", "post_id"))
    writer = rows.writeStream.format("parquet").option("path", f"{out}/sentences")
    return _run(writer, f"{out}/checkpoint", available_now)


def stream_clean_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Sentence sink of the streaming preparation: delivery_id, post_id, sentence."""
    out = new_run_dir(spark, "stream_clean_posts")
    _finish(start_clean(fd.read_feed_stream(spark, folder), out))
    return _read_sink(spark, f"{out}/sentences", "delivery_id bigint, post_id bigint, sentence string")


# -- de-duplication of redelivered payloads ----------------------------------------

KEPT_FIELDS = ("delivery_id", "post_id", "arrived_at", "created_at", "tweet_text")
KEPT_SCHEMA = (
    "key string, delivery_id bigint, post_id bigint, arrived_at timestamp_ntz, created_at timestamp_ntz, tweet_text string"
)


def _first_deliveries(rows: DataFrame) -> DataFrame:
    """The delivery with the least id of each payload key."""
    return rows.groupBy("key").agg(F.min_by(F.struct(*KEPT_FIELDS), "delivery_id").alias("first")).select("key", "first.*")


def start_dedup(stream: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Keep the first delivery of each distinct valid payload.

    Spark's state store holds one row per payload (keyed by its SHA-256), for good,
    so a copy is dropped however late it arrives. Each batch writes the rows of the
    payloads that it met to ``out/kept``; :func:`kept_deliveries` reads them.
    """
    checked = fd.with_reason(stream).where(F.col("reason").isNull())
    posts = fd.parse_posts(checked).withColumn("key", fd.payload_key(F.col("payload")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(f"{out}/kept", batch_id))

    writer = _first_deliveries(posts).writeStream.outputMode("update").foreachBatch(write_batch)
    return _run(writer, f"{out}/checkpoint", available_now)


def kept_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """The first delivery of every payload that the stream has met so far."""
    return _first_deliveries(_read_sink(spark, f"{out}/kept", KEPT_SCHEMA))


def hourly_hashtags(kept: DataFrame) -> DataFrame:
    """Per (hour of created_at, lower-cased hashtag): deliveries carrying it."""
    return (
        kept.where(F.col("created_at").isNotNull())
        .select(
            F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("hour"),
            F.explode(hashtags("tweet_text")).alias("hashtag"),
        )
        .groupBy("hour", "hashtag")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )


def run_dedup(spark: SparkSession, folder: str) -> str:
    out = new_run_dir(spark, "stream_dedup")
    _finish(start_dedup(fd.read_feed_stream(spark, folder), out))
    return out


def stream_dedup_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries kept by streaming de-duplication: delivery_id, post_id, arrived_at."""
    return kept_deliveries(spark, run_dedup(spark, folder)).select("delivery_id", "post_id", "arrived_at")


def stream_hourly_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly hashtag counts over de-duplicated deliveries."""
    return hourly_hashtags(kept_deliveries(spark, run_dedup(spark, folder)))


# -- daily emotions with replaced versions ---------------------------------------------

VERSION_SCHEMA = "post_id bigint, delivery_id bigint, day date, label string"


def _newest_versions(rows: DataFrame) -> DataFrame:
    """Day and label of each post's version with the largest delivery id."""
    newest = F.max_by(F.struct("delivery_id", "day", "label"), "delivery_id").alias("newest")
    return rows.groupBy("post_id").agg(newest).select("post_id", "newest.*")


def start_daily_emotions(stream: DataFrame, out: str, scorer: Scorer | None = None, available_now: bool = True) -> StreamingQuery:
    """Label the newest version of each post.

    Spark's state store holds delivery id, day and label of every post. Each batch
    writes those of the posts that it met to ``out/versions``; :func:`daily_counts`
    counts them.
    """
    checked = fd.with_reason(stream).where(F.col("reason").isNull())
    posts = fd.parse_posts(checked)
    # Every version keeps its row: one that is not eligible (or cleans to
    # nothing) carries a null label and still replaces an earlier version.
    cleaned = clean_text("tweet_text")
    sentence = F.when(eligible_condition() & (cleaned != F.lit("")), cleaned)
    with_sentence = posts.select("post_id", "delivery_id", "created_at", sentence.alias("sentence"))
    versions = classify(with_sentence, scorer or KeywordScorer()).select(
        "post_id",
        "delivery_id",
        F.to_date("created_at").alias("day"),
        F.when(F.col("sentence").isNotNull(), F.col("label")).alias("label"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(f"{out}/versions", batch_id))

    writer = _newest_versions(versions).writeStream.outputMode("update").foreachBatch(write_batch)
    return _run(writer, f"{out}/checkpoint", available_now)


def daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """Predictions per day and label over the newest version of every post met so far."""
    newest = _newest_versions(_read_sink(spark, f"{out}/versions", VERSION_SCHEMA))
    return newest.where("label is not null").groupBy("day", "label").agg(F.count("*").alias("frequency"))


def stream_daily_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily predicted-emotion counts over the live feed, later versions replacing earlier ones."""
    out = new_run_dir(spark, "stream_daily_emotions")
    _finish(start_daily_emotions(fd.read_feed_stream(spark, folder), out))
    return daily_counts(spark, out)


# -- deliveries behind the event-time watermark ------------------------------------------

BUCKET_WIDTH = 1 << 16


def _with_bucket(valid: DataFrame, bucket_width: int) -> DataFrame:
    return valid.withColumn("_bucket", F.floor(F.col("delivery_id") / F.lit(bucket_width)))


def bucket_maxima(valid: DataFrame, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """The largest ``created_at`` of each range of delivery ids."""
    return _with_bucket(valid, bucket_width).groupBy("_bucket").agg(F.max("created_at").alias("_bmax"))


def late_deliveries(
    valid: DataFrame,
    delay_seconds: int = 3600,
    carried_max=None,
    bucket_width: int = BUCKET_WIDTH,
    maxima: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``(late rows, new running maximum)`` of valid deliveries.

    The watermark of a delivery is the largest ``created_at`` among earlier
    deliveries minus the delay. The running maximum is computed without a
    global sort: deliveries are bucketed by id range; each bucket takes a
    running max in its own window partition, and a prefix max over the
    (few) bucket maxima adds what came before the bucket. ``maxima`` are those
    of :func:`bucket_maxima`, if they are at hand.
    """
    rows = _with_bucket(valid.select("delivery_id", "post_id", "created_at"), bucket_width)
    in_bucket = Window.partitionBy("_bucket").orderBy("delivery_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.max("created_at").over(in_bucket))
    maxima = bucket_maxima(valid, bucket_width) if maxima is None else maxima
    prefix = maxima.withColumn(
        "_prior",
        F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_bucket", "_prior")
    carried = F.lit(carried_max).cast("timestamp_ntz") if carried_max is not None else F.lit(None).cast("timestamp_ntz")
    seen = F.greatest(F.col("_before"), F.col("_prior"), carried)
    watermark = seen - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
    behind = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("_wm"))
    late = (
        rows.join(prefix, "_bucket")
        .withColumn("_wm", watermark)
        .where(F.col("created_at") < F.col("_wm"))
        .select("delivery_id", "post_id", "created_at", F.floor(behind / 1_000_000).cast("bigint").alias("behind_seconds"))
    )
    new_max = maxima.agg(F.greatest(F.max("_bmax"), carried).alias("max_created_at"))
    return late, new_max


def start_late_arrivals(stream: DataFrame, out: str, delay_seconds: int = 3600, available_now: bool = True) -> StreamingQuery:
    """Flag deliveries behind the watermark; the running maximum carries across batches.

    Each batch reads the maximum stored by the previous batch and stores its
    own, so a replayed batch computes the same flags.
    """
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        carried = None
        if batch_id > 0:
            prev = _read_sink(spark, _batch_path(f"{out}/maxima", batch_id - 1), "max_created_at timestamp_ntz")
            row = prev.first()
            carried = row[0] if row is not None else None
        posts = fd.parse_posts(fd.with_reason(batch).where(F.col("reason").isNull()))
        valid = posts.select("delivery_id", "post_id", "created_at").persist()
        maxima = bucket_maxima(valid).persist()
        late, new_max = late_deliveries(valid, delay_seconds, carried, maxima=maxima)
        # The maximum comes first, as it parses the batch in one stage. The late
        # rows join two stages, which would both parse it.
        new_max.write.mode("overwrite").parquet(_batch_path(f"{out}/maxima", batch_id))
        late.write.mode("overwrite").parquet(_batch_path(f"{out}/late", batch_id))
        maxima.unpersist()
        valid.unpersist()

    return _run(stream.writeStream.foreachBatch(write_batch), f"{out}/checkpoint", available_now)


def stream_late_arrivals(spark: SparkSession, folder: str, delay_seconds: int = 3600) -> DataFrame:
    """Valid deliveries that arrived behind the event-time watermark."""
    out = new_run_dir(spark, "stream_late_arrivals")
    _finish(start_late_arrivals(fd.read_feed_stream(spark, folder), out, delay_seconds))
    return _read_sink(
        spark, f"{out}/late", "delivery_id bigint, post_id bigint, created_at timestamp_ntz, behind_seconds bigint"
    )


def feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries per validation outcome over the whole feed table."""
    from emotide.session import read_table

    return fd.feed_validation(read_table(spark, folder, "feed"))


# DuckDB statements of the final sink contents over a ``feed`` view.
_KEYWORD_LABEL_SQL, _KEYWORD_SCORE_SQL = keyword_score_sql("sentence")

STREAM_QUARANTINE_SQL = f"""
WITH {fd.FEED_ROWS_SQL}
SELECT delivery_id, arrived_at, reason, payload FROM checked WHERE reason IS NOT NULL
"""

INGEST_FEED_STREAM_SQL = f"""
WITH {fd.FEED_ROWS_SQL}
SELECT post_id, created_at, author_id, lang, tweet_text, retweet_count, favorite_count, is_retweet,
  in_reply_to_id, delivery_id, arrived_at
FROM valid QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY delivery_id DESC) = 1
"""

STREAM_DEDUP_POSTS_SQL = f"""
WITH {fd.FEED_ROWS_SQL}
SELECT delivery_id, post_id, arrived_at
FROM valid QUALIFY row_number() OVER (PARTITION BY payload ORDER BY delivery_id) = 1
"""

STREAM_CLEAN_POSTS_SQL = f"""
WITH {fd.FEED_ROWS_SQL},
c AS (SELECT delivery_id, post_id, {clean_text_sql('tweet_text')} AS sentence
      FROM valid WHERE lang = 'en' AND tweet_text IS NOT NULL AND tweet_text <> '')
SELECT delivery_id, post_id, sentence FROM c WHERE sentence <> ''
"""

STREAM_HOURLY_HASHTAGS_SQL = f"""
WITH {fd.FEED_ROWS_SQL},
kept AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY payload ORDER BY delivery_id) = 1),
tags AS (SELECT date_trunc('hour', created_at) AS hour, unnest({hashtags_sql('tweet_text')}) AS hashtag FROM kept)
SELECT hour, hashtag, count(*) AS deliveries FROM tags GROUP BY 1, 2
"""

STREAM_DAILY_EMOTIONS_SQL = f"""
WITH {fd.FEED_ROWS_SQL},
latest AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY delivery_id DESC) = 1),
c AS (SELECT created_at, {clean_text_sql('tweet_text')} AS sentence
      FROM latest WHERE lang = 'en' AND tweet_text IS NOT NULL AND tweet_text <> '')
SELECT CAST(created_at AS DATE) AS day, {_KEYWORD_LABEL_SQL} AS label, count(*) AS frequency
FROM c WHERE sentence <> '' GROUP BY 1, 2
"""

STREAM_LATE_ARRIVALS_SQL = f"""
WITH {fd.FEED_ROWS_SQL},
w AS (SELECT delivery_id, post_id, created_at,
        max(created_at) OVER (ORDER BY delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
          - INTERVAL 1 HOUR AS watermark
      FROM valid)
SELECT delivery_id, post_id, created_at,
  CAST(floor((epoch_us(watermark) - epoch_us(created_at)) / 1000000) AS BIGINT) AS behind_seconds
FROM w WHERE created_at < watermark
"""
