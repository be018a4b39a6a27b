"""Keeping tables current: merging feed updates and scoring new posts.

``upsert_posts`` writes each merge as a new table version
(``<table>/version=<n>``); readers take the highest version, so the old
table is replaced atomically and a merge never reads and overwrites the
same files. Re-running a merge with the same updates gives a version with
the same rows.

``start_incremental_scoring`` is a Structured Streaming query over the
posts folder: each run picks up only the files not yet processed, appends
their scored sentences through the exactly-once file sink, and a run that
stops part-way resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emotide.functions.scorers import KeywordScorer, Scorer
from emotide.operators.dedup import latest_by_key
from emotide.operators.inference import classify
from emotide.operators.prepare import prepare_sentences
from emotide.operators.scored import with_scored
from emotide.session import new_run_dir, read_table
from emotide.sources import feed as fd
from emotide.sources.feed import stream_path
from emotide.streaming.feed_jobs import current_posts, run_ingest

UPSERT_COLUMNS = [
    "post_id",
    "created_at",
    "author_id",
    "lang",
    "tweet_text",
    "retweet_count",
    "favorite_count",
    "is_retweet",
    "in_reply_to_id",
]

# Among versions with equal stamps the greatest row wins, compared by these columns in turn.
PREFERENCE = (
    "retweet_count",
    "favorite_count",
    "created_at",
    "author_id",
    "lang",
    "tweet_text",
    "is_retweet",
    "in_reply_to_id",
)


def _newest(candidates: DataFrame) -> DataFrame:
    cols = UPSERT_COLUMNS + ["updated_at", "origin", "_pref"]
    merged = latest_by_key(candidates, "post_id", ("updated_at", "_pref", *PREFERENCE), cols)
    return merged.select(*UPSERT_COLUMNS, "updated_at", "origin")


def _feed_candidates(updates: DataFrame) -> DataFrame:
    return updates.select(
        *UPSERT_COLUMNS, F.col("arrived_at").alias("updated_at"), F.lit("feed").alias("origin"), F.lit(1).alias("_pref")
    )


def merge_posts(current: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per post id: the candidate with the latest stamp wins.

    ``current`` rows are stamped with ``ingested_at`` (origin 'posts'),
    ``updates`` rows with ``arrived_at`` (origin 'feed'); on equal stamps a
    feed version beats a posts row, and higher counts beat lower ones. A grouped maximum, so repeated rows of a
    post collapse map-side before the shuffle.
    """
    old = current.select(
        *UPSERT_COLUMNS, F.col("ingested_at").alias("updated_at"), F.lit("posts").alias("origin"), F.lit(0).alias("_pref")
    )
    return _newest(old.unionByName(_feed_candidates(updates)))


def merge_into_table(table_rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into an already merged table (columns of :func:`merge_posts`)."""
    old = table_rows.withColumn("_pref", F.when(F.col("origin") == F.lit("feed"), 1).otherwise(0))
    return _newest(old.unionByName(_feed_candidates(updates)))


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest committed version of a versioned table, or None.

    Versions are partitions ``version=<n>``; a write becomes visible only
    when its job commits, so a failed merge leaves no partial version.
    """
    try:
        versions = spark.read.parquet(table)
    except AnalysisException:
        return None
    newest = versions.agg(F.max("version")).first()[0]
    if newest is None:
        return None
    return versions.where(F.col("version") == F.lit(newest)).drop("version")


def _next_version(spark: SparkSession, table: str) -> int:
    try:
        newest = spark.read.parquet(table).agg(F.max("version")).first()[0]
    except AnalysisException:
        return 0
    return 0 if newest is None else int(newest) + 1


def upsert_posts(spark: SparkSession, table: str, base: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the versioned posts table and return the new version.

    When the table has no version yet, ``base`` (raw posts) is the starting
    point.
    """
    current = read_current(spark, table)
    merged = merge_posts(base, updates) if current is None else merge_into_table(current, updates)
    target = f"{table}/version={_next_version(spark, table)}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def upsert_posts_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Posts merged with the feed's new and edited versions, newest winning."""
    feed_posts = current_posts(spark, run_ingest(spark, folder))
    table = new_run_dir(spark, "posts_table")
    return upsert_posts(spark, table, read_table(spark, folder, "posts"), feed_posts)


# -- history --------------------------------------------------------------------------

def post_versions(posts: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of each post with its period of validity, from ``valid_from`` to ``valid_to``.

    Versions are posts rows, valid from when they were stored, and valid deliveries of the
    feed, valid from when they arrived. One that changes nothing is left out, and the last
    one of a post has no ``valid_to``. Of versions with the same time one counts: a delivery
    before a posts row, then the latest delivery, or the row with the higher counts.
    """
    old = posts.select(*UPSERT_COLUMNS, F.col("ingested_at").alias("valid_from"), F.lit(None).cast("long").alias("_delivery"))
    valid = fd.parse_posts(fd.with_reason(feed).where("reason is null"))
    new = valid.select(*UPSERT_COLUMNS, F.col("arrived_at").alias("valid_from"), F.col("delivery_id").alias("_delivery"))
    columns = [*UPSERT_COLUMNS, "valid_from", "_delivery"]
    versions = latest_by_key(old.unionByName(new), ["post_id", "valid_from"], ("_delivery", *PREFERENCE), columns)
    in_time = Window.partitionBy("post_id").orderBy("valid_from")
    values = F.struct(*UPSERT_COLUMNS[1:])
    changed = versions.withColumn("_same", values.eqNullSafe(F.lag(values).over(in_time))).where("not _same")
    return changed.withColumn("valid_to", F.lead("valid_from").over(in_time)).select(
        "post_id", "valid_from", "valid_to", *UPSERT_COLUMNS[1:]
    )


def post_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The history of all posts, written to ``out``; equal input gives an equal table."""
    out = out or new_run_dir(spark, "post_history")
    post_versions(read_table(spark, folder, "posts"), read_table(spark, folder, "feed")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# -- incremental scoring -------------------------------------------------------------

SCORED_COLUMNS = ("post_id", "ingested_at", "sentence", "label", "score")


def scored_stream(posts_stream: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """Scored sentences of a stream of posts (stateless, row by row)."""
    sentences = prepare_sentences(posts_stream, keep=("post_id", "ingested_at"))
    return classify(sentences, scorer or KeywordScorer()).select(*SCORED_COLUMNS)


def start_incremental_scoring(
    spark: SparkSession,
    source: str,
    out: str,
    file_glob: str = "*.parquet",
    max_files_per_batch: int = 1,
    scorer: Scorer | None = None,
) -> StreamingQuery:
    """Score the post files of ``source`` not yet scored, appending to ``out/scored``.

    Files are taken oldest first, ``max_files_per_batch`` per micro-batch;
    the checkpoint (``out/checkpoint``) records each committed batch, so a
    new run resumes after the last one and no file is scored twice.
    """
    path = stream_path(source, file_glob)
    schema = spark.read.parquet(path).schema
    stream = spark.readStream.option("maxFilesPerTrigger", max_files_per_batch).schema(schema).parquet(path)
    writer = (
        scored_stream(stream, scorer)
        .writeStream.format("parquet")
        .option("path", f"{out}/scored")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
    )
    return writer.start()


def read_scored(spark: SparkSession, out: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{out}/scored").select(*SCORED_COLUMNS)
    except AnalysisException:
        schema = "post_id bigint, ingested_at timestamp_ntz, sentence string, label string, score double"
        return spark.createDataFrame([], schema)


def incremental_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """The scored-posts table after scoring every posts file of the folder incrementally."""
    out = new_run_dir(spark, "incremental_scoring")
    query = start_incremental_scoring(spark, folder, out, file_glob="posts.parquet")
    query.awaitTermination()
    return read_scored(spark, out)


_PREFERENCE_SQL = ", ".join(f"{name} DESC NULLS LAST" for name in PREFERENCE)
_VALUES_SQL = ", ".join(UPSERT_COLUMNS[1:])

# DuckDB statements of the same results over ``posts`` and ``feed`` views.
INCREMENTAL_SCORING_SQL = with_scored("SELECT post_id, ingested_at, sentence, label, score FROM scored")

UPSERT_POSTS_FROM_FEED_SQL = f"""
WITH {fd.FEED_ROWS_SQL},
latest AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY delivery_id DESC) = 1),
candidates AS (
  SELECT post_id, created_at, author_id, lang, tweet_text, retweet_count, favorite_count, is_retweet,
    in_reply_to_id, ingested_at AS updated_at, 'posts' AS origin, 0 AS pref FROM posts
  UNION ALL
  SELECT post_id, created_at, author_id, lang, tweet_text, retweet_count, favorite_count, is_retweet,
    in_reply_to_id, arrived_at, 'feed', 1 FROM latest)
SELECT post_id, created_at, author_id, lang, tweet_text, retweet_count, favorite_count, is_retweet,
  in_reply_to_id, updated_at, origin
FROM candidates
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY updated_at DESC, pref DESC,
  {_PREFERENCE_SQL}) = 1
"""

POST_HISTORY_SQL = f"""
WITH {fd.FEED_ROWS_SQL},
candidates AS (
  SELECT {_VALUES_SQL}, post_id, ingested_at AS valid_from, -1 AS delivery FROM posts
  UNION ALL SELECT {_VALUES_SQL}, post_id, arrived_at, delivery_id FROM valid),
versions AS (SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY post_id, valid_from ORDER BY delivery DESC, {_PREFERENCE_SQL}) = 1),
changes AS (SELECT * FROM versions
  QUALIFY row({_VALUES_SQL}) IS DISTINCT FROM lag(row({_VALUES_SQL})) OVER (PARTITION BY post_id ORDER BY valid_from))
SELECT post_id, valid_from, lead(valid_from) OVER (PARTITION BY post_id ORDER BY valid_from) AS valid_to, {_VALUES_SQL}
FROM changes
"""
