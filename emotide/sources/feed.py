"""The post message feed: JSON payloads parsed by schema and validated.

Validation uses Spark's variant JSON functions, so every check is a JVM
expression: a payload must be one JSON object, with ``id`` a JSON integer
and ``created_at`` a string ``YYYY-MM-DDTHH:MM:SS[.fraction]Z`` naming a
real UTC time. Field values are then read with an explicit schema
(``from_json``); unknown keys are ignored, missing ones are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emotide.functions.json_text import allow_repeated_keys, only_value, parse_marked

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField(
            "user",
            T.StructType(
                [T.StructField("id", T.LongType()), T.StructField("screen_name", T.StringType())]
            ),
        ),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("is_retweet", T.BooleanType()),
        T.StructField("in_reply_to_id", T.LongType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$"


def event_time(text: Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ of an ISO-8601 'Z' time, null if invalid."""
    plain = F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "")
    return F.when(text.rlike(TIME_PATTERN), plain.try_cast("timestamp_ntz"))


def refusal_reason(payload: Column, v: Column) -> Column:
    """Why a payload with the JSON value ``v`` is refused ('null_payload', 'bad_json', 'bad_id', 'bad_time'), or null."""
    id_type = F.schema_of_variant(F.variant_get(v, "$.id", "variant"))
    created = F.variant_get(v, "$.created_at", "variant")
    created_text = F.when(
        F.schema_of_variant(created) == F.lit("STRING"), F.try_variant_get(v, "$.created_at", "string")
    )
    return (
        F.when(payload.isNull() | (payload == F.lit("")), F.lit("null_payload"))
        # only objects have an id, so most values need no look at their whole schema
        .when(v.isNull() | (id_type.isNull() & ~F.schema_of_variant(v).startswith("OBJECT")), F.lit("bad_json"))
        .when(id_type.isNull() | ~id_type.isin(*INTEGER_TYPES), F.lit("bad_id"))
        .when(event_time(created_text).isNull(), F.lit("bad_time"))
    )


def with_reason(feed: DataFrame) -> DataFrame:
    """The feed with a ``reason`` column, null for valid payloads."""
    allow_repeated_keys(feed.sparkSession)
    # A filter on the reason would be pushed below a projection and parse the
    # payload again for every check; exploding a one-element array parses it once.
    parsed = feed.withColumn("_parts", parse_marked(F.col("payload")))
    valued = parsed.select("*", F.explode(F.array(only_value(F.col("_parts")))).alias("_value"))
    return valued.withColumn("reason", refusal_reason(F.col("payload"), F.col("_value"))).drop("_parts", "_value")


def parse_posts(valid: DataFrame) -> DataFrame:
    """Post columns of valid payloads, read with :data:`PAYLOAD_SCHEMA`."""
    p = F.from_json(F.col("payload"), PAYLOAD_SCHEMA)
    return valid.select("delivery_id", "arrived_at", p.alias("_p"), "payload").select(
        F.col("_p.id").alias("post_id"),
        event_time(F.col("_p.created_at")).alias("created_at"),
        F.col("_p.user.id").alias("author_id"),
        F.col("_p.lang").alias("lang"),
        F.col("_p.text").alias("tweet_text"),
        F.col("_p.retweet_count").alias("retweet_count"),
        F.col("_p.favorite_count").alias("favorite_count"),
        F.col("_p.is_retweet").alias("is_retweet"),
        F.col("_p.in_reply_to_id").alias("in_reply_to_id"),
        "delivery_id",
        "arrived_at",
        "payload",
    )


def payload_key(payload: Column) -> Column:
    """A fixed-size key for byte-identical payloads (SHA-256 of the UTF-8 bytes)."""
    return F.sha2(payload, 256)


def feed_validation(feed: DataFrame) -> DataFrame:
    """Deliveries per validation outcome, including byte-identical redeliveries.

    Duplicates are counted without a join: per distinct valid payload, all
    deliveries but the first are duplicates, so two partial aggregations give
    the 'ok' and 'duplicate' counts.
    """
    checked = with_reason(feed)
    refused = checked.where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    copies = (
        checked.where(F.col("reason").isNull())
        .groupBy(payload_key(F.col("payload")).alias("_k"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count(F.lit(1)).alias("ok"), F.sum(F.col("_n") - 1).alias("duplicate"))
    )
    valid = copies.select(
        F.explode(
            F.array(
                F.struct(F.lit("ok").alias("reason"), F.col("ok").cast("bigint").alias("deliveries")),
                F.struct(F.lit("duplicate").alias("reason"), F.col("duplicate").cast("bigint").alias("deliveries")),
            )
        ).alias("_r")
    ).select("_r.*")
    return refused.unionByName(valid).where(F.col("deliveries") > 0)


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str = "feed*.parquet", max_files: int | None = None) -> DataFrame:
    """The feed tables of a folder, single files or folders of part files, as a stream of new files."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(folder, file_glob))


def stream_path(folder: str, file_glob: str) -> str:
    """A path pattern for a stream over the tables that ``file_glob`` names.

    Streams take a single file only through a pattern, so a plain name gets a
    one-letter character class at its end.
    """
    name = file_glob if any(c in file_glob for c in "*?[{") else f"{file_glob[:-1]}[{file_glob[-1]}]"
    return f"{folder.rstrip('/')}/{name}"


# DuckDB statements over a ``feed`` view: each delivery with its refusal
# reason (null when valid) and, for valid ones, the parsed post columns.
_TIME_SQL = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z"

FEED_ROWS_SQL = f"""
checked AS (
  SELECT delivery_id, arrived_at, payload, v,
    CASE
      WHEN payload IS NULL OR payload = '' THEN 'null_payload'
      WHEN v IS NULL OR json_type(v) <> 'OBJECT' THEN 'bad_json'
      WHEN coalesce(json_type(v, '$.id'), '') NOT IN ('UBIGINT', 'BIGINT')
        OR TRY_CAST(json_extract(v, '$.id') AS BIGINT) IS NULL THEN 'bad_id'
      WHEN json_type(v, '$.created_at') IS DISTINCT FROM 'VARCHAR'
        OR NOT regexp_full_match(json_extract_string(v, '$.created_at'), '{_TIME_SQL}')
        OR TRY_CAST(replace(replace(json_extract_string(v, '$.created_at'), 'T', ' '), 'Z', '') AS TIMESTAMP) IS NULL
        THEN 'bad_time'
    END AS reason
  FROM (SELECT *, CASE WHEN payload <> '' AND json_valid(payload) THEN payload END AS v FROM feed) AS f),
valid AS (
  SELECT delivery_id, arrived_at, payload,
    CAST(json_extract(v, '$.id') AS BIGINT) AS post_id,
    CAST(replace(replace(json_extract_string(v, '$.created_at'), 'T', ' '), 'Z', '') AS TIMESTAMP) AS created_at,
    TRY_CAST(json_extract(v, '$.user.id') AS BIGINT) AS author_id,
    json_extract_string(v, '$.lang') AS lang,
    json_extract_string(v, '$.text') AS tweet_text,
    TRY_CAST(json_extract(v, '$.retweet_count') AS BIGINT) AS retweet_count,
    TRY_CAST(json_extract(v, '$.favorite_count') AS BIGINT) AS favorite_count,
    TRY_CAST(json_extract(v, '$.is_retweet') AS BOOLEAN) AS is_retweet,
    TRY_CAST(json_extract(v, '$.in_reply_to_id') AS BIGINT) AS in_reply_to_id
  FROM checked WHERE reason IS NULL)"""

FEED_VALIDATION_SQL = f"""
WITH {FEED_ROWS_SQL},
outcomes AS (
  SELECT coalesce(reason, CASE WHEN row_number() OVER (PARTITION BY payload ORDER BY delivery_id) > 1
                               THEN 'duplicate' ELSE 'ok' END) AS reason
  FROM checked)
SELECT reason, count(*) AS deliveries FROM outcomes GROUP BY reason
"""
