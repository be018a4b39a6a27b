"""Collapse repeated posts: one row per post id, the newest version winning.

Implemented as a grouped ``max`` over a struct whose leading fields are the
ordering keys, not as a window: the aggregate has a map-side partial step,
so exact repeats and re-crawls collapse before the shuffle and a post id
copied millions of times costs one row per task, not one giant sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEDUP_COLUMNS = (
    "post_id",
    "created_at",
    "author_id",
    "lang",
    "tweet_text",
    "source",
    "retweet_count",
    "favorite_count",
    "is_retweet",
    "in_reply_to_id",
    "ingested_at",
)


def latest_by_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    Nulls in ordering fields rank lowest. Rows tied on ``order`` resolve by
    the remaining columns, so the result is deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in columns if c not in keys]
    )


def dedup_posts(posts: DataFrame, columns: Sequence[str] = DEDUP_COLUMNS) -> DataFrame:
    """Latest crawl of each post: greatest ``ingested_at``, then retweets, then likes."""
    cols = [c for c in columns if c in posts.columns]
    out = latest_by_key(posts, "post_id", ("ingested_at", "retweet_count", "favorite_count"), cols)
    return out.select(*cols)


# DuckDB: the same rows with the same tie-break (remaining columns, nulls lowest).
DEDUP_ORDER_SQL = (
    "ingested_at DESC, retweet_count DESC, favorite_count DESC NULLS LAST, "
    "created_at DESC NULLS LAST, author_id DESC NULLS LAST, lang DESC NULLS LAST, "
    "tweet_text DESC NULLS LAST, source DESC NULLS LAST, is_retweet DESC NULLS LAST, "
    "in_reply_to_id DESC NULLS LAST"
)

DEDUP_POSTS_SQL = f"""
SELECT post_id, created_at, author_id, lang, tweet_text, source, retweet_count, favorite_count,
       is_retweet, in_reply_to_id, ingested_at
FROM posts
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY {DEDUP_ORDER_SQL}) = 1
"""
