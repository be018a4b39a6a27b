"""Hashtags, mentions, links and emoji read from the raw post text.

Tokens are extracted with ``regexp_extract_all`` (JVM) and exploded; counts
use partial aggregation, so a hashtag carried by a third of all posts
still leaves each task as a single partial row.

``heavy_hitters`` is the bounded-memory variant: Spark's frequent-items
sketch, merged from one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emotide.functions.text import emoji_code_points, hashtags, link_host, links, mentions
from emotide.functions.text import EMOJI_CLASS, SPACE_CLASS, WORD_CLASS, hashtags_sql
from emotide.operators.scored import with_scored


def hashtag_rows(posts: DataFrame, text_col: str = "tweet_text", keep=()) -> DataFrame:
    """One row per (post row, distinct lower-cased hashtag)."""
    return posts.select(*keep, F.explode(hashtags(text_col)).alias("hashtag"))


def hashtag_emotions(scored: DataFrame, text_col: str = "tweet_text") -> DataFrame:
    """Rows per (hashtag in the raw text, predicted label)."""
    return (
        hashtag_rows(scored, text_col, keep=("label",))
        .groupBy("hashtag", "label")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def hashtag_daily_top(posts: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the ``k`` hashtags carried by most rows (ties to the smaller tag)."""
    counts = (
        hashtag_rows(posts.where(F.col("created_at").isNotNull()), keep=(F.to_date("created_at").alias("day"),))
        .groupBy("day", "hashtag")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    w = Window.partitionBy("day").orderBy(F.col("posts").desc(), F.col("hashtag"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", "rank", "hashtag", "posts")
    )


def _occurrences(posts: DataFrame, items: F.Column, name: str, total: str, rows: str) -> DataFrame:
    """Per item: all occurrences (``total``) and rows holding it at least once (``rows``).

    Each row's items are sorted; a run of equal ones starts where an item
    differs from the one before, and ends where the next run starts.
    """
    starts = "filter(sequence(0, size(_items) - 1), i -> i = 0 or not (_items[i] <=> _items[greatest(i - 1, 0)]))"
    runs = f"transform(_starts, (s, j) -> struct(_items[s] AS `{name}`, coalesce(get(_starts, j + 1), size(_items)) - s AS n))"
    return (
        posts.select(F.array_sort(items).alias("_items"))
        .where("size(_items) > 0")
        .withColumn("_starts", F.expr(starts))
        .select(F.inline(F.expr(runs)))
        .groupBy(name)
        .agg(F.sum("n").cast("bigint").alias(total), F.count(F.lit(1)).alias(rows))
    )


def mention_counts(posts: DataFrame, text_col: str = "tweet_text") -> DataFrame:
    """Per lower-cased handle: every occurrence, and rows mentioning it at least once."""
    return _occurrences(posts, mentions(text_col), "handle", "mentions", "posts")


def link_host_counts(posts: DataFrame, text_col: str = "tweet_text") -> DataFrame:
    """Per host of the links the cleaner removes: links, and rows with such a link."""
    hosts = F.transform(links(text_col), link_host)
    return _occurrences(posts, hosts, "host", "links", "posts")


def emoji_counts(posts: DataFrame, text_col: str = "tweet_text") -> DataFrame:
    """Per code point the emoji step deletes: occurrences, and rows containing it."""
    return _occurrences(posts, emoji_code_points(text_col), "code_point", "occurrences", "posts")


def heavy_hitters(
    items: DataFrame, item_col: str, support: float = 0.01, error: float = 0.005, capacity: int | None = None
) -> DataFrame:
    """Items whose frequency may exceed ``support`` x N, with estimated counts.

    One pass with a frequent-items sketch of bounded size per task. Every item
    above ``support`` x N is returned and none below ``(support - error)`` x N.
    Estimates are off by at most N / ``capacity``; the sketch tracks four
    times as many items, since its error is up to 3.5 N over its table's size.
    """
    capacity = capacity or int(2 / error)
    least = support - error / 2
    most = int(1 / least) + 1  # no more items than this can reach the least share
    sketch = F.expr(f"approx_top_k(`{item_col}`, {most}, {max(most, 4 * capacity)})")
    return (
        items.where(F.col(item_col).isNotNull())
        .agg(sketch.alias("top"), F.count(F.lit(1)).alias("total"))
        .select("total", F.inline("top"))
        .where(F.col("count") >= least * F.col("total"))
        .select(F.col("item").alias(item_col), F.col("count").cast("bigint").alias("posts"))
    )


def heavy_hitter_hashtags(posts: DataFrame, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """Hashtags carried by more than ``support`` of all (row, hashtag) pairs."""
    return heavy_hitters(hashtag_rows(posts), "hashtag", support, error)


HASHTAG_EMOTIONS_SQL = with_scored(
    f"""SELECT hashtag, label, count(*) AS frequency
FROM (SELECT label, unnest({hashtags_sql('tweet_text')}) AS hashtag FROM scored) AS t
GROUP BY 1, 2"""
)

HASHTAG_DAILY_TOP_SQL = f"""
WITH h AS (
  SELECT CAST(created_at AS DATE) AS day, unnest({hashtags_sql('tweet_text')}) AS hashtag
  FROM posts WHERE created_at IS NOT NULL),
c AS (SELECT day, hashtag, count(*) AS posts FROM h GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, hashtag) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, hashtag, posts FROM r WHERE rank <= 5
"""

MENTION_COUNTS_SQL = r"""
WITH m AS (
  SELECT row_number() OVER () AS rid, lower(unnest(regexp_extract_all(tweet_text, '@([\p{L}\p{N}_]+)', 1))) AS handle
  FROM posts)
SELECT handle, count(*) AS mentions, count(DISTINCT rid) AS posts FROM m GROUP BY handle
"""

EMOJI_COUNTS_SQL = f"""
WITH e AS (
  SELECT row_number() OVER () AS rid, unnest(regexp_extract_all(tweet_text, '([{EMOJI_CLASS}])', 1)) AS ch
  FROM posts)
SELECT unicode(ch)::INTEGER AS code_point, count(*) AS occurrences, count(DISTINCT rid) AS posts
FROM e GROUP BY 1
"""

LINK_HOST_COUNTS_SQL = f"""
WITH l AS (
  SELECT row_number() OVER () AS rid,
         unnest(regexp_extract_all(tweet_text, '(?:^|[^{WORD_CLASS}])([Hh][Tt][Tt][Pp][^{SPACE_CLASS}]+)', 1)) AS link
  FROM posts)
SELECT CASE WHEN contains(link, '://') THEN lower(regexp_extract(link, '://([^/?#]*)', 1)) END AS host,
  count(*) AS links, count(DISTINCT rid) AS posts
FROM l GROUP BY 1
"""
