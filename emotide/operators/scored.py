"""The scored-sentence table that every emotion analytic starts from.

``scored_posts`` = prepare the eligible English posts, clean them, label each
sentence with a scorer. It is one narrow stage (scan, filter, projections);
every analytic on top of it adds its own aggregation, so the common part is
planned once per query with no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from emotide.functions.scorers import KeywordScorer, Scorer, keyword_score_sql
from emotide.functions.text import clean_text_sql
from emotide.operators.inference import classify
from emotide.operators.prepare import prepare_sentences

POST_COLUMNS = (
    "post_id",
    "created_at",
    "author_id",
    "source",
    "retweet_count",
    "favorite_count",
    "is_retweet",
    "in_reply_to_id",
    "place",
    "ingested_at",
)


def scored_posts(
    posts: DataFrame,
    scorer: Scorer | None = None,
    keep: Sequence[str] = POST_COLUMNS,
) -> DataFrame:
    """Eligible posts as clean sentences with ``label`` and ``score``.

    One row per surviving posts row (repeats kept). Only the columns of
    ``keep`` that a later step uses are read from storage.
    """
    keep = [c for c in keep if c in posts.columns]
    return classify(prepare_sentences(posts, keep=keep), scorer or KeywordScorer())


_LABEL_SQL, _SCORE_SQL = keyword_score_sql("sentence")

# DuckDB: the same scored sentences over a ``posts`` view.
SCORED_POSTS_SQL = f"""
SELECT *, {_LABEL_SQL} AS label, {_SCORE_SQL} AS score
FROM (
  SELECT post_id, created_at, author_id, source, retweet_count, favorite_count,
         is_retweet, in_reply_to_id, place, ingested_at, lang, tweet_text,
         {clean_text_sql('tweet_text')} AS sentence
  FROM posts
  WHERE lang = 'en' AND tweet_text IS NOT NULL AND tweet_text <> ''
) AS cleaned
WHERE sentence <> ''
"""


def with_scored(sql: str) -> str:
    """Prefix a DuckDB query with the ``scored`` common table expression."""
    return f"WITH scored AS ({SCORED_POSTS_SQL})\n{sql}"
