"""Odd file contents and token counts. All texts are made up."""

from __future__ import annotations

from collections import Counter

from emotide.functions.text import mentions
from emotide.operators.tags import heavy_hitters, mention_counts


def test_token_counts_match_a_plain_count(spark):
    texts = ["@bo @al @bo hi", "@al", "none", None, " ".join(f"@u{i % 50}" for i in range(500))]
    posts = spark.createDataFrame([(text,) for text in texts], "tweet_text string")
    total, rows = Counter(), Counter()
    for row in posts.select(mentions("tweet_text").alias("m")).collect():
        total.update(row["m"] or [])
        rows.update(set(row["m"] or []))
    found = {row["handle"]: (row["mentions"], row["posts"]) for row in mention_counts(posts).collect()}
    assert found == {name: (total[name], rows[name]) for name in total} and len(found) == 52


def test_heavy_hitters_of_nothing(spark):
    assert heavy_hitters(spark.createDataFrame([], "tag string"), "tag").count() == 0
