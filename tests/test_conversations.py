"""Reply conversations against a plain search of the graph. All posts are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from emotide.operators.conversations import conversation_emotions

POSTS = "post_id long, in_reply_to_id long, author_id long, created_at timestamp_ntz"


def _plain(posts: list[tuple], scored: list[tuple]) -> list[tuple]:
    group = {post[0]: {post[0]} for post in posts}
    for post_id, parent, *_ in posts:
        if parent in group and group[parent] is not group[post_id]:
            group[parent] |= group[post_id]
            for member in group[post_id]:
                group[member] = group[parent]
    found = []
    for members in {id(g): g for g in group.values() if len(g) > 1}.values():
        rows = [post for post in posts if post[0] in members]
        times = [row[3] for row in rows if row[3]]
        labels = Counter(label for post_id, label in scored if post_id in members)
        label = min(labels, key=lambda name: (-labels[name], name), default=None)
        ends = (min(times), max(times)) if times else (None, None)
        found.append((min(members), len(members), len({row[2] for row in rows}), *ends, sum(labels.values()), label))
    return sorted(found)


def test_conversations_match_a_plain_search(spark):
    rng = random.Random(4)
    day = dt.datetime(2025, 11, 6)
    posts = [(i, i - 1 if i % 200 else None, i % 7, day + dt.timedelta(hours=i)) for i in range(1, 400)]  # chains
    posts += [(1000, 1002, 1, None), (1001, 1000, 1, None), (1002, 1001, 2, None)]  # a circle without times
    posts += [(2000, 2000, 1, day), (2001, 9999, 1, day), (2002, None, 3, day)]  # links to itself or nowhere
    posts += [(3000 + i, 3000, i, day) for i in range(1, 60)] + [(3000, None, 5, day)]  # many answers to one post
    posts += [(5000 + i, 5000 + rng.randrange(90), i % 3, day) for i in range(80)]
    posts += posts[::9]
    scored = [(post[0], rng.choice(["joy", "anger", "neutral"])) for post in posts if post[0] < 1000 or post[0] > 4000]
    rng.shuffle(posts)
    found = conversation_emotions(
        spark.createDataFrame(posts, POSTS), spark.createDataFrame(scored, "post_id long, label string")
    )
    assert sorted(tuple(row) for row in found.collect()) == _plain(posts, scored)


def test_posts_without_replies_have_no_conversation(spark):
    posts = spark.createDataFrame([(1, None, 1, None), (2, 7, 1, None)], POSTS)
    assert conversation_emotions(posts, spark.createDataFrame([], "post_id long, label string")).count() == 0
