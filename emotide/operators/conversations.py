"""Whole conversations: posts joined by replies, over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emotide.operators.graph import connected_components


def conversation_members(posts: DataFrame) -> DataFrame:
    """The conversation of each post that replies or is replied to: post_id, conversation_id.

    A conversation is named by its smallest post_id. Replies to posts that are not in the
    table link nothing. Circles of replies are one conversation.
    """
    replies = posts.select("post_id", F.col("in_reply_to_id").alias("parent_id")).where("parent_id <> post_id").distinct()
    known = replies.join(posts.select(F.col("post_id").alias("parent_id")).distinct(), "parent_id", "left_semi")
    return connected_components(known.select("post_id", "parent_id")).select(
        F.col("node").alias("post_id"), F.col("component").alias("conversation_id")
    )


def conversation_emotions(posts: DataFrame, scored: DataFrame) -> DataFrame:
    """Size, span and prevailing emotion of each conversation.

    ``scored`` has the labelled sentences of the posts. Of equally frequent labels the
    first in code-point order prevails; it is null if no post of the conversation was scored.
    """
    members = conversation_members(posts)
    sizes = (
        posts.select("post_id", "author_id", "created_at")
        .join(members, "post_id")
        .groupBy("conversation_id")
        .agg(
            F.count_distinct("post_id").alias("posts"),
            F.count_distinct("author_id").alias("authors"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    labels = (
        scored.select("post_id", "label")
        .join(members, "post_id")
        .groupBy("conversation_id", "label")
        .agg(F.count("*").alias("frequency"))
        .groupBy("conversation_id")
        .agg(F.sum("frequency").alias("predictions"), F.min_by("label", F.struct(-F.col("frequency"), "label")).alias("label"))
    )
    return sizes.join(labels, "conversation_id", "left").select(
        "conversation_id", "posts", "authors", "first_at", "last_at",
        F.coalesce("predictions", F.lit(0)).alias("predictions"), "label",
    )
