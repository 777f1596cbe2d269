"""Conversation threads reconstructed from reply links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from wordtide.operators.forests import find_roots
from wordtide.operators.lookup import lookup
from wordtide.operators.ordering import Ordering
from wordtide.operators.running_medians import running_median
from wordtide.plans.posts import count_unique_words_per_post
from wordtide.storage.scratch import materialize


def get_reply_edges(posts: DataFrame) -> DataFrame:
    """Return ``(node, parent)`` for each reply to an existing post with a lower ID, which prevents cycles."""
    replies = posts.filter("reply_to_id < post_id").select(
        col("post_id").alias("node"), col("reply_to_id").alias("parent")
    )
    existing_ids = posts.select(
        col("post_id").alias("parent"), lit(True).alias("stored")
    )
    all_ids = replies.select("parent", lit(False).alias("stored")).unionByName(
        existing_ids
    )
    missing_parents = (
        all_ids.groupBy("parent")
        .agg(F.max("stored").alias("stored"))
        .filter("NOT stored")
    )
    return lookup(
        replies.distinct(),
        missing_parents.select("parent"),
        ["parent"],
        spread_by=["node"],
        how="anti",
    )


def running_median_by_reply_thread(posts: DataFrame) -> DataFrame:
    """Return each post's thread root, its depth and the thread's running median of unique words.

    Blank posts still link replies and can be roots, but are excluded from the output and the median.
    """
    roots = find_roots(get_reply_edges(posts)).renamed(node="post_id")
    threaded_posts = materialize(
        roots.attach(
            count_unique_words_per_post(posts),
            ["post_id"],
            spread_by=["post_id"],
            how="left",
        ).select(
            "post_id",
            coalesce("root", "post_id").alias("root_id"),
            coalesce("depth", lit(0)).alias("depth"),
            "unique_words",
        )
    )
    medians = running_median(
        threaded_posts,
        "unique_words",
        Ordering.of(threaded_posts, by=["post_id"], within=["root_id"]),
    )
    return medians.select("post_id", "root_id", "depth", "running_median")
