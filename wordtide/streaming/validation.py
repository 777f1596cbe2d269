"""Streaming validation of posts against the strict input rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wordtide.functions import rules
from wordtide.functions.text import unique_word_total
from wordtide.sources.tables import SCHEMAS
from wordtide.storage.store import AppendOnlyTable, Store, SnapshotTable
from wordtide.streaming.feed import with_post_deduplication
from wordtide.streaming.job import StreamJob

CLEAN_POSTS = AppendOnlyTable("clean", SCHEMAS["posts"])
QUARANTINED_POSTS = AppendOnlyTable("quarantine", f"{SCHEMAS['posts']}, status STRING")


def route_posts(
    posts: DataFrame, output: str, max_unique_words: int = rules.MAX_UNIQUE_WORDS
) -> StreamJob:
    """Deduplicate posts and atomically append them to ``CLEAN_POSTS`` as is, or ``QUARANTINED_POSTS`` with a status."""

    def split_by_status(
        _: Store, posts_with_status: DataFrame
    ) -> dict[SnapshotTable, DataFrame]:
        is_valid = col("status") == rules.OK
        return {
            CLEAN_POSTS: posts_with_status.filter(is_valid),
            QUARANTINED_POSTS: posts_with_status.filter(~is_valid),
        }

    status = rules.status("post_text", max_unique_words)
    return StreamJob(
        posts.withColumn("status", status),
        output,
        with_post_deduplication(split_by_status),
    )


def read_post_statuses(store: Store) -> DataFrame:
    """Return the ``status`` and ``unique_words`` of every clean or quarantined post."""
    all_posts = (
        store.read(CLEAN_POSTS)
        .withColumn("status", lit(rules.OK))
        .unionByName(store.read(QUARANTINED_POSTS))
    )
    return all_posts.select(
        "post_id", "status", unique_word_total("post_text").alias("unique_words")
    )
