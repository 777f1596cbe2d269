"""A streaming leaderboard of each day's top hashtags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode, lit, unix_date

from wordtide.functions.text import has_hashtags, hashtags
from wordtide.operators.prefilter import prefilter
from wordtide.operators.ranking import top_n_per_group
from wordtide.operators.tokens import add_up_counts, keep_max_counts
from wordtide.plans.posts import with_post_date
from wordtide.storage.store import MergeOnReadTable, Store, SnapshotTable
from wordtide.streaming.feed import with_post_deduplication
from wordtide.streaming.job import StreamJob

LEADERBOARD = SnapshotTable(
    "board", "post_date DATE, tag_rank BIGINT, hashtag STRING, posts BIGINT"
)
TAG_COUNTS = MergeOnReadTable(
    "tag_counts",
    "day INT, hashtag STRING, cnt BIGINT",
    add_up_counts,
    sectioned_by="day",
)


def rank_hashtags_live(posts: DataFrame, output: str, size: int = 10) -> StreamJob:
    """Maintain the ``LEADERBOARD`` of the top ``size`` hashtags by post count per UTC date, including late posts.

    Counts only increase, so a hashtag can enter the leaderboard only in a batch that changes its count. Each batch
    therefore reads only its own date partitions, and ranks just the previous leaderboard and the updated counts.
    """
    tagged_posts = with_post_date(posts.filter(has_hashtags("post_text"))).select(
        "post_id",
        "received_at",
        "post_date",
        array_distinct(hashtags("post_text")).alias("hashtags"),
    )

    def update_leaderboard(
        store: Store, new_posts: DataFrame
    ) -> dict[SnapshotTable, DataFrame]:
        occurrences = new_posts.select(
            unix_date("post_date").alias("day"), explode("hashtags").alias("hashtag")
        )
        batch_counts = add_up_counts(occurrences.withColumn("cnt", lit(1)))
        days = {row.day for row in occurrences.select("day").distinct().collect()}
        totals = add_up_counts(
            prefilter(store.read(TAG_COUNTS, days), occurrences, "hashtag").unionByName(
                batch_counts
            )
        )
        updated_counts = totals.selectExpr(
            "date_from_unix_date(day) AS post_date", "hashtag", "cnt AS posts"
        )
        candidates = keep_max_counts(
            updated_counts.unionByName(store.read(LEADERBOARD).drop("tag_rank")),
            count="posts",
        )
        leaderboard = top_n_per_group(
            candidates, ["post_date"], "posts", "hashtag", size, "tag_rank"
        )
        return {LEADERBOARD: leaderboard, TAG_COUNTS: batch_counts}

    return StreamJob(tagged_posts, output, with_post_deduplication(update_leaderboard))
