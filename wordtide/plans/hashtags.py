"""Hashtag usage statistics and co-occurrence groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode

from wordtide.functions.text import has_hashtags, hashtags, unique_word_total
from wordtide.operators.cooccurrence import find_cooccurrence_edges
from wordtide.operators.forests import connected_components
from wordtide.operators.histograms import FREQ, median
from wordtide.operators.lookup import lookup
from wordtide.operators.tokens import count_array_elements
from wordtide.storage.scratch import materialize


def get_posts_with_hashtags(posts: DataFrame, *keep: Column | str) -> DataFrame:
    """Return ``post_id``, the ``keep`` columns and ``hashtags`` for deduplicated posts that contain hashtags."""
    tagged_posts = posts.filter(has_hashtags("post_text"))
    return tagged_posts.select(
        "post_id", *keep, hashtags("post_text").alias("hashtags")
    ).dropDuplicates(["post_id"])


def median_by_hashtag(posts: DataFrame) -> DataFrame:
    """Return each hashtag's occurrence count, post count and median distinct words per post."""
    tagged_posts = get_posts_with_hashtags(
        posts, unique_word_total("post_text").alias("unique_words")
    )
    length_histogram = (
        count_array_elements(tagged_posts, "hashtags", "hashtag", keep=["unique_words"])
        .groupBy("hashtag", "unique_words")
        .agg(F.sum("cnt").alias("cnt"), count("*").alias(FREQ))
    )
    return length_histogram.groupBy("hashtag").agg(
        F.sum("cnt").alias("cnt"),
        F.sum(FREQ).alias("posts"),
        median("unique_words").alias("median_unique_words"),
    )


def hashtag_groups(posts: DataFrame) -> DataFrame:
    """Group hashtags into connected components, linking those that co-occur in at least two posts, and add totals.

    Each group is named after its first hashtag in byte order. An isolated hashtag forms its own group.
    """
    tagged_posts = materialize(get_posts_with_hashtags(posts).select("hashtags"))
    components = connected_components(
        find_cooccurrence_edges(tagged_posts, "hashtags")
    ).renamed(node="hashtag")
    counts = (
        tagged_posts.select(explode("hashtags").alias("hashtag"))
        .groupBy("hashtag")
        .agg(count("*").alias("cnt"))
    )
    members = components.attach(
        counts, ["hashtag"], spread_by=["hashtag"], how="left"
    ).select("hashtag", "cnt", coalesce("root", "hashtag").alias("group_tag"))
    group_totals = members.groupBy("group_tag").agg(
        count("*").alias("group_size"), F.sum("cnt").alias("group_cnt")
    )
    return lookup(members, group_totals, ["group_tag"], spread_by=["hashtag"])
