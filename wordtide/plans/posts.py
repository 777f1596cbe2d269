"""Shared transformations that prepare the feed for analysis.

The collector may store a post more than once, but an analysis counts each ``post_id`` once. Duplicates are
dropped within each task before the shuffle, and text is shuffled only if its words are needed downstream.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from wordtide.functions.text import has_words, unique_word_total, words
from wordtide.functions.times import utc_date
from wordtide.operators.tokens import count_array_elements, tokenize
from wordtide.settings import TEXT_BYTES_PER_TASK, round_up_to_core_multiple

PARTITION_ID = "_portion"


def with_post_date(posts: DataFrame) -> DataFrame:
    """Add ``post_date``, the UTC date of ``posted_at``, dropping posts where it is null."""
    return posts.filter(col("posted_at").isNotNull()).withColumn(
        "post_date", utc_date("posted_at")
    )


def count_unique_words_per_row(posts: DataFrame, *keep: Column | str) -> DataFrame:
    """Return ``post_id``, the ``keep`` columns and ``unique_words`` for rows with words, including duplicates."""
    unique_words = unique_word_total("post_text").alias("unique_words")
    return posts.filter(has_words("post_text")).select("post_id", *keep, unique_words)


def count_unique_words_per_post(posts: DataFrame, *keep: Column | str) -> DataFrame:
    """Return ``post_id``, the ``keep`` columns and ``unique_words`` for deduplicated posts with words."""
    return count_unique_words_per_row(posts, *keep).distinct()


def texts(posts: DataFrame, *keep: str) -> DataFrame:
    """Return ``post_id``, the ``keep`` columns and ``post_text`` for deduplicated posts with words."""
    return (
        posts.filter(has_words("post_text"))
        .select("post_id", *keep, "post_text")
        .dropDuplicates(["post_id"])
    )


def tokenize_posts(posts: DataFrame, *keep: str) -> DataFrame:
    """Return ``post_id``, the ``keep`` columns and ``word`` for each occurrence of a word."""
    return tokenize(texts(posts, *keep), "post_text", ["post_id", *keep])


def count_words_per_post(posts: DataFrame, *keep: str) -> DataFrame:
    """Return one row per post and distinct ``word``, with its count in that post as ``cnt``."""
    return count_array_elements(
        texts(posts, *keep), words("post_text"), "word", keep=["post_id", *keep]
    )


def sample_word_uses(posts: DataFrame, fraction: float) -> DataFrame:
    """Sample about ``fraction`` of the rows of ``count_words_per_post``, tokenizing only a subset of the posts.

    Posts are sampled by ID hash, so duplicates do not bias the sample. Their words are then sampled at a similar
    rate, so that a long post does not dominate it.
    """
    one_in = int(math.sqrt(1 / fraction))
    sampled_posts = posts.filter(xxhash64("post_id") % one_in == 0)
    return count_words_per_post(sampled_posts).sample(
        fraction=fraction * one_in, seed=0
    )


def estimate_partition_count(posts: DataFrame) -> int:
    """Estimate the number of partitions needed to bound the amount of post text per task."""
    spark = posts.sparkSession
    text_bytes = posts.agg(F.sum(octet_length("post_text"))).first()[0] or 0
    return round_up_to_core_multiple(
        spark, math.ceil(text_bytes / TEXT_BYTES_PER_TASK.get(spark))
    )


def repartition_and_deduplicate(posts: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition posts evenly and deduplicate them. Grouping by ``PARTITION_ID`` then needs no further shuffle.

    Spark sizes partitions by compressed text size, but grouping the words takes many times that much memory.
    """
    with_partition_id = posts.withColumn(
        PARTITION_ID, pmod(F.hash("post_id"), lit(num_partitions))
    )
    return with_partition_id.repartitionById(
        num_partitions, PARTITION_ID
    ).dropDuplicates([PARTITION_ID, "post_id"])
