"""Word counts and distinct words per post, aggregated by author."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_size,
    ceil,
    col,
    count,
    explode_outer,
    isnull,
    nullifzero,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wordtide.functions.text import words
from wordtide.operators.histograms import FREQ, add_up, histogram, median
from wordtide.operators.lookup import lookup
from wordtide.plans.posts import (
    PARTITION_ID,
    repartition_and_deduplicate,
    estimate_partition_count,
)
from wordtide.settings import TEXT_BYTES_PER_TASK

# A high-volume author's words are split into chunks, sized so that this many fill one task.
CHUNKS_PER_TASK = 8


def author_word_profile(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Return totals, vocabulary size, median distinct words per post and top word for each author in either table."""
    freq = col(FREQ)
    is_word = col("word").isNotNull()
    profiles = (
        _build_author_histograms(posts.filter(col("user_id").isNotNull()))
        .groupBy("user_id")
        .agg(
            F.sum(when(col("unique_words") > 0, freq)).alias("posts"),
            F.sum(when(is_word, freq)).alias("words"),
            count("word").alias("vocabulary"),
            median(nullifzero("unique_words")).alias("median_unique_words"),
            F.min(when(is_word, struct(-freq, "word")))["word"].alias("top_word"),
        )
    )
    all_profiles = authors.select("user_id", "handle").join(profiles, "user_id", "full")
    return all_profiles.fillna(0, ["posts", "words", "vocabulary"])


def _build_author_histograms(posts: DataFrame) -> DataFrame:
    """Build per-author word and post length histograms, salting high-volume authors to bound partition size."""
    num_partitions = estimate_partition_count(posts)
    chunk_bytes = TEXT_BYTES_PER_TASK.get(posts.sparkSession) / CHUNKS_PER_TASK
    exploded = _explode_words_and_lengths(
        repartition_and_deduplicate(posts, num_partitions)
    )
    counts = histogram(
        exploded, "unique_words", within=[PARTITION_ID, "user_id", "word"]
    ).drop(PARTITION_ID)
    chunk_counts = posts.groupBy("user_id").agg(
        ceil(F.sum(octet_length("post_text")) / chunk_bytes).alias("pieces")
    )
    joined = lookup(
        counts,
        chunk_counts.filter("pieces > 1"),
        ["user_id"],
        spread_by=["word"],
        how="left",
    )
    salted = joined.withColumn(
        "piece", zeroifnull(pmod(xxhash64("word"), "pieces"))
    ).drop("pieces")
    return add_up(salted.repartition(num_partitions, "user_id", "piece"))


def _explode_words_and_lengths(posts: DataFrame) -> DataFrame:
    """Explode each post into one row per ``word``, plus a null-word row holding its ``unique_words`` count."""
    tokenized = posts.select(PARTITION_ID, "user_id", words("post_text").alias("words"))
    exploded = tokenized.withColumn(
        "length", array_size(array_distinct("words"))
    ).select(
        PARTITION_ID,
        "user_id",
        "length",
        explode_outer(array_append("words", None)).alias("word"),
    )
    return exploded.select(
        PARTITION_ID,
        "user_id",
        "word",
        when(isnull("word"), col("length")).alias("unique_words"),
    )
