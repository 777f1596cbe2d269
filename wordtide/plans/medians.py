"""Distinct word counts per post and their exact medians, overall and by group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, grouping_id, lit

from wordtide.functions.text import num_words
from wordtide.functions.times import utc_date
from wordtide.operators.histograms import FREQ, histogram, median
from wordtide.operators.lookup import lookup
from wordtide.operators.tokens import tokenize
from wordtide.plans.posts import count_unique_words_per_post
from wordtide.storage.scratch import materialize

# The grains of a cube over date and language, indexed by Spark's grouping ID.
GRAINS = ["date_lang", "date", "lang", "all"]


def unique_words(posts: DataFrame) -> DataFrame:
    """Return ``words`` and ``unique_words`` for each post with words."""
    return count_unique_words_per_post(posts, num_words("post_text").alias("words"))


def unique_word_histogram(posts: DataFrame) -> DataFrame:
    """Return a histogram of distinct words per post."""
    return histogram(count_unique_words_per_post(posts), "unique_words")


def final_median(posts: DataFrame) -> DataFrame:
    """Return the number of posts with words and their median distinct word count, or no rows if there are none."""
    overall = unique_word_histogram(posts).agg(
        F.sum(FREQ).alias("posts"), median("unique_words").alias("final_median")
    )
    return overall.filter("posts > 0")


def median_rollup(posts: DataFrame) -> DataFrame:
    """Return volume, vocabulary size and median distinct words per post by date and language, with all subtotals.

    Medians and vocabulary sizes are non-additive, so subtotals are computed from the histograms and distinct
    words at the finest grain. Both are far smaller than the posts table.
    """
    group_cols = ["post_date", "lang"]
    posts = posts.withColumn("post_date", utc_date("posted_at"))
    length_histogram = (
        count_unique_words_per_post(
            posts, *group_cols, num_words("post_text").alias("words")
        )
        .groupBy(*group_cols, "unique_words")
        .agg(count("*").alias(FREQ), F.sum("words").alias("words"))
    )
    grain = lit(GRAINS)[grouping_id().cast("int")].alias("grain")
    post_stats = length_histogram.cube(*group_cols).agg(
        grain,
        F.sum(FREQ).alias("posts"),
        F.sum("words").alias("words"),
        median("unique_words").alias("median_unique_words"),
    )
    distinct_words = tokenize(
        posts.select(*group_cols, "post_text"), "post_text", group_cols
    ).distinct()
    vocabulary_sizes = distinct_words.cube(*group_cols).agg(
        grain, count_distinct("word").alias("vocabulary")
    )
    return (
        post_stats.unionByName(vocabulary_sizes, allowMissingColumns=True)
        .groupBy("grain", *group_cols)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("posts", "words", "vocabulary", "median_unique_words")
            )
        )
    )


def unique_word_outliers(posts: DataFrame, threshold: float = 5) -> DataFrame:
    """Return posts more than ``threshold`` median absolute deviations (MAD) from their language's median.

    The MAD is floored at 1, so that a language with near-constant post lengths does not flag every deviation.
    """
    post_lengths = materialize(count_unique_words_per_post(posts, "lang"))
    abs_deviation = F.abs(col("unique_words") - col("lang_median"))
    lang_stats = (
        histogram(post_lengths, "unique_words", within=["lang"])
        .withColumn(
            "lang_median", median("unique_words").over(Window.partitionBy("lang"))
        )
        .groupBy("lang", "lang_median")
        .agg(median(abs_deviation).alias("lang_mad"))
    )
    joined = lookup(post_lengths, lang_stats, ["lang"], spread_by=["post_id"])
    return joined.filter(abs_deviation > threshold * greatest("lang_mad", lit(1.0)))
