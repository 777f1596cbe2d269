"""Corpus-level vocabulary statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    count_if,
    first,
    greatest,
    isnull,
    least,
    lit,
    posexplode_outer,
    when,
    zeroifnull,
)

from wordtide.functions.text import has_words, num_words, words
from wordtide.operators.centrality import page_rank
from wordtide.operators.ordering import Ordering
from wordtide.operators.running_totals import with_running_totals
from wordtide.operators.tokens import column_widths, tokenize
from wordtide.plans.word_counts import extract_bigrams, word_count
from wordtide.storage.scratch import materialize


def corpus_summary(posts: DataFrame) -> DataFrame:
    """Return a single-row summary of a feed, including the column widths and value range its reports need.

    Post and word metrics are computed in a single pass: each post is counted on the row for its first word,
    or on a null-word row if the post is blank.
    """
    tokenized = posts.groupBy("post_id").agg(
        count("*").alias("copies"), words(first("post_text")).alias("words")
    )
    tokenized = tokenized.withColumn(
        "unique_words", array_size(array_distinct("words"))
    )
    is_first_token = zeroifnull("place") == 0
    word_stats = (
        tokenized.select(
            "copies", "unique_words", posexplode_outer("words").alias("place", "word")
        )
        .groupBy("word")
        .agg(
            count("word").alias("cnt"),
            count_if(is_first_token).alias("posts"),
            F.sum(when(is_first_token, col("copies"))).alias("input_rows"),
            F.max("unique_words").cast("long").alias("unique_words"),
        )
    )
    return word_stats.agg(
        zeroifnull(F.sum("input_rows")).alias("input_rows"),
        zeroifnull(F.sum("posts")).alias("posts"),
        zeroifnull(F.sum(when(isnull("word"), col("posts")))).alias("blank_posts"),
        zeroifnull(F.sum("cnt")).alias("words"),
        count("word").alias("vocabulary"),
        *column_widths(),
        zeroifnull(F.max("unique_words")).alias("max_unique_words"),
    )


def report_widths(posts: DataFrame) -> DataFrame:
    """Return the maximum word length in code points (``wl``) and the maximum count length in digits (``cl``)."""
    return word_count(posts).agg(*column_widths()).toDF("wl", "cl")


def vocabulary_growth(posts: DataFrame) -> DataFrame:
    """Return each post's ``new_words`` count, with cumulative ``total_words`` and ``vocabulary`` size."""
    # Duplicates don't affect a word's first post, so skip deduplication to avoid shuffling the text.
    first_occurrences = (
        tokenize(posts, "post_text", ["post_id"])
        .groupBy("word")
        .agg(F.min("post_id").alias("post_id"))
    )
    post_lengths = posts.filter(has_words("post_text")).select(
        "post_id", num_words("post_text").alias("words")
    )
    post_stats = materialize(
        post_lengths.unionByName(first_occurrences, allowMissingColumns=True)
        .groupBy("post_id")
        .agg(count("word").alias("new_words"), F.max("words").alias("words"))
    )
    increments = {"total_words": col("words"), "vocabulary": col("new_words")}
    return with_running_totals(
        post_stats, Ordering.of(post_stats, by=["post_id"]), increments
    ).drop("words")


def word_rank_coverage(posts: DataFrame) -> DataFrame:
    """Rank words by descending count, then byte order, with their cumulative share of all occurrences."""
    counts = materialize(word_count(posts)).withColumn("rarity", -col("cnt"))
    increments = {"word_rank": lit(1), "covered": col("cnt")}
    ranked = with_running_totals(
        counts, Ordering.of(counts, by=["rarity", "word"]), increments
    )
    coverage = col("covered") / counts.agg(F.sum("cnt")).scalar()
    return ranked.select("word", "cnt", "word_rank", coverage.alias("coverage"))


def keyword_rank(
    posts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score words by PageRank, with an edge between any two words that are adjacent in a post."""
    bigram_cols = ("first_word", "second_word")
    edges = extract_bigrams(posts).select(
        least(*bigram_cols).alias("low"), greatest(*bigram_cols).alias("high")
    )
    scores = page_rank(edges.filter("low != high").distinct(), iterations, damping)
    return scores.withColumnsRenamed({"node": "word", "degree": "neighbours"})
