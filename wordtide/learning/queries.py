"""Queries that fit each model to the tables in ``data_dir`` using default parameters."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.learning import (
    automation,
    frequency_law,
    hashtag_suggestions,
    similarity,
    topics,
)
from wordtide.sources.tables import read_posts, read_table


def word_frequency_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the power law between word rank and word count for each language."""
    return frequency_law.word_frequency_law_fit(read_posts(spark, data_dir))


def suggest_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the 20 most used hashtags and suggest one for each untagged post."""
    posts = read_posts(spark, data_dir)
    return hashtag_suggestions.suggest_hashtags(
        posts, hashtag_suggestions.train_hashtag_model(posts)
    )


def automated_author_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled authors and score how likely each author is to be automated."""
    return automation.score_authors(
        read_posts(spark, data_dir), read_table(spark, data_dir, "post_authors")
    )


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model and return each post's most likely topic with that topic's top words."""
    return topics.post_topics(read_posts(spark, data_dir))


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most similar untracked words for each tracked term."""
    return similarity.similar_words(
        read_posts(spark, data_dir), read_table(spark, data_dir, "tracked_terms")
    )
