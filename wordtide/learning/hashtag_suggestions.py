"""Hashtag suggestions for untagged posts, using multinomial naive Bayes with Laplace (add-one) smoothing.

The model is a table with one row per word. Unlike MLlib's model, it does not have to fit on a single machine, so it
can use the full vocabulary.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    col,
    count_if,
    desc,
    explode,
    lit,
    log,
    size,
    struct,
)

from wordtide.functions.text import has_hashtags, hashtags, is_hashtag
from wordtide.operators.lookup import LookupTable
from wordtide.operators.tokens import tokenize
from wordtide.plans.hashtags import get_posts_with_hashtags
from wordtide.plans.posts import texts, tokenize_posts

SUGGESTIONS_SCHEMA = "post_id BIGINT, hashtag STRING, log_score DOUBLE"

# Number of most frequent words to put in a separate lookup table when the vocabulary is too large to broadcast.
COMMON_WORDS = 200_000


@dataclass(frozen=True)
class HashtagClass:
    """A candidate hashtag, the model ``column`` that holds its word counts, and its log prior."""

    hashtag: str
    column: str
    log_prior: float


@dataclass(frozen=True)
class HashtagModel:
    """Smoothed word counts per class, and the total of each count column."""

    classes: list[HashtagClass]
    counts: LookupTable
    totals: dict[str, int]


def train_hashtag_model(posts: DataFrame, class_count: int = 20) -> HashtagModel | None:
    """Train a model on the top ``class_count`` hashtags by post count. Return None if no word co-occurs with them.

    A post is one training example for each class it is tagged with. Hashtags are excluded from the vocabulary.
    """
    classes = _get_top_classes(posts, class_count)
    if not classes:
        return None
    labels = array_intersect(hashtags("post_text"), lit([c.hashtag for c in classes]))
    examples = texts(posts.filter(size(labels) > 0)).withColumn("held", labels)
    tokens = tokenize(examples, "post_text", keep=["held"]).filter(
        ~is_hashtag(col("word"))
    )
    smoothed_counts = (
        (count_if(array_contains("held", c.hashtag)) + 1).alias(c.column)
        for c in classes
    )
    counts = LookupTable.of(tokens.groupBy("word").agg(*smoothed_counts))
    totals = counts.table.agg(
        *(F.sum(c.column).alias(c.column) for c in classes)
    ).first()
    return HashtagModel(classes, counts, totals.asDict()) if all(totals) else None


def suggest_hashtags(posts: DataFrame, model: HashtagModel | None) -> DataFrame:
    """Predict the most likely hashtag for each untagged post with at least one word in the model's vocabulary."""
    if model is None:
        return posts.sparkSession.createDataFrame([], SUGGESTIONS_SCHEMA)
    tokens = tokenize_posts(posts.filter(~has_hashtags("post_text")))
    log_likelihoods = [
        F.sum(log(col(column) / total)).alias(column)
        for column, total in model.totals.items()
    ]
    subtotals = (
        df.groupBy("post_id").agg(*log_likelihoods)
        for df in _join_model_counts(tokens, model)
    )
    scores = (
        struct(
            (c.log_prior + F.sum(c.column)).alias("log_score"),
            lit(c.hashtag).alias("hashtag"),
        )
        for c in model.classes
    )
    best = (
        reduce(DataFrame.unionByName, subtotals)
        .groupBy("post_id")
        .agg(array_max(array(*scores)).alias("best"))
    )
    return best.select("post_id", "best.hashtag", "best.log_score")


def _get_top_classes(posts: DataFrame, count: int) -> list[HashtagClass]:
    tags = get_posts_with_hashtags(posts).select(
        explode(array_distinct("hashtags")).alias("hashtag")
    )
    top_tags = (
        tags.groupBy("hashtag")
        .agg(F.count("*").alias("posts"))
        .orderBy(desc("posts"), "hashtag")
        .take(count)
    )
    total = sum(row.posts for row in top_tags)
    return [
        HashtagClass(row.hashtag, f"class_{i}", math.log(row.posts / total))
        for i, row in enumerate(top_tags)
    ]


def _join_model_counts(tokens: DataFrame, model: HashtagModel) -> list[DataFrame]:
    """Join tokens to the model's counts, splitting the join if needed so that only rare words are shuffled."""

    def join_on_word(
        table: LookupTable, df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return table.attach(df, ["word"], spread_by=["post_id"], how=how)

    if model.counts.is_small:
        return [join_on_word(model.counts, tokens)]
    by_frequency = model.counts.table.orderBy(sum(map(col, model.totals)).desc())
    common = LookupTable.of(by_frequency.limit(COMMON_WORDS))
    return [
        join_on_word(common, tokens),
        join_on_word(model.counts, join_on_word(common, tokens, how="anti")),
    ]
