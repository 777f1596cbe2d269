"""Topic modeling on the word counts of posts.

Posts are too short to mix topics, so the model is a mixture of multinomials (Nigam et al., 2000): each post
draws all its words from one topic. It is fitted by expectation maximization (EM) over all posts and all words. The
model is a table with one row per word and one column per topic. Each block of posts receives one model row per
distinct word it contains; only the model's totals are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, nullif, transform, xxhash64

from wordtide.functions.text import normalize_word, words
from wordtide.operators.key_matrix import ADDRESS_COLUMNS, Block, KeyMatrix
from wordtide.operators.ranking import top_n_per_group
from wordtide.plans.posts import texts
from wordtide.storage.scratch import WorkingTable, short_lived_shuffles

# A word's weight is halved at this total count, or at this frequency per post. Very rare words would lock a post into
# its initial topic, and very common words carry no topic information.
RARE_WORD_THRESHOLD = 10
COMMON_SHARE = 0.05

# Pseudocount added to every word in every topic, so that no single word can give a topic zero probability.
SMOOTHING = 0.05

ASSIGNMENTS_SCHEMA = (
    "post_id BIGINT, topic BIGINT, probability DOUBLE, leading_words STRING"
)


@dataclass(frozen=True)
class TopicModel:
    """Each word's address, ``weight`` and expected count per topic, and each topic's weighted total."""

    counts: DataFrame
    totals: dict[str, float]

    @classmethod
    def of(cls, counts: DataFrame, topics: Sequence[str]) -> "TopicModel":
        """Build a model from a materialized table of weights and counts by computing the topic totals."""
        totals = counts.selectExpr(
            *(f"sum(weight * {topic}) AS {topic}" for topic in topics)
        ).first()
        return cls(counts, totals.asDict())

    def likeliest(self, posts: KeyMatrix) -> DataFrame:
        """Return ``post_id``, the post's most likely ``topic`` (1-based), and its ``probability``."""
        assign = partial(_assign_topics, totals=list(self.totals.values()))
        return posts.map_blocks(
            self._evidence(), assign, "post_id BIGINT, topic BIGINT, probability DOUBLE"
        )

    def credits(self, posts: KeyMatrix) -> DataFrame:
        """Compute smoothed expected word counts per topic from each post's posterior topic probabilities."""
        compute_counts = partial(
            _compute_expected_counts, totals=list(self.totals.values())
        )
        sums = posts.sum_by_key(self._evidence(), compute_counts, list(self.totals))
        return sums.selectExpr(
            *ADDRESS_COLUMNS,
            "uses",
            *(f"{topic} + {SMOOTHING}D AS {topic}" for topic in self.totals),
        )

    def leading_words(self, posts: KeyMatrix, size: int) -> list[str]:
        """Return each topic's top ``size`` words by weighted count, joined by spaces."""
        weighted_counts = self.counts.selectExpr(
            *ADDRESS_COLUMNS, *(f"weight * {topic} AS {topic}" for topic in self.totals)
        )
        by_shard = weighted_counts.repartitionById(posts.shard_count, "shard").groupBy(
            "shard"
        )
        schema = "shard INT, place INT, topic BIGINT, mass DOUBLE"
        candidates = by_shard.applyInArrow(
            lambda shard: _get_top_words(shard, size), schema
        ).join(posts.keys, ADDRESS_COLUMNS)
        top_words = top_n_per_group(
            candidates, ["topic"], "mass", "key", size, "rank"
        ).collect()
        top_words.sort(key=lambda row: row.rank)
        return [
            " ".join(row.key for row in top_words if row.topic == topic)
            for topic in range(len(self.totals))
        ]

    def _evidence(self) -> DataFrame:
        return self.counts.selectExpr(
            *ADDRESS_COLUMNS,
            "weight",
            *(f"weight * ln({name}) AS {name}" for name in self.totals),
        )


def post_topics(
    posts: DataFrame,
    topics: int = 20,
    leading: int = 10,
    iterations: int = 10,
    common_share: float = COMMON_SHARE,
) -> DataFrame:
    """Return the most likely ``topic``, its ``probability`` and its ``leading_words`` for each post that has words.

    Case and surrounding punctuation are ignored. The full vocabulary is used, but very rare words are down-weighted,
    as are words that occur more than ``common_share`` times per post.
    """
    tokens = transform(
        words("post_text"),
        lambda word: coalesce(nullif(normalize_word(word), lit("")), word),
    )
    with short_lived_shuffles(posts.sparkSession):
        matrix = KeyMatrix.of(
            texts(posts).select("post_id", tokens.alias("words")),
            "words",
            row_id="post_id",
        )
        if not matrix.row_count:
            return posts.sparkSession.createDataFrame([], ASSIGNMENTS_SCHEMA)

        freq = col("uses")
        common_threshold = max(matrix.row_count * common_share, RARE_WORD_THRESHOLD)
        weight = (
            freq / (freq + RARE_WORD_THRESHOLD) / (1 + (freq / common_threshold) ** 2)
        ).alias("weight")
        # Initialize each topic with a different perturbation of the overall word counts.
        initial_counts = {
            f"topic_{i}": freq / topics * (1 + xxhash64("key", lit(i)) / 2.0**64)
            for i in range(topics)
        }
        topic_cols = list(initial_counts)
        working_table = WorkingTable()

        def build_model(counts: DataFrame) -> TopicModel:
            return TopicModel.of(
                working_table.replace(
                    counts.select(*ADDRESS_COLUMNS, weight, *topic_cols)
                ),
                topic_cols,
            )

        model = build_model(matrix.keys.withColumns(initial_counts))
        for _ in range(iterations):
            model = build_model(model.credits(matrix))
        labels = lit(model.leading_words(matrix, leading))
    return model.likeliest(matrix).withColumn(
        "leading_words", get(labels, col("topic").cast("int") - 1)
    )


def _compute_topic_probabilities(posts: Block, totals: Sequence[float]) -> np.ndarray:
    """Return the posterior topic probabilities, with one row per topic and one column per post."""
    offsets = np.cumsum(posts.lengths) - posts.lengths
    sums = np.empty((len(posts.values), len(offsets)))
    for post_sums, word_values in zip(sums, posts.values, strict=True):
        np.add.reduceat(word_values[posts.codes], offsets, out=post_sums)
    weights, scores = sums[0], sums[1:]
    scores -= np.outer(np.log(totals), weights)
    scores -= scores.max(axis=0)
    likelihoods = np.exp(scores, out=scores)
    return np.divide(likelihoods, likelihoods.sum(axis=0), out=likelihoods)


def _compute_expected_counts(posts: Block, totals: Sequence[float]) -> list[np.ndarray]:
    return [
        np.bincount(posts.codes, np.repeat(probs, posts.lengths))
        for probs in _compute_topic_probabilities(posts, totals)
    ]


def _assign_topics(posts: Block, totals: Sequence[float]) -> pa.Table:
    probs = _compute_topic_probabilities(posts, totals)
    return pa.table(
        {
            "post_id": posts.row_ids,
            "topic": probs.argmax(axis=0) + 1,
            "probability": probs.max(axis=0),
        }
    )


def _get_top_words(shard: pa.Table, size: int) -> pa.Table:
    """Return each topic's top ``size`` words in a shard by weighted count, breaking ties by word order."""
    addresses = shard.select(ADDRESS_COLUMNS)
    top_words = []
    for topic, weighted_counts in enumerate(
        shard.drop_columns(ADDRESS_COLUMNS).columns
    ):
        top_indices = np.lexsort(
            [shard["place"].to_numpy(), -weighted_counts.to_numpy()]
        )[:size]
        with_topic = addresses.take(top_indices).append_column(
            "topic", pa.repeat(topic, len(top_indices))
        )
        top_words.append(
            with_topic.append_column("mass", weighted_counts.take(top_indices))
        )
    return pa.concat_tables(top_words)
