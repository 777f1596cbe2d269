"""Exact running and moving medians. Records with no words are excluded."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, unix_micros

from wordtide.functions.text import has_words, lines, unique_word_total
from wordtide.functions.times import microseconds
from wordtide.operators import running_medians
from wordtide.operators.block_quantiles import VALUE_COUNT
from wordtide.operators.ordering import Ordering
from wordtide.operators.running_totals import with_previous_value, with_row_number
from wordtide.plans.posts import count_unique_words_per_post
from wordtide.storage.scratch import materialize

DEFAULT_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def running_median(posts: DataFrame) -> DataFrame:
    """Return ``unique_words`` and its ``running_median`` for each post, computed in ``post_id`` order."""
    ordering = Ordering.of(posts, by=["post_id"])
    return running_medians.running_median(
        count_unique_words_per_post(posts), "unique_words", ordering
    ).drop(VALUE_COUNT)


def running_median_changes(posts: DataFrame) -> DataFrame:
    """Return only the posts where the running median changes. Each value applies until the next change.

    The median of a long series rarely changes, so this is a compact encoding of the full series.
    ``seq_no`` counts only non-blank posts.
    """
    medians = running_medians.running_median(
        count_unique_words_per_post(posts),
        "unique_words",
        Ordering.of(posts, by=["post_id"]),
    )
    lagged = with_previous_value(
        medians, VALUE_COUNT, "running_median", "previous_median"
    )
    changes = lagged.filter("running_median IS DISTINCT FROM previous_median")
    return changes.select(
        "post_id", col(VALUE_COUNT).alias("seq_no"), "previous_median", "running_median"
    )


def running_quantiles(
    posts: DataFrame, quantiles: Mapping[str, float] = DEFAULT_QUANTILES
) -> DataFrame:
    """Compute the given running quantiles of unique words per post, in ``post_id`` order."""
    ordering = Ordering.of(posts, by=["post_id"])
    post_quantiles = running_medians.running_quantiles(
        count_unique_words_per_post(posts), "unique_words", ordering, quantiles
    )
    return post_quantiles.select("post_id", *quantiles)


def running_median_by_lang(posts: DataFrame) -> DataFrame:
    """Compute the running median per language tag, treating null as its own group."""
    ordering = Ordering.of(posts, by=["post_id"], within=["lang"])
    medians = running_medians.running_median(
        count_unique_words_per_post(posts, "lang"), "unique_words", ordering
    )
    return medians.select("post_id", "lang", "running_median")


def running_median_by_user(posts: DataFrame) -> DataFrame:
    """Compute the running median per author, ordered by post time. ``seq_no`` numbers each author's posts."""
    posts = posts.filter("user_id IS NOT NULL AND posted_at IS NOT NULL")
    ordering = Ordering.of(posts, by=["posted_at", "post_id"], within=["user_id"])
    medians = running_medians.running_median(
        count_unique_words_per_post(posts, "user_id", "posted_at"),
        "unique_words",
        ordering,
    )
    return medians.select(
        "post_id", "user_id", col(VALUE_COUNT).alias("seq_no"), "running_median"
    )


def running_median_by_conversation(messages: DataFrame) -> DataFrame:
    """Return one running median per conversation and turn. Messages in the same turn are added in one step."""
    messages = messages.filter(col("turn").isNotNull())
    ordering = Ordering.of(messages, by=["turn"], within=["conv_id"])
    unique_counts = messages.filter(has_words("text")).withColumn(
        "unique_words", unique_word_total("text")
    )
    medians = running_medians.running_median_by_step(
        unique_counts, "unique_words", ordering
    )
    return medians.withColumnRenamed(VALUE_COUNT, "messages")


def running_median_document_lines(documents: DataFrame) -> DataFrame:
    """Compute the running median over document lines. ``id`` and ``line_no`` also count blank lines."""
    doc_lines = documents.select(
        "doc_id", posexplode(lines(col("text"))).alias("place", "line")
    )
    line_no = (col("place") + 1).cast("long").alias("line_no")
    unique_counts = materialize(
        doc_lines.select(
            "doc_id", line_no, unique_word_total("line").alias("unique_words")
        )
    )
    ordering = Ordering.of(unique_counts, by=["doc_id", "line_no"])
    numbered = with_row_number(unique_counts, ordering, "id").filter("unique_words > 0")
    medians = running_medians.running_median(
        numbered, "unique_words", ordering.renumbered("id")
    )
    return medians.select("id", "doc_id", "line_no", "running_median")


def moving_median_last_posts(posts: DataFrame, size: int = 500) -> DataFrame:
    """Compute the median unique word count over a sliding window of ``size`` posts, in ``post_id`` order."""
    ordering = Ordering.of(posts, by=["post_id"])
    medians = running_medians.moving_median_over_rows(
        count_unique_words_per_post(posts), "unique_words", ordering, size
    )
    return medians.select("post_id", "moving_median")


def moving_median_last_period(
    posts: DataFrame, period: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Compute the post count and median over the ``period`` ending at each post, including timestamp ties."""
    unique_counts = materialize(
        count_unique_words_per_post(
            posts.filter(col("posted_at").isNotNull()), "posted_at"
        )
    )
    medians = running_medians.moving_median_over_range(
        unique_counts,
        "unique_words",
        "post_id",
        unix_micros("posted_at"),
        microseconds(period),
    )
    return medians.select("post_id", col(VALUE_COUNT).alias("posts"), "moving_median")
