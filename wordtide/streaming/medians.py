"""Exact streaming medians of distinct words per post, published after every batch."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping, max_by, when, window

from wordtide.functions.times import format_interval
from wordtide.operators.histograms import FREQ, add_up, histogram, median
from wordtide.operators.prefilter import prefilter
from wordtide.plans.posts import count_unique_words_per_row
from wordtide.storage.store import MergeOnReadTable, Store, SnapshotTable
from wordtide.streaming.feed import is_on_time, with_post_deduplication
from wordtide.streaming.job import StreamJob


def _merge_window_updates(updates: DataFrame) -> DataFrame:
    return updates.groupBy("window_start").agg(
        F.max("posts").alias("posts"),
        max_by("median_unique_words", "posts").alias("median_unique_words"),
    )


MEDIANS = SnapshotTable(
    "medians", "grain STRING, lang STRING, posts BIGINT, median_unique_words DOUBLE"
)
LANG_HISTOGRAMS = SnapshotTable(
    "histograms", "lang STRING, unique_words BIGINT, freq BIGINT"
)

WINDOWS = MergeOnReadTable(
    "windows",
    "window_start TIMESTAMP, posts BIGINT, median_unique_words DOUBLE",
    _merge_window_updates,
)
WINDOW_HISTOGRAMS = MergeOnReadTable(
    "histograms", "window_start TIMESTAMP, unique_words BIGINT, freq BIGINT", add_up
)


def publish_medians_live(posts: DataFrame, output: str) -> StreamJob:
    """Maintain ``MEDIANS`` over all posts so far, per language and overall. The state is one histogram per language."""
    return StreamJob(
        count_unique_words_per_row(posts, "received_at", "lang"),
        output,
        with_post_deduplication(_update_medians),
    )


def track_sliding_medians(
    posts: DataFrame,
    output: str,
    length: timedelta = timedelta(hours=1),
    step: timedelta = timedelta(minutes=15),
    tolerance: timedelta = timedelta(hours=24),
) -> StreamJob:
    """Maintain medians in ``WINDOWS`` for event-time windows that slide by ``step``, including open windows.

    Posts whose event time differs from their arrival time by more than ``tolerance`` are ignored. Each window's state
    is a histogram, so its size does not scale with post volume. A batch writes only the windows that it affects.
    """

    def update_windows(
        store: Store, lengths: DataFrame
    ) -> dict[SnapshotTable, DataFrame]:
        window_start = window(
            "posted_at", format_interval(length), format_interval(step)
        )["start"]
        deltas = histogram(
            lengths.withColumn("window_start", window_start),
            "unique_words",
            within=["window_start"],
        )
        histograms = prefilter(
            store.read(WINDOW_HISTOGRAMS), deltas, "window_start"
        ).unionByName(deltas)
        return {
            WINDOWS: histograms.groupBy("window_start").agg(*_median_aggregates()),
            WINDOW_HISTOGRAMS: deltas,
        }

    on_time_posts = count_unique_words_per_row(
        posts.filter(is_on_time(tolerance)), "received_at", "posted_at"
    )
    return StreamJob(on_time_posts, output, with_post_deduplication(update_windows))


def _update_medians(store: Store, lengths: DataFrame) -> dict[SnapshotTable, DataFrame]:
    histograms = add_up(
        store.read(LANG_HISTOGRAMS).unionByName(
            histogram(lengths, "unique_words", within=["lang"])
        )
    )
    grain = when(grouping("lang") == 1, "all").otherwise("lang").alias("grain")
    return {
        MEDIANS: histograms.rollup("lang").agg(grain, *_median_aggregates()),
        LANG_HISTOGRAMS: histograms,
    }


def _median_aggregates() -> list[Column]:
    return [
        F.sum(FREQ).alias("posts"),
        median("unique_words").alias("median_unique_words"),
    ]
