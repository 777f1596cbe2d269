"""Streaming word counts and new word detection.

Each batch commits only its own counts, which are summed on read. The cost of a batch therefore depends on its own
size rather than the size of the accumulated vocabulary.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import words
from wordtide.functions.times import utc_floor
from wordtide.incremental.arrivals import find_first_occurrences
from wordtide.operators.prefilter import prefilter
from wordtide.operators.tokens import add_up_counts, count_words, tokenize
from wordtide.sources.tables import POST_ARRIVAL_ORDER, SCHEMAS
from wordtide.storage.scratch import materialize
from wordtide.storage.store import (
    AppendOnlyTable,
    MergeOnReadTable,
    Store,
    SnapshotTable,
)
from wordtide.streaming.feed import is_on_time, with_post_deduplication
from wordtide.streaming.job import StreamJob

WORD_COUNTS = MergeOnReadTable("word_counts", "word STRING, cnt BIGINT", add_up_counts)
HOURLY_COUNTS = MergeOnReadTable(
    "hourly_counts", "hour_start TIMESTAMP, word STRING, cnt BIGINT", add_up_counts
)
OUT_OF_TOLERANCE_POSTS = AppendOnlyTable("set_aside", SCHEMAS["posts"])
NEW_WORDS = AppendOnlyTable(
    "new_words", "word STRING, post_id BIGINT, received_at TIMESTAMP"
)


def count_words_live(lines: DataFrame, output: str) -> StreamJob:
    """Maintain ``WORD_COUNTS`` from a stream of text lines."""
    return StreamJob(
        lines.select("line"),
        output,
        lambda _, batch: {WORD_COUNTS: count_words(tokenize(batch, "line"))},
    )


def count_words_hourly(
    posts: DataFrame, output: str, tolerance: timedelta = timedelta(hours=1)
) -> StreamJob:
    """Maintain word counts per UTC event-time hour in ``HOURLY_COUNTS``, including hours that are still open.

    Posts whose event time is null or differs from their arrival time by more than ``tolerance`` are not counted.
    They are appended to ``OUT_OF_TOLERANCE_POSTS`` in the same commit.
    """

    def update_hourly_counts(
        _: Store, new_posts: DataFrame
    ) -> dict[SnapshotTable, DataFrame]:
        hour_start = utc_floor("posted_at", timedelta(hours=1))
        on_time_posts = new_posts.filter(is_on_time(tolerance)).withColumn(
            "hour_start", hour_start
        )
        counts = count_words(
            tokenize(on_time_posts, "post_text", keep=["hour_start"]),
            within=["hour_start"],
        )
        return {
            HOURLY_COUNTS: counts,
            OUT_OF_TOLERANCE_POSTS: new_posts.filter(~is_on_time(tolerance)),
        }

    return StreamJob(posts, output, with_post_deduplication(update_hourly_counts))


def announce_new_words(posts: DataFrame, output: str) -> StreamJob:
    """Append each word to ``NEW_WORDS`` once, with its earliest-arriving post from the first batch that contains it.

    A word is new if it is not yet in the table. Duplicate posts cannot change a first occurrence, so they are kept.
    """
    return StreamJob(
        posts.select(*POST_ARRIVAL_ORDER, "post_text"), output, _detect_new_words
    )


def _detect_new_words(store: Store, batch: DataFrame) -> dict[SnapshotTable, DataFrame]:
    candidates = materialize(find_first_occurrences(batch, words("post_text"), "word"))
    return {
        NEW_WORDS: candidates.join(
            prefilter(store.read(NEW_WORDS), candidates, "word"), "word", "anti"
        )
    }
