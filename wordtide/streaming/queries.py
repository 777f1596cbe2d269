"""Queries that run the streaming jobs by replaying the tables in ``data_dir``.

Each table is written to a watched folder in three batches, in arrival order. After each batch, the job resumes
from its checkpoint, processes the available data and stops. Outputs are written to scratch space.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wordtide.sources.landing import unpack_files
from wordtide.sources.live import watch_lines, watch_posts
from wordtide.sources.replay import split_into_batches
from wordtide.sources.tables import (
    FILE_ARRIVAL_ORDER,
    POST_ARRIVAL_ORDER,
    read_posts,
    read_table,
)
from wordtide.storage.scratch import create_scratch_folder
from wordtide.storage.store import Store
from wordtide.streaming import hashtags, medians, series, validation, word_counts
from wordtide.streaming.job import StreamJob

# Builds a job from an input stream and an output folder.
JobFactory = Callable[[DataFrame, str], StreamJob]


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words as post files arrive, and return the final counts."""
    return _replay_files(spark, data_dir, word_counts.count_words_live).read(
        word_counts.WORD_COUNTS
    )


def stream_running_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one running median per line as post files arrive, and return the full series."""
    job_factory = partial(
        series.emit_running_medians,
        landing_log=read_table(spark, data_dir, "post_files"),
    )
    return _replay_files(spark, data_dir, job_factory).read(series.LINE_SERIES)


def stream_running_median_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each user's running median as posts arrive, and return the full series."""
    return _replay_posts(spark, data_dir, series.emit_running_medians_by_user).read(
        series.USER_SERIES
    )


def stream_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-language and overall medians after every batch, and return the final values."""
    return _replay_posts(spark, data_dir, medians.publish_medians_live).read(
        medians.MEDIANS
    )


def stream_sliding_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute medians over one-hour windows that slide every 15 minutes, and return all windows."""
    return _replay_posts(spark, data_dir, medians.track_sliding_medians).read(
        medians.WINDOWS
    )


def stream_hourly_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per event-time hour, excluding out-of-tolerance posts, and return all hourly counts."""
    return _replay_posts(spark, data_dir, word_counts.count_words_hourly).read(
        word_counts.HOURLY_COUNTS
    )


def stream_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new words as posts arrive, and return the first occurrence of each."""
    return _replay_posts(spark, data_dir, word_counts.announce_new_words).read(
        word_counts.NEW_WORDS
    )


def stream_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten hashtags by post count, and return the final leaderboard."""
    return _replay_posts(spark, data_dir, hashtags.rank_hashtags_live).read(
        hashtags.LEADERBOARD
    )


def stream_validate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route posts to the clean or quarantine table, and return each post's stored status."""
    return validation.read_post_statuses(
        _replay_posts(spark, data_dir, validation.route_posts)
    )


def _replay_posts(spark: SparkSession, data_dir: str, job_factory: JobFactory) -> Store:
    landing_dir = create_scratch_folder(spark, "landing")
    output_dir = create_scratch_folder(spark, "stream")
    for batch in split_into_batches(read_posts(spark, data_dir), POST_ARRIVAL_ORDER):
        batch.write.mode("append").parquet(landing_dir)
        job_factory(watch_posts(spark, landing_dir), output_dir).catch_up()
    return Store(spark, output_dir)


def _replay_files(spark: SparkSession, data_dir: str, job_factory: JobFactory) -> Store:
    landing_dir = create_scratch_folder(spark, "landing")
    output_dir = create_scratch_folder(spark, "stream")
    for batch in split_into_batches(
        read_table(spark, data_dir, "post_files"), FILE_ARRIVAL_ORDER
    ):
        unpack_files(batch, landing_dir)
        job_factory(watch_lines(spark, landing_dir), output_dir).catch_up()
    return Store(spark, output_dir)
