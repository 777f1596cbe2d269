"""Run the incremental jobs by replaying the tables in ``data_dir`` as batches, in arrival order.

Each batch reopens the store to simulate a separate job run. The store is kept in scratch storage.
"""

from pyspark.sql import DataFrame, SparkSession

from wordtide.incremental import changes, medians, word_counts
from wordtide.sources.landing import unpack_files
from wordtide.sources.replay import split_into_batches
from wordtide.sources.tables import (
    CHANGE_ARRIVAL_ORDER,
    FILE_ARRIVAL_ORDER,
    POST_ARRIVAL_ORDER,
    read_posts,
    read_table,
)
from wordtide.storage.scratch import create_scratch_folder
from wordtide.storage.store import Store


def word_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert word counts from each batch of landed post files and return the stored table."""
    landing_dir = create_scratch_folder(spark, "landing")
    store_dir = create_scratch_folder(spark, "store")
    for files in split_into_batches(
        read_table(spark, data_dir, "post_files"), FILE_ARRIVAL_ORDER
    ):
        word_counts.load_new_files(
            Store(spark, store_dir), unpack_files(files, landing_dir), listing=files
        )
    return Store(spark, store_dir).read(word_counts.WORD_COUNTS)


def running_median_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append running medians for each batch of posts and return the stored series."""
    store_dir = create_scratch_folder(spark, "store")
    for batch in split_into_batches(read_posts(spark, data_dir), POST_ARRIVAL_ORDER):
        medians.append_running_medians(Store(spark, store_dir), batch)
    return Store(spark, store_dir).read(medians.SERIES)


def daily_median_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily and to-date medians, accounting for late-arriving posts, and return the stored table."""
    store_dir = create_scratch_folder(spark, "store")
    for batch in split_into_batches(read_posts(spark, data_dir), POST_ARRIVAL_ORDER):
        medians.upsert_daily_medians(Store(spark, store_dir), batch)
    return Store(spark, store_dir).read(medians.DAILY_MEDIANS)


def word_count_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the word counts, apply each batch of edits and deletes, and return the stored table."""
    posts = read_posts(spark, data_dir)
    store_dir = create_scratch_folder(spark, "store")
    changes.initialize_word_counts(Store(spark, store_dir), posts)
    for change_events in split_into_batches(
        read_table(spark, data_dir, "post_changes"), CHANGE_ARRIVAL_ORDER, loads=2
    ):
        changes.revise_word_counts(Store(spark, store_dir), posts, change_events)
    return Store(spark, store_dir).read(changes.WORD_COUNTS)


def running_median_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the running medians, apply all change events, and return the old and new values."""
    store_dir = create_scratch_folder(spark, "store")
    changes.initialize_running_medians(
        Store(spark, store_dir), read_posts(spark, data_dir)
    )
    return changes.restate_running_medians(
        Store(spark, store_dir), read_table(spark, data_dir, "post_changes")
    )
