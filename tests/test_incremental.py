"""Tests that incremental loads apply exactly once despite reruns, interruptions and duplicates across batches."""

from contextlib import contextmanager
from datetime import date
from unittest.mock import patch

import pytest

from tests.comparing import assert_rows_equal, collect_tuples
from tests.samples import (
    DAY,
    MINUTE,
    START,
    create_arrow_table,
    distinct_words,
    post,
    write_files,
)
from wordtide.errors import OutOfOrderError, StorageError
from wordtide.incremental import arrivals, changes, medians, word_counts
from wordtide.storage.filesystem import SharedPath
from wordtide.storage.store import Store


@pytest.fixture
def store(spark, tmp_path):
    """Return a factory that reopens the same store on each call to simulate separate runs."""
    return lambda: Store(spark, str(tmp_path / "store"))


@contextmanager
def stopped_just_before_the_commit():
    with patch.object(
        SharedPath, "create", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        yield


def create_posts_df(spark, *posts):
    return spark.createDataFrame(create_arrow_table("posts", list(posts)))


def read_latest_commit_rows(store, table):
    """Return the rows that the latest commit wrote for a table."""
    return store.spark.read.parquet(store.folders(table)[-1])


def create_changes_df(spark, *events):
    columns = ("change_id", "post_id", "change_kind", "changed_at", "new_text")
    rows = [dict(zip(columns, event, strict=True)) for event in events]
    return spark.createDataFrame(create_arrow_table("post_changes", rows))


def test_skips_already_loaded_files(spark, tmp_path, store):
    def load_files(*paths, **options):
        listing = spark.createDataFrame(
            [(path, START) for path in paths], "file_path STRING, landed_at TIMESTAMP"
        )
        word_counts.load_new_files(store(), input_dir, listing, **options)

    input_dir = write_files(
        tmp_path / "in", {"1": b"a a", "2": b"a b", "3": b"a b", "[4]": b"c"}
    )
    load_files("1")
    write_files(tmp_path / "in", {"1": b"changed since"})
    with stopped_just_before_the_commit():
        load_files("1", "2")
    load_files("1", "2", "2", "3", "[4]", files_per_commit=2)
    load_files("3")
    assert store().version == 3
    assert_rows_equal(
        store().read(word_counts.WORD_COUNTS),
        [("a", 4, 3, START), ("b", 2, 2, START), ("c", 1, 1, START)],
    )


def test_file_load_writes_only_affected_words(spark, tmp_path, store):
    input_dir = write_files(
        tmp_path / "in", {"old": distinct_words(500).encode(), "new": b"w1 fresh"}
    )
    for path in ("old", "new"):
        listing = spark.createDataFrame(
            [(path, START)], "file_path STRING, landed_at TIMESTAMP"
        )
        word_counts.load_new_files(store(), input_dir, listing)
    assert_rows_equal(
        read_latest_commit_rows(store(), word_counts.WORD_COUNTS).select("word"),
        [("w1",), ("fresh",)],
    )
    assert store().read(word_counts.WORD_COUNTS).count() == 501


def test_running_median_series_is_append_only_without_gaps(spark, store):
    first, second, third = (
        post(post_id, distinct_words(2 * post_id), received_at=START)
        for post_id in (1, 2, 3)
    )
    medians.append_running_medians(store(), create_posts_df(spark, first, second))
    initial_folders = store().folders(medians.SERIES)
    with stopped_just_before_the_commit():
        medians.append_running_medians(store(), create_posts_df(spark, second, third))
    for batch in (
        [second, third],
        [first, third, post(4, " "), post(5, "a")],
        [second, third],
    ):
        medians.append_running_medians(store(), create_posts_df(spark, *batch))
    assert_rows_equal(
        store().read(medians.SERIES),
        [(1, 1, 2.0), (2, 2, 3.0), (3, 3, 4.0), (5, 4, 3.0)],
    )
    assert store().folders(medians.SERIES)[:1] == initial_folders
    assert store().version == 3


def test_out_of_order_new_post_fails_the_batch(spark, store):
    medians.append_running_medians(store(), create_posts_df(spark, post(2, "a")))
    with pytest.raises(OutOfOrderError, match="Post 1 is new"):
        medians.append_running_medians(
            store(), create_posts_df(spark, post(1, "b"), post(3, "c"))
        )
    assert store().version == 1


def test_daily_medians_accept_unordered_batches_and_prune_seen_post_partitions(
    spark, store
):
    recent = post(9, "a", received_at=START + 9 * DAY)
    old = post(1, "a b c")
    batches = [recent], [old], [old, recent]
    assert [
        medians.upsert_daily_medians(store(), create_posts_df(spark, *batch))
        for batch in batches
    ] == [1, 1, 0]
    assert_rows_equal(
        store().read(medians.DAILY_MEDIANS), [(date(2024, 2, 27), 2, 2.0, 2.0)]
    )
    with patch.object(Store, "read", autospec=True, side_effect=Store.read) as read_spy:
        arrivals.materialize_new_posts(store(), create_posts_df(spark, old))
    assert read_spy.call_args.args[1:] == (
        arrivals.SEEN_POSTS,
        {(START.date() - date(1970, 1, 1)).days},
    )


def test_late_arriving_post_updates_its_date_and_all_later_dates(spark, store):
    now = START + 2 * DAY
    on_time = [
        post(5, "a", posted_at=START),
        post(9, "a b c", posted_at=now, received_at=now),
    ]
    late = post(7, distinct_words(8), posted_at=START, received_at=now)
    for batch in (on_time, [on_time[1], late], [late]):
        medians.upsert_daily_medians(store(), create_posts_df(spark, *batch))
    expected = [(date(2024, 2, 27), 2, 4.5, 4.5), (date(2024, 2, 29), 1, 3.0, 3.0)]
    assert_rows_equal(store().read(medians.DAILY_MEDIANS), expected)


@pytest.fixture
def edited_feed(spark):
    """Return four distinct posts and two batches of change events, the second with out-of-order events."""
    posts = create_posts_df(
        spark,
        post(1, "a gone"),
        post(2, "a b"),
        post(2, "a b"),
        post(3, None),
        post(4, "a d"),
    )
    first_batch = create_changes_df(
        spark, (1, 1, "delete", START, None), (2, 2, "edit", START + MINUTE, "b c c e")
    )
    second_batch = create_changes_df(
        spark,
        (3, 1, "edit", START + MINUTE, "too late"),
        (4, 2, "edit", START, "outdated"),
        (5, 3, "edit", START, "a"),
        (6, 4, "withhold", START, None),
        (7, 99, "edit", START, "unknown"),
    )
    return posts, first_batch, second_batch


def test_word_counts_apply_edits_and_deletes_exactly_once(spark, store, edited_feed):
    posts, first_batch, second_batch = edited_feed
    changes.initialize_word_counts(store(), posts)
    with stopped_just_before_the_commit():
        changes.revise_word_counts(store(), posts, first_batch)
    for batch in (first_batch, second_batch, first_batch):
        changes.initialize_word_counts(store(), posts)
        changes.revise_word_counts(store(), posts, batch)
    assert_rows_equal(
        store().read(changes.WORD_COUNTS),
        [("a", 2), ("b", 1), ("c", 2), ("d", 1), ("e", 1)],
    )


def test_replaying_change_events_is_idempotent(spark, store, edited_feed):
    posts, first_batch, second_batch = edited_feed
    changes.initialize_running_medians(store(), posts)
    assert_rows_equal(
        changes.restate_running_medians(store(), first_batch),
        [(1, 2.0, None), (2, 2.0, 3.0), (4, 2.0, 2.5)],
    )
    changes.restate_running_medians(store(), second_batch)
    replay_result = changes.restate_running_medians(
        store(), first_batch.union(second_batch)
    )
    assert_rows_equal(replay_result, [(2, 3.0, 3.0), (3, 2.0, 2.0), (4, 2.0, 2.0)])
    assert_rows_equal(store().read(changes.SERIES), [(2, 3.0), (3, 2.0), (4, 2.0)])
    assert store().version == 3


def test_change_event_writes_only_affected_rows(spark, tmp_path):
    posts = create_posts_df(
        spark, *(post(post_id, distinct_words(post_id)) for post_id in range(1, 51))
    )
    edit_event = create_changes_df(spark, (1, 49, "edit", START, distinct_words(47)))
    counts_store = Store(spark, str(tmp_path / "counts"))
    series_store = Store(spark, str(tmp_path / "series"))
    changes.initialize_word_counts(counts_store, posts)
    changes.revise_word_counts(counts_store, posts, edit_event)
    assert_rows_equal(
        read_latest_commit_rows(counts_store, changes.WORD_COUNTS),
        [("w47", -1), ("w48", -1)],
    )
    changes.initialize_running_medians(series_store, posts)
    changes.restate_running_medians(
        series_store, create_changes_df(spark, (1, 49, "delete", START, None))
    )
    assert_rows_equal(
        read_latest_commit_rows(series_store, changes.LENGTHS).select("post_id"),
        [(49,)],
    )
    assert sorted(
        collect_tuples(
            read_latest_commit_rows(series_store, changes.SERIES).drop("version")
        )
    ) == [(49, None), (50, 25.0)]


def test_applying_change_events_requires_an_initialized_store(store, edited_feed):
    posts, events, _ = edited_feed
    with pytest.raises(StorageError, match="no results yet"):
        changes.revise_word_counts(store(), posts, events)
