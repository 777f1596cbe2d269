"""Tests for streaming crash recovery and deduplication across batches."""

import json
import os
from datetime import UTC, date, datetime
from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_rows_equal
from tests.disk import scratch_reads
from tests.samples import (
    DAY,
    HOUR,
    MICROSECOND,
    START,
    create_arrow_table,
    post,
    write_files,
)
from wordtide.sources.live import watch_lines, watch_posts
from wordtide.storage.store import Store
from wordtide.streaming import hashtags, medians, series, validation, word_counts

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class StreamHarness:
    """Writes posts to a landing folder and creates a fresh streaming job for each run."""

    def __init__(self, spark, folder, job_factory, **options):
        self.spark = spark
        self.landing = folder / "in"
        self.output = str(folder / "out")
        self.landing.mkdir()
        self.job = lambda: job_factory(
            watch_posts(spark, str(self.landing)), self.output, **options
        )

    def land(self, *posts):
        staging_path = self.landing / ".draft"
        pq.write_table(create_arrow_table("posts", list(posts)), staging_path)
        staging_path.rename(self.landing / f"{len(os.listdir(self.landing))}.parquet")

    def deliver(self, *posts):
        self.land(*posts)
        self.job().catch_up()

    def read(self, table):
        return Store(self.spark, self.output).read(table)


def run_with_crash(job, crash_point):
    """Run a job and inject a failure just before or after it commits a batch, so that Spark replays the batch."""
    original_commit = Store.commit

    def failing_commit(store, changes):
        if crash_point == "after":
            original_commit(store, changes)
        raise OSError("stopped")

    with patch.object(Store, "commit", failing_commit), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        job.catch_up()


@pytest.mark.parametrize("moment", ["before", "after"])
def test_replayed_file_batch_is_counted_once(spark, tmp_path, moment):
    def create_job():
        return word_counts.count_words_live(watch_lines(spark, folder), output)

    folder = write_files(tmp_path / "in", {"1": b"a b"})
    output = str(tmp_path / "out")
    run_with_crash(create_job(), moment)
    write_files(tmp_path / "in", {"moved-in/2": b"a"})
    os.utime(tmp_path / "in/moved-in/2", (86_400, 86_400))
    create_job().catch_up()
    assert_rows_equal(
        Store(spark, output).read(word_counts.WORD_COUNTS), [("a", 2), ("b", 1)]
    )


def test_replayed_batch_does_not_change_running_medians(spark, tmp_path):
    def create_job():
        return series.emit_running_medians(watch_lines(spark, folder), output)

    folder = write_files(tmp_path / "in", {"b": b"1 2 3 4", "c": b"\n1"})
    output = str(tmp_path / "out")
    os.utime(tmp_path / "in/c", (86_400, 86_400))
    run_with_crash(create_job(), "after")
    write_files(tmp_path / "in", {"a": b"1 2"})
    create_job().catch_up()
    assert_rows_equal(
        Store(spark, output).read(series.LINE_SERIES),
        [("c", 2, 1.0), ("b", 1, 2.5), ("a", 1, 2.0)],
    )


def test_user_state_survives_crashes_duplicates_and_inactivity(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, series.emit_running_medians_by_user)
    harness.land(post(1, "a"), post(2, "a b c d"))
    run_with_crash(harness.job(), "before")
    harness.deliver(
        post(2, "a b c d"), post(3, "x", user_id=2, received_at=START + 90 * DAY)
    )
    harness.deliver(post(4, "a b", received_at=START + 400 * DAY))
    assert_rows_equal(
        harness.read(series.USER_SERIES),
        [(1, 1, 1, 1.0), (2, 1, 2, 2.5), (3, 2, 1, 1.0), (4, 1, 3, 2.0)],
    )


def test_user_series_routes_late_post_to_out_of_order_table(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, series.emit_running_medians_by_user)
    harness.deliver(post(5, "a", received_at=START + DAY))
    harness.deliver(post(1, "a b"), post(2, "a b c", user_id=2, received_at=EPOCH))
    assert_rows_equal(
        harness.read(series.USER_SERIES), [(5, 1, 1, 1.0), (2, 2, 1, 3.0)]
    )
    assert_rows_equal(harness.read(series.OUT_OF_ORDER).select("post_id"), [(1,)])


def test_in_order_batch_skips_row_count_and_out_of_order_scan(spark, tmp_path):
    # Synthetic posts from a single user.
    harness = StreamHarness(spark, tmp_path, series.emit_running_medians_by_user)
    harness.deliver(post(1, "a"))
    with scratch_reads(spark) as read_counters:
        harness.deliver(post(2, "a b"))
    assert_rows_equal(
        harness.read(series.USER_SERIES), [(1, 1, 1, 1.0), (2, 1, 2, 1.5)]
    )
    *batch_reads, _, series_end_reads = (counter.value for counter in read_counters)
    # The batch is scanned once each for its users, the series, the histograms and the seen IDs.
    assert (sum(batch_reads), series_end_reads) == (4, 0)


@pytest.mark.parametrize("is_large", [False, True])
def test_user_series_handles_timestamp_ties_nulls_and_duplicate_only_batches(
    spark, tmp_path, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    # Synthetic posts with the same arrival timestamp.
    tied_post = partial(post, received_at=START)
    harness = StreamHarness(spark, tmp_path, series.emit_running_medians_by_user)
    harness.deliver(
        tied_post(1, None), tied_post(2, " "), tied_post(3, "a", user_id=None)
    )
    harness.deliver(tied_post(6, "a"), tied_post(6, "a"))
    harness.deliver(tied_post(6, "a"))
    harness.deliver(
        tied_post(4, "a b c", user_id=2),
        tied_post(5, "a b c"),
        tied_post(6, "a"),
        tied_post(7, "a b"),
    )
    assert_rows_equal(
        harness.read(series.USER_SERIES),
        [(6, 1, 1, 1.0), (7, 1, 2, 1.5), (4, 2, 1, 3.0)],
    )
    assert_rows_equal(harness.read(series.OUT_OF_ORDER), [(5, 1, START, 3)])


def test_medians_are_published_after_every_batch(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, medians.publish_medians_live)
    harness.deliver(post(1, "a"))
    assert_rows_equal(
        harness.read(medians.MEDIANS), [("lang", "en", 1, 1.0), ("all", None, 1, 1.0)]
    )
    harness.deliver(post(1, "a"), post(2, "a b", lang=None))
    assert_rows_equal(
        harness.read(medians.MEDIANS),
        [("lang", "en", 1, 1.0), ("lang", None, 1, 2.0), ("all", None, 2, 1.5)],
    )


@pytest.mark.parametrize("moment", ["before", "after"])
def test_new_word_is_emitted_exactly_once(spark, tmp_path, moment):
    harness = StreamHarness(spark, tmp_path, word_counts.announce_new_words)
    harness.land(post(2, "a b"), post(1, "a"))
    run_with_crash(harness.job(), moment)
    harness.deliver(post(2, "a b"), post(3, "b c"))
    assert_rows_equal(
        harness.read(word_counts.NEW_WORDS).drop("received_at"),
        [("a", 1), ("b", 2), ("c", 3)],
    )


def test_clock_rollback_does_not_emit_duplicate_words(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, word_counts.announce_new_words)
    harness.land(post(1, "a"))
    run_with_crash(harness.job(), "before")
    (offset_log,) = tmp_path.glob("out/**/offsets/0")
    version, metadata_json, offset = offset_log.read_text().split("\n")
    metadata = json.loads(metadata_json)
    metadata["batchTimestampMs"] += 300_000
    offset_log.write_text("\n".join([version, json.dumps(metadata), offset]))
    offset_log.with_name(".0.crc").unlink()
    harness.job().catch_up()
    harness.deliver(post(2, "a b"))
    assert_rows_equal(
        harness.read(word_counts.NEW_WORDS).drop("received_at"), [("a", 1), ("b", 2)]
    )


def test_late_posts_update_hashtag_leaderboard(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, hashtags.rank_hashtags_live, size=1)
    harness.deliver(post(1, "#a #b #b"), post(2, "#a"))
    assert_rows_equal(
        harness.read(hashtags.LEADERBOARD), [(date(2024, 2, 27), 1, "#a", 2)]
    )
    harness.deliver(
        post(2, "#a"),
        *(post(post_id, "#b", received_at=START + 30 * DAY) for post_id in (3, 4)),
    )
    assert_rows_equal(
        harness.read(hashtags.LEADERBOARD), [(date(2024, 2, 27), 1, "#b", 3)]
    )


def test_hourly_counts_include_on_time_posts_and_quarantine_out_of_tolerance_posts(
    spark, tmp_path
):
    def create_post(post_id, posted_at):
        return post(post_id, "a", posted_at=posted_at, received_at=START)

    harness = StreamHarness(spark, tmp_path, word_counts.count_words_hourly)
    harness.deliver(create_post(1, START + HOUR), create_post(2, None))
    harness.deliver(
        create_post(1, START + HOUR), create_post(2, None), create_post(3, START - HOUR)
    )
    harness.deliver(
        create_post(4, START - HOUR), create_post(5, START - HOUR - MICROSECOND)
    )
    assert_rows_equal(
        harness.read(word_counts.HOURLY_COUNTS),
        [(START + HOUR, "a", 1), (START - HOUR, "a", 2)],
    )
    assert_rows_equal(
        harness.read(word_counts.OUT_OF_TOLERANCE_POSTS).select("post_id"), [(2,), (5,)]
    )


def test_non_overlapping_batch_is_materialized_once_and_read_once_per_output(
    spark, tmp_path
):
    # Synthetic posts from a single day.
    first_times, second_times = (
        {"posted_at": ts, "received_at": ts} for ts in (START, START + MICROSECOND)
    )
    harness = StreamHarness(spark, tmp_path, word_counts.count_words_hourly)
    harness.deliver(post(1, "a", **first_times))
    with scratch_reads(spark) as read_counters:
        harness.deliver(post(2, "a b", **second_times), post(3, "b", **second_times))
    assert_rows_equal(
        harness.read(word_counts.HOURLY_COUNTS), [(START, "a", 2), (START, "b", 2)]
    )
    # The three outputs are the counts, the out-of-tolerance posts and the seen IDs.
    assert [counter.value for counter in read_counters] == [3 * 2]


def test_hourly_counts_handle_nulls_empty_batches_and_duplicates_at_batch_boundaries(
    spark, tmp_path
):
    # Synthetic posts that arrive around midnight.
    def create_post(post_id, text, offset_hours):
        return post(
            post_id,
            text,
            user_id=None,
            posted_at=START + 2 * HOUR,
            received_at=START + offset_hours * HOUR,
        )

    harness = StreamHarness(spark, tmp_path, word_counts.count_words_hourly)
    null_timestamp_post = create_post(4, "a", 3) | {"posted_at": None}
    harness.deliver(
        create_post(1, "a a", 2), create_post(1, "a a", 2), create_post(2, None, 2)
    )
    harness.deliver()
    harness.deliver(
        create_post(1, "a a", 2),
        create_post(3, " ", 3),
        null_timestamp_post,
        null_timestamp_post,
    )
    harness.deliver(create_post(5, "a b", 1), create_post(1, "a a", 2))
    assert_rows_equal(
        harness.read(word_counts.HOURLY_COUNTS),
        [(START + 2 * HOUR, "a", 3), (START + 2 * HOUR, "b", 1)],
    )
    assert harness.read(word_counts.OUT_OF_TOLERANCE_POSTS).toArrow().to_pylist() == [
        null_timestamp_post
    ]


@pytest.mark.parametrize(
    ("connect", "table", "posts_counted"),
    [
        (medians.publish_medians_live, medians.MEDIANS, "max(posts)"),
        (medians.track_sliding_medians, medians.WINDOWS, "sum(posts) / 4"),
        (word_counts.count_words_hourly, word_counts.HOURLY_COUNTS, "sum(cnt)"),
        (hashtags.rank_hashtags_live, hashtags.LEADERBOARD, "sum(posts)"),
        (validation.route_posts, validation.CLEAN_POSTS, "count(*)"),
    ],
)
def test_new_post_is_counted_once_regardless_of_lateness(
    spark, tmp_path, connect, table, posts_counted
):
    timestamps = [EPOCH, START, EPOCH, START - 3 * HOUR, EPOCH - DAY]
    posts = [
        post(post_id, "#a", posted_at=ts, received_at=ts)
        for post_id, ts in enumerate(timestamps)
    ]
    harness = StreamHarness(spark, tmp_path, connect)
    harness.deliver(*posts[:2])
    harness.deliver(*posts)
    assert harness.read(table).selectExpr(posts_counted).first()[0] == 5


@pytest.mark.parametrize(
    "connect", [word_counts.count_words_hourly, validation.route_posts]
)
def test_job_with_two_outputs_reads_source_once(spark, tmp_path, connect):
    harness = StreamHarness(spark, tmp_path, connect)
    harness.land(post(1, "a"), post(2, None, posted_at=None))
    with harness.job().running(availableNow=True) as query:
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == 2


def test_valid_posts_are_written_once_and_unchanged(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, validation.route_posts, max_unique_words=2)
    valid_post = post(1, " a\tb a ", lang=None, reply_to_id=7)
    harness.deliver(valid_post, post(2, None))
    harness.deliver(valid_post, post(2, None), post(3, "a b c"), post(4, "\xe9"))
    assert harness.read(validation.CLEAN_POSTS).toArrow().to_pylist() == [valid_post]
    quarantined_df = harness.read(validation.QUARANTINED_POSTS).select(
        "post_id", "status"
    )
    assert_rows_equal(
        quarantined_df, [(2, "blank"), (3, "out_of_range"), (4, "non_ascii")]
    )


def test_batch_cleans_up_scratch_tables(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure("spark.checkpoint.dir", tmp_path / "shared")
    with patch.object(type(spark.range(0)), "checkpoint", side_effect=AssertionError):
        StreamHarness(spark, tmp_path, series.emit_running_medians_by_user).deliver(
            post(1, "a")
        )
        lines = watch_lines(spark, write_files(tmp_path / "files", {"a": b"a"}))
        series.emit_running_medians(lines, str(tmp_path / "series")).catch_up()
    assert os.listdir(tmp_path / "shared/wordtide") == []


def test_stream_fails_when_store_is_behind_checkpoint(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, medians.publish_medians_live)
    stale_job = harness.job()
    harness.deliver(post(1, "a"))
    harness.land(post(2, "b"))
    with pytest.raises(StreamingQueryException, match="lacks batches"):
        stale_job.follow("0 seconds")


def test_running_job_does_not_modify_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    with StreamHarness(spark, tmp_path, medians.publish_medians_live).job().running(
        processingTime="1 hour"
    ):
        assert spark.conf.getAll == original_conf
