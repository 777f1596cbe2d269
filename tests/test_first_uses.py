"""Tests for finding the first post that contains each word."""

from tests.comparing import assert_rows_equal, get_executed_plan
from wordtide.functions.text import words
from wordtide.incremental.arrivals import find_first_occurrences


def test_first_occurrences_follow_arrival_order_without_a_sort(spark):
    # Synthetic posts in arrival order, with boundary timestamps and IDs. Each adds a word and repeats all earlier ones.
    timestamps = [None, -62_135_596_800 * 10**6, -1, 0, 253_402_300_800 * 10**6 - 1]
    ids = [None, -(2**63), 0, 2**63 - 1]
    arrivals = [(timestamp, post_id) for timestamp in timestamps for post_id in ids]
    rows = [
        (*arrival, " ".join(map(str, range(index + 1))))
        for index, arrival in enumerate(arrivals)
    ]
    posts = spark.createDataFrame(
        rows[::-1] * 2, "micros BIGINT, post_id BIGINT, post_text STRING"
    )
    first_seen = find_first_occurrences(
        posts.selectExpr("*", "timestamp_micros(micros) AS received_at"),
        words("post_text"),
        "word",
    )
    actual = first_seen.selectExpr("word", "unix_micros(received_at)", "post_id")
    assert_rows_equal(
        actual, [(str(index), *arrival) for index, arrival in enumerate(arrivals)]
    )
    assert "Sort" not in get_executed_plan(actual)
