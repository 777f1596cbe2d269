"""Tests that running word counts use few scans and are exact across block boundaries. All posts are synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_rows_equal
from tests.disk import scratch_reads
from tests.samples import distinct_words
from wordtide.plans.word_counts import running_word_count
from wordtide.settings import ROWS_PER_BLOCK

POSTS_SCHEMA = "post_id BIGINT, post_text STRING"


def test_materialized_words_are_scanned_only_for_aggregation(spark):
    posts_df = spark.createDataFrame([(i, "a b a") for i in range(2000)], POSTS_SCHEMA)
    with scratch_reads(spark) as read_counters:
        result = running_word_count(posts_df).toArrow()
    counts = {"a": 2, "b": 1}.items()
    assert_rows_equal(
        result,
        [(i, word, cnt, cnt * (i + 1)) for i in range(2000) for word, cnt in counts],
    )
    assert [counter.value for counter in read_counters] == [2 * result.num_rows]


@pytest.mark.parametrize("rows_per_block", [1, 3, 100])
def test_ignores_duplicate_and_blank_posts_and_sorts_null_id_first(
    spark, configure, rows_per_block
):
    configure(ROWS_PER_BLOCK.key, rows_per_block)
    rows = [(7, "a b a"), (None, "a"), (1, None), (2, ""), (3, " \t"), (-4, "b A")]
    assert_rows_equal(
        running_word_count(spark.createDataFrame(rows * 2, POSTS_SCHEMA)),
        [
            (None, "a", 1, 1),
            (7, "a", 2, 3),
            (-4, "A", 1, 1),
            (-4, "b", 1, 1),
            (7, "b", 1, 2),
        ],
    )


@pytest.mark.parametrize("size", [0, 2])
def test_empty_or_blank_feed_returns_no_rows(spark, size):
    assert_rows_equal(
        running_word_count(
            spark.createDataFrame([(1, None), (2, " ")], POSTS_SCHEMA).limit(size)
        ),
        [],
    )


def test_long_posts_and_duplicates_do_not_skew_partitions(spark):
    short_posts = [(i, f"hot a{i % 50} z{i}") for i in range(10_000)]
    long_posts = [(-i, distinct_words(1000)) for i in range(1, 6)]
    result_df = running_word_count(
        spark.createDataFrame(
            short_posts + long_posts + short_posts[:1] * 3000, POSTS_SCHEMA
        )
    )
    partition_ids = result_df.select(
        spark_partition_id().alias("task"), "running_cnt"
    ).toArrow()["task"]
    assert len(partition_ids) == 35_000
    assert (
        max(partition_ids.value_counts().field("counts").to_pylist())
        < 1.25 * 35_000 / 4
    )
