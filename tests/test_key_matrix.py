"""Tests for KeyMatrix aggregations over arrays of keys and the topic model built on them."""

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, collect_tuples
from tests.disk import (
    find_leaked_shuffle_files,
    list_scratch_tables,
    list_shuffle_files,
)
from wordtide.learning.topics import post_topics
from wordtide.operators.key_matrix import ADDRESS_COLUMNS, KeyMatrix
from wordtide.settings import KEYS_PER_BLOCK
from wordtide.storage.scratch import SHUFFLE_CLEANUP_KEY, short_lived_shuffles


def test_sum_by_key_looks_up_the_value_for_every_key_occurrence(spark, configure):
    configure(KEYS_PER_BLOCK.key, 100)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(200).selectExpr("id", "array(-1L, id % 50, -1L, NULL) AS keys")
    matrix = KeyMatrix.of(df, "keys", row_id="id", blocks_per_shard=2)
    assert (matrix.block_count, matrix.shard_count) == (8, 4)
    values = matrix.keys.selectExpr(*ADDRESS_COLUMNS, "coalesce(key, 1000)")
    sums = matrix.sum_by_key(
        values,
        lambda block: [np.bincount(block.codes, block.values[0][block.codes])],
        ["total"],
    )
    expected = [
        (-1, 400, -400.0),
        (None, 200, 200_000.0),
        *((key, 4, 4.0 * key) for key in range(50)),
    ]
    assert_rows_equal(
        matrix.keys.drop("uses").join(sums, ADDRESS_COLUMNS).drop(*ADDRESS_COLUMNS),
        expected,
    )


def test_topic_model_cleans_up_intermediate_files_and_is_independent_of_block_size(
    spark, configure
):
    # Synthetic posts with three words each.
    posts = spark.range(90).selectExpr(
        "id AS post_id", "concat('a', id % 3, ' b', id % 6, ' c', id) AS post_text"
    )
    tables_before = list_scratch_tables(spark)
    shuffle_files_before = list_shuffle_files(spark)
    topics = post_topics(posts, topics=3, iterations=2)
    assert not find_leaked_shuffle_files(spark, shuffle_files_before)
    assert (
        sum(
            "topic_0" in spark.read.parquet(str(table)).columns
            for table in list_scratch_tables(spark) - tables_before
        )
        == 1
    )
    configure(KEYS_PER_BLOCK.key, 40)
    assert_rows_equal(
        post_topics(posts, topics=3, iterations=2), collect_tuples(topics)
    )


@pytest.mark.parametrize("own", [None, "false"])
def test_session_shuffle_cleanup_setting_is_preserved(spark, configure, own):
    if own:
        configure(SHUFFLE_CLEANUP_KEY, own)
    with short_lived_shuffles(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == (own or "true")
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) == own
