"""Tests that grouping words by author scales partition count, rather than partition size, with the input."""

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from tests.comparing import assert_rows_equal, get_executed_plan
from wordtide.plans.word_counts import word_reach
from wordtide.settings import TEXT_BYTES_PER_TASK


@pytest.mark.parametrize(("size", "tasks"), [(1200, 12), (2400, 24)])
def test_word_reach_scales_partition_count_with_text_size(
    spark, configure, size, tasks
):
    configure(TEXT_BYTES_PER_TASK.key, 500)
    # Synthetic posts. Each appears twice and has one of two authors or a null author.
    posts = spark.range(size).selectExpr(
        "id DIV 2 AS post_id", "nullif(id DIV 2 % 3, 0) AS user_id"
    )
    reach = word_reach(
        posts.withColumns(
            {"post_text": lit("a b a"), "posted_at": timestamp_seconds("post_id")}
        )
    )
    actual = reach.selectExpr(
        "word",
        "cnt",
        "posts",
        "authors",
        "bigint(first_posted_at)",
        "bigint(last_posted_at)",
    )
    assert_rows_equal(
        actual,
        [
            (word, cnt, size // 2, 2, 0, size // 2 - 1)
            for word, cnt in [("a", size), ("b", size // 2)]
        ],
    )
    assert get_executed_plan(reach).count(f", {tasks}), REPARTITION_BY_NUM") == 2
