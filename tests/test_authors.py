"""Test author profiles on a feed heavily skewed towards one author."""

from tests.comparing import assert_rows_equal, get_executed_plan
from wordtide.plans import authors
from wordtide.settings import TEXT_BYTES_PER_TASK


def test_partition_sizes_stay_bounded_with_skewed_author(spark, configure):
    configure(TEXT_BYTES_PER_TASK.key, 1000)
    # Synthetic posts, all but one by the same author.
    posts = spark.range(2000).selectExpr(
        "id AS post_id", "least(id, 1) AS user_id", "'a ' || (id + 1000) AS post_text"
    )
    profiles = authors.author_word_profile(
        posts, spark.range(1, 3).selectExpr("id AS user_id", "'x' AS handle")
    )
    expected = [
        (0, None, 1, 2, 2, 2.0, "1000"),
        (1, "x", 1999, 3998, 2000, 2.0, "a"),
        (2, "x", 0, 0, 0, None, None),
    ]
    assert_rows_equal(profiles, expected)
    assert get_executed_plan(profiles).count(", 12), REPARTITION_BY_NUM") == 2
    partition_ids = (
        authors._build_author_histograms(posts)
        .selectExpr("spark_partition_id() AS task")
        .toArrow()["task"]
    )
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < 500
