"""Tests for query plan properties that matter at scale: skew, scans, shuffles and pushdown."""

import re

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, timestamp_seconds

from tests.comparing import assert_rows_equal, get_executed_plan
from wordtide.operators.histograms import add_up
from wordtide.operators.prefilter import prefilter
from wordtide.plans import delivery, queries, series, threads, word_counts
from wordtide.settings import ROWS_PER_BLOCK, WIDE_ROWS_PER_BLOCK
from wordtide.sources.replay import split_into_batches
from wordtide.sources.tables import POST_ARRIVAL_ORDER, read_posts
from wordtide.storage.scratch import materialize


@pytest.fixture(scope="module")
def lopsided_posts(spark):
    """Return skewed posts, two thirds of which share the same author, language, parent, timestamps and text."""

    def skewed_column(hot_expr, other_expr):
        return expr(f"if(id % 3 > 0, {hot_expr}, {other_expr})")

    columns = {
        "post_id": col("id"),
        "user_id": skewed_column(0, "id"),
        "reply_to_id": skewed_column("0L", "NULL"),
        "lang": skewed_column("'en'", "string(id % 7)"),
        "posted_at": timestamp_seconds(skewed_column(6000, "id")),
        "received_at": timestamp_seconds(skewed_column(6000, "2 * id")),
        "post_text": skewed_column("'hot'", "string(id)"),
    }
    return materialize(spark.range(12_000).withColumns(columns).drop("id"))


@pytest.mark.parametrize(
    "plan",
    [
        series.running_median,
        series.running_median_by_lang,
        series.running_median_by_user,
        delivery.running_median_of_delay,
        series.moving_median_last_posts,
        series.moving_median_last_period,
        threads.running_median_by_reply_thread,
        word_counts.running_word_count,
    ],
)
def test_hot_key_is_distributed_across_partitions(lopsided_posts, configure, plan):
    configure(ROWS_PER_BLOCK.key, 1500)
    result = plan(lopsided_posts).withColumn("task", spark_partition_id()).toArrow()
    assert result.num_rows == 12_000
    assert max(result["task"].value_counts().field("counts").to_pylist()) < 2000


@pytest.mark.parametrize(
    "plan",
    [delivery.running_median_of_delay, delivery.estimated_running_median_of_delay],
)
def test_high_cardinality_values_are_scanned_in_small_blocks(spark, configure, plan):
    configure(WIDE_ROWS_PER_BLOCK.key, 500)
    ts_exprs = (
        "timestamp_micros(id) AS posted_at",
        "timestamp_micros(2 * id) AS received_at",
    )
    result_df = plan(
        spark.range(6000).selectExpr("id AS post_id", *ts_exprs)
    ).withColumn("task", spark_partition_id())
    result = result_df.toArrow()
    assert_rows_equal(result.drop_columns("task"), [(i, i, i / 2) for i in range(6000)])
    assert max(result["task"].value_counts().field("counts").to_pylist()) < 700


@pytest.mark.parametrize(
    "query",
    [
        queries.running_median,
        queries.running_quantiles,
        queries.running_median_by_lang,
        queries.running_median_by_user,
        queries.running_median_by_conversation,
        queries.moving_median_last_posts,
    ],
)
def test_plan_scans_and_tokenizes_once_and_avoids_bottlenecks(
    spark, configure, medium_tables, query
):
    configure(ROWS_PER_BLOCK.key, 500)
    plan = get_executed_plan(query(spark, medium_tables))
    assert plan.count("FileScan") == 1
    assert plan.count("regexp_extract_all") == 1
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan
    )


@pytest.mark.parametrize(
    "query", [queries.word_count, queries.word_pair_count, queries.word_reach]
)
def test_inferred_filters_do_not_repeat_tokenization(spark, small_tables, query):
    plan = query(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_final_median_prunes_columns_and_does_not_shuffle_text(spark, small_tables):
    plan = get_executed_plan(queries.final_median(spark, small_tables))
    assert "ReadSchema: struct<post_id:bigint,post_text:string>" in plan
    assert "post_text" not in plan[: plan.rindex("Exchange")]


def test_word_count_does_not_shuffle_text_when_bucketed_by_post_id(spark, small_tables):
    read_posts(spark, small_tables).write.bucketBy(4, "post_id").saveAsTable(
        "bucketed_posts"
    )
    plan = get_executed_plan(word_counts.word_count(spark.table("bucketed_posts")))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["word"]


def test_prefilter_is_pushed_below_state_aggregation(spark):
    state_df = spark.range(1000).selectExpr(
        "id % 100 AS user_id", "id % 7 AS unique_words", "1 AS freq"
    )
    plan = get_executed_plan(
        prefilter(add_up(state_df), spark.range(5).toDF("user_id"), "user_id")
    )
    assert plan.index("Exchange hashpartitioning(user_id") < plan.index(
        "BroadcastHashJoin"
    )


def test_top_words_limit_is_applied_before_shuffle(spark, small_tables):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(queries.top_words_by_day(spark, small_tables)),
    )


def test_batch_time_range_is_pushed_down_to_scan(spark, configure, small_tables):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(
        split_into_batches(read_posts(spark, small_tables), POST_ARRIVAL_ORDER)[1]
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(received_at.*LessThanOrEqual\(received_at",
        plan,
    )
