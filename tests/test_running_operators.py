"""Tests that running totals and medians are independent of block boundaries."""

import random
import statistics
from bisect import bisect_left, bisect_right, insort
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, count, lit

from tests import plain
from tests.comparing import assert_rows_equal, collect_tuples
from wordtide.operators.ordering import Ordering
from wordtide.operators.running_medians import (
    moving_median_over_range,
    moving_median_over_rows,
    running_median,
    running_quantiles,
)
from wordtide.operators.running_totals import with_running_totals
from wordtide.operators.wide_medians import approx_running_median, exact_running_median
from wordtide.settings import ROWS_PER_BLOCK

WIDE_SERIES = {
    "random": lambda rng, i: rng.randrange(-(10**12), 10**12),
    "rising": lambda rng, i: i,
    "falling": lambda rng, i: -i * i,
    "mostly zero": lambda rng, i: rng.choice([0, 0, rng.randrange(-(10**9), 10**9)]),
    "jumping": lambda rng, i: rng.randrange(1000) + 10**9 * (i // 130 % 2),
}


@pytest.fixture(scope="module")
def groups():
    """Map each group key to its ordered (id, value) rows, with a hot key, a null key and many small groups."""
    rng, rows_by_group = random.Random(3), {}
    for row_id in sorted(rng.sample(range(-5000, 5000), 120)):
        group = rng.choice(
            ["hot", "hot", None, "", "\U0001f600", "\uffff", f'"{rng.randrange(15)}\\']
        )
        rows_by_group.setdefault(group, []).append((row_id, rng.randrange(12)))
    return rows_by_group


def create_grouped_df(spark, groups):
    rows = [(group, *row) for group, group_rows in groups.items() for row in group_rows]
    return spark.createDataFrame(rows, "group STRING, id BIGINT, value BIGINT")


def create_series_df(spark, values):
    return spark.createDataFrame(
        list(enumerate(values))[::-1], "id BIGINT, value BIGINT"
    )


def test_running_median_averages_middle_values_for_even_count(spark):
    df = create_series_df(spark, [0, 2, 4, 1, 3, 0, 2])
    result_df = running_median(df, "value", Ordering.of(df, ["id"], blocks=3))
    assert [row.running_median for row in result_df.collect()] == [
        0,
        1,
        2,
        1.5,
        2,
        1.5,
        2,
    ]


@pytest.mark.parametrize("blocks", [1, 7, 120])
def test_running_median_by_group(spark, groups, blocks):
    df = create_grouped_df(spark, groups)
    result_df = running_median(df, "value", Ordering.of(df, ["id"], ["group"], blocks))
    expected = [
        (row_id, median)
        for rows in groups.values()
        for (row_id, _), median in zip(
            rows, plain.running_medians(value for _, value in rows), strict=True
        )
    ]
    assert_rows_equal(result_df.select("id", "running_median"), expected)


@pytest.mark.parametrize("blocks", [1, 7, 120])
def test_running_totals_skip_blocks_emptied_by_filter(spark, groups, blocks):
    df = create_grouped_df(spark, groups)
    ordering = Ordering.of(df, ["id"], ["group"], blocks)
    totals_df = with_running_totals(
        df.filter("value > 7"), ordering, {"total": col("value")}
    )
    filtered_groups = [
        {row_id: value for row_id, value in rows if value > 7}
        for rows in groups.values()
    ]
    expected = [
        row
        for group in filtered_groups
        for row in zip(group, accumulate(group.values()), strict=True)
    ]
    assert_rows_equal(totals_df.select("id", "total"), expected)


def test_running_median_resumes_each_group_from_history(spark, groups):
    df = create_grouped_df(spark, groups)
    history_df = (
        df.filter("id < 0").groupBy("group", "value").agg(count("*").alias("freq"))
    )
    new_df = df.filter("id >= 0")
    incremental_df = running_median(
        new_df, "value", Ordering.of(new_df, ["id"], ["group"], blocks=9), history_df
    )
    full_df = running_median(df, "value", Ordering.of(df, ["id"], ["group"], blocks=1))
    assert_rows_equal(incremental_df, collect_tuples(full_df.filter("id >= 0")))


def test_slices_are_consecutive_and_complete(spark):
    df = spark.range(100).selectExpr("id DIV 40 AS day", "id")
    slices = [
        collect_tuples(slice_df.select("id"))
        for slice_df in Ordering.of(df, ["day", "id"], blocks=4).slices(df)
    ]
    assert slices == [
        [(row_id,) for row_id in range(start, start + 25)]
        for start in range(0, 100, 25)
    ]


@pytest.mark.parametrize("size", [1, 4, 70])
def test_moving_median_over_rows(spark, size):
    values = random.Random(size).choices(range(20), k=150)
    df = create_series_df(spark, values)
    result_df = moving_median_over_rows(
        df, "value", Ordering.of(df, ["id"], blocks=8), size
    )
    expected = [
        (end, float(statistics.median(values[max(0, end + 1 - size) : end + 1])))
        for end in range(150)
    ]
    assert_rows_equal(result_df.select("id", "moving_median"), expected)


def test_moving_median_over_range_includes_all_ties(spark, configure):
    configure(ROWS_PER_BLOCK.key, 40)
    rng = random.Random(4)
    points = [
        (row_id, rng.choice([50, rng.randrange(100)]), rng.randrange(9))
        for row_id in range(150)
    ]
    df = spark.createDataFrame(points, "id BIGINT, at BIGINT, value BIGINT")
    result_df = moving_median_over_range(df, "value", "id", col("at"), width=10)
    windows = {
        row_id: [value for _, ts, value in points if end - 10 < ts <= end]
        for row_id, end, _ in points
    }
    expected = [
        (row_id, len(window), float(statistics.median(window)))
        for row_id, window in windows.items()
    ]
    assert_rows_equal(result_df.select("id", "value_count", "moving_median"), expected)


@pytest.mark.parametrize("shape", WIDE_SERIES)
def test_exact_running_median_with_high_cardinality_values(spark, configure, shape):
    configure(ROWS_PER_BLOCK.key, 50)
    rng = random.Random(5)
    values = [WIDE_SERIES[shape](rng, i) for i in range(601)]
    result_df = exact_running_median(create_series_df(spark, values), "value", ["id"])
    assert [row.running_median for row in result_df.collect()] == plain.running_medians(
        values
    )


@pytest.mark.parametrize("shape", ["random", "rising", "jumping"])
def test_approx_running_median_stays_within_rank_error_bound(spark, configure, shape):
    configure(ROWS_PER_BLOCK.key, 5000)
    rng, sample_size = random.Random(6), 4096
    values = [WIDE_SERIES[shape](rng, i) for i in range(40_000)]
    result_df = approx_running_median(
        create_series_df(spark, values), "value", ["id"], sample_size
    )
    sorted_prefix = []
    four_standard_errors = 4 * 0.5 / sample_size**0.5
    for value, estimate in collect_tuples(result_df.select("value", "running_median")):
        insort(sorted_prefix, value)
        max_tail = max(
            bisect_left(sorted_prefix, estimate),
            len(sorted_prefix) - bisect_right(sorted_prefix, estimate),
        )
        assert max_tail <= (0.5 + four_standard_errors) * len(sorted_prefix)
    assert len(sorted_prefix) == len(values)


def test_rejects_invalid_parameters(spark):
    df = create_series_df(spark, [1])
    ordering = Ordering.of(df, ["id"])
    with pytest.raises(ValueError, match="between 0 and 1"):
        running_quantiles(df, "value", ordering, {"p50": 50})
    with pytest.raises(TypeError, match="whole numbers"):
        running_median(df.withColumn("value", lit(0.5)), "value", ordering)
    with pytest.raises(ValueError, match="positive size"):
        moving_median_over_rows(df, "value", ordering, size=0)
