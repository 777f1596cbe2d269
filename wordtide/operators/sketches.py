"""Sketches of a token table, bounded in size regardless of the vocabulary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

# 2**15 HyperLogLog registers take 32 KiB and give a standard error of 0.6%.
HLL_LOG_REGISTERS = 15

# Per-task sketches are first merged into this many groups, so that no single task merges all of them.
MERGE_GROUPS = 256

# Count-min sketch depth and width. Stored sketches can only be read with the dimensions they were built with.
COUNTER_ROWS = 3
COUNTERS_PER_ROW = 2**18


def build_vocabulary_sketches(tokens: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return each group's exact ``words`` count and a mergeable HyperLogLog ``sketch`` of its distinct words."""
    return tokens.groupBy(*within).agg(
        count("*").alias("words"),
        hll_sketch_agg("word", HLL_LOG_REGISTERS).alias("sketch"),
    )


def find_frequent_words(tokens: DataFrame, one_in: int) -> DataFrame:
    """Return ``word``, ``est_cnt`` and ``total_words`` for words making up at least 1/``one_in`` of all tokens.

    Each task keeps a Misra-Gries sketch of 16 x ``one_in`` counters, whose error is under 25% of that threshold.
    Filtering at 75% of the threshold therefore gives no false negatives and no words below 50% of it.
    """
    num_counters = 16 * one_in
    partial_sketches = tokens.groupBy(
        (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
    ).agg(
        count("*").alias("words"),
        expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch"),
    )
    # Group by a constant so that empty input yields no rows; Spark would fail on an empty sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("words").alias("total_words"),
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    top_words = inline(expr(f"approx_top_k_estimate(sketch, {2 * one_in})")).alias(
        "word", "est_cnt"
    )
    return merged.select(top_words, "total_words").filter(
        col("est_cnt") >= 0.75 * col("total_words") / one_in
    )


def word_counters(tokens: DataFrame) -> DataFrame:
    """Return a count-min sketch (Cormode and Muthukrishnan, 2005) of all words, as ``(cell, cnt)`` rows.

    Sketches of different inputs can be merged by summing ``cnt`` per cell.
    """
    cells = tokens.select(explode(_count_min_cells(col("word"))).alias("cell"))
    return cells.groupBy("cell").agg(count("*").alias("cnt"))


def estimate_counts(sketch: DataFrame, queries: DataFrame, word: str) -> DataFrame:
    """Add ``est_cnt`` for the ``word`` column and the exact ``total_words`` to ``queries``, which must be distinct.

    Counts are never underestimated. The probability of overestimating by 0.01% of the total word count is
    below 1 in 18,000.
    """
    total = sketch.filter(col("cell") < COUNTERS_PER_ROW).agg(
        coalesce(F.sum("cnt"), lit(0))
    )
    return (
        queries.withColumn("cell", explode(_count_min_cells(col(word))))
        .join(sketch, "cell", "left")
        .groupBy(*queries.columns)
        .agg(F.min(coalesce("cnt", lit(0))).alias("est_cnt"))
        .withColumn("total_words", total.scalar())
    )


def _count_min_cells(word: Column) -> Column:
    buckets = (
        pmod(xxhash64(lit(row), word), lit(COUNTERS_PER_ROW))
        for row in range(COUNTER_ROWS)
    )
    return array(
        *(bucket + row * COUNTERS_PER_ROW for row, bucket in enumerate(buckets))
    )
