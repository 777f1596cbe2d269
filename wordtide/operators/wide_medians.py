"""Running medians of whole numbers that hardly repeat, such as durations in microseconds.

A histogram of such values is as large as the table, so it cannot be handed to every block. The exact
operator hands over only the values that can still become the median; the approximate one, a sample.
Both read ``rows`` several times, so it should be stored, and need unique, non-null order keys.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from wordtide.operators.block_quantiles import VALUE, WEIGHT
from wordtide.operators.lookup import lookup
from wordtide.operators.ordering import BLOCK, Ordering
from wordtide.operators.running_medians import (
    RUNNING_MEDIAN,
    to_add_events,
    scan_events,
)
from wordtide.settings import ROWS_PER_BLOCK, WIDE_ROWS_PER_BLOCK
from wordtide.storage.scratch import checkpoint

BUCKETS_PER_BLOCK = 8
SMALLEST, LARGEST = -(2**63), 2**63 - 1

# By the Dvoretzky-Kiefer-Wolfowitz bound, a block's rank error exceeds 1% with probability ~1e-11 at this size.
SEEDS_PER_BLOCK = 2**17


def exact_running_median(
    df: DataFrame, value_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add the exact ``running_median`` of ``value_col``, shuffling O(rows) seeds in total."""
    return scan_events(
        to_add_events(df, value_col),
        _build_small_block_ordering(df, order_by),
        RUNNING_MEDIAN,
        _build_exact_seeds,
    )


def approx_running_median(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[str],
    seeds_per_block: int = SEEDS_PER_BLOCK,
) -> DataFrame:
    """Add an approximate ``running_median`` of ``value_col`` in a single shuffle.

    The estimate's rank has a standard error of at most ``0.5 / sqrt(seeds_per_block)`` of the rows so far.
    Blocks with fewer than ``seeds_per_block`` preceding rows receive all of them, so the earliest results are exact.
    """
    seeder = partial(_build_sampled_seeds, size=seeds_per_block)
    return scan_events(
        to_add_events(df, value_col),
        _build_small_block_ordering(df, order_by),
        RUNNING_MEDIAN,
        seeder,
    )


def _build_small_block_ordering(df: DataFrame, order_by: Sequence[str]) -> Ordering:
    """Build an ordering with small blocks, since a task holds all distinct block and seed values in memory.

    Blocks grow only at billions of rows, so that the (block, bucket) counts never outnumber the input rows.
    """
    spark = df.sparkSession
    block_size = max(
        WIDE_ROWS_PER_BLOCK.get(spark), math.isqrt(df.count() * BUCKETS_PER_BLOCK)
    )
    return Ordering.of(
        df, order_by, rows_per_block=min(block_size, ROWS_PER_BLOCK.get(spark))
    )


def _build_exact_seeds(blocked: DataFrame, ordering: Ordering) -> DataFrame:
    """Seed each block with median candidates from earlier blocks, plus two weighted sentinels for the tails.

    A block of *m* rows shifts the median by at most *m*/2 ranks in either direction, so only the count of earlier
    values outside that range matters. Equi-depth value buckets locate the candidates. A very common value spans
    several buckets, because the order key breaks ties.
    """
    bucket_ordering = Ordering.of(
        blocked, [VALUE, *ordering.by], blocks=ordering.block_count * BUCKETS_PER_BLOCK
    )
    bucketed = bucket_ordering.with_block(blocked, "_bucket")
    block_sizes = blocked.groupBy(BLOCK).agg(count("*").alias("_own_rows"))

    block_window = Window.partitionBy(BLOCK)
    max_tail_weight = (F.sum(WEIGHT).over(block_window) - col("_own_rows")) / 2 - 1
    sentinel = when(
        F.sum(WEIGHT).over(block_window.orderBy("_bucket")) <= max_tail_weight, SMALLEST
    ).when(
        F.sum(WEIGHT).over(block_window.orderBy(desc("_bucket"))) <= max_tail_weight,
        LARGEST,
    )
    prior_counts = ordering.carry(bucketed, [WEIGHT], per=["_bucket"])
    prior_counts = checkpoint(
        prior_counts.join(block_sizes, BLOCK).withColumn(VALUE, sentinel)
    )

    tail_seeds = (
        prior_counts.filter(col(VALUE).isNotNull())
        .groupBy(BLOCK, VALUE)
        .agg(F.sum(WEIGHT).alias(WEIGHT))
    )
    candidate_buckets = prior_counts.filter(col(VALUE).isNull()).select(
        "_bucket", col(BLOCK).alias("_target")
    )
    candidates = lookup(
        bucketed, candidate_buckets, ["_bucket"], spread_by=ordering.by
    ).filter(col(BLOCK) < col("_target"))
    return tail_seeds.unionByName(
        candidates.select(col("_target").alias(BLOCK), VALUE, WEIGHT)
    )


def _build_sampled_seeds(
    blocked: DataFrame, ordering: Ordering, size: int
) -> DataFrame:
    """Seed each block with a weighted uniform sample of all earlier blocks.

    Each row's key is hashed to a uniform value in (0, 1]. The row seeds a later block, with weight stride, if
    that value is at most 1 / stride. The stride grows with the number of rows preceding that block.
    """
    stride_per_block = max(ordering.row_count, 1) / ordering.block_count / size
    uniform_hash = (shiftrightunsigned(xxhash64(*ordering.by), 11) + 1) / 2.0**53
    last_target_block = least(
        (1 / uniform_hash + 1) / stride_per_block, lit(ordering.block_count - 1)
    ).cast("int")
    target_blocks = when(
        col(BLOCK) < last_target_block, sequence(col(BLOCK) + 1, last_target_block)
    )
    return (
        blocked.select(
            explode(target_blocks).alias(BLOCK), VALUE, uniform_hash.alias("_draw")
        )
        .withColumn(WEIGHT, greatest(floor(col(BLOCK) * stride_per_block), lit(1)))
        .filter(col("_draw") * col(WEIGHT) <= 1)
        .drop("_draw")
    )
