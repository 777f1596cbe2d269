"""Range-partition an ordered table into blocks that are processed in parallel.

A running aggregate written as a single Spark window puts each group, or the whole table, into one task. This
module instead splits the rows into contiguous blocks of roughly equal size, by group and then by sort key.
Small groups share a block and a hot group spans many. The only state a block needs from preceding blocks is a
small summary of the group that crosses its lower boundary, which ``Ordering.carry`` provides.

``repartitionByRange`` would resample the boundaries on every use. Here they are literals in the query plan, so
a row's block is a pure function of its key and is consistent across the summary, the main pass and task
retries. Boundaries affect only load balancing, never the result.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    get,
    lead,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from wordtide.settings import ROWS_PER_BLOCK, parallelism

BLOCK = "_block"

MIN_BLOCK_ROWS = 500
# Part files have five-digit numbers, so their names sort in block order only up to this many blocks.
MAX_BLOCKS = 100_000
SAMPLED_KEYS_PER_BLOCK = 400
MAX_SAMPLED_KEYS = 2_000_000

# A sampler returns a uniform random sample with approximately the given fraction of a table's rows.
Sampler = Callable[[float], DataFrame]


@dataclass(frozen=True)
class Ordering:
    """An ascending sort order ``by`` non-null columns ``within`` groups. ``cuts`` holds the block start keys."""

    by: tuple[str, ...]
    within: tuple[str, ...]
    key_type: StructType
    cuts: tuple[dict, ...]
    row_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        within: Sequence[str] = (),
        blocks: int | None = None,
        rows_per_block: int | None = None,
        row_count: int | None = None,
        sampler: Sampler | None = None,
    ) -> "Ordering":
        """Compute block boundaries from a bounded sample of the keys in ``df``.

        This eagerly counts and samples ``df``, so pass the cheapest DataFrame that contains the keys. Boundaries
        from a raw table also work for any filtered, deduplicated or enriched version of it. Passing ``row_count``
        skips the count scan, and passing ``sampler`` replaces the sampling scan.
        """
        keys_df = df.select(*within, *by)
        row_count = keys_df.count() if row_count is None else row_count
        sampler = sampler or partial(keys_df.sample, seed=0)
        blocks = min(
            blocks or _choose_block_count(df, row_count, rows_per_block),
            row_count,
            MAX_BLOCKS,
        )
        boundaries = (
            _sample_block_boundaries(sampler, keys_df.columns, row_count, blocks)
            if blocks > 1
            else ()
        )
        return cls(tuple(by), tuple(within), keys_df.schema, boundaries, row_count)

    def renumbered(self, row_number_col: str) -> "Ordering":
        """Return an ordering of the same rows by a 1-based row number column, without sampling."""
        block_size = math.ceil(self.row_count / self.block_count)
        boundaries = tuple(
            {row_number_col: block_size * block_id + 1}
            for block_id in range(1, self.block_count)
        )
        key_type = StructType([StructField(row_number_col, LongType())])
        return Ordering((row_number_col,), (), key_type, boundaries, self.row_count)

    @property
    def keys(self) -> tuple[str, ...]:
        return self.within + self.by

    @property
    def block_count(self) -> int:
        return len(self.cuts) + 1

    def with_block(self, df: DataFrame, block_col: str = BLOCK) -> DataFrame:
        """Add a block ID column, using a binary search over the boundaries unrolled into projections."""
        key, node = struct(*self.keys), col(block_col)
        df = df.withColumn(block_col, lit(0))
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = _array_literal(
                self.cuts[2**level - 1 :: 2 ** (level + 1)], self.key_type
            )
            df = df.withColumn(
                block_col, node * 2 + when(get(pivots, node) <= key, 1).otherwise(0)
            )
        return df

    def distribute(self, blocked_df: DataFrame) -> DataFrame:
        """Repartition so that block *n* is in partition *n*."""
        return blocked_df.repartitionById(self.block_count, BLOCK)

    def slices(self, df: DataFrame) -> list[DataFrame]:
        """Return one DataFrame per block. Range predicates on the first key column are pushed down to the scan."""
        key = struct(*self.keys)
        first_col = self.keys[0]
        boundaries = _array_literal(self.cuts, self.key_type)
        slices = [df]
        for i in range(len(self.cuts)):
            boundary = boundaries[i]
            slices[-1] = slices[-1].filter(
                (col(first_col) <= boundary[first_col]) & (key < boundary)
            )
            slices.append(
                df.filter((col(first_col) >= boundary[first_col]) & (key >= boundary))
            )
        return slices

    def carry(
        self,
        blocked_df: DataFrame,
        value_cols: Sequence[str],
        per: Sequence[str] = (),
        combine: Callable[[Column], Column] = F.sum,
    ) -> DataFrame:
        """Aggregate ``value_cols`` for each block's first group over all preceding blocks.

        Returns the block ID, the group columns, the ``per`` columns and the aggregates. There is at most one row
        for each block and combination of ``per`` values, regardless of the number of input rows and groups.
        """
        if not self.cuts:
            return blocked_df.select(BLOCK, *self.within, *per, *value_cols).limit(0)
        block_id = col(BLOCK)
        # Both columns describe the group that crosses a block's upper boundary, and are null for the last block.
        upper_bound = get(_array_literal(self.cuts, self.key_type), block_id)
        final_block = get(_array_literal(self._final_blocks(), IntegerType()), block_id)

        crosses_boundary = block_id < len(self.cuts)
        for name in self.within:
            crosses_boundary &= col(name).eqNullSafe(upper_bound[name])
        # Filter after aggregating so that Spark can reuse the upstream shuffles for the main pass.
        aggs = (
            combine(when(crosses_boundary, col(name))).alias(name)
            for name in value_cols
        )
        subtotals = (
            blocked_df.groupBy(BLOCK, *per)
            .agg(*aggs, F.max(crosses_boundary).alias("_any"))
            .filter("_any")
        )

        window = Window.partitionBy(final_block, *per).orderBy(BLOCK)
        running_totals = subtotals.select(
            sequence(
                block_id + 1, coalesce(lead(BLOCK).over(window), final_block)
            ).alias("_receivers"),
            *(upper_bound[name].alias(name) for name in self.within),
            *per,
            *(combine(col(name)).over(window).alias(name) for name in value_cols),
        )
        return running_totals.select(
            explode("_receivers").alias(BLOCK), *self.within, *per, *value_cols
        )

    def _final_blocks(self) -> list[int]:
        """Return, for each boundary, the ID of the last block containing that boundary's group."""
        groups = [
            tuple(boundary[name] for name in self.within) for boundary in self.cuts
        ]
        final_blocks = {group: i + 1 for i, group in enumerate(groups)}
        return [final_blocks[group] for group in groups]


def _choose_block_count(
    df: DataFrame, row_count: int, rows_per_block: int | None
) -> int:
    """Round the block count up to a multiple of the core count, without over-partitioning small tables."""
    cores = parallelism(df.sparkSession)
    min_blocks = math.ceil(
        row_count / (rows_per_block or ROWS_PER_BLOCK.get(df.sparkSession))
    )
    return max(
        min_blocks,
        min(math.ceil(min_blocks / cores) * cores, row_count // MIN_BLOCK_ROWS),
    )


def _sample_block_boundaries(
    sampler: Sampler, key_cols: list[str], row_count: int, blocks: int
) -> tuple[dict, ...]:
    sample_size = min(blocks * SAMPLED_KEYS_PER_BLOCK, MAX_SAMPLED_KEYS)
    sample = sampler(min(1.0, sample_size / row_count)).select(*key_cols).toArrow()
    distinct_keys = sample.group_by(key_cols).aggregate([])
    if not distinct_keys.num_rows:
        return ()
    sorted_keys = distinct_keys.sort_by(
        [(name, "ascending") for name in key_cols], null_placement="at_start"
    )
    start_indices = sorted(
        {sorted_keys.num_rows * block_id // blocks for block_id in range(blocks)}
    )
    return tuple(sorted_keys.take(start_indices).to_pylist()[1:])


def _array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal in a single JVM call, regardless of its length."""
    return from_json(
        lit(json.dumps(values, default=str)),
        lit(ArrayType(element_type).simpleString()),
    )
