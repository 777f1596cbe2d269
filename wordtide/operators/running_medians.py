"""Exact running and moving medians of whole numbers, computed block by block.

Every operator here states its input as events that add values to a multiset or remove them. Each block of
the ordering is seeded with the histogram of all earlier events and then scanned on its own. The seeds take
(blocks x distinct values) rows, which suits values that repeat, such as word counts; for others see
``wordtide.operators.wide_medians``.

Values must not be null. Results gain a ``value_count`` column, the size of the multiset. The median of an
even count is the mean of the middle two.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    LongType,
    StructField,
    StructType,
)

from wordtide.operators.block_quantiles import (
    EMIT,
    VALUE,
    VALUE_COUNT,
    WEIGHT,
    scan_block,
)
from wordtide.operators.histograms import FREQ
from wordtide.operators.ordering import BLOCK, Ordering
from wordtide.operators.running_totals import with_row_number

RUNNING_MEDIAN = {"running_median": 0.5}
MOVING_MEDIAN = {"moving_median": 0.5}

# A seeder takes events with block IDs and returns, per block, weighted values summarizing all earlier blocks.
Seeder = Callable[[DataFrame, Ordering], DataFrame]


def histogram_seeds(blocked: DataFrame, ordering: Ordering) -> DataFrame:
    """Seed each block with the full histogram of all earlier blocks."""
    return ordering.carry(blocked, [WEIGHT], per=[VALUE]).filter(col(WEIGHT) != 0)


def to_add_events(df: DataFrame, value_col: str) -> DataFrame:
    """Convert each row to an event that adds its value and emits an output row."""
    return _to_events(df, col(value_col), lit(1), lit(True))


def scan_events(
    events: DataFrame,
    ordering: Ordering,
    quantiles: Mapping[str, float],
    seeder: Seeder = histogram_seeds,
) -> DataFrame:
    """Apply events in order and return those flagged ``EMIT``, with the named quantiles of their group.

    The result is sorted by ``ordering``, both across and within partitions.
    """
    if not all(0 <= fraction <= 1 for fraction in quantiles.values()):
        raise ValueError(f"Quantiles must lie between 0 and 1: {quantiles}")
    blocked = ordering.with_block(events)
    # Seeds have null order keys, so they sort before their group's events.
    seeds = seeder(blocked, ordering).withColumn(EMIT, lit(False))
    schema = StructType(
        [field for field in events.schema if field.name not in (VALUE, WEIGHT, EMIT)]
        + [StructField(VALUE_COUNT, LongType())]
        + [StructField(name, DoubleType()) for name in quantiles]
    )
    return (
        ordering.distribute(blocked.unionByName(seeds, allowMissingColumns=True))
        .drop(BLOCK)
        .sortWithinPartitions(*ordering.keys, EMIT)
        .mapInArrow(
            partial(scan_block, within=ordering.within, quantiles=quantiles),
            schema.toNullable(),
        )
    )


def running_quantiles(
    df: DataFrame,
    value_col: str,
    ordering: Ordering,
    quantiles: Mapping[str, float],
    history: DataFrame | None = None,
) -> DataFrame:
    """Add the named, linearly interpolated quantiles of ``value_col`` over the current and all preceding rows.

    Order keys must be unique within a group. To resume an earlier series, pass ``history``, the per-group
    histogram of the values that precede ``df``.
    """
    events = to_add_events(df, value_col)
    if history is not None:
        history_events = _to_events(
            history, col(value_col), col(FREQ), lit(False)
        ).drop(value_col, FREQ)
        events = events.unionByName(history_events, allowMissingColumns=True)
    return scan_events(events, ordering, quantiles)


def running_median(
    df: DataFrame, value_col: str, ordering: Ordering, history: DataFrame | None = None
) -> DataFrame:
    """Add ``running_median``, the per-group median of ``value_col`` over the current and all preceding rows."""
    return running_quantiles(df, value_col, ordering, RUNNING_MEDIAN, history)


def running_median_by_step(
    df: DataFrame, value_col: str, ordering: Ordering, freq_col: str | None = None
) -> DataFrame:
    """Return one ``running_median`` per order key, computed after adding all rows with that key.

    Rows are weighted by ``freq_col`` if given, and otherwise count once. Each key's rows are aggregated to a
    histogram before the shuffle, so skewed keys are safe.
    """
    is_query = col("_reads")
    exploded = df.withColumn("_reads", explode(lit([False, True])))
    weight = when(is_query, 0).otherwise(col(freq_col) if freq_col else 1)
    events = _to_events(
        exploded, when(is_query, 0).otherwise(col(value_col)), weight, is_query
    )
    events = events.groupBy(*ordering.keys, VALUE, EMIT).agg(
        F.sum(WEIGHT).alias(WEIGHT)
    )
    return scan_events(events, ordering, RUNNING_MEDIAN)


def moving_median_over_rows(
    df: DataFrame, value_col: str, ordering: Ordering, size: int
) -> DataFrame:
    """Add ``moving_median``, the median of ``value_col`` over the current and ``size - 1`` preceding rows."""
    if size < 1 or ordering.within:
        raise ValueError(
            "A moving median needs a positive size and an ordering without groups."
        )
    row_number = col("_place")
    exploded = with_row_number(df, ordering, "_place").withColumn(
        WEIGHT, explode(lit([1, -1]))
    )
    is_add = col(WEIGHT) == 1
    events = _to_events(exploded, col(value_col), col(WEIGHT), is_add)
    events = events.withColumn(
        "_place", when(is_add, row_number).otherwise(row_number + size)
    )
    return scan_events(events, ordering.renumbered("_place"), MOVING_MEDIAN).drop(
        "_place"
    )


def moving_median_over_range(
    df: DataFrame, value_col: str, id_col: str, position: Column, width: int
) -> DataFrame:
    """Add ``moving_median``, the median of ``value_col`` over all rows in ``(position - width, position]``.

    Each row produces an add event at its position, a query event after all tied rows are added, and a remove
    event ``width`` later. The cost is three events per row, regardless of how many rows share a window or
    position. ``df`` is read several times, so it should be materialized.
    """
    if width < 1:
        raise ValueError("A moving median needs a positive width.")
    exploded = df.withColumn(WEIGHT, explode(lit([1, 0, -1])))
    weight = col(WEIGHT)
    events = _to_events(exploded, col(value_col), weight, weight == 0).withColumns(
        {
            "_place": when(weight < 0, position + width).otherwise(position),
            "_reads": weight == 0,
        }
    )
    ordering = Ordering.of(events, by=["_place", "_reads", id_col])
    return scan_events(events, ordering, MOVING_MEDIAN).drop("_place", "_reads")


def _to_events(df: DataFrame, value: Column, weight: Column, emit: Column) -> DataFrame:
    if not isinstance(df.select(value).schema[0].dataType, IntegralType):
        raise TypeError(
            "Medians are taken of whole numbers; scale other values to a whole unit first."
        )
    return df.withColumns(
        {VALUE: value.cast("long"), WEIGHT: weight.cast("long"), EMIT: emit}
    )
