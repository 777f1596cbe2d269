"""Running totals, row numbers and lagged values without a single-partition window."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag, lit, sequence

from wordtide.operators.ordering import BLOCK, Ordering

_IS_ORIGINAL_ROW = "_own_row"

ROWS_PER_CHUNK = 256


def with_running_totals(
    df: DataFrame,
    ordering: Ordering,
    measures: Mapping[str, Column],
    combine: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """Add a per-group running total for each named measure, including the current row.

    Order keys must be unique within a group. ``combine`` may be any aggregate that can merge its own partial
    results, such as a maximum or a sketch union. The result is range-partitioned by ``ordering``.
    """
    blocked = ordering.with_block(
        df.withColumns({**measures, _IS_ORIGINAL_ROW: lit(True)})
    )
    # Totals from earlier blocks have null order keys, so they sort before their group's rows.
    prefix_totals = ordering.carry(blocked, list(measures), combine=combine)
    cumulative_window = (
        Window.partitionBy(*ordering.within, BLOCK)
        .orderBy(*ordering.by, _IS_ORIGINAL_ROW)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        ordering.distribute(
            blocked.unionByName(prefix_totals, allowMissingColumns=True)
        )
        .withColumns(
            {name: combine(col(name)).over(cumulative_window) for name in measures}
        )
        .filter(_IS_ORIGINAL_ROW)
        .drop(_IS_ORIGINAL_ROW, BLOCK)
    )


def with_row_number(df: DataFrame, ordering: Ordering, output_col: str) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return with_running_totals(df, ordering, {output_col: lit(1).cast("long")})


def with_previous_value(
    df: DataFrame, row_number_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the previous row's ``value_col``. ``row_number_col`` must number all rows consecutively from 1.

    The lag is computed over small chunks, each of which also gets a copy of the previous chunk's last row.
    """
    chunk_id, next_row_chunk_id = (
        expr(f"(`{row_number_col}` - {offset}) DIV {ROWS_PER_CHUNK}")
        for offset in (1, 0)
    )
    return (
        df.withColumn("_stretch", explode(sequence(chunk_id, next_row_chunk_id)))
        .withColumn(
            output_col,
            lag(value_col).over(Window.partitionBy("_stretch").orderBy(row_number_col)),
        )
        .filter(col("_stretch") == chunk_id)
        .drop("_stretch")
    )
