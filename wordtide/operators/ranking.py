"""Top-N ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_n_per_group(
    df: DataFrame,
    within: Sequence[str],
    score_col: str,
    tie_break_col: str,
    size: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``size`` rows per group, ranked from 1 by ``score_col`` descending, then ``tie_break_col``.

    Spark pushes the row number filter down as a limit before the shuffle, so each task shuffles at most
    ``size`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*within).orderBy(desc(score_col), tie_break_col)
    )
    return (
        df.withColumn(rank_col, row_number)
        .filter(col(rank_col) <= size)
        .withColumn(rank_col, col(rank_col).cast("long"))
    )
