"""Replay a stored table in arrival order to backfill an incremental or streaming job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wordtide.operators.ordering import Ordering


def split_into_batches(
    df: DataFrame, arrival_cols: Sequence[str], loads: int = 3
) -> list[DataFrame]:
    """Split ``df`` into ``loads`` consecutive batches of roughly equal size, or fewer if there are too few rows."""
    return Ordering.of(df, arrival_cols, blocks=loads).slices(df)
