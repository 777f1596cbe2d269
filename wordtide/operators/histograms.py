"""Histograms and exact medians computed from them.

A histogram has group columns, a value column and ``freq``. Histograms from separate batches can be merged, so
they serve as the state for all incremental medians. The histogram of distinct words per post is always small:
*d* distinct values require at least *d*(*d*+1)/2 words.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile

FREQ = "freq"


def histogram(
    df: DataFrame, value_col: str, within: Sequence[Column | str] = ()
) -> DataFrame:
    """Count rows by group and value."""
    return df.groupBy(*within, value_col).agg(count("*").alias(FREQ))


def add_up(histograms: DataFrame) -> DataFrame:
    """Merge histograms by summing the frequencies for each group and value."""
    return histograms.groupBy(*histograms.drop(FREQ).columns).agg(
        F.sum(FREQ).alias(FREQ)
    )


def median(value_col: Column | str) -> Column:
    """Aggregate histogram rows to their exact median, averaging the two middle values if the count is even."""
    return percentile(value_col, 0.5, col(FREQ))
