"""Formatting for the word count and running median reports.

A report is a DataFrame with ``line_no`` and ``line`` columns whose partitions are in line order. Executors
write the partitions in parallel, and concatenating the part files in name order gives the full report.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, greatest, length, lit, lpad, rpad

from wordtide.functions.folding import ascii_fold
from wordtide.operators.block_quantiles import VALUE_COUNT
from wordtide.operators.lookup import lookup
from wordtide.operators.ordering import Ordering
from wordtide.operators.running_medians import running_median
from wordtide.operators.running_totals import with_row_number
from wordtide.operators.tokens import column_widths
from wordtide.storage.scratch import checkpoint, materialize

WORD_COUNT = "word_count"
RUNNING_MEDIAN = "running_median"

# Report format: each column is one character wider than its longest value, four spaces separate the word
# and count columns, medians have two decimal places, and lines end with LF.
COLUMN_MARGIN = 1
COLUMN_GAP = "    "
MEDIAN_TYPE = "decimal(18, 2)"
LINE_END = "\n"


def build_word_count_report(
    counts: DataFrame, within: Sequence[str] = (), fold_to_ascii: bool = False
) -> DataFrame:
    """Format ``word`` and ``cnt`` as aligned columns, sorted by word in byte order, with one report per group.

    With ``fold_to_ascii``, ``printed`` holds the word without accents or other non-ASCII characters. Sort
    order and column widths still use the original words, and longer folded forms are never truncated.
    """
    counts = materialize(counts)
    numbered = with_row_number(
        _with_widths(counts, within), Ordering.of(counts, ["word"], within), "line_no"
    )
    padded_word = rpad(
        "printed", greatest(col("word_width") + COLUMN_MARGIN, length("printed")), " "
    )
    padded_count = lpad(
        col("cnt").cast("string"), col("count_width") + COLUMN_MARGIN, " "
    )
    return (
        checkpoint(numbered)
        .withColumn(
            "printed", ascii_fold(col("word")) if fold_to_ascii else col("word")
        )
        .withColumn("line", concat(padded_word, lit(COLUMN_GAP), padded_count))
        .drop("word_width", "count_width")
    )


def build_running_median_report(
    unique_counts: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Format the running median, in ``id`` order, for each materialized row with ``unique_words > 0``."""
    posts = unique_counts.filter("unique_words > 0")
    medians = checkpoint(
        running_median(posts, "unique_words", Ordering.of(posts, ["id"], within))
    )
    line = col("running_median").cast(MEDIAN_TYPE).cast("string")
    return medians.withColumnRenamed(VALUE_COUNT, "line_no").withColumn("line", line)


def write_report(report: DataFrame, location: str) -> DataFrame:
    """Write the report lines as text to a new directory and return the report DataFrame."""
    report.select("line").write.text(location, lineSep=LINE_END)
    return report


def union_reports(
    reports: Mapping[str, DataFrame], within: Sequence[str] = ()
) -> DataFrame:
    """Union several reports into one DataFrame, with each report's name in the ``report`` column."""
    labeled_reports = (
        df.withColumn("report", lit(name)) for name, df in reports.items()
    )
    return reduce(
        DataFrame.unionByName,
        (df.select(*within, "report", "line_no", "line") for df in labeled_reports),
    )


def _with_widths(counts: DataFrame, within: Sequence[str]) -> DataFrame:
    widths = counts.groupBy(*within).agg(*column_widths())
    if within:
        return lookup(counts, widths, within, spread_by=["word"])
    return counts.withColumns(
        {name: lit(width) for name, width in widths.first().asDict().items()}
    )
