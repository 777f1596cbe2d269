"""Tokenization into one row per word occurrence, plus word counts and distinct words per record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    get,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    zeroifnull,
)

from wordtide.functions.text import words


def tokenize(
    df: DataFrame, text_col: Column | str, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and ``word`` for each word occurrence. Rows without words are dropped."""
    return df.select(*keep, explode(words(text_col)).alias("word"))


def count_array_elements(
    df: DataFrame, array_col: Column | str, output_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns, each distinct element of a row's array, and ``cnt``, its count in that array.

    Run-length encoding the sorted array costs half as much as grouping exploded rows and does not spill.
    """
    sorted_array = col("_ordered")
    run_index = col("_run")
    run_end = col("_end")
    indices = sequence(lit(0), size(sorted_array))
    run_boundaries = F.filter(
        indices, lambda i: ~get(sorted_array, i).eqNullSafe(get(sorted_array, i - 1))
    )
    run_length = (run_end - get("_edges", run_index - 1)).cast("long")
    return (
        df.select(*keep, sort_array(array_col).alias("_ordered"))
        .withColumn("_edges", run_boundaries)
        .select("*", posexplode_outer("_edges").alias("_run", "_end"))
        .filter(run_index > 0)
        .select(
            *keep,
            get(sorted_array, run_end - 1).alias(output_col),
            run_length.alias("cnt")
        )
    )


def count_words(tokens: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count each word's occurrences as ``cnt``. Map-side aggregation keeps common words cheap to shuffle."""
    return tokens.groupBy(*within, "word").agg(F.count("*").alias("cnt"))


def add_up_counts(counts: DataFrame) -> DataFrame:
    """Sum ``cnt``, grouping by all other columns."""
    return counts.groupBy(*counts.drop("cnt").columns).agg(F.sum("cnt").alias("cnt"))


def keep_max_counts(counts: DataFrame, count: str = "cnt") -> DataFrame:
    """Keep the maximum ``count``, grouping by all other columns. Counts only increase, so this is the latest."""
    return counts.groupBy(*counts.drop(count).columns).agg(F.max(count).alias(count))


def column_widths() -> list[Column]:
    """Return aggregates for the maximum word width in code points and count width in digits, or 0 if empty."""
    return [
        zeroifnull(F.max(length("word"))).cast("long").alias("word_width"),
        zeroifnull(length(F.max("cnt").cast("string")))
        .cast("long")
        .alias("count_width"),
    ]


def count_unique_words(tokens: DataFrame, id_col: str = "id") -> DataFrame:
    """Return ``unique_words`` for each record, regardless of how its tokens are partitioned or ordered."""
    return tokens.groupBy(id_col).agg(count_distinct("word").alias("unique_words"))
