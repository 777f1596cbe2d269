"""Main job that generates one or both reports from post text files or a token table.

Each output is a directory of text part files and is replaced only after the new report is complete.
"""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from wordtide.concurrency import run_concurrently
from wordtide.errors import StorageError
from wordtide.functions.rules import MAX_UNIQUE_WORDS
from wordtide.functions.text import unique_word_total
from wordtide.operators.tokens import count_unique_words, count_words, tokenize
from wordtide.reports.layout import (
    RUNNING_MEDIAN,
    WORD_COUNT,
    build_running_median_report,
    build_word_count_report,
    write_report,
)
from wordtide.reports.strictness import (
    non_ascii_line,
    require_ascii,
    require_unique_words_within_limit,
)
from wordtide.sources.text_files import LINE_ORDER, add_global_line_ids, read_lines
from wordtide.storage.filesystem import SharedPath
from wordtide.storage.publishing import publishing
from wordtide.storage.scratch import materialize

# Default temp view name for the (id, word) rows.
TOKEN_TABLE = "post_tokens"


def write_reports(
    spark: SparkSession,
    source: str,
    word_count_output: str | None = None,
    median_output: str | None = None,
    *,
    strict: bool = False,
    fold_to_ascii: bool = False,
    max_unique_words: int = MAX_UNIQUE_WORDS,
    min_partitions: int | None = None,
) -> dict[str, DataFrame]:
    """Write each report that has an output path and return the DataFrames keyed by report name.

    ``source`` is a file, a directory, a glob pattern or a comma-separated list of these. In ``strict`` mode,
    the job fails on non-ASCII text, and the median report fails on any line with more than
    ``max_unique_words`` unique words. ``fold_to_ascii`` writes each word without accents or other non-ASCII
    characters. ``min_partitions`` is the requested minimum number of input partitions.
    """
    outputs = _resolve_outputs(spark, word_count_output, median_output)
    lines = read_lines(spark, source, min_partitions=min_partitions)

    @cache
    def get_line_stats() -> DataFrame:
        validation_cols = [non_ascii_line()] if strict else []
        return add_global_line_ids(
            lines.select(
                *LINE_ORDER,
                unique_word_total("line").alias("unique_words"),
                *validation_cols,
            )
        )

    def build_word_counts() -> DataFrame:
        return build_word_count_report(
            count_words(tokenize(lines, "line")), fold_to_ascii=fold_to_ascii
        )

    def build_medians() -> DataFrame:
        if strict:
            require_unique_words_within_limit(get_line_stats(), max_unique_words)
        return build_running_median_report(
            get_line_stats().select("id", "unique_words")
        )

    if strict:
        require_ascii(get_line_stats())
    return _publish_reports(
        spark, outputs, {WORD_COUNT: build_word_counts, RUNNING_MEDIAN: build_medians}
    )


def load_token_table(
    spark: SparkSession, source: str, name: str = TOKEN_TABLE
) -> DataFrame:
    """Tokenize text files and register the result as the temp view ``name``, replacing any existing view.

    The view has one ``(id, word)`` row per occurrence. ``id`` is the line number, so blank lines leave gaps.
    The files are read once, eagerly, so later changes to them do not affect the view.
    """
    tokenize(
        add_global_line_ids(read_lines(spark, source)), "line", keep=["id"]
    ).createOrReplaceTempView(name)
    return spark.table(name)


def write_reports_from_tokens(
    tokens: DataFrame,
    word_count_output: str | None = None,
    median_output: str | None = None,
) -> dict[str, DataFrame]:
    """Write each report that has an output path from ``(id, word)`` rows, using the tokens as is."""
    builders = {
        WORD_COUNT: lambda: build_word_count_report(count_words(tokens)),
        RUNNING_MEDIAN: lambda: build_running_median_report(
            materialize(count_unique_words(tokens))
        ),
    }
    spark = tokens.sparkSession
    return _publish_reports(
        spark, _resolve_outputs(spark, word_count_output, median_output), builders
    )


def _resolve_outputs(
    spark: SparkSession, word_count_output: str | None, median_output: str | None
) -> dict[str, str]:
    if not word_count_output and not median_output:
        raise ValueError(
            "Name an output for the word counts, for the running medians, or for both."
        )
    if word_count_output and median_output:
        first_path, second_path = sorted(
            f"{SharedPath(spark, output)}/"
            for output in (word_count_output, median_output)
        )
        if second_path.startswith(first_path):
            raise StorageError(
                "The two reports need different outputs, neither inside the other."
            )
    outputs = {WORD_COUNT: word_count_output, RUNNING_MEDIAN: median_output}
    return {name: output for name, output in outputs.items() if output}


def _publish_reports(
    spark: SparkSession,
    outputs: dict[str, str],
    builders: dict[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    def build_and_publish(name: str) -> DataFrame:
        with publishing(spark, outputs[name]) as staging_dir:
            return write_report(builders[name](), staging_dir)

    reports = run_concurrently(
        spark, (partial(build_and_publish, name) for name in outputs)
    )
    return dict(zip(outputs, reports, strict=True))
