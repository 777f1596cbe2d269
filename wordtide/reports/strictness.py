"""Strict-mode validation: find the words and lines that violate the input rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, struct, when

from wordtide.errors import RuleViolationError
from wordtide.functions.folding import ascii_fold
from wordtide.functions.rules import NON_ASCII_MESSAGE, OUT_OF_RANGE_MESSAGE
from wordtide.functions.text import is_ascii
from wordtide.operators.tokens import tokenize
from wordtide.sources.text_files import LINE_ORDER, add_line_numbers, read_lines
from wordtide.storage.scratch import materialize


def find_non_ascii_words(
    spark: SparkSession,
    source: str,
    *,
    relative_to: str | None = None,
    min_partitions: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return each non-ASCII ``word`` with its ``cnt`` and the ``file_path`` and ``line_no`` of its first occurrence.

    ``message`` is an ASCII-only error message. ``stops_run`` flags the first word in byte order, which is the one
    a strict report run fails on. If ``strict`` is set, this call also raises on that word. See ``read_lines``
    for ``source`` and ``min_partitions``.
    """
    lines = read_lines(spark, source, relative_to, min_partitions)
    words = _aggregate_non_ascii_words(
        add_line_numbers(lines.select(*LINE_ORDER, non_ascii_line()))
    )
    if strict:
        _raise_on_first_violation(words)
    return words


def non_ascii_line() -> Column:
    """Return ``line`` with ASCII-only values set to null, so line numbering does not materialize their text."""
    return when(~is_ascii("line"), col("line")).alias("line")


def require_ascii(numbered_lines: DataFrame) -> None:
    """Raise ``RuleViolationError`` with the word, file and line number if any line contains non-ASCII text."""
    _raise_on_first_violation(_aggregate_non_ascii_words(numbered_lines))


def require_unique_words_within_limit(line_stats: DataFrame, limit: int) -> None:
    """Raise ``RuleViolationError`` for the first line, by ``id``, with more than ``limit`` distinct words."""
    if (
        violation := line_stats.filter(col("unique_words") > limit)
        .orderBy("id")
        .first()
    ):
        message = OUT_OF_RANGE_MESSAGE % (violation.unique_words, limit)
        raise RuleViolationError(
            f"{violation.file_path}, line {violation.line_no}: {message}"
        )


def _aggregate_non_ascii_words(numbered_lines: DataFrame) -> DataFrame:
    occurrences = tokenize(
        numbered_lines, "line", keep=["file_path", "line_no"]
    ).filter(~is_ascii("word"))
    first_occurrence = F.min(struct("file_path", "line_no")).alias("first_use")
    words = materialize(
        occurrences.groupBy("word").agg(count("*").alias("cnt"), first_occurrence)
    )
    message = format_string(NON_ASCII_MESSAGE, ascii_fold(col("word")), "cnt").alias(
        "message"
    )
    is_first_violation = (
        col("word") == lit(words.agg(F.min("word")).first()[0])
    ).alias("stops_run")
    return words.select("word", "cnt", "first_use.*", message, is_first_violation)


def _raise_on_first_violation(words: DataFrame) -> None:
    if violation := words.filter("stops_run").first():
        raise RuleViolationError(
            f"{violation.file_path}, line {violation.line_no}: text is not ASCII: {violation.message}"
        )
