"""Queries for posts that would fail strict-mode validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    lit,
    regexp_count,
    regexp_extract,
    regexp_instr,
)

from wordtide.functions.rules import (
    MAX_UNIQUE_WORDS,
    OUT_OF_RANGE_MESSAGE,
    is_out_of_range,
)
from wordtide.functions.text import NON_ASCII_PATTERN, is_ascii
from wordtide.plans.posts import count_unique_words_per_post


def non_ascii_records(posts: DataFrame) -> DataFrame:
    """Return posts with characters above U+007F, with their count and the first one's position and code point."""
    pattern = lit(NON_ASCII_PATTERN)
    return (
        posts.filter(~is_ascii("post_text"))
        .select(
            "post_id",
            regexp_count("post_text", pattern).cast("long").alias("non_ascii_chars"),
            regexp_instr("post_text", pattern).cast("long").alias("first_position"),
            F.ascii(regexp_extract("post_text", NON_ASCII_PATTERN, 0))
            .cast("long")
            .alias("first_code_point"),
        )
        .distinct()
    )


def out_of_range_records(posts: DataFrame, limit: int = MAX_UNIQUE_WORDS) -> DataFrame:
    """Return posts with more than ``limit`` unique words, along with the strict-mode error message."""
    message = format_string(OUT_OF_RANGE_MESSAGE, "unique_words", lit(limit))
    return count_unique_words_per_post(
        posts.filter(is_out_of_range("post_text", limit))
    ).withColumn("message", message)
