"""Strict-mode validation rules: a post must be ASCII and stay within the distinct word limit."""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, octet_length, when

from wordtide.functions.text import has_words, is_ascii, unique_word_total

# Maximum distinct words per post in strict mode, and the error message for exceeding it.
MAX_UNIQUE_WORDS = 840
OUT_OF_RANGE_MESSAGE = "Value %d is out of range [0, %d]."
# Error message for a non-ASCII word, formatted with its ASCII-folded form and its count.
NON_ASCII_MESSAGE = "word = %s, count = %d"

OK = "ok"
BLANK = "blank"
NON_ASCII = "non_ascii"
OUT_OF_RANGE = "out_of_range"


def status(text: Column | str, limit: int = MAX_UNIQUE_WORDS) -> Column:
    """Return the first matching validation status: 'blank', 'non_ascii', 'out_of_range' or 'ok'."""
    return (
        when(isnull(text) | ~has_words(text), BLANK)
        .when(~is_ascii(text), NON_ASCII)
        .when(is_out_of_range(text, limit), OUT_OF_RANGE)
        .otherwise(OK)
    )


def is_out_of_range(text: Column | str, limit: int = MAX_UNIQUE_WORDS) -> Column:
    """Return whether the text has more than ``limit`` distinct words.

    Exceeding the limit takes over ``2 * limit`` bytes including separators, so shorter texts skip tokenization.
    """
    return when(
        octet_length(text) > 2 * limit, unique_word_total(text) > limit
    ).otherwise(False)
