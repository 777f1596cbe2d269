"""What a word is, as JVM-side column expressions.

A word is a nonempty run of characters between ASCII white space. Words are compared exactly: case,
punctuation and Unicode form all matter, and a no-break space separates nothing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    contains,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    split,
    when,
)

# On the JVM, \S is anything but space, tab, LF, VT, FF and CR.
WORD_PATTERN = r"\S+"
# A # that opens a word, and the rest of that word. Looking behind only after a # keeps the search fast.
HASHTAG_PATTERN = r"#(?<!\S#)\S+"
ENTITY_PATTERN = r"(?<!\S)(?:[#@]|https?://)\S+"
LINE_END_PATTERN = r"\r\n|\r|\n"
NON_ASCII_PATTERN = r"[^\x00-\x7F]"

WORD_KINDS = ("hashtag", "mention", "link")

# ASCII punctuation and symbols, except the # and @ that mark hashtags and mentions.
OUTER_PUNCTUATION = "!\"$%&'()*+,-./:;<=>?[\\]^_`{|}~"


def words(text: Column | str) -> Column:
    """Return the words of a text, in order and with repeats; null for a null text."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def has_words(text: Column | str) -> Column:
    """Tell whether a text holds a word, without splitting it."""
    return rlike(text, lit(WORD_PATTERN))


def num_words(text: Column | str) -> Column:
    """Count the word occurrences of a text; 0 for a null text."""
    return _size_or_zero(words(text))


def unique_word_total(text: Column | str) -> Column:
    """Count the distinct words of a text; 0 for a null text."""
    return _size_or_zero(array_distinct(words(text)))


def hashtags(text: Column | str) -> Column:
    """Return the words of a text that start with # and have at least one more character."""
    return regexp_extract_all(text, lit(HASHTAG_PATTERN), 0)


def has_hashtags(text: Column | str) -> Column:
    """Tell whether a text holds a hashtag."""
    return contains(text, lit("#")) & rlike(text, lit(HASHTAG_PATTERN))


def marked_words(text: Column | str) -> Column:
    """Return the hashtags, mentions and links of a text, without splitting the rest of it."""
    return regexp_extract_all(text, lit(ENTITY_PATTERN), 0)


def is_hashtag(word: Column) -> Column:
    """Tell whether a word starts with # and has at least one more character."""
    return _has_proper_prefix(word, "#")


def word_kind(word: Column) -> Column:
    """Classify a word as one of the ``WORD_KINDS``; null for an ordinary word."""
    return (
        when(is_hashtag(word), "hashtag")
        .when(_has_proper_prefix(word, "@"), "mention")
        .when(
            _has_proper_prefix(word, "http://") | _has_proper_prefix(word, "https://"),
            "link",
        )
    )


def normalize_word(word: Column | str) -> Column:
    """Strip a word of surrounding punctuation and lower-case it; the result may be empty."""
    return lower(btrim(word, lit(OUTER_PUNCTUATION)))


def adjacent_pairs(items: Column, first: str, second: str) -> Column:
    """Pair each element of a nonempty array with its successor, as structs with the given field names."""
    pair_count = size(items) - 1
    return arrays_zip(
        F.slice(items, 1, pair_count).alias(first),
        F.slice(items, 2, pair_count).alias(second),
    )


def lines(text: Column) -> Column:
    """Split a text at LF, CR and CRLF. A final line end starts no further line; no text, no lines."""
    closed = regexp_replace(text, rf"(?:{LINE_END_PATTERN})\z", "")
    return when(text != "", split(closed, LINE_END_PATTERN))


def is_ascii(text: Column | str) -> Column:
    """Tell whether a text has no code point above U+007F, that is, one byte per character."""
    return octet_length(text) == length(text)


def _has_proper_prefix(word: Column, prefix: str) -> Column:
    return word.startswith(prefix) & (word != prefix)


def _size_or_zero(items: Column) -> Column:
    return coalesce(array_size(items), lit(0)).cast("long")
