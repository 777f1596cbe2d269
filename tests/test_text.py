"""Tests for tokenization, text validation and ASCII folding."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests import plain
from tests.comparing import assert_rows_equal
from tests.samples import EDGE_CASE_TEXTS, distinct_words
from wordtide.functions import rules, text
from wordtide.functions.folding import ascii_fold
from wordtide.operators.tokens import count_array_elements


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    alphabet = "ab#@ \t\n\x0b\x0c\r\x1c\x85\xa0\u2028\u3000\U0001f600"
    return EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(2000)
    ]


def evaluate(spark, expression, values):
    df = spark.createDataFrame([(value,) for value in values], "text STRING")
    return [row[0] for row in df.select(expression(col("text"))).collect()]


def test_words_split_on_ascii_whitespace_only(spark):
    assert evaluate(
        spark, text.words, ["d\x0be\x0cf\x1cg\xa0h", "\t x ", "A a a. a,", ""]
    ) == [
        ["d", "e", "f\x1cg\xa0h"],
        ["x"],
        ["A", "a", "a.", "a,"],
        [],
    ]


@pytest.mark.parametrize(
    ("expression", "brute_force"),
    [(text.words, plain.words), (text.hashtags, plain.hashtags)],
)
def test_tokenization_matches_reference_implementation(
    spark, texts, expression, brute_force
):
    assert [tokens or [] for tokens in evaluate(spark, expression, texts)] == list(
        map(brute_force, texts)
    )


def test_marked_words_require_character_after_prefix(spark):
    cases = ["# ## @ @a a#b \xa0#c http:// https:// xhttp://y\x0bhttps://z http://#"]
    assert evaluate(spark, text.marked_words, cases) == [
        ["##", "@a", "https://z", "http://#"]
    ]


def test_unique_word_total(spark, texts):
    assert evaluate(spark, text.unique_word_total, texts) == list(
        map(plain.unique_words, texts)
    )


def test_lines_end_at_lf_cr_or_crlf_only(spark, texts):
    expected = [
        [line.decode() for line in (value or "").encode().splitlines()]
        for value in texts
    ]
    assert [lines or [] for lines in evaluate(spark, text.lines, texts)] == expected


def test_count_array_elements_counts_occurrences_per_row(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id BIGINT, text STRING")
    expected = [
        (i, *word_count)
        for i, value in enumerate(texts)
        for word_count in Counter(plain.words(value)).items()
    ]
    assert_rows_equal(
        count_array_elements(df, text.words("text"), "word", keep=["id"]), expected
    )


def test_status_reports_first_failed_rule(spark):
    cases = {
        None: "blank",
        " \n": "blank",
        "\xa0": "non_ascii",
        "\x00\x7f": "ok",
        distinct_words(840) + " w0": "ok",
        distinct_words(841): "out_of_range",
        distinct_words(841) + "\xe9": "non_ascii",
    }
    assert evaluate(spark, rules.status, cases) == list(cases.values())


def test_is_out_of_range_detects_shortest_text_over_limit(spark):
    assert evaluate(
        spark, lambda column: rules.is_out_of_range(column, 2), ["a b c", "a b a"]
    ) == [True, False]


def test_ascii_fold_drops_characters_without_ascii_equivalent(spark):
    cases = {
        "caf\xe9 \ufb01n": "cafe fin",
        "cafe\u0301": "cafe",
        "a\xa0b": "a b",
        "\u4e2d": "",
        "A.": "A.",
        None: None,
    }
    assert evaluate(spark, ascii_fold, cases) == list(cases.values())
