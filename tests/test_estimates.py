"""Tests that approximate queries stay within their stated error bounds of the exact results."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests import plain
from tests.comparing import assert_rows_equal, collect_tuples
from tests.samples import read_rows
from wordtide.operators import sketches
from wordtide.plans import queries


@pytest.fixture(params=["medium_tables", "odd_tables", "empty_tables"])
def tables(request):
    """Provide each test dataset. The medium dataset's vocabulary exceeds the capacity of the sketches."""
    return request.getfixturevalue(request.param)


def test_vocabulary_sizes_are_within_five_percent(spark, tables):
    words_by_date = defaultdict(list)
    for post in plain.read_unique_posts(tables):
        if post["posted_at"] and plain.words(post["post_text"]):
            words_by_date[post["posted_at"].date()] += plain.words(post["post_text"])
    expected, seen_words = [], set()
    for date, words in sorted(words_by_date.items()):
        seen_words |= set(words)
        sizes = (
            pytest.approx(len(vocabulary), rel=0.05, abs=2)
            for vocabulary in (set(words), seen_words)
        )
        expected.append((date, len(words), *sizes))
    assert (
        sorted(collect_tuples(queries.approx_vocabulary_size(spark, tables)))
        == expected
    )


def test_frequent_words_include_heavy_hitters_and_exclude_rare_words(spark, tables):
    counts = plain.word_counts(plain.read_post_texts(tables))
    total = counts.total()
    actual = collect_tuples(queries.approx_frequent_words(spark, tables))
    assert {word for word, _, _ in actual} >= {
        word for word in counts if counts[word] >= total / 1000
    }
    for word, estimate, total_words in actual:
        assert total_words == total
        assert counts[word] >= total / 2000 >= abs(estimate - counts[word])


def test_word_at_frequency_threshold_is_found_in_high_cardinality_input(spark):
    tokens = spark.range(200_000).selectExpr(
        "if(id % 100 = 0, 'just-enough', string(id)) AS word"
    )
    assert collect_tuples(sketches.find_frequent_words(tokens, one_in=100)) == [
        ("just-enough", pytest.approx(2000, abs=1000), 200_000)
    ]


def test_term_counts_never_underestimate_and_stay_within_error_bound(spark, tables):
    counts = plain.word_counts(plain.read_post_texts(tables))
    actual = queries.approx_term_counts(spark, tables).toArrow()
    expected_terms = [
        (row["term_id"], row["term"], counts.total())
        for row in read_rows(tables, "tracked_terms")
    ]
    assert_rows_equal(actual.drop_columns("est_cnt"), expected_terms)
    for _, term, estimate, total in collect_tuples(actual):
        assert 0 <= estimate - counts[term] <= np.ceil(total / 10_000)


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    lengths_by_lang = defaultdict(list)
    for post in plain.read_unique_posts(tables):
        if length := plain.unique_words(post["post_text"]):
            lengths_by_lang[post["lang"]].append(length)
    actual = queries.approx_unique_word_quantiles(spark, tables).toArrow()
    expected_groups = [
        (lang, pct, len(lengths))
        for lang, lengths in lengths_by_lang.items()
        for pct in (50, 90, 99)
    ]
    assert_rows_equal(actual.drop_columns("estimate"), expected_groups)
    for lang, pct, _, estimate in collect_tuples(actual):
        lengths = np.array(lengths_by_lang[lang])
        assert estimate in lengths
        assert 100 * np.mean(lengths < estimate) <= pct + 0.5
        assert 100 * np.mean(lengths <= estimate) >= pct - 0.5


def test_running_median_of_delay_rank_error_is_within_one_percent(spark, tables):
    posts = [post for post in plain.read_unique_posts(tables) if post["posted_at"]]
    delays = np.array(
        [
            (post["received_at"] - post["posted_at"]) // timedelta(microseconds=1)
            for post in posts
        ]
    )
    actual = {
        post_id: rest
        for post_id, *rest in collect_tuples(
            queries.approx_running_median_of_delay(spark, tables)
        )
    }
    assert len(actual) == len(posts)
    for count, post in enumerate(posts, start=1):
        delay, estimate = actual[post["post_id"]]
        assert delay == delays[count - 1]
        assert (
            max(np.mean(delays[:count] < estimate), np.mean(delays[:count] > estimate))
            <= 0.51
        )
