"""Tests for ML models, against brute-force results where an exact answer exists and ground truth otherwise."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests import plain
from tests.comparing import assert_rows_equal, collect_tuples
from tests.disk import (
    find_leaked_shuffle_files,
    list_scratch_tables,
    list_shuffle_files,
)
from tests.samples import create_arrow_table, distinct_words, post, read_rows
from wordtide.learning import descriptions, hashtag_suggestions, queries, similarity
from wordtide.learning.automation import score_authors
from wordtide.learning.topics import post_topics
from wordtide.settings import KEYS_PER_BLOCK
from wordtide.sources.tables import read_posts, read_table

THEMES = ("sea", "oven", "piano")


@pytest.fixture(scope="module")
def themed_posts(spark):
    """Return synthetic posts where post *n* mixes a stop word with words from theme *n* mod 3."""
    rng = random.Random(9)
    texts = (
        " ".join(f"the {THEMES[n % 3]}{rng.randrange(12)}" for _ in range(8))
        for n in range(600)
    )
    rows = [post(post_id, text) for post_id, text in enumerate(texts)]
    return spark.createDataFrame(
        create_arrow_table(
            "posts", [*rows, *rows[:9], post(600, "unheard-of"), post(601, None)]
        )
    )


def naive_bayes_scores(posts):
    tokenized = [
        (set(plain.hashtags(row["post_text"])), plain.words(row["post_text"]))
        for row in posts
    ]
    tag_counts = Counter(tag for tags, _ in tokenized for tag in tags)
    classes = sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))[:20]
    word_counts = {
        tag: Counter(
            word
            for tags, words in tokenized
            if tag in tags
            for word in words
            if word not in tags
        )
        for tag in classes
    }
    vocabulary = set().union(*word_counts.values())
    example_count = sum(tag_counts[tag] for tag in classes)
    smoothed_totals = {
        tag: word_counts[tag].total() + len(vocabulary) for tag in classes
    }

    def compute_log_score(tag, words):
        likelihoods = (
            (word_counts[tag][word] + 1) / smoothed_totals[tag]
            for word in words
            if word in vocabulary
        )
        return math.log(tag_counts[tag] / example_count) + sum(
            map(math.log, likelihoods)
        )

    return {
        row["post_id"]: {tag: compute_log_score(tag, words) for tag in classes}
        for row, (tags, words) in zip(posts, tokenized, strict=True)
        if not tags and vocabulary.intersection(words)
    }


def test_suggested_hashtags_have_the_highest_naive_bayes_score(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(hashtag_suggestions, "COMMON_WORDS", 12)
    expected = naive_bayes_scores(plain.read_unique_posts(tables))
    actual = collect_tuples(queries.suggest_hashtags(spark, tables))
    assert sorted(post_id for post_id, _, _ in actual) == sorted(expected)
    for post_id, hashtag, log_score in actual:
        best_score = pytest.approx(max(expected[post_id].values()), abs=1e-9)
        assert (log_score, expected[post_id][hashtag]) == (best_score, best_score)


def test_held_out_scores_separate_automated_and_human_authors(spark, medium_tables):
    scores = queries.automated_author_score(spark, medium_tables).toArrow()
    post_counts = Counter(
        row["user_id"]
        for row in plain.read_unique_posts(medium_tables)
        if plain.words(row["post_text"])
    )
    labels = {
        row["user_id"]: row["is_automated"]
        for row in read_rows(medium_tables, "post_authors")
    }
    assert_rows_equal(
        scores.drop_columns("score"),
        [
            (user, post_counts[user], labels[user])
            for user in labels
            if post_counts[user]
        ],
    )
    assert all(0 <= score <= 1 for score in scores["score"].to_pylist())
    automated_scores, human_scores = (
        [row[3] for row in collect_tuples(scores) if row[2] is label]
        for label in (True, False)
    )
    assert (
        np.mean(np.sign(np.subtract.outer(automated_scores, human_scores)) + 1) / 2
        > 0.75
    )


def test_author_score_has_no_label_leakage(spark, odd_tables):
    posts = read_posts(spark, odd_tables)
    authors = read_table(spark, odd_tables, "post_authors")

    def score_with_label(label):
        relabelled = authors.withColumn(
            "is_automated", expr(f"if(user_id = 5, {label}, is_automated)")
        )
        return dict(
            collect_tuples(
                score_authors(posts, relabelled, folds=2).select("user_id", "score")
            )
        )

    scores_if_automated = score_with_label(True)
    scores_if_human = score_with_label(False)
    assert scores_if_automated[5] == pytest.approx(scores_if_human[5])
    assert scores_if_automated != pytest.approx(scores_if_human)


def test_author_scores_default_to_one_half_without_labels(spark, odd_tables):
    authors = read_table(spark, odd_tables, "post_authors").filter(
        "is_automated IS NULL"
    )
    assert {
        row.score
        for row in score_authors(read_posts(spark, odd_tables), authors).collect()
    } == {0.5}


def test_topic_model_recovers_known_themes(themed_posts):
    rows = (
        post_topics(themed_posts, topics=6, leading=5, common_share=0.1)
        .orderBy("post_id")
        .collect()
    )
    assert [row.post_id for row in rows] == list(range(601))
    assert None not in rows.pop()
    matches_theme = [
        all(
            word.startswith(THEMES[row.post_id % 3])
            for word in row.leading_words.split()
        )
        for row in rows
    ]
    assert np.mean(matches_theme) > 0.95


def test_topic_model_recovers_rare_word_theme_in_large_vocabulary(spark):
    rng = random.Random(1)
    rare_words = [f"rare{index}" for index in range(30)]
    texts = [" ".join(rng.sample(rare_words, 8)) for _ in range(40)] + [
        distinct_words(9000)
    ] * 25
    posts = spark.createDataFrame(
        create_arrow_table(
            "posts", [post(*id_and_text) for id_and_text in enumerate(texts)]
        )
    )
    rows = (
        post_topics(posts, topics=3, leading=5, iterations=4, common_share=1)
        .filter("post_id < 40")
        .collect()
    )
    assert {word for row in rows for word in row.leading_words.split()} <= set(
        rare_words
    )


def test_every_post_with_words_gets_a_topic(spark, odd_tables, as_if_large):
    expected = [
        (row["post_id"],)
        for row in plain.read_unique_posts(odd_tables)
        if plain.words(row["post_text"])
    ]
    assignments = post_topics(read_posts(spark, odd_tables), iterations=1).filter(
        "topic BETWEEN 1 AND 20"
    )
    assert_rows_equal(
        assignments.filter("probability BETWEEN 0.05 AND 1").select("post_id"), expected
    )


def test_similar_words_match_term_theme_and_exclude_tracked_terms(spark, themed_posts):
    tracked = ["sea0", "sea1", "oven0", "oven0", "piano3", "unheard-of"]
    terms = spark.createDataFrame(
        list(enumerate(tracked)), "term_id BIGINT, term STRING"
    )
    rows = similarity.similar_words(themed_posts, terms, size=5).collect()
    assert Counter(row.term_id for row in rows) == dict.fromkeys(range(5), 5)
    assert all(row.word[:3] == row.term[:3] and row.word not in tracked for row in rows)


def test_single_occurrence_words_match_on_rare_contexts_in_large_vocabulary(spark):
    texts = ["odd skiff tale", "odd dinghy tale", *[distinct_words(3000)] * 3]
    posts = spark.createDataFrame(
        create_arrow_table(
            "posts", [post(*id_and_text) for id_and_text in enumerate(texts)]
        )
    )
    terms = spark.createDataFrame([(1, "skiff")], "term_id BIGINT, term STRING")
    assert_rows_equal(
        similarity.similar_words(posts, terms, size=1), [(1, "skiff", 1, "dinghy", 1.0)]
    )


def test_similar_words_packs_word_pairs_and_is_independent_of_batch_size(
    spark, configure, monkeypatch
):
    # Synthetic posts in which 60 words form about 3,000 pairs.
    rng = random.Random(4)
    vocabulary = distinct_words(60).split()
    rows = [
        post(post_id, " ".join(rng.choices(vocabulary, k=10))) for post_id in range(200)
    ]
    posts = spark.createDataFrame(create_arrow_table("posts", rows))
    terms = spark.createDataFrame(
        list(enumerate(vocabulary[:20])), "term_id BIGINT, term STRING"
    )
    tables_before = list_scratch_tables(spark)
    shuffle_files_before = list_shuffle_files(spark)
    baseline = similarity.similar_words(posts, terms, size=3)
    assert not find_leaked_shuffle_files(spark, shuffle_files_before)
    assert (
        max(
            spark.read.parquet(str(table)).count()
            for table in list_scratch_tables(spark) - tables_before
        )
        < 300
    )
    configure(KEYS_PER_BLOCK.key, 250)
    monkeypatch.setattr(descriptions, "PAIRS_PER_MERGE", 20)
    monkeypatch.setattr(descriptions, "PRODUCTS_PER_STEP", 50)
    assert_rows_equal(
        similarity.similar_words(posts, terms, size=3), collect_tuples(baseline)
    )


@pytest.mark.parametrize(
    "query",
    [queries.suggest_hashtags, queries.automated_author_score, queries.post_topics],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
