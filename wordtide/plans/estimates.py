"""Approximate queries with known error bounds, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from wordtide.operators import sketches
from wordtide.operators.ordering import Ordering
from wordtide.operators.running_totals import with_running_totals
from wordtide.plans.posts import (
    with_post_date,
    count_unique_words_per_post,
    tokenize_posts,
)
from wordtide.storage.store import Store, SnapshotTable

DAILY_VOCABULARY = SnapshotTable(
    "daily_vocabulary", "post_date DATE, words BIGINT, sketch BINARY"
)
WORD_COUNTERS = SnapshotTable("word_counters", "cell BIGINT, cnt BIGINT")

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def store_daily_vocabulary(store: Store, posts: DataFrame) -> None:
    """Store one HyperLogLog vocabulary sketch of at most 32 KiB per UTC date."""
    daily_sketches = sketches.build_vocabulary_sketches(
        tokenize_posts(with_post_date(posts), "post_date"), within=["post_date"]
    )
    store.commit({DAILY_VOCABULARY: daily_sketches})


def estimate_vocabulary_sizes(store: Store) -> DataFrame:
    """Estimate daily and cumulative distinct word counts using only the stored sketches."""
    daily_sketches = store.read(DAILY_VOCABULARY)
    date_ordering = Ordering.of(daily_sketches, by=["post_date"])
    merged = with_running_totals(
        daily_sketches, date_ordering, {"to_date": col("sketch")}, combine=hll_union_agg
    )
    return merged.select(
        "post_date",
        "words",
        hll_sketch_estimate("sketch").alias("day_vocabulary"),
        hll_sketch_estimate("to_date").alias("vocabulary_to_date"),
    )


def store_word_counters(store: Store, posts: DataFrame) -> None:
    """Store a fixed-size count-min sketch for estimating any word's count later."""
    store.commit({WORD_COUNTERS: sketches.word_counters(tokenize_posts(posts))})


def estimate_term_counts(store: Store, terms: DataFrame) -> DataFrame:
    """Estimate each term's count using only the stored sketch. Counts are never underestimated."""
    return sketches.estimate_counts(
        store.read(WORD_COUNTERS), terms.select("term_id", "term"), word="term"
    )


def frequent_words(posts: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find words that make up at least 1/``one_in`` of all tokens, without counting the whole vocabulary."""
    return sketches.find_frequent_words(tokenize_posts(posts), one_in)


def estimate_unique_word_quantiles(
    posts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of distinct words per post for each language. Estimates are always observed values."""
    fractions = [percentile / 100 for percentile in percentiles]
    lang_quantiles = (
        count_unique_words_per_post(posts, "lang")
        .groupBy("lang")
        .agg(
            count("*").alias("posts"),
            percentile_approx("unique_words", fractions, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
    )
    percentile_pairs = arrays_zip(lit(list(percentiles)).alias("pct"), "estimate")
    return lang_quantiles.select("lang", "posts", inline(percentile_pairs)).select(
        "lang", "pct", "posts", "estimate"
    )
