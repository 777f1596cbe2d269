"""Batch queries, run with default parameters against the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.tokens import count_unique_words
from wordtide.plans import (
    authors,
    delivery,
    estimates,
    hashtags,
    medians,
    posts,
    series,
    threads,
    validation,
    vocabulary,
    word_counts,
)
from wordtide.sources.tables import read_posts, read_table, repartition_if_needed
from wordtide.storage.scratch import create_scratch_folder
from wordtide.storage.store import Store


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word occurrence, with its post ID."""
    return posts.tokenize_posts(read_posts(spark, data_dir)).withColumnRenamed(
        "post_id", "id"
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word."""
    return word_counts.word_count(read_posts(spark, data_dir))


def word_count_ascii_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words by their original spelling and include the ASCII-folded form."""
    return word_counts.word_count_with_ascii_spelling(read_posts(spark, data_dir))


def word_count_after_ascii_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words after ASCII folding, merging accented and full-width variants."""
    return word_counts.ascii_folded_word_count(read_posts(spark, data_dir))


def content_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, ignoring case and surrounding punctuation and excluding stop words."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return word_counts.content_word_count(read_posts(spark, data_dir), stop_words)


def word_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each bigram."""
    return word_counts.word_pair_count(read_posts(spark, data_dir))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score frequent bigrams by pointwise mutual information (PMI)."""
    return word_counts.word_collocations(read_posts(spark, data_dir))


def word_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's occurrence, post and author counts, and its first and last timestamps."""
    return word_counts.word_reach(read_posts(spark, data_dir))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's cumulative count at every post that contains it."""
    return word_counts.running_word_count(read_posts(spark, data_dir))


def top_words_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 most frequent words per date and language."""
    return word_counts.top_words_by_day(read_posts(spark, data_dir))


def top_hashtags_mentions_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hashtags, mentions and links by frequency, keeping the top 100 of each."""
    return word_counts.top_hashtags_mentions_links(read_posts(spark, data_dir))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 10 words per date by day-over-day growth."""
    return word_counts.trending_words(read_posts(spark, data_dir))


def tracked_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tracked term within its active period."""
    terms = read_table(spark, data_dir, "tracked_terms")
    return word_counts.tracked_term_counts(read_posts(spark, data_dir), terms)


def compare_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word counts between the feed and the archive."""
    archive_tokens = read_table(spark, data_dir, "post_words")
    return word_counts.compare_word_counts(read_posts(spark, data_dir), archive_tokens)


def unique_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and unique words in each post."""
    return medians.unique_words(read_posts(spark, data_dir))


def unique_words_from_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unique words in each archived post from its token rows."""
    archive_tokens = read_table(spark, data_dir, "post_words")
    return count_unique_words(archive_tokens).withColumnRenamed("unique_words", "cnt")


def unique_word_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of unique words per post."""
    return medians.unique_word_histogram(read_posts(spark, data_dir))


def final_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median unique word count across all posts."""
    return medians.final_median(read_posts(spark, data_dir))


def median_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, vocabulary size and median by date and language, with subtotals."""
    return medians.median_rollup(read_posts(spark, data_dir))


def unique_word_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts whose unique word count is an outlier for their language."""
    return medians.unique_word_outliers(read_posts(spark, data_dir))


def running_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running median of unique words per post."""
    return series.running_median(read_posts(spark, data_dir))


def running_median_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the posts where the running median changes."""
    return series.running_median_changes(read_posts(spark, data_dir))


def running_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running quartiles and 99th percentile of unique words per post."""
    return series.running_quantiles(read_posts(spark, data_dir))


def running_median_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running median per language."""
    return series.running_median_by_lang(read_posts(spark, data_dir))


def running_median_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running median per author, ordered by post time."""
    return series.running_median_by_user(read_posts(spark, data_dir))


def running_median_by_conversation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running median per stored conversation, ordered by turn."""
    return series.running_median_by_conversation(
        read_table(spark, data_dir, "conversations")
    )


def running_median_by_reply_thread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct threads from reply links and compute the running median per thread."""
    return threads.running_median_by_reply_thread(read_posts(spark, data_dir))


def running_median_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running median over the lines of stored documents."""
    return series.running_median_document_lines(
        repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")
    )


def running_median_of_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact running median of delivery delay, in arrival order."""
    return delivery.running_median_of_delay(read_posts(spark, data_dir))


def delay_percentiles_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delivery delay percentiles per arrival date."""
    return delivery.delay_percentiles_by_day(read_posts(spark, data_dir))


def moving_median_last_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median unique word count over a sliding window of 500 posts."""
    return series.moving_median_last_posts(read_posts(spark, data_dir))


def moving_median_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median unique word count over the one-hour window ending at each post."""
    return series.moving_median_last_period(read_posts(spark, data_dir))


def non_ascii_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts that contain non-ASCII characters."""
    return validation.non_ascii_records(read_posts(spark, data_dir))


def out_of_range_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts that exceed the strict-mode limit on unique words."""
    return validation.out_of_range_records(read_posts(spark, data_dir))


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of summary statistics for the feed."""
    return vocabulary.corpus_summary(read_posts(spark, data_dir))


def report_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum word and count widths used to format the word count report."""
    return vocabulary.report_widths(read_posts(spark, data_dir))


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative word count and vocabulary size at each post."""
    return vocabulary.vocabulary_growth(read_posts(spark, data_dir))


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by frequency, with the cumulative share of all occurrences at each rank."""
    return vocabulary.word_rank_coverage(read_posts(spark, data_dir))


def keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score words by PageRank over the word adjacency graph."""
    return vocabulary.keyword_rank(read_posts(spark, data_dir))


def median_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's usage and the median unique word count of its posts."""
    return hashtags.median_by_hashtag(read_posts(spark, data_dir))


def hashtag_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashtags that frequently co-occur."""
    return hashtags.hashtag_groups(read_posts(spark, data_dir))


def author_word_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's totals, vocabulary size, median and most frequent word."""
    profiles = read_table(spark, data_dir, "post_authors")
    return authors.author_word_profile(read_posts(spark, data_dir), profiles)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per date and use them to estimate daily and cumulative vocabulary sizes."""
    store = Store(spark, create_scratch_folder(spark, "summaries"))
    estimates.store_daily_vocabulary(store, read_posts(spark, data_dir))
    return estimates.estimate_vocabulary_sizes(store)


def approx_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a fixed-size word frequency sketch and use it to estimate tracked term counts."""
    store = Store(spark, create_scratch_folder(spark, "summaries"))
    estimates.store_word_counters(store, read_posts(spark, data_dir))
    return estimates.estimate_term_counts(
        store, read_table(spark, data_dir, "tracked_terms")
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that account for at least 0.1% of all occurrences, with approximate counts."""
    return estimates.frequent_words(read_posts(spark, data_dir))


def approx_unique_word_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of unique words per post for each language."""
    return estimates.estimate_unique_word_quantiles(read_posts(spark, data_dir))


def approx_running_median_of_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the running median of delivery delay with at most 1% rank error."""
    return delivery.estimated_running_median_of_delay(read_posts(spark, data_dir))
