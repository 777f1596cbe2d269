"""Word frequency queries."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    explode,
    inline,
    lit,
    log,
    lower,
    unix_date,
    zeroifnull,
)

from wordtide.functions.folding import ascii_fold
from wordtide.functions.text import (
    adjacent_pairs,
    normalize_word,
    marked_words,
    word_kind,
    words,
)
from wordtide.operators.lookup import lookup
from wordtide.operators.ordering import Ordering
from wordtide.operators.ranking import top_n_per_group
from wordtide.operators.running_totals import with_running_totals
from wordtide.operators.tokens import (
    add_up_counts,
    count_words,
    count_array_elements,
    tokenize,
)
from wordtide.plans.posts import (
    PARTITION_ID,
    with_post_date,
    repartition_and_deduplicate,
    estimate_partition_count,
    sample_word_uses,
    texts,
    tokenize_posts,
    count_words_per_post,
)
from wordtide.storage.scratch import checkpoint, materialize, materialize_and_aggregate


def word_count(posts: DataFrame) -> DataFrame:
    """Return each ``word`` and its occurrence count ``cnt``, including repeats within a post."""
    return count_words(tokenize_posts(posts))


def word_count_with_ascii_spelling(posts: DataFrame) -> DataFrame:
    """Count words and add their ASCII form as ``folded``. Words with the same folded form are not merged."""
    return word_count(posts).select(
        "word", ascii_fold(col("word")).alias("folded"), "cnt"
    )


def ascii_folded_word_count(posts: DataFrame) -> DataFrame:
    """Count words as if the text were ASCII-folded first, merging variant spellings.

    Folding is per character, so it is applied to the vocabulary instead of the full text. Folded words are
    retokenized because folding can produce an empty string or turn a no-break space into a regular space.
    """
    return add_up_counts(
        tokenize(word_count(posts), ascii_fold(col("word")), keep=["cnt"])
    )


def content_word_count(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count words, ignoring case and surrounding punctuation and excluding stop words.

    A stop word applies to posts with the same ``lang``, or to all posts if its ``lang`` is null.
    """
    counts = count_words(tokenize_posts(posts, "lang"), within=["lang"]).withColumn(
        "word", normalize_word("word")
    )
    stop_list = stop_words.select(
        lower("word").alias("stop_word"), col("lang").alias("stop_lang")
    ).distinct()
    lang_matches = col("stop_lang").isNull() | (col("stop_lang") == col("lang"))
    # Spark would push an anti join below the aggregation, normalizing every occurrence instead of each distinct word.
    joined = counts.join(
        stop_list, (col("word") == col("stop_word")) & lang_matches, "left"
    )
    return add_up_counts(
        joined.filter("stop_word IS NULL AND word != ''").select("word", "cnt")
    )


def extract_bigrams(posts: DataFrame) -> DataFrame:
    """Return ``first_word`` and ``second_word`` for each pair of consecutive words in a post."""
    tokenized = texts(posts).select(words("post_text").alias("words"))
    return tokenized.select(
        inline(adjacent_pairs(col("words"), "first_word", "second_word"))
    )


def word_pair_count(posts: DataFrame) -> DataFrame:
    """Count bigrams, including overlapping occurrences."""
    return (
        extract_bigrams(posts)
        .groupBy("first_word", "second_word")
        .agg(count("*").alias("cnt"))
    )


def word_collocations(posts: DataFrame, min_count: int = 5) -> DataFrame:
    """Score bigrams that occur at least ``min_count`` times to identify collocations.

    ``pmi`` (pointwise mutual information) is the log ratio of a bigram's observed count to its expected
    count if the first and second words were independent.
    """
    bigram_counts = materialize(word_pair_count(posts))
    candidates = bigram_counts.filter(col("cnt") >= min_count)
    for word_col in ("first_word", "second_word"):
        marginal_counts = (
            bigram_counts.groupBy(word_col)
            .agg(F.sum("cnt").alias(f"{word_col}_cnt"))
            .filter(col(f"{word_col}_cnt") >= min_count)
        )
        candidates = lookup(
            candidates,
            marginal_counts,
            [word_col],
            spread_by=["first_word", "second_word"],
        )
    expected_count = col("first_word_cnt") * (
        col("second_word_cnt") / bigram_counts.agg(F.sum("cnt")).scalar()
    )
    return candidates.select(
        "first_word",
        "second_word",
        "cnt",
        log(col("cnt") / expected_count).alias("pmi"),
    )


def word_reach(posts: DataFrame) -> DataFrame:
    """Return each word's occurrence, post and author counts, and its first and last timestamps.

    There are almost as many (word, author) pairs as occurrences, so the partition count scales with the
    text size. Pairs are pre-aggregated within each partition to avoid skew from hot (word, author) keys.
    """
    num_partitions = estimate_partition_count(posts)
    post_word_counts = count_array_elements(
        repartition_and_deduplicate(posts, num_partitions),
        words("post_text"),
        "word",
        keep=[PARTITION_ID, "user_id", "posted_at"],
    )
    count_aggs = [F.sum(name).alias(name) for name in ("cnt", "posts")]
    timestamp_aggs = [
        F.min("first_posted_at").alias("first_posted_at"),
        F.max("last_posted_at").alias("last_posted_at"),
    ]
    return (
        post_word_counts.selectExpr(
            "*",
            "1 AS posts",
            "posted_at AS first_posted_at",
            "posted_at AS last_posted_at",
        )
        .groupBy(PARTITION_ID, "word", "user_id")
        .agg(*count_aggs, *timestamp_aggs)
        .repartition(num_partitions, "word", "user_id")
        .groupBy("word", "user_id")
        .agg(*count_aggs, *timestamp_aggs)
        .groupBy("word")
        .agg(*count_aggs, count("user_id").alias("authors"), *timestamp_aggs)
    )


def running_word_count(posts: DataFrame) -> DataFrame:
    """Return ``cnt`` per word and post, with the word's cumulative ``running_cnt`` in ``post_id`` order."""
    post_word_counts, metrics = materialize_and_aggregate(
        count_words_per_post(posts), row_count=count("*")
    )
    sampler = partial(sample_word_uses, posts)
    ordering = Ordering.of(
        post_word_counts,
        by=["post_id"],
        within=["word"],
        row_count=metrics.row_count,
        sampler=sampler,
    )
    return with_running_totals(post_word_counts, ordering, {"running_cnt": col("cnt")})


def top_words_by_day(posts: DataFrame, size: int = 20) -> DataFrame:
    """Rank the ``size`` most frequent words per UTC date and language."""
    group_cols = ["post_date", "lang"]
    counts = count_words(
        tokenize_posts(with_post_date(posts), *group_cols), within=group_cols
    )
    return top_n_per_group(counts, group_cols, "cnt", "word", size, "word_rank").select(
        *group_cols, "word_rank", "word", "cnt"
    )


def top_hashtags_mentions_links(posts: DataFrame, size: int = 100) -> DataFrame:
    """Rank the ``size`` most frequent tokens of each kind, with their share of that kind's occurrences."""
    entities = posts.select(
        "post_id", marked_words("post_text").alias("words")
    ).dropDuplicates(["post_id"])
    counts = count_words(entities.select(explode("words").alias("word")))
    counts = materialize(counts.withColumn("kind", word_kind(col("word"))))
    # Safe to broadcast: one row for each of the three kinds.
    kind_totals = broadcast(counts.groupBy("kind").agg(F.sum("cnt").alias("kind_cnt")))
    return (
        top_n_per_group(counts, ["kind"], "cnt", "word", size, "word_rank")
        .join(kind_totals, "kind")
        .select(
            "kind",
            "word_rank",
            "word",
            "cnt",
            (col("cnt") / col("kind_cnt")).alias("kind_share"),
        )
    )


def trending_words(posts: DataFrame, size: int = 10, smoothing: int = 10) -> DataFrame:
    """Rank each date's words by day-over-day growth in the number of posts containing them.

    ``smoothing`` is added to both days' counts so that a few posts cannot make a rare word trend.
    Dates with no posts on the previous day have no baseline and are omitted.
    """
    word = explode(array_distinct(words("post_text"))).alias("word")
    post_words = texts(with_post_date(posts), "post_date").select("post_date", word)
    daily_counts = post_words.groupBy("post_date", "word").agg(
        count("*").alias("posts")
    )
    previous_day_window = (
        Window.partitionBy("word").orderBy(unix_date("post_date")).rangeBetween(-1, -1)
    )
    daily_growth = daily_counts.withColumn(
        "previous_posts", zeroifnull(F.sum("posts").over(previous_day_window))
    )
    daily_growth = daily_growth.withColumn(
        "growth", (col("posts") + smoothing) / (col("previous_posts") + smoothing)
    )
    top_words = checkpoint(
        top_n_per_group(
            daily_growth, ["post_date"], "growth", "word", size, "word_rank"
        )
    )
    dates_with_baseline = top_words.select(date_add("post_date", 1).alias("post_date"))
    return (
        top_words.filter("growth > 1")
        .join(dates_with_baseline, "post_date", "semi")
        .select("post_date", "word_rank", "word", "posts", "previous_posts", "growth")
    )


def tracked_term_counts(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Count each term's occurrences and posts in ``[active_from, active_until)``. Null means unbounded.

    Posts are deduplicated after matching to avoid shuffling the text.
    """
    timestamped_posts = posts.filter(col("posted_at").isNotNull())
    post_term_counts = count_array_elements(
        timestamped_posts, words("post_text"), "term", keep=["post_id", "posted_at"]
    )
    matches = (
        lookup(post_term_counts, terms, ["term"], spread_by=["post_id"])
        .filter("active_from IS NULL OR active_from <= posted_at")
        .filter("active_until IS NULL OR posted_at < active_until")
        .select("term_id", "post_id", "cnt")
        .distinct()
    )
    counts = matches.groupBy("term_id").agg(
        F.sum("cnt").alias("cnt"), count("*").alias("posts")
    )
    return (
        terms.select("term_id", "term")
        .join(counts, "term_id", "left")
        .fillna(0, ["cnt", "posts"])
    )


def compare_word_counts(posts: DataFrame, archive_tokens: DataFrame) -> DataFrame:
    """Return each word's feed and archive counts, with the ratio of its smoothed relative frequencies.

    Add-one (Laplace) smoothing keeps the ratio finite for words that appear in only one source.
    """
    in_feed = col("in_feed")
    all_tokens = tokenize_posts(posts).select("word", lit(True).alias("in_feed"))
    all_tokens = all_tokens.unionByName(
        archive_tokens.select("word", lit(False).alias("in_feed"))
    )
    counts = materialize(
        all_tokens.groupBy("word").agg(
            count_if(in_feed).alias("feed_cnt"), count_if(~in_feed).alias("archive_cnt")
        )
    )
    feed_smoothed = col("feed_cnt") + 1
    archive_smoothed = col("archive_cnt") + 1
    feed_total, archive_total = counts.agg(
        F.sum(feed_smoothed), F.sum(archive_smoothed)
    ).first()
    return counts.withColumn(
        "rate_ratio",
        (feed_smoothed / lit(feed_total)) / (archive_smoothed / lit(archive_total)),
    )
