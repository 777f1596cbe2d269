"""Detect automated authors (bots) from their word usage statistics."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    avg,
    col,
    count,
    count_if,
    exp,
    get,
    lit,
    log,
    pmod,
    signum,
    size,
    sqrt,
    transform,
    var_pop,
    xxhash64,
)

from wordtide.concurrency import run_concurrently
from wordtide.functions.text import (
    WORD_KINDS,
    has_words,
    marked_words,
    word_kind,
    words,
)
from wordtide.storage.scratch import materialize

# Prior for the standard deviation of an author's log post length. It smooths the estimate for small samples,
# so that an author with a single post does not get zero variance.
PRIOR_SPREAD = 0.5

REGULARIZATION = 0.02
MAX_ITERATIONS = 20


def compute_author_features(posts: DataFrame) -> DataFrame:
    """Return each author's count of non-blank ``posts`` and an array of word usage ``features``.

    The features are the mean and smoothed standard deviation of log post length, the fraction of repeated words,
    and, for links, hashtags and mentions, their fraction of all words and the fraction of posts containing one.
    """
    tokenized_posts = posts.filter(
        col("user_id").isNotNull() & has_words("post_text")
    ).withColumns(
        {
            "word_list": words("post_text"),
            "kinds": transform(marked_words("post_text"), word_kind),
        }
    )
    post_stats = tokenized_posts.select(
        "post_id",
        "user_id",
        size("word_list").alias("words"),
        size(array_distinct("word_list")).alias("unique_words"),
        *(
            (size("kinds") - size(array_remove("kinds", kind))).alias(kind)
            for kind in WORD_KINDS
        ),
    )
    features = array(
        avg(log("unique_words")),
        sqrt(var_pop(log("unique_words")) + PRIOR_SPREAD**2 / count("*")),
        1 - F.sum("unique_words") / F.sum("words"),
        *(F.sum(kind) / F.sum("words") for kind in WORD_KINDS),
        *(avg(signum(kind)) for kind in WORD_KINDS),
    )
    return (
        post_stats.distinct()
        .groupBy("user_id")
        .agg(count("*").alias("posts"), features.alias("features"))
    )


def score_authors(posts: DataFrame, authors: DataFrame, folds: int = 4) -> DataFrame:
    """Estimate the probability that each known author with posts is automated.

    Authors are hashed by ID into ``folds`` folds, each scored by a logistic regression trained on the others.
    Out-of-fold scoring avoids label leakage, so the scores can be evaluated fairly against the labels.
    """
    author_features = compute_author_features(posts).join(
        authors.select("user_id", "is_automated"), "user_id"
    )
    author_features = materialize(
        author_features.withColumn(
            "fold", pmod(xxhash64("user_id"), lit(folds)).cast("int")
        )
    )
    training_sets = (
        author_features.filter(f"is_automated IS NOT NULL AND fold != {fold}")
        for fold in range(folds)
    )
    score_exprs = run_concurrently(
        posts.sparkSession,
        (partial(_fit_score_expression, labelled) for labelled in training_sets),
    )
    return author_features.select(
        "user_id",
        "posts",
        "is_automated",
        get(array(*score_exprs), "fold").alias("score"),
    )


def _fit_score_expression(labelled: DataFrame) -> Column:
    """Fit a model and return its probability expression, or the smoothed base rate if either class is missing."""
    total_count, automated_count = labelled.agg(
        count("*"), count_if("is_automated")
    ).first()
    if automated_count in (0, total_count):
        return lit((automated_count + 1) / (total_count + 2))
    training_data = labelled.select(
        array_to_vector("features").alias("features"),
        col("is_automated").cast("double").alias("label"),
    )
    model = LogisticRegression(
        regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=1e-4
    ).fit(training_data)
    weights = model.coefficients.toArray().tolist()
    logit = sum(
        (weight * col("features")[i] for i, weight in enumerate(weights)),
        model.intercept,
    )
    return 1 / (1 + exp(-logit))
