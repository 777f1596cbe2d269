"""Fit Zipf's law, which relates word frequency to rank."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
)

from wordtide.operators.tokens import count_words
from wordtide.plans.posts import tokenize_posts
from wordtide.settings import parallelism

RANKS_PER_RUN = 50_000


def word_frequency_law_fit(posts: DataFrame) -> DataFrame:
    """Regress ln(count) on ln(rank) by least squares for each language whose word counts are not all equal.

    Tied words get consecutive ranks, so the vocabulary does not need sorting. Only the number of words with each
    count is required, and *n* tokens produce fewer than sqrt(2 *n*) distinct counts.
    """
    count_histogram = (
        count_words(tokenize_posts(posts, "lang"), within=["lang"])
        .groupBy("lang", "cnt")
        .count()
    )
    ranked = count_histogram.withColumn(
        "last", F.sum("count").over(Window.partitionBy("lang").orderBy(desc("cnt")))
    )
    # Most words occur once, so split each range of tied ranks into chunks and repartition to avoid skew.
    chunk_starts = sequence(col("last") - col("count") + 1, "last", lit(RANKS_PER_RUN))
    chunks = ranked.withColumn("start", explode(chunk_starts)).repartition(
        parallelism(posts.sparkSession), "start"
    )
    ranks = sequence("start", least("last", col("start") + (RANKS_PER_RUN - 1)))
    regression_cols = (log("cnt"), log("rank"))
    fits = (
        chunks.select("lang", "cnt", explode(ranks).alias("rank"))
        .groupBy("lang")
        .agg(
            count("*").alias("vocabulary"),
            regr_slope(*regression_cols).alias("slope"),
            regr_intercept(*regression_cols).alias("intercept"),
            regr_r2(*regression_cols).alias("r_squared"),
            (F.min("cnt") < F.max("cnt")).alias("counts_differ"),
        )
    )
    return fits.filter("counts_differ").drop("counts_differ")
