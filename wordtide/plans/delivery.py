"""Delivery delay from posting to collection. Unlike word counts, delays are high-cardinality and unbounded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from wordtide.functions.times import micros_between, utc_date
from wordtide.operators.lookup import lookup
from wordtide.operators.ordering import Ordering
from wordtide.operators.running_totals import with_row_number
from wordtide.operators.wide_medians import approx_running_median, exact_running_median
from wordtide.sources.tables import POST_ARRIVAL_ORDER
from wordtide.storage.scratch import materialize


def running_median_of_delay(posts: DataFrame) -> DataFrame:
    """Return each post's delivery delay in microseconds and its running median in arrival order."""
    medians = exact_running_median(
        _materialize_delays(posts), "delay_us", POST_ARRIVAL_ORDER
    )
    return medians.select("post_id", "delay_us", "running_median")


def estimated_running_median_of_delay(posts: DataFrame) -> DataFrame:
    """Estimate the running median of delivery delay in arrival order, with a rank error within 1%."""
    medians = approx_running_median(
        _materialize_delays(posts), "delay_us", POST_ARRIVAL_ORDER
    )
    return medians.select(
        "post_id", "delay_us", col("running_median").alias("est_median")
    )


def delay_percentiles_by_day(
    posts: DataFrame, percentiles: Sequence[int] = (50, 90, 99, 100)
) -> DataFrame:
    """Return nearest-rank percentiles of delivery delay for each UTC arrival date.

    The results are exact and show how much lateness the streaming jobs must tolerate.
    """
    delays = _materialize_delays(posts).withColumn(
        "received_date", utc_date("received_at")
    )
    ranked = with_row_number(
        delays, Ordering.of(delays, ["delay_us", "post_id"], ["received_date"]), "place"
    )
    daily_counts = delays.groupBy("received_date").agg(count("*").alias("posts"))

    def build_percentile_agg(percentile: int) -> Column:
        meets_target_rank = col("place") * 100 >= col("posts") * percentile
        return F.min(when(meets_target_rank, col("delay_us"))).alias(
            f"p{percentile}_us"
        )

    joined = lookup(ranked, daily_counts, ["received_date"], spread_by=["post_id"])
    return joined.groupBy("received_date", "posts").agg(
        *map(build_percentile_agg, percentiles)
    )


def _materialize_delays(posts: DataFrame) -> DataFrame:
    delay = micros_between("posted_at", "received_at").alias("delay_us")
    return materialize(
        posts.filter(col("posted_at").isNotNull())
        .select("post_id", "received_at", delay)
        .distinct()
    )
