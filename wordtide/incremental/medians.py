"""Incremental updates to stored medians, using a histogram to summarize previously loaded posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.errors import OutOfOrderError
from wordtide.incremental.arrivals import (
    ARRIVAL_KEY_TYPE,
    SEEN_POSTS,
    arrival_key,
    sightings,
    materialize_new_posts,
)
from wordtide.operators.block_quantiles import VALUE_COUNT
from wordtide.operators.histograms import FREQ, add_up, histogram, median
from wordtide.operators.ordering import Ordering
from wordtide.operators.running_medians import running_median, running_median_by_step
from wordtide.plans.posts import with_post_date, count_unique_words_per_post
from wordtide.sources.tables import POST_ARRIVAL_ORDER
from wordtide.storage.scratch import checkpoint
from wordtide.storage.store import AppendOnlyTable, Store, SnapshotTable

SERIES = AppendOnlyTable(
    "series", "post_id BIGINT, seq_no BIGINT, running_median DOUBLE"
)
HISTOGRAM = SnapshotTable("histogram", "unique_words BIGINT, freq BIGINT")
SERIES_END = SnapshotTable("series_end", f"latest {ARRIVAL_KEY_TYPE}")

DAILY_MEDIANS = SnapshotTable(
    "daily_medians",
    "post_date DATE, posts BIGINT, day_median DOUBLE, median_to_date DOUBLE",
)
DAILY_HISTOGRAMS = SnapshotTable(
    "daily_histograms", "post_date DATE, unique_words BIGINT, freq BIGINT"
)


def append_running_medians(store: Store, load: DataFrame) -> int:
    """Append running medians for the new posts in ``load``, in arrival order, and return the new post count.

    The series is append-only. If a new post sorts before its end, this raises ``OutOfOrderError`` and commits nothing.
    """
    lengths, _ = materialize_new_posts(
        store, count_unique_words_per_post(load, "received_at")
    )
    if store.version and (
        out_of_order_post := lengths.filter(
            arrival_key() < store.read(SERIES_END).scalar()
        ).first()
    ):
        raise OutOfOrderError(
            f"Post {out_of_order_post.post_id} is new, but arrived before the end of the series in {store.root}."
        )
    ordering = Ordering.of(lengths, POST_ARRIVAL_ORDER)
    if ordering.row_count:
        prior_histogram = store.read(HISTOGRAM)
        series = running_median(lengths, "unique_words", ordering, prior_histogram)
        store.commit(
            {
                SERIES: series.withColumnRenamed(VALUE_COUNT, "seq_no"),
                HISTOGRAM: add_up(
                    prior_histogram.unionByName(histogram(lengths, "unique_words"))
                ),
                SERIES_END: lengths.agg(F.max(arrival_key()).alias("latest")),
                SEEN_POSTS: sightings(lengths),
            }
        )
    return ordering.row_count


def upsert_daily_medians(store: Store, load: DataFrame) -> int:
    """Merge the new posts in ``load`` into the daily medians by UTC post date, and return the new post count.

    Batches may arrive in any order. A late post updates its own date's median and every to-date median from then on.
    """
    lengths, _ = materialize_new_posts(
        store,
        count_unique_words_per_post(with_post_date(load), "received_at", "post_date"),
    )
    if new_post_count := lengths.count():
        batch_histograms = histogram(lengths, "unique_words", within=["post_date"])
        histograms = checkpoint(
            add_up(store.read(DAILY_HISTOGRAMS).unionByName(batch_histograms))
        )
        store.commit(
            {
                DAILY_MEDIANS: _compute_daily_medians(histograms),
                DAILY_HISTOGRAMS: histograms,
                SEEN_POSTS: sightings(lengths),
            }
        )
    return new_post_count


def _compute_daily_medians(histograms: DataFrame) -> DataFrame:
    daily_stats = histograms.groupBy("post_date").agg(
        F.sum(FREQ).alias("posts"), median("unique_words").alias("day_median")
    )
    medians_to_date = running_median_by_step(
        histograms, "unique_words", Ordering.of(histograms, by=["post_date"]), FREQ
    )
    return daily_stats.join(
        medians_to_date.withColumnRenamed("running_median", "median_to_date"),
        "post_date",
    )
