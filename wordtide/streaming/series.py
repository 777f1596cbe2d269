"""Exact running medians over a stream, one per post.

Each batch uses the same block-wise operator as a static table, seeded with the histograms committed by earlier
batches. Unlike per-key streaming state, this distributes a hot key across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros

from wordtide.functions.text import unique_word_total
from wordtide.incremental.arrivals import ARRIVAL_KEY_TYPE, arrival_key
from wordtide.operators.block_quantiles import VALUE_COUNT
from wordtide.operators.histograms import FREQ, add_up, histogram
from wordtide.operators.lookup import lookup
from wordtide.operators.ordering import Ordering
from wordtide.operators.prefilter import prefilter
from wordtide.operators.running_medians import running_median
from wordtide.plans.posts import count_unique_words_per_row
from wordtide.sources.tables import FILE_ARRIVAL_ORDER, POST_ARRIVAL_ORDER
from wordtide.sources.text_files import add_line_numbers_and_landing_time, with_position
from wordtide.storage.scratch import materialize
from wordtide.storage.store import (
    AppendOnlyTable,
    MergeOnReadTable,
    Store,
    SnapshotTable,
)
from wordtide.streaming.feed import with_post_deduplication
from wordtide.streaming.job import StreamJob


def _merge_user_histograms(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "unique_words").agg(
        F.sum(FREQ).alias(FREQ), F.max("latest").alias("latest")
    )


LINE_ARRIVAL_ORDER = (*FILE_ARRIVAL_ORDER, "line_no")
LINE_SERIES = AppendOnlyTable(
    "series", "file_path STRING, line_no BIGINT, running_median DOUBLE"
)
LINE_HISTOGRAM = SnapshotTable("histogram", "unique_words BIGINT, freq BIGINT")

USER_SERIES = AppendOnlyTable(
    "series", "post_id BIGINT, user_id BIGINT, seq_no BIGINT, running_median DOUBLE"
)
USER_HISTOGRAMS = MergeOnReadTable(
    "histograms",
    f"user_id BIGINT, unique_words BIGINT, freq BIGINT, latest {ARRIVAL_KEY_TYPE}",
    _merge_user_histograms,
)
OUT_OF_ORDER = AppendOnlyTable(
    "out_of_order",
    "post_id BIGINT, user_id BIGINT, received_at TIMESTAMP, unique_words BIGINT",
)


def emit_running_medians(
    lines: DataFrame, output: str, landing_log: DataFrame | None = None
) -> StreamJob:
    """Append a running median to ``LINE_SERIES`` for each line in a text file stream, skipping lines without words.

    Within a batch, files are ordered by landing time, then by path. The landing time is the file's modification
    time, unless ``landing_log`` provides a ``landed_at`` for its ``file_path``.
    """

    def update_line_series(
        store: Store, batch: DataFrame
    ) -> dict[SnapshotTable, DataFrame]:
        lengths = (
            with_position(batch)
            .withColumn("unique_words", unique_word_total("line"))
            .drop("line")
        )
        numbered = add_line_numbers_and_landing_time(lengths, landing_log).select(
            *LINE_ARRIVAL_ORDER, "unique_words"
        )
        posts = numbered.filter("unique_words > 0")
        history = store.read(LINE_HISTOGRAM)
        return {
            LINE_SERIES: running_median(
                posts, "unique_words", Ordering.of(posts, LINE_ARRIVAL_ORDER), history
            ),
            LINE_HISTOGRAM: add_up(
                history.unionByName(histogram(posts, "unique_words"))
            ),
        }

    return StreamJob(lines, output, update_line_series)


def emit_running_medians_by_user(posts: DataFrame, output: str) -> StreamJob:
    """Append each user's running median to ``USER_SERIES`` in arrival order. User state never expires.

    Rows are never updated, so a new post that sorts before the end of its user's series goes to ``OUT_OF_ORDER``.
    """
    lengths = count_unique_words_per_row(
        posts.filter(col("user_id").isNotNull()), "user_id", "received_at"
    )
    step = with_post_deduplication(
        _update_user_running_medians,
        row_count=count("*"),
        start_micros=F.min(unix_micros("received_at")),
    )
    return StreamJob(lengths, output, step)


def _update_user_running_medians(
    store: Store, new_posts: DataFrame, row_count: int, start_micros: int | None
) -> dict[SnapshotTable, DataFrame]:
    history = materialize(prefilter(store.read(USER_HISTOGRAMS), new_posts, "user_id"))
    # A new post cannot be out of order if its user's series ends before the batch starts.
    overlapping = history.filter(unix_micros("latest.received_at") >= start_micros)
    latest_per_user = overlapping.groupBy("user_id").agg(
        F.max("latest").alias("latest")
    )
    posts_with_latest = lookup(
        new_posts, latest_per_user, ["user_id"], spread_by=["post_id"], how="left"
    )
    # Null for unmatched posts, so Spark finds out-of-order ones with an inner join, skipped if the lookup is empty.
    is_out_of_order = arrival_key() < col("latest")
    in_order_posts = posts_with_latest.filter(
        col("latest").isNull() | ~is_out_of_order
    ).drop("latest")
    ordering = Ordering.of(
        new_posts, by=POST_ARRIVAL_ORDER, within=["user_id"], row_count=row_count
    )
    series = running_median(
        in_order_posts, "unique_words", ordering, history.drop("latest")
    )
    return {
        USER_SERIES: series.withColumnRenamed(VALUE_COUNT, "seq_no"),
        USER_HISTOGRAMS: _merge_user_histograms(
            in_order_posts.withColumns({FREQ: lit(1), "latest": arrival_key()})
        ),
        OUT_OF_ORDER: posts_with_latest.filter(is_out_of_order),
    }
