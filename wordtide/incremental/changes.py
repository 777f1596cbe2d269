"""Apply change data capture (CDC) events for edited and deleted posts to stored results.

A delete is permanent. Otherwise the latest edit by ``changed_at``, then ``change_id``, determines the text, even
if that text is null. Other event types and events for unknown posts are ignored. The result is unaffected by
out-of-order or duplicate events. Each batch of events writes only the counts, lengths and medians that it
changes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, max_by, struct, when

from wordtide.errors import StorageError
from wordtide.functions.text import unique_word_total
from wordtide.operators.histograms import FREQ, add_up, histogram
from wordtide.operators.ordering import Ordering
from wordtide.operators.prefilter import prefilter
from wordtide.operators.running_medians import running_median
from wordtide.operators.tokens import add_up_counts, tokenize
from wordtide.plans.word_counts import word_count
from wordtide.storage.scratch import materialize
from wordtide.storage.store import (
    AppendOnlyTable,
    MergeOnReadTable,
    Store,
    SnapshotTable,
)

# For each post, the event with the highest precedence applies. The original text has null precedence.
PRECEDENCE_TYPE = "STRUCT<deleted: BOOLEAN, changed_at: TIMESTAMP, change_id: BIGINT>"


def _sum_count_deltas(changes: DataFrame) -> DataFrame:
    return add_up_counts(changes).filter("cnt != 0")


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    value_cols = rows.drop("post_id", "version").columns
    latest_values = (max_by(name, "version").alias(name) for name in value_cols)
    return rows.groupBy("post_id").agg(
        F.max("version").alias("version"), *latest_values
    )


def _drop_null_medians(series: DataFrame) -> DataFrame:
    return series.filter("running_median IS NOT NULL").drop("version")


WORD_COUNTS = MergeOnReadTable(
    "word_counts", "word STRING, cnt BIGINT", _sum_count_deltas
)
REVISIONS = AppendOnlyTable(
    "revisions", f"post_id BIGINT, precedence {PRECEDENCE_TYPE}, text STRING"
)

# A row supersedes rows for the same post from earlier store versions. A null median is a tombstone.
_VERSIONED_KEY_SCHEMA = "post_id BIGINT, version INT"
SERIES = MergeOnReadTable(
    "series",
    f"{_VERSIONED_KEY_SCHEMA}, running_median DOUBLE",
    _get_latest_versions,
    _drop_null_medians,
)
LENGTHS = MergeOnReadTable(
    "lengths",
    f"{_VERSIONED_KEY_SCHEMA}, precedence {PRECEDENCE_TYPE}, unique_words BIGINT",
    _get_latest_versions,
)
HISTOGRAM = SnapshotTable("histogram", "unique_words BIGINT, freq BIGINT")


def initialize_word_counts(store: Store, posts: DataFrame) -> None:
    """Write the word counts of the original posts, unless the store is already initialized."""
    if not store.version:
        store.commit({WORD_COUNTS: word_count(posts)})


def revise_word_counts(
    store: Store, posts: DataFrame, change_events: DataFrame
) -> None:
    """Update the stored counts by subtracting the changed posts' old words and adding their new words.

    ``posts`` supplies the original texts. Only the texts of changed posts are shuffled and tokenized.
    """
    _require_initialized(store)
    incoming = materialize(_deduplicate_revisions(_extract_revisions(change_events)))
    applied = _deduplicate_revisions(
        prefilter(store.read(REVISIONS), incoming, "post_id")
    )
    original_posts = (
        prefilter(posts, incoming, "post_id")
        .select("post_id", "post_text")
        .dropDuplicates(["post_id"])
    )
    old_text = when(isnull("applied"), col("post_text")).otherwise(col("applied_text"))
    changed_posts = materialize(
        incoming.join(original_posts, "post_id")
        .join(
            applied.withColumnsRenamed(
                {"precedence": "applied", "text": "applied_text"}
            ),
            "post_id",
            "left",
        )
        .filter(_supersedes(col("precedence"), col("applied")))
        .select("post_id", "precedence", "text", old_text.alias("former_text"))
    )
    if changed_posts.isEmpty():
        return
    increments = tokenize(changed_posts, "text", keep=[lit(1).alias("cnt")])
    decrements = tokenize(changed_posts, "former_text", keep=[lit(-1).alias("cnt")])
    store.commit(
        {
            WORD_COUNTS: _sum_count_deltas(increments.unionByName(decrements)),
            REVISIONS: changed_posts,
        }
    )


def initialize_running_medians(store: Store, posts: DataFrame) -> None:
    """Write the running medians of the original posts, unless the store is already initialized.

    Each post's length is also stored, so a restatement needs only the texts in the change events.
    """
    if not store.version:
        lengths = materialize(
            posts.select(
                "post_id", unique_word_total("post_text").alias("unique_words")
            ).distinct()
        )
        initial_lengths = lengths.withColumn(
            "precedence", lit(None).cast(PRECEDENCE_TYPE)
        )
        _commit_series(
            store,
            initial_lengths,
            _compute_median_series(lengths),
            _build_length_histogram(lengths),
        )


def restate_running_medians(store: Store, change_events: DataFrame) -> DataFrame:
    """Apply change events to the stored series and return each post's ``old_median`` and ``new_median``.

    A median is null if the post has no words or is deleted in that version. The update reads the stored tables only
    from the first post with an event onward, and recomputes the series from the first changed post.
    """
    _require_initialized(store)
    old_series = store.read(SERIES)
    incoming = materialize(_compute_incoming_lengths(change_events))
    if (min_incoming_id := incoming.agg(F.min("post_id")).first()[0]) is not None:
        lengths = _apply_length_changes(
            store.read(LENGTHS).filter(col("post_id") >= min_incoming_id), incoming
        )
        if (
            min_changed_id := lengths.filter("is_changed")
            .agg(F.min("post_id"))
            .first()[0]
        ) is not None:
            in_tail = col("post_id") >= min_changed_id
            _restate_tail(store, lengths.filter(in_tail), old_series.filter(in_tail))
    return _join_old_and_new_medians(old_series, store.read(SERIES))


def _restate_tail(store: Store, lengths: DataFrame, old_series: DataFrame) -> None:
    """Recompute the tail of the series, summarizing earlier posts as the full histogram minus the tail's."""
    old_tail_histogram = _build_length_histogram(
        lengths.select(col("former_unique_words").alias("unique_words"))
    )
    prior_histogram = materialize(
        add_up(
            store.read(HISTOGRAM).unionByName(
                old_tail_histogram.withColumn(FREQ, -col(FREQ))
            )
        )
    )
    comparison = _join_old_and_new_medians(
        old_series,
        _compute_median_series(lengths, prior_histogram.filter(col(FREQ) > 0)),
    )
    changed_medians = comparison.filter(
        "NOT old_median <=> new_median"
    ).withColumnRenamed("new_median", "running_median")
    _commit_series(
        store,
        lengths.filter("is_changed"),
        changed_medians,
        add_up(prior_histogram.unionByName(_build_length_histogram(lengths))),
    )


def _commit_series(
    store: Store, lengths: DataFrame, series: DataFrame, full_histogram: DataFrame
) -> None:
    lengths, series = (
        df.withColumn("version", lit(store.version)) for df in (lengths, series)
    )
    store.commit({LENGTHS: lengths, SERIES: series, HISTOGRAM: full_histogram})


def _join_old_and_new_medians(
    old_series: DataFrame, new_series: DataFrame
) -> DataFrame:
    old_medians = old_series.withColumnRenamed("running_median", "old_median")
    return old_medians.join(
        new_series.withColumnRenamed("running_median", "new_median"), "post_id", "full"
    )


def _build_length_histogram(lengths: DataFrame) -> DataFrame:
    return histogram(lengths.filter("unique_words > 0"), "unique_words")


def _require_initialized(store: Store) -> None:
    if not store.version:
        raise StorageError(f"{store.root} holds no results yet to apply notices to.")


def _compute_median_series(
    lengths: DataFrame, prior_histogram: DataFrame | None = None
) -> DataFrame:
    posts = lengths.filter("unique_words > 0").select("post_id", "unique_words")
    series = running_median(
        posts, "unique_words", Ordering.of(lengths, by=["post_id"]), prior_histogram
    )
    return series.select("post_id", "running_median")


def _compute_incoming_lengths(change_events: DataFrame) -> DataFrame:
    return _deduplicate_revisions(_extract_revisions(change_events)).select(
        "post_id",
        col("precedence").alias("incoming"),
        unique_word_total("text").alias("new_unique_words"),
    )


def _apply_length_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    is_changed = _supersedes(col("incoming"), col("precedence"))
    return materialize(
        stored.join(incoming, "post_id", "left").select(
            "post_id",
            is_changed.alias("is_changed"),
            greatest("incoming", "precedence").alias("precedence"),
            col("unique_words").alias("former_unique_words"),
            when(is_changed, col("new_unique_words"))
            .otherwise(col("unique_words"))
            .alias("unique_words"),
        )
    )


def _extract_revisions(change_events: DataFrame) -> DataFrame:
    is_delete = col("change_kind") == "delete"
    return change_events.filter(col("change_kind").isin("edit", "delete")).select(
        "post_id",
        struct(is_delete.alias("deleted"), "changed_at", "change_id").alias(
            "precedence"
        ),
        when(~is_delete, col("new_text")).alias("text"),
    )


def _deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    top_revision = F.max(struct("precedence", "text")).alias("best")
    return revisions.groupBy("post_id").agg(top_revision).select("post_id", "best.*")


def _supersedes(incoming: Column, applied: Column) -> Column:
    return incoming.isNotNull() & (applied.isNull() | (incoming > applied))
