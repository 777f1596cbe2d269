"""Post deduplication across micro-batches, regardless of how late a post or its duplicates arrive."""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from wordtide.functions.times import micros_between, microseconds
from wordtide.incremental.arrivals import SEEN_POSTS, sightings, materialize_new_posts
from wordtide.storage.store import Store, SnapshotTable
from wordtide.streaming.job import BatchStep


def with_post_deduplication(
    step: Callable[..., Mapping[SnapshotTable, DataFrame]], **aggregates: Column
) -> BatchStep:
    """Wrap a step so that it receives only new posts, materialized, and their ids are committed with its results.

    The stream must have ``post_id`` and ``received_at``. The step is called with the store, the new posts, and one
    keyword argument for each of the ``aggregates``, evaluated over those posts.
    """

    def process_new_posts(
        store: Store, batch: DataFrame
    ) -> dict[SnapshotTable, DataFrame]:
        new_posts, aggregate_values = materialize_new_posts(store, batch, **aggregates)
        return {
            **step(store, new_posts, **aggregate_values),
            SEEN_POSTS: sightings(new_posts),
        }

    return process_new_posts


def is_on_time(tolerance: timedelta) -> Column:
    """Return whether ``posted_at`` is non-null and within ``tolerance`` of ``received_at``."""
    gap_micros = F.abs(micros_between("posted_at", "received_at"))
    return coalesce(gap_micros <= microseconds(tolerance), lit(False))
