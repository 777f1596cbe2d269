"""Deduplication of posts by ID across loads and batches, with no limit on lateness.

The IDs of all processed posts are partitioned by arrival date. Duplicates of a post share its ``received_at``, so a
batch reads only the partitions for its own dates, regardless of how much history is stored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    struct,
    unix_date,
    unix_micros,
)

from wordtide.functions.times import utc_date
from wordtide.sources.tables import POST_ARRIVAL_ORDER
from wordtide.storage.scratch import materialize_and_aggregate
from wordtide.storage.store import AppendOnlyTable, Store

SEEN_POSTS = AppendOnlyTable(
    "seen_posts",
    "post_id BIGINT, received_micros BIGINT, received_day INT",
    sectioned_by="received_day",
)

# Spark SQL type of ``arrival_key()``.
ARRIVAL_KEY_TYPE = "STRUCT<received_at: TIMESTAMP, post_id: BIGINT>"


def arrival_key() -> Column:
    """Return a struct sort key that orders posts by arrival."""
    return struct(*POST_ARRIVAL_ORDER)


def find_first_occurrences(
    posts: DataFrame, items: Column, output_col: str
) -> DataFrame:
    """Return each distinct element of ``items`` with the arrival time and ID of the first post that contains it.

    Taking the minimum of a struct would make Spark sort all occurrences. Encoding the arrival key as one decimal allows
    hash aggregation, where a task updates one value per distinct element in place. As in a struct, nulls sort first.
    """
    id_radix = f"{2**64 + 1}BD"
    null_id = f"({-(2**63) - 1}BD)"
    null_micros = -(2**62)
    sort_key = expr(
        f"ifnull(unix_micros(received_at), {null_micros}) * {id_radix} + ifnull(post_id - {null_id}, 0)"
    )
    occurrences = posts.withColumn("place", sort_key).select(
        explode(items).alias(output_col), "place"
    )
    first_occurrences = occurrences.groupBy(output_col).agg(
        F.min("place").alias("place")
    )
    return first_occurrences.select(
        output_col,
        expr(
            f"timestamp_micros(nullif((place - pmod(place, {id_radix})) DIV {id_radix}, {null_micros})) AS received_at"
        ),
        expr(f"bigint(nullif(pmod(place, {id_radix}), 0) + {null_id}) AS post_id"),
    )


def materialize_new_posts(
    store: Store, batch: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, object]]:
    """Scan ``batch`` once and materialize its posts, dropping duplicates and posts that were already committed.

    The result is rewritten only if a committed post arrived within the batch's time range. Also returns the values
    of the named ``aggregates`` over the result, computed without an extra scan.
    """
    micros = unix_micros("received_at")
    range_aggregates = {
        "_days": collect_set(_received_day()),
        "_start": F.min(micros),
        "_end": F.max(micros),
    }
    posts, stats = materialize_and_aggregate(
        batch.distinct(), **range_aggregates, **aggregates
    )
    days = set(stats["_days"])
    if store.folders(SEEN_POSTS, days):
        seen_posts = store.read(SEEN_POSTS, days).filter(
            col("received_micros").between(stats["_start"], stats["_end"])
        )
        if not seen_posts.isEmpty():
            posts, stats = materialize_and_aggregate(
                posts.join(seen_posts, "post_id", "anti"),
                **range_aggregates,
                **aggregates,
            )
    return posts, {name: stats[name] for name in aggregates}


def sightings(posts: DataFrame) -> DataFrame:
    """Return the ``SEEN_POSTS`` rows to commit together with the results derived from ``posts``."""
    day = _received_day()
    return posts.select(
        "post_id",
        unix_micros("received_at").alias("received_micros"),
        day.alias("received_day"),
    )


def _received_day() -> Column:
    return unix_date(utc_date("received_at"))
