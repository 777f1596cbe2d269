"""Tuning settings read from the Spark session config. They control partitioning and never affect results."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

MIB = 1024 * 1024


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Target maximum rows per task in an ordered computation.
ROWS_PER_BLOCK = Setting("spark.wordtide.rowsPerBlock", 4_000_000)

# Target maximum rows per task for high-cardinality running medians, where a task holds every value in memory.
WIDE_ROWS_PER_BLOCK = Setting("spark.wordtide.wideRowsPerBlock", 125_000)

# Target bytes of text per task when grouping words by author.
TEXT_BYTES_PER_TASK = Setting("spark.wordtide.textBytesPerTask", 8 * MIB)

# Target word occurrences (learned models) or graph edges (PageRank) per task.
KEYS_PER_BLOCK = Setting("spark.wordtide.keysPerBlock", 2_000_000)

# Broadcast threshold for a lookup table's measured size; larger tables use a salted shuffle join.
BROADCAST_BYTES = Setting("spark.wordtide.broadcastBytes", 64 * MIB)

# Size above which an unsplittable compressed file's lines are repartitioned after the single-task read.
SPREAD_FILE_BYTES = Setting("spark.wordtide.spreadFileBytes", 32 * MIB)


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as the number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def round_up_to_core_multiple(spark: SparkSession, num_tasks: int) -> int:
    """Round ``num_tasks`` up to a positive multiple of the core count, so every task wave uses all cores."""
    num_cores = parallelism(spark)
    return max(math.ceil(num_tasks / num_cores), 1) * num_cores


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_session_with_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    """Return a new session with ``settings`` applied over the current config, leaving ``spark`` unchanged."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if session.conf.get(key, None) != str(value):
            session.conf.set(key, str(value))
    return session
