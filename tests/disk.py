"""Helpers for inspecting the scratch tables and shuffle files that jobs write to disk."""

import os
import time
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from wordtide.storage.scratch import get_shared_folder, write_table


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    return set(Path(get_shared_folder(spark)).glob("wordtide/table-*/rows"))


@contextmanager
def scratch_reads(spark: SparkSession) -> Iterator[list[Accumulator]]:
    """Yield a list with one accumulator per scratch table, in write order, counting the rows read from it."""
    counters = []

    def write_with_read_counter(df: DataFrame, location: str) -> DataFrame:
        counter = spark.sparkContext.accumulator(0)
        counters.append(counter)

        def count_rows(batches):
            for batch in batches:
                counter.add(batch.num_rows)
                yield batch

        scratch_df = write_table(df, location)
        return scratch_df.mapInArrow(count_rows, scratch_df.schema)

    with patch("wordtide.storage.scratch.write_table", write_with_read_counter):
        yield counters


def list_shuffle_files(spark: SparkSession) -> set[str]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    names = (
        name
        for local_dir in local_dirs
        for _, _, filenames in os.walk(local_dir)
        for name in filenames
    )
    return {name for name in names if name.startswith("shuffle_")}


def find_leaked_shuffle_files(spark: SparkSession, baseline: set[str]) -> set[str]:
    """Return shuffle files not in ``baseline`` that remain after waiting up to five seconds for Spark's cleanup."""
    deadline = time.monotonic() + 5
    while (
        remaining := list_shuffle_files(spark) - baseline
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return remaining
