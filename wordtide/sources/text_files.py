"""Read text files with one post per line, and number their lines deterministically.

Files are UTF-8, with compression inferred from the extension. A leading byte order mark is dropped and
invalid bytes become U+FFFD. Lines are terminated by LF, CR, CRLF or end of file. They are ordered by file path
(in byte order), then by position, regardless of how Spark splits the files and packs them into partitions.
"""

import re
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    replace,
    shiftright,
    substr,
    substring_index,
    url_decode,
    when,
)

from wordtide.errors import InputError
from wordtide.operators.lookup import lookup
from wordtide.operators.ordering import Ordering
from wordtide.operators.running_totals import with_running_totals
from wordtide.settings import SPREAD_FILE_BYTES, parallelism, new_session_with_settings
from wordtide.sources.file_names import unescape_file_name
from wordtide.storage.filesystem import SharedPath
from wordtide.storage.scratch import materialize, materialize_summary

# A split is the part of a file read by one task. Positions are consecutive within a split.
SPLIT_KEY = ("file_path", "split_start")
LINE_ORDER = (*SPLIT_KEY, "position")

# Positions are unique within a scan. These low bits hold the row index; the higher bits identify the reading task.
POSITION_BITS_IN_TASK = 33
SECOND_SCAN_START = 2**62
# When a task's lines must be shuffled, those whose positions differ only in these low bits stay together.
POSITION_BITS_IN_RUN = 16

UNSPLITTABLE_EXTENSIONS = ("deflate", "gz", "lz4", "snappy", "zst")


def split_source(source: str) -> list[str]:
    """Split a comma-separated list of paths, ignoring commas inside glob braces."""
    return re.split(r",(?![^{]*\})", source)


def read_lines(
    spark: SparkSession,
    source: str,
    relative_to: str | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Read a file, a folder tree, a glob pattern or a comma-separated list of these; see ``scan_lines``.

    Raises ``InputError`` if the source is unreadable or has no lines. Blank lines count as lines.
    ``min_partitions`` requests a minimum partition count for this read only, as far as the files are splittable.
    """
    split_settings = {
        "spark.sql.files.minPartitionNum": min_partitions,
        "spark.sql.files.openCostInBytes": 1,
    }
    read_session = (
        new_session_with_settings(spark, split_settings) if min_partitions else spark
    )
    try:
        lines = scan_lines(read_session, split_source(source), relative_to)
        is_empty = lines.isEmpty()
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(f"The input {source} cannot be read.") from error
    if is_empty:
        raise InputError(f"The input {source} has no lines.")
    # Rebind to the caller's session: a union uses its left side's session, while the scan keeps its own settings.
    return (
        lines
        if read_session is spark
        else spark.createDataFrame([], lines.schema).limit(0).union(lines)
    )


def scan_lines(
    spark: SparkSession, paths: Sequence[str], relative_to: str | None = None
) -> DataFrame:
    """Return ``line``, its file's ``modified_at`` and the ``LINE_ORDER`` columns for all lines in ``paths``.

    Unsplittable compressed files are read by a single task, so large ones are repartitioned after the read.
    """
    raw_df = spark.read.text(list(paths), recursiveFileLookup=True)
    is_unsplittable = substring_index("_metadata.file_name", ".", -1).isin(
        *UNSPLITTABLE_EXTENSIONS
    )
    needs_repartition = (
        col("_metadata.file_size") > SPREAD_FILE_BYTES.get(spark)
    ) & is_unsplittable
    if raw_df.filter(needs_repartition).isEmpty():
        return with_position(normalize_text_scan(raw_df, relative_to))
    regular_df = with_position(
        normalize_text_scan(raw_df.filter(~needs_repartition), relative_to)
    )
    large_df = with_position(
        normalize_text_scan(raw_df.filter(needs_repartition), relative_to),
        start=SECOND_SCAN_START,
    )
    return regular_df.unionByName(large_df.repartition(parallelism(spark), "position"))


def normalize_text_scan(raw_df: DataFrame, relative_to: str | None) -> DataFrame:
    """Select line and file metadata columns from a batch or streaming text scan, optionally with relative paths."""
    uri = col("_metadata.file_path")
    path = when(
        uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)
    if relative_to is not None:
        path = substr(
            path, lit(len(_folder_prefix(raw_df.sparkSession, relative_to)) + 1)
        )
    return raw_df.select(
        unescape_file_name(path).alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_modification_time").alias("modified_at"),
        make_valid_utf8("value").alias("line"),
    )


def with_position(lines: DataFrame, start: int = 0) -> DataFrame:
    """Add a ``position`` column. ``lines`` must come directly from the scan, unfiltered and unshuffled.

    A rescan may split the files differently, so materialize the result before using positions more than once.
    """
    return lines.withColumn("position", monotonically_increasing_id() + start)


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace ``split_start`` and ``position`` with ``line_no``, the 1-based line number within each file.

    ``lines`` must be unfiltered. It is materialized once, so drop the text first if it is not needed.
    """
    lines = materialize(lines)
    return _assign_line_numbers(
        lines, _count_lines_per_split(lines), line_no="_lines_in_file"
    )


def add_global_line_ids(lines: DataFrame) -> DataFrame:
    """Number lines like ``add_line_numbers`` and add a 1-based ``id`` that is consecutive across all files.

    Only one row per split is sorted. The split offsets are then joined back to the lines.
    """
    lines = materialize(lines)
    splits = materialize_summary(_count_lines_per_split(lines))
    splits = with_running_totals(
        splits, Ordering.of(splits, SPLIT_KEY), {"_lines_overall": col("_lines")}
    )
    return _assign_line_numbers(
        lines, splits, id="_lines_overall", line_no="_lines_in_file"
    )


def add_line_numbers_and_landing_time(
    lines: DataFrame, landing_log: DataFrame | None = None
) -> DataFrame:
    """Number lines like ``add_line_numbers`` and add the ``landed_at`` timestamp of each line's file.

    ``landed_at`` is looked up in ``landing_log`` by ``file_path``, falling back to the file's modification time.
    """
    lines = materialize(lines)
    splits = _count_lines_per_split(lines, "modified_at").withColumnRenamed(
        "modified_at", "landed_at"
    )
    if landing_log is not None:
        landing_times = landing_log.groupBy("file_path").agg(
            F.min("landed_at").alias("logged_at")
        )
        splits = splits.join(landing_times, "file_path", "left").withColumn(
            "landed_at", coalesce("logged_at", "landed_at")
        )
    return _assign_line_numbers(lines, splits, "landed_at", line_no="_lines_in_file")


def _folder_prefix(spark: SparkSession, folder: str) -> str:
    return str(SharedPath(spark, folder)).rstrip("/") + "/"


def _count_lines_per_split(lines: DataFrame, *extra_cols: str) -> DataFrame:
    splits = lines.groupBy(*SPLIT_KEY, *extra_cols).agg(
        count("*").alias("_lines"), F.max("position").alias("_last")
    )
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    return splits.withColumn("_lines_in_file", F.sum("_lines").over(file_window))


def _assign_line_numbers(
    lines: DataFrame, splits: DataFrame, *extra_cols: str, **cumulative_cols: str
) -> DataFrame:
    """Number lines by offset from the cumulative line count at the end of their split.

    ``cumulative_cols`` maps each output column to a cumulative count column in ``splits``. Lines are joined to
    splits by task and position range; each task reads only a few splits. Omitting file paths keeps even a million
    splits small enough to broadcast. ``extra_cols`` are copied from each split to its lines.
    """
    offsets = splits.select(
        shiftright("_last", POSITION_BITS_IN_TASK).alias("_task"),
        (col("_last") - col("_lines") + 1).alias("_first"),
        "_last",
        *extra_cols,
        *(
            (col(count_col) - col("_last")).alias(name)
            for name, count_col in cumulative_cols.items()
        ),
    )
    lines = lines.withColumn("_task", shiftright("position", POSITION_BITS_IN_TASK))
    return (
        lookup(
            lines,
            offsets,
            ["_task"],
            spread_by=[shiftright("position", POSITION_BITS_IN_RUN)],
        )
        .filter("position BETWEEN _first AND _last")
        .withColumns({name: col(name) + col("position") for name in cumulative_cols})
        .drop("split_start", "position", "_task", "_first", "_last")
    )
