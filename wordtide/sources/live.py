"""Structured Streaming file sources for landing folders."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.sources.tables import SCHEMAS
from wordtide.sources.text_files import normalize_text_scan
from wordtide.storage.filesystem import escape_glob

# By default Spark ignores files over a week older than the newest one, which could skip files moved into the folder.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def watch_posts(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream posts from Parquet files that land in ``folder``. ``options`` are passed to Spark's file source."""
    reader = spark.readStream.schema(SCHEMAS["posts"]).options(
        **FILE_STREAM_OPTIONS | options
    )
    return reader.parquet(escape_glob(folder))


def watch_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream lines from text files that land in ``folder``. Each path is read once and made relative to ``folder``."""
    reader = spark.readStream.options(**FILE_STREAM_OPTIONS | options)
    return normalize_text_scan(reader.text(escape_glob(folder)), relative_to=folder)
