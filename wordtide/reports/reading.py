"""Lossless reading of previously written reports."""

from codecs import BOM_UTF8
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat_ws, when

from wordtide.operators.lookup import lookup
from wordtide.sources.text_files import scan_lines
from wordtide.storage.filesystem import resolve_task_filesystem
from wordtide.storage.scratch import materialize


def scan_report_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines like ``scan_lines``, but preserve a leading U+FEFF in each file.

    Reports are written without a byte order mark (BOM), so that character is part of a word. Spark's reader
    strips it, so the executors check the first bytes of each file directly.
    """
    lines = materialize(scan_lines(spark, paths))
    first_lines = (
        lines.filter("split_start = 0")
        .groupBy("file_path")
        .agg(F.min("position").alias("position"))
    )
    has_bom = arrow_udf(_starts_with_bom, "boolean")("file_path")
    bom_prefixes = materialize(
        first_lines.select("position", when(has_bom, BOM_UTF8.decode()).alias("mark"))
    )
    joined = lookup(
        lines, bom_prefixes.dropna(), ["position"], spread_by=["position"], how="left"
    )
    return joined.withColumn("line", concat_ws("", "mark", "line")).drop("mark")


def _starts_with_bom(locations: pa.Array) -> pa.Array:
    def read_prefix(location: str) -> bytes:
        filesystem, path = resolve_task_filesystem(location)
        with filesystem.open_input_stream(path) as stream:
            return stream.read(len(BOM_UTF8))

    return pa.array(
        [read_prefix(location) == BOM_UTF8 for location in locations.to_pylist()],
        pa.bool_(),
    )
