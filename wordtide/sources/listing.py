"""Distributed, breadth-first listing of a folder tree on the executors."""

import posixpath
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordtide.errors import InputError
from wordtide.settings import parallelism
from wordtide.sources.file_names import unescape_file_name
from wordtide.storage.filesystem import SharedPath, is_hidden, resolve_task_filesystem
from wordtide.storage.scratch import materialize


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the relative ``file_path`` of each non-hidden file in ``folder``, including empty files."""
    root = SharedPath(spark, folder)
    if not root.exists():
        raise InputError(f"The input {folder} cannot be read.")
    levels = [spark.sql("SELECT '' AS path, true AS is_folder")]
    while not (folders := levels[-1].filter("is_folder")).isEmpty():
        repartitioned = folders.repartition(parallelism(spark), "path")
        levels.append(
            materialize(
                repartitioned.mapInArrow(
                    partial(_list_directory_entries, location=str(root)),
                    repartitioned.schema.toNullable(),
                )
            )
        )
    files = reduce(DataFrame.union, levels).filter("NOT is_folder")
    return files.select(unescape_file_name(col("path")).alias("file_path"))


def _list_directory_entries(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_task_filesystem(location)
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        entries = filesystem.get_file_info(
            pyarrow.fs.FileSelector(posixpath.join(root, folder))
        )
        if visible_entries := [
            entry for entry in entries if not is_hidden(entry.base_name)
        ]:
            paths = [
                posixpath.join(folder, entry.base_name) for entry in visible_entries
            ]
            yield pa.record_batch(
                {
                    "path": paths,
                    "is_folder": [not entry.is_file for entry in visible_entries],
                }
            )
