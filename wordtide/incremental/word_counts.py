"""Incremental word counts over newly landed files. Each batch writes counts only for the words it contains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from wordtide.operators.tokens import count_words, tokenize
from wordtide.sources.file_names import build_file_name_glob
from wordtide.sources.text_files import scan_lines
from wordtide.storage.scratch import checkpoint
from wordtide.storage.store import AppendOnlyTable, MergeOnReadTable, Store


def _merge_word_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(
        F.sum("cnt").alias("cnt"),
        F.sum("files").alias("files"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


WORD_COUNTS = MergeOnReadTable(
    "word_counts",
    "word STRING, cnt BIGINT, files BIGINT, last_landed_at TIMESTAMP",
    _merge_word_counts,
)
LOADED_FILES = AppendOnlyTable("loaded_files", "file_path STRING, landed_at TIMESTAMP")


def load_new_files(
    store: Store, folder: str, listing: DataFrame, files_per_commit: int = 100_000
) -> None:
    """Merge word counts from the listed files into the stored table, skipping files that are already loaded.

    ``listing`` holds the ``file_path`` and ``landed_at`` of files in ``folder``. Each path is loaded once, even if
    listed repeatedly. A backlog larger than ``files_per_commit`` is split across multiple commits.
    """
    listed_files = listing.groupBy("file_path").agg(
        F.min("landed_at").alias("landed_at")
    )
    while True:
        pending_files = listed_files.join(store.read(LOADED_FILES), "file_path", "anti")
        if (
            _load_file_batch(store, folder, pending_files.limit(files_per_commit))
            < files_per_commit
        ):
            return


def _load_file_batch(store: Store, folder: str, files: DataFrame) -> int:
    """Commit word counts and return the file count. ``files`` is collected and broadcast, so it must be bounded."""
    files = checkpoint(files.withColumn("file_number", monotonically_increasing_id()))
    paths = [
        build_file_name_glob(f"{folder}/{row.file_path}")
        for row in files.select("file_path").collect()
    ]
    if paths:
        lines = scan_lines(store.spark, paths, relative_to=folder).join(
            broadcast(files), "file_path"
        )
        file_cols = ["file_number", "landed_at"]
        batch_counts = count_words(
            tokenize(lines, "line", keep=file_cols), within=file_cols
        ).selectExpr("word", "cnt", "1 AS files", "landed_at AS last_landed_at")
        store.commit(
            {WORD_COUNTS: _merge_word_counts(batch_counts), LOADED_FILES: files}
        )
    return len(paths)
