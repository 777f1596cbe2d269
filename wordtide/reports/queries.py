"""Entry points that run the report jobs on the tables in ``data_dir``.

The ``post_files`` table is first unpacked into a folder of files. Reports are written to scratch space; call the
underlying jobs directly to choose the output paths.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordtide.reports import job
from wordtide.reports.layout import RUNNING_MEDIAN, WORD_COUNT, union_reports
from wordtide.reports.per_file import run_strict_per_file
from wordtide.reports.per_folder import backfill_reports
from wordtide.reports.quarantine import write_reports_with_quarantine
from wordtide.reports.strictness import find_non_ascii_words
from wordtide.sources import text_files
from wordtide.sources.landing import unpack_files
from wordtide.sources.tables import read_table
from wordtide.storage.scratch import create_scratch_folder


def post_file_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both reports for the post files and return the report lines."""
    source = _unpack_post_files(spark, data_dir)
    return union_reports(
        job.write_reports(
            spark, source, _new_output_path(spark), _new_output_path(spark)
        )
    )


def word_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the word count report and return each word with its count and report line."""
    reports = job.write_reports(
        spark,
        _unpack_post_files(spark, data_dir),
        word_count_output=_new_output_path(spark),
    )
    return reports[WORD_COUNT].select("word", "cnt", "line_no", "line")


def word_count_report_ascii_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word count report with ASCII folding; words with the same folded form stay on separate lines."""
    source = _unpack_post_files(spark, data_dir)
    reports = job.write_reports(
        spark, source, word_count_output=_new_output_path(spark), fold_to_ascii=True
    )
    return reports[WORD_COUNT].select(
        "word", col("printed").alias("folded"), "cnt", "line_no", "line"
    )


def running_median_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the running median report and return each report line with its post ID."""
    reports = job.write_reports(
        spark,
        _unpack_post_files(spark, data_dir),
        median_output=_new_output_path(spark),
    )
    return reports[RUNNING_MEDIAN].select("id", "line_no", "line")


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of the post files with a global ID and a per-file line number."""
    folder = _unpack_post_files(spark, data_dir)
    lines = text_files.read_lines(spark, folder, relative_to=folder)
    return text_files.add_global_line_ids(lines).select(
        "id", "file_path", "line_no", "line"
    )


def load_token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the post files into the named ``(id, word)`` token table and read it back by name."""
    return job.load_token_table(spark, _unpack_post_files(spark, data_dir))


def reports_from_token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both reports from the archived ``(id, word)`` tokens and return the report lines."""
    tokens = read_table(spark, data_dir, "post_words")
    return union_reports(
        job.write_reports_from_tokens(
            tokens, _new_output_path(spark), _new_output_path(spark)
        )
    )


def strict_run_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each post file independently in strict mode and return the result for each file."""
    post_files = read_table(spark, data_dir, "post_files")
    return run_strict_per_file(
        post_files, _unpack_post_files(spark, data_dir), _new_output_path(spark)
    )


def strict_failure_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-ASCII word in the post files with its count and first occurrence."""
    folder = _unpack_post_files(spark, data_dir)
    return find_non_ascii_words(spark, folder, relative_to=folder)


def reports_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both reports for lines that pass strict validation and quarantine the rejected lines."""
    return write_reports_with_quarantine(
        spark, _unpack_post_files(spark, data_dir), _new_output_path(spark)
    )


def reports_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both reports for each top-level folder of the post files and return the report lines."""
    return backfill_reports(
        spark, _unpack_post_files(spark, data_dir), _new_output_path(spark)
    )


def _unpack_post_files(spark: SparkSession, data_dir: str) -> str:
    return unpack_files(
        read_table(spark, data_dir, "post_files"), create_scratch_folder(spark, "files")
    )


def _new_output_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'reports')}/output"
