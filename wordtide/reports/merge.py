"""Parse and merge word count reports from previous runs without reprocessing the source posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, substring_index, when

from wordtide.reports.layout import build_word_count_report, write_report
from wordtide.reports.reading import scan_report_lines
from wordtide.sources.text_files import split_source
from wordtide.storage.publishing import publishing

REPORT_LINE_PATTERN = r"\A\S++ ++[0-9]++\z"


def read_word_count_reports(spark: SparkSession, source: str) -> DataFrame:
    """Parse each line of the reports under ``source`` into ``word`` and ``cnt``, regardless of column widths.

    A report is a single file or a directory of ``part-*`` files. A malformed line fails the job with an
    error that includes the file path.
    """
    line, path = col("line"), col("file_path")
    count = when(
        line.rlike(REPORT_LINE_PATTERN), substring_index(line, " ", -1).cast("long")
    ).otherwise(raise_error(concat(path, lit(" is not a word count report."))))
    lines = scan_report_lines(spark, split_source(source))
    return lines.select(substring_index(line, " ", 1).alias("word"), count.alias("cnt"))


def merge_word_count_reports(
    spark: SparkSession, source: str, output: str
) -> DataFrame:
    """Write one report that sums those under ``source``. ``reports`` counts the reports containing each word."""
    with publishing(spark, output) as staging_dir:
        counts = read_word_count_reports(spark, source)
        totals = counts.groupBy("word").agg(
            F.sum("cnt").alias("cnt"), F.count("*").alias("reports")
        )
        return write_report(build_word_count_report(totals), staging_dir).select(
            "word", "cnt", "reports", "line"
        )
